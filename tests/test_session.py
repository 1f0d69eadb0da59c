"""Stored results and what they leave on disk."""

from __future__ import annotations

import glob
import time

from tamis.session import stored


def shuffle_files(spark) -> set[str]:
    manager = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    return {f for folder in manager.localDirsString() for f in glob.glob(f"{folder}/*/shuffle_*")}


def test_a_stored_result_leaves_no_shuffle_files(spark):
    before = shuffle_files(spark)
    out = stored(spark.range(10_000).repartition(4, "id"), "spread")
    end = time.time() + 20
    while shuffle_files(spark) - before and time.time() < end:
        time.sleep(0.2)
    assert not shuffle_files(spark) - before and out.count() == 10_000
