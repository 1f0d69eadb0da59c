"""Running aggregates over arriving files: restarts, late rows, no double counts."""

from __future__ import annotations

import datetime as dt
import uuid

from tamis.session import checkpoint_dir
from tamis.streaming import jobs
from tamis.streaming import running as RN


def _root(spark):
    return f"{checkpoint_dir(spark)}/stream-test-{uuid.uuid4().hex[:8]}"


def test_word_counts_resume_without_double_counting(spark):
    root = _root(spark)
    landing, result, ckpt = f"{root}/landing", f"{root}/result", f"{root}/ckpt"
    schema = "line string"
    first = spark.createDataFrame([("Car Car River",), ("Deer Beer",)], schema)
    first.write.mode("append").parquet(landing)
    RN.run_to_completion(jobs.start_word_counts(spark, landing, first.schema, result, ckpt))
    # A restart with nothing new must not change anything.
    RN.run_to_completion(jobs.start_word_counts(spark, landing, first.schema, result, ckpt))
    second = spark.createDataFrame([("Car,Deer!", ), (None,), ("",)], schema)
    second.write.mode("append").parquet(landing)
    RN.run_to_completion(jobs.start_word_counts(spark, landing, first.schema, result, ckpt))
    got = {r.word: r.n for r in jobs.word_count_result(spark, result).collect()}
    assert got == {"Car": 3, "River": 1, "Deer": 2, "Beer": 1}


def test_daily_posts_late_rows_revise_old_days(spark):
    root = _root(spark)
    landing, result, ckpt = f"{root}/landing", f"{root}/result", f"{root}/ckpt"
    d1, d2 = dt.date(2020, 1, 1), dt.date(2020, 1, 2)
    schema = "post_id long, post_date date, likes int, parent_id long"
    spark.createDataFrame([(1, d1, 3, None), (2, d2, None, 1)], schema) \
        .write.mode("append").parquet(landing)
    s = spark.read.parquet(landing).schema
    RN.run_to_completion(jobs.start_daily_posts(spark, landing, s, result, ckpt))
    spark.createDataFrame([(3, d1, 4, 1), (4, d1, None, None)], schema) \
        .write.mode("append").parquet(landing)
    RN.run_to_completion(jobs.start_daily_posts(spark, landing, s, result, ckpt))
    got = {r.post_date: (r.n_posts, r.n_original, r.likes)
           for r in jobs.daily_posts_result(spark, result).collect()}
    assert got == {d1: (3, 2, 7), d2: (1, 0, 0)}


def test_reply_counts_include_missing_parents(spark):
    root = _root(spark)
    landing, result, ckpt = f"{root}/landing", f"{root}/result", f"{root}/ckpt"
    schema = "post_id long, parent_id long"
    spark.createDataFrame([(1, None), (2, 1), (3, 99), (4, 1)], schema) \
        .write.mode("append").parquet(landing)
    s = spark.read.parquet(landing).schema
    RN.run_to_completion(jobs.start_reply_counts(spark, landing, s, result, ckpt, 1))
    got = {r.parent_id: r.n_replies for r in jobs.reply_count_result(spark, result).collect()}
    assert got == {1: 2, 99: 1}


def test_replayed_batch_is_not_counted_twice(spark):
    root = _root(spark)
    result = f"{root}/result"
    write = RN._batch_writer(result)
    first = spark.createDataFrame([("a", 2), ("b", 1)], "word string, n long")
    write(first, 0)
    later = spark.createDataFrame([("a", 5)], "word string, n long")
    write(later, 1)
    # Batch 1 is delivered again after a failure, with the same totals.
    write(later, 1)
    got = {r.word: r.n for r in jobs.word_count_result(spark, result).collect()}
    assert got == {"a": 5, "b": 1}
