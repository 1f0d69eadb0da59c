"""The stages of the corpus pipeline. All texts and insults are made up for the tests."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tamis.session import checkpoint_dir

WORDS = [f"w{k}" for k in range(4000)]


def prose(rnd: random.Random, n: int) -> str:
    return " ".join(rnd.choices(WORDS, k=n)) + "."


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Clean texts, toxic ones, copies, a shared passage, a benchmark leak and rows without id or text."""
    rnd, base = random.Random(6), str(tmp_path_factory.mktemp("corpus"))
    texts = {k: prose(rnd, 80) for k in range(200)}
    texts |= {k: prose(rnd, 60) + " You grumblor, grumblor!" for k in range(200, 240)}
    texts[300] = texts[0] + " tail"
    shared = prose(rnd, 60)
    texts |= {301: prose(rnd, 90) + " " + shared + " " + prose(rnd, 5), 302: prose(rnd, 90) + " " + shared, 303: prose(rnd, 90) + " " + shared,
              304: prose(rnd, 30) + " leaked q1 q2 q3 q4 q5 q6 q7 q8 q9", 305: None, 306: ""}
    rows = [(k, t, "en", "s", len(t or "")) for k, t in texts.items()] + [(None, "no id", None, None, None)] * 2
    spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint").write.parquet(
        f"{base}/documents.parquet")
    spark.createDataFrame([(k, 1, int(k >= 200)) for k in range(235)], "doc_id bigint, quality int, toxic int").write.parquet(
        f"{base}/labels.parquet")
    spark.createDataFrame([(1, "q1 q2 q3 q4 q5 q6 q7 q8 q9")], "item_id bigint, text string").write.parquet(
        f"{base}/benchmark.parquet")
    return base


def ids(df) -> set:
    return {r.doc_id for r in df.select("doc_id").collect()}


def test_the_whole_pipeline_packs_what_is_left(spark, folder):
    packed = corpus_pipeline.run(spark, folder)
    kept = set(range(200)) | {301, 302, 303, 305, 306, None}
    assert ids(packed) == kept
    assert packed.where("piece = 0 and doc_id is null").count() == 2
    assert packed.groupBy("sequence_id").agg(F.sum("length").alias("n")).where("n > 2048").count() == 0


def test_edited_copies_of_a_passage_are_removed(spark):
    rnd = random.Random(12)
    passage, own = rnd.choices(WORDS, k=60), [prose(rnd, 55) for _ in range(2)]
    texts = [own[k] + "\n" + " ".join(passage[:29] + [f"edit{k}"] + passage[30:]) for k in range(2)]
    docs = spark.createDataFrame([(k, t, len(t)) for k, t in enumerate(texts)], "doc_id bigint, text string, n_chars bigint")
    work = f"{checkpoint_dir(spark)}/tamis-work"
    before = set(os.listdir(work)) if os.path.isdir(work) else set()
    result = corpus_pipeline.drop_repeats(spark, docs, "")
    # The tables of the search are gone before the result is read.
    assert {name.rpartition("-")[0] for name in set(os.listdir(work)) - before} == {"repeats", "near-places", "links"}
    left = {r.doc_id: (r.text.strip(), r.n_chars) for r in result.collect()}
    assert left == {0: (texts[0], len(texts[0])), 1: (own[1], len(own[1]) + 1)}
