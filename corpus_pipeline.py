"""From raw documents to packed training sequences, in five stages.

Each stage works on what the one before it kept. All but the last return
documents with their own columns; the last returns token pieces, with their ids
and their places in training sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tamis.llm.decontaminate import find_leaks
from tamis.llm.packing import pack_pieces, token_pieces
from tamis.llm.set_join import similar_groups
from tamis.llm.substrings import without_repeats
from tamis.llm.tokens import default_tokenizer
from tamis.llm.toxicity import score_toxicity, training_labels
from tamis.session import discard, read_table, ship_package, stored


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that are not likely to be toxic.

    One without an id can't be told apart by its score and stays.
    """
    ship_package(spark)
    scores = score_toxicity(docs, training_labels(docs, read_table(spark, folder, "labels")))
    return docs.join(scores.where("score >= 0.7").select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates, that with the smallest id.

    A document without an id belongs to no group and stays.
    """
    ship_package(spark)
    copies = similar_groups(docs).where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def drop_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages that already stand elsewhere, be it with a few edits.

    A document without an id has no passages and stays as it is.
    """
    ship_package(spark)
    out = without_repeats(docs, near=True)
    return out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def drop_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that repeat no item of the benchmark. One without an id stays."""
    ship_package(spark)
    leaks = find_leaks(docs, read_table(spark, folder, "benchmark")).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token pieces of the documents, packed into sequences of at most 2048 tokens."""
    ship_package(spark)
    return pack_pieces(token_pieces(docs, default_tokenizer(), 2048, keep_ids=True), 2048)


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_copies),
    ("repeated passages", drop_repeats),
    ("benchmark leaks", drop_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` table of a folder."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        before, docs = docs, stored(stage(spark, docs, folder), name.replace(" ", "-"))
        discard(before)
    return docs
