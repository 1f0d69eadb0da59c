"""Streaming jobs: running word counts, reply counts and daily post totals.

Each job reads a landing folder of arriving Parquet files, keeps its running
totals in a persisted result folder and can be stopped and restarted with
the same checkpoint. ``*_result`` functions read the current totals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tamis.functions.text import words
from tamis.streaming import running as RN


def start_word_counts(spark: SparkSession, landing: str, schema: StructType, result: str,
                      checkpoint: str, max_files_per_trigger: int | None = 4,
                      available_now: bool = True) -> StreamingQuery:
    """Case-sensitive word counts over arriving lines (column ``line``)."""
    lines = RN.read_landing(spark, landing, schema, max_files_per_trigger)
    tokens = lines.select(F.explode(words("line")).alias("word"))
    return RN.start_running_aggregate(tokens, ["word"], [F.count(F.lit(1)).alias("n")],
                                      result, checkpoint, available_now, "word_counts")


def word_count_result(spark: SparkSession, result: str) -> DataFrame:
    return RN.read_running_result(spark, result, ["word"], ["n"])


def start_reply_counts(spark: SparkSession, landing: str, schema: StructType, result: str,
                       checkpoint: str, max_files_per_trigger: int | None = 4,
                       available_now: bool = True) -> StreamingQuery:
    """Direct replies per parent post id over arriving posts."""
    posts = RN.read_landing(spark, landing, schema, max_files_per_trigger)
    replies = posts.where(F.col("parent_id").isNotNull()).select("parent_id")
    return RN.start_running_aggregate(replies, ["parent_id"],
                                      [F.count(F.lit(1)).alias("n_replies")],
                                      result, checkpoint, available_now, "reply_counts")


def reply_count_result(spark: SparkSession, result: str) -> DataFrame:
    return RN.read_running_result(spark, result, ["parent_id"], ["n_replies"])


def start_daily_posts(spark: SparkSession, landing: str, schema: StructType, result: str,
                      checkpoint: str, max_files_per_trigger: int | None = 4,
                      available_now: bool = True) -> StreamingQuery:
    """Posts, original posts and likes per publication day; late rows revise
    the day they belong to."""
    posts = RN.read_landing(spark, landing, schema, max_files_per_trigger)
    aggs = [F.count(F.lit(1)).alias("n_posts"),
            F.count_if(F.col("parent_id").isNull()).alias("n_original"),
            F.coalesce(F.sum("likes"), F.lit(0)).cast("bigint").alias("likes")]
    return RN.start_running_aggregate(posts, ["post_date"], aggs, result, checkpoint,
                                      available_now, "daily_posts")


def daily_posts_result(spark: SparkSession, result: str) -> DataFrame:
    return RN.read_running_result(spark, result, ["post_date"], ["n_posts", "n_original", "likes"])
