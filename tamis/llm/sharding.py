"""A reproducible shuffle of a whole table into shards."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tamis.llm.common import documents, mix
from tamis.operators.ordering import assign_ids

_ROUNDS = 4


def shuffled_position(rows: np.ndarray, total: int, seed: int) -> np.ndarray:
    """Where each row number from 0 to ``total - 1`` goes in the shuffled order.

    A Feistel network permutes the smallest square power of two that holds all
    row numbers; a result outside the table is permuted again until it falls
    inside. Every row so gets a position of its own, which anybody can compute
    from the row number, the total and the seed.
    """
    half = np.uint64(max(1, (max(total - 1, 1).bit_length() + 1) // 2))
    mask = np.uint64((1 << int(half)) - 1)
    out = rows.astype(np.uint64)
    open_rows = np.arange(len(out))
    with np.errstate(over="ignore"):
        while len(open_rows):
            left, right = out[open_rows] >> half, out[open_rows] & mask
            for turn in range(_ROUNDS):
                key = np.uint64((seed * _ROUNDS + turn + 1) * 0x9E3779B97F4A7C15 % 2**64)
                left, right = right, left ^ (mix(right + key) & mask)
            out[open_rows] = (left << half) | right
            open_rows = open_rows[out[open_rows] >= total]
    return out.astype(np.int64)


def shard_rows(df: DataFrame, order: list[Column | str], shards: int, seed: int = 0) -> DataFrame:
    """Adds ``shard`` and ``slot``: a shuffled, even spread over the shards.

    Row counts differ by one at most and slots have no gaps. ``order`` numbers
    the rows; rows that are equal in it may trade places between runs.
    """
    numbered = assign_ids(df, order, out="_row", start=0)
    total = numbered.count()

    @F.pandas_udf("bigint")
    def position(row: pd.Series) -> pd.Series:
        return pd.Series(shuffled_position(row.to_numpy(), total, seed))

    return (numbered.withColumn("_row", position("_row"))
            .withColumn("shard", F.pmod("_row", F.lit(shards)).cast("int"))
            .withColumn("slot", F.expr(f"_row div {shards}"))
            .drop("_row"))


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents dealt into eight shards of equal row counts."""
    text = F.coalesce("text", F.lit(""))
    docs = documents(spark, folder).select(
        "doc_id", (F.octet_length(text) + 1).cast("bigint").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.lit("rows").alias("law"))
    return (shard_rows(docs, ["doc_id", "text_crc32", "size"], 8)
            .withColumn("grown_shard", F.lit(None).cast("int")))
