"""Sorts, first rows per key, top-k, and consecutive ids.

None of these funnels a large table through one task: first-per-key is a
``min`` over structs (combined per task before the shuffle), top-k keeps k
rows per task, and consecutive ids come from a range-partitioned sort plus
per-partition offsets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tamis.session import cut_lineage

_POSITION_BITS = 33  # monotonically_increasing_id keeps the row position in its low 33 bits


def sort_rows(df: DataFrame, keys: list[Column | str]) -> DataFrame:
    """Multi-key sort with mixed directions; keys may be expressions."""
    return df.orderBy(*keys)


def take_rows(df: DataFrame, n: int, order: list[Column | str], offset: int = 0) -> DataFrame:
    """The first n rows in ``order`` after skipping ``offset`` rows."""
    out = df.orderBy(*order)
    if offset:
        out = out.offset(offset)
    return out.limit(n)


def top_k(df: DataFrame, order: list[Column], k: int, rank: str = "rank") -> DataFrame:
    """The best k rows with a 1-based rank (ties must be broken by ``order``)."""
    top = df.orderBy(*order).limit(k)
    return top.withColumn(rank, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_k_per_group(df: DataFrame, keys: list[str], order: list[Column], k: int,
                    rank: str = "rank") -> DataFrame:
    """The best k rows of every group with a 1-based rank.

    Planned as a window with a group limit: Spark pushes the limit below the
    shuffle (``WindowGroupLimit``) so each task forwards at most k rows per group.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return (df.withColumn(rank, F.row_number().over(w).cast("int"))
            .where(F.col(rank) <= k))


def priority_sort(df: DataFrame, first: Column, keys: list[Column | str],
                  position: str = "pos") -> DataFrame:
    """Rows satisfying ``first`` come first, each part sorted by ``keys``,
    with the 1-based position in that order."""
    return assign_ids(df, [first.desc()] + list(keys), out=position)


def keep_first(df: DataFrame, keys: list[str], order: list[Column], cols: list[str]) -> DataFrame:
    """The first row per key in ``order`` (ascending expressions, nulls as the
    expressions place them), carrying ``cols``.

    Implemented as ``min(struct(order..., cols...))`` per key; the struct
    compares field by field, and the aggregate is combined inside each task,
    so a key holding a third of all rows still shuffles one row per task.
    """
    fields = [o.alias(f"_o{i}") for i, o in enumerate(order)] + [F.col(c).alias(c) for c in cols]
    best = df.groupBy(*keys).agg(F.min(F.struct(*fields)).alias("_best"))
    return best.select(*keys, *[F.col(f"_best.{c}").alias(c) for c in cols])


def nulls_last(col: Column | str) -> Column:
    """A sort key that places nulls after every value in ascending order."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isNull()


def assign_ids(df: DataFrame, order: list[Column | str], out: str = "id", start: int = 1) -> DataFrame:
    """Consecutive ids ``start, start+1, ...`` in ``order`` with no gaps or repeats.

    The order must be total (end it with a unique column). The rows are range
    partitioned and sorted by Spark, then materialized once in the shared
    checkpoint folder, so the partition sizes used for the offsets and the
    rows that get the ids are the same. Only one count per partition reaches
    the driver; the id is then ``offset[partition] + position in partition``.
    """
    mask = (1 << _POSITION_BITS) - 1
    ordered = (df.orderBy(*order)
               .withColumn("_pid", F.spark_partition_id())
               .withColumn("_pos", F.monotonically_increasing_id().bitwiseAND(F.lit(mask))))
    ordered = cut_lineage(ordered)
    sizes = sorted((r["_pid"], r["n"]) for r in
                   ordered.groupBy("_pid").agg(F.count(F.lit(1)).alias("n")).collect())
    if not sizes:
        return ordered.drop("_pid", "_pos").withColumn(out, F.lit(None).cast("bigint"))
    offsets, running = [0] * (sizes[-1][0] + 1), start
    for pid, n in sizes:
        offsets[pid] = running
        running += n
    before = F.get(F.lit(offsets), F.col("_pid"))
    return (ordered.withColumn(out, (before + F.col("_pos")).cast("bigint")).drop("_pid", "_pos"))
