"""Grouping, subtotals, reshaping and per-group shares.

Every aggregate here is decomposable (sum, count, min, max, mean), so Spark
combines it inside each task before the shuffle; a group holding a third of
all rows sends one partial row per task, not its rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tamis.operators.relational import join_groups


def group_sum(df: DataFrame, keys: list[str], cols: Mapping[str, str] | list[str],
              count_as: str | None = None, zero_if_empty: bool = False) -> DataFrame:
    """Sums by key with SQL null rules: nulls are skipped, an all-null sum is null
    (0 with ``zero_if_empty``). ``cols`` maps input column to output name."""
    mapping = dict(cols) if isinstance(cols, Mapping) else {c: c for c in cols}
    aggs = []
    for src, name in mapping.items():
        s = F.sum(src)
        aggs.append((F.coalesce(s, F.lit(0)) if zero_if_empty else s).alias(name))
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    return df.groupBy(*keys).agg(*aggs)


def group_having(df: DataFrame, keys: list[str], aggs: list[Column], cond: Column) -> DataFrame:
    """Groups whose aggregates pass ``cond``."""
    return df.groupBy(*keys).agg(*aggs).where(cond)


def count_rows(df: DataFrame, col: str | None = None) -> DataFrame:
    """Row count and, for ``col``, its non-null count."""
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    if col:
        aggs.append(F.count(col).alias("n_non_null"))
    return df.agg(*aggs)


def with_subtotals(df: DataFrame, key: str, label_col: str, value: str,
                   label: str = "TOTAL", out: str | None = None) -> DataFrame:
    """Sum of ``value`` per (key, label_col) plus one labelled total row per key.

    Rows already carrying the label are removed first so totals are not
    counted twice. Built on ``ROLLUP`` with ``grouping()``, so a genuine null
    label stays distinct from the total row.
    """
    out = out or value
    clean = df.where(F.col(label_col).isNull() | (F.col(label_col) != F.lit(label)))
    rolled = (clean.rollup(key, label_col)
              .agg(F.coalesce(F.sum(value), F.lit(0)).alias(out),
                   F.grouping(key).alias("_gk"), F.grouping(label_col).alias("_gl"))
              .where(F.col("_gk") == 0))
    return rolled.select(
        key,
        F.when(F.col("_gl") == 1, F.lit(label)).otherwise(F.col(label_col)).alias(label_col),
        out)


def merge_categories(df: DataFrame, key: str, mapping: Mapping[str, str]) -> DataFrame:
    """Replace listed category values by their merged value; others pass through.

    The members disappear as categories of their own once rows are grouped.
    """
    if not mapping:
        return df
    m = F.create_map(*[x for kv in mapping.items() for x in (F.lit(kv[0]), F.lit(kv[1]))])
    return df.withColumn(key, F.coalesce(F.element_at(m, F.col(key)), F.col(key)))


def pivot(df: DataFrame, index: list[str], column: str, value: str, values: list,
          agg: str = "avg") -> DataFrame:
    """Long to wide: one column per listed value (other values ignored).

    Passing ``values`` avoids the extra job Spark runs to discover them.
    """
    fn = {"avg": F.avg, "mean": F.avg, "sum": F.sum, "min": F.min, "max": F.max,
          "count": F.count}[agg]
    return df.groupBy(*index).pivot(column, values).agg(fn(value))


def unpivot(df: DataFrame, ids: list[str], cols: list[str], var: str = "variable",
            value: str = "value") -> DataFrame:
    """Wide to long: one row per id row and listed column."""
    return df.unpivot(ids, cols, var, value)


def share_of_group(df: DataFrame, keys: list[str], col: str, total: str = "group_total",
                   pct: str = "pct") -> DataFrame:
    """Each row with its group's total and its percentage of it.

    Group totals are one aggregation joined back, not a window, so a hot group
    is not funnelled into one task: the totals table has one row per group,
    and adaptive execution broadcasts it once the aggregation has measured its
    real size (a large one stays a shuffled join with skew splitting). The
    percentage is null for a zero total.
    """
    totals = df.groupBy(*keys).agg(F.sum(col).alias(total))
    joined = join_groups(df, totals, keys, "left")
    return joined.withColumn(
        pct, F.try_divide(F.col(col) * F.lit(100.0), F.col(total).cast("double")))


def rank_by_child_mean(parents: DataFrame, children: DataFrame, key: str, value: str,
                       mean: str = "mean_value", count: str = "n_children") -> DataFrame:
    """Mean child value per parent, 0 when the parent has no (non-null) values."""
    stats = children.groupBy(key).agg(F.avg(value).alias(mean), F.count(F.lit(1)).alias(count))
    return (parents.select(key).distinct().join(stats, key, "left")
            .select(key, F.coalesce(F.col(count), F.lit(0)).cast("bigint").alias(count),
                    F.coalesce(F.col(mean), F.lit(0.0)).alias(mean)))


def distinct_rows(df: DataFrame, cols: Iterable[str] | None = None) -> DataFrame:
    """Distinct values of ``cols`` (or whole rows); null is a value."""
    return (df.select(*cols) if cols is not None else df).distinct()
