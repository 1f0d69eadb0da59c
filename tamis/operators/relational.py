"""Relational operators: projections, filters, joins, semi/anti joins, division.

Joins are declared with the DataFrame API and planned by Catalyst. No side is
broadcast by hand: adaptive execution does so after it has measured a side.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def join_groups(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` in which null matches null, as it does in a grouping."""
    named = right.select(*[F.col(k).alias(f"_right_{k}") for k in keys],
                         *[c for c in right.columns if c not in keys])
    same = [F.col(k).eqNullSafe(F.col(f"_right_{k}")) for k in keys]
    return left.join(named, same, how).drop(*[f"_right_{k}" for k in keys])


def project(df: DataFrame, keep: Iterable[str | Column] | None = None,
            drop: Iterable[str] = (), rename: Mapping[str, str] | None = None) -> DataFrame:
    """Select, drop and rename columns."""
    out = df.select(*keep) if keep is not None else df
    if drop:
        out = out.drop(*drop)
    if rename:
        out = rename_columns(out, rename)
    return out


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Bulk rename from a data dictionary; names absent from ``df`` are ignored."""
    present = {k: v for k, v in mapping.items() if k in df.columns}
    return df.withColumnsRenamed(present) if present else df


def filter_in(df: DataFrame, col: str, values: Iterable) -> DataFrame:
    """Rows whose column is in a literal list (pushed to the Parquet scan)."""
    return df.where(F.col(col).isin(list(values)))


def drop_missing(df: DataFrame, subset: Iterable[str] | None = None) -> DataFrame:
    """Rows with no null in ``subset`` (every column when omitted)."""
    return df.dropna(how="any", subset=list(subset) if subset is not None else None)


def filter_text(df: DataFrame, col: str, pattern: str, mode: str = "contains",
                negate: bool = False) -> DataFrame:
    """Prefix (case-insensitive ``LIKE 'p%'``), substring, or unanchored regex filter."""
    c = F.col(col)
    if mode == "prefix":
        cond = c.ilike(pattern.replace("%", "\\%").replace("_", "\\_") + "%")
    elif mode == "contains":
        cond = c.contains(pattern)
    elif mode == "regex":
        cond = c.rlike(pattern)
    else:
        raise ValueError(f"unknown mode {mode!r}")
    return df.where(~cond if negate else cond)


def natural_join(left: DataFrame, right: DataFrame, how: str = "inner") -> DataFrame:
    """Join on every shared column name, keeping one copy of each."""
    shared = [c for c in left.columns if c in right.columns]
    return left.join(right, shared, how)


def semi_join(left: DataFrame, right: DataFrame, on: list[str]) -> DataFrame:
    """Left rows with at least one match; never repeats a left row."""
    return left.join(right.select(*on), on, "left_semi")


def anti_join(left: DataFrame, right: DataFrame, on: list[str]) -> DataFrame:
    """Left rows with no match (null keys never match)."""
    return left.join(right.select(*on), on, "left_anti")


def not_in(left: DataFrame, right: DataFrame, key: str, right_key: str | None = None) -> DataFrame:
    """``left WHERE key NOT IN (SELECT right_key FROM right)`` with SQL null rules.

    One null on the right empties the result; a null left key survives only an
    empty right side. The two facts about the right side are scalars read on
    the driver, so the exclusion itself is an ordinary (hash) anti join rather
    than the nested-loop join Spark plans for a large null-aware subquery.
    """
    rk = right_key or key
    stats = right.agg(F.count(F.lit(1)).alias("n"),
                      F.count_if(F.col(rk).isNull()).alias("nulls")).first()
    if stats["n"] == 0:
        return left
    if stats["nulls"] > 0:
        return left.limit(0)
    keys = right.select(F.col(rk).alias(key)).distinct()
    return left.where(F.col(key).isNotNull()).join(keys, key, "left_anti")


def only_matching(facts: DataFrame, key: str, cond: Column) -> DataFrame:
    """Keys with a fact where ``cond`` is true and none where it is false.

    Facts where ``cond`` is null are ignored. One aggregation with partial
    (map-side) combining, so a key holding many facts costs nothing extra.
    """
    return (facts.where(F.col(key).isNotNull())
            .groupBy(key)
            .agg(F.count_if(cond).alias("_yes"), F.count_if(~cond).alias("_no"))
            .where((F.col("_yes") > 0) & (F.col("_no") == 0))
            .select(key))


def divide(facts: DataFrame, divisor: DataFrame, key: str, item: str,
           everyone: DataFrame | None = None) -> DataFrame:
    """Relational division: keys linked to every item of ``divisor``.

    Pairs are deduplicated (buying an item twice counts once) and kept only
    for divisor items, then counted per key against the divisor size, a scalar.
    An empty divisor returns every non-null key of ``everyone`` (default: of ``facts``).
    """
    items = divisor.select(item).where(F.col(item).isNotNull()).distinct()
    n_items = items.count()
    keys = facts.where(F.col(key).isNotNull())
    if n_items == 0:
        return (facts if everyone is None else everyone).select(key).where(F.col(key).isNotNull()).distinct()
    pairs = (keys.where(F.col(item).isNotNull()).select(key, item).distinct()
             .join(items, item, "left_semi"))
    return (pairs.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
            .where(F.col("_n") == n_items).select(key))


def having_all(df: DataFrame, key: str, col: str, values: list) -> DataFrame:
    """Keys that show every value of a literal list (several rows of one value
    never stand in for another)."""
    distinct_values = list(dict.fromkeys(values))
    return (df.where(F.col(key).isNotNull() & F.col(col).isin(distinct_values))
            .select(key, col).distinct()
            .groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
            .where(F.col("_n") == len(distinct_values)).select(key))


def changed_rows(old: DataFrame, new: DataFrame, keys: list[str], col: str,
                 old_name: str | None = None, new_name: str | None = None) -> DataFrame:
    """Rows matched on ``keys`` (null equals null) whose ``col`` differs, null-safe."""
    old_name = old_name or f"old_{col}"
    new_name = new_name or f"new_{col}"
    o = old.select(*[F.col(k).alias(f"_o_{k}") for k in keys], F.col(col).alias(old_name))
    n = new.select(*[F.col(k).alias(f"_n_{k}") for k in keys], F.col(col).alias(new_name))
    cond = None
    for k in keys:
        c = F.col(f"_o_{k}").eqNullSafe(F.col(f"_n_{k}"))
        cond = c if cond is None else cond & c
    joined = o.join(n, cond, "inner").where(~F.col(old_name).eqNullSafe(F.col(new_name)))
    return joined.select(*[F.col(f"_o_{k}").alias(k) for k in keys], old_name, new_name)


class UnknownCodeError(ValueError):
    """A code has no entry in the lookup table."""


def decode(df: DataFrame, col: str, lookup: DataFrame, code: str, label: str,
           out: str | None = None, on_missing: str = "raise",
           order: list[str] | None = None) -> DataFrame:
    """Replace codes with labels from a lookup table.

    ``on_missing='raise'`` fails, naming the first unknown code in ``order``
    (default: the code itself), before any row is returned; ``'null'`` keeps
    the row with a null label. Codes are compared exactly; a null code is not
    an unknown code and gets a null label.
    """
    out = out or label
    table = lookup.select(F.col(code).alias("_code"), F.col(label).alias(out))
    if on_missing == "raise":
        unknown = (df.where(F.col(col).isNotNull())
                   .join(table, F.col(col) == F.col("_code"), "left_anti")
                   .orderBy(*(order or [col])).select(col).limit(1).collect())
        if unknown:
            raise UnknownCodeError(f"unknown code {unknown[0][0]!r} in column {col!r}")
    joined = df.join(table, F.col(col) == F.col("_code"), "left")
    return joined.drop("_code")


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Append by column name, keeping duplicates and filling absent columns with null."""
    dfs = list(dfs)
    out = dfs[0]
    for d in dfs[1:]:
        out = out.unionByName(d, allowMissingColumns=True)
    return out
