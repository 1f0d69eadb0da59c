"""Quantiles, histograms, kernel densities, correlations and fitted lines.

Everything is one or two aggregations over the data. Only scalars (counts,
bounds, one quantile) or fixed-size results (a grid, a matrix of a few
columns) reach the driver.
"""

from __future__ import annotations

import math
from fractions import Fraction
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tamis.operators.relational import join_groups
from tamis.session import cut_lineage


def rank_for(q: float, n: int) -> int:
    """Smallest rank r (1-based) with r >= q * n, in exact arithmetic."""
    frac = Fraction(q).limit_denominator(10 ** 9)
    return max(1, math.ceil(frac * n))


def exact_quantile(df: DataFrame, col: str, q: float) -> tuple[int, object]:
    """``(n, v)``: n non-null values and the smallest v with at least q*n values <= v.

    Values are counted per distinct value (combined per task), range
    partitioned and sorted by Spark; one count per partition tells which
    partition holds rank r, and only that partition is scanned for it. No
    partition or group is collected.
    """
    counts = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("_n"))
    ordered = cut_lineage(counts.orderBy(col).withColumn("_pid", F.spark_partition_id()))
    sizes = sorted((r["_pid"], r["s"]) for r in
                   ordered.groupBy("_pid").agg(F.sum("_n").alias("s")).collect())
    n = sum(s for _, s in sizes)
    if n == 0:
        return 0, None
    r = rank_for(q, n)
    before = 0
    for pid, s in sizes:
        if before + s >= r:
            part = ordered.where(F.col("_pid") == pid)
            w = Window.partitionBy("_pid").orderBy(col).rowsBetween(Window.unboundedPreceding, 0)
            hit = (part.withColumn("_cum", F.sum("_n").over(w) + F.lit(before))
                   .where(F.col("_cum") >= r).orderBy(col).select(col).first())
            return n, hit[0]
        before += s
    raise AssertionError("rank beyond the counted values")


def approx_quantile(df: DataFrame, col: str, q: float, accuracy: int = 10_000) -> tuple[int, object]:
    """``(n, v)`` with v a data value whose rank is within n/accuracy of q*n.

    Greenwald-Khanna summaries merged across tasks (``percentile_approx``):
    memory per task is fixed, whatever the input size.
    """
    row = df.where(F.col(col).isNotNull()).agg(
        F.count(F.lit(1)).alias("n"), F.percentile_approx(col, q, accuracy).alias("v")).first()
    return row["n"], row["v"]


def trim_upper_quantile(df: DataFrame, col: str, q: float = 0.95, exact: bool = True
                        ) -> tuple[DataFrame, int, object]:
    """Rows with ``0 < col < quantile``; the quantile is taken before trimming."""
    n, cut = (exact_quantile if exact else approx_quantile)(df, col, q)
    if cut is None:
        return df.limit(0), n, None
    return df.where((F.col(col) > 0) & (F.col(col) < F.lit(cut))), n, cut


def histogram(df: DataFrame, col: Column, by: list[str], bins: int = 20, value: str = "x"
              ) -> DataFrame:
    """Equal-width histogram of ``col`` per group, every bin present.

    Returns ``(*by, bin, bin_lo, bin_hi, n, density)``; the last bin also
    holds the maximum, a group with one distinct value has every row in bin 1,
    and density is n / (rows x width), null for zero width.
    """
    data = df.select(*by, col.alias(value)).where(F.col(value).isNotNull())
    stats = data.groupBy(*by).agg(F.min(value).alias("_lo"), F.max(value).alias("_hi"),
                                  F.count(F.lit(1)).alias("_rows"))
    stats = stats.withColumn("_w", (F.col("_hi") - F.col("_lo")) / F.lit(float(bins)))
    if not by:
        data = data.withColumn("_all", F.lit(0))
        stats = stats.withColumn("_all", F.lit(0))
        by = ["_all"]
        dropped = True
    else:
        dropped = False
    raw_bin = F.floor((F.col(value) - F.col("_lo")) / F.col("_w")).cast("int") + 1
    # One row per group: adaptive execution broadcasts it once measured.
    binned = join_groups(data, stats, by).withColumn(
        "bin", F.when(F.col("_w") == 0, F.lit(1)).otherwise(F.least(raw_bin, F.lit(bins))))
    counts = binned.groupBy(*by, "bin").agg(F.count(F.lit(1)).alias("n"))
    grid = stats.withColumn("bin", F.explode(F.sequence(F.lit(1), F.lit(bins))))
    out = join_groups(grid, counts, by + ["bin"], "left")
    if dropped:
        by = []
    return out.select(
        *by, "bin",
        (F.col("_lo") + (F.col("bin") - 1) * F.col("_w")).alias("bin_lo"),
        (F.col("_lo") + F.col("bin") * F.col("_w")).alias("bin_hi"),
        F.coalesce(F.col("n"), F.lit(0)).alias("n"),
        F.when(F.col("_w") == 0, F.lit(None).cast("double"))
        .otherwise(F.coalesce(F.col("n"), F.lit(0)) / (F.col("_rows") * F.col("_w")))
        .alias("density"))


def kernel_density(df: DataFrame, col: Column, points: int = 50, value: str = "x") -> DataFrame:
    """Gaussian kernel density on ``points`` evenly spaced grid points from the
    minimum to the maximum, bandwidth s * n^(-1/5) (Silverman's rule of thumb
    without the constant; s the sample standard deviation).

    The grid is generated per row (``explode(sequence)``) and summed per point
    with map-side combining, so there is no join; null densities when s is 0.
    """
    data = df.select(col.alias(value)).where(F.col(value).isNotNull())
    st = data.agg(F.count(F.lit(1)).alias("n"), F.stddev_samp(value).alias("s"),
                  F.min(value).alias("lo"), F.max(value).alias("hi")).first()
    spark = df.sparkSession
    n, s, lo, hi = st["n"], st["s"], st["lo"], st["hi"]
    if not n:
        return spark.createDataFrame([], "point int, x double, density double")
    step = (hi - lo) / (points - 1) if points > 1 else 0.0
    g = F.lit(lo) + (F.col("point") - 1).cast("double") * F.lit(step)
    if s is None or s == 0 or math.isnan(s):
        grid = spark.range(1, points + 1).select(F.col("id").cast("int").alias("point"))
        return grid.select("point", g.alias("x"), F.lit(None).cast("double").alias("density"))
    h = s * n ** (-0.2)
    per_row = data.select(F.explode(F.sequence(F.lit(1), F.lit(points))).alias("point"), value)
    kern = F.exp(-F.pow((g - F.col(value)) / F.lit(h), 2) / 2)
    summed = per_row.groupBy("point").agg(F.sum(kern).alias("_k"))
    norm = F.lit(1.0 / (n * h * math.sqrt(2 * math.pi)))
    return summed.select(F.col("point").cast("int").alias("point"), g.alias("x"),
                         (F.col("_k") * norm).alias("density"))


def correlation_matrix(df: DataFrame, cols: list[str], a: str = "col_a", b: str = "col_b",
                       r: str = "r") -> DataFrame:
    """Pearson r for every ordered pair of columns (diagonal included), on rows
    where both are present; null with fewer than two such rows or zero variance.

    Each row is expanded into its column pairs (nulls dropped per pair) and
    grouped by pair with four moment aggregates, combined per task before the
    shuffle; the matrix is mirrored from the unordered pairs.
    """
    pairs = list(combinations_with_replacement(range(len(cols)), 2))
    expanded = df.select(F.explode(F.array(*[
        F.struct(F.lit(i).alias("_i"), F.lit(j).alias("_j"),
                 F.col(cols[i]).cast("double").alias("_x"), F.col(cols[j]).cast("double").alias("_y"))
        for i, j in pairs])).alias("_p")).select("_p.*")
    moments = (expanded.where(F.col("_x").isNotNull() & F.col("_y").isNotNull())
               .groupBy("_i", "_j")
               .agg(F.count(F.lit(1)).alias("_n"), F.var_pop("_x").alias("_vx"),
                    F.var_pop("_y").alias("_vy"), F.covar_pop("_x", "_y").alias("_c")))
    rval = F.when((F.col("_n") >= 2) & (F.col("_vx") > 0) & (F.col("_vy") > 0),
                  F.try_divide(F.col("_c"), F.sqrt(F.col("_vx") * F.col("_vy"))))
    names = F.array(*[F.lit(c) for c in cols])
    per_pair = moments.select("_i", "_j", rval.alias("_r"))
    all_pairs = df.sparkSession.createDataFrame(pairs, "_i int, _j int")
    full = all_pairs.join(per_pair, ["_i", "_j"], "left")
    both = full.select(F.explode(F.array(
        F.struct(F.col("_i").alias("_a"), F.col("_j").alias("_b"), F.col("_r").alias("_r")),
        F.struct(F.col("_j").alias("_a"), F.col("_i").alias("_b"), F.col("_r").alias("_r")))).alias("_e"))
    out = both.select("_e.*").dropDuplicates(["_a", "_b"])
    return out.select(F.element_at(names, F.col("_a") + 1).alias(a),
                      F.element_at(names, F.col("_b") + 1).alias(b), F.col("_r").alias(r))


def pearson(x: Column, y: Column) -> Column:
    """Pearson r over rows where both are present; null with fewer than two
    such rows or a zero variance. Built on central moments (``covar_pop``,
    ``var_pop``), which never divide by zero and stay accurate for large
    values."""
    both = x.isNotNull() & y.isNotNull()
    xb, yb = F.when(both, x), F.when(both, y)
    vx, vy = F.var_pop(xb), F.var_pop(yb)
    r = F.try_divide(F.covar_pop(xb, yb), F.sqrt(vx * vy))
    return F.when((F.count(xb) >= 2) & (vx > 0) & (vy > 0), r)


def fit_line(df: DataFrame, x: str, y: str) -> DataFrame:
    """Least-squares line ``y = intercept + slope * x`` with n and r squared
    (null slope and intercept when x has zero variance)."""
    both = F.col(x).isNotNull() & F.col(y).isNotNull()
    xd, yd = F.col(x).cast("double"), F.col(y).cast("double")
    stats = df.where(both).agg(
        F.count(F.lit(1)).alias("n"), F.covar_pop(xd, yd).alias("_c"),
        F.var_pop(xd).alias("_vx"), F.var_pop(yd).alias("_vy"),
        F.avg(xd).alias("_mx"), F.avg(yd).alias("_my"))
    slope = F.when(F.col("_vx") > 0, F.try_divide(F.col("_c"), F.col("_vx")))
    return stats.select(
        "n", slope.alias("slope"),
        (F.col("_my") - slope * F.col("_mx")).alias("intercept"),
        F.when((F.col("_vx") > 0) & (F.col("_vy") > 0),
               F.try_divide(F.col("_c") * F.col("_c"), F.col("_vx") * F.col("_vy"))).alias("r2"))
