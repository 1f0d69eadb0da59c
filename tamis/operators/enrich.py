"""Enrichment joins: address ranges, nearest reference point, currencies.

Range and nearest-point lookups are not equi-joins. Address ranges are
cut into disjoint pieces per /16 block, which makes the lookup one equi-join
on that block plus a ``between`` test. The nearest point is found
exactly by a cell join in widening squares.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tamis.functions.geo import haversine_km
from tamis.session import cut_lineage

BLOCK_BITS = 16
CELL_BITS = 6
CELL = 1 << CELL_BITS


def range_lookup(df: DataFrame, value: str, ranges: DataFrame, lo: str, hi: str,
                 payload: list[str], tie: str, out_prefix: str = "") -> DataFrame:
    """For each row, the payload of the range ``lo <= value <= hi`` with the smallest ``tie``.

    Rows with a null value or no matching range get nulls. The ranges are first
    cut into disjoint pieces, each with the payload of its winning range. A row
    is compared with the pieces of its block of 2^16 values or, where a block has
    more than 64, with those of its 64 values, so with 65 at most.
    """
    pieces = cut_lineage(disjoint_pieces(ranges, lo, hi, payload, tie))
    crowded = pieces.groupBy("_blk").agg((F.count(F.lit(1)) > CELL).alias("_crowded"))
    pieces = pieces.join(crowded, "_blk").select("*", *[F.col(f"_best.{p}").alias(out_prefix + p) for p in payload]).drop("_best")
    cells = F.sequence(F.shiftright("_from", CELL_BITS), F.shiftright("_to", CELL_BITS))
    keyed = pieces.select("_from", "_to", *[out_prefix + p for p in payload], F.explode(F.when(
        F.col("_crowded"), F.transform(cells, lambda c: F.struct(F.lit(True).alias("_fine"), c.alias("_key")))).otherwise(
        F.array(F.struct(F.lit(False).alias("_fine"), F.col("_blk").alias("_key"))))).alias("_at")).select("*", "_at.*").drop("_at")
    blocks = crowded.select(F.col("_blk").alias("_own"), "_crowded")
    # Rows without a value are spread over keys that no block has.
    apart = -1 - F.pmod(F.monotonically_increasing_id(), F.lit(997))
    own = (df.withColumn("_own", F.coalesce(F.shiftright(F.col(value), BLOCK_BITS), apart)).join(blocks, "_own", "left")
           .withColumn("_cell", F.when(F.col("_crowded"), F.shiftright(F.col(value), CELL_BITS)).otherwise(F.col("_own"))))
    inside = ((F.col("_cell") == F.col("_key")) & (F.coalesce("_crowded", F.lit(False)) == F.col("_fine"))
              & F.col(value).between(F.col("_from"), F.col("_to")))
    return own.join(keyed, inside, "left").drop("_own", "_crowded", "_cell", "_key", "_fine", "_from", "_to")


def disjoint_pieces(ranges: DataFrame, lo: str, hi: str, payload: list[str], tie: str) -> DataFrame:
    """The ranges as pieces that don't overlap: ``_blk``, ``_from``, ``_to`` and ``_best``, the winner's payload.

    A new piece can only begin where a range begins or after one ends, and the
    winner at its first value wins the whole piece. To find it without comparing
    all edges with all ranges, every range is split into at most 32 spans whose sizes
    are powers of two and whose starts are multiples of them. A value lies in one
    possible span of each size, so an edge needs 17 lookups.
    """
    first = F.shiftleft("_blk", BLOCK_BITS)
    cut = (ranges.select(lo, hi, tie, *payload).where(F.col(lo) <= F.col(hi))
           .withColumn("_blk", F.explode(F.sequence(F.shiftright(F.col(lo), BLOCK_BITS),
                                                    F.shiftright(F.col(hi), BLOCK_BITS))))
           .withColumn("_lo", F.greatest(F.col(lo), first))
           .withColumn("_end", F.least(F.col(hi) + 1, first + (1 << BLOCK_BITS))))
    # Spans of each size that start or end the range where the next larger size can't.
    spans = F.expr(f"""filter(transform(sequence(0, {BLOCK_BITS}), k -> struct(
        k AS size, (_lo + shiftleft(1L, k) - 1) div shiftleft(1L, k) AS low, _end div shiftleft(1L, k) AS top)),
        x -> x.low < x.top)""")
    ends = F.flatten(F.transform(spans, lambda x: F.filter(F.array(
        F.when((x["low"] % 2 == 1) | (x["size"] == BLOCK_BITS), F.struct(x["size"].alias("size"), x["low"].alias("span"))),
        F.when((x["top"] % 2 == 1) & (x["low"] + x["low"] % 2 < x["top"]) & (x["size"] < BLOCK_BITS),
               F.struct(x["size"].alias("size"), (x["top"] - 1).alias("span")))), lambda y: y.isNotNull())))
    best = F.min(F.struct(F.col(tie).alias("_t"), *payload)).alias("_best")
    winners = cut.withColumn("_s", F.explode(ends)).groupBy("_s.size", "_s.span").agg(best)
    edges = cut.select("_blk", F.explode(F.array("_lo", "_end")).alias("_from")).distinct()
    next_edge = F.lead("_from").over(Window.partitionBy("_blk").orderBy("_from"))
    edges = edges.withColumn("_to", next_edge - 1).where("_to is not null")
    looked_up = edges.withColumn("size", F.explode(F.sequence(F.lit(0), F.lit(BLOCK_BITS)))).withColumn(
        "span", F.expr("_from div shiftleft(1L, size)"))
    return looked_up.join(winners, ["size", "span"]).groupBy("_blk", "_from", "_to").agg(F.min("_best").alias("_best"))


def nearest_point(df: DataFrame, lat: str, lon: str, places: DataFrame, key: str,
                  place_lat: str, place_lon: str, distance: str = "distance_km",
                  nearest: str = "nearest", cell: float | None = None) -> DataFrame:
    """Each row with its nearest place (ties: the smaller key) and the distance; nulls without any.

    Places are keyed by cells of ``cell`` degrees, by default so wide that each
    holds about one place. Round i joins every
    unresolved point with the places in the square of cells reaching
    2^i cells around its own (longitudes wrap at the date line). A point is
    resolved when its best distance is below a lower bound for every place
    outside the square: R times the latitude margin, and for the longitude
    margin 2R asin(cos(phi_max) sin(margin / 2)), with phi_max the largest
    absolute latitude the square touches, so high latitudes widen the search
    instead of giving wrong answers. Each round's results are checkpointed.
    """
    n_lon = max(1, int(360.0 / (cell or max(0.1, math.sqrt(360.0 * 180.0 / max(1, places.count()))))))
    cell = 360.0 / n_lon
    n_lat = int(math.ceil(180.0 / cell))
    R_KM = 6371.0
    pl = cut_lineage(places.select(
        F.col(key).alias("_k"), F.col(place_lat).alias("_pla"), F.col(place_lon).alias("_plo"))
        .withColumn("_ci", F.least(F.floor((F.col("_pla") + 90.0) / cell), F.lit(n_lat - 1)).cast("int"))
        .withColumn("_cj", F.pmod(F.floor((F.col("_plo") + 180.0) / cell).cast("int"), F.lit(n_lon))))
    base = cut_lineage(df.withColumn("_row", F.monotonically_increasing_id()))
    pending = base.select("_row", F.col(lat).alias("_la"), F.col(lon).alias("_lo")).where(
        F.col("_la").isNotNull() & F.col("_lo").isNotNull())
    found, span = [], 1
    while True:
        whole_lon = 2 * span + 1 >= n_lon
        whole_lat = span * cell >= 180.0
        dj = F.sequence(F.lit(0), F.lit(n_lon - 1)) if whole_lon else F.sequence(F.lit(-span), F.lit(span))
        cells = (pending
                 .withColumn("_di", F.explode(F.sequence(F.lit(-span), F.lit(span))))
                 .withColumn("_ci", F.least(F.floor((F.col("_la") + 90.0) / cell), F.lit(n_lat - 1)).cast("int") + F.col("_di"))
                 .where((F.col("_ci") >= 0) & (F.col("_ci") < n_lat))
                 .withColumn("_dj", F.explode(dj))
                 .withColumn("_cj", F.col("_dj") if whole_lon else F.pmod(
                     F.floor((F.col("_lo") + 180.0) / cell).cast("int") + F.col("_dj"), F.lit(n_lon))))
        scored = cells.join(pl, ["_ci", "_cj"]).select(
            "_row", F.struct(haversine_km("_la", "_lo", "_pla", "_plo").alias("d"),
                             F.col("_k").alias("k")).alias("_c"))
        best = scored.groupBy("_row").agg(F.min("_c").alias("_b"))
        margin = math.radians(span * cell)
        lat_bound = F.lit(float("inf") if whole_lat else R_KM * margin)
        phi_max = F.least(F.abs(F.col("_la")) + F.lit((span + 1) * cell), F.lit(90.0))
        lon_bound = (F.lit(float("inf")) if whole_lon else
                     F.lit(2 * R_KM) * F.asin(F.cos(F.radians(phi_max)) * F.lit(math.sin(margin / 2))))
        judged = cut_lineage(pending.join(best, "_row", "left").withColumn(
            "_ok", (F.col("_b.d") < F.least(lat_bound, lon_bound))
            | (F.lit(whole_lon and whole_lat) & F.col("_b").isNotNull())))
        found.append(judged.where("_ok").select("_row", F.col("_b.d").alias(distance),
                                                 F.col("_b.k").alias(nearest)))
        pending = judged.where("NOT _ok OR _ok IS NULL").select("_row", "_la", "_lo")
        if whole_lon and whole_lat or pending.isEmpty():
            break
        span *= 2
    hits = found[0]
    for f in found[1:]:
        hits = hits.unionByName(f)
    return base.join(hits, "_row", "left").drop("_row")


def pair_distances(places: DataFrame, key: str, lat: str, lon: str,
                   a: str = "a", b: str = "b", distance: str = "distance_km") -> DataFrame:
    """Distance once per unordered pair of distinct places (``a < b``).

    The output is quadratic in the number of places by definition, so the
    places are selected first.
    """
    left = places.select(F.col(key).alias(a), F.col(lat).alias("_la1"), F.col(lon).alias("_lo1"))
    right = places.select(F.col(key).alias(b), F.col(lat).alias("_la2"), F.col(lon).alias("_lo2"))
    pairs = left.join(right, F.col(a) < F.col(b))
    return pairs.select(a, b, haversine_km("_la1", "_lo1", "_la2", "_lo2").alias(distance))


def first_of_list(arr: Column) -> Column:
    """First element of an array, null when the array is null or empty."""
    return F.get(arr, 0)


def convert_amount(df: DataFrame, amount: str, currency: str, rates: DataFrame,
                   rate_currency: str, rate: str, out: str) -> DataFrame:
    """Amount divided by the currency's rate (units per base unit); null when
    the currency has no rate."""
    r = rates.select(F.col(rate_currency).alias("_cur"), F.col(rate).alias("_rate"))
    joined = df.join(r, F.col(currency) == F.col("_cur"), "left")
    return joined.withColumn(out, F.try_divide(F.col(amount), F.col("_rate"))).drop("_cur", "_rate")
