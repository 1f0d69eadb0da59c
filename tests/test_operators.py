"""Operators and column functions on small built rows, including odd ones."""

from __future__ import annotations

import datetime as dt
import math
import uuid
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tamis.functions import cleaning as C
from tamis.functions.geo import haversine_km
from tamis.operators import aggregate as A
from tamis.operators import enrich as E
from tamis.operators import graph as G
from tamis.operators import ordering as O
from tamis.operators import relational as R
from tamis.operators import stats as S
from tamis.sources import catalog


def test_filter_text_modes(spark):
    df = spark.createDataFrame([("Alpha",), ("alpine",), ("TOTAL x",), (None,)], "s string")
    assert [r.s for r in R.filter_text(df, "s", "al", "prefix").collect()] == ["Alpha", "alpine"]
    assert [r.s for r in R.filter_text(df, "s", "TOTAL", "contains", negate=True).collect()] == [
        "Alpha", "alpine"]
    assert [r.s for r in R.filter_text(df, "s", "p[hi]", "regex").collect()] == ["Alpha", "alpine"]


def test_take_top_and_priority(spark):
    df = spark.createDataFrame([(i, i % 3) for i in range(1, 11)], "id long, g long")
    assert [r.id for r in O.take_rows(df, 3, [F.col("id")], offset=2).collect()] == [3, 4, 5]
    top = O.top_k(df, [F.col("g").desc(), F.col("id").asc()], 3).collect()
    assert [(r.rank, r.id) for r in top] == [(1, 2), (2, 5), (3, 8)]
    pri = O.priority_sort(df.repartition(3), F.col("g") == 0, [F.col("id")]).orderBy("pos").collect()
    assert [r.id for r in pri] == [3, 6, 9, 1, 2, 4, 5, 7, 8, 10]
    assert [r.pos for r in pri] == list(range(1, 11))


def test_assign_ids_with_hot_value(spark):
    # A third of the rows share one sort value; ids stay consecutive and total.
    rows = [(i, 7 if i % 3 == 0 else i) for i in range(3000)]
    df = spark.createDataFrame(rows, "k long, v long").repartition(5)
    out = O.assign_ids(df, [F.col("v"), F.col("k")], out="id").collect()
    ids = sorted(r.id for r in out)
    assert ids == list(range(1, 3001))
    ordered = sorted(out, key=lambda r: (r.v, r.k))
    assert [r.id for r in ordered] == list(range(1, 3001))


def test_keep_first_nulls_last(spark):
    df = spark.createDataFrame([(1, None, 5), (1, dt.date(2020, 1, 2), 9), (1, dt.date(2020, 1, 2), 3),
                                (2, None, 4), (2, None, 1)], "k long, d date, line long")
    out = {r.k: (r.d, r.line) for r in O.keep_first(
        df, ["k"], [O.nulls_last("d"), F.col("d"), F.col("line")], ["d", "line"]).collect()}
    assert out == {1: (dt.date(2020, 1, 2), 3), 2: (None, 1)}


def test_union_rank_merge_pivot(spark):
    a = spark.createDataFrame([(1, "x")], "id long, a string")
    b = spark.createDataFrame([(2, 3.0)], "id long, b double")
    u = R.union_by_name([a, b]).orderBy("id").collect()
    assert [(r.id, r.a, r.b) for r in u] == [(1, "x", None), (2, None, 3.0)]
    parents = spark.createDataFrame([(1,), (2,), (3,)], "p long")
    kids = spark.createDataFrame([(1, 4.0), (1, 2.0), (2, None)], "p long, v double")
    ranked = {r.p: (r.n_children, r.mean_value) for r in A.rank_by_child_mean(parents, kids, "p", "v").collect()}
    assert ranked == {1: (2, 3.0), 2: (1, 0.0), 3: (0, 0.0)}
    df = spark.createDataFrame([("A", "x", 1), ("B", "y", 2), ("C", "x", 4)], "r string, t string, q long")
    merged = A.merge_categories(df, "r", {"A": "AB", "B": "AB"}).groupBy("r").agg(F.sum("q").alias("q"))
    assert {r.r: r.q for r in merged.collect()} == {"AB": 3, "C": 4}
    wide = {r.r: (r.x, r.y) for r in A.pivot(df, ["r"], "t", "q", ["x", "y"], "avg").collect()}
    assert wide == {"A": (1.0, None), "B": (None, 2.0), "C": (4.0, None)}
    long = A.unpivot(df.select("r", F.col("q").cast("double").alias("q"),
                               F.lit(1.0).alias("w")), ["r"], ["q", "w"], "m", "v")
    assert long.count() == 6


def test_subtotals_keep_null_label(spark):
    df = spark.createDataFrame([("R", "a", 1), ("R", None, 2), ("R", "TOTAL", 50), ("S", "a", None)],
                               "region string, type string, q long")
    got = {(r.region, r.type): r.q for r in A.with_subtotals(df, "region", "type", "q").collect()}
    assert got == {("R", "a"): 1, ("R", None): 2, ("R", "TOTAL"): 3, ("S", "a"): 0, ("S", "TOTAL"): 0}


def test_share_of_group_zero_total(spark):
    df = spark.createDataFrame([("R", 0), ("R", 0), ("S", 1), ("S", 3)], "g string, q long")
    got = sorted((r.g, r.pct) for r in A.share_of_group(df, ["g"], "q").collect())
    assert got == [("R", None), ("R", None), ("S", 25.0), ("S", 75.0)]


def test_division_and_both(spark):
    facts = spark.createDataFrame([(1, "a"), (1, "b"), (1, "b"), (2, "a"), (2, "a"), (3, None)],
                                  "k long, item string")
    assert sorted(r.k for r in R.divide(facts, facts.select("item"), "k", "item").collect()) == [1]
    empty = facts.limit(0).select("item")
    assert sorted(r.k for r in R.divide(facts, empty, "k", "item").collect()) == [1, 2, 3]
    assert sorted(r.k for r in R.having_all(facts, "k", "item", ["a", "b"]).collect()) == [1]


def test_changed_rows_null_safe(spark):
    old = spark.createDataFrame([(1, None, "a"), (2, "x", None), (3, "y", "b")], "k long, n string, t string")
    new = spark.createDataFrame([(1, None, "b"), (2, "x", "c"), (3, "y", "b")], "k long, n string, t string")
    got = sorted((r.k, r.old_t, r.new_t) for r in R.changed_rows(old, new, ["k", "n"], "t").collect())
    assert got == [(1, "a", "b"), (2, None, "c")]


def test_pair_distances_and_range_lookup(spark):
    places = spark.createDataFrame([("A", 0.0, 0.0), ("B", 0.0, 1.0), ("C", 10.0, 179.5), ("D", 10.0, -179.5)],
                                   "k string, lat double, lon double")
    pairs = E.pair_distances(places, "k", "lat", "lon").collect()
    assert len(pairs) == 6 and all(r.a < r.b for r in pairs)
    cd = next(r.distance_km for r in pairs if (r.a, r.b) == ("C", "D"))
    assert 100 < cd < 120
    blocks = spark.createDataFrame([(2, 0, 300000, "XX"), (1, 100, 200, "YY"), (3, 500, 600, "ZZ")],
                                   "block_id long, ip_from long, ip_to long, country string")
    items = spark.createDataFrame([(1, 150), (2, 250000), (3, 400), (4, None), (5, 700), (6, 400000)],
                                  "id long, ip long")
    got = {r.id: r.country for r in E.range_lookup(items, "ip", blocks, "ip_from", "ip_to",
                                                    ["country"], "block_id").collect()}
    assert got == {1: "YY", 2: "XX", 3: "XX", 4: None, 5: "XX", 6: None}


def test_nearest_point_ties_and_poles(spark):
    places = spark.createDataFrame([("B", 0.0, 10.0), ("A", 0.0, -10.0), ("N", 89.0, 0.0)],
                                   "k string, la double, lo double")
    pts = spark.createDataFrame([(1, 0.0, 0.0), (2, 89.5, 179.0)], "id long, lat double, lon double")
    got = {r.id: r.nearest for r in E.nearest_point(pts, "lat", "lon", places, "k", "la", "lo").collect()}
    assert got == {1: "A", 2: "N"}


def test_convert_amount_missing_rate(spark):
    df = spark.createDataFrame([(1, 10.0, "USD"), (2, 5.0, "XXX"), (3, None, "EUR")],
                               "id long, amount double, currency string")
    rates = spark.createDataFrame([("USD", 2.0), ("EUR", 1.0)], "currency string, per_eur double")
    got = {r.id: r.eur for r in E.convert_amount(df, "amount", "currency", rates, "currency",
                                                  "per_eur", "eur").collect()}
    assert got == {1: 5.0, 2: None, 3: None}


def test_statistics_edge_cases(spark):
    flat = spark.createDataFrame([(1.0, 2.0), (1.0, 3.0), (None, 4.0)], "x double, y double")
    line = S.fit_line(flat, "x", "y").first()
    assert line.n == 2 and line.slope is None and line.r2 is None
    corr = {(r.col_a, r.col_b): r.r for r in S.correlation_matrix(flat, ["x", "y"]).collect()}
    assert corr[("x", "y")] is None and corr[("y", "y")] == pytest.approx(1.0)
    hist = S.histogram(flat.where("x IS NOT NULL"), F.col("x"), [], 4).orderBy("bin").collect()
    assert [r.n for r in hist] == [2, 0, 0, 0] and hist[0].density is None
    dens = S.kernel_density(flat.where("x IS NOT NULL"), F.col("x"), 5).collect()
    assert len(dens) == 5 and all(r.density is None for r in dens)
    # A value held by a third of the rows decides the quantile exactly.
    skew = spark.createDataFrame([(5.0 if i % 3 == 0 else float(i),) for i in range(300)], "v double")
    values = sorted(r.v for r in skew.collect())
    n, q = S.exact_quantile(skew.repartition(7), "v", 0.3)
    assert n == 300 and q == values[math.ceil(0.3 * 300) - 1]


def test_thread_roots_cycle_terminates(spark):
    day = dt.date(2020, 1, 1)
    rows = [(1, None), (2, 1), (3, 4), (4, 3), (5, 2)]
    posts = spark.createDataFrame([(p, day, par) for p, par in rows],
                                  "post_id long, post_date date, parent_id long")
    roots = {r.post_id: r.root for r in G.thread_roots(posts).collect()}
    assert roots == {2: 1, 5: 1}


def test_haversine_known_distance(spark):
    d = spark.range(1).select(haversine_km(F.lit(48.86), F.lit(2.35), F.lit(51.51), F.lit(-0.13))
                              .alias("d")).first().d
    assert 340 < d < 345


def test_catalog_view_follows_new_version(spark):
    name = f"t_{uuid.uuid4().hex[:8]}"
    base = spark.createDataFrame([(1, "petit"), (2, "moyen")], "nb long, type string")
    catalog.create_table(spark, name, base, key=["nb"], not_null=["nb"])
    assert catalog.table_properties(spark, name)["tamis.key"] == "nb"
    catalog.snapshot(spark, spark.table(name), f"{name}_snap")
    catalog.create_view(spark, f"{name}_v", f"SELECT * FROM {name} WHERE type <> 'petit'")
    catalog.insert_rows(spark, name, spark.createDataFrame([(3, "gros")], "nb long, type string"))
    catalog.write_version(spark, name, spark.table(name).withColumn("type", F.lit("gros")))
    assert spark.table(f"{name}_v").count() == 3
    assert spark.table(f"{name}_snap").count() == 2
    assert catalog.table_properties(spark, name)["tamis.key"] == "nb"


def test_nearest_point_matches_brute_force(spark):
    import math
    import random
    rnd = random.Random(7)
    places = [(f"P{i:03d}", rnd.uniform(-89.9, 89.9), rnd.uniform(-180, 180)) for i in range(60)]
    places += [("P", 90.0, 0.0), ("Q1", 89.95, 10.0), ("Q2", -60.0, 179.9), ("Q3", -60.0, -179.9)]
    pts = [(i, rnd.uniform(-90, 90), rnd.uniform(-180, 180)) for i in range(80)]
    pts += [(100, 89.99, -170.0), (101, -60.0, 180.0), (102, -60.0, -180.0), (103, 0.0, 0.0)]
    gp = spark.createDataFrame(places, "k string, la double, lo double")
    gq = spark.createDataFrame(pts, "id long, lat double, lon double")

    def km(a, b, c, d):
        a, b, c, d = map(math.radians, (a, b, c, d))
        h = math.sin((c - a) / 2) ** 2 + math.cos(a) * math.cos(c) * math.sin((d - b) / 2) ** 2
        return 2 * 6371.0 * math.asin(math.sqrt(min(1.0, h)))

    for cell in (None, 5.0):
        got = {r.id: r.distance_km for r in
               E.nearest_point(gq, "lat", "lon", gp, "k", "la", "lo", cell=cell).collect()}
        assert got.keys() == {p[0] for p in pts}
        for i, la, lo in pts:
            assert abs(got[i] - min(km(la, lo, x, y) for _, x, y in places)) < 1e-3
    none = E.nearest_point(gq, "lat", "lon", gp.limit(0), "k", "la", "lo", cell=30.0)
    assert none.where("nearest IS NOT NULL").count() == 0 and none.count() == gq.count()


def test_more_column_functions(spark):
    df = spark.createDataFrame([("zi882 (Jo (Ann) Doe)", "$5.20", "11- Ile de France", "2019/09/25",
                                 "1569427200", "a bb ccc")],
                               "cell string, money string, region string, reg string, seen string, t string")
    login, name = C.split_handle("cell")
    r = df.select(login.alias("login"), name.alias("name"),
                  C.money_currency("money").alias("cur"),
                  C.money_currency(F.lit("12.5 usd")).alias("cur2"),
                  C.strip_pattern("region", r"^[0-9]+-\s*").alias("region"),
                  C.parse_time("reg").alias("reg"), C.parse_time("seen", None).alias("seen"),
                  C.map_array(F.split("t", " "), lambda w: F.length(w)).alias("lens"),
                  C.row_total(F.lit(1), F.lit(2), F.lit(3)).alias("tot"),
                  C.rate(F.lit(5), F.lit(0), 1e5).alias("zero")).first()
    assert (r.login, r.name, r.cur, r.cur2, r.region) == ("zi882", "Jo (Ann) Doe", "USD", "USD",
                                                          "Ile de France")
    assert str(r.reg) == "2019-09-25 00:00:00" and str(r.seen) == "2019-09-25 16:00:00"
    assert r.lens == [1, 2, 3] and r.tot == 6 and r.zero is None
    solo = spark.createDataFrame([("solo",)], "cell string")
    lg, nm = C.split_handle("cell")
    assert tuple(solo.select(lg, nm).first()) == ("solo", None)
    filled = C.fill_defaults(spark.createDataFrame([(None, None)], "a int, b string"),
                             {"a": 2, "b": "unknown"}).first()
    assert (filled.a, filled.b) == (2, "unknown")


def test_ml_wrappers(spark):
    from pyspark.ml.regression import LinearRegression
    from pyspark.ml.tuning import ParamGridBuilder
    from tamis.operators import ml as M
    rows = [(float(i), "a" if i % 2 else "b", 3.0 * i + (1.0 if i % 2 else 0.0)) for i in range(60)]
    df = spark.createDataFrame(rows, "x double, cat string, y double")
    idx = M.index_categories(df, ["cat"])
    enc = M.assemble(M.one_hot(idx, ["cat_idx"]), ["x", "cat_idx_vec"]).withColumnRenamed("y", "label")
    lin = LinearRegression(tol=1e-8).fit(enc)
    assert abs(lin.coefficients[0] - 3.0) < 1e-6
    pred = lin.transform(enc)
    assert M.rmse(pred) < 1e-6
    lr = LinearRegression(tol=1e-8, maxIter=100)
    grid = ParamGridBuilder().addGrid(lr.regParam, [0.0, 10.0]).build()
    errors = M.holdout_errors(lr, grid, enc, "x")
    assert errors[0] < 1e-6 < errors[1]
    assert M.holdout_errors(lr, grid, enc.limit(0), "x") == [float("inf")] * 2


@pytest.mark.parametrize("parts", [1, 3, 7])
def test_results_do_not_depend_on_partitions(spark, sf001, parts):
    posts = spark.read.parquet(f"{sf001}/posts.parquet").repartition(parts)
    follows = spark.read.parquet(f"{sf001}/follows.parquet").repartition(parts)
    base_posts = spark.read.parquet(f"{sf001}/posts.parquet")
    base_follows = spark.read.parquet(f"{sf001}/follows.parquet")
    assert sorted(G.most_liked(posts, follows).collect()) == sorted(
        G.most_liked(base_posts, base_follows).collect())
    led = spark.read.parquet(f"{sf001}/wine_purchases.parquet")
    order = [O.nulls_last("dates"), F.col("dates"), F.col("line_no")]
    a = O.keep_first(led.repartition(parts), ["nb"], order, ["line_no"]).collect()
    b = O.keep_first(led, ["nb"], order, ["line_no"]).collect()
    assert Counter(map(tuple, a)) == Counter(map(tuple, b))
    ids_a = O.assign_ids(led.select("line_no", "dates").repartition(parts), order, out="i").collect()
    ids_b = O.assign_ids(led.select("line_no", "dates"), order, out="i").collect()
    assert Counter(map(tuple, ids_a)) == Counter(map(tuple, ids_b))
