"""Wine ledger jobs: DuckDB checks at sf0.01 and the small textbook cases."""

from __future__ import annotations

import itertools

import pytest
from pyspark.sql import functions as F

from sql_checks import assert_matches_sql
from tamis.operators import relational as R
from tamis.plans import wine

ORACLE_CASES = [
    ("vintage_buyers", "VINTAGE_BUYERS_SQL"),
    ("clients_without_sale", "CLIENTS_WITHOUT_SALE_SQL"),
    ("clients_not_buying_vintage", "CLIENTS_NOT_BUYING_VINTAGE_SQL"),
    ("clients_only_recent", "CLIENTS_ONLY_RECENT_SQL"),
    ("clients_buying_every_cru", "CLIENTS_BUYING_EVERY_CRU_SQL"),
    ("clients_buying_both", "CLIENTS_BUYING_BOTH_SQL"),
    ("promote_big_buyers", "PROMOTE_BIG_BUYERS_SQL"),
    ("client_type_changes", "CLIENT_TYPE_CHANGES_SQL"),
    ("number_purchases", "NUMBER_PURCHASES_SQL"),
    ("region_vintage_totals", "REGION_VINTAGE_TOTALS_SQL"),
    ("popular_wines", "POPULAR_WINES_SQL"),
    ("place_share_of_region", "PLACE_SHARE_OF_REGION_SQL"),
    ("first_purchase", "FIRST_PURCHASE_SQL"),
    ("region_type_subtotals", "REGION_TYPE_SUBTOTALS_SQL"),
    ("merged_region_totals", "MERGED_REGION_TOTALS_SQL"),
    ("region_type_pivot", "REGION_TYPE_PIVOT_SQL"),
    ("normalize_wine_ledger", "NORMALIZE_WINE_LEDGER_SQL"),
    ("wine_relation", "WINE_RELATION_SQL"),
    ("client_relation", "CLIENT_RELATION_SQL"),
    ("rejoin_wine_relations", "REJOIN_WINE_RELATIONS_SQL"),
    ("wine_constraint_report", "WINE_CONSTRAINT_REPORT_SQL"),
    ("wine_fd_violations", "WINE_FD_VIOLATIONS_SQL"),
    ("wine_column_closure", "WINE_COLUMN_CLOSURE_SQL"),
    ("wine_key_check", "WINE_KEY_CHECK_SQL"),
    ("wine_discover_fds", "WINE_DISCOVER_FDS_SQL"),
    ("wine_superkeys", "WINE_SUPERKEYS_SQL"),
]


@pytest.mark.parametrize("query,sql", ORACLE_CASES)
def test_against_sql(spark, sf001, query, sql):
    assert_matches_sql(getattr(wine, query)(spark, sf001), getattr(wine, sql), sf001)


@pytest.mark.parametrize("query,sql", [c for c in ORACLE_CASES if c[0] in {
    "clients_not_buying_vintage", "number_purchases", "first_purchase", "place_share_of_region",
    "wine_fd_violations", "wine_column_closure", "wine_constraint_report", "client_type_changes"}])
def test_odd_rows(spark, odd, query, sql):
    assert_matches_sql(getattr(wine, query)(spark, odd), getattr(wine, sql), odd)


def _sales(spark):
    # (nb, nv, qte) purchases of wines 1 and 2 from 1980 and wine 3 from 1983.
    mill = {1: 1980, 2: 1980, 3: 1983}
    rows = [(1, 1, 60), (1, 2, 50), (2, 1, 5), (2, 1, 7), (2, 3, 1), (3, 3, 100), (5, 2, 4)]
    return spark.createDataFrame([(nb, nv, q, mill[nv]) for nb, nv, q in rows],
                                 "nb long, nv long, qte long, mill int")


def test_textbook_relational_questions(spark):
    sales = _sales(spark)
    clients = spark.createDataFrame([(i,) for i in range(1, 6)], "nb long")

    def ids(df):
        return sorted(r.nb for r in df.collect())

    assert ids(R.semi_join(clients, sales.where("mill = 1980"), ["nb"])) == [1, 2, 5]
    assert ids(R.anti_join(clients, sales, ["nb"])) == [4]
    assert ids(R.not_in(clients, sales.where("mill = 1980").select("nb"), "nb")) == [3, 4]
    with_null = sales.where("mill = 1980").select("nb").union(
        spark.createDataFrame([(None,)], "nb long"))
    assert ids(R.not_in(clients, with_null, "nb")) == []
    assert ids(R.not_in(clients, sales.limit(0).select("nb"), "nb")) == [1, 2, 3, 4, 5]
    assert ids(R.only_matching(sales, "nb", F.col("mill") == 1980)) == [1, 5]
    assert ids(R.divide(sales, sales.where("mill = 1980").select("nv"), "nb", "nv")) == [1]
    totals = sales.groupBy("nb").agg(F.sum("qte").alias("t")).where("t > 100")
    assert ids(totals) == [1]


def _fd_rows(spark):
    # Rows satisfying cru -> type and (type, client) -> remise only.
    return spark.createDataFrame(
        [("c1", "red", "u1", 5), ("c2", "red", "u1", 5), ("c1", "red", "u2", 10),
         ("c3", "white", "u1", 10), ("c3", "white", "u2", 10)],
        "cru string, type string, client string, remise int")


def _brute_force_keys(rows, cols):
    distinct = set(rows)
    n_all = len(distinct)
    idx = {c: i for i, c in enumerate(cols)}

    def n(s):
        return len({tuple(r[idx[c]] for c in s) for r in distinct})

    supers = [set(s) for k in range(1, len(cols) + 1) for s in itertools.combinations(cols, k)
              if n(s) == n_all]
    return sorted((sorted(s) for s in supers if not any(o < s for o in supers)),
                  key=lambda k: (len(k), k))


def test_candidate_keys_brute_force(spark, sf0001):
    df = wine.ledger(spark, sf0001).select(*wine.LEDGER_COLUMNS)
    rows = [tuple(r) for r in df.collect()]
    want = _brute_force_keys(rows, list(df.columns))
    got = [r.cols for r in wine.wine_candidate_keys(spark, sf0001).collect()]
    assert sorted(got) == sorted(want)


def test_promote_keeps_snapshot(spark, sf0001):
    current = wine.promote_big_buyers(spark, sf0001, table="t_client")
    old = spark.table("t_client_snapshot")
    changed = wine.client_type_changes(spark, sf0001).count()
    diff = current.exceptAll(old).count()
    assert diff == changed
    assert spark.table("t_client").count() == old.count()


def test_normalize_rejoins_to_ledger(spark):
    # Invented ledger rows that satisfy every intended dependency.
    cols = ("line_no long, nv long, cru string, degre double, mill int, dates string, lieu string, "
            "qte long, nb long, nom string, prenom string, type string, region string")
    wines = {1: ("Cru A", 12.0, 1980), 2: ("Cru B", 13.5, 1990)}
    clients = {7: ("Nom7", "P7", "petit"), 8: ("Nom8", None, "gros")}
    places = {"Lieu1": "Reg1", "Lieu2": "Reg2"}
    sales = [(1, 7, "2020-01-01", "Lieu1", 5), (1, 7, "2020-01-01", "Lieu1", 5),
             (2, 8, "2020-02-01", "Lieu2", None), (2, 7, "2020-03-01", "Lieu1", 3),
             (None, 7, "2020-04-01", "Lieu2", 1)]
    rows = []
    for i, (nv, nb, d, lieu, q) in enumerate(sales, start=1):
        w = wines.get(nv, ("Cru X", 11.0, 2000))
        c = clients[nb]
        rows.append((i, nv, *w, d, lieu, q, nb, *c, places[lieu]))
    led = spark.createDataFrame(rows, cols)
    rel = wine.relations(led)
    joined = R.natural_join(R.natural_join(R.natural_join(rel["sale"], rel["wine"]), rel["client"]),
                            rel["place"]).select(*wine.LEDGER_COLUMNS)
    want = (led.where("nv IS NOT NULL AND nb IS NOT NULL AND dates IS NOT NULL AND lieu IS NOT NULL")
            .select(*wine.LEDGER_COLUMNS).distinct())
    assert sorted(joined.collect()) == sorted(want.collect())


def test_place_shares_sum_to_100(spark, sf001):
    out = wine.place_share_of_region(spark, sf001)
    sums = out.where("qte_region <> 0").groupBy("region").agg(F.sum("pct").alias("s")).collect()
    assert sums and all(abs(r.s - 100.0) < 1e-9 for r in sums)
