"""Contact cleaning, nearest capitals, address blocks, currencies and terms."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from sql_checks import assert_matches_sql
from tamis.functions import cleaning as C
from tamis.functions.geo import ipv4_number
from tamis.operators import relational as R
from tamis.plans import people, products

PEOPLE = ["clean_people", "people_activity_phone", "money_by_country", "check_people_country",
          "people_round_trip"]
PRODUCTS = ["ip_country", "infer_currency", "clean_products", "capital_pair_distances",
            "closest_capital_pairs", "decode_block_countries", "products_stated_first"]
CASES = [(people, q) for q in PEOPLE] + [(products, q) for q in PRODUCTS]


@pytest.mark.parametrize("mod,query", CASES, ids=[q for _, q in CASES])
def test_against_sql(spark, sf001, mod, query):
    assert_matches_sql(getattr(mod, query)(spark, sf001), getattr(mod, query.upper() + "_SQL"), sf001)


@pytest.mark.parametrize("mod,query", CASES, ids=[q for _, q in CASES])
def test_odd_rows(spark, odd, mod, query):
    assert_matches_sql(getattr(mod, query)(spark, odd), getattr(mod, query.upper() + "_SQL"), odd)


def test_money_and_numbers(spark):
    df = spark.createDataFrame([("$55.18", "1.5", "60"), ("€32,99", "trente", None),
                                ("€12.60", "", "7"), ("12", None, "x")],
                               "money string, age string, n string")
    rows = df.select(C.parse_dollars("money").alias("d"), C.to_int_part("age").alias("a"),
                     C.to_int_part("n", default=2).alias("n")).collect()
    assert [round(r.d, 6) if r.d is not None else None for r in rows] == [55.18, 36.289, 13.86, None]
    assert [r.a for r in rows] == [1, None, None, None]
    assert [r.n for r in rows] == [60, 2, 7, 2]


def test_email_rules(spark):
    # Made-up addresses for the test.
    df = spark.createDataFrame([("a.b+promo@mail.example.com",), ("nobody@localhost",), (None,),
                                ("Ann.Lee@Example.ORG",)], "e string")
    rows = df.select(C.email_is_valid("e").alias("ok"), C.canonical_email("e").alias("c")).collect()
    assert [r.ok for r in rows] == [True, False, False, True]
    assert rows[0].c == "a.b@mail.example.com" and rows[3].c == "Ann.Lee@Example.ORG"


def test_phone_rules(spark):
    df = spark.createDataFrame([("0612345678",), ("06 12 34 56 78",), ("1234567",), ("",),
                                ("0712345678\n",)], "p string")
    got = [(r.ok, r.m) for r in df.select(C.phone_is_valid("p").alias("ok"),
                                          C.is_mobile("p").alias("m")).collect()]
    assert [g[0] for g in got] == [True, False, False, False, False]
    assert got[0][1] is True


def test_ipv4_rules(spark):
    df = spark.createDataFrame([("1.2.3.4",), ("256.1.1.1",), ("1.2.3",), (" 1.2.3.4",),
                                ("001.002.003.004",), ("::1",)], "ip string")
    got = [r.n for r in df.select(ipv4_number("ip").alias("n")).collect()]
    assert got == [16909060, None, None, None, 16909060, None]


def test_decode_fails_on_unknown_code(spark):
    blocks = spark.createDataFrame([(1, "FR"), (2, "ZZ"), (3, "NA"), (4, "QQ")],
                                   "block_id long, country string")
    ref = spark.createDataFrame([("FR", "France"), ("NA", "Namibia")],
                                "country string, country_name string")
    with pytest.raises(R.UnknownCodeError, match="ZZ"):
        R.decode(blocks, "country", ref, "country", "country_name", order=["block_id"])
    ok = R.decode(blocks.where("block_id IN (1, 3)"), "country", ref, "country", "country_name")
    assert sorted(r.country_name for r in ok.collect()) == ["France", "Namibia"]


def test_terms_whole_words(spark):
    df = spark.createDataFrame([("Contains: sugar, candy, milk and  MILK",), (None,)], "infos string")
    from tamis.functions.text import strip_terms
    rows = df.select(F.array_sort(F.array_distinct(strip_terms("infos", ",:", products.INGREDIENT_STOP_TERMS)))
                     .alias("t")).collect()
    assert rows[0].t == ["candy", "milk", "sugar"] and rows[1].t is None


def test_product_term_flags(spark, sf001):
    got = {}
    for r in products.product_term_flags(spark, sf001).collect():
        got.setdefault(r.product_id, set()).update([r.term] if r.term is not None else [])
    assert got == {r.product_id: set(r.terms) for r in products.clean_products(spark, sf001).collect()}


def test_terms_have_no_limit(spark):
    from tamis.operators.text import term_flags, term_rows
    df = spark.range(3000).selectExpr("id", "array(concat('t', id), 'all') AS t")
    assert term_rows(df, "t", ["id"]).select("term").distinct().count() == 3001
    row = term_flags(df.where("id = 5"), "t", ["id"], ["t5", "t6"]).first()
    assert row.t5 and not row.t6
