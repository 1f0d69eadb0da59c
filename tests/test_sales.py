"""The stored sales table, ledger repair and price history. Rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from sql_checks import assert_matches_sql, normalize
from tamis.plans import prices, sales, wine
from tamis.sources import catalog


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_monthly_load_against_sql(spark, folder, request):
    base = request.getfixturevalue(folder)
    assert_matches_sql(sales.monthly_sales_load(spark, base), sales.MONTHLY_SALES_LOAD_SQL, base)


def test_loading_again_adds_nothing_and_copies_stay(spark, odd):
    led = wine.ledger(spark, odd)
    early = led.where(sales.sale_date() < F.lit(dt.date(2019, 9, 1)))
    catalog.create_partitioned_table(spark, "sales_twice", sales.SALES_COLUMNS, "month")
    sales.load_sales(spark, "sales_twice", early)
    first = normalize(spark.table("sales_twice").collect())
    assert first
    catalog.snapshot(spark, spark.table("sales_twice"), "sales_copy")
    sales.load_sales(spark, "sales_twice", led)
    sales.load_sales(spark, "sales_twice", early)
    assert normalize(spark.table("sales_twice").collect()) == normalize(sales.distinct_sales(led).collect())
    assert normalize(spark.table("sales_copy").collect()) == first


def plain_repair(rows: list[dict]) -> dict[int, dict]:
    """Attributes by line after repair, by counting values per key in a loop."""
    same = lambda x: "nan" if x != x else x
    out = {r["line_no"]: dict(r) for r in rows}
    for key, columns in sales.ATTRIBUTES.items():
        for column in columns:
            seen = defaultdict(lambda: defaultdict(list))
            for r in rows:
                if r[key] is not None and r[column] is not None:
                    seen[r[key]][same(r[column])].append(r["line_no"])
            for r in rows:
                if values := seen.get(r[key]):
                    out[r["line_no"]][column] = min(values, key=lambda v: (-len(values[v]), min(values[v])))
    return out


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_repair_equals_a_counting_loop(spark, folder, request):
    led = wine.ledger(spark, request.getfixturevalue(folder))
    columns = [c for columns in sales.ATTRIBUTES.values() for c in columns]
    want = plain_repair([r.asDict() for r in led.collect()])
    before = {r.line_no: r for r in led.collect()}
    got = sales.repair_wine_ledger(spark, request.getfixturevalue(folder), "repaired_test").collect()
    changed = Counter()
    for r in got:
        own = {c: "nan" if r[c] != r[c] else r[c] for c in columns}
        assert own == {c: want[r.line_no][c] for c in columns}
        assert r.n_changed == sum(r[c] != before[r.line_no][c] and r[c] == r[c] for c in columns)
        changed[r.line_no] += r.n_changed
    assert len(got) == len(want)
    log = spark.table("repaired_test_log")
    assert Counter({r.line_no: r["count"] for r in log.groupBy("line_no").count().collect()}) == +changed
    again = sales.repair(spark.table("repaired_test"))
    assert again.where("n_changed > 0").count() == 0
    assert spark.table("repaired_test").columns == led.columns


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_price_history_against_sql(spark, folder, request):
    base = request.getfixturevalue(folder)
    assert_matches_sql(prices.listing_price_history(spark, base), prices.LISTING_PRICE_HISTORY_SQL, base)


def test_history_does_not_depend_on_the_order_of_days(spark):
    rnd = random.Random(2)
    rows = [(k % 4, f"2020-01-{rnd.randint(1, 12):02}", rnd.choice(["$10.00", "$1,020", "30"])) for k in range(60)]
    rows += [(1, "2020-02-30", "$5"), (1, "2020-1-3", "$5"), (1, "2020-01-03", "free"), (1, "2020-01-03", "$0.00"),
             (1, None, "$5"), (1, "2020-01-03", None)]
    scrapes = prices.scraped_prices(spark.createDataFrame(rows, "listing_id bigint, last_scraped string, price string")).cache()
    at_once = prices.take_in(spark.createDataFrame([], prices.HISTORY), scrapes)
    days = [r.day for r in scrapes.select("day").distinct().collect()]
    rnd.shuffle(days)
    catalog.drop_table(spark, "history_by_day")
    for part in (days[:1], days[1:2], days[2:5], days[5:], days[3:6]):
        prices.update_history(spark, "history_by_day", scrapes.where(F.col("day").isin(part)))
    assert normalize(spark.table("history_by_day").collect()) == normalize(at_once.collect())
    assert at_once.where("valid_to is null").count() == 4
