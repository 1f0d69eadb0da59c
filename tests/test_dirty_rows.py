"""Dirty values that must not change, stop or hide a result. All rows are made up."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tamis.functions import cleaning as C
from tamis.operators import aggregate, relational, stats


def test_only_numbers_are_numbers(spark):
    rows = spark.createDataFrame([("12d",), ("nan",), ("Infinity",), ("1f",), (" 1.5 ",), ("-.5",), ("2e3",)], "t string")
    assert [r[0] for r in rows.select(C.to_double("t")).collect()] == [None, None, None, None, 1.5, -0.5, 2000.0]


def test_times_out_of_range_are_null(spark):
    rows = spark.createDataFrame([("1569427200000000",), ("0",)], "t string")
    got = [r[0] for r in rows.select(C.epoch_seconds("t").cast("long")).collect()]
    assert got == [None, 0]


def test_inactive_cutoff_is_utc(spark):
    from tamis.plans.people import AS_OF
    assert AS_OF == dt.datetime(2021, 1, 1, tzinfo=dt.timezone.utc)
    seen = spark.sql("SELECT timestamp_seconds(1577923199) AS s UNION ALL SELECT timestamp_seconds(1577923200)")
    assert sorted(r[0] for r in seen.select(C.inactive_since("s", AS_OF)).collect()) == [False, True]


def test_null_groups_have_totals(spark):
    rows = spark.createDataFrame([(None, 1), (None, 3), ("a", 2)], "g string, v int")
    got = aggregate.share_of_group(rows, ["g"], "v").where("g IS NULL").collect()
    assert sorted(r.pct for r in got) == [25.0, 75.0] and {r.group_total for r in got} == {4}
    bins = stats.histogram(rows, F.col("v"), bins=2, by=["g"]).where("g IS NULL").collect()
    assert sum(r.n for r in bins) == 2


def test_division_by_nothing_keeps_every_key(spark):
    facts = spark.createDataFrame([(1, None), (2, None), (None, None)], "k int, i int")
    none = facts.where("i IS NOT NULL")
    assert {r.k for r in relational.divide(none, none, "k", "i", facts).collect()} == {1, 2}
