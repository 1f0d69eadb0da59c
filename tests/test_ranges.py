"""Range lookups against brute force. Ranges are made up for the tests."""

from __future__ import annotations

import random

import pytest

from tamis.operators.enrich import range_lookup


@pytest.mark.parametrize("kind", ["overlapping", "dense", "wide"])
def test_lookup_equals_brute_force(spark, kind):
    rnd, ranges = random.Random(5), []
    for k in range(400):
        lo = rnd.randrange(0, 3000 if kind == "dense" else 300_000)
        ranges.append((k, lo, lo + rnd.choice([0, 0, 1, 5, 64, 700] if kind != "wide" else [0, 65_536, 200_000, 65_535]), f"c{k % 7}"))
    rnd.shuffle(ranges)
    ranges = [(k, lo, hi, c) for k, (_, lo, hi, c) in enumerate(ranges)]
    values = [rnd.randrange(0, 4000 if kind == "dense" else 600_000) for _ in range(1500)] + [r[1] for r in ranges] + [r[2] for r in ranges]
    rows = list(enumerate([*values, None]))
    got = range_lookup(spark.createDataFrame(rows, "id bigint, v bigint"), "v",
                       spark.createDataFrame(ranges, "block bigint, lo bigint, hi bigint, country string"), "lo", "hi", ["country"], "block")
    want = {k: next((c for _, lo, hi, c in ranges if v is not None and lo <= v <= hi), None) for k, v in rows}
    out = got.collect()
    assert len(out) == len(rows) and {r.id: r.country for r in out} == want


def test_many_single_values_in_one_block(spark):
    ranges = spark.range(60_000).selectExpr("id as block", "id as lo", "id as hi", "id % 10 as country")
    rows = spark.range(65_536).selectExpr("id", "id as v")
    got = range_lookup(rows, "v", ranges, "lo", "hi", ["country"], "block")
    assert got.where("country = id % 10").count() == 60_000 and got.where("country is null").count() == 5_536
