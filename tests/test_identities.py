"""Connected records, merged contacts and mismatching countries. Records are made up for the tests."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tamis.operators.graph import shared_value_groups
from tamis.plans import people


def plain_groups(rows: list[tuple]) -> dict[int, tuple[int, int]]:
    """Lowest key and size of every row's group, by a union-find loop."""
    parent = {row[0]: row[0] for row in rows}

    def root(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    first = {}
    for key, *values in rows:
        for kind, value in enumerate(values):
            if value is not None:
                a, b = root(key), root(first.setdefault((kind, value), key))
                parent[max(a, b)] = min(a, b)
    sizes = defaultdict(int)
    for key in parent:
        sizes[root(key)] += 1
    return {key: (root(key), sizes[root(key)]) for key in parent}


@pytest.mark.parametrize("seed, spread", [(1, 400), (2, 3000), (3, 900)])
def test_groups_equal_a_union_find_loop(spark, seed, spread):
    rnd = random.Random(seed)
    pick = lambda: None if rnd.random() < 0.3 else str(rnd.randrange(spread))
    rows = [(k, pick(), "common" if seed == 2 and k % 3 == 0 else pick()) for k in rnd.sample(range(10_000), 900)]
    # A long chain: each row shares one value with the next.
    rows += [(20_000 + k, f"x{k // 2}", f"y{(k + 1) // 2}") for k in range(60)]
    df = spark.createDataFrame(rows, "row_no bigint, a string, b string")
    got = shared_value_groups(df, "row_no", [F.col("a"), F.col("b")]).collect()
    assert len(got) == len(rows)
    assert {r.row_no: (r.group, r.n_rows) for r in got} == plain_groups(rows)


def test_records_without_any_value_stay_alone(spark):
    df = spark.createDataFrame([(1, None), (2, None)], "row_no bigint, a string")
    assert sorted(map(tuple, shared_value_groups(df, "row_no", [F.col("a")]).collect())) == [(1, 1, 1), (2, 2, 1)]
    assert shared_value_groups(df.limit(0), "row_no", [F.col("a")]).count() == 0


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_people_equal_a_union_find_loop(spark, folder, request):
    base = request.getfixturevalue(folder)
    records = people._people(spark, base).select("row_no", F.nullif("id", F.lit("")), people.mailbox(), people.valid_phone())
    want = plain_groups([tuple(r) for r in records.collect()])
    got = people.people_identities(spark, base).collect()
    assert {r.row_no: (r.person, r.n_records) for r in got} == want and len(got) == len(want)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_merged_contacts_hold_every_record_once(spark, folder, request):
    base = request.getfixturevalue(folder)
    person = {r.row_no: r.person for r in people.people_identities(spark, base).collect()}
    fields = people._people(spark, base).select(
        "row_no", people.mailbox().alias("email"), people.valid_phone().alias("phone"), *people.contact_fields())
    records = defaultdict(list)
    for r in sorted(fields.collect(), key=lambda r: r.row_no):
        records[person[r.row_no]].append(r)
    got = people.merged_people(spark, base).collect()
    assert {r.person for r in got} == set(records) and len(got) == len(records)
    for r in got:
        own = records[r.person]
        assert r.n_records == len(own)
        for c in ("full_name", "gender", "age", "dollars", "registration", "country"):
            assert r[c] == next((x[c] for x in own if x[c] not in (None, "")), None)
        assert r.last_seen == max((x.last_seen for x in own if x.last_seen), default=None)
        for many, one in (("emails", "email"), ("phones", "phone")):
            assert r[many] == sorted({x[one] for x in own} - {None})


def test_mismatches_are_counted_whatever_the_distance(spark, tmp_path, odd):
    names = {r.country: r.country_name for r in spark.read.parquet(f"{odd}/country_ref.parquet").collect()}
    places = spark.read.parquet(f"{odd}/country_ref.parquet")
    near = people.nearest_countries(people._people(spark, odd), places).where("declared is not null").collect()
    want = defaultdict(lambda: [0, 0])
    for r in near:
        want[r.declared][0] += 1
        want[r.declared][1] += names[r.nearest] != r.declared
    got = people.people_country_mismatch(spark, odd, str(tmp_path / "out")).collect()
    assert {r.country: [r.n_people, r.n_mismatch] for r in got} == want
    assert all(r.pct_mismatch == pytest.approx(100 * r.n_mismatch / r.n_people) for r in got)
    assert spark.read.parquet(str(tmp_path / "out")).count() == sum(n for _, n in want.values())
