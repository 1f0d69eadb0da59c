"""Link, JSON and markup extraction from stored pages."""

from __future__ import annotations

import re

import pytest

from sql_checks import assert_matches_sql
from tamis.operators import graph as G


def _pages(spark, bodies, content_type="text/html"):
    return spark.createDataFrame(
        [(i, f"https://x.example/{i}", content_type, b) for i, b in enumerate(bodies, start=1)],
        "page_id long, url string, content_type string, body string")


def test_link_distance_small(spark):
    edges = spark.createDataFrame([("a", "b"), ("b", "c"), ("c", "t"), ("a", "c"), ("c", "a")],
                                  "src string, dst string")
    sources = spark.createDataFrame([("a",), ("b",), ("t",), ("z",)], "page string")
    got = {r.page: r.distance for r in G.link_distance(edges, sources, "t", 3).collect()}
    assert got == {"a": 2, "b": 2, "t": 0, "z": None}
    got1 = {r.page: r.distance for r in G.link_distance(edges, sources, "t", 1).collect()}
    assert got1["a"] is None
