"""Article scores, the crawl frontier and file keywords. Pages are made up for the tests."""

from __future__ import annotations

import random

import numpy as np
import pytest

from sql_checks import assert_matches_sql
from tamis.operators.graph import visit_shares
from tamis.plans import corpus


def plain_scores(edges: set, pages: set) -> dict[str, float]:
    """The exact solution of the linear equations that define the scores."""
    names = sorted(pages | {x for edge in edges for x in edge})
    at, n = {name: k for k, name in enumerate(names)}, len(names)
    out = {name: sum(src == name for src, _ in edges) for name in names}
    move = np.zeros((n, n))
    for src, dst in edges:
        move[at[dst], at[src]] += 1 / out[src]
    for name in names:
        if not out[name]:
            move[:, at[name]] = 1 / n
    return dict(zip(names, np.linalg.solve(np.eye(n) - 0.85 * move, np.full(n, 0.15 / n))))


@pytest.mark.parametrize("kind", ["random", "chain", "pair", "alone"])
def test_scores_solve_the_equations(spark, kind):
    rnd = random.Random(1)
    pages = {f"p{k}" for k in range(40)}
    edges = {"random": {(f"p{rnd.randrange(30)}", f"p{int(rnd.random() ** 3 * 45)}") for _ in range(150)},
             "chain": {(f"p{k}", f"p{k + 1}") for k in range(39)}, "pair": {("p1", "p2"), ("p2", "p1"), ("p3", "p3")},
             "alone": set()}[kind]
    got = visit_shares(spark.createDataFrame(list(edges), "src string, dst string"),
                       spark.createDataFrame([(p,) for p in pages], "page string")).collect()
    want = plain_scores(edges, pages)
    assert len(got) == len(want) and sum(r.score for r in got) == pytest.approx(1)
    for r in got:
        assert r.score == pytest.approx(want[r.page], rel=0.001)
        assert r.n_in == sum(dst == r.page for _, dst in edges)


def test_no_pages_have_no_scores(spark):
    assert visit_shares(spark.createDataFrame([], "src string, dst string"),
                        spark.createDataFrame([], "page string")).count() == 0


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_keywords_against_sql(spark, folder, request):
    base = request.getfixturevalue(folder)
    assert_matches_sql(corpus.file_keywords(spark, base), corpus.FILE_KEYWORDS_SQL, base)
