"""Feeds, account ranking and reply trees against DuckDB and built posts."""

from __future__ import annotations

import datetime as dt

import pytest

from sql_checks import assert_matches_sql
from tamis.operators import graph as G
from tamis.plans import social

CASES = [
    ("friend_feed", "FRIEND_FEED_SQL"),
    ("most_replied_feed", "MOST_REPLIED_FEED_SQL"),
    ("most_liked_feed", "MOST_LIKED_FEED_SQL"),
    ("accounts_by_mean_likes", "ACCOUNTS_BY_MEAN_LIKES_SQL"),
    ("thread_reply_totals", "THREAD_REPLY_TOTALS_SQL"),
    ("unseen_feed", "UNSEEN_FEED_SQL"),
    ("suggested_accounts", "SUGGESTED_ACCOUNTS_SQL"),
]


@pytest.mark.parametrize("query,sql", CASES)
def test_against_sql(spark, sf001, query, sql):
    assert_matches_sql(getattr(social, query)(spark, sf001), getattr(social, sql), sf001)


@pytest.mark.parametrize("query,sql", CASES)
def test_odd_rows(spark, odd, query, sql):
    assert_matches_sql(getattr(social, query)(spark, odd), getattr(social, sql), odd)


def test_reply_tree_with_orphans_and_depth(spark):
    day = dt.date(2020, 1, 1)
    rows = [(1, None), (2, 1), (3, 2), (4, 3), (5, 4), (6, 1), (7, 99), (8, 7), (9, None)]
    posts = spark.createDataFrame([(p, day, "t", None, 0, 1, par) for p, par in rows],
                                  "post_id long, post_date date, text string, attachement string, "
                                  "likes int, user_id long, parent_id long")
    got = {r.post_id: (r.n_direct, r.n_total) for r in G.thread_totals(posts).collect()}
    assert got == {1: (2, 5), 9: (0, 0)}
