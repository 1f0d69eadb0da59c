"""Addresses judged by rules and words. All addresses are made up for the tests."""

from __future__ import annotations

from tamis.llm.urls import SITE_RULES, Vocabulary, judge_urls, split_url
from tamis.session import ship_package


def test_urls_split_at_the_first_marks():
    assert split_url("HTTP://Www.Exämple.ORG/A/b?x=1#y") == ("www.exämple.org", "/A/b")
    assert split_url("https://a.org#top") == ("a.org", "")
    assert split_url("https://a.org?to=http://b.org/c") == ("a.org", "")
    assert split_url("a.org/path") == split_url(None) == split_url("") == ("", "")


def test_words_count_only_between_boundaries():
    words = Vocabulary(["casino"], ["free", "bets", "freebets"])
    assert words.count("http://casino-win.com/") == (1, 0)
    assert words.count("http://casinos.com/mycasino/casino7") == (0, 0)
    assert words.count("http://FREE-bets.com/free/free") == (0, 2)
    assert words.count("http://freebets.com/carefree") == (0, 1)


def test_rules_come_before_words(spark):
    ship_package(spark)
    urls = {
        1: ("http://a.example.org/es/1", "example.org/es/", "block"),
        2: ("http://a.example.org/en/12", "example.org/en/1", "block"),
        3: ("http://a.example.org/en/2/casino", "org/", "allow"),
        4: ("http://org/x", "org/", "allow"),
        5: ("http://notexample.org/es/1", "org/", "allow"),
        6: ("http://a.org", None, "allow"),
        7: ("http://shop.com/de/free", "com/de/", "block"),
        8: ("http://shop.com/en/free", None, "allow"),
        9: ("http://shop.com/en/free-bets", None, "block"),
        10: ("http://shop.com/en/casino", None, "block"),
        11: (None, None, "allow"),
        12: ("", None, "allow"),
        13: ("http://shop.com/" + "a/" * 50_000 + "casino", None, "block"),
    }
    rows = [(k, v[0], "clash") for k, v in urls.items()] * 2
    pages = spark.createDataFrame(rows, "page_id bigint, url string, rule string")
    got = judge_urls(pages, SITE_RULES).collect()
    assert len(got) == len(rows)
    assert {r.page_id: (urls[r.page_id][0], r.rule, r.verdict) for r in got} == urls
    assert judge_urls(pages.limit(0), SITE_RULES).collect() == []


def test_the_longest_rule_wins(spark):
    ship_package(spark)
    pages = spark.createDataFrame([(1, "http://x.b.org/long/path")], "page_id bigint, url string")
    rules = [("org/long/path", "allow"), ("b.org/", "block"), ("b.org/long/pa", "allow"), ("x.b.org/long", "block")]
    assert judge_urls(pages, rules).first().rule == "b.org/long/pa"
