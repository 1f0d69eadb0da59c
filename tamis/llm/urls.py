"""Judging pages by their address alone.

Site rules decide first: the longest one that fits a page allows or blocks it.
Other addresses are searched for the words of a weighted vocabulary. One strict
word is enough to block a page; soft words occur in harmless addresses too, so
several different ones must meet.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tamis.llm.common import batches
from tamis.session import read_table, ship_package

#: Words that mark a page by themselves: pornography, gambling, drug sales, link farms.
STRICT = """
    porn porno pornhub xxx hentai milf camgirl camgirls escort escorts nsfw
    casino casinos roulette blackjack sportsbook
    viagra cialis levitra
    spam warez keygen
""".split()
#: Words that mark a page when several different ones meet.
SOFT = """
    adult sex sexy nude naked hot girls dating x
    bet bets betting poker slots jackpot win winner bonus lottery
    cheap free discount deal pills pharmacy prescription meds weightloss
    ads ad track tracker tracking click popup banner affiliate
    crack torrent serial loan loans payday crypto
""".split()
#: Site rules as (host and path, verdict).
SITE_RULES = [
    ("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"),
    ("com/fr/", "allow"), ("com/de/", "block"),
]

_PARTS = re.compile(r"://([^/?#]*)([^?#]*)")


def _lower(text: str) -> str:
    """``text`` with A-Z, and nothing else, in lower case."""
    return text.encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass")


def split_url(url: str | None) -> tuple[str, str]:
    """Host and path; both empty for a missing address or one without ``://``."""
    found = _PARTS.search(url or "")
    return (_lower(found[1]), found[2]) if found else ("", "")


class SiteRules:
    """Rules by host, for a lookup per level of a page's host name."""

    def __init__(self, rules: list[tuple[str, str]]):
        self._by_host: dict[str, list[tuple[str, str, str]]] = {}
        for rule, verdict in rules:
            host, slash, path = rule.partition("/")
            self._by_host.setdefault(_lower(host), []).append((slash + path, rule, verdict))

    def find(self, host: str, path: str) -> tuple[str | None, str | None]:
        """The longest rule that fits and its verdict; of equally long ones that of the longer host."""
        best, name = (None, None), host
        while name:
            for start, rule, verdict in self._by_host.get(name, ()):
                if path.startswith(start) and (best[0] is None or len(rule) > len(best[0])):
                    best = rule, verdict
            name = name.partition(".")[2]
        return best


class Vocabulary:
    """Strict and soft words, all searched for in one pass."""

    def __init__(self, strict: list[str], soft: list[str]):
        self._finder = ahocorasick.Automaton()
        for word in soft:
            self._finder.add_word(word, (word, False))
        for word in strict:
            self._finder.add_word(word, (word, True))
        self._finder.make_automaton()

    def count(self, url: str | None) -> tuple[int, int]:
        """Different strict and soft words that stand between characters other than letters and digits."""
        text, strict, soft = _lower(url or ""), set(), set()
        for end, (word, is_strict) in self._finder.iter(text):
            before = end - len(word)
            if not (before >= 0 and text[before].isalnum() or text[end + 1:end + 2].isalnum()):
                (strict if is_strict else soft).add(word)
        return len(strict), len(soft)


def judge_urls(pages: DataFrame, rules: list[tuple[str, str]] = (), strict: list[str] = STRICT,
               soft: list[str] = SOFT, least_soft: int = 2) -> DataFrame:
    """One row per row of ``pages``, from its ``page_id`` and ``url``.

    ``host``, ``path``, ``rule`` (the one that decided, else null), ``verdict``
    (``allow`` or ``block``), and the numbers of different ``strict_hits`` and
    ``soft_hits``. A rule fits its host and all subdomains. Missing and empty
    addresses are allowed. Rows are judged one by one where they lie, so repeated
    rows and busy hosts change nothing; other columns don't matter.
    """
    known = SiteRules(list(rules))
    schema = "page_id bigint, host string, path string, rule string, verdict string, strict_hits int, soft_hits int"
    arrow = pa.schema([("page_id", pa.int64()), *((n, pa.string()) for n in ("host", "path", "rule", "verdict")),
                       ("strict_hits", pa.int32()), ("soft_hits", pa.int32())])

    def judge(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = Vocabulary(strict, soft)
        for batch in batches(source):
            rows = []
            for url in batch["url"].to_pylist():
                host, path = split_url(url)
                rule, verdict = known.find(host, path)
                strictly, softly = words.count(url)
                if rule is None:
                    verdict = "block" if strictly or softly >= least_soft else "allow"
                rows.append((host, path, rule, verdict, strictly, softly))
            columns = zip(*rows) if rows else [[]] * 6
            yield pa.RecordBatch.from_arrays(
                [batch["page_id"], *(pa.array(list(c), f.type) for c, f in zip(columns, list(arrow)[1:]))], schema=arrow)

    return pages.selectExpr("cast(page_id as bigint) page_id", "url").mapInArrow(judge, schema)


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """All pages judged by the site rules and the vocabulary."""
    ship_package(spark)
    return judge_urls(read_table(spark, folder, "pages"), SITE_RULES)
