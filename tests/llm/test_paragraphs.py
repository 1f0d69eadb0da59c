"""Near copies of paragraphs against brute force. All texts are made up for the tests."""

from __future__ import annotations

import random

from tamis.llm.paragraphs import bands_for, links_across, near_paragraphs, signed_paragraphs
from tamis.llm.substrings import repeated_passages, without_repeats
from tamis.operators.graph import connected_components
from tamis.session import ship_package

WORDS = [f"w{k}" for k in range(5000)]


def prose(rnd: random.Random, n: int) -> list[str]:
    return rnd.choices(WORDS, k=n)


def edited(rnd: random.Random, words: list[str], at: list[int]) -> list[str]:
    return [rnd.choice(WORDS) if k in at else w for k, w in enumerate(words)]


def table(spark, texts: dict):
    ship_package(spark)
    return spark.createDataFrame(list(texts.items()), "doc_id bigint, text string")


def plain_paragraphs(text: str) -> list[tuple[int, int, frozenset]]:
    """Every run of lines with at least 50 words that no shorter one from its first line has."""
    lines, found = [line.split() for line in text.split("\n") if line.split()], []
    for first in range(len(lines)):
        start, words = sum(map(len, lines[:first])), []
        for line in lines[first:]:
            words += line
            if len(words) >= 50:
                found.append((start, start + len(words), frozenset(tuple(words[k:k + 5]) for k in range(len(words) - 4))))
                break
    return found


def plain_copies(texts: dict[int, str]) -> set[tuple[int, int, int]]:
    """Paragraphs that have a near copy, equal ones aside, with all copies of both."""
    rows = [(doc_id, *p) for doc_id, text in texts.items() for p in plain_paragraphs(text)]
    near = {s for _, _, _, s in rows for _, _, _, o in rows if s != o and 100 * len(s & o) >= 80 * len(s | o)}
    return {(d, a, b) for d, a, b, s in rows if s in near}


def test_near_paragraphs_equal_brute_force(spark):
    rnd, texts = random.Random(8), {}
    for group in range(40):
        passage = prose(rnd, rnd.randint(50, 90))
        for copy in range(3):
            edits = rnd.sample(range(len(passage)), copy * rnd.randint(0, 2))
            lines = [prose(rnd, rnd.randint(0, 70)), edited(rnd, passage, edits), prose(rnd, rnd.randint(0, 70))]
            texts[3 * group + copy] = "\n".join(map(" ".join, lines))
    found = near_paragraphs(table(spark, texts), recall=0.9999).collect()
    expected = plain_copies(texts)
    assert {(r.doc_id, r.word_start, r.word_end) for r in found} == expected and len(expected) > 40
    for key in {r.key for r in found}:
        group = [r for r in found if r.key == key]
        # What begins within the first occurrence overlaps it and is no repeat.
        assert all(r.again == (r.doc_id != min(g.doc_id for g in group)) for r in group)


def test_a_passage_with_one_changed_word_is_removed(spark):
    rnd = random.Random(9)
    passage = prose(rnd, 60)
    before = {k: prose(rnd, 55) for k in range(2)}
    texts = {k: " ".join(before[k]) + "\n" + " ".join(edited(rnd, passage, [29] * k)) for k in range(2)}
    docs = table(spark, texts)
    passages = {(r.doc_id, r.word_start, r.word_end, r.repeat, r.component_id) for r in repeated_passages(docs).collect()}
    assert passages == {(0, 55, 115, False, 0), (1, 55, 115, True, 0)}
    left = {r.doc_id: r.text.split() for r in without_repeats(docs, near=True).collect()}
    assert left == {0: texts[0].split(), 1: before[1]}


def test_odd_rows_and_hot_paragraphs(spark):
    rnd = random.Random(10)
    hot = prose(rnd, 80)
    texts = {k: " ".join(edited(rnd, hot, [k % 80])) for k in range(300)}
    texts |= {300: None, 301: "", 302: "\n\n", 303: "few words", 304: " ".join(prose(rnd, 20_000))}
    docs = table(spark, texts)
    docs = docs.unionByName(docs.where("doc_id = 0").selectExpr("cast(null as bigint) doc_id", "text"))
    found = near_paragraphs(docs).collect()
    assert {r.doc_id for r in found} == set(range(300)) and len({r.key for r in found}) == 1
    assert [r.doc_id for r in found if not r.again] == [0]
    assert near_paragraphs(docs.limit(0)).count() == 0


def test_a_large_group_gives_fewer_links_than_members(spark):
    rnd = random.Random(11)
    # The first 1,500 are all near each other and fill two blocks; the others stand alone.
    hot = prose(rnd, 200)
    texts = {k: " ".join(edited(rnd, hot, [k % 200])) for k in range(1500)} | {k: " ".join(prose(rnd, 60)) for k in range(1500, 1600)}
    signed = signed_paragraphs(table(spark, texts), 1).cache()
    members = signed.selectExpr("1L as key", "whole as node", "whole as component").distinct()
    n, links = signed.where("doc_id < 1500").select("whole").distinct().count(), links_across(members, signed.select("whole", "words"))
    joined = connected_components(links)
    # Each of the three cells in which two blocks meet joins its rows once.
    assert n - 1 <= links.count() < 3 * n
    assert joined.count() == n and joined.select("component").distinct().count() == 1


def test_bands_reach_the_recall_asked_for():
    for recall in (0.5, 0.9, 0.98, 0.999):
        bands = bands_for(recall)
        assert 1 - (1 - 0.8 ** 2) ** bands >= recall > 1 - (1 - 0.8 ** 2) ** (bands - 1)
