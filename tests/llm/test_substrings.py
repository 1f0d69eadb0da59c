"""Repeated passages against brute force. All texts are made up for the tests."""

from __future__ import annotations

import random
from collections import defaultdict

from tamis.llm.substrings import repeated_passages, without_repeats
from tamis.session import ship_package

WORDS = [f"w{k}" for k in range(5000)]


def words(rnd: random.Random, n: int) -> list[str]:
    return rnd.choices(WORDS, k=n)


def plain_repeats(texts: dict[int, list[str]]) -> dict[int, set[int]]:
    """Words in a run of 50 that stands earlier, without overlapping that earlier one."""
    first, found = {}, defaultdict(set)
    for doc_id in sorted(texts):
        for at in range(len(texts[doc_id]) - 49):
            run = tuple(texts[doc_id][at:at + 50])
            where = first.setdefault(run, (doc_id, at))
            if where[0] != doc_id or at - where[1] >= 50:
                found[doc_id].update(range(at, at + 50))
    return found


def reported(spark, texts: dict[int, list[str]]) -> dict[int, set[int]]:
    ship_package(spark)
    docs = spark.createDataFrame([(k, " ".join(t)) for k, t in texts.items()], "doc_id bigint, text string")
    found = defaultdict(set)
    for r in repeated_passages(docs).where("repeat").collect():
        found[r.doc_id].update(range(r.word_start, r.word_end))
    return found


def test_only_whole_repeats_are_reported(spark):
    rnd, texts = random.Random(3), {}
    for pair in range(600):
        shared = words(rnd, 49 + (pair % 3 == 0) * rnd.randint(1, 40))
        for half in (0, 1):
            texts[2 * pair + half] = words(rnd, rnd.randint(0, 30)) + shared + words(rnd, rnd.randint(0, 30))
    expected = plain_repeats(texts)
    for k in range(0, 1200, 2):
        one, other = ({tuple(t[i:i + 5]) for i in range(len(t) - 4)} for t in (texts[k], texts[k + 1]))
        # Texts of one line that are near copies as a whole.
        if min(len(texts[k]), len(texts[k + 1])) >= 50 and one != other and 100 * len(one & other) >= 80 * len(one | other):
            expected[k + 1].update(range(len(texts[k + 1])))
    assert reported(spark, texts) == expected


def test_a_text_that_repeats_itself_keeps_its_first_passage(spark):
    rnd = random.Random(4)
    own = words(rnd, 70)
    texts = {1: ["same"] * 100, 2: own + own + words(rnd, 5), 3: words(rnd, 7) * 20, 4: ["same"] * 30}
    assert reported(spark, texts) == plain_repeats(texts)
    docs = spark.createDataFrame([(k, " ".join(t)) for k, t in texts.items()], "doc_id bigint, text string")
    left = {r.doc_id: r.text.split() for r in without_repeats(docs).collect()}
    assert left[1] == ["same"] * 50 and left[2] == own + texts[2][140:] and left[4] == texts[4]
