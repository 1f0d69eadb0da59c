"""Benchmark leaks that are hard to see, and the alignment. All texts are made up for the tests."""

from __future__ import annotations

import random

import numpy as np
import pytest

from tamis.llm.decontaminate import align, find_leaks
from tamis.session import ship_package

WORDS = [f"w{k}" for k in range(4000)]


def prose(rnd: random.Random, n: int) -> str:
    return " ".join(rnd.choices(WORDS, k=n))


def plain_alignment(text: list[int], item: list[int]) -> float:
    """Smith-Waterman, one cell after another."""
    best, table = 0.0, [[0.0] * (len(item) + 1) for _ in range(len(text) + 1)]
    for i, a in enumerate(text, 1):
        for j, b in enumerate(item, 1):
            table[i][j] = max(0.0, table[i - 1][j - 1] + (2 if a == b else -1.5), table[i - 1][j] - 1, table[i][j - 1] - 1)
            best = max(best, table[i][j])
    return best / (2 * len(item))


def test_alignment_equals_a_plain_one():
    rnd = random.Random(1)
    texts = [rnd.choices(range(5), k=rnd.randint(1, 30)) for _ in range(300)]
    items = [rnd.choices(range(5), k=rnd.randint(1, 20)) for _ in range(300)]
    scores, _ = align([np.array(t, "<u4") for t in texts], [np.array(i, "<u4") for i in items])
    assert scores.tolist() == pytest.approx([plain_alignment(t, i) for t, i in zip(texts, items)])


def test_short_items_edited_copies_and_common_phrases(spark):
    rnd = random.Random(2)
    common = "which of the following is true"
    items = {k: f"{common} {prose(rnd, 30)}" for k in range(40)} | {50: "rare pair", 51: "lonely", 52: "three odd words"}
    every_fourth = " ".join(f"new{k}" if k % 4 == 3 else w for k, w in enumerate(items[7].split()))
    docs = {1: f"{prose(rnd, 50)} {every_fourth} {prose(rnd, 50)}", 2: f"{prose(rnd, 20)} {items[7]}",
            3: f"{prose(rnd, 40)} {common} {prose(rnd, 40)}", 4: f"{prose(rnd, 9)} rare pair {prose(rnd, 9)}",
            5: "lonely", 6: f"three odd {prose(rnd, 5)} words", 7: f"{prose(rnd, 300)} three odd words", 8: "rare"}
    ship_package(spark)
    found = find_leaks(spark.createDataFrame(list(docs.items()), "doc_id bigint, text string"),
                       spark.createDataFrame(list(items.items()), "item_id bigint, text string"), 0.55).collect()
    assert {(r.doc_id, r.item_id) for r in found} - {(6, 52)} == {(1, 7), (2, 7), (4, 50), (5, 51), (7, 52)}
