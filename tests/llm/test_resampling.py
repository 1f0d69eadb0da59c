"""Resampling against a plain loop. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest

from tamis.llm.resampling import cutoff, resample
from tamis.session import ship_package

_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def features(text: str | None, longest: int) -> tuple[int, list[int]]:
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = _WORD.findall(lowered)
    runs = [" ".join(words[k:k + n]) for n in range(1, longest + 1) for k in range(len(words) - n + 1)]
    return len(words), [zlib.crc32(run.encode()) % 50 for run in runs]


def plain_resample(docs, target, percent, least_words, longest):
    own = [(doc_id, *features(text, longest)) for doc_id, text in docs]
    source = Counter(b for _, _, found in own for b in found)
    wanted = Counter(b for text in target for b in features(text, longest)[1])
    many, few = sum(source.values()) + 50, sum(wanted.values()) + 50
    gain = {b: math.floor(1000 * math.log((wanted[b] + 1) * many / ((source[b] + 1) * few))) for b in range(50)}
    rows, eligible = [], []
    for doc_id, n_words, found in own:
        weight = sum(gain[b] for b in found)
        score = None
        if doc_id is not None:
            h = int(hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()[:8], 16)
            score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
            if n_words >= least_words:
                eligible.append((-score, doc_id))
        rows.append((doc_id, len(found), weight, score))
    drawn = sorted(eligible)[:percent * len(eligible) // 100]
    ranks = {}
    for rank, (_, doc_id) in enumerate(drawn, 1):
        ranks.setdefault(doc_id, []).append(rank)
    return rows, ranks


@pytest.mark.parametrize("percent, longest", [(10, 1), (35, 2), (100, 1), (0, 1)])
def test_resampling_equals_a_plain_loop(spark, percent, longest):
    rnd = random.Random(percent)
    words = ["Wort", "élan", "Éa", "x9", "the", "of", "don't", "a-b", "  ", "ß"]
    docs = [(i, " ".join(rnd.choices(words, k=rnd.randint(0, 12)))) for i in range(400)]
    docs += [(400, None), (401, ""), (None, "the of the of"), (402, "the " * 30_000), *docs[5:9], docs[5]]
    target = ["the of Wort", None, "x9 x9 the"]
    ship_package(spark)
    table = spark.createDataFrame([(*d, 1.5) for d in docs], "doc_id bigint, text string, score double").repartition(5)
    goal = spark.createDataFrame([(t,) for t in target], "text string")
    got = resample(table, goal, percent, 3, longest, buckets=50, seed=7).collect()
    rows, ranks = plain_resample(docs, target, percent, 3, longest)
    assert Counter((r.doc_id, r.n_features, r.weight, r.score) for r in got) == Counter(rows)
    found = {}
    for r in got:
        if r["rank"] is not None:
            found.setdefault(r.doc_id, []).append(r["rank"])
    assert {k: sorted(v) for k, v in found.items()} == ranks


def test_cutoff_finds_every_place_among_ties(spark):
    ship_package(spark)
    rnd = random.Random(3)
    keys = [(rnd.choice([1, 2, 2, 2, 9]), k) for k in range(60)] + [(2, 7)] * 40
    table = spark.createDataFrame(keys, "score bigint, key bigint").repartition(4).cache()
    order = sorted(keys, key=lambda x: (-x[0], x[1]))
    for place in (1, 2, 13, 50, 77, 99, 100):
        assert cutoff(table, place) == order[place - 1]
    assert cutoff(table, 101) is None and cutoff(table, 0) is None


def test_nothing_to_draw_from(spark):
    ship_package(spark)
    none = spark.createDataFrame([], "doc_id bigint, text string")
    assert resample(none, none).collect() == []
