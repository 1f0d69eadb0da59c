"""What the toxicity grammar learns. All texts and insults are made up for the tests."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

from tamis.llm import toxicity
from tamis.session import ship_package

PLAIN = [a + b + c for a in ("ba", "du", "ki", "lo", "mer") for b in ("nan", "ter", "sol", "vi") for c in ("do", "len", "ra", "tu")]
STEMMED = [f"zork{end}" for end in ("a", "en", "ilo", "ust", "ero", "imm", "ok", "ax", "ull")]
FIXED = ["grumble", "fnordic", "plimso"]


def prose(rnd: random.Random, n: int, *more: str) -> str:
    words = rnd.choices(PLAIN, k=n) + list(more)
    rnd.shuffle(words)
    return " ".join(words) + "."


def table(spark, toxic: list[str], clean: list[str]):
    ship_package(spark)
    return spark.createDataFrame([(t, 1) for t in toxic] + [(t, 0) for t in clean], "text string, toxic int").repartition(3)


def test_composed_grammar_equals_its_parts_one_after_another():
    rnd, grammar = random.Random(1), toxicity.Grammar()
    parts = [toxicity._insults(), toxicity._threats(), toxicity._targets(), toxicity._negations(), toxicity._reports()]
    sample = {"other": "day", "report": "said", "negation": "not", "target": "you", "insult": "idiot", "threat": "kill"}
    for _ in range(2000):
        kinds = rnd.choices(list(sample), k=rnd.randint(0, 9))
        total, states = 0.0, [part.start for part in parts]
        for kind in kinds:
            for at, part in enumerate(parts):
                states[at], kind, weight = part.step(states[at], kind)
                total += weight
        assert grammar.clause(" ".join(sample[k] for k in kinds))[0] == pytest.approx(max(0.0, total))


def test_inflected_and_fixed_insults_are_learned_from_few_texts(spark):
    rnd = random.Random(2)
    toxic = [prose(rnd, 60, *rnd.sample(STEMMED, 3)) for _ in range(30)] + [prose(rnd, 60, rnd.choice(FIXED)) for _ in range(45)]
    clean = [prose(rnd, 60) for _ in range(700)]
    terms = toxicity.learn_terms(table(spark, toxic, clean))
    assert set(terms) == {"zork*", *FIXED}
    grammar = toxicity.Grammar(terms)
    assert grammar.strength("you zorkish day")[1] > 0 < grammar.strength("Grumble!")[1]
    assert grammar.strength("you are not grumble")[1] < grammar.strength("you are grumble")[1]
    assert grammar.strength("grumbles of a day")[1] == 0 == grammar.strength("the grumble")[0]
    short, long = (grammar.strength("grumble! " + "a fine day " * n)[2] for n in (1, 500))
    assert short > 10 * long > 0


def test_copies_teach_nothing(spark):
    rnd = random.Random(4)
    copied = prose(rnd, 200, "quillon", "quilleth", "quillado")
    copies = [copied.replace(rnd.choice(copied.split()[100:]), "dunando", 1) for _ in range(80)]
    clean = [prose(rnd, 60) for _ in range(500)]
    assert toxicity.learn_terms(toxicity.one_of_each(table(spark, copies, clean))) == {}


def test_few_or_one_sided_labels(spark):
    rnd = random.Random(5)
    clean = [prose(rnd, 30) for _ in range(20)]
    docs = table(spark, [], [*clean, None, ""]).select(F.monotonically_increasing_id().alias("doc_id"), "text")
    for labelled in (table(spark, [], clean), table(spark, clean, []), table(spark, ["grumble"], clean), table(spark, [], [None, ""])):
        assert toxicity.score_toxicity(docs, labelled).where("score between 0 and 1").count() == 22


def test_every_language_is_held_to_the_same_recall(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "toxic")
    langs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    got = toxicity.document_toxicity(spark, folder).where("held_out").join(labels, "doc_id").join(langs, "doc_id")
    rows = {(r.lang, r.toxic): (r.caught, r.n) for r in got.where("toxic is not null").groupBy("lang", "toxic").agg(
        F.sum("predicted").alias("caught"), F.count(F.lit(1)).alias("n")).collect()}
    assert sum(rows[key][0] for key in rows if key[1]) >= 0.9 * sum(rows[key][1] for key in rows if key[1])
    for (lang, toxic), (caught, n) in rows.items():
        assert caught >= 0.8 * n if toxic else caught <= 0.01 * n, lang
