"""Hash-tree proofs against a plain loop. All rows are made up for the tests."""

from __future__ import annotations

import hashlib
import re
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tamis.llm.merkle import fold, merkle_proofs, row_digest, verified_documents


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def plain_tree(leaves: list[str], fanout: int) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root, and every leaf's siblings level by level."""
    places, proofs = list(range(len(leaves))), [[] for _ in leaves]
    while len(leaves) > 1:
        runs = [leaves[k:k + fanout] for k in range(0, len(leaves), fanout)]
        for leaf, at in enumerate(places):
            run, own = runs[at // fanout], at % fanout
            proofs[leaf].append(("".join(run[:own]), "".join(run[own + 1:])))
            places[leaf] = at // fanout
        leaves = [sha("".join(run)) for run in runs]
    return leaves[0], proofs


def plain_manifest(rows: list[tuple], fanout: int) -> Counter:
    groups = defaultdict(list)
    for lang, key, leaf in rows:
        groups[lang].append((key is not None, key or 0, leaf))
    order = sorted(groups, key=lambda lang: (lang is not None, (lang or "").encode()))
    trees = {lang: plain_tree([leaf for *_, leaf in sorted(groups[lang])], fanout) for lang in order}
    root, above = plain_tree([trees[lang][0] for lang in order], fanout)
    return Counter((lang, leaf, trees[lang][0], root, tuple(proof + above[at])) for at, lang in enumerate(order)
                   for (*_, leaf), proof in zip(sorted(groups[lang]), trees[lang][1]))


@pytest.mark.parametrize("fanout, sizes", [(2, [1, 2, 17]), (3, [1]), (3, [30]), (8, [1, 9, 64, 65, 8, 2, 1, 1, 3, 1])])
def test_proofs_equal_a_plain_tree(spark, fanout, sizes):
    langs = [None, "", "Z", "a", "é", "zz", "y1", "y2", "y3", "y4"]
    rows = [(lang, 10 * k, sha(f"{lang}{k}")) for lang, n in zip(langs, sizes) for k in range(n)]
    rows += [rows[0], (rows[0][0], None, sha("no key"))] if len(sizes) > 3 else []
    table = spark.createDataFrame(rows, "subroot string, key bigint, leaf string").repartition(4)
    got = merkle_proofs(table.withColumnRenamed("subroot", "lang"), "lang", "key", fanout)
    assert Counter((r.lang, r.leaf, r.subroot, r.root, tuple(map(tuple, r.steps))) for r in got.collect()) \
        == plain_manifest(rows, fanout)
    assert got.where(fold(F.col("leaf"), F.col("steps")) != F.col("root")).count() == 0
    assert got.where(fold(F.sha2("leaf", 256), F.col("steps")) == F.col("root")).count() == 0


def test_no_rows_give_no_proofs(spark):
    assert merkle_proofs(spark.createDataFrame([], "lang string, key bigint, leaf string"), "lang", "key").collect() == []


def test_digests_tell_missing_from_empty(spark):
    row = spark.createDataFrame([(5, None, "é")], "a bigint, b string, c string")
    assert row.select(row_digest([F.col("a"), F.col("b"), F.col("c")])).first()[0] == sha("1:5-2:é")


def test_changed_texts_fail(spark, sf0001):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()}
    rows = verified_documents(spark, sf0001).collect()
    assert len(rows) == len(texts)
    for r in rows:
        changed = zlib.crc32(str(r.doc_id).encode()) % 3 == 0 and re.search("[A-Z]", texts[r.doc_id] or "")
        assert r.verified == (r.folded_root == r.root) == (not changed)
