"""Corpus operators against brute force, exact round trips and held-out rows.

All texts, dialogues and vectors are made up for the tests.
"""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tamis.llm import (chat, decontaminate, language, neighbors, packing, set_join, sharding, substrings,
                       token_files, toxicity)
from tamis.llm.common import shingle_hashes
from tamis.llm.tokens import default_tokenizer, encoder
from tamis.session import ship_package, work_dir

WORDS = [f"w{i}" for i in range(3000)]


def prose(seed: int, n: int) -> str:
    rnd = random.Random(seed)
    return " ".join(rnd.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="module")
def odd(spark):
    """Missing, empty, repeated and very long texts, and a column whose name clashes."""
    ship_package(spark)
    rows = [(0, None, "a"), (1, "", "a"), (2, "   \n", "a"), (3, "one two", None), (4, prose(1, 200), "a"),
            (5, prose(1, 200), "a"), (5, prose(1, 200), "a"), (6, prose(2, 60000), "b"), (None, prose(3, 80), "b"),
            (7, prose(1, 199) + " other", "b"), (8, "<|endoftext|> don't  stop", "b")]
    return spark.createDataFrame(rows, "doc_id bigint, text string, score string")


@pytest.fixture(scope="module")
def nothing(odd):
    return odd.limit(0)


def test_encoder_equals_the_tokenizer():
    own, plain = encoder(default_tokenizer()), encoder(default_tokenizer())._tokenizer
    rnd = random.Random(5)
    letters = [*"ab ZéüñßÇ\n .,!?'-_\t019²½—€漢字к<|>", "'s", " the", " \n"]
    for _ in range(5000):
        text = "".join(rnd.choice(letters) for _ in range(rnd.randint(0, 30)))
        assert own.encode(text) == np.array(plain.encode(text, add_special_tokens=False).ids, "<u4").tobytes()


def test_packing_has_no_gaps_and_cuts_only_long_texts(odd, nothing):
    pieces = packing.token_pieces(odd, default_tokenizer(), 2048, keep_ids=True)
    rows = packing.pack_pieces(pieces, 2048).collect()
    places = {}
    for r in rows:
        assert zlib.crc32(r.ids) == r.ids_crc32 and len(r.ids) == 4 * r.length
        assert r.piece == 0 or r.length == 2048
        places.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for parts in places.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 2048
    assert len({(r.doc_id, r.piece) for r in rows if r.piece == 0}) == 10
    assert packing.pack_pieces(packing.token_pieces(nothing, default_tokenizer(), 2048), 2048).count() == 0


def test_packed_sequences_hold_the_tokens_of_every_text(spark):
    texts = {1: prose(1, 3000), 2: prose(2, 40), 3: ""}
    docs = spark.createDataFrame(list(texts.items()), "doc_id bigint, text string")
    rows = sorted(corpus_pipeline.pack(spark, docs, "").collect(), key=lambda r: (r.doc_id, r.start))
    encode, end = encoder(default_tokenizer()).encode, np.uint32(0).tobytes()
    for doc_id, text in texts.items():
        assert b"".join(r.ids for r in rows if r.doc_id == doc_id) == encode(text) + end


@pytest.mark.parametrize("seed", range(6))
def test_packing_plan_places_every_piece_once(seed):
    rnd = random.Random(seed)
    counts = {rnd.randint(1, 100): rnd.randint(1, 50) for _ in range(rnd.randint(1, 60))}
    plan = packing.PackingPlan(dict(counts), 100)
    filled = {}
    for length, low, high, first, each, offset in plan.places:
        for k in range(high - low):
            spot = filled.setdefault(first + k // each, [])
            spot.append((offset + k % each * length, length))
    assert sum(map(len, filled.values())) == sum(counts.values())
    for parts in filled.values():
        parts.sort()
        assert all(a + n == b for (a, n), (b, _) in zip(parts, parts[1:])) and sum(n for _, n in parts) <= 100
    least = -(-sum(n * c for n, c in counts.items()) // 100)
    assert len(filled) == plan.sequences <= 1.25 * least + 1 + sum(c for n, c in counts.items() if n > 50)


def test_token_files_round_trip(spark, odd, nothing):
    folder = work_dir(spark, "token-files")
    manifest, trained = token_files.write_token_files(odd, folder, default_tokenizer())
    rows = sorted(token_files.read_token_files(manifest, folder, trained).collect(), key=lambda r: r.start)
    assert len(rows) == 11 and [r.start for r in rows] == list(np.cumsum([0] + [r.n_tokens for r in rows])[:-1])
    encode, end = encoder(default_tokenizer()).encode, np.uint32(2).tobytes()
    assert sorted(r.ids for r in rows) == sorted(encode(r.text or "") + end for r in odd.collect())
    short = token_files.read_token_files(manifest, folder, trained, keep_ids=False)
    assert sorted(r.ids_crc32 for r in short.collect()) == sorted(zlib.crc32(r.ids) for r in rows)
    empty, trained = token_files.write_token_files(nothing, folder, default_tokenizer())
    assert token_files.read_token_files(empty, folder, trained).count() == 0


def test_shards_are_even_and_repeatable(odd, nothing):
    deal = lambda: {(r.doc_id, r.text, r.shard, r.slot) for r in
                    sharding.shard_rows(odd, ["doc_id", "text"], 4).collect()}
    rows = deal()
    assert rows == deal()
    assert sorted((s, k) for _, _, s, k in rows) == sorted((i % 4, i // 4) for i in range(11))
    assert sharding.shard_rows(nothing, ["doc_id"], 4).count() == 0
    for total in (1, 2, 3, 1000):
        assert sorted(sharding.shuffled_position(np.arange(total), total, 9)) == list(range(total))


def similar(a: str | None, b: str | None) -> bool:
    x, y = set(shingle_hashes(a).tolist()), set(shingle_hashes(b).tolist())
    return bool(x and y) and 100 * len(x & y) >= 80 * len(x | y)


@pytest.mark.parametrize("rows_in_block", [2, 1024])
def test_set_join_finds_every_link(spark, monkeypatch, rows_in_block):
    monkeypatch.setattr(set_join, "_BUCKET", rows_in_block)
    ship_package(spark)
    rnd, texts = random.Random(3), []
    for group in range(25):
        base = prose(100 + group, rnd.choice([3, 8, 12, 30, 80, 300])).split()
        for _ in range(8):
            copy = list(base)
            for _ in range(rnd.randint(0, max(1, len(base) // 40))):
                copy[rnd.randrange(len(copy))] = rnd.choice(WORDS)
            texts.append(" ".join(copy) if rnd.random() < 0.9 else " ".join(copy).upper())
    nine = prose(99, 9)
    texts += [None, "", " \t", nine, nine.rsplit(" ", 1)[0]]
    group = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if similar(texts[i], texts[j]) and group[i] != group[j]:
                a, b = sorted((group[i], group[j]))
                group = [a if g == b else g for g in group]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    got = {r.doc_id: r.component_id for r in set_join.similar_groups(docs).collect()}
    assert got == dict(enumerate(group))


def test_set_join_on_odd_rows(odd, nothing):
    got = set_join.similar_groups(odd).collect()
    assert len(got) == 11 and {r.component_id for r in got if r.doc_id in (4, 5, 7)} == {4}
    assert {(r.doc_id, r.n_shingles) for r in got} >= {(0, 0), (1, 0), (2, 0), (3, 1)}
    assert set_join.similar_groups(nothing).count() == 0


def test_embeddings_match_brute_force(spark):
    rng = np.random.default_rng(1)
    base = rng.normal(size=(300, 16))
    near = np.concatenate([base, base[:150] + rng.normal(0, 0.08, (150, 16)), base[:1] + rng.normal(0, 0.02, (200, 16)), base[:5]])
    near = near.astype(np.float32)
    unit = near / np.linalg.norm(near.astype(float), axis=1, keepdims=True)
    links = unit.astype(float) @ unit.T >= 0.93
    np.fill_diagonal(links, False)
    rows = [(i, v.tolist(), 1) for i, v in enumerate(near)]
    rows += [(1000, None, 1), (1001, [0.0] * 16, 1), (1002, [float("nan")] * 16, 1), (1003, near[0].tolist(), None),
             (1004, near[0].tolist(), 2), (1005, [None] * 16, 1)]
    ship_package(spark)
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, label int")
    got = {r.vec_id: r for r in neighbors.similar_vectors(table, shard_size=250).collect()}
    assert all(got[i].n_links == 0 and got[i].component_id == i for i in range(1000, 1006))
    found = sum(got[i].n_links for i in range(len(near)))
    assert all(got[i].n_links <= links[i].sum() for i in range(len(near))) and found >= 0.97 * links.sum()
    assert neighbors.similar_vectors(table.limit(0)).count() == 0


def test_repeated_passages(spark, odd, nothing):
    ship_package(spark)
    passage = prose(50, 60)
    rows = [(i, f"{prose(60 + i, 90)} {passage} {prose(80 + i, 40)}") for i in range(4)]
    rows += [(10 + i, f"{prose(90 + i, 90)} {' '.join(passage.split()[:39])} {prose(95 + i, 90)}") for i in range(3)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    got = substrings.repeated_passages(docs).collect()
    assert {(r.doc_id, r.word_start, r.word_end, r["repeat"], r.component_id) for r in got} == \
        {(i, 90, 150, i > 0, 0) for i in range(4)}
    left = {r.doc_id: r.text for r in substrings.without_repeats(docs).collect()}
    assert left[0] == rows[0][1] and left[1] == f"{prose(61, 90)} {prose(81, 40)}" and left[10] == rows[4][1]
    kept = substrings.without_repeats(odd)
    assert kept.columns == odd.columns and {r.doc_id for r in kept.collect()} >= {None, 0, 1, 2, 3, 4, 6, 8}
    assert substrings.repeated_passages(nothing).count() == 0


def test_repeats_among_variants_of_a_passage(spark):
    # Made-up texts that share 49 words and go on in three ways, in turn.
    ship_package(spark)
    docs, want = [], set()
    for group in range(20):
        shared, ends = prose(400 + group, 49), [prose(1000 + 3 * group + k, 3) for k in range(3)]
        for k, end in enumerate((0, 1, 2, 1, 2)):
            doc_id = 10 * group + k
            docs.append((doc_id, f"{prose(2000 + doc_id, 30)} {shared} {ends[end]} {prose(3000 + doc_id, 30)}"))
            want |= {doc_id} if k > 2 else set()
    got = substrings.repeated_passages(spark.createDataFrame(docs, "doc_id bigint, text string")).collect()
    assert {r.doc_id for r in got if r["repeat"] and r.word_start <= 30 and r.word_end >= 82} >= want


def test_leaks_of_benchmark_items(spark, odd, nothing):
    ship_package(spark)
    items = [(i, prose(200 + i, 40)) for i in range(5)] + [(8, None), (9, "")]
    edited = items[1][1].split()
    edited[10], edited[25] = "changed", "too"
    docs = [(1, f"{prose(1, 300)} {items[0][1]} {prose(2, 50)}"), (2, f"{prose(3, 20)} {' '.join(edited)}"),
            (3, prose(4, 500)), (4, None), (5, "")]
    items = spark.createDataFrame(items, "item_id bigint, text string")
    found = decontaminate.find_leaks(spark.createDataFrame(docs, "doc_id bigint, text string"), items).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(1, 0), (2, 1)}
    assert [(r.word_start, r.word_end) for r in found if r.doc_id == 1] == [(300, 340)]
    assert decontaminate.find_leaks(odd, items).count() == decontaminate.find_leaks(nothing, items).count() == 0
    assert decontaminate.find_leaks(odd, items.limit(0)).count() == 0


def test_edited_leaks_are_found_beside_exact_ones(spark):
    ship_package(spark)
    item = prose(300, 40)
    edited = [f"changed{k}" if k % 8 == 7 else word for k, word in enumerate(item.split())]
    docs = [(1, f"{prose(301, 60)} {item}"), (2, f"{prose(302, 60)} {' '.join(edited)} {prose(303, 60)}")]
    found = decontaminate.find_leaks(spark.createDataFrame(docs, "doc_id bigint, text string"),
                                     spark.createDataFrame([(7, item)], "item_id bigint, text string"))
    assert {r.doc_id for r in found.collect()} == {1, 2}


def test_grammar_weighs_whole_clauses():
    def strength(text):
        return toxicity.Grammar().strength(text)[0]

    plain, aimed = strength("what an idiot"), strength("you idiot")
    assert aimed > plain > strength("he said: an idiot") > 0
    assert strength("you are not an idiot") < plain and strength("they kill time.") < aimed
    assert strength(None) == strength("") == strength("a fine day") == 0


def test_toxicity_on_held_out_rows(spark, data_root, odd, nothing):
    folder = os.path.join(data_root, "sf0.01")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    got = toxicity.document_toxicity(spark, folder).where("held_out").join(labels, "doc_id")
    counts = {(r.toxic, r.predicted): r["count"] for r in got.groupBy("toxic", "predicted").count().collect()}
    assert counts.get((0, 1), 0) == 0 and counts[1, 1] >= counts.get((1, 0), 0)
    unlabelled = spark.createDataFrame([], "text string, toxic int")
    assert toxicity.score_toxicity(odd, unlabelled).where("score between 0 and 1").count() == 11
    assert toxicity.score_toxicity(nothing, unlabelled).count() == 0


def test_languages_on_held_out_rows(spark, data_root, odd, nothing):
    folder = os.path.join(data_root, "sf0.01")
    truth = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    got = language.document_languages(spark, folder).where("held_out").join(truth, "doc_id")
    assert got.where("lang_pred = lang").count() > 0.95 * got.count()
    tagged = odd.withColumn("lang", F.lit("xx"))
    found = {r.doc_id: r.lang_pred for r in language.identify_languages(tagged, F.lit(True)).collect()}
    assert found[0] == found[1] == found[2] == "und" and found[4] == "xx"
    assert language.identify_languages(nothing.withColumn("lang", F.lit("xx")), F.lit(True)).count() == 0


def test_every_speaker_has_a_view(spark):
    turns = spark.createDataFrame(
        [(1, 0, "system", "Be kind."), (1, 1, "ana", "Hello <|end|>"), (1, 2, "bo", None), (1, 3, "ana", "Bye"),
         (None, 0, "ana", "x"), (2, 0, None, "x"), (3, 0, "system", "alone")],
        "conv_id bigint, turn int, role string, text string")
    got = {r.speaker: r for r in chat.speaker_views(turns).collect()}
    assert set(got) == {"ana", "bo"}
    ana = got["ana"]
    assert ana.text == ("<|system|>\nBe kind.<|end|>\n<|assistant|>\nHello < |end|><|end|>\n"
                        "<|user:bo|>\n<|end|>\n<|assistant|>\nBye<|end|>\n")
    assert [ana.text[s.start:s.end] for s in ana.loss_spans] == ["Hello < |end|><|end|>\n", "Bye<|end|>\n"]
    assert chat.speaker_views(turns.limit(0)).count() == 0


def test_silent_speakers_have_a_view_of_every_part(spark):
    # A made-up dialogue in which "bo" speaks only at the beginning.
    turns = spark.createDataFrame([(1, k, "bo" if k == 1 else "ana", f"line {k}") for k in range(10)],
                                  "conv_id bigint, turn int, role string, text string")
    got = {(r.speaker, r.part): r for r in chat.speaker_views(turns, turns_in_part=4).collect()}
    assert set(got) == {(speaker, part) for speaker in ("ana", "bo") for part in range(3)}
    assert got["bo", 2].text == "<|user:ana|>\nline 8<|end|>\n<|user:ana|>\nline 9<|end|>\n"
    assert got["bo", 2].loss_spans == []
