"""Near-duplicate texts by an exact set similarity join on word shingles.

Small sets are matched through subsets of a fixed size, large ones through
inverted lists of single shingles; a cost estimate over the whole corpus sets
the border. Shingles are ordered from rare to frequent, which keeps passages
that very many texts share out of both.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tamis.llm.buckets import by_key, groups, in_cells, whole_groups
from tamis.llm.common import batches, documents, mix, shingle_hashes, signed
from tamis.operators.graph import connected_components
from tamis.session import discard, stored

_CELLS = 1 << 18
_BLOCK = 1 << 12
_PARITY = 1024
_BUCKET = 1024
_KEYS = "key bigint, node bigint, size int, rarity float, reach int"


def shingle_loads(docs: DataFrame) -> np.ndarray:
    """About how many texts hold each shingle: a table of fixed size with one hash.

    Every text counts. Shingles that share a cell share its count, so a count
    is never too low.
    """
    def count(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells = np.zeros(_CELLS, np.int64)
        for batch in batches(source):
            found = np.concatenate([np.unique(shingle_hashes(t)) for t in batch["text"].to_pylist()])
            cells += np.bincount((found % np.uint64(_CELLS)).astype(np.int64), minlength=_CELLS)
        parts = cells.astype("<u4").reshape(-1, _BLOCK)
        yield pa.RecordBatch.from_pydict({
            "team": pa.array([TaskContext.get().partitionId() // 64] * len(parts), pa.int32()),
            "block": pa.array(range(len(parts)), pa.int32()), "cells": [p.tobytes() for p in parts]})

    def add(frame: pd.DataFrame) -> pd.DataFrame:
        total = np.sum([np.frombuffer(c, "<u4") for c in frame["cells"]], axis=0, dtype=np.uint64)
        return pd.DataFrame({"team": [0], "block": frame["block"].iloc[:1],
                             "cells": [np.minimum(total, 2**32 - 1).astype("<u4").tobytes()]})

    schema = "team int, block int, cells binary"
    parts = (docs.select("text").mapInArrow(count, schema).groupBy("team", "block").applyInPandas(add, schema)
             .groupBy("block").applyInPandas(add, schema))
    found = np.zeros(_CELLS, np.int64)
    for row in parts.toLocalIterator():
        found[row["block"] * _BLOCK:(row["block"] + 1) * _BLOCK] = np.frombuffer(row["cells"], "<u4")
    return found


def set_features(docs: DataFrame, loads: np.ndarray) -> DataFrame:
    """Size, fingerprint and rarest shingles of each text's shingle set.

    Two sets of similarity 0.8 differ by at most a fifth of either. Among the
    rarest fifth and two more of its shingles, each set so has two in common
    with the other. ``frequent`` counts those among them that many texts hold,
    and ``rarity`` says how unusual the text's shingles are. ``parity`` has one
    bit for each of 1024 cells: whether an odd number of shingles falls into it.
    """
    shared = docs.sparkSession.sparkContext.broadcast(loads)

    def read(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        loads, usual = shared.value, shared.value.mean()
        for batch in batches(source):
            size, mark, rare, frequent, rarity, parity = [], [], [], [], [], []
            for text in batch["text"].to_pylist():
                found = np.unique(shingle_hashes(text))
                load = loads[(found % np.uint64(_CELLS)).astype(np.int64)]
                first = np.lexsort((found, load))[:len(found) // 5 + 2]
                size.append(len(found))
                mark.append(np.add.reduce(mix(found ^ np.uint64(0x5BF03635))) if len(found) else np.uint64(0))
                rare.append(found[first].tobytes())
                cells = np.bincount((found % np.uint64(_PARITY)).astype(np.int64), minlength=_PARITY)
                parity.append(np.packbits((cells & 1).astype(bool)).tobytes())
                frequent.append(int((load[first] > 2 * usual + 50).sum()))
                rarity.append(-float(np.minimum(load, 4 * usual + 100).mean()) if len(found) else 0.0)
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch["doc_id"], "size": pa.array(size, pa.int32()),
                "mark": signed(np.array(mark, np.uint64)), "rare": pa.array(rare, pa.binary()),
                "frequent": pa.array(frequent, pa.int32()), "rarity": pa.array(rarity, pa.float32()),
                "parity": pa.array(parity, pa.binary())})

    return docs.select("doc_id", "text").mapInArrow(
        read, "doc_id bigint, size int, mark bigint, rare binary, frequent int, rarity float, parity binary")


def size_border(sets: DataFrame) -> int:
    """The set size from which inverted lists cost less than subsets.

    A subset costs one row. An entry of an inverted list costs one row too, and
    ten more where a frequent shingle makes it meet others by chance, which
    subsets of two hardly do.
    """
    step = F.floor(F.log2(F.greatest("size", F.lit(1))) * 8)
    rows = [(2 ** (r["step"] / 8), r["n"], r["frequent"]) for r in sets.groupBy(step.alias("step")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("frequent").alias("frequent")).collect()]

    def cost(border: float) -> float:
        subsets = sum(n * (size / 5 + 2) * (size / 5 + 1) / 2 for size, n, _ in rows if size < border)
        return subsets + sum(n * (size / 5 + 1) + 10 * often for size, n, often in rows if size >= 0.8 * border)

    return int(min((5 * 2 ** (k / 8) for k in range(80)), key=cost))


def signature_keys(sets: DataFrame, border: int) -> DataFrame:
    """The keys under which similar sets meet; sets of under four shingles only have equals.

    Below the border these are all pairs of the rarest shingles, from four
    fifths of the border on the single ones, so that a small set also meets a
    large one. ``reach`` is how many shingles the set can share with another if
    the key is the first that they have in common.
    """
    def spread(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches(source):
            keys, reach, count = [np.empty(0, np.uint64)], [np.empty(0, np.int64)], []
            for size, rare in zip(batch["size"].to_pylist(), batch["rare"].to_pylist()):
                rare, n = np.frombuffer(rare, np.uint64), 0
                if size < border:
                    a, b = np.triu_indices(len(rare), 1)
                    low, high = np.minimum(rare[a], rare[b]), np.maximum(rare[a], rare[b])
                    keys.append(mix(low * np.uint64(0x9E3779B97F4A7C15) + high))
                    reach.append(size - b + 1)
                    n += len(a)
                if size >= 0.8 * border:
                    keys.append(rare[:-1])
                    reach.append(size - np.arange(len(rare) - 1))
                    n += len(rare) - 1
                count.append(n)
            own = np.repeat(np.arange(batch.num_rows), count)
            yield pa.RecordBatch.from_pydict({
                "key": signed(np.concatenate(keys)),
                **{name: batch[name].take(pa.array(own)) for name in ("node", "size", "rarity")},
                "reach": pa.array(np.concatenate(reach), pa.int32())})

    return (sets.where("size >= 4").select("node", "size", "rarity", "rare").mapInArrow(spread, _KEYS))


def shared_keys(keys: DataFrame) -> DataFrame:
    """Rows whose key another set has too, each with its bucket's ``centre``.

    The centre is the set with the most usual shingles: among edited copies of
    one text that is the text they were made from. ``many`` marks the rows of
    buckets with three sets or more, the only ones with pairs beside the centre's.
    """
    def pair(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns, first, fresh in groups(source, "key"):
            rows = np.flatnonzero(first != np.arange(len(first)))
            rows = rows[rows >= fresh]
            third = rows[rows == first[rows] + 2]
            many = np.concatenate([rows >= first[rows] + 2, np.ones(2 * len(third), bool)])
            rows = np.concatenate([rows, first[third], third - 1])
            yield pa.RecordBatch.from_pydict({
                **{name: columns[name][rows] for name in ("key", "node", "size", "reach")},
                "centre": columns["node"][first[rows]], "centre_size": columns["size"][first[rows]],
                "many": many})

    return by_key(keys, "key", "rarity", "node").mapInArrow(
        pair, "key bigint, node bigint, size int, reach int, centre bigint, centre_size int, many boolean")


def pairs_across(members: DataFrame, sets: DataFrame) -> DataFrame:
    """Pairs of different components that share a key and can be similar.

    ``members`` has ``key``, ``node``, ``size``, ``reach`` and ``component``. A
    pair leaves its bucket only if sizes, reaches and parities allow a
    similarity of 0.8, so a frequent key makes few rows. Large buckets are cut
    into blocks, and every two blocks meet in a task of their own.
    """
    buckets = (members.groupBy("key").agg(F.min("component").alias("x"), F.max("component").alias("y"),
                                          F.min("size").alias("least"), F.count(F.lit(1)).alias("n"))
               .where("x <> y").select("key", "least", F.ceil(F.col("n") / _BUCKET).cast("int").alias("blocks")))
    able = members.join(buckets, "key").where("9 * reach >= 4 * (size + greatest(least, 0.8 * size))")
    rows = in_cells(able, "node", "size", "reach", "component").join(sets.select("node", "parity"), "node")

    def compare(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cells in whole_groups(source, "cell"):
            yield from _cell_pairs(cells)

    return (rows.repartition("cell").sortWithinPartitions("cell").select(*rows.columns)
            .mapInArrow(compare, "a bigint, b bigint").distinct())


def _cell_pairs(rows: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Pairs of rows of the same cell that can be similar; rows are sorted by cell."""
    cell, side, node, size, reach, component = (
        rows[name].to_numpy() for name in ("cell", "side", "node", "size", "reach", "component"))
    parity = np.frombuffer(b"".join(rows["parity"].to_pylist()), np.uint64).reshape(len(cell), -1)
    x, step = np.arange(len(cell)), 0
    while len(x):
        step += 1
        x = x[x + step < len(cell)]
        x = x[cell[x] == cell[x + step]]
        y = x + step
        both = size[x] + size[y]
        near = ((component[x] != component[y]) & ((side[x] != side[y]) | (side[x] < 0))
                & (5 * np.minimum(size[x], size[y]) >= 4 * np.maximum(size[x], size[y]))
                & (9 * np.minimum(reach[x], reach[y]) >= 4 * both))
        a, b, both = x[near], y[near], both[near]
        near = 9 * np.bitwise_count(parity[a] ^ parity[b]).sum(axis=1, dtype=np.int64) <= both
        a, b = node[a[near]], node[b[near]]
        if len(a):
            yield pa.RecordBatch.from_pydict({"a": np.minimum(a, b), "b": np.maximum(a, b)})


def possible_pairs(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs whose sets can be similar by their parities.

    Where the parities of two sets differ in n cells, the sets differ in n
    shingles at least; sets of similarity 0.8 differ in a ninth of their joint
    size at most. So this drops no similar pair, and it spares most others the
    reading of their texts.
    """
    def compare(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in source:
            if not batch.num_rows:
                continue
            x, y = (np.frombuffer(b"".join(batch[c].to_pylist()), np.uint64).reshape(batch.num_rows, -1) for c in "xy")
            apart = np.bitwise_count(x ^ y).sum(axis=1)
            keep = 9 * apart <= batch["size"].to_numpy()
            yield pa.RecordBatch.from_pydict({"a": batch["a"], "b": batch["b"]}).filter(pa.array(keep))

    side = sets.select("node", "size", "parity")
    both = (pairs.join(side.toDF("a", "m", "x"), "a").join(side.toDF("b", "n", "y"), "b")
            .select("a", "b", (F.col("m") + F.col("n")).alias("size"), "x", "y"))
    return both.mapInArrow(compare, "a bigint, b bigint")


def similar_pairs(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """Those of the pairs ``a``, ``b`` whose shingle sets have a similarity of 0.8 or more."""
    def sets(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches(source, 500):
            found = [np.unique(shingle_hashes(t)).tobytes() for t in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_pydict({"node": batch["doc_id"], "found": pa.array(found, pa.binary())})

    def compare(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in source:
            keep = []
            for x, y in zip(batch["x"], batch["y"]):
                x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                both = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * both >= 80 * (len(x) + len(y) - both))
            yield pa.RecordBatch.from_pydict({"a": batch["a"], "b": batch["b"]}).filter(pa.array(keep, pa.bool_()))

    nodes = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    found = stored(docs.select("doc_id", "text").join(nodes, "doc_id", "left_semi")
                   .mapInArrow(sets, "node bigint, found binary"), "sets")
    both = (pairs.join(found.select(F.col("node").alias("a"), F.col("found").alias("x")), "a")
            .join(found.select(F.col("node").alias("b"), F.col("found").alias("y")), "b"))
    similar = stored(both.select("a", "b", "x", "y").mapInArrow(compare, "a bigint, b bigint"), "similar")
    discard(found)
    return similar


def similar_groups(docs: DataFrame) -> DataFrame:
    """``n_shingles`` and ``component_id`` of every text.

    Texts are linked when their sets of 5-word shingles have a Jaccard
    similarity of 0.8 or more; equal sets count as one text. Within each bucket
    every set is first compared with the centre. That joins almost every group
    of copies without forming its pairs. What then still meets across groups is
    compared pair by pair inside its bucket, so no link between two groups is lost. Texts without
    words are alone. ``doc_id`` should be unique.
    """
    features = stored(set_features(docs, shingle_loads(docs)), "sets")
    classes = stored(features.where("size > 0").groupBy("size", "mark").agg(F.min("doc_id").alias("node")), "classes")
    sets = features.withColumnRenamed("doc_id", "node").join(classes.select("node", "size", "mark"),
                                                             ["node", "size", "mark"], "left_semi")
    keys = signature_keys(sets, size_border(features))
    met = stored(shared_keys(keys), "shared")
    close = 5 * F.least("size", "centre_size") >= 4 * F.greatest("size", "centre_size")
    stars = met.where(close & (F.col("node") != F.col("centre"))).select(
        F.least("node", "centre").alias("a"), F.greatest("node", "centre").alias("b")).distinct()
    texts = docs.where("doc_id is not null")
    stars = stored(possible_pairs(stars, sets), "stars")
    links = similar_pairs(stars, texts)
    groups_of = stored(connected_components(links), "groups")

    members = met.where("many").join(groups_of, "node", "left").select(
        "key", "node", "size", "reach", F.coalesce("component", "node").alias("component"))
    rest = pairs_across(members, sets).join(stars, ["a", "b"], "left_anti")
    rest = stored(rest, "rest")
    discard(met, stars, groups_of)
    more = similar_pairs(rest, texts)
    final = connected_components(links.unionByName(more))
    marks = stored(features.select("doc_id", "size", "mark"), "marks")
    discard(rest, links, more, features)
    classes = classes.join(final, "node", "left").select("size", "mark", F.coalesce("component", "node").alias("component"))
    return (marks.join(classes, ["size", "mark"], "left")
            .select("doc_id", F.col("size").cast("bigint").alias("n_shingles"),
                    F.coalesce("component", "doc_id").alias("component_id")))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate documents."""
    return similar_groups(documents(spark, folder))
