"""Near copies of whole paragraphs, found by MinHash bands.

A paragraph begins where a line does and ends with the first line end after at
least 50 words, so that copies begin and end alike whatever stands around them.
Its words travel as 16-bit hashes, from which the shingle sets are compared. A
changed word so passes for the old one in one of 65,536 cases.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tamis.llm.buckets import in_cells, whole_groups
from tamis.llm.common import batches, mix, run_hashes, signed, text_chunks, word_hashes
from tamis.operators.graph import connected_components
from tamis.session import discard, stored

PARAGRAPH, SHINGLE = 50, 5
_ROWS = 2
_PARITY = 512
_BUCKET = 1024
_PLACE = "named_struct('doc_id', doc_id, 'word_start', word_start, 'word_end', word_end)"


def bands_for(recall: float, similarity: float = 0.8, rows: int = _ROWS) -> int:
    """The fewest bands in which sets of this similarity share a signature with this probability."""
    return math.ceil(math.log(1 - recall) / math.log(1 - similarity ** rows))


def cut_paragraphs(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all words of the texts in a row; for each paragraph its text, the text's first word, its own and its end."""
    words, ends, last = [], [], []
    for text in texts:
        for line in text.encode("utf-8", "replace").lower().split(b"\n"):
            if found := line.split():
                words += found
                ends.append(len(words))
        last.append(len(words))
    ends, last = np.array(ends, np.int64), np.array(last, np.int64)
    starts = np.concatenate([np.zeros(1, np.int64), ends])[:len(ends)]
    own = np.searchsorted(last, starts, side="right")
    whole = starts + PARAGRAPH <= last[own] if len(ends) else np.empty(0, bool)
    starts, own = starts[whole], own[whole]
    return (word_hashes(words), own, np.concatenate([np.zeros(1, np.int64), last])[own], starts,
            ends[np.searchsorted(ends, starts + PARAGRAPH)])


def _signatures(shingles: np.ndarray, starts: np.ndarray, ends: np.ndarray, bands: int) -> np.ndarray:
    """One row of band signatures for each paragraph."""
    edges = np.stack([starts, ends - SHINGLE + 1], axis=1).ravel()
    out = np.zeros((len(starts), bands), np.uint64)
    for k in range(bands * _ROWS):
        # Mixed twice: after one multiplication the orders would only be rotations of each other.
        order = np.append(mix(mix(shingles + np.uint64(k + 1))), np.uint64(0))
        out[:, k // _ROWS] = mix(out[:, k // _ROWS] + np.minimum.reduceat(order, edges)[::2] + np.uint64(k))
    return out


def signed_paragraphs(docs: DataFrame, bands: int) -> DataFrame:
    """Every paragraph with its place, a hash of its shingles, its band signatures and its words."""
    def sign(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches(source, 1000):
            for ids, texts in text_chunks(batch):
                words, own, first, starts, ends = cut_paragraphs(texts)
                if not len(starts):
                    continue
                shingles = run_hashes(words, SHINGLE)
                sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(shingles, dtype=np.uint64)])
                keys = _signatures(shingles, starts, ends, bands)
                short = (words >> np.uint64(48)).astype("<u2").tobytes()
                yield pa.RecordBatch.from_pydict({
                    "doc_id": np.array(ids, np.int64)[own], "word_start": (starts - first).astype(np.int32),
                    "word_end": (ends - first).astype(np.int32),
                    "whole": signed(mix(sums[ends - SHINGLE + 1] - sums[starts])),
                    "bands": pa.FixedSizeListArray.from_arrays(pa.array(signed(keys.ravel())), bands).cast(pa.list_(pa.int64())),
                    "words": pa.array([short[2 * a:2 * b] for a, b in zip(starts.tolist(), ends.tolist())], pa.binary())})

    return docs.select("doc_id", "text").mapInArrow(
        sign, "doc_id bigint, word_start int, word_end int, whole bigint, bands array<bigint>, words binary")


def _shingle_sets(column: pa.Array) -> np.ndarray:
    """Row number (upper 20 bits) and hash of all distinct shingles of the paragraphs, sorted."""
    parts = column.to_pylist()
    size = np.array([len(p) // 2 for p in parts], np.int64)
    shingles = run_hashes(mix(np.frombuffer(b"".join(parts), "<u2").astype(np.uint64) + np.uint64(1)), SHINGLE)
    row = np.repeat(np.arange(len(parts), dtype=np.uint64), size)
    inside = np.arange(len(row)) <= np.repeat(np.cumsum(size) - SHINGLE, size)
    return _distinct((row[inside] << np.uint64(44)) | (shingles[inside[:len(shingles)]] >> np.uint64(20)))


def _distinct(values: np.ndarray) -> np.ndarray:
    """Like ``np.unique``, which takes many times longer on 64-bit hashes."""
    values = np.sort(values)
    return values[np.concatenate([np.ones(min(len(values), 1), bool), values[1:] != values[:-1]])]


def _per_row(sets: np.ndarray, rows: int) -> np.ndarray:
    return np.bincount((sets >> np.uint64(44)).astype(np.int64), minlength=rows)


def near_pairs(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Those of the pairs ``a``, ``b`` whose shingle sets have a Jaccard similarity of at least 0.8."""
    def compare(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches(source, 5000):
            x, y = _shingle_sets(batch["x"]), _shingle_sets(batch["y"])
            union = _per_row(_distinct(np.concatenate([x, y])), batch.num_rows)
            both = _per_row(x, batch.num_rows) + _per_row(y, batch.num_rows) - union
            yield pa.RecordBatch.from_pydict({"a": batch["a"], "b": batch["b"]}).filter(pa.array(100 * both >= 80 * union))

    return (pairs.join(texts.select(F.col("whole").alias("a"), F.col("words").alias("x")), "a")
            .join(texts.select(F.col("whole").alias("b"), F.col("words").alias("y")), "b")
            .select("a", "b", "x", "y").mapInArrow(compare, "a bigint, b bigint"))


def _shared(sets: np.ndarray, size: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many shingles the sets of two rows have in common, for each pair of rows."""
    starts, both = np.cumsum(size) - size, []
    for rows in (a, b):
        ends = np.cumsum(size[rows])
        at = np.arange(ends[-1]) + np.repeat(starts[rows] - ends + size[rows], size[rows])
        pair = np.repeat(np.arange(len(rows), dtype=np.uint64), size[rows])
        both.append((pair << np.uint64(44)) | (sets[at] & np.uint64((1 << 44) - 1)))
    found = np.sort(np.concatenate(both))
    return _per_row(found[1:][found[1:] == found[:-1]], len(a))


def _cell_links(rows: pa.RecordBatch) -> pa.RecordBatch:
    """Near pairs that join the components of rows in the same cell; rows are sorted by cell.

    A pair is only compared while nothing has joined its components, so there
    are fewer links than rows. Sets whose parities differ in n places differ in
    n shingles at least, which spares most pairs that are not near.
    """
    cell, side, node, component = (rows[name].to_numpy() for name in ("cell", "side", "node", "component"))
    sets = _shingle_sets(rows["words"])
    size, group = _per_row(sets, len(cell)), np.unique(component, return_inverse=True)[1]
    place = ((sets >> np.uint64(44)) * np.uint64(_PARITY) + sets % np.uint64(_PARITY)).astype(np.int64)
    odd = (np.bincount(place, minlength=len(cell) * _PARITY).reshape(-1, _PARITY) & 1).astype(bool)
    parity = np.packbits(odd, axis=1).view(np.uint64)
    x, step, links = np.arange(len(cell)), 0, []
    while len(x):
        step += 1
        x = x[x + step < len(cell)]
        x = x[cell[x] == cell[x + step]]
        y = x + step
        open_ = ((group[x] != group[y]) & ((side[x] != side[y]) | (side[x] < 0))
                 & (5 * np.minimum(size[x], size[y]) >= 4 * np.maximum(size[x], size[y])))
        a, b = x[open_], y[open_]
        alike = 9 * np.bitwise_count(parity[a] ^ parity[b]).sum(axis=1, dtype=np.int64) <= size[a] + size[b]
        a, b = a[alike], b[alike]
        if not len(a):
            continue
        both = _shared(sets, size, a, b)
        near = 100 * both >= 80 * (size[a] + size[b] - both)
        for one, other in zip(a[near].tolist(), b[near].tolist()):
            if group[one] != group[other]:
                group[group == group[other]] = group[one]
                links.append((one, other))
    a, b = node[np.array(links, np.int64).reshape(-1, 2)].T
    return pa.RecordBatch.from_pydict({"a": np.minimum(a, b), "b": np.maximum(a, b)})


def links_across(members: DataFrame, texts: DataFrame) -> DataFrame:
    """Near pairs ``a``, ``b`` that join different components which share a key.

    ``members`` has ``key``, ``node`` and ``component``. All pairs of a key count,
    but what is joined already is not compared again, so a large group of near
    copies gives links in proportion to its size. Keys of two nodes are left out:
    their one pair is known.
    """
    buckets = (members.groupBy("key").agg(F.min("component").alias("x"), F.max("component").alias("y"), F.count(F.lit(1)).alias("n"))
               .where("x <> y and n > 2").select("key", F.ceil(F.col("n") / _BUCKET).cast("int").alias("blocks")))
    rows = (in_cells(members.join(buckets, "key"), "node", "component")
            .join(texts.select(F.col("whole").alias("node"), "words"), "node"))

    def compare(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(_cell_links, whole_groups(source, "cell"))

    return (rows.repartition("cell").sortWithinPartitions("cell").select("cell", "side", "node", "component", "words")
            .mapInArrow(compare, "a bigint, b bigint").distinct())


def near_paragraphs(docs: DataFrame, recall: float = 0.98) -> DataFrame:
    """Paragraphs that have near copies: a Jaccard similarity of at least 0.8 over 5-word shingles.

    Equal paragraphs count as one while near ones are looked for. Those that
    share a band signature are first compared with one of them, which joins most
    groups of copies; what then still meets across groups is compared until it is
    joined. Returns ``key`` (one per component of near copies), ``doc_id``,
    ``word_start``, ``word_end`` and ``again``, false for the first of a
    component and for what overlaps it. Missing texts, those of fewer than 50
    words and rows without a ``doc_id`` have no paragraphs.
    """
    places = stored(signed_paragraphs(docs, bands_for(recall)), "paragraphs")
    keys = places.select("whole", F.explode("bands").alias("key"))
    centres = (keys.groupBy("key").agg(F.min("whole").alias("a"), F.max("whole").alias("most"))
               .where("a <> most").select("key", "a"))
    met = stored(keys.join(centres, "key").select("key", "a", F.col("whole").alias("b")).distinct(), "met")
    texts = stored(places.select("whole", "words").join(met.select(F.col("b").alias("whole")).distinct(), "whole", "left_semi")
                   .dropDuplicates(["whole"]), "paragraph-words")
    spots = stored(places.select("whole", "doc_id", "word_start", "word_end"), "paragraph-places")
    discard(places)
    stars = met.where("a <> b").select("a", "b").distinct()
    links = stored(near_pairs(stars, texts), "near")
    groups = stored(connected_components(links), "near-groups")

    members = met.select("key", F.col("b").alias("node")).join(groups, "node", "left").select(
        "key", "node", F.coalesce("component", "node").alias("component"))
    more = stored(links_across(members, texts), "more")
    discard(met, texts, groups)
    alike = connected_components(links.unionByName(more)).select(F.col("node").alias("whole"), F.col("component").alias("key"))
    found = stored(spots.join(alike, "whole").select("key", "doc_id", "word_start", "word_end"), "near-places")
    discard(spots, links, more)
    firsts = found.groupBy("key").agg(F.min(F.expr(_PLACE)).alias("first"))
    again = (F.col("doc_id") != F.col("first.doc_id")) | (F.col("word_start") >= F.col("first.word_end"))
    return found.join(firsts, "key").select("key", "doc_id", "word_start", "word_end", again.alias("again"))
