"""Passages that repeat across or within texts, and texts without the repeats.

A text is read as overlapping paragraphs of 50 words, whatever its line ends,
since copied passages seldom begin where a line does. The MinHash signature of
a paragraph is the least hash among its runs of 40 words. Copies of a paragraph
have the same signature, so one band finds all of them.

Edited copies are looked for among paragraphs that begin and end with a line, by
MinHash bands over 5-word shingles and their exact Jaccard similarity. An edited
copy in the middle of a line is only found by its stretches of 50 equal words.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tamis.llm.buckets import by_key, groups
from tamis.llm.common import batches, documents, mix, run_hashes, signed, split_words, text_chunks, word_hashes
from tamis.llm.paragraphs import near_paragraphs
from tamis.operators.graph import connected_components
from tamis.session import discard, stored

PARAGRAPH = 50
_RUN = 40
_SLACK = PARAGRAPH - _RUN
_BITS, _EACH = 12, 5
_SIDES = ["before", "before_more", "after", "after_more"]
_WORD = re.compile(r"[^\x20\x09-\x0D]+")
_FOUND = "key bigint, doc_id bigint, word_start int, word_end int, again boolean"


def _least_runs(runs: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places of the least run of each paragraph, every place once.

    ``starts`` has the first words of all paragraphs, in order. Also the fewest
    and the most words that stand before the run in the paragraphs it signs.
    """
    windows = np.lib.stride_tricks.sliding_window_view(runs, _SLACK + 1)
    at = windows.argmin(axis=1)[starts] + starts
    first = np.flatnonzero(np.concatenate([np.ones(1, bool), at[1:] != at[:-1]]))
    last = np.append(first[1:], len(at)) - 1
    return at[first], at[first] - starts[last], at[first] - starts[first]


def _packed(bits: np.ndarray, at: np.ndarray, step: int, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Twelve bits of each of the ten words that follow (or, backwards, precede) a place, five words to a number.

    Words before ``low`` or from ``high`` on belong to other texts and count as none.
    """
    out = np.zeros((_SLACK // _EACH, len(at)), np.int64)
    for k in range(_SLACK):
        place = at + step * k
        inside = (place >= low) & (place < high)
        out[k // _EACH] |= np.where(inside, bits[np.clip(place, 0, len(bits) - 1)], 0) << (_BITS * (k % _EACH))
    return out


def paragraph_signatures(docs: DataFrame, bands: int = 1) -> DataFrame:
    """One row for each run that signs a paragraph: its place and a trace of its surroundings."""
    def sign(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches(source, 1000):
            for ids, texts in text_chunks(batch):
                words = [split_words(text) for text in texts]
                size = np.array([len(w) for w in words], np.int64)
                ends = np.cumsum(size)
                if size.max() < PARAGRAPH:
                    continue
                # The first words of all paragraphs, text by text.
                starts = np.flatnonzero(np.arange(ends[-1]) + PARAGRAPH <= np.repeat(ends, size))
                words = word_hashes(list(chain.from_iterable(words)))
                runs, bits = run_hashes(words, _RUN), (words % np.uint64((1 << _BITS) - 1)).astype(np.int64) + 1
                for band in range(bands):
                    keys = mix(runs + np.uint64(band)) if band else runs
                    at, fewest, most = _least_runs(keys, starts)
                    text = np.searchsorted(ends, at, side="right")
                    low, high = (ends - size)[text], ends[text]
                    sides = [*_packed(bits, at - 1, -1, low, high), *_packed(bits, at + _RUN, 1, low, high)]
                    yield pa.RecordBatch.from_pydict({
                        "key": signed(keys[at]), "doc_id": np.array(ids, np.int64)[text], "at": (at - low).astype(np.int32),
                        **dict(zip(_SIDES, sides)), "fewest": fewest.astype(np.int8), "most": most.astype(np.int8)})

    return docs.select("doc_id", "text").mapInArrow(
        sign, f"key bigint, doc_id bigint, at int, {', '.join(f'{c} bigint' for c in _SIDES)}, fewest tinyint, most tinyint")


def _alike(columns: dict[str, np.ndarray], side: str, rows: np.ndarray, others: np.ndarray) -> np.ndarray:
    """How many words in a row agree, from the run outwards."""
    same, count = np.ones(len(rows), bool), np.zeros(len(rows), np.int32)
    for k in range(_SLACK):
        bits = columns[side if k < _EACH else f"{side}_more"] >> (_BITS * (k % _EACH))
        a, b = bits[rows] & ((1 << _BITS) - 1), bits[others] & ((1 << _BITS) - 1)
        same = same & (a == b) & (a > 0)
        count += same
    return count


def _words(columns: dict[str, np.ndarray], side: str, rows: np.ndarray, count: int) -> np.ndarray:
    """A hash of the ``count`` words next to the run."""
    near, more = columns[side][rows], columns[f"{side}_more"][rows]
    keep = lambda values, n: values & ((1 << _BITS * min(max(n, 0), _EACH)) - 1)
    return mix(mix(keep(near, count).view(np.uint64)) + keep(more, count - _EACH).view(np.uint64))


def _paragraphs_left(columns: dict[str, np.ndarray], rows: np.ndarray, compared: list) -> Iterator[pa.RecordBatch]:
    """Signed paragraphs that equal none of those compared, under a hash of all their words."""
    for left in range(_SLACK + 1):
        own = (columns["fewest"][rows] <= left) & (left <= columns["most"][rows])
        for before, after in compared:
            own &= (before < left) | (after < _SLACK - left)
        row = rows[own]
        if len(row):
            head, tail = _words(columns, "before", row, left), _words(columns, "after", row, _SLACK - left)
            whole = mix(mix(mix(columns["key"][row].view(np.uint64) + np.uint64(left)) ^ head) + tail)
            start = (columns["at"][row] - left).astype(np.int32)
            yield pa.RecordBatch.from_pydict({
                "key": signed(whole), "doc_id": columns["doc_id"][row], "word_start": start,
                "word_end": start + np.int32(PARAGRAPH), "again": pa.nulls(len(row), pa.bool_())})


def repeated_stretches(signatures: DataFrame) -> DataFrame:
    """Verified stretches of at least 50 words that occur more than once.

    Each run is compared with the first and with the previous one of its
    signature; the words that agree around it decide whether a whole paragraph
    is the same. Paragraphs that equal neither meet all their equals under a
    hash of their own, so that none is lost among variants that share a run.
    ``again`` is false for an occurrence that has none before it.
    """
    def verify(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last_is_repeat = False
        for columns, first, fresh in groups(source, "key"):
            rows = np.flatnonzero(first != np.arange(len(first)))
            rows = rows[rows >= fresh]
            repeats = np.zeros(len(first), bool)
            if fresh == 2:
                repeats[1] = last_is_repeat
            partners, compared = [], []
            for other, new in ((first[rows], True), (rows - 1, first[rows] != rows - 1)):
                # A paragraph that overlaps its equal is no repeat of it.
                apart = new & ((columns["doc_id"][rows] != columns["doc_id"][other])
                               | (columns["at"][rows] - columns["at"][other] >= PARAGRAPH))
                left = np.where(apart, _alike(columns, "before", rows, other), 0)
                right = np.where(apart, _alike(columns, "after", rows, other), 0)
                compared.append((left, right))
                whole = left + right >= _SLACK
                repeats[rows[whole]] = True
                partners.append((rows[whole], other[whole], left[whole], right[whole]))
            for own, other, left, right in partners:
                earliest = ~repeats[other]
                for row, some, again in ((own, slice(None), True), (other, earliest, False)):
                    row, at = row[some], columns["at"][row[some]]
                    yield pa.RecordBatch.from_pydict({
                        "key": columns["key"][row], "doc_id": columns["doc_id"][row],
                        "word_start": (at - left[some]).astype(np.int32),
                        "word_end": (at + _RUN + right[some]).astype(np.int32), "again": np.full(len(row), again)})
            yield from _paragraphs_left(columns, rows, compared)
            last_is_repeat = bool(repeats[-1])

    found = stored(by_key(signatures, "key", "doc_id", "at").mapInArrow(verify, _FOUND), "stretches")
    left, place = found.where("again is null"), F.struct("doc_id", "word_start")
    firsts = left.groupBy("key").agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    apart = (F.col("doc_id") != F.col("first.doc_id")) | (F.col("word_start") - F.col("first.word_start") >= PARAGRAPH)
    met = left.join(firsts, "key").withColumn("again", apart).where(apart | (place == F.col("first"))).select(*found.columns)
    repeated = stored(found.where("again is not null").unionByName(met), "repeated-stretches")
    discard(found)
    return repeated


def repeated_passages(docs: DataFrame, bands: int = 1) -> DataFrame:
    """Every passage of 50 words or more that occurs more than once, edited copies of paragraphs included.

    One row per passage: ``doc_id``, ``word_start``, ``word_end``, ``repeat``
    (false: the first occurrence, which should stay) and ``component_id``, the
    smallest ``doc_id`` among the passages it is linked with. The first
    occurrence is that with the smallest ``doc_id``, then the earliest. Texts of
    fewer than 50 words, empty or missing ones and those without a ``doc_id``
    have no passages.
    """
    equal = repeated_stretches(paragraph_signatures(docs, bands))
    found = (equal.unionByName(near_paragraphs(docs))
             .groupBy("doc_id", "word_start", "word_end", "key").agg(F.max("again").alias("repeat")))
    side = Window.partitionBy("doc_id", "repeat").orderBy("word_start", "word_end", "key")
    reach = F.max("word_end").over(side.rowsBetween(Window.unboundedPreceding, -1))
    opened = found.withColumn("opens", F.when(F.col("word_start") <= reach, 0).otherwise(1))
    merged = stored(opened.withColumn("nth", F.sum("opens").over(side.rowsBetween(Window.unboundedPreceding, 0)))
                    .select("doc_id", "repeat", "nth", "word_start", "word_end", "key",
                            F.xxhash64("doc_id", "repeat", "nth").alias("passage")), "passages")
    discard(equal)
    ties = merged.groupBy("key").agg(F.min("passage").alias("b"))
    links = merged.select("key", F.col("passage").alias("a")).distinct().join(ties, "key").select("a", "b")
    passages = merged.groupBy("passage", "doc_id", "repeat").agg(
        F.min("word_start").alias("word_start"), F.max("word_end").alias("word_end"))
    joined = passages.join(connected_components(links).withColumnRenamed("node", "passage"), "passage", "left")
    joined = joined.withColumn("component", F.coalesce("component", "passage"))
    names = joined.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    found = joined.join(names, "component").select("doc_id", "word_start", "word_end", "repeat", "component_id")
    # A stretch can come first under one signature and lie in a repeat found under another.
    repeats = found.where("repeat")
    wider = repeats.select(F.col("doc_id").alias("_doc"), F.col("word_start").alias("_from"), F.col("word_end").alias("_to"))
    inside = ((F.col("doc_id") == F.col("_doc")) & (F.col("_from") <= F.col("word_start"))
              & (F.col("_to") >= F.col("word_end")))
    return repeats.unionByName(found.where("not repeat").join(wider, inside, "left_anti"))


def without_repeats(docs: DataFrame, bands: int = 1, near: bool = False) -> DataFrame:
    """The texts without their repeated passages; first occurrences stay.

    With ``near``, edited copies of paragraphs go too, which takes another search.
    All columns are kept. A text of which nothing is left is dropped.
    """
    equal = repeated_stretches(paragraph_signatures(docs, bands))
    search = equal.unionByName(near_paragraphs(docs)) if near else equal
    found = stored(search.where("again")
                   .select("doc_id", "word_start", "word_end").distinct(), "repeats")
    discard(equal)
    spans = found.groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("word_start", "word_end"))).alias("_spans"))

    def cut(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches(source):
            texts = [remove_words(t, s) for t, s in zip(batch["text"].to_pylist(), batch["_spans"].to_pylist())]
            at = batch.schema.get_field_index("text")
            yield batch.set_column(at, "text", pa.array(texts, pa.string())).drop_columns(["_spans"])

    marked = docs.join(spans, "doc_id", "left").select(*docs.columns, "_spans")
    changed = marked.where("_spans is not null").mapInArrow(cut, docs.schema).where(F.col("text").rlike(r"\S"))
    return marked.where("_spans is null").drop("_spans").unionByName(changed)


def remove_words(text: str | None, spans: list[dict]) -> str | None:
    """The text without the given ranges of words and the white space after them."""
    if text is None:
        return None
    starts = [m.start() for m in _WORD.finditer(text)] + [len(text)]
    parts, at = [text[:starts[0]]], 0
    for span in spans:
        if span["word_start"] > at:
            parts.append(text[starts[at]:starts[span["word_start"]]])
        at = max(at, min(span["word_end"], len(starts) - 1))
    return "".join(parts) + text[starts[at]:]


def document_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated passages of all documents."""
    return repeated_passages(documents(spark, folder))
