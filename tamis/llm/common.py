"""Shared steps of the corpus operators: their input and word hashing."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tamis.session import read_table, ship_package

_MUL = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xFF51AFD7ED558CCD)
_SHIFT = np.uint64(33)
_LETTERS = 4_000_000


def documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ``documents`` table of a data folder, ready for Python tasks."""
    ship_package(spark)
    return read_table(spark, folder, "documents")


def texts_only(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text``; a missing text reads as the empty one."""
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))


def split_words(text: str | None) -> list[bytes]:
    """Words between ASCII white space, with A-Z lower-cased."""
    return (text or "").encode("utf-8", "replace").lower().split()


def word_hashes(words: list[bytes]) -> np.ndarray:
    """One 64-bit hash per word."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly, so that any bits of them can be used."""
    values = (values ^ (values >> _SHIFT)) * _MIX
    return values ^ (values >> _SHIFT)


def run_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """One hash for every run of ``width`` consecutive words.

    Runs double in length until they reach the width, so a long run costs a
    few passes over the words rather than one for each of its words.
    """
    count = len(hashes) - width + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    done, out, power, factor, block = 0, None, 1, _MUL, hashes
    with np.errstate(over="ignore"):
        while power <= width:
            if width & power:
                part = block[done:done + count]
                out = part if out is None else out * factor + part
                done += power
            size = len(block) - power
            if size > 0:
                block = block[:size] * factor + block[power:power + size]
                factor = factor * factor
            power *= 2
        return mix(out + np.uint64(width))


def shingle_hashes(text: str | None, width: int = 5) -> np.ndarray:
    """Hashes of all ``width``-word shingles, in text order.

    A shorter text is one shingle of all its words; no words give no shingle.
    """
    words = word_hashes(split_words(text))
    return run_hashes(words, min(width, len(words))) if len(words) else words


def signed(values: np.ndarray) -> np.ndarray:
    """The same 64 bits as Spark's signed long."""
    return np.ascontiguousarray(values, np.uint64).view(np.int64)


def batches(source: Iterator[pa.RecordBatch], rows: int = 2000) -> Iterator[pa.RecordBatch]:
    """Arrow batches of at most ``rows`` rows, to bound memory on long texts."""
    for batch in source:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def text_chunks(batch: pa.RecordBatch) -> Iterator[tuple[list[int], list[str]]]:
    """Ids and texts of a batch, a few million letters at a time. Rows without either are left out."""
    ids, texts, letters = [], [], 0
    for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
        if doc_id is None or not text:
            continue
        ids.append(doc_id)
        texts.append(text)
        letters += len(text)
        if letters > _LETTERS:
            yield ids, texts
            ids, texts, letters = [], [], 0
    if ids:
        yield ids, texts
