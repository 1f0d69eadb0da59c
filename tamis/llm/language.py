"""Language identification from averaged subword embeddings.

A text is the mean of the embeddings of its hashed letter runs; a linear
softmax on that mean gives the language. The embeddings and the softmax are
trained together by stochastic gradient descent on a bounded sample.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tamis.llm.common import batches, documents, mix

_BUCKETS = 1 << 14
_RUNS = (2, 3, 4)
_PRIME = np.uint64(0x100000001B3)


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """For each Unicode code point, whether it is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def subwords(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of a text's letter runs and the share of each.

    A run has two to four characters and may begin or end at a word's border.
    Without a letter both are empty.
    """
    codes = np.frombuffer((text or "").lower().encode("utf-32-le", "replace"), np.uint32)
    is_letter = _letters()[codes] if len(codes) else np.empty(0, bool)
    if not is_letter.any():
        return np.empty(0, np.int64), np.empty(0, np.float32)
    is_letter = np.concatenate(([False], is_letter, [False]))
    codes = np.where(is_letter, np.concatenate(([0], codes, [0])), 0).astype(np.uint64)
    total = np.zeros(_BUCKETS, np.int64)
    with np.errstate(over="ignore"):
        for width in _RUNS:
            count = len(codes) - width + 1
            if count <= 0:
                continue
            run, inside = np.full(count, np.uint64(width)), np.ones(count, bool)
            for k in range(width):
                run = run * _PRIME + codes[k:k + count]
                if 0 < k < width - 1 or width == 2:
                    inside &= is_letter[k:k + count]
            total += np.bincount((mix(run[inside]) % np.uint64(_BUCKETS)).astype(np.int64), minlength=_BUCKETS)
    found = np.flatnonzero(total)
    return found, (total[found] / max(1, total.sum())).astype(np.float32)


@dataclass
class LanguageModel:
    """Scores of every bucket for every language, and how sure to be of them."""

    languages: list[str]
    weights: np.ndarray
    bias: np.ndarray
    temperature: float
    reject_below: float

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """The best language, its probability and whether it is sure enough."""
        found, share = subwords(text)
        if not len(found) or not self.languages:
            return "und", 0.0, False
        chances = _softmax((share @ self.weights[found] + self.bias) / self.temperature)
        best = int(chances.argmax())
        return self.languages[best], float(chances[best]), bool(chances[best] >= self.reject_below)


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def fit_languages(rows: list[tuple[str, np.ndarray, np.ndarray]], size: int = 16, epochs: int = 4,
                  rate: float = 4.0, seed: int = 7) -> LanguageModel:
    """Trains on (language, buckets, shares) rows.

    Every fifth row is left out of training. On those rows the temperature is
    set that makes the probabilities fit best, and the rejection threshold
    under which a wrong answer is likelier than a right one.
    """
    languages = sorted({r[0] for r in rows})
    rng = np.random.default_rng(seed)
    vectors = rng.normal(0, 0.1, (_BUCKETS, size)).astype(np.float32)
    output = np.zeros((size, len(languages)), np.float32)
    bias = np.zeros(len(languages), np.float32)
    target = {name: k for k, name in enumerate(languages)}
    kept = [r for k, r in enumerate(rows) if k % 5 or len(rows) < 50]
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for k in rng.permutation(len(kept)):
            name, found, share = kept[k]
            mean = share @ vectors[found]
            wrong = _softmax(mean @ output + bias)
            wrong[target[name]] -= 1
            back = output @ wrong
            output -= step * np.outer(mean, wrong)
            bias -= 0.01 * step * wrong
            vectors[found] -= step * np.outer(share, back)
    weights = vectors @ output
    held = [r for k, r in enumerate(rows) if not k % 5] or rows
    if not held:
        return LanguageModel([], weights, bias, 1.0, 0.0)
    scores = np.array([share @ weights[found] + bias for _, found, share in held])
    truth = np.array([target[r[0]] for r in held])

    def loss(temperature: float) -> float:
        return -np.log(_softmax(scores / temperature)[np.arange(len(held)), truth] + 1e-9).mean()

    temperature = min((0.25 * 1.25**k for k in range(20)), key=loss)
    chances = _softmax(scores / temperature)
    best, right = chances.max(axis=1), chances.argmax(axis=1) == truth
    order = np.argsort(best)
    gain = np.concatenate(([0], np.cumsum(np.where(right[order], -1, 1))))
    cut = int(gain.argmax())
    return LanguageModel(languages, weights, bias, temperature, float(best[order[cut - 1]]) if cut else 0.0)


def labelled_subwords(docs: DataFrame, sample: int) -> list[tuple[str, np.ndarray, np.ndarray]]:
    """Subwords of at most ``sample`` documents with a known language, picked by hash."""
    def read(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches(source):
            found, share = zip(*map(subwords, batch["text"].to_pylist()))
            yield pa.RecordBatch.from_pydict({
                "lang": batch["lang"], "found": pa.array([f.astype("<i2").tobytes() for f in found], pa.binary()),
                "share": pa.array([s.astype("<f4").tobytes() for s in share], pa.binary())})

    known = docs.where("lang is not null and text is not null").select("doc_id", "lang", "text")
    picked = known.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    rows = (known.join(F.broadcast(picked.distinct()), "doc_id", "left_semi").select("lang", "text")
            .mapInArrow(read, "lang string, found binary, share binary").limit(sample))
    return [(r["lang"], np.frombuffer(r["found"], "<i2").astype(np.int64), np.frombuffer(r["share"], "<f4"))
            for r in rows.toLocalIterator() if r["found"]]


def identify_languages(docs: DataFrame, train: Column, sample: int = 3000) -> DataFrame:
    """Language of every whole text: ``lang_pred``, ``score`` and ``sure``.

    The model learns from rows where ``train`` holds. A text that is missing or
    has no letter gets ``und`` with score 0. ``sure`` is false where the
    calibrated probability is too low to trust the answer.
    """
    model = fit_languages(labelled_subwords(docs.where(train), sample))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches(source):
            name, score, sure = zip(*map(shared.value.predict, batch["text"].to_pylist()))
            yield pa.RecordBatch.from_pydict({"doc_id": batch["doc_id"], "lang_pred": name, "score": score, "sure": sure})

    return docs.select("doc_id", "text").mapInArrow(
        predict, "doc_id bigint, lang_pred string, score double, sure boolean")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of all documents; a quarter of them is held out."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    found = identify_languages(documents(spark, folder), ~held_out)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "sure")
