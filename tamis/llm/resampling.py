"""Drawing documents that look like a target collection.

Words and word runs are hashed into a fixed number of buckets. A bucket that is
fuller in the target texts than in the documents has a positive gain, and a
document weighs what its features gain. Noise that depends on the document's id
alone turns the highest weights into a random draw without replacement, in
proportion to them. The cut-off is found by selection, so that only
the documents drawn are ever sorted.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tamis.llm.common import batches, documents
from tamis.operators.ordering import assign_ids
from tamis.session import read_table, stored

#: Letters, digits and everything beyond ASCII make words, with A-Z lower-cased.
_WORD_BYTES = bytes(b if chr(b).isalnum() or b > 127 else 32 for b in bytes(range(256)).lower())


class _Buckets(dict):
    """The bucket of every feature met so far."""

    def __init__(self, buckets: int):
        super().__init__()
        self._buckets = buckets

    def __missing__(self, feature: bytes) -> int:
        self[feature] = bucket = crc32(feature) % self._buckets
        return bucket


def feature_buckets(texts: DataFrame, buckets: int, longest: int = 1, remember: int = 1_000_000) -> DataFrame:
    """``n_words``, ``n_features`` and ``features``, the bucket of each feature, beside the other columns.

    Features are all runs of 1 to ``longest`` words, repeats included. A missing
    text has none.
    """
    kind = np.min_scalar_type(buckets - 1)

    def hashed(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _Buckets(buckets)
        for batch in batches(source):
            counts, found = [], []
            for text in batch["text"].to_pylist():
                words = (text or b"").translate(_WORD_BYTES).split()
                runs = list(words)
                for width in range(2, longest + 1):
                    runs += map(b" ".join, zip(*(words[k:] for k in range(width))))
                counts.append((len(words), len(runs)))
                found.append(np.fromiter(map(known.__getitem__, runs), kind, len(runs)).tobytes())
            if len(known) > remember:
                known = _Buckets(buckets)
            words, features = np.array(counts, np.int64).reshape(-1, 2).T
            out = batch.drop_columns(["text"])
            for name, values in (("n_words", words), ("n_features", features), ("features", found)):
                out = out.append_column(name, pa.array(values))
            yield out

    others = [field for field in texts.schema if field.name != "text"]
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in others),
                        "n_words bigint", "n_features bigint", "features binary"])
    return (texts.select(*[f.name for f in others], F.col("text").cast("binary").alias("text"))
            .mapInArrow(hashed, schema))


def bucket_counts(features: DataFrame, buckets: int) -> np.ndarray:
    """How many features fall into each bucket, counted in every task first."""
    kind = np.min_scalar_type(buckets - 1)

    def count(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in source:
            for ids in batch["features"].to_pylist():
                total += np.bincount(np.frombuffer(ids, kind), minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"bucket": used, "n": total[used]})

    out = np.zeros(buckets, np.int64)
    counted = features.select("features").mapInArrow(count, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n").alias("n"))
    for bucket, n in counted.collect():
        out[bucket] = n
    return out


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of target to source shares, one added to each count."""
    many, few = int(source.sum()) + len(source), int(target.sum()) + len(target)
    return np.array([math.floor(1000 * math.log((t + 1) * many / ((s + 1) * few)))
                     for s, t in zip(source.tolist(), target.tolist())], np.int64)


def document_weights(features: DataFrame, gains: np.ndarray) -> DataFrame:
    """``weight``, the sum of gains over a document's features, in place of ``features``."""
    kind = np.min_scalar_type(len(gains) - 1)

    def weigh(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in source:
            sums = [int(gains[np.frombuffer(ids, kind)].sum()) for ids in batch["features"].to_pylist()]
            yield batch.drop_columns(["features"]).append_column("weight", pa.array(sums, pa.int64()))

    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in features.schema if f.name != "features")
    return features.mapInArrow(weigh, f"{kept}, weight bigint")


def _middle(score: np.ndarray, key: np.ndarray, weight: np.ndarray) -> tuple[int, int] | None:
    """The weighted median in drawing order: from the highest score down, ties to the smaller key."""
    if not len(score):
        return None
    order = np.lexsort((key, -score))
    reached = np.cumsum(weight[order])
    at = order[np.searchsorted(reached, (reached[-1] + 1) // 2)]
    return int(score[at]), int(key[at])


def _before(score, key, mark: tuple[int, int]):
    """Whether rows (arrays or columns) are drawn before ``mark``."""
    return (score > mark[0]) | ((score == mark[0]) & (key < mark[1]))


def _between(score, key, first: tuple[int, int] | None, last: tuple[int, int] | None, whole):
    """Whether rows are drawn after ``first`` and before ``last``, where these are given."""
    if first:
        whole = whole & ~_before(score, key, (first[0], first[1] + 1))
    return whole & _before(score, key, last) if last else whole


_SIDES = pa.schema([("side", pa.string()), ("n", pa.int64()), ("score", pa.int64()), ("key", pa.int64())])


def _sides(first, pivot, last):
    """Tells, for one partition, how many rows lie on each side of the pivot, and their medians."""
    def tell(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [(b["score"].to_numpy(), b["key"].to_numpy()) for b in source if b.num_rows]
        if not parts:
            return
        score, key = (np.concatenate(x) for x in zip(*parts))
        whole = np.ones(len(score), bool)
        left = _between(score, key, first, pivot or last, whole)
        right = _between(score, key, pivot, last, whole) if pivot else ~whole
        same = (score == pivot[0]) & (key == pivot[1]) if pivot else ~whole
        for side, rows in (("left", left), ("same", same), ("right", right)):
            n = int(rows.sum())
            middle = _middle(score[rows], key[rows], np.ones(n, np.int64)) or (None, None)
            yield pa.RecordBatch.from_pylist([{"side": side, "n": n, "score": middle[0], "key": middle[1]}], schema=_SIDES)
    return tell


def cutoff(keys: DataFrame, wanted: int) -> tuple[int, int] | None:
    """``score`` and ``key`` of the row at place ``wanted``, from the highest score down.

    Each partition tells the median of its remaining rows and how many they are.
    The median of these, weighted by those sizes, has at least a quarter of
    all remaining rows on either side, so every round discards that much or
    ends. One pass counts both sides of a pivot and finds their medians, so a
    round is one job that sends three rows per task to the driver. When an
    eighth is left it is stored anew: all rounds together read the rows a few
    times only. Null if there are fewer rows than wanted.
    """
    first = pivot = last = held = None
    while True:
        rows = keys.mapInArrow(_sides(first, pivot, last), "side string, n bigint, score bigint, key bigint").collect()
        left, same, right = (sum(r.n for r in rows if r.side == side) for side in ("left", "same", "right"))
        if not 0 < wanted <= left + same + right:
            return None
        if left < wanted <= left + same:
            return pivot
        if wanted <= left:
            side, last, remaining = "left", pivot or last, left
        else:
            side, first, remaining, wanted = "right", pivot, right, wanted - left - same
        told = [r for r in rows if r.side == side and r.n]
        pivot = _middle(*(np.array([r[name] for r in told], np.int64) for name in ("score", "key", "n")))
        held = held or remaining
        if remaining * 8 <= held:
            keys = stored(keys.where(_between(F.col("score"), F.col("key"), first, last, F.lit(True))), "keys")
            held = remaining


def draw_highest(scored: DataFrame, wanted: int) -> DataFrame:
    """Adds ``rank`` (1, 2, ...) to the ``wanted`` rows of highest ``score``, ties to the smaller ``doc_id``.

    Rows whose ``eligible`` is false, or without a score, are never drawn. Only
    the rows drawn are sorted.
    """
    mark = cutoff(scored.where("eligible and score is not null").select("score", F.col("doc_id").alias("key")), wanted)
    if mark is None:
        return scored.withColumn("rank", F.lit(None).cast("bigint"))
    reached = _before(F.col("score"), F.col("doc_id"), (mark[0], mark[1] + 1))
    drawn = F.coalesce(F.col("eligible") & reached, F.lit(False))
    ranked = assign_ids(scored.where(drawn), [F.desc("score"), F.asc("doc_id")], out="rank")
    # Repeated rows of the last one drawn share its key and may be more than wanted.
    ranked = ranked.withColumn("rank", F.when(F.col("rank") <= wanted, F.col("rank")))
    return ranked.unionByName(scored.where(~drawn).withColumn("rank", F.lit(None).cast("bigint")))


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, least_words: int = 20, longest: int = 1,
             buckets: int = 10_000, seed: int = 2024) -> DataFrame:
    """Every document's likeness to the ``target`` texts, and the rank of those drawn.

    ``percent`` of the documents with at least ``least_words`` words are drawn.
    Returns ``doc_id``, ``n_features``, ``weight``, ``score`` and ``rank``, null
    for documents that aren't drawn. Empty and missing texts weigh 0. Documents
    without an id get no score and are never drawn. Repeated rows count as often
    as they occur. Other columns don't matter.
    """
    features = stored(feature_buckets(docs.select("doc_id", "text"), buckets, longest), "features")
    gains = bucket_gains(bucket_counts(features, buckets),
                         bucket_counts(feature_buckets(target.select("text"), buckets, longest), buckets))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256)
    share = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    scored = stored(document_weights(features, gains).select(
        "doc_id", "n_features", "weight",
        (F.col("weight") + F.floor(-1000 * F.log(-F.log(share)))).alias("score"),
        (F.col("n_words") >= least_words).alias("eligible")), "scores")
    wanted = percent * scored.where("eligible and doc_id is not null").count() // 100
    return draw_highest(scored, wanted).select("doc_id", "n_features", "weight", "score", "rank")


def resampled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A tenth of all documents, drawn to look like the benchmark texts."""
    return resample(documents(spark, folder), read_table(spark, folder, "benchmark"))
