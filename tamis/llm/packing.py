"""Best-fit packing of documents into fixed-length training sequences.

The packer works on how many pieces there are of each length, never on the
pieces themselves, so its plan costs the same for a thousand documents and for
a trillion. Spark then finds each piece's place from its rank among the pieces
of its length.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tamis.llm.common import batches, documents, texts_only
from tamis.llm.tokens import default_tokenizer, encoder
from tamis.session import stored

_END = np.uint32(0).tobytes()
_PIECES = ("doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, "
           "ids binary, task int, nth bigint")


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int, keep_ids: bool = False) -> DataFrame:
    """Token ids of each text, cut to ``capacity``; one row per piece.

    Every document ends with id 0. Only a document that is longer than the
    capacity is cut; its first piece takes what does not fill a whole one.
    ``task`` and ``nth`` number the pieces of one length within a task. The
    ids themselves are returned only on request.
    """
    def cut(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, task, nth = encoder(tokenizer).encode, TaskContext.get().partitionId(), defaultdict(int)
        for batch in batches(source):
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
                ids = encode(text) + _END
                total = len(ids) // 4
                start, end, piece = 0, total % capacity or capacity, 0
                while start < total:
                    part = ids[4 * start:4 * end]
                    length = end - start
                    rows.append((doc_id, piece, start, length, zlib.crc32(part),
                                 part if keep_ids else None, task, nth[length]))
                    nth[length] += 1
                    start, end, piece = end, end + capacity, piece + 1
            columns = list(zip(*rows))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (
                    pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary(),
                    pa.int32(), pa.int64()))],
                names=["doc_id", "piece", "start", "length", "ids_crc32", "ids", "task", "nth"])

    return texts_only(docs).mapInArrow(cut, _PIECES)


class PackingPlan:
    """Where the n-th piece of each length goes.

    ``places`` holds rows (length, from, until, sequence, each, offset): the
    pieces of that length with ranks from ``from`` up to ``until`` go into
    consecutive sequences, ``each`` of them side by side from ``offset`` on.
    """

    def __init__(self, counts: dict[int, int], capacity: int):
        self.capacity = capacity
        self.left = {n: c for n, c in counts.items() if c > 0}
        self.used: dict[int, int] = defaultdict(int)
        self.places: list[tuple[int, int, int, int, int, int]] = []
        self.sequences = 0
        self._fix_dominant()
        self._best_fit()

    def _take(self, length: int, sequences: int, each: int, first: int, offset: int) -> None:
        rank = self.used[length]
        self.places.append((length, rank, rank + sequences * each, first, each, offset))
        self.used[length] += sequences * each
        self.left[length] -= sequences * each
        if not self.left[length]:
            del self.left[length]

    def _fix_dominant(self) -> None:
        """Fix sets that are at least as good as any other around the longest piece.

        Take the longest piece left. If nothing fits beside it, it stays alone.
        If a piece fills the rest exactly, no other company is better. If at
        most one more piece can fit, the longest that fits is best. If two at
        most can fit, one piece that is as long as any fitting pair is best.
        These are the dominance tests for sets of up to two companions; a
        length that passes none of them goes to the best-fit step.
        """
        for length in sorted(self.left, reverse=True):
            while self.left.get(length):
                room = self.capacity - length
                rest = sorted(n for n in self.left if n <= room)
                if length in rest and self.left[length] == 1:
                    rest.remove(length)
                if not rest:
                    count = self.left[length]
                    self._take(length, count, 1, self.sequences, 0)
                    self.sequences += count
                    continue
                small = self._smallest(rest, length, 3)
                best = rest[-1]
                one = len(small) < 2 or small[0] + small[1] > room
                two = len(small) < 3 or sum(small) > room
                if best != room and not one and not (two and best >= self._best_pair(rest, length, room)):
                    break
                if best == length:
                    count = self.left[length] // 2
                    self._take(length, count, 2, self.sequences, 0)
                else:
                    count = min(self.left[length], self.left[best])
                    self._take(length, count, 1, self.sequences, 0)
                    self._take(best, count, 1, self.sequences, length)
                self.sequences += count

    def _copies(self, length: int, longest: int) -> int:
        return self.left[length] - (length == longest)

    def _smallest(self, rest: list[int], longest: int, most: int) -> list[int]:
        out: list[int] = []
        for length in rest:
            out += [length] * min(self._copies(length, longest), most - len(out))
            if len(out) == most:
                break
        return out

    def _best_pair(self, rest: list[int], longest: int, room: int) -> int:
        """The largest total of two pieces that fit together."""
        low, high, best = 0, len(rest) - 1, 0
        while low <= high:
            total = rest[low] + rest[high]
            if total > room:
                high -= 1
            elif low == high:
                return max(best, total if self._copies(rest[low], longest) > 1 else 0)
            else:
                best, low = max(best, total), low + 1
        return best

    def _best_fit(self) -> None:
        """Longest first, each piece into the fullest sequence that still holds it."""
        open_groups: dict[int, list[tuple[int, int]]] = defaultdict(list)
        for length in sorted(self.left, reverse=True):
            for room in sorted(r for r in open_groups if r >= length):
                groups, each = open_groups.pop(room), room // length
                while groups and self.left.get(length):
                    first, count = groups.pop()
                    here = min(count, self.left[length] // each)
                    if here:
                        self._take(length, here, each, first, self.capacity - room)
                        open_groups[room - each * length].append((first, here))
                    if here < count and (some := self.left.get(length, 0)) and some < each:
                        self._take(length, 1, some, first + here, self.capacity - room)
                        open_groups[room - some * length].append((first + here, 1))
                        here += 1
                    if here < count:
                        groups.append((first + here, count - here))
                if groups:
                    open_groups[room] += groups
                if length not in self.left:
                    break
            while count := self.left.get(length, 0):
                each = min(self.capacity // length, count)
                whole = count // each
                self._take(length, whole, each, self.sequences, 0)
                open_groups[self.capacity - each * length].append((self.sequences, whole))
                self.sequences += whole


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to the rows of :func:`token_pieces`.

    Sequences have no gaps and none is longer than the capacity. The plan that
    is broadcast depends on the number of lengths, at most ``capacity``, not on
    the number of pieces.
    """
    spark = pieces.sparkSession
    pieces = stored(pieces, "pieces")
    per_task = pieces.groupBy("length", "task").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    per_task = stored(per_task.withColumn("before", F.coalesce(F.sum("n").over(before), F.lit(0))), "counts")
    counts = {r["length"]: r["n"] for r in per_task.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    plan = spark.createDataFrame(
        PackingPlan(counts, capacity).places,
        "length bigint, low bigint, high bigint, sequence bigint, each bigint, at bigint")
    rank = F.col("before") + F.col("nth")
    ranked = (pieces.join(per_task.select("length", "task", "before"), ["length", "task"])
              .withColumn("rank", rank).drop("before"))
    step = F.col("rank") - F.col("low")
    return (ranked.join(F.broadcast(plan), ["length"])
            .where((F.col("rank") >= F.col("low")) & (F.col("rank") < F.col("high")))
            .withColumn("sequence_id", F.col("sequence") + F.expr("(rank - low) div each"))
            .withColumn("offset", F.col("at") + F.pmod(step, F.col("each")) * F.col("length"))
            .drop("task", "nth", "rank", "low", "high", "sequence", "each", "at"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of at most 2048 tokens."""
    pieces = token_pieces(documents(spark, folder), default_tokenizer(), 2048)
    return pack_pieces(pieces, 2048).drop("ids")
