"""Finding benchmark items that leaked into training texts.

Runs of three words that a text shares with an item are the seeds, so that copies
with every fourth word changed still have some. Runs that many items have
count only where the text has no rarer one nearby. Around the seeds, a local
alignment scores how much of the item the text repeats, word for word or with
words changed, added or left out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tamis.llm.common import batches, documents, run_hashes, signed, split_words, word_hashes
from tamis.session import read_table, stored

_SEED = 3
_STRETCH = 6
_FEW_ITEMS = 8
_PASSAGE = 128
_BITS = 24
_REGION = "doc_id bigint, start int, words binary, at array<int>, seeds array<bigint>"


def benchmark_passages(items: DataFrame) -> DataFrame:
    """Benchmark items in passages of at most 128 words, with their seeds.

    One row per seed: ``item_id``, ``passage`` (words before it), ``item_words``
    (32-bit word hashes), ``item_at`` and ``seed``.
    """
    def cut(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in source:
            for item_id, text in zip(batch["item_id"].to_pylist(), batch["text"].to_pylist()):
                words = word_hashes(split_words(text))
                for start in range(0, len(words), _PASSAGE):
                    part = words[start:start + _PASSAGE]
                    runs = run_hashes(part, min(_SEED, len(part)))
                    yield pa.RecordBatch.from_pydict({
                        "item_id": [item_id] * len(runs), "passage": pa.array([start] * len(runs), pa.int32()),
                        "item_words": [part.astype("<u4").tobytes()] * len(runs),
                        "item_at": pa.array(range(len(runs)), pa.int32()), "seed": signed(runs)})

    return items.select("item_id", "text").mapInArrow(
        cut, "item_id bigint, passage int, item_words binary, item_at int, seed bigint")


def seed_filter(seeds: DataFrame) -> np.ndarray:
    """A fixed-size bit map that holds a bit for every seed (and a few others)."""
    bit = F.pmod("seed", F.lit(1 << _BITS))
    blocks = (seeds.select((bit.bitwiseAND(F.lit(4095))).alias("bit"), F.shiftright(bit, 12).alias("block"))
              .groupBy("block").agg(F.collect_set("bit").alias("bits")))
    found = np.zeros(1 << _BITS, bool)
    for row in blocks.toLocalIterator():
        found[(row["block"] << 12) + np.array(row["bits"], np.int64)] = True
    return np.packbits(found)


def seeded_regions(docs: DataFrame, bits: np.ndarray, around: int, widths: list[int]) -> DataFrame:
    """Stretches of the texts that hold possible seeds, ``around`` words wider on both sides.

    ``widths`` are the lengths of seeds in words: shorter items are seeds as a whole.
    """
    shared = docs.sparkSession.sparkContext.broadcast(bits)

    def find(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        have = np.unpackbits(shared.value).astype(bool)
        for batch in batches(source):
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
                words = word_hashes(split_words(text))
                hits, runs = [], []
                for width in widths:
                    own = run_hashes(words, width)
                    hits.append(np.flatnonzero(have[(own & np.uint64((1 << _BITS) - 1)).astype(np.int64)]))
                    runs.append(own[hits[-1]])
                places, runs = np.concatenate(hits), np.concatenate(runs)
                if not len(places):
                    continue
                order = np.argsort(places, kind="stable")
                places, runs = places[order], runs[order]
                for group in np.split(np.arange(len(places)), np.flatnonzero(np.diff(places) > around) + 1):
                    for k in range(0, len(group), 4 * _PASSAGE):
                        rows_here = group[k:k + 4 * _PASSAGE]
                        some = places[rows_here]
                        low = max(0, int(some[0]) - around)
                        rows.append((doc_id, low, words[low:int(some[-1]) + around].astype("<u4").tobytes(),
                                     (some - low).tolist(), signed(runs[rows_here]).tolist()))
            if rows:
                doc_id, low, region, at, seeds = zip(*rows)
                yield pa.RecordBatch.from_pydict({
                    "doc_id": pa.array(doc_id, pa.int64()), "start": pa.array(low, pa.int32()),
                    "words": pa.array(region, pa.binary()), "at": pa.array(at, pa.list_(pa.int32())),
                    "seeds": pa.array(seeds, pa.list_(pa.int64()))})

    return docs.select("doc_id", "text").mapInArrow(find, _REGION)


def align(texts: list[np.ndarray], items: list[np.ndarray], change: float = 1.5, gap: float = 1.0):
    """Best local alignment (Smith-Waterman) of each text with its item.

    An equal word scores 2, a changed one costs ``change`` and a word too many
    or too few ``gap``. Returns the scores, from 0 to 1 for the whole item, and
    the word after the aligned stretch of the text.
    """
    wide, tall = max(map(len, texts)), max(map(len, items))
    text = np.zeros((len(texts), wide), np.int64)
    item = np.full((len(items), tall), -1, np.int64)
    for k, (a, b) in enumerate(zip(texts, items)):
        text[k, :len(a)], item[k, :len(b)] = a.astype(np.int64) + 1, b.astype(np.int64) + 1
    slope = gap * np.arange(wide, dtype=np.float32)
    last = np.zeros((len(texts), wide + 1), np.float32)
    best, end = np.zeros(len(texts), np.float32), np.zeros(len(texts), np.int64)
    for j in range(tall):
        here = last[:, :-1] + np.where(text == item[:, j:j + 1], np.float32(2), np.float32(-change))
        here = np.maximum(np.maximum(here, last[:, 1:] - np.float32(gap)), 0)
        here = np.maximum.accumulate(here + slope, axis=1) - slope
        top = here.argmax(axis=1)
        value = here[np.arange(len(texts)), top]
        end = np.where(value > best, top + 1, end)
        best = np.maximum(best, value)
        last[:, 1:] = here
    return best / (2 * np.array([max(1, len(b)) for b in items])), end


def telling_hits(hits: DataFrame, seeds: DataFrame) -> DataFrame:
    """Hits without those of common seeds beside a rarer one.

    A seed of at most eight items always counts. One of more items counts where no
    rarer one lies among the same six words, so that a common phrase doesn't
    lead to every item that has it.
    """
    spread = seeds.groupBy("seed").agg(F.count_distinct("item_id", "passage").alias("n_items"))
    nearby = Window.partitionBy("doc_id", "start", F.expr(f"at div {_STRETCH}"))
    return (hits.join(spread, "seed").withColumn("rarest", F.min("n_items").over(nearby))
            .where(F.col("n_items") <= F.greatest("rarest", F.lit(_FEW_ITEMS))).drop("n_items", "rarest"))


def find_leaks(docs: DataFrame, items: DataFrame, least: float = 0.5) -> DataFrame:
    """Texts that repeat at least ``least`` of a benchmark item.

    One row per text, item and passage of the item: ``score`` and the stretch of
    words ``word_start`` to ``word_end`` in the text. How many texts hold a seed
    doesn't matter, so other copies of an item never hide an edited one. An item
    of one to three words is found wherever these stand in a row. Texts or
    items that are missing or empty match nothing.
    """
    seeds = stored(benchmark_passages(items), "item-seeds")
    longest = (seeds.agg(F.max(F.length("item_words"))).first()[0] or 0) // 4
    width = F.least(F.length("item_words") / 4, F.lit(_SEED)).cast("int")
    widths = sorted(r[0] for r in seeds.select(width).distinct().collect()) or [_SEED]
    regions = stored(seeded_regions(docs, seed_filter(seeds), longest + longest // 4 + 1, widths), "regions")
    hits = regions.select("doc_id", "start", F.explode(F.arrays_zip("at", "seeds")).alias("hit")).select(
        "doc_id", "start", F.col("hit.at").alias("at"), F.col("hit.seeds").alias("seed"))
    near = F.round((F.col("at") - F.col("item_at")) / longest) if longest else F.lit(0)
    pairs = (telling_hits(hits, seeds).join(seeds.drop("item_words"), "seed")
             .groupBy("doc_id", "start", "item_id", "passage", near.alias("place"))
             .agg(F.min(F.col("at") - F.col("item_at")).alias("offset")))
    passages = seeds.where("item_at = 0").select("item_id", "passage", "item_words").distinct()
    side = longest // 4 + 1
    cut_at = F.greatest(F.col("offset") - side, F.lit(0))
    found = (pairs.join(regions.select("doc_id", "start", "words"), ["doc_id", "start"])
             .join(passages, ["item_id", "passage"])
             .select("doc_id", "item_id", "passage", (F.col("start") + cut_at).alias("from"), "item_words",
                     F.substring("words", 4 * cut_at + 1, F.lit(4 * (2 * longest + 2 * side))).alias("words")))

    def score(source: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in source:
            for k in range(0, len(frame), 256):
                part = frame.iloc[k:k + 256]
                value, end = align([np.frombuffer(x, "<u4") for x in part["words"]],
                                   [np.frombuffer(x, "<u4") for x in part["item_words"]])
                size = part["item_words"].map(len).to_numpy() // 4
                yield pd.DataFrame({"doc_id": part["doc_id"], "item_id": part["item_id"], "passage": part["passage"],
                                    "score": value.astype(float), "word_end": part["from"] + end,
                                    "word_start": np.maximum(part["from"], part["from"] + end - size)})

    scored = found.mapInPandas(
        score, "doc_id bigint, item_id bigint, passage int, score double, word_end bigint, word_start bigint")
    best = F.max_by(F.struct("score", "word_start", "word_end"), F.struct("score", -F.col("word_start")))
    return (scored.where(F.col("score") >= least).groupBy("doc_id", "item_id", "passage")
            .agg(best.alias("best")).select("doc_id", "item_id", "passage", "best.*"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """All documents that repeat an item of the benchmark."""
    return find_leaks(documents(spark, folder), read_table(spark, folder, "benchmark"))
