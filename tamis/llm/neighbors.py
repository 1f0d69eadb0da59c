"""Near-duplicate embeddings through navigable small-world graphs.

Each shard of a label gets a hierarchical graph of its own, and all vectors of
the label are looked up in every shard. Beams widen for single queries that are
still full of matches, and for all of them until a sample that is also scanned
shows that (nearly) nothing was missed.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tamis.operators.graph import connected_components
from tamis.session import read_table, ship_package, stored

_DEGREE = 12
_AUDITED = 128
_RECALL = 0.99


class SmallWorld:
    """A hierarchical navigable small-world graph over unit vectors.

    Vectors are ordered by their top layer, so that each layer holds the first
    few of them. Insertion and search work on many vectors at once.
    """

    def __init__(self, vectors: np.ndarray, seed: int = 3):
        rng = np.random.default_rng(seed)
        top = (-np.log(rng.random(len(vectors))) / np.log(_DEGREE)).astype(int)
        self.order = np.argsort(-top, kind="stable")
        self.vectors = vectors[self.order]
        top = top[self.order]
        self.layers = [np.full((int((top >= k).sum()), _DEGREE * (2 if k == 0 else 1)), -1, np.int32)
                       for k in range(int(top[0]) + 1)]
        done = 1
        while done < len(vectors):
            size = min(done, 512, len(vectors) - done)
            self._insert(np.arange(done, done + size), done)
            done += size

    def _insert(self, new: np.ndarray, done: int) -> None:
        queries = self.vectors[new]
        entry = np.zeros((len(new), 1), np.int64)
        for layer in range(len(self.layers) - 1, -1, -1):
            links = self.layers[layer]
            here = new < len(links)
            near, close = self._beam(queries, entry, layer, 32)
            entry = near[:, :4]
            if not here.any():
                continue
            own = new[here]
            among = queries[here] @ queries[here].T
            np.fill_diagonal(among, -2)
            mates = np.argsort(-among, axis=1)[:, :8]
            near = np.concatenate([near[here], own[mates]], axis=1)
            close = np.concatenate([close[here], np.take_along_axis(among, mates, axis=1)], axis=1)
            close[near < 0] = -2
            near[close <= -2] = -1
            for node, row, chosen in zip(own, near, self._spread(near, close)):
                picked = row[chosen]
                links[node, :len(picked)] = picked
                for other in picked:
                    self._link(links, int(other), int(node))

    def _spread(self, near: np.ndarray, close: np.ndarray) -> list[np.ndarray]:
        """For each row, neighbours that are nearer to the node than to each other."""
        order = np.argsort(-close, axis=1)[:, :24]
        near, close = np.take_along_axis(near, order, axis=1), np.take_along_axis(close, order, axis=1)
        points = self.vectors[near]
        mutual = points @ points.transpose(0, 2, 1)
        taken = np.zeros(near.shape, bool)
        for k in range(near.shape[1]):
            blocked = (taken & (mutual[:, k, :] > close[:, k:k + 1])).any(axis=1)
            taken[:, k] = (near[:, k] >= 0) & ~blocked & (taken.sum(axis=1) < _DEGREE)
        free = (near >= 0) & ~taken
        room = _DEGREE // 2 - taken.sum(axis=1, keepdims=True)
        taken |= free & (np.cumsum(free, axis=1) <= room)
        return [order[k][taken[k]] for k in range(len(near))]

    def _link(self, links: np.ndarray, node: int, new: int) -> None:
        row = links[node]
        if new in row:
            return
        empty = np.flatnonzero(row < 0)
        if len(empty):
            row[empty[0]] = new
            return
        near = np.append(row, new)
        close = self.vectors[near] @ self.vectors[node]
        kept = near[self._spread(near[None], close[None])[0]]
        row[:] = -1
        row[:len(kept)] = kept

    def _beam(self, queries: np.ndarray, entry: np.ndarray, layer: int, width: int):
        """The ``width`` nearest nodes of a layer that a beam search finds, best first."""
        links, rows = self.layers[layer], np.arange(len(queries))[:, None]
        beam = np.full((len(queries), width), -1, np.int64)
        close = np.full(beam.shape, -2, np.float32)
        open_ = np.zeros(beam.shape, bool)
        fresh = entry[:, :width]
        while True:
            value = np.einsum("qkd,qd->qk", self.vectors[fresh], queries)
            value[fresh < 0] = -2
            ids = np.concatenate([beam, fresh], axis=1)
            both = np.concatenate([close, value], axis=1)
            is_open = np.concatenate([open_, fresh >= 0], axis=1)
            by_id = np.argsort(ids, axis=1, kind="stable")
            sorted_ids = np.take_along_axis(ids, by_id, axis=1)
            again = np.zeros(ids.shape, bool)
            again[rows, by_id[:, 1:]] = sorted_ids[:, 1:] == sorted_ids[:, :-1]
            both[again] = -2
            best = np.argsort(-both, axis=1)[:, :width]
            beam, close = np.take_along_axis(ids, best, axis=1), np.take_along_axis(both, best, axis=1)
            open_ = np.take_along_axis(is_open, best, axis=1) & (close > -2)
            beam[close <= -2] = -1
            if not open_.any():
                return beam, close
            next_ = np.argsort(~open_, axis=1, kind="stable")[:, :max(4, width // 16)]
            live = np.take_along_axis(open_, next_, axis=1)
            open_[rows, next_] = False
            expanded = np.where(live, np.take_along_axis(beam, next_, axis=1), -1)
            fresh = np.where(expanded[:, :, None] >= 0, links[expanded], -1).reshape(len(queries), -1).astype(np.int64)

    def within(self, queries: np.ndarray, least: float, width: int) -> np.ndarray:
        """For each query, which vectors reach a similarity of ``least``.

        Queries whose beam still ends in a match are repeated with a wider one;
        a beam of a quarter of the shard turns into a scan.
        """
        found = np.zeros((len(queries), len(self.vectors)), bool)
        pending = np.arange(len(queries))
        while len(pending):
            if 4 * width >= len(self.vectors):
                for k in range(0, len(pending), 256):
                    some = pending[k:k + 256]
                    found[some] = queries[some] @ self.vectors.T >= least
                return found
            more = []
            for k in range(0, len(pending), 512):
                some = pending[k:k + 512]
                entry = np.zeros((len(some), 1), np.int64)
                for layer in range(len(self.layers) - 1, 0, -1):
                    entry = self._beam(queries[some], entry, layer, 4)[0]
                near, close = self._beam(queries[some], entry, 0, width)
                row, col = np.nonzero(close >= least)
                found[some[row], near[row, col]] = True
                more.append(some[close[:, -1] >= least])
            pending, width = np.concatenate(more), 4 * width
        return found

    def audited(self, queries: np.ndarray, least: float) -> np.ndarray:
        """:meth:`within` with a beam that finds 99 % of what a scan of some queries finds."""
        sample, width = queries[::max(1, len(queries) // _AUDITED)], 32
        truth = sample @ self.vectors.T >= least
        while (self.within(sample, least, width) & truth).sum() < _RECALL * truth.sum():
            width *= 2
        return self.within(queries, least, width)


def _matches(own: dict, other: dict, same: bool, least: float) -> pa.RecordBatch:
    """Links between two shards: how many each vector has, and a tie to one partner."""
    graph: SmallWorld = other["graph"]
    found = graph.audited(own["graph"].vectors, least - 1e-4)
    if same:
        found |= found.T
        np.fill_diagonal(found, False)
    links = [np.zeros(len(own["node"]), np.int64), np.zeros(len(other["node"]), np.int64)]
    ties = []
    for k in range(0, len(found), 256):
        row, col = np.nonzero(found[k:k + 256])
        for at in range(0, len(row), 500_000):
            r, c = row[at:at + 500_000] + k, col[at:at + 500_000]
            exact = np.einsum("kd,kd->k", own["exact"][r], other["exact"][c]) >= least
            r, c = r[exact], c[exact]
            np.add.at(links[0], r, other["copies"][c])
            np.add.at(links[1], c, own["copies"][r])
            ties.append(_forest(own["node"][r], other["node"][c]))
    parts = [(own["node"], links[0])] if same else [(own["node"], links[0]), (other["node"], links[1])]
    rows = [(n, k, n) for nodes, counts in parts for n, k in zip(nodes.tolist(), counts.tolist()) if k]
    rows += [(a, 0, b) for a, b in {tie for some in ties for tie in some}]
    node, count, tied = zip(*rows) if rows else ((), (), ())
    return pa.RecordBatch.from_pydict({"node": pa.array(node, pa.int64()), "links": pa.array(count, pa.int64()),
                                       "tied": pa.array(tied, pa.int64())})


def _forest(a: np.ndarray, b: np.ndarray) -> list[tuple[int, int]]:
    """Those of the links that join what was apart: as many as nodes at most."""
    root: dict[int, int] = {}

    def find(x: int) -> int:
        while (up := root.setdefault(x, x)) != x:
            root[x] = root[up]
            x = root[x]
        return x

    out = []
    for x, y in zip(a.tolist(), b.tolist()):
        p, q = find(x), find(y)
        if p != q:
            root[max(p, q)] = min(p, q)
            out.append((x, y))
    return out


def similar_vectors(vectors: DataFrame, least: float = 0.93, shard_size: int = 8192) -> DataFrame:
    """``n_links`` and ``component_id`` of every row with ``vec_id``, ``embedding``, ``label``.

    Vectors of one label are linked when their cosine is ``least`` or more.
    Equal vectors are looked up once and counted as often as they occur. Rows
    without a label, and vectors that are missing, zero or hold a missing or
    infinite component, are linked with nothing.
    """
    size = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda s, x: s + x.cast("double") * x.cast("double")))
    sound = F.coalesce((size > 0) & (size < float("inf")) & ~F.isnan(size), F.lit(False)) & F.col("label").isNotNull()
    classes = (vectors.where(sound).groupBy("label", "embedding")
               .agg(F.min("vec_id").alias("node"), F.count(F.lit(1)).alias("copies")))
    classes = stored(classes, "vectors")
    shards = classes.groupBy("label").agg(F.ceil(F.count(F.lit(1)) / shard_size).alias("shards"))
    dealt = classes.join(shards, "label").withColumn("shard", F.pmod(F.xxhash64("node"), "shards").cast("int"))

    def build(frame: pd.DataFrame) -> pd.DataFrame:
        exact = np.stack(frame["embedding"].to_numpy()).astype(np.float64)
        exact /= np.linalg.norm(exact, axis=1, keepdims=True)
        graph = SmallWorld(exact.astype(np.float32))
        shard = {"graph": graph, "exact": exact[graph.order], "node": frame["node"].to_numpy()[graph.order],
                 "copies": frame["copies"].to_numpy()[graph.order]}
        return pd.DataFrame({"label": frame["label"].iloc[:1], "shard": frame["shard"].iloc[:1],
                             "graph": [pickle.dumps(shard)]})

    graphs = stored(dealt.select("label", "shard", "node", "copies", "embedding").groupBy("label", "shard")
                    .applyInPandas(build, "label int, shard int, graph binary"), "graphs")

    def look_up(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in source:
            for i, j, own, other in zip(*(batch[c].to_pylist() for c in ("i", "j", "own", "other"))):
                own = pickle.loads(own)
                yield _matches(own, own if i == j else pickle.loads(other), i == j, least)

    pairs = (graphs.select("label", F.col("shard").alias("i"), F.col("graph").alias("own"))
             .join(graphs.select("label", F.col("shard").alias("j"), F.col("graph").alias("other")), "label")
             .where("i <= j").select("i", "j", "own", "other")
             .repartition(F.xxhash64("i", "j", F.crc32("own"))))
    found = stored(pairs.mapInArrow(look_up, "node bigint, links bigint, tied bigint"), "matches")
    counts = found.groupBy("node").agg(F.sum("links").alias("links"))
    groups = connected_components(found.where("node <> tied").select(F.col("node").alias("a"), F.col("tied").alias("b")))
    classes = classes.join(counts, "node", "left").join(groups, "node", "left").select(
        "label", "embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"),
        F.coalesce("component", "node").alias("component"))
    joined = vectors.select("vec_id", "label", "embedding").join(classes, ["label", "embedding"], "left")
    return joined.select("vec_id", F.coalesce("links", F.lit(0)).alias("n_links"),
                         F.coalesce("component", "vec_id").alias("component_id"))


def similar_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate embeddings; one vector of each group is kept."""
    ship_package(spark)
    found = similar_vectors(read_table(spark, folder, "embeddings"))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))
