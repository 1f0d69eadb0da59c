"""Reading rows that share a key as one sorted stream."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def by_key(rows: DataFrame, key: str, *order: str) -> DataFrame:
    """Rows of one key side by side, in order; large partitions spill to disk."""
    return rows.repartition(key).sortWithinPartitions(key, *order)


def groups(source: Iterator[pa.RecordBatch], key: str) -> Iterator[tuple[dict[str, np.ndarray], np.ndarray, int]]:
    """Columns of each batch, the index of every row's first row of its key, and where new rows begin.

    A group may span batches: its first and its last row so far (one row, if
    they are the same) then stand before the new ones. Memory holds one batch,
    whatever the size of a group.
    """
    held: dict[str, np.ndarray] | None = None
    for batch in source:
        columns = {name: batch[name].to_numpy(zero_copy_only=False) for name in batch.schema.names}
        if not batch.num_rows:
            continue
        fresh = 0
        if held is not None:
            columns = {name: np.concatenate([held[name], values]) for name, values in columns.items()}
            fresh = len(held[key])
        keys = columns[key]
        starts = np.concatenate([[True], keys[1:] != keys[:-1]])
        first = np.maximum.accumulate(np.where(starts, np.arange(len(keys)), 0))
        yield columns, first, fresh
        ends = sorted({int(first[-1]), len(keys) - 1})
        held = {name: values[ends] for name, values in columns.items()}


def whole_groups(source: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.RecordBatch]:
    """The same rows, sorted by key, in batches that cut no group."""
    held = None
    for batch in source:
        held = batch if held is None else pa.concat_batches([held, batch])
        keys = held[key].to_numpy()
        if len(keys) and keys[0] != keys[-1]:
            whole = int(np.flatnonzero(keys != keys[-1])[-1]) + 1
            yield held.slice(0, whole)
            held = held.slice(whole)
    if held is not None and held.num_rows:
        yield held


def in_cells(rows: DataFrame, *columns: str) -> DataFrame:
    """Rows dealt to cells of bounded size in which every two rows of a ``key`` meet.

    Each key is cut into as many blocks as its rows say in ``blocks``, and every
    two blocks have a cell of their own. Rows of the same ``side`` have met in
    another cell, unless it is -1.
    """
    return (rows.withColumn("block", F.pmod(F.xxhash64("node"), "blocks").cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .select(F.xxhash64("key", F.least("block", "other"), F.greatest("block", "other")).alias("cell"),
                    F.when(F.col("block") == F.col("other"), -1).otherwise(F.col("block")).alias("side"), *columns))
