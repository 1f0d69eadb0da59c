"""Token ids in compact binary files with quick access to single documents.

A data set is a folder of part files and a manifest. A part file holds

    magic "TKZ1", then one zstandard frame for each document,
    then the index: for each document its id, its number of ids and the end
    of its frame, three little-endian signed 64-bit numbers,
    then the number of documents (64 bits) and the dictionary's hash (64 bits).

Every frame is compressed on its own with a dictionary that all parts share.
A reader can so fetch one short document by reading its frame alone, and short
documents still compress well.
"""

from __future__ import annotations

import io
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tamis.llm.common import batches, documents, texts_only
from tamis.llm.tokens import default_tokenizer, encoder
from tamis.session import stored, work_dir

_MAGIC = b"TKZ1"
_NO_ID = -2**63
_MANIFEST = "part int, path string, documents bigint, ids bigint, start bigint"
_READ = "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"


def train_dictionary(docs: DataFrame, tokenizer: str, sample: int = 4000, size: int = 65536,
                     letters: int = 20_000) -> bytes:
    """A shared dictionary, trained on the ids of at most ``sample`` documents.

    They are those with the least hash of ``doc_id`` over the whole table, so all
    sources take part. At most ``letters`` characters of each are looked at, since a
    dictionary helps the beginning of a frame most. Returns nothing when there
    is too little text to train one; frames are then compressed without it.
    """
    order = F.xxhash64("doc_id")
    # Only hashes are sorted; texts are read once the least ones are known.
    last = docs.select(order.alias("order")).orderBy("order").limit(sample).agg(F.max("order")).first()[0]
    picked = texts_only(docs).where(order <= F.lit(last)).select(F.substring("text", 1, letters).alias("text")).limit(sample)
    texts = [r["text"] for r in picked.select("text").toLocalIterator()]
    encode = encoder(tokenizer).encode
    samples = [x for x in (_packed(encode(t)) for t in texts) if len(x) >= 8]
    try:
        return zstandard.train_dictionary(size, samples).as_bytes()
    except zstandard.ZstdError:
        return b""


def _packed(ids: bytes) -> bytes:
    """Ids as 16-bit numbers with a leading 2, or as 32-bit ones with a 4."""
    wide = np.frombuffer(ids, "<u4")
    return b"\2" + wide.astype("<u2").tobytes() if not len(wide) or wide.max() < 65536 else b"\4" + ids


def _unpacked(data: bytes) -> bytes:
    return np.frombuffer(data, "<u2", offset=1).astype("<u4").tobytes() if data[0] == 2 else data[1:]


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int = 2) -> tuple[DataFrame, bytes]:
    """Encodes all texts into part files, in ascending order of ``doc_id``.

    Returns the manifest, one row per part, and the dictionary. Each task
    attempt writes a file of its own name, and the manifest names those of the
    attempts that succeeded, so lost or repeated tasks leave no double rows.
    """
    trained = train_dictionary(docs, tokenizer)
    end = np.uint32(end_id).tobytes()

    def write(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer).encode
        level = {"dict_data": zstandard.ZstdCompressionDict(trained)} if trained else {}
        pack = zstandard.ZstdCompressor(level=3, **level).compress
        index, ids, out, path = [], 0, None, ""
        for batch in batches(source):
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
                if out is None:
                    store, base = fs.FileSystem.from_uri(folder)
                    store.create_dir(base)
                    path = f"{base}/part-{uuid.uuid4().hex}.tkz"
                    out = store.open_output_stream(path)
                    out.write(_MAGIC)
                data = encode(text) + end
                out.write(pack(_packed(data)))
                index.append((_NO_ID if doc_id is None else doc_id, len(data) // 4, out.tell()))
                ids += len(data) // 4
        if out is not None:
            out.write(np.array(index, "<i8").tobytes())
            out.write(np.array([len(index)], "<i8").tobytes() + xxhash.xxh3_64_digest(trained))
            out.close()
            yield pa.RecordBatch.from_pydict(
                {"part": pa.array([TaskContext.get().partitionId()], pa.int32()), "path": [path.rpartition("/")[2]],
                 "documents": [len(index)], "ids": [ids], "start": [0]})

    sorted_docs = (texts_only(docs).repartitionByRange("doc_id", F.crc32(F.col("text").cast("binary")))
                   .sortWithinPartitions("doc_id"))
    parts = stored(sorted_docs.mapInArrow(write, _MANIFEST), "manifest")
    rows, start = [], 0
    for r in parts.orderBy("part").toLocalIterator():
        rows.append((r["part"], r["path"], r["documents"], r["ids"], start))
        start += r["ids"]
    return docs.sparkSession.createDataFrame(rows, _MANIFEST), trained


def read_part(folder: str, name: str, trained: bytes) -> Iterator[tuple[int, bytes]]:
    """Each document of a part file, in order: its id and its token ids."""
    store, base = fs.FileSystem.from_uri(folder)
    with store.open_input_file(f"{base}/{name}") as file:
        size = file.size()
        file.seek(size - 16)
        tail = file.read(16)
        if tail[8:] != xxhash.xxh3_64_digest(trained):
            raise ValueError(f"{name} was written with another dictionary")
        count = int.from_bytes(tail[:8], "little")
        file.seek(size - 16 - 24 * count)
        index = np.frombuffer(file.read(24 * count), "<i8").reshape(-1, 3)
        known = {"dict_data": zstandard.ZstdCompressionDict(trained)} if trained else {}
        unpack = zstandard.ZstdDecompressor(**known).decompress
        file.seek(len(_MAGIC))
        frames, at = io.BufferedReader(file, 1 << 20), len(_MAGIC)
        for doc_id, _, end in index.tolist():
            yield doc_id, _unpacked(unpack(frames.read(end - at)))
            at = end


def read_token_files(manifest: DataFrame, folder: str, trained: bytes, keep_ids: bool = True) -> DataFrame:
    """Every document of the files: ``start`` counts the ids of all before it.

    Without ``keep_ids`` only their number and checksum leave the reading task.
    """
    def read(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in source:
            for name, start in zip(batch["path"].to_pylist(), batch["start"].to_pylist()):
                rows, held = [], 0
                for doc_id, ids in read_part(folder, name, trained):
                    rows.append((doc_id, start, len(ids) // 4, zlib.crc32(ids), ids if keep_ids else None))
                    start += len(ids) // 4
                    held += len(ids) if keep_ids else 100
                    if held > 4_000_000:
                        yield _rows(rows, keep_ids)
                        rows, held = [], 0
                if rows:
                    yield _rows(rows, keep_ids)

    # A stated number of partitions keeps adaptive execution from merging these few small rows into one task.
    return manifest.repartition(max(1, manifest.count()), "part").mapInArrow(
        read, f"{_READ}, ids binary" if keep_ids else _READ)


def _rows(rows: list[tuple], keep_ids: bool) -> pa.RecordBatch:
    doc_id, start, n, crc, ids = zip(*rows)
    columns = {"doc_id": pa.array([None if d == _NO_ID else d for d in doc_id], pa.int64()),
               "start": start, "n_tokens": n, "ids_crc32": crc}
    return pa.RecordBatch.from_pydict(columns | ({"ids": pa.array(ids, pa.binary())} if keep_ids else {}))


def document_ids_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Writes all documents to token files and lists what the files hold."""
    docs, place = documents(spark, folder), work_dir(spark, "token-files")
    manifest, trained = write_token_files(docs, place, default_tokenizer())
    return read_token_files(manifest, place, trained, keep_ids=False)
