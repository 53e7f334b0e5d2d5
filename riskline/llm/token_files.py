"""Token ids in binary files from which single documents can be read.

A folder holds one dictionary, a manifest table and one file per range of
``doc_id``.  Documents are compressed one by one with a zstandard dictionary
trained on serialised ids, so that short ones stay small and any one can be read
alone.  A file is::

    "TOKIDS01" | SHA-256 of the dictionary (32 bytes)
    one zstandard frame per document, its ids as little-endian unsigned 32-bit
    per document: doc_id (int64), frame offset (uint64), number of ids (uint64)
    number of documents (uint64) | offset of that index (uint64)
"""
from __future__ import annotations

import hashlib
import os
import struct
import uuid
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskline.llm.tokens import encode_batch, vocabulary_path
from riskline.plans.storage import run_dir, write_and_read

MAGIC, END_ID, LEVEL = b"TOKIDS01", 2, 3
#: The dictionary is trained on about so many documents, chosen by hash; every document is encoded with it.
TRAINED_ON, DICTIONARY_BYTES = 1000, 64 << 10
INDEX = np.dtype([("doc_id", "<i8"), ("offset", "<u8"), ("n", "<u8")])
MANIFEST = "part int, file string, first_id long, last_id long, documents long, tokens long"


def _store(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(uri)


def train_dictionary(samples: list[bytes]) -> bytes:
    """A dictionary for frames like ``samples``; few or tiny samples serve as it themselves."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b"".join(samples)[:DICTIONARY_BYTES]


def _dictionary(data: bytes) -> zstandard.ZstdCompressionDict | None:
    return zstandard.ZstdCompressionDict(data) if data else None


def _sample(batches: Iterator[pa.RecordBatch], path: str, end_id: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.RecordBatch.from_arrays([pa.array([ids.tobytes() for _, ids in encode_batch(batch, path, end_id)], pa.binary())], ["ids"])


def _write(batches: Iterator[pa.RecordBatch], folder: str, path: str, end_id: int, dictionary: bytes) -> Iterator[pa.RecordBatch]:
    """Write the task's documents to one new file and return its line of the manifest."""
    part = TaskContext.get().partitionId()
    name = f"part-{part:06d}-{uuid.uuid4().hex}.ids"  # a repeated task writes a file of its own
    frames = zstandard.ZstdCompressor(level=LEVEL, dict_data=_dictionary(dictionary))
    index, out, at = [], None, len(MAGIC) + 32
    for batch in batches:
        for doc_id, ids in encode_batch(batch, path, end_id):
            if out is None:
                store, base = _store(folder)
                out = store.open_output_stream(f"{base}/{name}")
                out.write(MAGIC + hashlib.sha256(dictionary).digest())
            frame = frames.compress(ids.tobytes())
            out.write(frame)
            index.append((-2**63 if doc_id is None else doc_id, at, len(ids)))
            at += len(frame)
    if out is None:
        return
    rows = np.array(index, INDEX)
    out.write(rows.tobytes() + struct.pack("<QQ", len(rows), at))
    out.close()
    line = (part, name, int(rows["doc_id"][0]), int(rows["doc_id"][-1]), len(rows), int(rows["n"].sum()))
    yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(line, (pa.int32(), pa.string(), *[pa.int64()] * 4))], ["part", "file", "first_id", "last_id", "documents", "tokens"])


def write_token_files(docs: DataFrame, folder: str, vocabulary: str | None = None, end_id: int = END_ID) -> DataFrame:
    """Encode every document into files under the new ``folder``, in ascending ``doc_id`` order; return the manifest.

    Each document's ids end with ``end_id``; a null text is just that.  A null
    ``doc_id`` comes first and repeated ones stay side by side.  Other columns are
    ignored.  ``folder`` is a path or URI that all executors reach.
    """
    path = vocabulary or vocabulary_path()
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    share = max(1, docs.count() // TRAINED_ON)
    sample = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(share)) == 0).mapInArrow(partial(_sample, path=path, end_id=end_id), "ids binary")
    dictionary = train_dictionary([bytes(r[0]) for r in sample.collect()])
    store, base = _store(folder)
    store.create_dir(base, recursive=True)
    with store.open_output_stream(f"{base}/dictionary") as out:
        out.write(dictionary)
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranges = docs.repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id")
    manifest = ranges.mapInArrow(partial(_write, folder=folder, path=path, end_id=end_id, dictionary=dictionary), MANIFEST)
    return write_and_read(manifest, os.path.join(folder, "manifest"))


def _open(folder: str, name: str, dictionary: bytes) -> tuple[pa.NativeFile, np.ndarray, int]:
    """The file, its index and where its frames end."""
    store, base = _store(folder)
    file = store.open_input_file(f"{base}/{name}")
    if file.read(len(MAGIC) + 32) != MAGIC + hashlib.sha256(dictionary).digest():
        raise ValueError(f"{name} was not written with this dictionary")
    file.seek(file.size() - 16)
    n, at = struct.unpack("<QQ", file.read(16))
    file.seek(at)
    return file, np.frombuffer(file.read(n * INDEX.itemsize), INDEX), at


def _load_dictionary(folder: str) -> bytes:
    store, base = _store(folder)
    with store.open_input_stream(f"{base}/dictionary") as file:
        return file.read()


def _read(batches: Iterator[pa.RecordBatch], folder: str, size: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    dictionary = _load_dictionary(folder)
    frames = zstandard.ZstdDecompressor(dict_data=_dictionary(dictionary))
    for batch in batches:
        for line in batch.to_pylist():
            file, index, end = _open(folder, line["file"], dictionary)
            start = line["before"] + np.cumsum(index["n"]).astype(np.int64) - index["n"].astype(np.int64)
            ends = np.append(index["offset"][1:], end)
            cuts = np.flatnonzero(np.diff(np.cumsum(index["n"]) * 4 // size)) + 1
            file.seek(len(MAGIC) + 32)
            for low, high in zip([0, *cuts.tolist()], [*cuts.tolist(), len(index)]):
                data = [frames.decompress(file.read(int(e - o))) for o, e in zip(index["offset"][low:high], ends[low:high])]
                ids = index["doc_id"][low:high]
                yield pa.RecordBatch.from_arrays([pa.array(ids, mask=ids == -2**63), pa.array(start[low:high]), pa.array(index["n"][low:high].astype(np.int64)), pa.array(data, pa.binary())],
                                                 ["doc_id", "start", "n_tokens", "ids"])
            file.close()


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """``(doc_id, start, n_tokens, ids)`` of every document; ``start`` counts the ids of all documents before it."""
    before = F.sum("tokens").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))  # a row for each file
    files = spark.read.parquet(os.path.join(folder, "manifest")).select("part", "file", F.coalesce(before, F.lit(0)).alias("before"))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return files.repartition(parts, "part").select("file", "before").mapInArrow(partial(_read, folder=folder), "doc_id long, start long, n_tokens long, ids binary")


def read_document(spark: SparkSession, folder: str, doc_id: int) -> np.ndarray | None:
    """The ids of one document, read without its neighbours; None if there is no such document."""
    line = spark.read.parquet(os.path.join(folder, "manifest")).where(F.lit(doc_id).between(F.col("first_id"), F.col("last_id"))).first()
    if line is None:
        return None
    dictionary = _load_dictionary(folder)
    file, index, end = _open(folder, line["file"], dictionary)
    at = int(np.searchsorted(index["doc_id"], doc_id))
    if at == len(index) or index["doc_id"][at] != doc_id:
        return None
    file.seek(int(index["offset"][at]))
    frame = file.read(int((index["offset"][at + 1] if at + 1 < len(index) else end) - index["offset"][at]))
    return np.frombuffer(zstandard.ZstdDecompressor(dict_data=_dictionary(dictionary)).decompress(frame), "<u4")


def token_file_round_trip(spark: SparkSession, docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """``(doc_id, start, n_tokens, ids_crc32)`` per document, from files written to shared storage and read back."""
    folder = run_dir(spark, "token_files")
    write_token_files(docs, folder, vocabulary)
    return read_token_files(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
