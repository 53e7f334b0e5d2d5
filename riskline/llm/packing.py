"""Packing tokenised documents into training sequences of a fixed length.

Best-two-fit: a sequence is filled greedily with the largest document that fits;
then its smallest document gives way to two unpacked ones that together fill the
gap more tightly.  Packing needs only lengths, so it runs over small rows, in
groups that documents are dealt to by hash.
"""
from __future__ import annotations

import os
import zlib
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskline.llm.tokens import encode_batch, vocabulary_path
from riskline.plans.storage import run_dir, write_and_read

LENGTH, END_ID = 2048, 0
#: Pieces that are packed together.  A group wastes less than one sequence in thousands.
GROUP = 16384

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def _cut(batches: Iterator[pa.RecordBatch], path: str, length: int, end_id: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for doc_id, ids in encode_batch(batch, path, end_id):
            rows += [(doc_id, k, at, len(ids[at:at + length]), zlib.crc32(ids[at:at + length].tobytes())) for k, at in enumerate(range(0, len(ids), length))]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int32(), *[pa.int64()] * 3))] if rows else [pa.array([], t) for t in (pa.int64(), pa.int32(), *[pa.int64()] * 3)],
                                         ["doc_id", "piece", "start", "length", "ids_crc32"])


def pack(lengths: np.ndarray, room: int = LENGTH) -> tuple[np.ndarray, np.ndarray]:
    """``(sequence, offset)`` of each item, in as few sequences of ``room`` as best-two-fit finds.

    Lengths lie between 1 and ``room``.
    """
    order = np.argsort(lengths, kind="stable")
    begin = np.searchsorted(lengths[order], np.arange(room + 2))
    left = np.diff(begin)  # unpacked items by length
    sizes = np.flatnonzero(left)
    sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    bin_id = 0

    def largest(gap: int) -> int:
        k = int(np.searchsorted(sizes, gap, "right"))
        return int(sizes[k - 1]) if k else 0

    def take(size: int) -> None:
        nonlocal sizes
        left[size] -= 1
        if not left[size]:
            sizes = np.delete(sizes, np.searchsorted(sizes, size))

    def put_back(size: int) -> None:
        nonlocal sizes
        if not left[size]:
            sizes = np.insert(sizes, np.searchsorted(sizes, size), size)
        left[size] += 1

    while len(sizes):
        chosen, gap = [], room
        while gap and len(sizes) and (size := largest(gap)):
            take(size)
            chosen.append(size)
            gap -= size
        if gap and len(sizes):
            smallest = chosen[-1]  # they were taken in falling order
            wide = gap + smallest
            first = sizes[sizes < wide]
            if len(first):
                at = np.searchsorted(sizes, wide - first, "right") - 1
                second = np.where(at >= 0, sizes[at], 0)
                second = np.where((second == first) & (left[first] < 2), np.where(at > 0, sizes[np.maximum(at - 1, 0)], 0), second)
                total = np.where(second > 0, first + second, 0)
                best = int(np.argmax(total))
                if total[best] > smallest:
                    chosen.pop()
                    chosen += [int(first[best]), int(second[best])]
                    take(chosen[-1])
                    take(chosen[-2])
                    put_back(smallest)
        at = 0
        for size in chosen:
            item = order[begin[size]]
            begin[size] += 1
            sequence[item], offset[item] = bin_id, at
            at += size
        bin_id += 1
    return sequence, offset


def _group_packer(room: int) -> Callable[[tuple, pd.DataFrame], pd.DataFrame]:
    def pack_group(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["length", "doc_id", "piece"], ignore_index=True)
        sequence, offset = pack(rows["length"].to_numpy(), room)
        return rows.drop(columns="part").assign(sequence_id=(int(key[0]) << 32) + sequence, offset=offset)

    return pack_group


def pack_documents(spark: SparkSession, docs: DataFrame, vocabulary: str | None = None, length: int = LENGTH, end_id: int = END_ID, group: int = GROUP) -> DataFrame:
    """``(doc_id, piece, start, length, ids_crc32, sequence_id, offset)``, a row for each piece.

    A document's ids end with ``end_id``; only one longer than ``length`` is cut.
    ``start`` counts its ids before the piece and ``offset`` is the piece's place
    in its sequence, without gaps.  A null or empty text is just its end id, and a
    repeated row is packed again.  Other columns are ignored.
    """
    path = vocabulary or vocabulary_path()
    pieces = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(partial(_cut, path=path, length=length, end_id=end_id), PIECES)
    pieces = write_and_read(pieces, os.path.join(run_dir(spark, "packing"), "pieces"))
    groups = max(1, round(pieces.count() / group))
    dealt = pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)).cast("long"))
    return dealt.groupBy("part").applyInPandas(_group_packer(length), PIECES + ", sequence_id long, offset long")
