"""Finding benchmark passages in documents.

Every window of consecutive item words is looked for.  A document that contains a
window contains each of its shingles, so it is enough to look for one: the rarest
over all documents.  Where that one occurs, the window's place follows; places
that do not fit into the document are dropped and the rest is compared word by
word (by 64-bit hash).
"""
from __future__ import annotations

import os
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskline.llm import words
from riskline.plans.storage import run_dir, write_and_read

WINDOW, SHINGLE = 10, 3
#: Items, and about how many of their words, that tasks hold at once; more are looked for in further passes.
BLOCK, BLOCK_WORDS = 20_000, 1_000_000


class Windows:
    """The distinct windows of ``width`` words of some items."""

    def __init__(self, width: int):
        self.width, self.shingle = width, min(width, SHINGLE)
        self.places: dict[int, list[int]] = {}  # window -> its shingles
        self.items: dict[int, set[str]] = {}

    def add(self, item_id: str | None, hashes: np.ndarray) -> None:
        shingles = words.sequence_hashes(hashes, self.shingle).tolist()
        for k, window in enumerate(words.sequence_hashes(hashes, self.width).tolist()):
            self.places.setdefault(window, shingles[k:k + self.width - self.shingle + 1])
            self.items.setdefault(window, set()).update(() if item_id is None else (item_id,))

    def choose(self, count: dict[int, int]) -> None:
        """Keep each window's rarest shingle, sorted for look-up."""
        self.windows = np.array(list(self.places), np.uint64)
        offset = [min(range(len(s)), key=lambda k: (count.get(s[k], 0), s[k])) for s in self.places.values()]
        anchor = np.array([s[k] for k, s in zip(offset, self.places.values())], np.uint64)
        order = np.argsort(anchor)
        self.anchor, self.offset, self.windows = anchor[order], np.array(offset, np.int64)[order], self.windows[order]
        self.found = [sorted(self.items[w]) for w in self.windows.tolist()]
        self.table = lookup_table(anchor)
        del self.places, self.items

    def occurrences(self, first: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``(window, word at which it begins)`` for all windows that occur within one text."""
        shingles = words.sequence_hashes(hashes, self.shingle)
        at = np.flatnonzero(self.table[shingles & np.uint64(len(self.table) - 1)])
        low, high = (np.searchsorted(self.anchor, shingles[at], side) for side in ("left", "right"))
        n = high - low
        window = np.repeat(low - np.cumsum(n) + n, n) + np.arange(n.sum())
        start = np.repeat(at, n) - self.offset[window]
        text = np.searchsorted(first, np.repeat(at, n), "right") - 1
        fits = (start >= first[text]) & (start + self.width <= first[text + 1])
        window, start = window[fits], start[fits]
        total = np.full(len(start), self.width, np.uint64)
        for k in range(self.width):
            total += hashes[start + k] * words._PLACE[k]
        same = words.mix(total) == self.windows[window]
        return window[same], start[same]


def lookup_table(values: np.ndarray) -> np.ndarray:
    """Marks the low bits of ``values``: a quick test that few others pass."""
    table = np.zeros(1 << max(16, (32 * len(values)).bit_length()), bool)
    table[values & np.uint64(len(table) - 1)] = True
    return table


def read_items(items: list[tuple[str | None, str | None]], window: int) -> list[Windows]:
    """Windows of the items, by width: an item of fewer words than ``window`` is one window."""
    first, hashes, *_ = words.find_words(pa.array([t for _, t in items], pa.string()), words.ALPHANUMERIC)
    by_width: dict[int, Windows] = {}
    for (item_id, _), low, high in zip(items, first[:-1], first[1:]):
        if high > low:
            width = min(window, int(high - low))
            by_width.setdefault(width, Windows(width)).add(item_id, hashes[low:high])
    return list(by_width.values())


def _count(batches: Iterator[pa.RecordBatch], wanted: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
    """How often each wanted shingle occurs in the task's texts."""
    tables = {width: lookup_table(w) for width, w in wanted.items()}
    total = {width: np.zeros(len(w), np.int64) for width, w in wanted.items()}
    for batch in batches:
        for piece in words.slices(batch):
            _, hashes, *_ = words.find_words(piece.column("text"), words.ALPHANUMERIC)
            for width, w in wanted.items():
                found = words.sequence_hashes(hashes, width)
                found = found[tables[width][found & np.uint64(len(tables[width]) - 1)]]
                at = np.minimum(np.searchsorted(w, found), len(w) - 1)
                total[width] += np.bincount(at[w[at] == found], minlength=len(w))
    for width, w in wanted.items():
        some = total[width] > 0
        yield pa.RecordBatch.from_arrays([pa.array(w[some].view(np.int64)), pa.array(total[width][some])], ["shingle", "n"])


def _search(batches: Iterator[pa.RecordBatch], groups: list[Windows]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for piece in words.slices(batch):
            first, hashes, *_ = words.find_words(piece.column("text"), words.ALPHANUMERIC)
            edge, items = np.zeros(len(hashes) + 1, np.int64), [set() for _ in range(piece.num_rows)]
            for g in groups:
                window, start = g.occurrences(first, hashes)
                np.add.at(edge, start, 1)
                np.add.at(edge, start + g.width, -1)
                for text, w in set(zip((np.searchsorted(first, start, "right") - 1).tolist(), window.tolist())):
                    items[text].update(g.found[w])
            hit = np.concatenate([[0], np.cumsum(edge)[:-1] > 0, [0]]).astype(np.int8)
            hit[0] = 0
            change = np.diff(hit)
            begin, end = np.flatnonzero(change == 1), np.flatnonzero(change == -1)
            spans: list[list[dict]] = [[] for _ in items]
            for b, e in zip(begin.tolist(), end.tolist()):  # a run may go over into the next text
                text = int(np.searchsorted(first, b, "right")) - 1
                while b < e:
                    stop = min(e, int(first[text + 1]))
                    if stop > b:
                        spans[text].append({"from": b - int(first[text]), "to": stop - int(first[text])})
                    b, text = max(b, stop), text + 1
            yield pa.RecordBatch.from_arrays(
                [piece.column("doc_id"), pa.array(np.diff(first)), pa.array(spans, pa.list_(pa.struct([("from", pa.int64()), ("to", pa.int64())]))), pa.array([sorted(i) for i in items], pa.list_(pa.string()))],
                ["doc_id", "n_words", "spans", "items"])


def benchmark_passages(spark: SparkSession, docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, block: int = BLOCK, block_words: int = BLOCK_WORDS) -> DataFrame:
    """``(doc_id, n_words, n_hit, spans, items)`` per document: hit word ranges and the ids of the items they come from.

    Words are runs of letters, digits and non-ASCII characters, A-Z in lower case.
    A null text has no words.  An item without words is never found; one without
    an id marks words but is not listed.  Rows that repeat a ``doc_id`` and its
    number of words are reported once.  An empty benchmark marks nothing.  Other
    columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    items = benchmark.select(F.col("item_id").cast("string"), F.col("text").cast("string"))
    n, n_words = items.agg(F.count("*"), F.coalesce(F.sum(F.size(F.split("text", r"[\x00-/:-@\[-`{-\x7f]+"))), F.lit(0))).first()
    blocks = max(1, -(-n // block), -(-n_words // block_words))
    folder, found = run_dir(spark, "benchmark_passages"), []
    for k in range(blocks):
        own = [(r[0], r[1]) for r in items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k).collect()]
        groups = read_items(own, window)
        wanted = {w: np.unique(np.array([s for g in groups if g.shingle == w for p in g.places.values() for s in p], np.uint64)) for w in {g.shingle for g in groups}}
        counted = docs.select("text").mapInArrow(partial(_count, wanted=wanted), "shingle long, n long").groupBy("shingle").sum("n").collect() if groups else []
        count = {r[0] % 2**64: r[1] for r in counted}
        for g in groups:
            g.choose(count)
        searched = docs.mapInArrow(partial(_search, groups=groups), "doc_id long, n_words long, spans array<struct<from: long, to: long>>, items array<string>")
        found.append(write_and_read(searched, os.path.join(folder, f"block-{k}")))
    rows = found[0]
    for more in found[1:]:
        rows = rows.union(more.where("size(spans) > 0"))
    rows = rows.groupBy("doc_id", "n_words").agg(F.array_sort(F.flatten(F.collect_set("spans"))).alias("spans"), F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"))
    hit = F.expr("aggregate(spans, struct(0L as n, 0L as upto), (a, s) -> struct(a.n + greatest(0L, s.to - greatest(s.from, a.upto)) as n, greatest(a.upto, s.to) as upto), a -> a.n)")
    return rows.select("doc_id", "n_words", hit.alias("n_hit"), "spans", "items")


def drop_contaminated(spark: SparkSession, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Rows of ``docs`` without any benchmark passage."""
    dropped = benchmark_passages(spark, docs, benchmark).where("n_hit > 0").select("doc_id").distinct()
    dropped = write_and_read(dropped, os.path.join(run_dir(spark, "benchmark_passages"), "dropped"))
    return docs.join(dropped, "doc_id", "left_anti")
