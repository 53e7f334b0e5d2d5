"""Exact search for the vectors with the largest inner products, by ball trees.

Vectors are dealt out over shards.  A task takes a shard's vectors, builds a ball tree
over them, and takes each batch of queries down the tree: the child with the higher
bound first, and none that can't beat a query's k-th score so far.  Queries meet one
shard first, then seven, then the next 56 and so on; each round starts from the k-th
scores that the one before it found anywhere.
"""
from __future__ import annotations

import os
from collections.abc import Iterator
from functools import partial
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskline.plans.storage import run_dir, write_and_read

#: Vectors in a leaf of a ball tree.
LEAF = 256
#: Vectors of a shard, for each square root of all vectors: larger tables get more shards and larger ones.
SHARD = 16
#: Times as many shards in each round.
WIDER = 8
NONE = np.iinfo(np.int64).min


class BallTree:
    """Vectors in order of their leaves; node i has the children 2i + 1 and 2i + 2."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, leaf: int = LEAF):
        self.ids, self.vectors, self.leaf, self.balls = ids, vectors, leaf, {}
        order = np.arange(len(ids))
        self._split(0, 0, len(ids), order)
        self.ids, self.vectors = ids[order], vectors[order]
        self.longest = float(np.sqrt((self.vectors.astype(float) ** 2).sum(axis=1).max()))

    def _split(self, node: int, low: int, high: int, order: np.ndarray) -> None:
        inside = self.vectors[order[low:high]].astype(float)
        centre = inside.mean(axis=0)
        far = np.sqrt(((inside - centre) ** 2).sum(axis=1))
        self.balls[node] = low, high, centre, far.max()
        if high - low > self.leaf:
            # Along the line between two vectors that lie far apart.
            one = inside[far.argmax()]
            other = inside[((inside - one) ** 2).sum(axis=1).argmax()]
            middle = (high - low) // 2
            order[low:high] = order[low:high][np.argpartition(inside @ (other - one), middle)]
            self._split(2 * node + 1, low, low + middle, order)
            self._split(2 * node + 2, low + middle, high, order)

    def search(self, own: np.ndarray, queries: np.ndarray, floor: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores ``(query, k)`` of the best vectors that score at least ``floor``; places left have the score ``NONE``.

        A query doesn't find vectors that have its ``own`` id.
        """
        best, score = np.zeros((len(own), k), np.int64), np.full((len(own), k), NONE)
        lengths = np.sqrt((queries.astype(float) ** 2).sum(axis=1))
        # Sums of whole numbers are exact in doubles up to 2 ** 53.
        kind = float if lengths.max(initial=0) * self.longest < 2 ** 52 else np.int64
        queries, vectors = queries.astype(kind), self.vectors.astype(kind)
        least = floor.copy()

        def bound(node: int, asked: np.ndarray) -> np.ndarray:
            _, _, centre, radius = self.balls[node]
            reach = lengths[asked] * (radius + np.sqrt((centre ** 2).sum()))
            return queries[asked] @ centre + lengths[asked] * radius + 1e-9 * reach + 1e-6

        def visit(node: int, asked: np.ndarray) -> None:
            asked = asked[bound(node, asked) >= least[asked]]
            if not len(asked):
                return
            low, high, *_ = self.balls[node]
            if high - low > self.leaf:
                near, far = 2 * node + 1, 2 * node + 2
                right = bound(far, asked) > bound(near, asked)
                visit(near, asked[~right])
                visit(far, asked)
                visit(near, asked[right])
                return
            found = (queries[asked] @ vectors[low:high].T).astype(np.int64)
            found[self.ids[low:high] == own[asked, None]] = NONE
            better = (found >= least[asked, None]) & (found > NONE)
            some = better.any(axis=1)
            asked, found = asked[some], np.where(better, found, NONE)[some]
            scores = np.concatenate([score[asked], found], axis=1)
            ids = np.concatenate([best[asked], np.broadcast_to(self.ids[low:high], found.shape)], axis=1)
            first = np.lexsort((ids, ~scores), axis=1)[:, :k]
            best[asked], score[asked] = np.take_along_axis(ids, first, 1), np.take_along_axis(scores, first, 1)
            least[asked] = np.maximum(least[asked], score[asked, -1])

        visit(0, np.arange(len(own)))
        return best, score


def _search_shards(batches: Iterator[pa.RecordBatch], k: int, leaf: int) -> Iterator[pa.RecordBatch]:
    """For each shard come its vectors, with a null ``least``, then its queries."""
    shard, held, tree = None, [], None
    for batch in batches:
        table, at = batch.column("shard").to_numpy(), 0
        asks = batch.column("least").is_valid().to_numpy(zero_copy_only=False)
        cuts = np.flatnonzero((np.diff(table) != 0) | np.diff(asks)) + 1
        for to in [*cuts.tolist(), len(table)]:
            part, first = batch.slice(at, to - at), at
            at = to
            if first == to:
                continue
            ids = part.column("vec_id").to_numpy()
            vectors = part.column("vector").flatten().to_numpy().reshape(len(ids), -1)
            if table[first] != shard:
                shard, held, tree = table[first], [], None
            if not asks[first]:
                held.append((ids, vectors))
                continue
            if held:
                tree, held = BallTree(*map(np.concatenate, zip(*held)), leaf), []
            if tree:
                best, score = tree.search(ids, vectors, part.column("least").to_numpy(), k)
                here = score > NONE
                yield pa.RecordBatch.from_arrays([pa.array(np.repeat(ids, here.sum(axis=1))), pa.array(best[here]), pa.array(score[here])], ["query_id", "vec_id", "score"])


def whole_vectors(embeddings: DataFrame, scale: int) -> DataFrame:
    """``(vec_id, vector)`` with components ``floor(scale * x)``; rows that take no part are left out, repeated ones but once."""
    vector = F.col("embedding").cast("array<double>")
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & (F.size(vector) > 0)
    # Two vectors shorter than 2 ** 31 have an inner product that a long holds.
    short = F.aggregate(vector, F.lit(0.0), lambda s, x: s + F.floor(x * scale).cast("double") ** 2) < float(2 ** 62)
    rows = embeddings.where(F.col("vec_id").isNotNull() & usable).where(short)
    return rows.select(F.col("vec_id").cast("long"), F.transform(vector, lambda x: F.floor(x * scale).cast("long")).alias("vector")).distinct()


def nearest_by_product(embeddings: DataFrame, every: int = 100, k: int = 10, scale: int = 1024) -> DataFrame:
    """The ``k`` best vectors for each one whose ``vec_id`` is divisible by ``every``: ``(query_id, rank, vec_id, score)``.

    Scores are inner products of vectors ``(vec_id, embedding)`` in whole
    ``scale``-ths.  Of equal scores the smaller id comes first.  A query doesn't find
    itself, and gets fewer than ``k`` rows if there are fewer others.  Vectors
    that are null or empty, hold a null, NaN or infinity, or are so long that a score
    might not fit a long take no part; vectors meet only those with as many
    components.  Repeated rows count once, and other columns are ignored.
    """
    spark = embeddings.sparkSession
    folder = run_dir(spark, "top_k")
    rows = write_and_read(whole_vectors(embeddings, scale).withColumn("size", F.size("vector")), os.path.join(folder, "vectors"))
    shards = max(1, rows.count() // (SHARD * max(1, isqrt(rows.count()))))
    home = F.pmod(F.xxhash64("vec_id", "vector"), F.lit(shards))
    sizes = F.col("size") * shards
    vectors = rows.select((sizes + home).alias("shard"), "vec_id", "vector", F.lit(None).cast("long").alias("least"))
    queries = rows.where(F.col("vec_id") % every == 0)
    found, low, high = None, 0, 1
    while low < shards:
        least = F.lit(int(NONE) + 1)
        if found is not None:
            kth = found.where(F.col("rank") == k).select(F.col("query_id").alias("vec_id"), F.col("score").alias("least"))
            queries = queries.drop("least").join(kth, "vec_id", "left")
            least = F.coalesce("least", least)
        to = F.explode(F.sequence(F.lit(low), F.lit(min(high, shards) - 1)))
        asked = queries.withColumn("_least", least).select("*", to.alias("_step")).select((sizes + (home + F.col("_step")) % shards).alias("shard"), "vec_id", "vector", F.col("_least").alias("least"))
        both = vectors.unionByName(asked).repartition(shards, "shard").sortWithinPartitions("shard", F.col("least").isNotNull())
        more = both.mapInArrow(partial(_search_shards, k=k, leaf=LEAF), "query_id long, vec_id long, score long")
        if found is not None:
            more = more.unionByName(found.drop("rank"))
        rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
        found = write_and_read(more.withColumn("rank", rank).where(F.col("rank") <= k), os.path.join(folder, f"found-{low}"))
        low, high = high, high * WIDER
    if found is None:
        found = spark.createDataFrame([], "query_id long, vec_id long, score long, rank int")
    return found.select("query_id", "rank", "vec_id", "score")
