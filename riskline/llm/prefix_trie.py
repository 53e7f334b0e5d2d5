"""Trie of conversations: which openings they share, and how many characters sharing saves.

A node is a distinct sequence of first turns.  Its digest combines those of its
turns, so it is found for each turn without walking the conversation.  Each node is
owned by its smallest conversation, which alone brings the node's weight; so the sum
over a subtree is the sum over the conversations in it, and these can be added up in
shards that each hold some of them.  A shard is an Arrow batch: its distinct digests
get slots by a minimal perfect hash, weights are scattered into flat arrays, and
each level is added to its parents' slots, the deepest first.
"""
from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskline.functions.running import running_totals
from riskline.llm.words import mix
from riskline.plans.storage import run_dir, write_and_read

#: Levels that a shard handles in one piece; a longer conversation is cut, and each piece hands its sum to the one above.
PIECE = 256
#: Ids of ended conversations that are joined into one text at a time.
CHUNK = 4096
#: Nodes with more than this share of all others as children, so fewer than 1000, are broadcast to them.
MANY_CHILDREN = 1000
NODE = ["hi", "lo"]


def number_turns(turns: DataFrame, order: list[str]) -> DataFrame:
    """Add ``at``, a turn's place in its conversation from 1, and ``all_at``, the conversation's number of turns.

    ``order`` begins with the number ``turn``; null comes first.  Long conversations are numbered in parts.
    """
    return running_totals(turns.withColumn("_one", F.lit(1)), ["conv_id"], F.floor(F.col("turn") / 1024), order, {"at": "_one"}).drop("_one")


class SlotTable:
    """Slots from 0 for distinct 128-bit keys, without gaps.

    Keys that are alone at their place in a bit table stay there; the others go on to
    the next, smaller table.  A looked-up key is compared with the one in its slot.
    """

    def __init__(self, keys: np.ndarray):
        self.levels, self.keys, left, used = [], np.empty_like(keys), keys, 0
        while len(left):
            size = 2 * len(left)
            at = self._place(left, len(self.levels), size)
            alone = np.bincount(at, minlength=size) == 1
            slot = used + np.cumsum(alone) - 1
            stays = alone[at]
            self.keys[slot[at[stays]]] = left[stays]
            self.levels.append((alone, slot))
            left, used = left[~stays], used + int(stays.sum())

    @staticmethod
    def _place(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mix(keys[:, 0] ^ mix(keys[:, 1] + np.uint64(level))) % np.uint64(size)).astype(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The slot of each key, or -1 without one."""
        found, left = np.full(len(keys), -1), np.arange(len(keys))
        for level, (alone, slot) in enumerate(self.levels):
            at = self._place(keys[left], level, len(alone))
            here = alone[at]
            found[left[here]] = slot[at[here]]
            left = left[~here]
        found[(found >= 0) & (self.keys[found] != keys).any(axis=1)] = -1
        return found


def _subtree_sums(batches: Iterator[pa.RecordBatch], piece: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        path = batch.column("path").flatten()
        depth, hi, lo, up_hi, up_lo, leaves, saved = (path.field(k).to_numpy(zero_copy_only=False) for k in range(7))
        if not len(depth):
            continue
        keys = np.stack([hi, lo], axis=1).view(np.uint64)
        table = SlotTable(np.unique(keys, axis=0))
        slot, n = table.find(keys), len(table.keys)
        level, parent, sums = np.zeros(n, np.int64), np.full(n, -1), np.zeros((n, 2), np.int64)
        level[slot] = depth
        parent[slot] = np.where(depth % piece, table.find(np.stack([up_hi, up_lo], axis=1).view(np.uint64)), -1)
        np.add.at(sums, slot, np.stack([leaves, saved], axis=1))
        order = np.argsort(-level, kind="stable")
        for here in np.split(order, np.flatnonzero(np.diff(level[order])) + 1):
            here = here[parent[here] >= 0]
            np.add.at(sums, parent[here], sums[here])
        found = table.keys.view(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in (found[:, 0], found[:, 1], sums[:, 0], sums[:, 1])], ["hi", "lo", "n_leaves", "saved"])


def _hash_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digest of each node's texts, which come in order, joined by commas."""
    node, digest = None, None
    for batch in batches:
        done = []
        for hi, lo, text in zip(*(batch.column(c).to_pylist() for c in ("hi", "lo", "ids"))):
            if (hi, lo) == node:
                digest.update(b",")
            else:
                if node:
                    done.append((*node, digest.hexdigest()))
                node, digest = (hi, lo), hashlib.sha256()
            digest.update(text.encode())
        yield _ends(done)
    if node:
        yield _ends([(*node, digest.hexdigest())])


def _ends(rows: list[tuple[int, int, str]]) -> pa.RecordBatch:
    hi, lo, digest = zip(*rows) if rows else ((), (), ())
    return pa.RecordBatch.from_arrays([pa.array(hi, pa.int64()), pa.array(lo, pa.int64()), pa.array(digest, pa.string())], ["hi", "lo", "ends_sha256"])


def conversation_paths(turns: DataFrame, conversations: DataFrame | None, seed: int) -> DataFrame:
    """A row per conversation and node on its way, root included: ``hi`` and ``lo`` are the node's digest."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    turn = F.sha2(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text), 256)
    rows = turns.where("conv_id is not null").select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), F.char_length(text).cast("long").alias("chars"),
                                                     F.xxhash64(F.lit(0), turn).alias("t1"), F.xxhash64(F.lit(1), turn).alias("t2"))
    rows = number_turns(rows, ["turn", "t1", "t2"]).withColumns({"depth": F.col("at").cast("long"), "piece": F.floor(F.col("at") / PIECE)})
    rows = rows.withColumns({f"own_{k}": F.xxhash64(F.lit(seed), F.lit(k), "depth", "t1", "t2") for k in NODE})
    pieces = rows.groupBy("conv_id", "piece").agg(*[F.bit_xor(f"own_{k}").alias(f"all_{k}") for k in NODE])
    earlier = Window.partitionBy("conv_id").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    pieces = pieces.select("conv_id", "piece", *[F.coalesce(F.bit_xor(f"all_{k}").over(earlier), F.lit(0)).alias(f"before_{k}") for k in NODE])
    so_far = Window.partitionBy("conv_id", "piece").orderBy("depth").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = rows.join(pieces, ["conv_id", "piece"]).withColumns({k: F.bit_xor(f"own_{k}").over(so_far).bitwiseXOR(F.col(f"before_{k}")) for k in NODE})
    rows = rows.select("conv_id", "depth", F.col("all_at").cast("long").alias("length"), *NODE, *[F.col(k).bitwiseXOR(F.col(f"own_{k}")).alias(f"up_{k}") for k in NODE], "t1", "t2", "chars")
    known = rows.where("depth = 1").select("conv_id", "length")
    if conversations is not None:
        known = known.union(conversations.where("conv_id is not null").select(F.col("conv_id").cast("long"), F.lit(0).cast("long")))
    zero = F.lit(0).cast("long")
    roots = known.groupBy("conv_id").agg(F.max("length").alias("length")).withColumns({c: zero for c in ("depth", *NODE, "up_hi", "up_lo", "t1", "t2", "chars")})
    return rows.unionByName(roots)


def _same(column: str) -> Column:
    return F.min(column) == F.max(column)


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, seed: int = 0) -> DataFrame:
    """Nodes of the trie of ``turns`` ``(conv_id, turn, role, text)``, which are ordered by ``turn``.

    ``conversations`` may list further ``conv_id``: conversations without turns.
    Returns per node the smallest conversation that begins like it (``conv_id``),
    ``depth``, ``parent_conv_id``, ``n_convs``, ``n_children``, ``n_leaves`` (childless
    nodes in its subtree), ``saved_tokens`` (characters that its subtree's nodes would
    take again without sharing), and ``ends_sha256`` over the ids of the conversations
    that end there.

    A null role or text counts as empty; a null turn comes first; turns with equal
    numbers are ordered by their digests, and repeated rows are turns of their own.
    Rows without ``conv_id`` and other columns are ignored.  No rows give no nodes.
    """
    folder = run_dir(turns.sparkSession, "prefix_trie")
    paths = write_and_read(conversation_paths(turns, conversations, seed), os.path.join(folder, "paths"))
    nodes = paths.groupBy(*NODE).agg(F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id"), F.min("depth").alias("depth"), F.max("length").alias("deepest"), F.min("chars").alias("chars"),
                                     F.min("up_hi").alias("up_hi"), F.min("up_lo").alias("up_lo"), (_same("depth") & _same("t1") & _same("t2")).alias("alike"))
    nodes = write_and_read(nodes, os.path.join(folder, "nodes"))
    if not nodes.where("not alike").isEmpty():
        raise ValueError("two different openings have the same digest; pass another seed")

    # Each node's weight, at its owner; what is below a piece of a conversation counts at the piece's last node.
    weights = nodes.select("conv_id", "depth", (F.col("deepest") == F.col("depth")).cast("long").alias("leaves"), ((F.col("n_convs") - 1) * F.col("chars")).alias("saved"))
    begun = paths.where(F.col("depth") % PIECE == 0).select("conv_id", "depth", F.lit(0).alias("leaves"), F.lit(0).alias("saved"))
    below = Window.partitionBy("conv_id").orderBy(F.desc("piece")).rowsBetween(Window.unboundedPreceding, -1)
    pieces = weights.union(begun).groupBy("conv_id", F.floor(F.col("depth") / PIECE).alias("piece")).agg(F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved"))
    handed = pieces.select("conv_id", "piece", F.sum("leaves").over(below).alias("leaves"), F.sum("saved").over(below).alias("saved")).where("leaves is not null")
    handed = handed.select("conv_id", ((F.col("piece") + 1) * PIECE - 1).alias("depth"), "leaves", "saved")
    weights = weights.union(handed).groupBy("conv_id", "depth").agg(F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved"))
    placed = paths.join(weights, ["conv_id", "depth"], "left").fillna(0, ["leaves", "saved"])
    step = F.struct("depth", *NODE, "up_hi", "up_lo", "leaves", "saved")
    shards = placed.groupBy("conv_id", F.floor(F.col("depth") / PIECE).alias("piece")).agg(F.collect_list(step).alias("path")).select("path")
    sums = shards.mapInArrow(partial(_subtree_sums, piece=PIECE), "hi long, lo long, n_leaves long, saved long").withColumn("n_children", F.lit(0))
    children = nodes.where("depth > 0").select(F.col("up_hi").alias("hi"), F.col("up_lo").alias("lo"), F.lit(0).alias("n_leaves"), F.lit(0).alias("saved"), F.lit(1).alias("n_children"))
    sums = sums.union(children).groupBy(*NODE).agg(*[F.sum(c).alias(c) for c in ("n_leaves", "saved", "n_children")])

    ids = F.array_join(F.transform(F.array_sort(F.collect_list("conv_id")), lambda i: i.cast("string")), ",").alias("ids")
    ends = paths.where("depth = length").groupBy(*NODE, F.floor(F.col("conv_id") / CHUNK).alias("chunk")).agg(ids)
    ends = ends.repartition(*NODE).sortWithinPartitions(*NODE, "chunk").mapInArrow(_hash_ends, "hi long, lo long, ends_sha256 string")

    full = write_and_read(nodes.join(sums, NODE).join(ends, NODE, "left"), os.path.join(folder, "sums"))
    parents = full.where("n_children > 0").select(F.col("hi").alias("up_hi"), F.col("lo").alias("up_lo"), F.col("conv_id").alias("parent_conv_id"), "n_children")
    many = F.col("n_children") * MANY_CHILDREN > full.count()
    below_many = full.where("depth > 0").join(F.broadcast(parents.where(many).drop("n_children")), ["up_hi", "up_lo"], "left")
    others = below_many.where("parent_conv_id is null").drop("parent_conv_id").join(parents.where(~many).drop("n_children"), ["up_hi", "up_lo"])
    top = full.where("depth = 0").withColumn("parent_conv_id", F.lit(None).cast("long"))
    out = below_many.where("parent_conv_id is not null").unionByName(others).unionByName(top)
    return out.select("conv_id", "depth", "parent_conv_id", "n_convs", F.col("n_children").cast("long"), "n_leaves", F.col("saved").alias("saved_tokens"), F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
