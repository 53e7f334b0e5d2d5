"""Merkle manifest of a dataset: one digest for all documents, and a short proof for each.

The documents of a source are the leaves of a tree, in order of their ids, and the
sources' roots are the leaves of a last tree, whose root stands for the dataset.
Every 16 consecutive nodes make a parent.  A node is labelled with the interval of
leaf ranks that it covers.  Intervals tell how nodes lie to each other: a node's
parent is the one a level up whose interval holds its own, and what is left of the
parent's interval belongs to its siblings, whose digests are the proof.
"""
from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskline.functions.joins import join_null_safe
from riskline.functions.running import running_totals
from riskline.plans.storage import run_dir, write_and_read

#: Consecutive nodes that make a parent.
RUN = 16
COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
PATH = "array<struct<before:string,after:string>>"


def leaf_digest(*columns: Column) -> Column:
    """SHA-256 of the columns in order: each is ``-`` if null, else its number of UTF-8 bytes, ``:`` and its value."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def label_leaves(rows: DataFrame, trees: list[str], order: list[str], folder: str) -> DataFrame:
    """Add ``low`` and ``high``, the interval of each leaf's rank in its tree, and the tree's ``size``.

    Rows are dealt out by ranges of their order, so a tree of any size is ranked by many tasks.
    """
    dealt = rows.repartitionByRange(*trees, *order).withColumns({"_range": F.spark_partition_id(), "_one": F.lit(1)})
    dealt = write_and_read(dealt, os.path.join(folder, "ranges"))
    ranked = running_totals(dealt, trees, F.col("_range"), order, {"high": "_one"})
    return ranked.withColumns({"low": F.col("high") - 1, "size": F.col("all_high")}).drop("_range", "_one", "all_high")


def grow(leaves: DataFrame, trees: list[str], folder: str) -> list[DataFrame]:
    """The nodes of each level, leaves (with their digest as ``hash``) first.

    Nodes above the leaves also carry the intervals and digests of their ``children``.
    """
    levels, width = [leaves], 1
    largest = leaves.agg(F.max("size")).first()[0] or 0
    while width < largest:
        below, width = levels[-1].where(F.col("size") > width), width * RUN
        run = (F.col("low") - F.col("low") % width).alias("low")
        nodes = below.groupBy(*trees, "size", run).agg(F.array_sort(F.collect_list(F.struct("low", "high", "hash"))).alias("children"))
        nodes = nodes.withColumns({"high": F.element_at("children.high", -1), "hash": F.sha2(F.array_join("children.hash", ""), 256)})
        levels.append(write_and_read(nodes, os.path.join(folder, f"level-{len(levels)}")))
    return levels


def tops(levels: list[DataFrame], trees: list[str]) -> DataFrame:
    """The root of each tree, as ``hash``: a lone leaf is its own."""
    found = [nodes.where(F.col("size") <= RUN ** k).select(*trees, "hash") for k, nodes in enumerate(levels)]
    out = found[0]
    for more in found[1:]:
        out = out.unionByName(more)
    return out


def attach_paths(levels: list[DataFrame], trees: list[str], above: DataFrame, folder: str) -> DataFrame:
    """The leaves with ``path``: what stands before and after each of their ancestors' digests, and their own, up to the root.

    ``above`` has a row per tree with the ``path`` from its root on, and columns that all its leaves get.
    """
    given, out = [c for c in above.columns if c not in trees], None
    for k in range(len(levels) - 1, -1, -1):
        width = RUN ** k
        nodes = levels[k]
        placed = join_null_safe(nodes.where(F.col("size") <= width), above, trees)
        if out is not None:
            bucket = F.floor(F.col("low") / (width * RUN)).alias("_bucket")
            parents = out.select(*trees, bucket, F.col("low").alias("_from"), F.col("high").alias("_to"), F.col("children").alias("_family"), *given)
            inside = join_null_safe(nodes.where(F.col("size") > width).select("*", bucket), parents, [*trees, "_bucket"])
            inside = inside.where((F.col("_from") <= F.col("low")) & (F.col("high") <= F.col("_to")))
            before = F.filter("_family", lambda x: x["high"] <= F.col("low"))["hash"]
            after = F.filter("_family", lambda x: x["low"] >= F.col("high"))["hash"]
            step = F.array(F.struct(F.array_join(before, "").alias("before"), F.array_join(after, "").alias("after")))
            inside = inside.withColumn("path", F.concat(step, F.col("path"))).drop("_bucket", "_from", "_to", "_family")
            placed = placed.unionByName(inside)
        out = write_and_read(placed, os.path.join(folder, f"paths-{k}")) if k else placed
    return out


def fold(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf's digest and its path."""
    return F.aggregate(path, leaf, lambda found, step: F.sha2(F.concat(step["before"], found, step["after"]), 256))


def verify_documents(docs: DataFrame, received: dict[str, str]) -> DataFrame:
    """Build the manifest of ``docs`` and check a later copy of each document against its root.

    ``received`` names, for columns of ``COLUMNS`` that came again, the columns that
    hold them.  Returns a row per row of ``docs``: ``doc_id``, its ``leaf``, its
    source's ``subroot`` and the ``root``, ``proof_sha256`` over its siblings' digests
    from the leaf up, the ``folded_root`` that follows from the copy, and ``verified``.
    Nulls count as values of their own, a null source as a source.  Repeated rows are
    leaves of their own; those of one id are ordered by digest.  Without documents
    there are no rows.  Other columns are ignored.
    """
    folder = run_dir(docs.sparkSession, "manifest")
    again = [F.col(received.get(c, c)) for c in COLUMNS]
    leaves = docs.select(F.col("doc_id").cast("long"), F.col("source").cast("string"), leaf_digest(*map(F.col, COLUMNS)).alias("hash"), leaf_digest(*again).alias("copy"))
    leaves = write_and_read(leaves, os.path.join(folder, "leaves"))
    by_source = grow(label_leaves(leaves, ["source"], ["doc_id", "hash", "copy"], folder), ["source"], folder)
    last = os.path.join(folder, "sources")
    subroots = grow(label_leaves(tops(by_source, ["source"]), [], ["source"], last), [], last)
    root = tops(subroots, []).first()
    above = docs.sparkSession.range(1).select(F.array().cast(PATH).alias("path"), F.lit(root and root[0]).cast("string").alias("root"))
    above = write_and_read(attach_paths(subroots, [], above, last).select("source", "path", "root", F.col("hash").alias("subroot")), os.path.join(last, "above"))
    found = attach_paths(by_source, ["source"], above, folder)
    proof = F.array_join(F.transform("path", lambda step: F.concat(step["before"], step["after"])), "")
    found = found.select("doc_id", F.col("hash").alias("leaf"), "subroot", "root", F.sha2(proof, 256).alias("proof_sha256"), fold(F.col("copy"), F.col("path")).alias("folded_root"))
    return found.withColumn("verified", F.col("folded_root") == F.col("root"))
