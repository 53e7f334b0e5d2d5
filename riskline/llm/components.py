"""Connected components of a graph that is kept as a table of edges."""
from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskline.plans.storage import write_and_read


def connected_components(edges: DataFrame, folder: str) -> DataFrame:
    """``(node, component)`` for every node of ``edges`` (long columns ``a`` and ``b``).

    A component is named by its smallest node.  Each round hangs every node's
    larger neighbours, then its smaller ones, under the smallest neighbour, so
    the number of rounds grows with the logarithm of a component's size.  A
    node with very many edges costs a partial aggregate and a join, never a
    task of its own.  Rounds are written under ``folder`` to cut the lineage.
    Edges with a null end or two equal ends count for nothing.
    """
    a, b = F.col("a"), F.col("b")
    tree = edges.where(a != b).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct()
    tree = write_and_read(tree, os.path.join(folder, "edges"))
    before, rounds = None, 0
    while True:
        state = tree.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            break
        before, rounds = state, rounds + 1
        both = tree.union(tree.select(b, a)).toDF("a", "b")
        least = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        large = both.where(b > a).join(least, "a").select(b.alias("a"), F.col("low").alias("b"))
        large = write_and_read(large.where(a != b).distinct(), os.path.join(folder, f"large-{rounds}"))
        least = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(least, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("low").alias("b"))
        tree = write_and_read(small.where(a != b).distinct(), os.path.join(folder, f"small-{rounds}"))
    return tree.select(a.alias("node"), b.alias("component")).union(tree.select(b, b).distinct())
