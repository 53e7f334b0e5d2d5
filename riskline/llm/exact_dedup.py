"""Exact duplicates: texts that are equal but for their white space.

Digests that very many documents share are handled apart.  A frequent-items
sketch (Misra-Gries counters) names the candidates, an exact count confirms them
and finds the row that stays, and that small table is broadcast, so that a group
of copies of any size is settled where its rows lie.  All other digests are rare
enough for an ordinary shuffle.
"""
from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskline.plans.storage import run_dir, write_and_read

#: Counters of the sketch, and most digests that are settled by broadcast.
COUNTERS, FREQUENT = 4096, 1000


def text_digest(text: F.Column) -> F.Column:
    """SHA-256 (lower-case hex) of the text with each run of ASCII white space as one space; null counts as empty."""
    return F.sha2(F.regexp_replace(F.coalesce(text.cast("string"), F.lit("")), r"[\x20\x09-\x0D]+", " "), 256)


def group_copies(digests: DataFrame, frequent: int = FREQUENT, counters: int = COUNTERS) -> DataFrame:
    """Add ``keep_id``, ``group_size`` and ``kept`` to stored rows ``(doc_id, text_sha256)``.

    ``counters`` is a power of two.  The broadcast table has at most ``frequent``
    rows, whatever the input.
    """
    winner, size = F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size")
    sketch = digests.agg(F.expr(f"approx_top_k(text_sha256, {frequent}, {counters})").alias("top"))
    # Only counts above one are worth a place; a missed digest just takes the other way.
    named = sketch.select(F.explode("top").alias("t")).where("t.count > 1").select(F.col("t.item").alias("text_sha256"))
    hot = digests.join(F.broadcast(named), "text_sha256", "left_semi").groupBy("text_sha256").agg(winner, size)
    marked = digests.join(F.broadcast(hot), "text_sha256", "left")
    same = Window.partitionBy("text_sha256")
    rare = marked.where("group_size is null").select("text_sha256", "doc_id", F.min("doc_id").over(same).alias("keep_id"), F.count("*").over(same).alias("group_size"))
    found = marked.where("group_size is not null").unionByName(rare)
    return found.select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def exact_duplicates(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``(doc_id, keep_id, group_size, kept, text_sha256)``, a row for each row of ``docs``.

    Of equal texts the smallest ``doc_id`` is kept; null ids are kept only where
    a group has no other.  A null text equals an empty one.  A repeated row counts
    in ``group_size`` and is marked like its twin.  Other columns are ignored.
    """
    digests = docs.select(F.col("doc_id").cast("long"), text_digest(F.col("text")).alias("text_sha256"))
    return group_copies(write_and_read(digests, os.path.join(run_dir(spark, "exact_duplicates"), "digests")))


def drop_copies(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Rows of ``docs`` whose text no row with a smaller ``doc_id`` has."""
    dropped = exact_duplicates(spark, docs).where("not kept").select("doc_id").distinct()
    dropped = write_and_read(dropped, os.path.join(run_dir(spark, "exact_duplicates"), "dropped"))
    return docs.join(dropped, "doc_id", "left_anti")
