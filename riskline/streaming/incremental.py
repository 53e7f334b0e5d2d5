"""Restartable batch upsert of intake into a current-records table.

The table is kept as deltas.  Each run finds the intake batches that have rows
it has not applied yet, and writes the latest version per record of those rows
as one delta; readers take the latest version over all deltas.  A ledger names
the batches applied, with the number and a digest of their rows.  It is written after the delta, so a
run that stops in between applies the same rows again, which changes nothing.
Every few runs a delta holds the whole table, and older ones are no longer read.
"""
from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskline.operators import intake
from riskline.streaming import tables

#: A delta whose number is a multiple of this holds the whole table.
WHOLE_EVERY = 8
LEDGER = "batch_id string, rows long, digest decimal(38,0)"


def deltas(spark: SparkSession, out_dir: str, before: int | None = None, name: str = "current") -> DataFrame | None:
    """The rows of all deltas that count, or of those older than ``before``; None without any."""
    root = os.path.join(out_dir, name)
    done = [v for v in tables.versions(spark, root) if before is None or v < before]
    whole = max((v for v in done if v % WHOLE_EVERY == 0), default=0)
    parts = [os.path.join(root, f"v={v}") for v in done if v >= whole]
    return spark.read.parquet(*parts) if parts else None


def current_table(spark: SparkSession, out_dir: str, name: str = "current") -> DataFrame | None:
    """The latest version of every record applied so far; None without any."""
    rows = deltas(spark, out_dir, name=name)
    return None if rows is None else intake.current_versions(rows)


def upsert_new_batches(screenings: DataFrame, out_dir: str) -> DataFrame:
    """Apply the rows of ``screenings`` that ``out_dir`` has not seen; return the current table.

    A batch that has gained rows, or whose rows have changed, is applied again as a whole.
    """
    spark = screenings.sparkSession
    root, ledger, found = (os.path.join(out_dir, name) for name in ("current", "rows-applied", "batches-found"))
    applied = tables.read_ledger(spark, ledger, LEDGER).withColumnRenamed("batch_id", "_b")
    digest = F.sum(F.xxhash64(*screenings.columns).cast("decimal(20,0)")).cast("decimal(38,0)").alias("digest")
    counts = screenings.groupBy("batch_id").agg(F.count(F.lit(1)).alias("rows"), digest)
    seen = F.col("batch_id").eqNullSafe(F.col("_b")) & (counts["rows"] == applied["rows"]) & (counts["digest"] == applied["digest"])
    version = max([-1, *tables.versions(spark, ledger)]) + 1
    # Read back, their size is known: a short list goes to the rows, which then aren't shuffled to meet it.
    tables.write_version(counts.join(applied, seen, "left_anti"), found, version)
    fresh = tables.read_version(spark, found, version)
    if not fresh.isEmpty():
        wanted = fresh.select(F.col("batch_id").alias("_b"))
        rows = screenings.join(wanted, F.col("batch_id").eqNullSafe(F.col("_b")), "left_semi")
        before = deltas(spark, out_dir, version) if version % WHOLE_EVERY == 0 else None
        tables.write_version(intake.merge_latest(before, rows), root, version)
        tables.write_version(fresh, ledger, version)
    current = current_table(spark, out_dir)
    return spark.createDataFrame([], screenings.schema) if current is None else current.select(*screenings.columns)
