"""Versioned tables in shared storage for streaming and incremental jobs.

A table is a folder of snapshots ``v=<version>``.  Writing version N replaces
that folder only, so replaying a micro-batch after a restart rewrites the same
snapshot instead of adding rows twice.  Readers take the newest snapshot.
Append-only ledgers use the same layout with one folder per micro-batch.
"""
from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def _fs_list(spark: SparkSession, root: str) -> list[str]:
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    return [st.getPath().getName() for st in fs.listStatus(path) if st.isDirectory()]


def _has_success(spark: SparkSession, folder: str) -> bool:
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(os.path.join(folder, "_SUCCESS"))
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path)


def versions(spark: SparkSession, root: str) -> list[int]:
    """Completed snapshot versions under ``root``, ascending."""
    out = []
    for name in _fs_list(spark, root):
        if name.startswith("v=") and _has_success(spark, os.path.join(root, name)):
            out.append(int(name[2:]))
    return sorted(out)


def write_version(df: DataFrame, root: str, version: int) -> None:
    """Write (or rewrite) snapshot ``version``."""
    df.write.mode("overwrite").parquet(os.path.join(root, f"v={version}"))


def read_version(spark: SparkSession, root: str, version: int) -> DataFrame:
    return spark.read.parquet(os.path.join(root, f"v={version}"))


def latest(spark: SparkSession, root: str, before: int | None = None) -> DataFrame | None:
    """The newest completed snapshot (older than ``before`` when given), or None."""
    vs = [v for v in versions(spark, root) if before is None or v < before]
    return read_version(spark, root, vs[-1]) if vs else None


def read_ledger(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """Every completed micro-batch folder of a ledger as one table (empty when none)."""
    vs = versions(spark, root)
    if not vs:
        return spark.createDataFrame([], schema)
    return spark.read.parquet(*[os.path.join(root, f"v={v}") for v in vs])


def run_to_end(query_writer, checkpoint: str):
    """Start a streaming write that processes everything available, then wait for it to finish."""
    q = query_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
    return q

