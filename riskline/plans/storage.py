"""Where jobs write their tables.

Jobs write to shared storage under the folder the cluster names in
``spark.checkpoint.dir`` (or an explicit ``out_dir``), never to a
machine-local temporary folder.  Each run gets a fresh sub-folder, so
concurrent or repeated runs never overwrite each other.
"""
from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The session's checkpoint folder (shared storage on a cluster).

    Only a single-machine (``local``) session without one gets a fresh local
    folder; on a cluster an unset ``spark.checkpoint.dir`` is an error.
    """
    sc = spark.sparkContext
    d = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if d:
        return d
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="riskline-"))
        return sc.getCheckpointDir()
    raise ValueError("set spark.checkpoint.dir (shared storage) or pass out_dir explicitly")


def run_dir(spark: SparkSession, job: str, out_dir: str | None = None) -> str:
    """A fresh folder for one run of ``job``."""
    base = out_dir or os.path.join(shared_root(spark), "riskline")
    return os.path.join(base, job, uuid.uuid4().hex)


def write_and_read(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet and return the table read back (cuts the lineage)."""
    w = df.write.mode("errorifexists")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return df.sparkSession.read.parquet(path)
