"""Reading the input tables.

Every table is one Parquet dataset under a base folder given by the caller.
Reads are lazy, so Catalyst prunes columns and pushes filters into the scan.
"""
from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` (``<base_dir>/<name>.parquet``)."""
    return spark.read.parquet(os.path.join(base_dir, f"{name}.parquet"))
