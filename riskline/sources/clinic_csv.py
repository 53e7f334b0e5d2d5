"""Reading clinic CSV files, whose headers and column order differ from file to file."""
from __future__ import annotations

import csv
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskline.spec import FEATURES, LABEL, MIN_FEATURES

LABEL_HEADER = "Biopsy"
#: Columns that stand under their own names, with their types.
RECORD_COLUMNS = {"record_id": "bigint", "patient_id": "bigint", "site_code": "string", "visit_date": "date", "received_at": "timestamp"}


def file_layouts(spark: SparkSession, path: str) -> dict[tuple[str, ...], list[str]]:
    """The files under ``path`` by their header line; a missing path is an error.

    Only the distinct headers and the names of their files reach the driver.
    """
    lines = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"), "value",
        F.monotonically_increasing_id().alias("line"))
    first = lines.where("start = 0").groupBy("file").agg(F.min_by("value", "line").alias("header"))
    found = first.groupBy("header").agg(F.collect_list("file").alias("files")).collect()
    return {tuple(next(csv.reader([r["header"].removeprefix("\ufeff")]))): [unquote(f) for f in r["files"]] for r in found}


def _bound(spark: SparkSession, header: tuple[str, ...], files: list[str], source_headers: dict[str, str]) -> DataFrame:
    """The files of one layout with their columns bound by exact header text; absent features are null."""
    absent = [c for c in [LABEL_HEADER, *RECORD_COLUMNS] if c not in header]
    if absent:
        raise ValueError(f"no column {', '.join(absent)} in {files[0]}")
    known = [f for f in FEATURES if source_headers.get(f) in header]
    if len(known) < MIN_FEATURES:
        raise ValueError(f"only {len(known)} known feature columns in {files[0]}, at least {MIN_FEATURES} are needed")
    rows = (spark.read.schema(", ".join(f"_c{i} string" for i in range(len(header))))
            .options(header=True, multiLine=True, quote='"', escape='"', mode="FAILFAST").csv(files))

    def column(name: str):
        return F.col(f"_c{header.index(name)}")

    return rows.select(
        *[column(c).cast(kind).alias(c) for c, kind in RECORD_COLUMNS.items()],
        *[(column(source_headers[f]) if f in known else F.lit(None).cast("string")).alias(f) for f in FEATURES],
        column(LABEL_HEADER).alias(LABEL))


def read_clinic_csv(spark: SparkSession, path: str, catalog: DataFrame) -> DataFrame:
    """Raw screening rows of all CSV files under ``path``, as texts under the feature names of ``catalog``.

    Stops when a file lacks the biopsy, a column that identifies its records, or all
    but a few features.  A quoted field may hold commas, quotes and line breaks;
    a line with too few or too many fields is an error.
    """
    source_headers = {r["feature"]: r["source_header"] for r in catalog.select("feature", "source_header").collect()}
    layouts = file_layouts(spark, path)
    if not layouts:
        raise ValueError(f"no CSV rows under {path}")
    parts = [_bound(spark, header, files, source_headers) for header, files in layouts.items()]
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part)
    return rows
