"""From raw documents to packed training sequences.

Each stage works on all that the one before it kept.  A stage's result is written
as Parquet and read again, so a lost executor costs one stage at most.
"""
from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from riskline.llm import decontaminate, exact_dedup, packing, shingle_join, toxicity
from riskline.plans.storage import run_dir, write_and_read
from riskline.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity lexicon doesn't reject."""
    return toxicity.drop_toxic(docs, read_table(spark, sf_dir, "labels"))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of exact copies."""
    return exact_dedup.drop_copies(spark, docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return shingle_join.keep_one_of_each(spark, docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without benchmark passages."""
    return decontaminate.drop_contaminated(spark, docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Places of the remaining documents in training sequences."""
    return packing.pack_documents(spark, docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact duplicates", drop_copies),
    ("near duplicates", drop_near_duplicates),
    ("benchmark passages", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Take the table ``documents`` through all stages."""
    folder, docs = run_dir(spark, "corpus_pipeline"), read_table(spark, sf_dir, "documents")
    for k, (_, stage) in enumerate(STAGES):
        docs = write_and_read(stage(spark, docs, sf_dir), os.path.join(folder, f"stage-{k}"))
    return docs
