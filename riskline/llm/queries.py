"""The text-preparation jobs over the tables ``documents``, ``pages``, ``labels``, ``benchmark`` and ``embeddings`` of a folder."""
from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskline.llm import decontaminate, exact_dedup, licenses, packing, secrets, shingle_join, token_files, top_k, toxicity, url_trust
from riskline.sources.tables import read_table


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document, the group of near duplicates that it belongs to."""
    return shingle_join.near_duplicates(spark, read_table(spark, base_dir, "documents"))


def exact_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document, which of its exact copies stays."""
    return exact_dedup.exact_duplicates(spark, read_table(spark, base_dir, "documents"))


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each document's place in fixed-length training sequences."""
    return packing.pack_documents(spark, read_table(spark, base_dir, "documents"))


def token_file_round_trip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write all documents as token files and report what is read back."""
    return token_files.token_file_round_trip(spark, read_table(spark, base_dir, "documents"))


def url_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether each crawled page may be used, by its URL and its host's links."""
    return url_trust.judge_urls(spark, read_table(spark, base_dir, "pages"))


def secret_spans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Credentials in each document, with live-looking ones told from copied examples."""
    return secrets.secret_digests(spark, read_table(spark, base_dir, "documents"))


def license_notices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Licences that each document states."""
    return licenses.find_licenses(read_table(spark, base_dir, "documents"))


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """How toxic each document is."""
    return toxicity.toxicity(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "labels"))


def contaminated_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Benchmark passages in each document."""
    found = decontaminate.benchmark_passages(spark, read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten best vectors for every hundredth one."""
    return top_k.nearest_by_product(read_table(spark, base_dir, "embeddings"))
