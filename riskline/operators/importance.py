"""Feature importance tables from stored model parameters and run winners."""
from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TREE_MODELS = ["random_forest", "extra_trees", "gradient_boosting"]


def distinct_params(model_params: DataFrame) -> DataFrame:
    """Model parameters with exact repeats removed (one row per run, model, feature)."""
    return model_params.dropDuplicates(["run_id", "model", "feature"])


def _rank(value: str, keys: list[str]):
    return F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc_nulls_last(value), F.asc("position")))


def linear_importance(model_params: DataFrame) -> DataFrame:
    """|coefficient| of each run's logistic model on the standardised scale, ranked."""
    p = distinct_params(model_params).where(F.col("model") == "logistic_regression")
    p = p.select("run_id", "feature", "position", F.abs("coefficient").alias("importance"))
    return p.withColumn("rank", _rank("importance", ["run_id"]))


def tree_importance(model_params: DataFrame) -> DataFrame:
    """Stored impurity importances of tree models, normalised to sum to one per run and model."""
    p = distinct_params(model_params).where(F.col("model").isin(TREE_MODELS))
    w = Window.partitionBy("run_id", "model")
    p = p.select("run_id", "model", "feature", "position",
                 F.try_divide(F.col("importance"), F.sum("importance").over(w)).alias("share"))
    return p.withColumn("rank", _rank("share", ["run_id", "model"]))


def rank_importance(summary: DataFrame, model_params: DataFrame) -> DataFrame:
    """One row per manifest feature of each run with its winner's importance, nulls last.

    The winner's own stored importances are left-joined onto the run's ordered
    manifest; a model without importances (svm) gives nulls throughout.
    """
    manifest = summary.select("run_id", "best_model", F.posexplode("features").alias("_pos", "feature"))
    manifest = manifest.select("run_id", "best_model", "feature", (F.col("_pos") + 1).alias("position"))
    imp = distinct_params(model_params).select(
        "run_id", F.col("model").alias("best_model"), "feature",
        F.when(F.col("model") != "svm", F.col("importance")).alias("importance"))
    j = manifest.join(imp, ["run_id", "best_model", "feature"], "left")
    j = j.withColumn("rank", _rank("importance", ["run_id"]))
    return j.select("run_id", "feature", "importance", "rank")


def available_importance(ranked: DataFrame) -> DataFrame:
    """Ranked importances that exist; runs whose winner offers none give no rows."""
    return ranked.where(F.col("importance").isNotNull())


def feature_top_importance(model_params: DataFrame, top: int = 3) -> DataFrame:
    """Per (model, feature): runs where it ranks in the top ``top``, and runs listing it."""
    p = distinct_params(model_params)
    w = Window.partitionBy("run_id", "model").orderBy(F.desc("importance"), F.asc("position"))
    ranked = p.where(F.col("importance").isNotNull()).withColumn("_r", F.row_number().over(w))
    top_counts = ranked.where(F.col("_r") <= top).groupBy("model", "feature").agg(
        F.count(F.lit(1)).alias("runs_top3"))
    seen = p.groupBy("model", "feature").agg(F.countDistinct("run_id").alias("runs_seen"))
    return top_counts.join(seen, ["model", "feature"]).select("model", "feature", "runs_top3", "runs_seen")
