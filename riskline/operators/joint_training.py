"""The five model families for many training runs at once.

The runs' rows carry their ``run_id``.  Medians, scaling, bins and class weights come
from aggregates keyed by run, each family is fitted for all runs in one set of jobs,
and all models score their runs' rows in one pass.  A fitted model is a row: its run,
its family and its numbers as JSON, with the preparation that it needs.
"""
from __future__ import annotations

import json
import os
import sys
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from riskline.operators import cohort, evaluate, run_linear, run_trees, training
from riskline.operators.kernel_svm import with_folds
from riskline.operators.run_sums import by_run, runs_of
from riskline.plans.storage import shared_root, write_and_read
from riskline.sources import sinks
from riskline.spec import MIN_CLASS_ROWS, MODEL_ORDER, SEED

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Rows that one copy of a saved model scores.
ROWS_PER_MODEL = 20_000
MODELS = "run_id long, model string, features array<string>, spec string"


def with_cuts(filled: DataFrame, *also: Column) -> DataFrame:
    """The upper ends of the bins of each run's features, after ``also``: their distinct values or, if there are many, quantiles.

    ``filled`` has ``run_id``, ``feature`` and ``v``.
    """
    parts = [(k + 1) / run_trees.BINS for k in range(run_trees.BINS)]
    stats = filled.groupBy("run_id", "feature").agg(*also, F.percentile_approx("v", parts, 10_000).alias("quantiles"))
    values = filled.select("run_id", "feature", "v").distinct().groupBy("run_id", "feature").agg(F.count("*").alias("distinct"), F.percentile_approx("v", parts, 10_000).alias("values"))
    cuts = F.when(F.col("distinct") <= run_trees.BINS, F.col("values")).otherwise(F.col("quantiles")).alias("cuts")
    return stats.join(values, ["run_id", "feature"]).select(*[c for c in stats.columns if c != "quantiles"], cuts)


def edges(cuts: list[list[float]]) -> np.ndarray:
    """The cuts of each feature in order, with infinity in unused places."""
    out = np.full((len(cuts), run_trees.BINS), np.inf)
    for k, found in enumerate(cuts):
        out[k, :len(own)] = (own := sorted(set(found)))
    return out


def prepare_runs(train: DataFrame, features: list[str], folder: str, manifests: dict[int, list[str]] | None = None) -> dict[int, dict]:
    """Training statistics of each run of ``train`` that has enough rows of both classes, in the order of ``features``.

    ``manifests`` names the features of runs that don't use all of them; the
    others are constant for such a run.
    """
    medians = cohort.feature_medians(train, features, scope=["run_id"], with_all_sites=False).select("run_id", "feature", "median")
    medians = write_and_read(medians, os.path.join(folder, "medians"))
    filled = cohort.unpivot_features(train, features, keep=["run_id"]).join(medians, ["run_id", "feature"]).withColumn("v", F.coalesce("value", "median"))
    found = with_cuts(filled, F.first("median").alias("fill"), F.avg("v").alias("center"), F.stddev_pop("v").alias("scale"), (F.min("v") == F.max("v")).alias("constant"))
    by_feature: dict[int, dict[str, tuple]] = {}
    for r in found.collect():
        by_feature.setdefault(r[0], {})[r[1]] = r[2:]
    counts: dict[int, dict[int, int]] = {}
    for r in train.groupBy("run_id", "label").count().collect():
        counts.setdefault(r[0], {})[r[1]] = r[2]
    out = {}
    for run, n in counts.items():
        if min(n.get(0, 0), n.get(1, 0)) < MIN_CLASS_ROWS:
            continue
        rows, total = [by_feature[run][f] for f in features], sum(n.values())
        used = np.array([f in (manifests or {}).get(run, features) for f in features])
        varies = used & np.array([not r[3] for r in rows])
        out[run] = {"fill": np.where(used, [r[0] for r in rows], 0.0), "center": np.where(used, [r[1] for r in rows], 0.0), "scale": np.where(varies, [r[2] or 1.0 for r in rows], 1.0), "used": used, "cuts": edges([r[4] for r in rows]),
                    "weights": (total / (2 * n[0]), total / (2 * n[1])), "gamma": 1 / max(1, int(varies.sum())), "rows": total}
    return out


def filled_inputs(c: dict[str, np.ndarray], features: list[str], own: dict) -> np.ndarray:
    """Inputs with missing ones filled; those that a run doesn't use are 0."""
    x = np.column_stack([c[f].astype(float) for f in features])
    return np.where(own["used"], np.where(np.isnan(x), own["fill"], x), 0.0)


def _prepared_rows(batches: Iterator[pa.RecordBatch], features: list[str], prepared: dict[int, dict]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for run, c in runs_of(batch):
            if run in prepared:
                x = filled_inputs(c, features, prepared[run])
                ints = [pa.array(c[k]) for k in ("run_id", "record_id", "label", "fold")]
                lists = pa.ListArray.from_arrays(np.arange(0, x.size + 1, x.shape[1], np.int32), x.ravel())
                yield pa.RecordBatch.from_arrays([*ints, lists], ["run_id", "record_id", "label", "fold", "x"])


def fit_runs(train: DataFrame, features: list[str], prepared: dict[int, dict], families: list[str] = MODEL_ORDER, **settings: int) -> dict[str, dict[int, dict]]:
    """The fitted numbers of each family and run of ``train`` ``(run_id, record_id, label, features...)``.

    ``settings`` go to the fits of trees.
    """
    shared_root(train.sparkSession)
    rows = train.select(F.col("run_id").cast("long"), "record_id", F.col("label").cast("long"), *[F.col(f).cast("double") for f in features])
    rows = with_folds(rows, run_linear.FOLDS, SEED, ["run_id", "label"], "fold") if "svm" in families else rows.withColumn("fold", F.lit(0).cast("long"))
    count = sum(own["rows"] for own in prepared.values())
    rows = rows.select("run_id", "record_id", "label", F.col("fold").cast("long"), *features).mapInArrow(
        partial(_prepared_rows, features=features, prepared=prepared), "run_id long, record_id long, label long, fold long, x array<double>")
    rows = by_run(rows, count).checkpoint().persist(StorageLevel.MEMORY_AND_DISK)
    linear, blocks = rows.select("run_id", "label", "fold", "x"), rows.select("run_id", "record_id", "label", "x").mapInArrow(partial(run_trees.packed, prepared=prepared), run_trees.BLOCKS)
    blocks = blocks.persist(StorageLevel.MEMORY_AND_DISK)
    jobs = {
        "logistic_regression": lambda: run_linear.fit_logistic(linear, prepared), "random_forest": lambda: run_trees.fit_forests(blocks, prepared, extra=False, **settings),
        "extra_trees": lambda: run_trees.fit_forests(blocks, prepared, extra=True, **settings), "svm": lambda: run_linear.fit_svm(linear, prepared),
        "gradient_boosting": lambda: run_trees.fit_boosting(blocks, prepared, **settings)}
    try:
        with ThreadPoolExecutor(max_workers=len(jobs)) as pool:
            waiting = {name: pool.submit(jobs[name]) for name in families}
            return {name: job.result() for name, job in waiting.items()}
    finally:
        blocks.unpersist()
        rows.unpersist()


def model_rows(spark: SparkSession, fitted: dict[str, dict[int, dict]], features: list[str], prepared: dict[int, dict], chosen: dict[int, str]) -> DataFrame:
    """The ``chosen`` family's model of each run as a row that ``score_runs`` can use."""
    rows = []
    for run, name in chosen.items():
        own = {k: prepared[run][k] for k in ("fill", "center", "scale", "used")}
        spec = {k: v.tolist() if isinstance(v, (np.ndarray, np.generic)) else v for k, v in {**own, **fitted[name][run]}.items()}
        rows.append((run, name, features, json.dumps(spec)))
    return spark.createDataFrame(rows, MODELS)


def probabilities(name: str, fit: dict, own: dict, x: np.ndarray) -> np.ndarray:
    """Positive-class probability of rows of filled inputs."""
    if name in ("random_forest", "extra_trees"):
        return run_trees.tree_values(x, fit, 8).mean(axis=0)
    if name == "gradient_boosting":
        score = 2 * (np.asarray(fit["shares"]) @ run_trees.tree_values(x, fit, 2))
    elif name == "logistic_regression":
        score = run_linear.scaled(x, own) @ fit["coefficients"] + fit["intercept"]
    else:
        score = fit["slope"] * (run_linear.with_constant(run_linear.random_features(run_linear.scaled(x, own), fit["gamma"])) @ fit["weights"]) + fit["offset"]
    return 1 / (1 + np.exp(-np.clip(score, -500, 500)))


def _scored(batches: Iterator[pa.RecordBatch], features: list[str], models: dict[int, list[tuple[str, dict, dict]]]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for run, c in runs_of(batch):
            for name, fit, own in models.get(run, []):
                p = probabilities(name, fit, own, filled_inputs(c, features, own))
                yield pa.RecordBatch.from_arrays([pa.array(c["run_id"]), pa.array([name] * len(p)), pa.array(np.full(len(p), MODEL_ORDER.index(name), np.int32)), pa.array(c["record_id"]), pa.array(c["label"]), pa.array(p)],
                                                 ["run_id", "model", "model_order", "record_id", "label", "probability"])


def score_fitted(rows: DataFrame, features: list[str], fitted: dict[str, dict[int, dict]], prepared: dict[int, dict]) -> DataFrame:
    """Each row scored by all five models of its run; rows of runs without models are left out."""
    models = {run: [(name, fitted[name][run], own) for name in MODEL_ORDER] for run, own in prepared.items()}
    rows = rows.select(F.col("run_id").cast("long"), "record_id", F.col("label").cast("int"), *[F.col(f).cast("double") for f in features])
    return rows.mapInArrow(partial(_scored, features=features, models=models), "run_id long, model string, model_order int, record_id long, label int, probability double")


def _scored_part(rows: pa.Table, models: pa.Table, kept: list[str]) -> pa.Table:
    """A part of a run's rows scored by the run's saved model."""
    (model,) = models.select(["model", "features", "spec"]).to_pylist()
    spec = {k: np.asarray(v) if isinstance(v, list) else v for k, v in json.loads(model["spec"]).items()}
    x = filled_inputs({f: rows[f].to_numpy() for f in model["features"]}, model["features"], spec)
    out = rows.select(kept).append_column("model", pa.array([model["model"]] * len(x), pa.string()))
    return out.append_column("probability", pa.array(probabilities(model["model"], spec, spec, x), pa.float64()))


def score_runs(rows: DataFrame, saved: DataFrame, kept: tuple[str, ...] = ("record_id", "run_id", "label")) -> DataFrame:
    """The ``kept`` columns of each row with ``model`` and ``probability`` of its run's saved model; ``saved`` as from ``model_rows``.

    A run's rows are dealt out in parts by the first of the ``kept`` columns, and a copy
    of the model goes to each part.  So a task holds one part and one model at a time,
    however many runs there are and however many rows one of them has.  Rows of runs
    without a model are left out.
    """
    parts = rows.groupBy("run_id").agg(F.ceil(F.count("*") / ROWS_PER_MODEL).alias("_parts")).join(saved.select("run_id"), "run_id")
    dealt = rows.join(parts, "run_id").withColumn("_part", F.pmod(F.xxhash64(kept[0]), "_parts")).drop("_parts")
    copies = parts.join(saved, "run_id").select(F.col("run_id").alias("_run"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("_parts") - 1)).alias("_copy"),
                                                "model", "features", "spec")
    schema = StructType([*rows.select(*kept).schema.fields, StructField("model", StringType()), StructField("probability", DoubleType())])
    return dealt.groupBy("run_id", "_part").cogroup(copies.groupBy("_run", "_copy")).applyInArrow(
        lambda part, models: _scored_part(part, models, list(kept)), schema)


def importances(name: str, fit: dict, count: int) -> list[float | None]:
    """Importance of each feature; none for the SVM."""
    if name == "logistic_regression":
        return np.abs(fit["coefficients"]).tolist()
    return fit["importance"].tolist() if "importance" in fit else [None] * count


def train_and_select(split: DataFrame, runs: list[tuple], features: list[str], folder: str) -> tuple[DataFrame, DataFrame] | None:
    """Fit the five families for every run and select its winner: (a summary of each run, the saved winners).

    ``split`` has ``run_id``, ``record_id``, ``label``, ``split`` and the features of all
    runs; ``runs`` has rows of ``training.RUN_SCHEMA``.  Runs with too few training rows of a
    class are left out; null if none remains.  The comparison, ranked importances,
    summaries and winning models are written under ``folder``.
    """
    spark = split.sparkSession
    train, test = (split.where(F.col("split") == s) for s in ("train", "test"))
    manifests = {r[0]: r[3] for r in runs}
    prepared = prepare_runs(train, features, folder, manifests)
    if not prepared:
        return None
    fitted = fit_runs(train.where(F.col("run_id").isin(list(prepared))), features, prepared)
    scores = write_and_read(score_fitted(test, features, fitted, prepared), os.path.join(folder, "scores"))
    known = spark.createDataFrame([r for r in runs if r[0] in prepared], training.RUN_SCHEMA)
    comparison = write_and_read(evaluate.evaluate_runs(scores, known), os.path.join(folder, "comparison_table"))
    sinks.write_comparison(comparison, os.path.join(folder, "comparison"))
    summary = write_and_read(evaluate.select_best(comparison, known), os.path.join(folder, "winners"))
    sinks.write_run_metadata(summary, os.path.join(folder, "summary"))
    best = {r["run_id"]: r["best_model"] for r in summary.select("run_id", "best_model").collect()}
    ranked = [(run, f, manifests[run].index(f) + 1, v) for run, name in best.items() for k, (f, v) in enumerate(zip(features, importances(name, fitted[name][run], len(features)))) if prepared[run]["used"][k]]
    ranked = spark.createDataFrame(ranked, "run_id long, feature string, position int, importance double")
    sinks.write_importance(training.cohort_rank(ranked), os.path.join(folder, "importance"))
    saved = write_and_read(model_rows(spark, fitted, features, prepared, best), os.path.join(folder, "models"))
    tested = test.groupBy("run_id").agg(F.count("*").alias("test_rows"), F.count_if(F.col("label") == 1).alias("test_positives"))
    return summary.join(tested, "run_id"), saved
