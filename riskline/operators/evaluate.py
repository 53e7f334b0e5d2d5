"""Evaluation of holdout scores: threshold sweep, confusion counts, metrics, selection.

One scoring pass serves every threshold: each score row is exploded against
its run's (small) threshold array and folded straight into a partial hash
aggregate keyed by (run_id, model, threshold), so the exploded rows are never
materialised and the shuffle carries only partial counts.  All four metrics
come from the four counts.  Selection is a per-run ``min_by`` over at most a few
dozen comparison rows.
"""
from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskline.functions.rounding import round_half_even, safe_ratio
from riskline.spec import BAND_HIGH, BAND_LOW, BAND_MODERATE, DEFAULT_THRESHOLD, HIGH_CUT, SLIDER_THRESHOLDS

SCORE_KEYS = ["run_id", "model", "record_id"]
#: Rows of a class that are rebuilt from its counts at a time.
ROWS_REBUILT = 100_000


def distinct_scores(model_scores: DataFrame) -> DataFrame:
    """Saved scores with exact repeats removed (rows equal in run, model, record are copies)."""
    return model_scores.dropDuplicates(SCORE_KEYS)


def valid_probability(p="probability"):
    """True for a non-null, non-NaN probability."""
    c = F.col(p)
    return c.isNotNull() & ~F.isnan(c)


def threshold_sweep(model_scores: DataFrame, training_runs: DataFrame) -> DataFrame:
    """Predicted class of every valid saved score at each threshold of its run (inclusive cut)."""
    s = distinct_scores(model_scores).where(valid_probability())
    runs = training_runs.select("run_id", "thresholds")
    return (s.join(runs, "run_id")
            .select("run_id", "model", "record_id", F.explode("thresholds").alias("threshold"),
                    "label", "probability")
            .withColumn("predicted", (F.col("probability") >= F.col("threshold")).cast("int")))


def _counts_from(scored: DataFrame, keys: list[str], with_skipped: bool, extra=()) -> DataFrame:
    valid = valid_probability()
    pred = F.col("probability") >= F.col("threshold")
    y = F.col("label")
    aggs = [
        F.count_if(valid & (y == 0) & ~pred).alias("tn"),
        F.count_if(valid & (y == 0) & pred).alias("fp"),
        F.count_if(valid & (y == 1) & ~pred).alias("fn"),
        F.count_if(valid & (y == 1) & pred).alias("tp"),
    ]
    if with_skipped:
        aggs.append(F.count_if(~valid).alias("skipped"))
    if "model_order" in scored.columns:
        aggs.append(F.min("model_order").alias("model_order"))
    aggs.extend(extra)
    return scored.groupBy(*keys).agg(*aggs)


def count_outcomes(scored: DataFrame, keys: list[str]) -> DataFrame:
    """tn, fp, fn, tp per group of (label, probability, threshold) rows."""
    return _counts_from(scored, keys, False)


def rank_within(group: str, *order) -> Column:
    """Place of a row in its group, from 1."""
    return F.row_number().over(Window.partitionBy(group).orderBy(*order))


def confusion_counts(model_scores: DataFrame, training_runs: DataFrame) -> DataFrame:
    """tn, fp, fn, tp per (run, model, threshold); skipped counts null/NaN probabilities."""
    s = distinct_scores(model_scores)
    runs = training_runs.select("run_id", "thresholds")
    ex = s.join(runs, "run_id").select("run_id", "model", "model_order", "label", "probability",
                                       F.explode("thresholds").alias("threshold"))
    return _counts_from(ex, ["run_id", "model", "threshold"], True)


def with_metrics(counts: DataFrame) -> DataFrame:
    """Add accuracy, precision, recall and f1 (from counts, zero-safe, 4 places half-even)."""
    tn, fp, fn, tp = (F.col(c) for c in ("tn", "fp", "fn", "tp"))
    n = tn + fp + fn + tp
    return counts.withColumns({
        "accuracy": round_half_even(safe_ratio(tp + tn, n)),
        "precision": round_half_even(safe_ratio(tp, tp + fp)),
        "recall": round_half_even(safe_ratio(tp, tp + fn)),
        "f1": round_half_even(safe_ratio(2 * tp, 2 * tp + fp + fn)),
    })


COMPARISON_COLUMNS = ["run_id", "model", "model_order", "threshold", "accuracy", "precision", "recall",
                      "f1", "tn", "fp", "fn", "tp"]


def evaluate_runs(model_scores: DataFrame, training_runs: DataFrame) -> DataFrame:
    """Comparison table: per run, model and threshold, counts and four rounded metrics."""
    return with_metrics(confusion_counts(model_scores, training_runs)).select(*COMPARISON_COLUMNS)


def accuracy_floor(comparison: DataFrame, training_runs: DataFrame) -> DataFrame:
    """Rows of each run that reach the highest floor any row of the run reaches (all if none).

    Returns the comparison columns plus ``floor`` (null when no floor is reached).
    """
    floors = training_runs.select("run_id", "accuracy_floors")
    c = comparison.join(floors, "run_id")
    hit = F.array_position(F.transform("accuracy_floors", lambda f: F.col("accuracy") >= f), True)
    c = c.withColumn("_tier", F.when(hit > 0, hit).otherwise(F.size("accuracy_floors") + 1))
    c = c.withColumn("_best", F.min("_tier").over(Window.partitionBy("run_id")))
    return (c.where(F.col("_tier") == F.col("_best"))
            .withColumn("floor", F.when(F.col("_tier") <= F.size("accuracy_floors"),
                                        F.element_at("accuracy_floors", F.col("_tier").cast("int"))))
            .drop("_tier", "_best", "accuracy_floors"))


def _selection_key():
    # Highest f1, recall, precision, accuracy; then lowest model_order, threshold.
    return F.struct(-F.col("f1"), -F.col("recall"), -F.col("precision"), -F.col("accuracy"),
                    F.col("model_order"), F.col("threshold"))


def select_best(comparison: DataFrame, training_runs: DataFrame) -> DataFrame:
    """Run summary: the winning model and threshold of each run, with metrics and manifest."""
    pool = accuracy_floor(comparison, training_runs)
    win = pool.groupBy("run_id").agg(F.min_by(F.struct(*COMPARISON_COLUMNS[1:]), _selection_key()).alias("w"))
    feats = training_runs.select("run_id", "features")
    return win.join(feats, "run_id").select(
        "run_id", F.col("w.model").alias("best_model"), F.col("w.model_order").alias("model_order"),
        F.col("w.threshold").alias("threshold"),
        *[F.col(f"w.{m}").alias(m) for m in ("accuracy", "precision", "recall", "f1")],
        *[F.col(f"w.{m}").alias(m) for m in ("tn", "fp", "fn", "tp")],
        F.array(F.array(F.col("w.tn"), F.col("w.fp")), F.array(F.col("w.fn"), F.col("w.tp"))).alias("confusion_matrix"),
        "features",
    )


SUMMARY_COLUMNS = ["run_id", "best_model", "threshold", "accuracy", "precision", "recall", "f1",
                   "confusion_matrix", "features"]


def leaderboard(comparison: DataFrame, k: int = 15) -> DataFrame:
    """Top ``k`` rows per run by f1, recall, accuracy (no precision key, no floor)."""
    w = Window.partitionBy("run_id").orderBy(F.desc("f1"), F.desc("recall"), F.desc("accuracy"),
                                             F.asc("model_order"), F.asc("threshold"))
    return (comparison.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("run_id", "rank", "model", "threshold", "accuracy", "precision", "recall", "f1"))


def model_win_counts(summary: DataFrame) -> DataFrame:
    """How often each (model, threshold) wins, and the mean winning f1."""
    return summary.groupBy("best_model", "threshold").agg(
        F.count(F.lit(1)).alias("runs"), F.avg("f1").alias("mean_f1"))


def latest_run_per_site(summary: DataFrame, training_runs: DataFrame) -> DataFrame:
    """Per site group (null = all-sites runs): the newest completed, evaluated run and its winner."""
    runs = training_runs.where(F.col("status") == "completed").select("run_id", "site_code", "created_at")
    j = runs.join(summary.select("run_id", "best_model", "threshold", "f1"), "run_id")
    latest = j.groupBy("site_code").agg(
        F.max_by(F.struct("run_id", "created_at", "best_model", "threshold", "f1"),
                 F.struct("created_at", "run_id")).alias("r"))
    return latest.select("site_code", "r.run_id", "r.created_at", "r.best_model", "r.threshold", "r.f1")


ACTUAL_LOW, ACTUAL_HIGH = "Actual Low Risk", "Actual High Risk"


def confusion_table(summary: DataFrame) -> DataFrame:
    """Two labelled rows per run: actual class by predicted class of the winner."""
    return summary.select("run_id", F.explode(F.array(
        F.struct(F.lit(ACTUAL_LOW).alias("actual"), F.col("tn").alias("predicted_low_risk"),
                 F.col("fp").alias("predicted_high_risk")),
        F.struct(F.lit(ACTUAL_HIGH).alias("actual"), F.col("fn").alias("predicted_low_risk"),
                 F.col("tp").alias("predicted_high_risk")))).alias("_r")).select("run_id", "_r.*")


def metric_text(c) -> F.Column:
    """A 4-place metric in shortest decimal form ('0.8372', '0.5', '0'); null stays null."""
    s = F.when(c.isNotNull(), F.format_string("%.4f", c))
    return F.regexp_replace(F.regexp_replace(s, "0+$", ""), r"\.$", "")


def review_run_report(training_runs: DataFrame, summary: DataFrame) -> DataFrame:
    """Evaluation view per run and actual class; placeholders where a run has no winner.

    ``summary`` has the run-summary columns (it may be empty, e.g. read from an
    absent report).
    """
    cm = F.col("confusion_matrix")
    s = summary.select("run_id", "best_model", "accuracy", "precision", "recall", "f1", cm)
    rows = training_runs.select("run_id", F.explode(F.array(
        F.struct(F.lit(ACTUAL_LOW).alias("actual"), F.lit(0).alias("_i")),
        F.struct(F.lit(ACTUAL_HIGH).alias("actual"), F.lit(1).alias("_i")))).alias("_a"))
    j = rows.join(s, "run_id", "left")
    na = F.lit("N/A")
    row = F.element_at(cm, F.col("_a._i") + 1)
    return j.select(
        "run_id", F.col("_a.actual").alias("actual"),
        F.coalesce("best_model", F.lit("Not available")).alias("best_model"),
        *[F.coalesce(metric_text(F.col(m)), na).alias(m) for m in ("accuracy", "precision", "recall", "f1")],
        F.element_at(row, 1).alias("predicted_low_risk"), F.element_at(row, 2).alias("predicted_high_risk"),
    )


def saved_report_review(training_runs: DataFrame, comparison: DataFrame, importance: DataFrame) -> DataFrame:
    """Per training run, what its saved comparison and importance tables hold; a run may have saved neither."""
    compared = comparison.groupBy("run_id").agg(F.count(F.lit(1)).alias("comparison_rows"))
    ranked = importance.groupBy("run_id").agg(
        F.count("importance").alias("importances"), F.max(F.when(F.col("rank") == 1, F.col("feature"))).alias("_top"))
    status = (F.when(F.col("importances").isNull(), "missing").when(F.col("importances") == 0, "not available").otherwise("available"))
    return training_runs.select("run_id").join(compared, "run_id", "left").join(ranked, "run_id", "left").select(
        "run_id", F.coalesce("comparison_rows", F.lit(0)).alias("comparison_rows"), status.alias("importance_status"),
        F.coalesce("importances", F.lit(0)).alias("importances"), F.when(F.col("importances") > 0, F.col("_top")).alias("top_feature"))


def band_of(p, threshold, high: float = HIGH_CUT) -> F.Column:
    """Risk band of probability ``p``: below threshold Low, below ``high`` Moderate, else High.

    Null or NaN probabilities give a null band.
    """
    p = F.col(p) if isinstance(p, str) else p
    thr = F.col(threshold) if isinstance(threshold, str) else F.lit(float(threshold))
    return (F.when(p.isNull() | F.isnan(p), F.lit(None).cast("string"))
            .when(p < thr, F.lit(BAND_LOW)).when(p < F.lit(high), F.lit(BAND_MODERATE))
            .otherwise(F.lit(BAND_HIGH)))


def score_band_counts(model_scores: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Holdout records per (run, model, risk band) at the default threshold."""
    s = distinct_scores(model_scores).withColumn("band", band_of("probability", threshold))
    return s.groupBy("run_id", "model", "band").agg(
        F.count(F.lit(1)).alias("records"), F.count_if(F.col("label") == 1).alias("positives"))


def threshold_sensitivity(model_scores: DataFrame, thresholds: list[float] = SLIDER_THRESHOLDS) -> DataFrame:
    """Predicted positives, tp, recall and accuracy across the threshold slider."""
    s = distinct_scores(model_scores).where(valid_probability())
    ex = s.select("run_id", "model", "label", "probability",
                  F.explode(F.array(*[F.lit(float(t)) for t in thresholds])).alias("threshold"))
    c = _counts_from(ex, ["run_id", "model", "threshold"], False,
                     [F.count_if(F.col("probability") >= F.col("threshold")).alias("predicted_positive")])
    m = with_metrics(c)
    return m.select("run_id", "model", "threshold", "predicted_positive", "tp", "recall", "accuracy")


def score_quality_check(model_scores: DataFrame, screenings: DataFrame, training_runs: DataFrame) -> DataFrame:
    """Per (run, model): rows, repeats, null/NaN/out-of-range probabilities, unknown records."""
    p = F.col("probability")
    base = model_scores.groupBy("run_id", "model").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(p.isNull()).alias("null_probability"),
        F.count_if(F.isnan(p)).alias("nan_probability"),
        F.count_if(~F.isnan(p) & ((p < 0) | (p > 1))).alias("out_of_range"))
    distinct_rows = model_scores.distinct().groupBy("run_id", "model").agg(F.count(F.lit(1)).alias("_d"))
    known = screenings.select("record_id").distinct()
    unknown = (model_scores.select("run_id", "model", "record_id").distinct()
               .join(known, "record_id", "left_anti")
               .groupBy("run_id", "model").agg(F.count(F.lit(1)).alias("unknown_record")))
    status = training_runs.select("run_id", "status")
    return (base.join(distinct_rows, ["run_id", "model"]).join(unknown, ["run_id", "model"], "left")
            .join(status, "run_id", "left")
            .select("run_id", "model", "rows", (F.col("rows") - F.col("_d")).alias("repeats"),
                    "null_probability", "nan_probability", "out_of_range",
                    F.coalesce("unknown_record", F.lit(0)).alias("unknown_record"),
                    F.coalesce(F.col("status") != "completed", F.lit(True)).alias("run_not_completed")))


def rebuild_scores_from_counts(counts: DataFrame) -> DataFrame:
    """Synthetic holdout rows that reproduce per-threshold confusion counts.

    Per (run, model), each class's rows are numbered from 1; row i gets the
    largest threshold whose count (tp for positives, fp for negatives) is at
    least i, else 0.  Returns (run_id, model, model_order, record_id, label, probability).
    """
    g = counts.groupBy("run_id", "model").agg(
        F.min("model_order").alias("model_order"),
        F.first(F.col("tn") + F.col("fp")).alias("_neg"), F.first(F.col("fn") + F.col("tp")).alias("_pos"),
        F.collect_list(F.struct("threshold", "tp", "fp")).alias("_cells"))
    cls = g.select("run_id", "model", "model_order", "_cells", F.explode(F.array(
        F.struct(F.lit(0).alias("label"), F.col("_neg").alias("_n")),
        F.struct(F.lit(1).alias("label"), F.col("_pos").alias("_n")))).alias("_c"))
    # The counts are few rows, which one task may hold: parts of bounded size are dealt out before they grow.
    size, n = F.lit(ROWS_REBUILT).cast("long"), F.col("_c._n").cast("long")
    starts = F.when(n > 0, F.sequence(F.lit(1).cast("long"), n, size))
    parts = cls.select("run_id", "model", "model_order", "_cells", F.col("_c.label").alias("label"), n.alias("_n"), F.explode(starts).alias("_start"))
    tasks = int(counts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = parts.repartition(tasks, "run_id", "model", "label", "_start").select(
        "run_id", "model", "model_order", "_cells", "label", F.explode(F.sequence("_start", F.least("_n", F.col("_start") + size - 1))).alias("_i"))

    def cell_count(x):
        return F.when(F.col("label") == 1, x["tp"]).otherwise(x["fp"])

    best = F.array_max(F.transform(F.filter("_cells", lambda x: cell_count(x) >= F.col("_i")),
                                   lambda x: x["threshold"]))
    return rows.select("run_id", "model", "model_order",
                       (F.col("label") * F.lit(1 << 40) + F.col("_i")).alias("record_id"), "label",
                       F.coalesce(best, F.lit(0.0)).alias("probability"))


def golden_sweep_rebuild(model_scores: DataFrame, training_runs: DataFrame) -> DataFrame:
    """Rebuild scores from the confusion counts, sweep them again, and compare counts."""
    counts = confusion_counts(model_scores, training_runs)
    rebuilt = rebuild_scores_from_counts(counts)
    again = confusion_counts(rebuilt, training_runs)
    a, b = counts.alias("a"), again.alias("b")
    j = a.join(b, ["run_id", "model", "threshold"], "left")
    same = F.lit(True)
    for c in ("tn", "fp", "fn", "tp"):
        same = same & F.coalesce(F.col(f"a.{c}") == F.col(f"b.{c}"), F.lit(False))
    return j.select("run_id", "model", "threshold", same.alias("match"))
