"""Reporting, evaluation and scoring jobs over the input tables.

Each job takes a SparkSession and the folder holding the tables, builds one
DataFrame plan and returns it.  Jobs whose purpose is to persist a table write
it to shared storage (see ``riskline.plans.storage``) and return the table as
read back.
"""
from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskline.operators import cohort, diagnostics, evaluate, importance, intake, monitoring, scoring
from riskline.plans.storage import run_dir, write_and_read
from riskline.sources import clinic_csv, sinks
from riskline.sources.tables import read_table


def _t(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return read_table(spark, base_dir, name)


def clean_cohort(spark: SparkSession, base_dir: str) -> DataFrame:
    """The cleaned cohort (current, labelled versions) as a lazy plan."""
    return intake.intake_clean(_t(spark, base_dir, "screenings"))


# ---------------------------------------------------------------- intake

def intake_clean(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the cleaned table and the quarantine, plus a one-row audit; return the cleaned table."""
    s = _t(spark, base_dir, "screenings")
    root = run_dir(spark, "intake_clean", out_dir)
    clean = write_and_read(intake.intake_clean(s), os.path.join(root, "clean"))
    write_and_read(intake.intake_quarantine(s), os.path.join(root, "quarantine"))
    write_and_read(intake.intake_counts(s), os.path.join(root, "audit"))
    return clean


def csv_intake_clean(spark: SparkSession, csv_dir: str, catalog: DataFrame, out_dir: str | None = None) -> DataFrame:
    """Write and return the cleaned table of all clinic CSV files under ``csv_dir``."""
    rows = clinic_csv.read_clinic_csv(spark, csv_dir, catalog)
    return write_and_read(intake.intake_clean(rows), os.path.join(run_dir(spark, "csv_intake_clean", out_dir), "clean"))


def intake_quarantine(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write and return current versions that cannot train, with the reason."""
    s = _t(spark, base_dir, "screenings")
    return write_and_read(intake.intake_quarantine(s), os.path.join(run_dir(spark, "intake_quarantine", out_dir), "quarantine"))


def feature_parse_failures(spark, base_dir):
    return intake.feature_parse_failures(_t(spark, base_dir, "screenings"))


def resend_duplicate_report(spark, base_dir):
    return intake.resend_duplicate_report(_t(spark, base_dir, "screenings"))


def correction_audit(spark, base_dir):
    return intake.correction_audit(_t(spark, base_dir, "screenings"))


def late_arrival_report(spark, base_dir):
    return intake.late_arrival_report(_t(spark, base_dir, "screenings"))


def pending_label_turnaround(spark, base_dir):
    return intake.pending_label_turnaround(_t(spark, base_dir, "screenings"))


def patient_history(spark, base_dir):
    return intake.patient_history(clean_cohort(spark, base_dir))


def site_month_positive_rate(spark, base_dir):
    return intake.site_month_positive_rate(clean_cohort(spark, base_dir))


# ---------------------------------------------------------------- cohort

def dataset_profile(spark, base_dir):
    return cohort.dataset_profile(clean_cohort(spark, base_dir))


def class_distribution(spark, base_dir):
    return cohort.class_distribution(clean_cohort(spark, base_dir))


def stratified_split_sizes(spark, base_dir):
    return cohort.stratified_split_sizes(clean_cohort(spark, base_dir))


def stratified_split(spark, base_dir):
    return cohort.stratified_split(clean_cohort(spark, base_dir)).select("record_id", "label", "split")


def feature_medians(spark, base_dir):
    return cohort.feature_medians(clean_cohort(spark, base_dir))


def approx_feature_medians(spark, base_dir):
    return cohort.approx_feature_medians(clean_cohort(spark, base_dir))


def standard_scale_stats(spark, base_dir):
    return cohort.standard_scale_stats(clean_cohort(spark, base_dir))


def balanced_weights(spark, base_dir):
    return cohort.balanced_weights(clean_cohort(spark, base_dir))


def feature_missing_profile(spark, base_dir):
    return cohort.feature_missing_profile(clean_cohort(spark, base_dir))


def feature_manifest_check(spark, base_dir):
    runs = _t(spark, base_dir, "training_runs")
    catalog = _t(spark, base_dir, "feature_catalog")
    return cohort_manifest_check(runs, catalog)


def cohort_manifest_check(runs: DataFrame, catalog: DataFrame, min_features: int = 4) -> DataFrame:
    """Per run: known manifest features (first occurrence, in order), unknown entries, validity."""
    names = catalog.agg(F.collect_list("feature").alias("_known"),
                        F.transform(F.array_sort(F.collect_list(F.when(F.col("fallback"), F.struct("position", "feature")))),
                                    lambda x: x["feature"]).alias("_fallback"))
    j = runs.select("run_id", "features").crossJoin(F.broadcast(names))
    listed = F.when(F.size("features") > 0, F.col("features")).otherwise(F.col("_fallback"))
    used = F.array_distinct(F.filter(listed, lambda f: F.array_contains(F.col("_known"), f)))
    unknown = F.filter(F.col("features"), lambda f: ~F.array_contains(F.col("_known"), f))
    out = j.select("run_id", used.alias("used"), unknown.alias("unknown"))
    return out.select("run_id", "used", "unknown", F.size("used").alias("n_used"),
                      (F.size("used") >= min_features).alias("valid"))


# ---------------------------------------------------------------- evaluation

def _scores_runs(spark, base_dir):
    return _t(spark, base_dir, "model_scores"), _t(spark, base_dir, "training_runs")


def threshold_sweep(spark, base_dir):
    return evaluate.threshold_sweep(*_scores_runs(spark, base_dir))


def confusion_counts(spark, base_dir):
    return evaluate.confusion_counts(*_scores_runs(spark, base_dir)).drop("model_order")


def comparison(spark, base_dir) -> DataFrame:
    return evaluate.evaluate_runs(*_scores_runs(spark, base_dir))


def evaluate_runs(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write and return the comparison table (one row per run, model and threshold)."""
    return write_and_read(comparison(spark, base_dir), os.path.join(run_dir(spark, "evaluate_runs", out_dir), "comparison"))


def accuracy_floor(spark, base_dir):
    _, runs = _scores_runs(spark, base_dir)
    return evaluate.accuracy_floor(comparison(spark, base_dir), runs).select(
        "run_id", "model", "threshold", "accuracy", "f1", "floor")


def run_summaries(spark, base_dir) -> DataFrame:
    _, runs = _scores_runs(spark, base_dir)
    return evaluate.select_best(comparison(spark, base_dir), runs)


def select_runs_best(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the run summaries (JSON, with ordered manifests) and return them read back."""
    path = os.path.join(run_dir(spark, "select_runs_best", out_dir), "summary")
    sinks.write_run_metadata(run_summaries(spark, base_dir), path)
    return sinks.read_run_metadata(spark, path).select(*evaluate.SUMMARY_COLUMNS)


def leaderboard(spark, base_dir):
    return evaluate.leaderboard(comparison(spark, base_dir))


def model_win_counts(spark, base_dir):
    return evaluate.model_win_counts(run_summaries(spark, base_dir))


def latest_run_per_site(spark, base_dir):
    _, runs = _scores_runs(spark, base_dir)
    return evaluate.latest_run_per_site(run_summaries(spark, base_dir), runs)


def confusion_table(spark, base_dir):
    return evaluate.confusion_table(run_summaries(spark, base_dir))


def review_run_report(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the run summaries, read them back (absent -> placeholders) and build the review view."""
    _, runs = _scores_runs(spark, base_dir)
    path = os.path.join(run_dir(spark, "review_run_report", out_dir), "summary")
    sinks.write_run_metadata(run_summaries(spark, base_dir), path)
    return evaluate.review_run_report(runs, sinks.read_run_metadata(spark, path))


def comparison_export(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the comparison as header CSV folders per run and return it read back."""
    path = os.path.join(run_dir(spark, "comparison_export", out_dir), "comparison")
    sinks.write_comparison(comparison(spark, base_dir), path)
    return sinks.read_comparison(spark, path)


def score_band_counts(spark, base_dir):
    return evaluate.score_band_counts(_t(spark, base_dir, "model_scores"))


def threshold_sensitivity(spark, base_dir):
    return evaluate.threshold_sensitivity(_t(spark, base_dir, "model_scores"))


def score_quality_check(spark, base_dir):
    ms, runs = _scores_runs(spark, base_dir)
    return evaluate.score_quality_check(ms, _t(spark, base_dir, "screenings"), runs)


def golden_sweep_rebuild(spark, base_dir):
    return evaluate.golden_sweep_rebuild(*_scores_runs(spark, base_dir))


def calibration_table(spark, base_dir):
    return diagnostics.calibration_table(_t(spark, base_dir, "model_scores"))


def discrimination_metrics(spark, base_dir):
    return diagnostics.discrimination_metrics(_t(spark, base_dir, "model_scores"))


def subgroup_metrics(spark, base_dir):
    return diagnostics.subgroup_metrics(_t(spark, base_dir, "model_scores"), run_summaries(spark, base_dir),
                                        _t(spark, base_dir, "screenings"))


def exam_accuracy(spark, base_dir):
    return diagnostics.exam_accuracy(_t(spark, base_dir, "screenings"))


def saved_report_review(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Save the reports of every evaluated run, read them back, and state per training run what there is."""
    root = run_dir(spark, "saved_report_review", out_dir)
    saved = {name: os.path.join(root, name) for name in ("comparison", "importance")}
    sinks.write_comparison(comparison(spark, base_dir), saved["comparison"])
    sinks.write_importance(ranked_importance(spark, base_dir), saved["importance"])
    return evaluate.saved_report_review(_t(spark, base_dir, "training_runs"), sinks.read_comparison(spark, saved["comparison"]),
                                        sinks.read_importance(spark, saved["importance"]))


# ---------------------------------------------------------------- importance

def linear_importance(spark, base_dir):
    return importance.linear_importance(_t(spark, base_dir, "model_params")).select(
        "run_id", "feature", "position", "importance", "rank")


def tree_importance(spark, base_dir):
    return importance.tree_importance(_t(spark, base_dir, "model_params"))


def ranked_importance(spark, base_dir) -> DataFrame:
    return importance.rank_importance(run_summaries(spark, base_dir), _t(spark, base_dir, "model_params"))


def rank_importance(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the ranked importance table (empty fields for missing values) and return it."""
    path = os.path.join(run_dir(spark, "rank_importance", out_dir), "importance")
    ranked = ranked_importance(spark, base_dir)
    sinks.write_importance(ranked, path)
    return write_and_read(ranked, path + "_table")


def available_importance(spark, base_dir):
    return importance.available_importance(ranked_importance(spark, base_dir))


def feature_top_importance(spark, base_dir):
    return importance.feature_top_importance(_t(spark, base_dir, "model_params"))


# ---------------------------------------------------------------- scoring

def _spec(spark, base_dir):
    return scoring.load_feature_spec(_t(spark, base_dir, "feature_catalog"))


def scored_requests(spark, base_dir, keep=()) -> DataFrame:
    return scoring.batch_score_requests(
        _t(spark, base_dir, "score_requests"), _t(spark, base_dir, "model_params"),
        _t(spark, base_dir, "training_runs"), _t(spark, base_dir, "band_messages"),
        _spec(spark, base_dir), keep=keep)


def batch_score_requests(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the prediction table, the quarantine of unscorable requests and an audit row."""
    root = run_dir(spark, "batch_score_requests", out_dir)
    req = _t(spark, base_dir, "score_requests")
    scored = write_and_read(scored_requests(spark, base_dir), os.path.join(root, "predictions"))
    write_and_read(scoring.request_quarantine(req, _t(spark, base_dir, "model_params"),
                                              _t(spark, base_dir, "training_runs")), os.path.join(root, "quarantine"))
    write_and_read(scoring.scoring_counts(req, scored), os.path.join(root, "audit"))
    return scored


def request_answer_audit(spark, base_dir):
    return scoring.request_answer_audit(_t(spark, base_dir, "score_requests"), _spec(spark, base_dir))


def model_inputs(spark, base_dir) -> DataFrame:
    return scoring.request_model_inputs(_t(spark, base_dir, "score_requests"), _t(spark, base_dir, "training_runs"),
                                        _spec(spark, base_dir))


def request_model_inputs(spark, base_dir):
    return model_inputs(spark, base_dir)


def request_range_violations(spark, base_dir):
    return scoring.request_range_violations(_t(spark, base_dir, "score_requests"), _spec(spark, base_dir))


def request_risk_display(spark, base_dir):
    return scoring.request_risk_display(scored_requests(spark, base_dir))


def request_input_summary(spark, base_dir):
    return scoring.request_input_summary(model_inputs(spark, base_dir), _spec(spark, base_dir))


def request_latency(spark, base_dir):
    return scoring.request_latency(_t(spark, base_dir, "score_requests"))


def site_band_mix(spark, base_dir):
    return scoring.site_band_mix(scored_requests(spark, base_dir, keep=("requested_at",)))


def request_risk_contributions(spark, base_dir):
    return monitoring.request_risk_contributions(_t(spark, base_dir, "score_requests"), _t(spark, base_dir, "model_params"),
                                                 _t(spark, base_dir, "training_runs"), _spec(spark, base_dir))


def serving_input_drift(spark, base_dir):
    return monitoring.serving_input_drift(clean_cohort(spark, base_dir), _t(spark, base_dir, "score_requests"), _spec(spark, base_dir))


def pending_triage(spark, base_dir):
    return monitoring.pending_triage(_t(spark, base_dir, "screenings"), _t(spark, base_dir, "training_runs"),
                                     _t(spark, base_dir, "model_params"))


def request_outcome_review(spark, base_dir):
    return monitoring.request_outcome_review(scored_requests(spark, base_dir, keep=("requested_at", "patient_id")),
                                             clean_cohort(spark, base_dir))


def prediction_export(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Export scored requests with their model inputs as CSV folders per run; return them read back."""
    spec, root = _spec(spark, base_dir), run_dir(spark, "prediction_export", out_dir)
    req = scoring.distinct_requests(_t(spark, base_dir, "score_requests"))
    manifests = scoring.run_manifests(_t(spark, base_dir, "training_runs"), spec).dropDuplicates(["run_id"]).collect()
    layouts = {m: k for k, m in enumerate(dict.fromkeys(tuple(r["manifest"]) for r in manifests))}
    of_run = spark.createDataFrame([(r["run_id"], layouts[tuple(r["manifest"])]) for r in manifests], "run_id long, layout int")
    scored = scored_requests(spark, base_dir).select(
        "request_id", "risk_probability", "selected_threshold", "risk_category", "recommendation")
    inputs = req.select("request_id", "run_id", *[scoring.model_value(req, spec, f).alias(f) for f in spec.features])
    stored = write_and_read(inputs.join(scored, "request_id").join(of_run, "run_id"), os.path.join(root, "scored"), ["layout"])
    sinks.write_predictions(stored, {k: list(m) for m, k in layouts.items()}, os.path.join(root, "predictions"))
    return sinks.read_predictions(spark, os.path.join(root, "predictions"))


# ---------------------------------------------------------------- model fitting and training

def _catalog_features(spark, base_dir) -> tuple[list[str], list[str]]:
    spec = _spec(spark, base_dir)
    return spec.features, spec.fallback


def _whole_cohort_fit(spark, base_dir, family: str):
    from riskline.operators import models
    clean = clean_cohort(spark, base_dir).checkpoint(eager=True)
    features, _ = _catalog_features(spark, base_dir)
    prep = models.learn_preparation(clean, features)
    return clean, features, models.FITTERS[family](clean, prep)


def _importance_rows(spark, features, values) -> DataFrame:
    return spark.createDataFrame([(f, i + 1, v) for i, (f, v) in enumerate(zip(features, values))],
                                 "feature string, position int, importance double")


def fit_logistic(spark: SparkSession, base_dir: str) -> DataFrame:
    """Coefficients of the balanced C = 1 logistic model on the whole cleaned cohort, plus the intercept."""
    _, features, model = _whole_cohort_fit(spark, base_dir, "logistic_regression")
    lr = model.stages[-1]
    rows = [(f, i + 1, float(c), abs(float(c))) for i, (f, c) in enumerate(zip(features, lr.coefficients.toArray()))]
    rows.append(("(intercept)", 0, float(lr.intercept), None))
    return spark.createDataFrame(rows, "feature string, position int, coefficient double, importance double")


def _tree_fit(spark, base_dir, family):
    from riskline.operators import models
    _, features, model = _whole_cohort_fit(spark, base_dir, family)
    return _importance_rows(spark, features, models.importances(model, family))


def fit_random_forest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Impurity importances of the balanced random forest on the whole cleaned cohort."""
    return _tree_fit(spark, base_dir, "random_forest")


def fit_extra_trees(spark: SparkSession, base_dir: str) -> DataFrame:
    """Impurity importances of balanced extremely randomised trees on the whole cleaned cohort."""
    return _tree_fit(spark, base_dir, "extra_trees")


def fit_gradient_boosting(spark: SparkSession, base_dir: str) -> DataFrame:
    """Impurity importances of unweighted gradient boosting on the whole cleaned cohort."""
    return _tree_fit(spark, base_dir, "gradient_boosting")


def fit_svm(spark: SparkSession, base_dir: str) -> DataFrame:
    """Calibrated probability of every cleaned record under the balanced RBF-kernel SVM."""
    from riskline.operators import models
    clean, _, model = _whole_cohort_fit(spark, base_dir, "svm")
    return models.positive_probability(model, clean, ["record_id", "label"])


def _all_sites_config(spark, base_dir, run_id: int = 0):
    from riskline.operators.training import RunConfig
    features, _ = _catalog_features(spark, base_dir)
    return RunConfig(run_id=run_id, features=features)


def score_candidates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fit the five families on the all-sites training split and score every test record once per model."""
    from riskline.operators import models, training
    cfg = _all_sites_config(spark, base_dir)
    train, test, _ = training.split_cohort(clean_cohort(spark, base_dir), cfg)
    prep = models.learn_preparation(train, cfg.features)
    return training.score_families(training.fit_families(train, prep), test)


def hard_class_scoring(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Test records scored by a candidate that gives classes, not probabilities, on the scale of the other models."""
    from riskline.operators import validation
    return validation.hard_class_scores(clean_cohort(spark, base_dir), _catalog_features(spark, base_dir)[0],
                                        run_dir(spark, "hard_class_scoring", out_dir))


def patient_cross_validation(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every cohort record scored by the five families without having seen its patient."""
    from riskline.operators import validation
    return validation.patient_cross_validation(clean_cohort(spark, base_dir), _catalog_features(spark, base_dir)[0],
                                               run_dir(spark, "patient_cross_validation", out_dir))


def permutation_importance(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Importance of every feature to each of the five families, as the auc lost when its values are shuffled."""
    from riskline.operators import models, training, validation
    cfg = _all_sites_config(spark, base_dir)
    train, test, _ = training.split_cohort(clean_cohort(spark, base_dir), cfg)
    fitted = training.fit_families(train, models.learn_preparation(train, cfg.features))
    return validation.permutation_importance(fitted, test, cfg.features, run_dir(spark, "permutation_importance", out_dir))


def rolling_backtest(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per quarter, how the model trained on everything before it did on the quarter's new records."""
    from riskline.operators import validation
    return validation.rolling_backtest(_t(spark, base_dir, "screenings"), _catalog_features(spark, base_dir)[0],
                                       run_dir(spark, "rolling_backtest", out_dir))


def _run_configs(spark, base_dir) -> tuple[list, list[tuple[int, str]]]:
    """Run configurations from training_runs, and (run_id, reason) for runs that cannot train."""
    from riskline.operators.training import RunConfig, usable_features
    known, fallback = _catalog_features(spark, base_dir)
    configs, rejected = [], []
    for r in _t(spark, base_dir, "training_runs").orderBy("run_id").collect():
        feats = usable_features(list(r["features"] or []), known, fallback)
        if len(feats) < 4:
            rejected.append((r["run_id"], f"only {len(feats)} known features"))
            continue
        configs.append(RunConfig(run_id=r["run_id"], features=feats, site_code=r["site_code"],
                                 created_at=r["created_at"], thresholds=list(r["thresholds"]),
                                 floors=list(r["accuracy_floors"]), test_fraction=float(r["test_fraction"]),
                                 seed=int(r["seed"])))
    return configs, rejected


def train_runs(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> tuple[DataFrame, DataFrame, str]:
    """Train every training run, all together; returns (a row per trained run, the saved winners, the output folder)."""
    from riskline.operators.run_training import REJECTED, train_configured
    root = run_dir(spark, "train_select_run", out_dir)
    configs, unfit = _run_configs(spark, base_dir)
    results, saved, rejected = train_configured(spark, clean_cohort(spark, base_dir), configs, _catalog_features(spark, base_dir)[0], root)
    write_and_read(rejected.unionByName(spark.createDataFrame(unfit, REJECTED)), os.path.join(root, "rejected"))
    return results, saved, root


def train_select_run(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The whole training job per run: one row per trained run with its winner and holdout metrics."""
    return train_runs(spark, base_dir, out_dir)[0]


def train_model_comparison(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per run, model and threshold: holdout metrics of the five freshly fitted families."""
    results, _, root = train_runs(spark, base_dir, out_dir)
    if results.isEmpty():
        return spark.createDataFrame([], "run_id long, model string, model_order int, threshold double, "
                                         "accuracy double, precision double, recall double, f1 double, "
                                         "tn long, fp long, fn long, tp long")
    return spark.read.parquet(os.path.join(root, "comparison_table")).select(*evaluate.COMPARISON_COLUMNS)


def per_site_training(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Train and select separately for each site, with all features and the default sweep."""
    from riskline.operators.site_training import train_sites
    features, _ = _catalog_features(spark, base_dir)
    return train_sites(spark, clean_cohort(spark, base_dir), features, run_dir(spark, "per_site_training", out_dir))


def model_roundtrip(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Save the all-sites winner with its preprocessing, load it back, and score every clean record with both."""
    from riskline.operators import models, training
    clean = clean_cohort(spark, base_dir).checkpoint(eager=True)
    cfg = _all_sites_config(spark, base_dir)
    outcome = training.train_run(spark, clean, cfg, run_dir(spark, "model_roundtrip", out_dir))
    loaded = training.load_model(outcome.model_path)
    if models.model_features(loaded) != cfg.features:
        raise AssertionError("loaded feature order differs from the saved manifest")
    before = models.positive_probability(outcome.model, clean, ["record_id"]).withColumnRenamed(
        "probability", "probability_before")
    after = models.positive_probability(loaded, clean, ["record_id"]).withColumnRenamed(
        "probability", "probability_after")
    return before.join(after, "record_id")


def score_with_winner_model(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Score requests of completed runs with their run's saved winning model, whatever its family; band, advice, violations."""
    from riskline.operators.joint_training import score_runs
    results, saved, root = train_runs(spark, base_dir, out_dir)
    completed = _t(spark, base_dir, "training_runs").where(F.col("status") == "completed").select("run_id")
    manifests = results.join(completed, "run_id", "left_semi").select("run_id", F.col("features").alias("manifest"))
    requests = scoring.distinct_requests(_t(spark, base_dir, "score_requests"))
    ready = write_and_read(scoring.saved_model_inputs(requests, manifests, _spec(spark, base_dir)), os.path.join(root, "requests"))
    scored = score_runs(ready, saved, ("request_id", "run_id", "site_code", "selected_threshold", "violations"))
    return scoring.with_risk_band(scored, _t(spark, base_dir, "band_messages"))


def fill_value_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per completed run and feature: stored logistic fill value, current cohort median, and their gap."""
    runs = _t(spark, base_dir, "training_runs").where(F.col("status") == "completed")
    params = (_t(spark, base_dir, "model_params").where(F.col("model") == "logistic_regression")
              .dropDuplicates(["run_id", "feature"]).select("run_id", "feature", "fill_value"))
    params = params.join(runs.select("run_id"), "run_id")
    med = cohort.medians_as_of(clean_cohort(spark, base_dir), runs)
    j = params.join(med, ["run_id", "feature"], "left")
    cur = F.coalesce(F.col("median"), F.lit(0.0))
    return j.select("run_id", "feature", "fill_value", cur.alias("current_median"),
                    (cur - F.col("fill_value")).alias("drift"))


def intake_upsert_current(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Current-records table kept by restartable upserts, a quarter of receipts at a time; a given ``out_dir`` is carried on from its last state."""
    from riskline.operators.validation import quarter_starts
    from riskline.streaming.incremental import upsert_new_batches
    rows, folder = _t(spark, base_dir, "screenings"), out_dir or run_dir(spark, "intake_upsert_current")
    starts = [F.timestamp_micros(F.unix_date(F.lit(day)).cast("long") * 86_400_000_000) for day in quarter_starts(rows)]
    for start, end in zip(starts, [*starts[1:], F.lit(None).cast("timestamp")]):
        received = F.col("received_at")
        upsert_new_batches(rows.where((received >= start) & F.coalesce(received < end, F.lit(True))), folder)
    return upsert_new_batches(rows.limit(0), folder)
