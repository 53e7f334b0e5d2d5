"""Training all configured runs and scoring requests with what they saved."""
from __future__ import annotations

import json
import os
from functools import partial

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskline.operators import joint_training, run_trees
from riskline.plans import jobs
from riskline.sources.tables import read_table


@pytest.fixture(scope="module")
def trained(spark, small_dir, tmp_path_factory):
    """Scored requests, and the folder with the reports of the runs that scored them; trees are few, to save time."""
    with pytest.MonkeyPatch.context() as patched:
        patched.setattr(run_trees, "fit_boosting", partial(run_trees.fit_boosting, rounds=10))
        patched.setattr(run_trees, "fit_forests", partial(run_trees.fit_forests, trees=20))
        patched.setattr(joint_training, "ROWS_PER_MODEL", 50)
        out = str(tmp_path_factory.mktemp("runs"))
        scored = jobs.score_with_winner_model(spark, small_dir, out).cache()
        scored.count()
    (name,) = os.listdir(os.path.join(out, "train_select_run"))
    return scored, os.path.join(out, "train_select_run", name)


def test_each_run_trains_on_its_cohort_and_is_judged_on_its_test_rows(spark, small_dir, trained):
    _, root = trained
    runs = {r.run_id: r for r in read_table(spark, small_dir, "training_runs").collect()}
    clean = jobs.clean_cohort(spark, small_dir).cache()
    results = spark.read.parquet(os.path.join(root, "results")).collect()
    rejected = {r.run_id for r in spark.read.parquet(os.path.join(root, "rejected")).collect()}
    assert results and {r.run_id for r in results} | rejected == set(runs) and not {r.run_id for r in results} & rejected
    for r in results:
        run = runs[r.run_id]
        own = clean.where(F.col("received_at") <= F.lit(run.created_at))
        own = own if run.site_code is None else own.where(F.col("site_code") == run.site_code)
        assert r.test_rows == -(-own.count() * 2 // 10) == r.tn + r.fp + r.fn + r.tp
        assert r.tp + r.fn == r.test_positives and r.features == run.features


def test_comparison_holds_every_model_and_threshold(spark, small_dir, trained, monkeypatch):
    _, root = trained
    results = spark.read.parquet(os.path.join(root, "results"))
    monkeypatch.setattr(jobs, "train_runs", lambda *_: (results, None, root))
    found = jobs.train_model_comparison(spark, small_dir).collect()
    sizes = {r.run_id: (r.test_rows, r.test_positives) for r in results.collect()}
    thresholds = {r.run_id: sorted(r.thresholds) for r in read_table(spark, small_dir, "training_runs").collect()}
    assert len(found) == sum(5 * len(thresholds[run]) for run in sizes)
    predicted = {(r.run_id, r.model, r.threshold): r.fp + r.tp for r in found}
    for r in found:
        assert (r.tn + r.fp + r.fn + r.tp, r.fn + r.tp) == sizes[r.run_id]
    for run, model in {k[:2] for k in predicted}:
        counts = [predicted[run, model, t] for t in thresholds[run]]
        assert counts == sorted(counts, reverse=True)


def test_requests_get_the_risk_of_their_runs_saved_model(spark, small_dir, trained):
    scored, root = trained
    models = {r.run_id: r for r in spark.read.parquet(os.path.join(root, "models")).collect()}
    completed = {r.run_id for r in read_table(spark, small_dir, "training_runs").where("status = 'completed'").collect()}
    requests = read_table(spark, small_dir, "score_requests").where(F.col("run_id").isin(list(completed & set(models))))
    assert scored.count() == requests.select("request_id").distinct().count() == scored.select("request_id").distinct().count() > 0
    inputs = {}
    for r in jobs.model_inputs(spark, small_dir).collect():
        inputs.setdefault(r.request_id, {})[r.feature] = r.value
    for r in scored.orderBy("request_id").limit(40).collect():
        saved = models[r.run_id]
        spec = {k: np.asarray(v) if isinstance(v, list) else v for k, v in json.loads(saved.spec).items()}
        x = np.array([[inputs[r.request_id].get(f, 0.0) for f in saved.features]])
        assert r.model == saved.model and abs(r.probability - joint_training.probabilities(saved.model, spec, spec, x)[0]) < 1e-12
        assert (r.risk_category == "Low Risk") == (r.probability < r.selected_threshold) and r.recommendation


def test_violations_agree_with_the_range_report(spark, small_dir, trained):
    scored, _ = trained
    listed = {(r.request_id, f) for r in scored.collect() for f in r.violations}
    reported = jobs.request_range_violations(spark, small_dir).join(scored.select("request_id"), "request_id")
    assert listed == {(r.request_id, r.feature) for r in reported.collect()}
