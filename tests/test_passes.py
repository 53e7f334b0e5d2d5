"""Jobs that read their input once, shuffle only what they need, and spread what they make over tasks."""
from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from riskline.operators import cohort, evaluate, intake
from riskline.plans import jobs
from riskline.spec import FEATURES
from riskline.streaming.incremental import upsert_new_batches

SCREENINGS = ("record_id long, patient_id long, site_code string, visit_date date, received_at timestamp, batch_id string, line_no int, biopsy string, "
              + ", ".join(f"{f} string" for f in FEATURES))


def _received(record, day, age, biopsy="1"):
    at = dt.datetime(2025, 1, 1) + dt.timedelta(days=day)
    return (record, record, "a-01", dt.date(2025, 1, 1), at, f"file-{day}", 1, biopsy, age, *["7"] * (len(FEATURES) - 1))


def _plan(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_quarantine_leaves_out_the_features(spark, tmp_path):
    spark.createDataFrame([_received(1, 0, "30", "?"), _received(2, 0, "31")], SCREENINGS).write.parquet(str(tmp_path / "in"))
    found = intake.intake_quarantine(spark.read.parquet(str(tmp_path / "in")))
    assert [r.record_id for r in found.collect()] == [1]
    aggregated = [line for line in _plan(found).splitlines() if "Aggregate" in line]
    assert aggregated and not any("smokes" in line for line in aggregated)


def test_corrections_are_found_without_collecting_versions(spark):
    rows = [_received(1, 0, "30"), _received(1, 0, "30"), _received(1, 5, "31"), _received(1, 5, "31"), _received(1, 9, "31"), _received(2, 0, "40")]
    found = intake.correction_audit(spark.createDataFrame(rows, SCREENINGS).repartition(3))
    assert [(r.record_id, r.received_at.day, r.feature, r.old_value, r.new_value) for r in found.collect()] == [(1, 6, "age", 30.0, 31.0)]
    assert "Aggregate" not in _plan(found)


def test_rebuilt_scores_are_made_in_many_tasks(spark, monkeypatch):
    counts = spark.createDataFrame([(1, "svm", 3, t, 900 - fp, fp, 500 - tp, tp) for t, fp, tp in ((0.3, 300, 400), (0.5, 100, 200))],
                                   "run_id long, model string, model_order int, threshold double, tn long, fp long, fn long, tp long").coalesce(1)
    monkeypatch.setattr(evaluate, "ROWS_REBUILT", 70)
    rebuilt = evaluate.rebuild_scores_from_counts(counts)
    assert rebuilt.select(F.spark_partition_id()).distinct().count() > 1
    got = {(r.label, r.probability): r["count"] for r in rebuilt.groupBy("label", "probability").count().collect()}
    assert got == {(0, 0.5): 100, (0, 0.3): 200, (0, 0.0): 600, (1, 0.5): 200, (1, 0.3): 200, (1, 0.0): 100}
    assert rebuilt.select("label", "record_id").distinct().count() == 1400


@pytest.fixture
def counted(spark):
    """A small cohort, and how many of its rows were read so far."""
    seen = spark.sparkContext.accumulator(0)

    def passed(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    rows = spark.createDataFrame([("A" if k % 2 else "B", float(k), None) for k in range(20)], "site_code string, age double, dx double")
    return rows.withColumns({f: F.lit(1.0) for f in FEATURES if f not in ("age", "dx")}), passed, seen


def test_approximate_medians_read_the_cohort_once(counted):
    rows, passed, seen = counted
    got = {(r.site_code, r.feature): (r.median, r.present) for r in cohort.approx_feature_medians(rows.mapInArrow(passed, rows.schema)).collect()}
    assert seen.value == 20 and len(got) == 3 * len(FEATURES)
    assert got[None, "age"] == (9.0, 20) and got["A", "age"] == (9.0, 10) and got["B", "dx"] == (0.0, 0)


def test_upsert_makes_no_second_copy_of_the_table(spark, tmp_path, monkeypatch):
    df = spark.createDataFrame([_received(k % 4, k, str(k)) for k in range(10)], SCREENINGS)

    def refuse(*_, **__):
        raise AssertionError("the table was copied")

    monkeypatch.setattr(type(df), "checkpoint", refuse)
    for k in range(10):
        got = upsert_new_batches(df.where(f"batch_id <= 'file-{k}'"), str(tmp_path / "upsert"))
    assert sorted(got.collect()) == sorted(intake.current_versions(df).select(*df.columns).collect())


def test_input_drift_reads_the_cohort_once(spark, small_dir, counted, monkeypatch):
    _, passed, seen = counted
    clean = jobs.clean_cohort(spark, small_dir).select("site_code", *FEATURES).cache()
    monkeypatch.setattr(jobs, "clean_cohort", lambda *_: clean.mapInArrow(passed, clean.schema))
    assert jobs.serving_input_drift(spark, small_dir).count() > 0 and seen.value == clean.count()
