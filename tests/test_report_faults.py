"""Reports keep a row where there is nothing to count, and jobs read only the columns they use."""
from __future__ import annotations

import datetime as dt

from riskline.operators import cohort, evaluate, intake
from riskline.plans import jobs


def test_run_without_winner_shows_placeholders(spark):
    summary = spark.createDataFrame([], "run_id long, best_model string, accuracy double, precision double, recall double, f1 double, confusion_matrix array<array<long>>")
    rows = evaluate.review_run_report(spark.createDataFrame([(1,)], "run_id long"), summary).collect()
    assert len(rows) == 2
    assert {(r.best_model, r.accuracy, r.precision, r.recall, r.f1, r.predicted_low_risk) for r in rows} == {("Not available", "N/A", "N/A", "N/A", "N/A", None)}


def test_site_without_pending_records_has_a_row(spark):
    day = lambda n: dt.datetime(2025, 1, 1) + dt.timedelta(days=n)
    rows = [(1, "A-01", day(0), "?"), (1, "A-01", day(2), "1"), (2, "b-01 ", day(0), "0")]
    got = intake.pending_label_turnaround(spark.createDataFrame(rows, "record_id long, site_code string, received_at timestamp, biopsy string"))
    assert sorted(map(tuple, got.collect())) == [("A-01", 1, 1, 2.0, 2.0), ("B-01", 0, 0, None, None)]


def test_cohort_jobs_read_only_their_columns(spark, small_dir):
    plan = jobs.site_month_positive_rate(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "biopsy" in plan and "intake_note" not in plan and "sexual_partners" not in plan
