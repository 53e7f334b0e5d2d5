"""Streaming jobs: late repeats count once, restarts resume from the checkpoint, upserts are order-free."""
from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from riskline.operators import intake
from riskline.streaming import tables
from riskline.streaming.incremental import upsert_new_batches

REQ_SCHEMA = "request_id long, run_id long, site_code string, requested_at timestamp, arrived_at timestamp, threshold double"


def _req(i, day, arrive_day):
    base = dt.datetime(2025, 1, 1)
    return (i, 1, "A-01", base + dt.timedelta(days=day), base + dt.timedelta(days=arrive_day), 0.35)


def _land(spark, rows, schema, folder):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)


SCREEN_SCHEMA = "record_id long, site_code string, received_at timestamp, biopsy string, age string"


def _screen(rid, day, biopsy, age="30"):
    return (rid, "A-01", dt.datetime(2025, 1, 1) + dt.timedelta(days=day), biopsy, age)


def test_batch_upsert_applies_rows_that_come_later_in_an_applied_batch(spark, tmp_path, monkeypatch):
    rows = [(*_screen(1, 0, "?"), "a"), (*_screen(2, 5, "0"), "b"), (*_screen(2, 70, "?"), "c"), (*_screen(2, 70, "?"), "c"),
            (*_screen(3, 0, "1"), "a"), (*_screen(1, 40, "1"), "d"), (*_screen(0, -90, "0"), "e")]
    df = spark.createDataFrame(rows, SCREEN_SCHEMA + ", batch_id string")
    out = str(tmp_path / "upsert")
    upsert_new_batches(df.where("batch_id = 'a' and record_id = 1"), out)
    write = tables.write_version

    def stop_before_ledger(frame, root, version):
        if root.endswith("applied"):
            raise KeyboardInterrupt
        write(frame, root, version)

    monkeypatch.setattr(tables, "write_version", stop_before_ledger)
    with pytest.raises(KeyboardInterrupt):
        upsert_new_batches(df, out)
    monkeypatch.undo()
    for _ in range(2):
        assert sorted(upsert_new_batches(df, out).collect()) == sorted(intake.current_versions(df).collect())


def test_batch_upsert_over_many_runs(spark, tmp_path):
    rows = [(*_screen(k % 4, k, str(k % 2)), f"file-{k}") for k in range(10)]
    df = spark.createDataFrame(rows, SCREEN_SCHEMA + ", batch_id string")
    for k in range(10):
        got = upsert_new_batches(df.where(f"batch_id <= 'file-{k}'"), str(tmp_path / "upsert"))
    assert sorted(got.collect()) == sorted(intake.current_versions(df).collect())


def test_intake_is_merged_in_several_steps_and_changed_batches_again(spark, tmp_path):
    from riskline.plans import jobs
    rows = [(*_screen(k % 7, 60 * k, str(k % 2)), f"file-{k // 2}") for k in range(16)]
    schema, out = SCREEN_SCHEMA + ", batch_id string", str(tmp_path / "upsert")

    def current(name, rows):
        df = spark.createDataFrame(rows, schema)
        df.write.parquet(str(tmp_path / name / "screenings.parquet"))
        assert sorted(jobs.intake_upsert_current(spark, str(tmp_path / name), out).collect()) == sorted(intake.current_versions(df).collect())
        return tables.versions(spark, f"{out}/current")

    first = current("in", rows)
    assert len(first) > 8  # several deltas, and one that holds the whole table
    assert current("again", rows) == first  # nothing new
    changed = [(*r[:4], "99", r[5]) if r[5] == "file-7" else r for r in rows]
    df = spark.createDataFrame(changed, schema).where("batch_id = 'file-7'")
    upsert_new_batches(df, out)
    assert len(tables.versions(spark, f"{out}/current")) == len(first) + 1
    upsert_new_batches(df, out)
    assert len(tables.versions(spark, f"{out}/current")) == len(first) + 1
