"""Clinic CSV files: columns bound by header text, odd fields kept whole, unusable files rejected."""
from __future__ import annotations

import csv

import pytest

from riskline.operators import intake
from riskline.sources.clinic_csv import read_clinic_csv

KEYS = ["record_id", "patient_id", "site_code", "visit_date", "received_at"]
HEADERS = {"age": "Age", "smokes": "Smokes", "iud": "IUD", "dx": "Dx", "stds_hiv": "STDs:HIV"}


@pytest.fixture
def catalog(spark):
    return spark.createDataFrame(list(HEADERS.items()), "feature string, source_header string")


def write(path, header, rows):
    with open(path, "w", newline="", encoding="utf-8") as f:
        csv.writer(f).writerows([header, *[[r.get(h, "") for h in header] for r in rows]])


def record(k, **more):
    # Made-up record for the test.
    return {"record_id": k, "patient_id": 7, "site_code": "nrd-01 ", "visit_date": "2024-03-01",
            "received_at": "2024-03-02T01:02:03.000004Z", "Age": "3e1", "Biopsy": "1", **more}


def test_columns_are_bound_by_header_and_odd_fields_keep_rows_whole(spark, catalog, tmp_path):
    header = [*KEYS, "Age", "Smokes", "IUD", "Dx", "intake_note", "Biopsy"]
    write(tmp_path / "a.csv", header, [record(1, intake_note='a "b", c\nд,é'), record(2, Smokes="?", Biopsy="?")])
    write(tmp_path / "b.csv", [*reversed(header), "STDs:HIV"], [record(3, **{"STDs:HIV": "1"})])
    clean = intake.intake_clean(read_clinic_csv(spark, str(tmp_path), catalog))
    got = {r["record_id"]: r for r in clean.collect()}
    assert sorted(got) == [1, 3]
    assert got[1]["age"] == 30.0 and got[1]["site_code"] == "NRD-01" and got[1]["label"] == 1
    assert got[1]["stds_hiv"] is None and got[3]["stds_hiv"] == 1.0
    assert got[1]["received_at"].microsecond == 4


@pytest.mark.parametrize("header", [[*KEYS, "Age", "Smokes", "IUD", "Dx"], [*KEYS, "Age", "Smokes", "IUD", "Biopsy"]])
def test_files_without_biopsy_or_features_are_rejected(spark, catalog, tmp_path, header):
    write(tmp_path / "a.csv", header, [record(1)])
    with pytest.raises(ValueError):
        read_clinic_csv(spark, str(tmp_path), catalog)


def test_a_missing_folder_is_an_error(spark, catalog, tmp_path):
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        read_clinic_csv(spark, str(tmp_path / "none"), catalog)
