"""Every job with reference SQL returns exactly the rows DuckDB computes from the same tables."""
from __future__ import annotations

import os

import pytest

from riskline.plans import jobs
from riskline.plans.reference_sql import REFERENCE_SQL
from tests.compare import duck_rows, duck_views, same_rows, spark_rows

NAMES = sorted(REFERENCE_SQL)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"{path} is absent")
    return path


@pytest.fixture(scope="module")
def duck(folder):
    con = duck_views(folder)
    yield con
    con.close()


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_reference_sql(spark, folder, duck, name):
    df = getattr(jobs, name)(spark, folder)
    got = spark_rows(df)
    want = duck_rows(duck, REFERENCE_SQL[name], df.columns)
    assert same_rows(got, want), (len(got), len(want), [(g, w) for g, w in zip(got, want) if g != w][:3])
