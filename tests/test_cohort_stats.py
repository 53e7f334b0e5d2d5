"""Split quotas, exact medians, scaling and class weights on small built inputs."""
from __future__ import annotations

import random
import statistics

from pyspark.sql import functions as F

from riskline.functions.quantiles import exact_median
from riskline.operators import cohort


def _clean(spark, labels, site="S1"):
    return spark.createDataFrame([(i + 1, site, y) for i, y in enumerate(labels)],
                                 "record_id long, site_code string, label int")


def test_split_quotas_follow_largest_remainder(spark):
    clean = _clean(spark, [0] * 803 + [1] * 55)
    sizes = {r.label: (r.train_rows, r.test_rows) for r in
             cohort.stratified_split_sizes(clean).where(F.col("site_code").isNull()).collect()}
    assert sizes == {0: (642, 161), 1: (44, 11)}


def test_stratified_split_is_exact_disjoint_and_stable(spark):
    clean = _clean(spark, [0] * 803 + [1] * 55)
    a = cohort.stratified_split(clean, bucket_bits=4)
    b = cohort.stratified_split(clean.repartition(7), bucket_bits=4)
    ra = {r.record_id: r.split for r in a.collect()}
    rb = {r.record_id: r.split for r in b.collect()}
    assert ra == rb and len(ra) == 858
    test = [rid for rid, s in ra.items() if s == "test"]
    assert len(test) == 172
    assert sum(1 for rid in test if rid > 803) == 11


def test_exact_median_matches_python_with_a_hot_group(spark):
    rnd = random.Random(7)
    rows = [("hot", float(rnd.randint(0, 5000))) for _ in range(20000)]
    rows += [("cold", float(v)) for v in (1, 2, 3, 4)] + [("cold", None), ("odd", 5.0), ("empty", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r.g: (r.median, r.present) for r in exact_median(df, ["g"], "v", buckets=50).collect()}
    hot = [v for g, v in rows if g == "hot"]
    assert got["hot"] == (statistics.median(hot), len(hot))
    assert got["cold"] == (2.5, 4)
    assert got["odd"] == (5.0, 1)
    assert "empty" not in got


def test_medians_scale_and_weights(spark):
    clean = spark.createDataFrame(
        [(i, "S1", v, 7.0, None, 1 if i >= 8 else 0) for i, v in enumerate([1.0, 2.0, 3.0, 4.0, None] * 2)],
        "record_id long, site_code string, a double, b double, c double, label int")
    med = {(r.site_code, r.feature): r.median for r in cohort.feature_medians(clean, ["a", "b", "c"]).collect()}
    assert med[("S1", "a")] == 2.5 and med[(None, "a")] == 2.5 and med[("S1", "c")] == 0.0
    stats = {(r.site_code, r.feature): (r.center, r.scale)
             for r in cohort.standard_scale_stats(clean, ["a", "b", "c"]).collect()}
    center, scale = stats[("S1", "a")]
    # After filling, the column is 1, 2, 3, 4, 2.5 twice: mean 2.5, population deviation 1.
    assert abs(center - 2.5) < 1e-12 and abs(scale - 1.0) < 1e-12
    assert stats[("S1", "b")] == (7.0, 1.0) and stats[("S1", "c")] == (0.0, 1.0)
    full = spark.createDataFrame([(i, "S1", float(i % 4 + 1), 0) for i in range(8)],
                                 "record_id long, site_code string, a double, label int")
    (_, center, scale), = [(r.site_code, r.center, r.scale) for r in
                           cohort.standard_scale_stats(full, ["a"]).where(F.col("site_code") == "S1").collect()]
    assert abs(center - 2.5) < 1e-12 and abs(scale - 1.118034) < 1e-6
    w = {r.label: r.weight for r in cohort.balanced_weights(clean).where(F.col("site_code") == "S1").collect()}
    assert w == {0: 0.625, 1: 2.5}


def test_approximate_medians_stay_within_one_percent_of_the_middle_rank(spark):
    rows = [("A" if i % 3 else "B", float((i * 7919) % 5003), None if i % 10 else 1.0, None) for i in range(6000)]
    clean = spark.createDataFrame(rows, "site_code string, a double, b double, c double")
    found = {(r.site_code, r.feature): r for r in cohort.approx_feature_medians(clean, ["a", "b", "c"]).where("site_code is not null").collect()}
    assert len(found) == 6
    for site in "AB":
        values = sorted(r[1] for r in rows if r[0] == site)
        r = found[site, "a"]
        low, high = sum(v < r.median for v in values), sum(v <= r.median for v in values)
        assert r.present == len(values) and r.median in values
        assert low - 0.01 * len(values) <= len(values) / 2 <= high + 0.01 * len(values)
        assert found[site, "b"].median == 1.0 and (found[site, "c"].median, found[site, "c"].present) == (0.0, 0)
