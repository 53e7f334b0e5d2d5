"""Edge cases of parsing, rounding, banding and display helpers."""
from __future__ import annotations

from pyspark.sql import functions as F

from riskline.functions.parsing import is_number_text, parse_label, parse_number
from riskline.functions.rounding import round_half_even, safe_ratio
from riskline.operators.evaluate import band_of
from riskline.operators.scoring import encode_yes_no, request_risk_display


def _one_col(spark, values, dtype="string"):
    return spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {dtype}")


def test_parse_number_rejects_dirt(spark):
    dirt = ["?", "", "NA", "NaN", "1d", "1_000", "1,000", "0x10", "inf", "-Infinity", "unknown", None]
    rows = _one_col(spark, dirt).select(parse_number("v").alias("x"), is_number_text("v").alias("ok")).collect()
    assert [r.x for r in rows] == [None] * len(dirt)
    assert not any(r.ok for r in rows)


def test_parse_number_accepts_plain_decimals(spark):
    rows = _one_col(spark, ["  3 ", "4.0", "1e3", "-2.5", ".5", "+7"]).orderBy("i") \
        .select(parse_number("v").alias("x")).collect()
    assert [r.x for r in rows] == [3.0, 4.0, 1000.0, -2.5, 0.5, 7.0]


def test_parse_label_truncates_toward_zero(spark):
    rows = _one_col(spark, ["1.9", "-0.9", " 1", "0.0", "?"]).orderBy("i") \
        .select(parse_label("v").alias("y")).collect()
    assert [r.y for r in rows] == [1, 0, 1, 0, None]


def test_round_half_even_and_safe_ratio(spark):
    df = spark.createDataFrame([(1, 32), (1, 160), (0, 0), (2, 3)], "a long, b long")
    rows = df.select(round_half_even(safe_ratio(F.col("a"), F.col("b"))).alias("r")).collect()
    assert [r.r for r in rows] == [0.0312, 0.0062, 0.0, 0.6667]


def test_encode_yes_no_is_exact(spark):
    rows = _one_col(spark, ["Yes", "No", "yes", None, " Yes", "Y", "true", "1"]).orderBy("i") \
        .select(encode_yes_no("v").alias("e")).collect()
    assert [r.e for r in rows] == [1.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0]


def test_risk_band_branch_order(spark):
    df = spark.createDataFrame([(0.3499, 0.35), (0.35, 0.35), (0.5999, 0.35), (0.60, 0.35), (None, 0.35),
                                (0.65, 0.70), (0.70, 0.70), (0.34996, 0.35), (float("nan"), 0.35)],
                               "p double, t double")
    got = [r.b for r in df.select(band_of("p", "t").alias("b")).collect()]
    assert got == ["Low Risk", "Moderate Risk", "Moderate Risk", "High Risk", None,
                   "Low Risk", "High Risk", "Low Risk", None]


def test_risk_display_rounds_half_even(spark):
    df = spark.createDataFrame([(1, 0.03125, 0.35), (2, 1.2, 0.9), (3, None, 0.35)],
                               "request_id long, probability double, selected_threshold double")
    rows = {r.request_id: r for r in request_risk_display(df).collect()}
    assert rows[1].probability_text == "3.12%" and rows[1].threshold_text == "35%"
    assert rows[2].progress == 1.0 and rows[2].threshold_text == "90%"
    assert rows[3].progress is None
