"""The published threshold sweep: scores rebuilt from its counts reproduce every metric and the winner."""
from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from riskline.operators import evaluate

THRESHOLDS = [0.30, 0.35, 0.40, 0.45, 0.50, 0.55]
# Published (tp, fp) per model and threshold on a holdout of 11 positives and 161 negatives.
PUBLISHED_COUNTS = {
    "Logistic Regression": [(9, 126), (6, 79), (5, 50), (4, 33), (3, 26), (3, 20)],
    "Random Forest": [(4, 42), (2, 18), (0, 11), (0, 4), (0, 2), (0, 1)],
    "Extra Trees": [(11, 153), (8, 102), (3, 26), (1, 16), (1, 13), (1, 12)],
    "Support Vector Machine": [(0, 1), (0, 1), (0, 0), (0, 0), (0, 0), (0, 0)],
    "Gradient Boosting": [(0, 4), (0, 3), (0, 0), (0, 0), (0, 0), (0, 0)],
}
# Published comparison rows (model, threshold, accuracy, precision, recall, f1), in file order.
PUBLISHED_COMPARISON = """\
Logistic Regression,0.3,0.2558,0.0667,0.8182,0.1233
Logistic Regression,0.35,0.5116,0.0706,0.5455,0.125
Logistic Regression,0.4,0.6744,0.0909,0.4545,0.1515
Logistic Regression,0.45,0.7674,0.1081,0.3636,0.1667
Logistic Regression,0.5,0.8023,0.1034,0.2727,0.15
Logistic Regression,0.55,0.8372,0.1304,0.2727,0.1765
Random Forest,0.3,0.7151,0.087,0.3636,0.1404
Random Forest,0.35,0.843,0.1,0.1818,0.129
Random Forest,0.4,0.8721,0.0,0.0,0.0
Random Forest,0.45,0.9128,0.0,0.0,0.0
Random Forest,0.5,0.9244,0.0,0.0,0.0
Random Forest,0.55,0.9302,0.0,0.0,0.0
Extra Trees,0.3,0.1105,0.0671,1.0,0.1257
Extra Trees,0.35,0.3895,0.0727,0.7273,0.1322
Extra Trees,0.4,0.8023,0.1034,0.2727,0.15
Extra Trees,0.45,0.8488,0.0588,0.0909,0.0714
Extra Trees,0.5,0.8663,0.0714,0.0909,0.08
Extra Trees,0.55,0.8721,0.0769,0.0909,0.0833
Support Vector Machine,0.3,0.9302,0.0,0.0,0.0
Support Vector Machine,0.35,0.9302,0.0,0.0,0.0
Support Vector Machine,0.4,0.936,0.0,0.0,0.0
Support Vector Machine,0.45,0.936,0.0,0.0,0.0
Support Vector Machine,0.5,0.936,0.0,0.0,0.0
Support Vector Machine,0.55,0.936,0.0,0.0,0.0
Gradient Boosting,0.3,0.9128,0.0,0.0,0.0
Gradient Boosting,0.35,0.9186,0.0,0.0,0.0
Gradient Boosting,0.4,0.936,0.0,0.0,0.0
Gradient Boosting,0.45,0.936,0.0,0.0,0.0
Gradient Boosting,0.5,0.936,0.0,0.0,0.0
Gradient Boosting,0.55,0.936,0.0,0.0,0.0
"""
PUBLISHED_METRICS = [tuple(float(x) for x in line.split(",")[2:]) for line in PUBLISHED_COMPARISON.splitlines()]
# Published top-15 leaderboard, as 1-based row positions in the comparison above.
PUBLISHED_LEADERBOARD = [6, 4, 3, 5, 15, 7, 14, 8, 13, 2, 1, 18, 17, 16, 21]


@pytest.fixture(scope="module")
def golden(spark):
    rows = []
    for order, (model, cells) in enumerate(PUBLISHED_COUNTS.items()):
        for t, (tp, fp) in zip(THRESHOLDS, cells):
            rows.append((1, model, order, t, 161 - fp, fp, 11 - tp, tp))
    counts = spark.createDataFrame(rows, "run_id long, model string, model_order int, threshold double, "
                                         "tn long, fp long, fn long, tp long")
    scores = evaluate.rebuild_scores_from_counts(counts)
    runs = spark.createDataFrame([(1, THRESHOLDS, [0.65, 0.55], [])],
                                 "run_id long, thresholds array<double>, accuracy_floors array<double>, "
                                 "features array<string>")
    return scores, runs


def test_rebuilt_scores_reproduce_published_metrics(golden):
    scores, runs = golden
    assert scores.groupBy("model").count().where(F.col("count") != 172).count() == 0
    comp = evaluate.evaluate_runs(scores, runs).orderBy("model_order", "threshold").collect()
    got = [(r.accuracy, r.precision, r.recall, r.f1) for r in comp]
    assert got == PUBLISHED_METRICS


def test_floor_winner_and_leaderboard(golden):
    scores, runs = golden
    comp = evaluate.evaluate_runs(scores, runs)
    assert evaluate.accuracy_floor(comp, runs).count() == 26
    best = evaluate.select_best(comp, runs).collect()[0]
    assert (best.best_model, best.threshold) == ("Logistic Regression", 0.55)
    assert best.confusion_matrix == [[141, 20], [8, 3]]
    ordered = [(r.model_order, r.threshold) for r in comp.orderBy("model_order", "threshold").collect()]
    board = evaluate.leaderboard(comp).orderBy("rank").collect()
    positions = [ordered.index((list(PUBLISHED_COUNTS).index(r.model), r.threshold)) + 1 for r in board]
    assert positions == PUBLISHED_LEADERBOARD


def test_accuracy_floor_tiers(spark):
    runs = spark.createDataFrame([(r, [0.65, 0.55]) for r in (1, 2, 3)], "run_id long, accuracy_floors array<double>")
    comp = spark.createDataFrame([(1, "a", 0.65), (1, "b", 0.64), (2, "a", 0.55), (2, "b", 0.54),
                                  (3, "a", 0.54), (3, "b", 0.10)], "run_id long, model string, accuracy double")
    kept = sorted((r.run_id, r.model) for r in evaluate.accuracy_floor(comp, runs).collect())
    assert kept == [(1, "a"), (2, "a"), (3, "a"), (3, "b")]
