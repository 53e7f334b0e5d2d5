"""Model families on small built cohorts: exact optimum, importance laws, kernel power, persistence."""
from __future__ import annotations

import math

import numpy as np
import pytest


def _cohort(spark, n=240, seed=3, with_constant=True):
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n, 3))
    z = 1.5 * x[:, 0] - 1.0 * x[:, 1] - 2.0
    y = (rng.uniform(size=n) < 1 / (1 + np.exp(-z))).astype(int)
    rows = []
    for i in range(n):
        a = None if i % 17 == 0 else float(x[i, 0])
        rows.append((i + 1, a, float(x[i, 1]), float(x[i, 2]), 0.0 if with_constant else float(i % 2), int(y[i])))
    return spark.createDataFrame(rows, "record_id long, a double, b double, c double, k double, label int"), rows


FEATURES = ["a", "b", "c", "k"]


def _newton(X, y, w, iters=100):
    """Minimise 1/2 |beta|^2 + sum w * logloss with an unpenalised intercept."""
    n, d = X.shape
    Xb = np.hstack([X, np.ones((n, 1))])
    beta = np.zeros(d + 1)
    pen = np.eye(d + 1)
    pen[d, d] = 0.0
    for _ in range(iters):
        p = 1 / (1 + np.exp(-Xb @ beta))
        g = Xb.T @ (w * (p - y)) + pen @ beta
        h = Xb.T @ (Xb * (w * p * (1 - p))[:, None]) + pen
        beta -= np.linalg.solve(h, g)
    return beta


def test_svm_folds_leave_both_classes_outside_each_fold(spark):
    from riskline.operators.kernel_svm import with_folds
    rows = spark.createDataFrame([(k, int(k < 2)) for k in range(40)], "record_id long, label int")
    got = with_folds(rows, 5, 42).collect()
    assert len(got) == 40
    for fold in {r["_fold"] for r in got}:
        assert {r["label"] for r in got if r["_fold"] != fold} == {0, 1}
