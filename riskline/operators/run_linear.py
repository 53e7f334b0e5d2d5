"""Logistic regression and kernel SVM for many training runs at once, by Newton steps.

Each step is one pass over the rows of all runs: gradients and Hessians are summed
by run and solved where they meet, and a second pass tries several step lengths.
The SVM's random Fourier features are made anew in each pass, so no wide copy of
the rows is ever kept; its five calibration folds and the final fit share them.
They are single precision, which makes them many times as fast; sums over batches are double.
The hinge has a rounded corner, as Newton steps need (Chapelle, 2007).
"""
from __future__ import annotations

import sys
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel, cloudpickle
from pyspark.sql import DataFrame

from riskline.operators.run_sums import Columns, runs_of, sum_runs
from riskline.spec import SEED

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Widths of the hinge's rounded corner: a wide one leads near the solution, the last one counts.
CORNERS = (2.0, 0.5, 0.1)
STEPS = 0.5 ** np.arange(12)
#: Number of random features, and of folds for calibration.
COMPONENTS, FOLDS = 256, 5


def logistic_loss(margin: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Loss at ``y * f``, and its first two derivatives."""
    wrong = 1 / (1 + np.exp(np.clip(margin, -500, 500)))
    return np.logaddexp(0, -margin), -wrong, wrong * (1 - wrong)


def hinge_loss(margin: np.ndarray, corner: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    short = np.maximum(1 - margin, 0)
    round_part = np.minimum(short, corner)
    return round_part ** 2 / (2 * corner) + short - round_part, -round_part / corner, ((short > 0) & (short < corner)) / corner


def newton(rows: DataFrame, design: Callable[[int, Columns], tuple[np.ndarray, np.ndarray]], loss: Callable, shapes: dict[int, tuple[int, int]],
           ridge: float = 1.0, tolerance: float = 1e-9, most: int = 60, start: dict[int, np.ndarray] | None = None) -> dict[int, np.ndarray]:
    """Weights ``(inputs, problems)`` of each run that minimise the weighted loss plus ``ridge / 2`` times their squares.

    ``design`` gives a run's inputs, the last of them a constant whose weight isn't
    penalised, and the weight of each row in each problem.  ``shapes`` has the
    numbers of inputs and problems by run, and ``start`` weights to begin with, if not 0.
    """
    found = dict(start) if start else {run: np.zeros(shape) for run, shape in shapes.items()}
    moving = dict(found)
    for _ in range(most):
        if not moving:
            break

        def slopes(run: int, c: Columns) -> np.ndarray | None:
            if run not in moving:
                return None
            (x, weight), y = design(run, c), np.where(c["label"] == 1, 1.0, -1.0)[:, None]
            _, first, second = loss(y * (x @ moving[run].astype(x.dtype)))
            first, second = (weight * first * y).astype(x.dtype), (weight * second).astype(x.dtype)
            bent = []
            for k in range(weight.shape[1]):
                some = second[:, k] > 0
                bent.append(((x[some] * second[some, k, None]).T @ x[some]).ravel())
            return np.concatenate([(x.T @ first).T.ravel(), *bent]).astype(float)

        def solve(run: int, total: np.ndarray) -> np.ndarray:
            inputs, problems = shapes[run]
            first, second = total[:inputs * problems].reshape(problems, inputs), total[inputs * problems:].reshape(problems, inputs, inputs)
            penalty = np.full(inputs, ridge)
            penalty[-1] = 0
            first = first + penalty * moving[run].T
            second = second + np.diag(penalty + 1e-9)
            return np.stack([np.linalg.solve(h, -g) for h, g in zip(second, first)], axis=1)

        ways = {run: way.reshape(shapes[run]) for run, way in sum_runs(rows, slopes, solve).items()}

        def losses(run: int, c: Columns) -> np.ndarray | None:
            if run not in ways:
                return None
            (x, weight), y = design(run, c), np.where(c["label"] == 1, 1.0, -1.0)[:, None]
            at, along = y * (x @ moving[run].astype(x.dtype)), y * (x @ ways[run].astype(x.dtype))
            return np.stack([(weight * loss(at + t * along)[0]).sum(axis=0) for t in (0.0, *STEPS)])

        sums = sum_runs(rows, losses)
        still = {}
        for run, way in ways.items():
            cost = sums[run].reshape(len(STEPS) + 1, -1) + np.stack([ridge / 2 * ((moving[run] + t * way)[:-1] ** 2).sum(axis=0) for t in (0.0, *STEPS)])
            best = cost.argmin(axis=0)
            step = np.concatenate([[0.0], STEPS])[best] * way
            found[run] = moving[run] + step
            gain = cost[0] - cost.min(axis=0)
            if (gain > tolerance * (1 + np.abs(cost[0]))).any():
                still[run] = found[run]
        moving = still
    return found


def scaled(x: np.ndarray, own: dict) -> np.ndarray:
    return (x - own["center"]) / own["scale"]


def with_constant(x: np.ndarray) -> np.ndarray:
    return np.concatenate([x, np.ones((len(x), 1), x.dtype)], axis=1)


def balanced(c: Columns, own: dict) -> np.ndarray:
    return np.where(c["label"] == 1, own["weights"][1], own["weights"][0])[:, None]


def fit_logistic(rows: DataFrame, prepared: dict[int, dict]) -> dict[int, dict]:
    """``coefficients`` on the standardised inputs and the ``intercept`` of each run's balanced logistic regression (C = 1)."""
    def design(run: int, c: Columns) -> tuple[np.ndarray, np.ndarray]:
        return with_constant(scaled(c["x"], prepared[run])), balanced(c, prepared[run])

    fitted = newton(rows, design, logistic_loss, {run: (len(own["center"]) + 1, 1) for run, own in prepared.items()}, tolerance=1e-13)
    return {run: {"coefficients": w[:-1, 0], "intercept": w[-1, 0]} for run, w in fitted.items()}


def random_features(x: np.ndarray, gamma: float, seed: int = SEED) -> np.ndarray:
    """``sqrt(2 / D) cos(W x + b)`` (Rahimi and Recht, 2007); all runs share one draw, scaled by their ``gamma``."""
    rng = np.random.default_rng(seed)
    way, phase = rng.normal(size=(x.shape[1], COMPONENTS)), rng.uniform(0, 2 * np.pi, COMPONENTS)
    way, phase = (way * np.sqrt(2 * gamma)).astype(np.float32), phase.astype(np.float32)
    found = x.astype(np.float32) @ way
    found += phase
    np.cos(found, out=found)
    found *= np.float32(np.sqrt(2 / COMPONENTS))
    return found


def fit_svm(rows: DataFrame, prepared: dict[int, dict]) -> dict[int, dict]:
    """Each run's balanced SVM (C = 1) on random features, with a sigmoid from margins that held-out folds got."""
    def features(run: int, c: Columns) -> np.ndarray:
        return with_constant(random_features(scaled(c["x"], prepared[run]), prepared[run]["gamma"]))

    def design(run: int, c: Columns) -> tuple[np.ndarray, np.ndarray]:
        inside = np.concatenate([c["fold"][:, None] != np.arange(FOLDS), np.ones((len(c["fold"]), 1), bool)], axis=1)
        return features(run, c), balanced(c, prepared[run]) * inside

    def whole(run: int, c: Columns) -> tuple[np.ndarray, np.ndarray]:
        return features(run, c), balanced(c, prepared[run])

    # The wide corners only lead near the solution, for which the fit on all rows serves the folds too.
    near = None
    for corner in CORNERS[:-1]:
        near = newton(rows, whole, partial(hinge_loss, corner=corner), {run: (COMPONENTS + 1, 1) for run in prepared}, tolerance=1e-3, start=near)
    start = {run: np.repeat(w, FOLDS + 1, axis=1) for run, w in near.items()}
    fitted = newton(rows, design, partial(hinge_loss, corner=CORNERS[-1]), {run: (COMPONENTS + 1, FOLDS + 1) for run in prepared}, tolerance=1e-6, start=start)

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for run, c in runs_of(batch):
                if run in fitted:
                    margin = (features(run, c) @ fitted[run])[np.arange(len(c["fold"])), c["fold"]]
                    yield pa.RecordBatch.from_arrays([pa.array(c["run_id"]), pa.array(c["label"]), pa.array(margin.astype(float))], ["run_id", "label", "margin"])

    def margins(run: int, c: Columns) -> tuple[np.ndarray, np.ndarray]:
        return with_constant(c["margin"][:, None]), np.ones((len(c["margin"]), 1))

    # The slight penalty only matters where margins part the classes fully.
    held_out = rows.mapInArrow(judged, "run_id long, label long, margin double").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        sigmoid = newton(held_out, margins, logistic_loss, {run: (2, 1) for run in prepared}, ridge=1e-3)
    finally:
        held_out.unpersist()
    return {run: {"weights": w[:, -1], "gamma": prepared[run]["gamma"], "slope": sigmoid[run][0, 0], "offset": sigmoid[run][1, 0]} for run, w in fitted.items()}
