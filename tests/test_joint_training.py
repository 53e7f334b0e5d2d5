"""Models that are fitted together for several runs, against each run's own fit."""
from __future__ import annotations

import numpy as np
import pytest

from riskline.operators import joint_training, run_linear, run_trees
from riskline.operators.run_sums import by_run

FEATURES = ["a", "b", "c"]


def cohort(seed: int, n: int, ring: bool = False) -> list[tuple]:
    """Rows of one run: the label follows ``a`` and ``b``, or their distance from 0."""
    rng, rows = np.random.default_rng(seed), []
    for k in range(n):
        a, b = map(float, rng.normal(size=2))
        label = a * a + b * b > 1.4 if ring else a + 0.5 * b + 0.7 * rng.normal() > 0.5
        rows.append((seed, 1000 * seed + k, int(label), round(a, 1), None if k % 9 == 0 else round(b, 1), float(k % 2)))
    return rows


@pytest.fixture
def prepared_rows(spark, tmp_path, monkeypatch):
    """Prepared rows and statistics of the runs with these cohorts."""
    def prepare(cohorts: list[list[tuple]]):
        caught = {}
        train = spark.createDataFrame(sum(cohorts, []), "run_id long, record_id long, label int, a double, b double, c double").repartition(3)
        prepared = joint_training.prepare_runs(train, FEATURES, str(tmp_path / str(len(cohorts))))
        with monkeypatch.context() as patched:
            patched.setattr(run_linear, "fit_logistic", lambda rows, prepared: caught.update(linear=rows, prepared=prepared))
            patched.setattr(run_linear, "fit_svm", lambda rows, prepared: None)
            patched.setattr(run_trees, "fit_forests", lambda rows, prepared, extra: caught.update(trees=rows))
            patched.setattr(run_trees, "fit_boosting", lambda rows, prepared: caught.update(boosted=rows))
            joint_training.fit_runs(train, FEATURES, prepared)
        return train, caught
    return prepare


def boosted_by_hand(x: np.ndarray, y: np.ndarray, rounds: int, rate: float) -> np.ndarray:
    """Sum of depth-2 trees, each cut found by trying all."""
    def tree(rows: np.ndarray, target: np.ndarray, depth: int) -> np.ndarray:
        values, best = np.full(len(rows), target[rows].mean()), 1e-9
        base = target[rows].sum() ** 2 / len(rows)
        chosen = None
        for f in range(x.shape[1]) if depth else ():
            for cut in np.unique(x[rows, f])[:-1]:
                left = x[rows, f] <= cut
                gain = target[rows][left].sum() ** 2 / left.sum() + target[rows][~left].sum() ** 2 / (~left).sum() - base
                if gain > best + 1e-9:
                    best, chosen = gain, left
        if chosen is not None:
            values[chosen], values[~chosen] = tree(rows[chosen], target, depth - 1), tree(rows[~chosen], target, depth - 1)
        return values

    margin = np.zeros(len(y))
    for k in range(rounds):
        target = 4 * y / (1 + np.exp(2 * y * margin)) if k else y
        margin += (rate if k else 1.0) * tree(np.arange(len(y)), target, 2)
    return margin


def test_boosted_trees_match_trying_every_cut(prepared_rows, monkeypatch):
    monkeypatch.setattr(run_trees, "ROUNDS_KEPT", 3)
    _, given = prepared_rows([[(r, i, y, round(a * 3) / 3, b and round(b * 3) / 3, c) for r, i, y, a, b, c in cohort(s, 90)] for s in (1, 2)])
    fitted = run_trees.fit_boosting(given["boosted"], given["prepared"], rounds=8)
    for run in (1, 2):
        rows = given["linear"].where(f"run_id = {run}").collect()
        x, y = np.array([r.x for r in rows]), np.array([2.0 * r.label - 1 for r in rows])
        found = fitted[run]["shares"] @ run_trees.tree_values(x, fitted[run], 2)
        assert np.allclose(found, boosted_by_hand(x, y, 8, 0.05))


def test_forests_keep_to_their_run_and_limits(prepared_rows):
    _, alone = prepared_rows([cohort(1, 90)])
    _, both = prepared_rows([cohort(1, 90), cohort(2, 70, ring=True)])
    rows = both["linear"].where("run_id = 1").collect()
    x, y = np.array([r.x for r in rows]), np.array([r.label for r in rows])
    for extra in (False, True):
        one, two = (run_trees.fit_forests(g["trees"], g["prepared"], extra, trees=40, depth=4) for g in (alone, both))
        assert all(np.allclose(one[1][k], two[1][k]) for k in one[1])
        share = run_trees.tree_values(x, two[1], 4)
        assert share.shape == (40, 90) and ((share >= 0) & (share <= 1)).all() and abs(two[1]["importance"].sum() - 1) < 1e-9
        p = share.mean(axis=0)
        assert (p[y == 1][:, None] > p[y == 0]).mean() > 0.85  # the area under the curve
        assert two[1]["importance"].argmax() == 0


def test_kernel_svm_separates_rings(prepared_rows):
    _, given = prepared_rows([cohort(1, 60), cohort(2, 240, ring=True)])
    fitted, own = run_linear.fit_svm(given["linear"], given["prepared"]), given["prepared"][2]
    rows = given["linear"].where("run_id = 2").collect()
    p = joint_training.probabilities("svm", fitted[2], own, np.array([r.x for r in rows]))
    assert ((p > 0.5) == np.array([r.label == 1 for r in rows])).mean() > 0.85


def test_random_features_are_not_made_again_to_calibrate(prepared_rows, monkeypatch):
    _, given = prepared_rows([cohort(1, 60), cohort(2, 90, ring=True)])
    columns, newton = [], run_linear.newton
    monkeypatch.setattr(run_linear, "newton", lambda rows, *args, **settings: columns.append(rows.columns) or newton(rows, *args, **settings))
    run_linear.fit_svm(given["linear"], given["prepared"])
    assert columns[-1] == ["run_id", "label", "margin"]


def test_a_large_run_gets_no_more_tasks_than_run_side_by_side(spark):
    rows = spark.range(100).selectExpr("0 as run_id", "id as record_id")
    assert by_run(rows, 3_000_000).rdd.getNumPartitions() <= spark.sparkContext.defaultParallelism


def test_inputs_that_share_a_code_are_counted_apart():
    rng = np.random.default_rng(4)
    cuts = np.full((5, run_trees.BINS), np.inf)
    for k, bins in enumerate((2, 30, 3, 2, 1)):
        cuts[k, :bins] = np.arange(bins)
    x, label = np.column_stack([rng.integers(0, b, 500) for b in (2, 30, 3, 2, 1)]).astype(float), rng.integers(0, 2, 500).astype(np.uint8)
    codes = run_trees.Codes({"used": np.ones(5, bool), "cuts": cuts})
    assert len(codes.spread) < 5
    forest = run_trees.Forest.planted(1, 2, 5)
    forest.feature[0, :3], forest.cut[0, 0] = (1, run_trees.OPEN, run_trees.OPEN), 11
    block = run_trees.Block(np.arange(500), label, codes.of(x, cuts), np.zeros(500))
    cells, sums = run_trees.count_cells([block], forest, 0, 1, run_trees.Growth(run_trees.purity, 2, 1), codes, None)
    found = np.zeros(4 * codes.width)
    found[cells] = sums
    for node, inside in enumerate((x[:, 1] <= 11, x[:, 1] > 11)):
        for side in (0, 1):
            for k in range(5):
                own = found.reshape(2, 2, -1)[node, side, codes.first[k]:codes.first[k] + codes.bins[k]]
                assert own.tolist() == np.bincount(x[inside & (label == side), k].astype(int), minlength=codes.bins[k]).tolist()


def test_rows_take_the_way_that_their_tree_shows():
    rng, depth = np.random.default_rng(6), 8
    cuts = np.tile(np.arange(run_trees.BINS, dtype=float), (4, 1))
    x = rng.integers(0, run_trees.BINS, (400, 4)).astype(float)
    codes = run_trees.Codes({"used": np.ones(4, bool), "cuts": cuts})
    forest = run_trees.Forest.planted(2, depth, 4)
    forest.feature[:], forest.cut[:] = rng.integers(-1, 4, forest.feature.shape), rng.integers(5, 25, forest.cut.shape)
    columns = run_trees.Block(np.arange(400), np.zeros(400), codes.of(x, cuts), np.zeros(400)).columns()
    for levels in (0, 1, 5, 8):
        rules = forest.rules(codes, levels)
        for tree in (0, 1):
            found = []
            for row in x:
                node = 0
                for _ in range(levels):
                    feature = forest.feature[tree, node]
                    node = 2 * node + 1 + int(feature >= 0 and row[feature] > forest.cut[tree, node])
                found.append(node - 2 ** levels + 1)
            assert rules.places(columns, tree).tolist() == found


def test_only_rows_in_counted_nodes_are_led_through_a_tree(monkeypatch):
    rng, level = np.random.default_rng(8), 3
    cuts = np.tile(np.arange(run_trees.BINS, dtype=float), (4, 1))
    x, label = rng.integers(0, run_trees.BINS, (700, 4)).astype(float), rng.integers(0, 2, 700).astype(np.uint8)
    codes = run_trees.Codes({"used": np.ones(4, bool), "cuts": cuts})
    forest = run_trees.Forest.planted(3, level + 1, 4)
    forest.feature[:, :7], forest.cut[:, :7] = rng.integers(0, 4, (3, 7)), rng.integers(5, 25, (3, 7))
    forest.feature[:, 7:15] = run_trees.OPEN
    counted = np.zeros(forest.feature.shape, bool)
    counted[:, [8, 9, 14]] = True
    blocks = [run_trees.Block(np.arange(k, k + 350), label[k:k + 350], codes.of(x[k:k + 350], cuts), np.zeros(350)) for k in (0, 350)]
    inside = 0
    for tree in range(3):
        node = np.zeros(700, int)
        for _ in range(level):
            node = 2 * node + 1 + (x[np.arange(700), forest.feature[tree, node]] > forest.cut[tree, node])
        inside += counted[tree, node].sum()
    led, places = [], run_trees.Rules.places
    monkeypatch.setattr(run_trees.Rules, "places", lambda self, columns, tree: led.append(columns.shape[1]) or places(self, columns, tree))
    _, sums = run_trees.count_cells(blocks, forest, 0, level, run_trees.Growth(run_trees.purity, level + 1, 1), codes, None, counted)
    assert sum(led) == inside and sums.sum() == inside * 4


def test_only_the_smaller_children_of_forests_are_counted(prepared_rows, monkeypatch):
    _, given = prepared_rows([cohort(1, 90)])
    count = run_trees.count_cells

    def watched(blocks, forest, first, level, growth, codes, measures, fewer=None):
        assert fewer is not None
        below = fewer[:, 2 ** level - 1:2 ** (level + 1) - 1]
        assert level == 0 or not (below[:, ::2] & below[:, 1::2]).any()
        return count(blocks, forest, first, level, growth, codes, measures, fewer)

    monkeypatch.setattr(run_trees, "count_cells", watched)
    fitted = run_trees.fit_forests(given["trees"].coalesce(1), given["prepared"], True, trees=12, depth=4)
    monkeypatch.undo()
    rows = given["linear"].collect()
    x, y = np.array([r.x for r in rows]), np.array([r.label for r in rows])
    weight = np.where(y == 1, given["prepared"][1]["weights"][1], given["prepared"][1]["weights"][0])
    for values in run_trees.tree_values(x, fitted[1], 4):  # a leaf's value is the share of its own rows
        for value in np.unique(values):
            inside = values == value
            assert abs((weight * y)[inside].sum() / weight[inside].sum() - value) < 1e-9
