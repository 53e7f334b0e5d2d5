"""Ball-tree search against scoring every pair."""
from __future__ import annotations

from math import floor, isfinite

import numpy as np

from riskline.llm import top_k

SCHEMA = "vec_id long, embedding array<float>, score string"


def scored(rows, every, k):
    usable = {(i, tuple(floor(1024 * x) for x in v)) for i, v in rows if i is not None and v and all(x is not None and isfinite(x) for x in v)}
    out = []
    for i, v in usable:
        if i % every == 0:
            found = sorted((-sum(a * b for a, b in zip(v, w)), j) for j, w in usable if j != i and len(v) == len(w))[:k]
            out += [(i, r, j, -s) for r, (s, j) in enumerate(found, 1)]
    return sorted(out)


def test_best_vectors_match_scoring_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(top_k, "SHARD", 2)
    monkeypatch.setattr(top_k, "LEAF", 8)
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(5, 6))
    rows = [(k, [float(np.float32(x)) for x in centres[k % 5] + rng.normal(size=6) / 9]) for k in range(900)]
    rows += [(k, [0.5] * 6) for k in range(1000, 1300)]  # ties
    rows += [(1300, None), (1301, []), (1310, [None] * 6), (1320, [float("nan")] * 6), (1330, [float("inf")] * 6), (None, [1.0] * 6), (1340, [1.0, 2.0]), (1350, [3.0, 2.0]), (1360, [3000.0] * 6), rows[10], rows[10]]
    got = top_k.nearest_by_product(spark.createDataFrame([(*r, "clash") for r in rows], SCHEMA), every=10, k=7)
    assert sorted(map(tuple, got.collect())) == scored(rows, 10, 7)


def test_few_and_no_vectors(spark):
    rows = spark.createDataFrame([(0, [1.0], ""), (1, [1.0], ""), (2, [1e30], "")], SCHEMA)
    assert [tuple(r) for r in top_k.nearest_by_product(rows).collect()] == [(0, 1, 1, 1024 * 1024)]
    assert top_k.nearest_by_product(rows.limit(0)).count() == 0
