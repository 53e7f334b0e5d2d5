"""The conversation trie against one built by walking every conversation."""
from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from riskline.llm import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth string"


def walked(turns: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    nodes: dict[tuple, dict] = {}
    for conv in sorted(turns):
        for d in range(len(turns[conv]) + 1):
            key = tuple(turns[conv][:d])
            node = nodes.setdefault(key, {"conv": conv, "n": 0, "children": set(), "ends": [], "leaves": 0, "saved": 0})
            node["n"] += 1
            if d:
                nodes[key[:-1]]["children"].add(key)
        node["ends"].append(conv)
    out = set()
    for key in sorted(nodes, key=len, reverse=True):
        node, up = nodes[key], nodes[key[:-1]] if key else None
        node["leaves"] += not node["children"]
        node["saved"] += (node["n"] - 1) * len(key[-1][1]) if key else 0
        if up:
            up["leaves"] += node["leaves"]
            up["saved"] += node["saved"]
        ends = hashlib.sha256(",".join(map(str, node["ends"])).encode()).hexdigest()
        out.add((node["conv"], len(key), up and up["conv"], node["n"], len(node["children"]), node["leaves"], node["saved"], ends))
    return out


def made_up_conversations() -> dict[int, list[tuple[str, str]]]:
    """Invented chat turns: shared openings, copies, and no turns at all."""
    rng, turns = random.Random(3), {}
    for conv in range(0, 600, 3):
        turns[conv] = [(rng.choice(["user", "assistant"]), rng.choice(["", "é", "yes", "no way"])) for _ in range(rng.randrange(6))]
    for conv in range(10_000, 10_040):
        turns[conv] = [("system", "be kind"), ("user", "hello")]
    return turns


def frame(spark, turns):
    rows = [(c, k, *t, "clash") for c, said in turns.items() for k, t in enumerate(said)]
    random.Random(1).shuffle(rows)
    return spark.createDataFrame(rows, SCHEMA), spark.createDataFrame([(c,) for c in turns], "conv_id long")


@pytest.mark.parametrize("piece", [2, 256])
def test_nodes_match_walking_every_conversation(spark, monkeypatch, piece):
    monkeypatch.setattr(prefix_trie, "PIECE", piece)
    monkeypatch.setattr(prefix_trie, "CHUNK", 16)
    turns = made_up_conversations()
    if piece > 2:
        turns[7] = turns[9] + [("user", str(k)) for k in range(3 * piece)]
        turns[8] = turns[7][:2 * piece] + [("user", "other")]
    got = prefix_trie.prefix_trie(*frame(spark, turns)).collect()
    assert len(got) == len(walked(turns)) and {tuple(r) for r in got} == walked(turns)


def test_nulls_ties_and_no_rows(spark):
    rows = [(1, None, None, "a", ""), (1, 0, "user", None, ""), (1, 0, "user", None, ""), (None, 1, "user", "lost", ""), (2, 5, "", "a", "")]
    turns = spark.createDataFrame(rows, SCHEMA)
    assert {tuple(r) for r in prefix_trie.prefix_trie(turns).collect()} == walked({1: [("", "a"), ("user", ""), ("user", "")], 2: [("", "a")]})
    assert prefix_trie.prefix_trie(turns.limit(0)).count() == 0


def test_slots_are_gapless_and_verified():
    keys = np.random.default_rng(0).integers(0, 2**63, (5000, 2)).astype(np.uint64)
    table = prefix_trie.SlotTable(keys)
    assert sorted(table.find(keys)) == list(range(5000))
    assert (table.find(keys + np.uint64(1)) == -1).all()
