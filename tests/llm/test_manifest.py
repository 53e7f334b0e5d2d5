"""Proofs of documents against a tree built by hand, on rows with nulls, repeats and a large source."""
from __future__ import annotations

import hashlib

from riskline.llm import manifest

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, size string, came string"


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(*values) -> str:
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def root_and_paths(hashes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    paths, below = [[] for _ in hashes], [[i] for i in range(len(hashes))]
    while len(hashes) > 1:
        runs = [range(a, min(a + 16, len(hashes))) for a in range(0, len(hashes), 16)]
        for run in runs:
            for j in run:
                for i in below[j]:
                    paths[i].append(("".join(hashes[run[0]:j]), "".join(hashes[j + 1:run[-1] + 1])))
        hashes, below = [sha("".join(hashes[j] for j in run)) for run in runs], [sum((below[j] for j in run), []) for run in runs]
    return hashes[0], paths


def rows_with_odd_ones() -> list[tuple]:
    rows = [(k, "hot", "en", k, f"Text {k}") for k in range(300)]
    rows += [(1000 + k, f"s{k % 18}", None, 1, "é" * k) for k in range(36)]
    return rows + [(2000, None, None, None, None), (2001, None, "de", 0, ""), (2002, "alone", "fr", 1, "x"), (None, "s1", "en", 1, "no id")]


def test_proofs_match_a_tree_built_by_hand(spark):
    rows = rows_with_odd_ones()
    came = [r[4] if r[0] is None or r[0] % 7 else (r[4] or "").lower() + "!" for r in rows]
    docs = spark.createDataFrame([(*r, "clash", c) for r, c in zip(rows, came)], SCHEMA).repartition(5)
    got = {r.doc_id: tuple(r) for r in manifest.verify_documents(docs, {"text": "came"}).collect()}
    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, s or ""))
    groups = [sorted((k for k, r in enumerate(rows) if r[1] == s), key=lambda k: (rows[k][0] is not None, rows[k][0])) for s in sources]
    trees = [root_and_paths([leaf(*rows[k]) for k in g]) for g in groups]
    root, above = root_and_paths([t[0] for t in trees])
    for group, (subroot, paths), top in zip(groups, trees, above):
        for k, path in zip(group, paths):
            folded = leaf(*rows[k][:4], came[k])
            for before, after in path + top:
                folded = sha(before + folded + after)
            proof = sha("".join(b + a for b, a in path + top))
            assert got[rows[k][0]] == (rows[k][0], leaf(*rows[k]), subroot, root, proof, folded, folded == root)
            assert got[rows[k][0]][-1] == (came[k] == rows[k][4])


def test_repeated_rows_and_no_rows(spark):
    docs = spark.createDataFrame([(1, "a", "en", 1, "x", "", "x")] * 40, SCHEMA)
    got = manifest.verify_documents(docs, {}).collect()
    assert len(got) == 40 and all(r.verified for r in got) and len({r.root for r in got}) == 1
    assert manifest.verify_documents(docs.limit(0), {}).count() == 0
