"""Near and exact duplicates against brute force, on rows with nulls, repeats and clashing column names."""
from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

from riskline.llm import exact_dedup, shingle_join

SCHEMA = "doc_id long, text string, n long, key string, component long, group_size string"


def documents(spark, rows):
    return spark.createDataFrame([(i, t, 1, "k", None, "g") for i, t in rows], SCHEMA)


def varied_texts() -> list[tuple[int, str | None]]:
    """Families of edited copies, some at the edge of the threshold, and odd texts."""
    rng, texts = random.Random(5), []
    for size in (3, 6, 12, 40, 90, 300):
        for _ in range(6):
            base = [f"w{rng.randrange(500)}" for _ in range(size)]
            for edits in (0, 0, 1, 1, 2, 3, 5, 8):
                words = list(base)
                for _ in range(edits):
                    words[rng.randrange(size)] = f"x{rng.randrange(500)}"
                texts.append((" " if edits % 2 else "\n\t").join(words).upper() if edits == 1 else " ".join(words))
    texts += [None, None, "", " \n ", "one", "ONE", "one two", "long " * 5000, "long " * 6000]
    rng.shuffle(texts)
    return [(3 * k + 1, t) for k, t in enumerate(texts)]


def shingles(text: str | None) -> set[tuple[str, ...]]:
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicates_match_comparing_all_pairs(spark):
    rows = varied_texts()
    sets, parent = {i: shingles(t) for i, t in rows}, {i: i for i, _ in rows}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a in sets:
        for b in sets:
            if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((root(a), root(b)))
                parent[high] = low
    want = {(i, len(s), root(i)) for i, s in sets.items()}
    docs = documents(spark, rows)
    assert {tuple(r) for r in shingle_join.near_duplicates(spark, docs).collect()} == want
    kept = shingle_join.keep_one_of_each(spark, docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(i for i, _, c in want if i == c)


def test_near_duplicates_of_nothing_and_of_repeated_rows(spark):
    assert shingle_join.near_duplicates(spark, documents(spark, [])).count() == 0
    repeated = documents(spark, [(4, "a b c d e f")] * 2 + [(None, "a b c d e f"), (9, None)])
    found = sorted(map(tuple, shingle_join.near_duplicates(spark, repeated).collect()), key=str)
    assert found == [(4, 2, 4), (4, 2, 4), (9, 0, 9), (None, 2, 4)]


def test_exact_duplicates_match_grouping_by_text(spark):
    rows = [(k, t) for k, t in enumerate(["a  b", "a\n\tb", "a b ", None, "", " ", "é", "A b"] + ["hot copy"] * 60 + [f"own {k}" for k in range(30)])]
    plain, groups = {i: re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for i, t in rows}, defaultdict(list)
    for i, t in plain.items():
        groups[t].append(i)
    want = {(i, min(groups[t]), len(groups[t]), i == min(groups[t]), hashlib.sha256(t.encode()).hexdigest()) for i, t in plain.items()}
    docs = documents(spark, rows)
    assert {tuple(r) for r in exact_dedup.exact_duplicates(spark, docs).collect()} == want
    assert sorted(r.doc_id for r in exact_dedup.drop_copies(spark, docs).collect()) == sorted(map(min, groups.values()))
    # Whatever the sketch finds frequent, the result is the same.
    digests = docs.select("doc_id", exact_dedup.text_digest(docs["text"]).alias("text_sha256"))
    assert {tuple(r) for r in exact_dedup.group_copies(digests, frequent=1, counters=16).collect()} == want


def test_exact_duplicates_of_an_empty_table(spark):
    assert exact_dedup.exact_duplicates(spark, documents(spark, [])).count() == 0
