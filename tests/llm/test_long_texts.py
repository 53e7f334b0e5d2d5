"""Texts that are far longer, or repeat far more, than usual ones."""
from __future__ import annotations

import random
import re

from riskline.llm import licenses, secrets, warc

#: Kinds of secrets as the library documents them: pattern, group that holds the secret, least length.
BASE = {"assign": (r"(?i:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", 1, 12), "access": (r"AKIA[A-Z0-9]+", 0, 18), "hex": (r"[0-9a-f]+", 0, 16)}


def test_secrets_match_reading_each_text_with_patterns(spark):
    # All credentials here are made up for the test.
    rng = random.Random(8)
    some = lambda letters, n: "".join(rng.choice(letters) for _ in range(n))
    parts = [lambda: "Token = " + some("abcXYZ019", rng.choice([5, 12, 30])), lambda: "api_key:'" + some("0123456789abcdef", 20) + "'", lambda: "AKIA" + some("ABC123", rng.choice([3, 14, 20])),
             lambda: some("0123456789abcdef", rng.choice([9, 16, 40])), lambda: "🙂 words", lambda: some("abcdEFGH1234_", 28), lambda: "\n"]
    texts = [" ".join(rng.choice(parts)() for _ in range(rng.randrange(12))) for _ in range(150)] + [None, ""]
    texts.append("password=abcdefghijkl " * 100_000)
    rows = secrets.find_secrets(spark, spark.createDataFrame([(k, t, "one") for k, t in enumerate(texts)], "doc_id long, text string, source string")).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row.doc_id] or ""
        found = [(m.start(), k, m.end(), name) for k, (name, (pattern, group, least)) in enumerate(BASE.items()) for m in re.finditer(pattern, text) if len(m[group]) >= least]
        assert row.base_spans == ",".join(f"{name}:{a}:{b}" for a, _, b, name in sorted(found))
        added = [tuple(map(int, s.split(":")[1:])) for s in row.spans.split(",") if s.startswith("owned")]
        mixed = [m.span() for m in re.finditer(r"(?<![A-Za-z0-9_-])[A-Za-z0-9_-]{24,}", text) if re.search(r"\d", m[0]) and re.search("[A-Za-z]", m[0])]
        assert added == [(a, b) for a, b in mixed if not any(x < b and a < y for x, _, y, _ in found)] or row.doc_id == len(texts) - 1


def test_licences_in_a_text_that_repeats_common_words(spark):
    texts = ["the " * 50_000 + "license", "the " * 50_000 + "software is released under the MIT License"]
    found = licenses.find_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: [x.license for x in r.licenses] for r in found} == {0: [], 1: ["MIT"]}


def test_pages_with_parts_and_tags_that_never_end():
    hidden = re.compile(r"(?is)<(script|style|noscript|template|head)\b.*?</\1\s*>|<!--.*?-->")
    rng = random.Random(2)
    for _ in range(500):
        page = "".join(rng.choice(["<script>", "</SCRIPT >", "<style a=b>", "</style>", "<!--", "-->", "x", "<p>", "<header>", "<head>", "</head>"]) for _ in range(rng.randrange(14)))
        assert warc.shown_parts(page) == hidden.sub(" ", page)
    assert warc.plain_text("<p>a</p>" + "<script>" * 100_000) == "a"
    assert warc.plain_text("<p>a</p>" + "<b" * 100_000) == "a\n" + "<b" * 100_000
