"""The whole pipeline over small tables that the test builds."""
from __future__ import annotations

import random

import corpus_pipeline

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def write_tables(spark, folder, docs, labels, items):
    spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in docs], DOCUMENTS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame(items, "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")


def test_each_stage_drops_what_it_is_for_and_keeps_the_rest(spark, tmp_path):
    rng = random.Random(6)
    text = lambda n=60: " ".join(f"word{rng.randrange(5000)}" for _ in range(n))
    clean = {i: text() for i in range(300)}
    # Harmless made-up words stand for insults.
    toxic = {1000 + i: f"{text(20)} grubnock snarfwit {text(20)}" for i in range(100)}
    copies = {2000 + i: clean[i] for i in range(20)}
    near = {3000 + i: clean[20 + i] + " ending" for i in range(20)}
    items = [(f"i{k}", text(30)) for k in range(5)]
    leaks = {4000 + k: f"{text()} {item} {text()}" for k, (_, item) in enumerate(items)}
    odd = {5000: None, 5001: "", 5002: "word " * 20_000}
    docs = [*(clean | toxic | copies | near | leaks | odd).items()]
    write_tables(spark, tmp_path / "in", docs, [(i, 1, int(i in toxic)) for i in (clean | toxic)], items)
    packed = corpus_pipeline.run(spark, str(tmp_path / "in"))
    # Of the texts without words, which are equal, one stays.
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == {*clean, 5000, 5002}


def test_empty_tables(spark, tmp_path):
    write_tables(spark, tmp_path / "in", [], [], [])
    assert corpus_pipeline.run(spark, str(tmp_path / "in")).count() == 0
