"""The corpus pipeline from end to end, on tables that the test writes."""

from __future__ import annotations

import random

import corpus_pipeline


def test_pipeline_keeps_clean_documents_and_drops_the_rest(spark, scratch):
    rng = random.Random(1)
    common = ["the", "of", "and", "to", "in", "a"]

    def prose(n):
        return " ".join(rng.choice(common) if rng.random() < 0.4 else f"w{rng.randrange(5000)}" for _ in range(n))

    clean = [prose(120) for _ in range(60)]
    item = prose(40)
    rows = [(i, t) for i, t in enumerate(clean)]
    rows += [(100, clean[5]), (101, clean[6] + " end"), (102, "$$ ## " * 60), (103, f"{prose(50)} {item} {prose(50)}"), (104, None)]
    docs = [(i, t, "en", f"s{i % 3}", len(t or "")) for i, t in rows]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame(docs, schema).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    result = corpus_pipeline.run(spark, scratch)
    assert sorted(r.doc_id for r in result.collect()) == list(range(60))
    assert result.columns[:5] == ["doc_id", "text", "lang", "source", "n_chars"]


def test_near_copies_and_leaks_are_told_apart_by_row(spark, scratch):
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    text = " ".join(f"w{i}" for i in range(60))
    leak = " ".join(f"q{i}" for i in range(30))
    rows = [(None, text), (None, text), (3, text), (3, text), (5, "other words " * 9), (None, leak), (None, None)]
    docs = spark.createDataFrame([(i, t, None, None, None) for i, t in rows], schema)
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    kept = corpus_pipeline.near_duplicates(spark, docs, scratch)
    assert sorted(((r.doc_id, r.text) for r in kept.collect()), key=str) == sorted({(3, text), *rows[4:]}, key=str)
    clean = corpus_pipeline.benchmark_decontamination(spark, docs, scratch)
    assert sorted(((r.doc_id, r.text) for r in clean.collect()), key=str) == sorted([*rows[:5], rows[6]], key=str)
    for stage in (corpus_pipeline.near_duplicates, corpus_pipeline.benchmark_decontamination):
        assert stage(spark, docs.limit(0), scratch).collect() == []
