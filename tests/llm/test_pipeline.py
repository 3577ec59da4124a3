"""The stages from raw documents to shards, on made-up texts of which some have to go."""

from __future__ import annotations

import corpus_pipeline


def test_stages_drop_what_they_should(spark, scratch):
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    item = "which river flows through the old capital before it reaches the northern sea"
    words = {"en": ["the", "and", "with", "house", "which", "river"], "de": ["der", "und", "nicht", "haus", "auch", "fluss"]}
    texts = {i: " ".join(f"{w}{'xyz'[i * k % 3]} {w}" for k, w in enumerate(words["en" if i % 2 else "de"] * 4)) + f" {i} q{i * 7919}" * 9 for i in range(40)}
    texts |= {40: texts[1], 41: texts[1] + " end", 42: f"{texts[3][:90]} {item} {texts[5][-90:]}", 43: "", 44: None, 45: "123 456"}
    rows = [(i, t, "en" if i % 2 else "de", "a" if i % 3 else "b", len(t or "")) for i, t in texts.items()]
    spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    found = corpus_pipeline.run(spark, scratch)
    assert set(found.columns) >= set(schema.replace(",", "").split()[::2])
    kept = {r.doc_id: r.text for r in found.collect()}
    assert kept.keys().isdisjoint({40, 41, 42, 43, 44, 45}) and 1 in kept
    assert all(texts[i] == t for i, t in kept.items()) and len(kept) >= 30
