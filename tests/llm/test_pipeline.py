"""The pipeline's stages on texts that are made up for the tests."""

from __future__ import annotations

import random

import corpus_pipeline


def test_every_stage_takes_effect_and_keeps_clean_documents(spark, scratch):
    rng = random.Random(12)
    text = lambda n: " ".join("".join(rng.choice("abcdefg") for _ in range(rng.randrange(2, 8))) for _ in range(n))
    good = [text(rng.randrange(20, 300)) for _ in range(200)]
    bad = [text(60).replace(" ", "## ") for _ in range(100)]
    leak = text(12)
    extra = [good[0], good[1] + " end", f"{good[2][:50]} {leak} {text(30)}", f"{text(40)} me@example.org {text(20)}", None, ""]
    rows = [(i, t, None, "s", len(t or "")) for i, t in enumerate(good + bad + extra)]
    clashing = ["quality_score", "pii_spans", "_text", "_email", "copies", "component_id", "others", "hit_spans", "_found_items"]
    (spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
     .selectExpr("*", *[f"doc_id as {name}" for name in clashing]).write.parquet(f"{scratch}/documents.parquet"))
    spark.createDataFrame([(i, int(i < 200)) for i in range(300)], "doc_id long, quality int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    docs, kept = spark.read.parquet(f"{scratch}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        columns = docs.columns
        docs = corpus_pipeline.written(stage(spark, docs, scratch))
        assert docs.columns == columns
        kept[name] = {r.doc_id: r for r in docs.collect()}
    assert len(set(range(200)) & set(kept["quality"])) >= 195 and len(set(range(200, 300)) & set(kept["quality"])) <= 5
    assert not {300, 301} & set(kept["near duplicates"]) and {2, 302, 303} <= set(kept["near duplicates"])
    assert all(r[name] == r.doc_id for rows in kept.values() for r in rows.values() for name in clashing)
    assert leak not in kept["benchmark passages"][302].text
    final = kept["personal data"]
    assert "[EMAIL]" in final[303].text and len(final[303].text) == final[303].n_chars
    assert all(final[i].text == good[i] for i in final if i < 200)
    assert {r.doc_id for r in corpus_pipeline.run(spark, scratch).collect()} == set(final)
