"""Benchmark passages against a plain search. Texts are made up for the tests."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from hotgrid.llm import decontaminate
from hotgrid.llm.fm_index import FmIndex


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def test_index_finds_every_place():
    text = np.random.default_rng(2).integers(1, 4, 500)
    patterns = np.array([[0, 1, 2], [1, 1, 1], [0, 0, 3], [3, 2, 1], [9, 9, 9]])
    lengths = np.array([2, 3, 1, 3, 3])
    who, at = FmIndex(text).find(patterns, lengths)
    expected = {(i, p) for i, (row, n) in enumerate(zip(patterns, lengths)) for p in range(len(text) - n + 1) if (text[p : p + n] == row[3 - n :]).all()}
    assert set(zip(who.tolist(), at.tolist())) == expected and len(who) == len(expected)


@pytest.mark.parametrize("block_bytes", [8 << 20, 600])
def test_hits_equal_a_plain_search(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(decontaminate, "BLOCK_BYTES", block_bytes)
    rng = random.Random(3)
    text = lambda n: " ".join(rng.choice("the of A é b c, d. e-f G".split()) for _ in range(n))
    items = [(i, text(rng.choice([0, 2, 9, 10, 11, 30]))) for i in range(30)] + [(99, None), (None, "x"), (5, text(12))]
    docs = [text(rng.randrange(80)) + " zz " + (rng.choice(items)[1] or "") for _ in range(120)] + [None, "", "zz " * 50_000 + text(40)]
    frame = spark.createDataFrame([(i, t, 7) for i, t in enumerate(docs)], "doc_id long, text string, items int").repartition(4)
    found = decontaminate.find_benchmark_passages(frame, spark.createDataFrame(items, "item_id long, text string"))
    for row in found.collect():
        own, hit, which = words(docs[row.doc_id]), set(), set()
        for item, t in items:
            w = words(t) if item is not None else []
            for at in range(max(len(w) - 9, 1) if w else 0):
                window = w[at : at + 10]
                for i in range(len(own) - len(window) + 1):
                    if own[i] == window[0] and own[i : i + len(window)] == window:
                        hit |= set(range(i, i + len(window)))
                        which.add(str(item))
        assert row.n_words == len(own) and row["items"] == sorted(which)
        assert [i for s in row.hit_spans for i in range(s.start, s.end)] == sorted(hit)


@pytest.mark.parametrize("block_bytes", [8 << 20, 10])
def test_cut_removes_only_the_passage(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(decontaminate, "BLOCK_BYTES", block_bytes)
    passage = "one two three four five six seven eight nine ten"
    docs = spark.createDataFrame([(1, f"Keep this. {passage.upper()}! And é this."), (2, "clean  text"), (3, None), (4, passage)], "doc_id long, text string")
    cut = decontaminate.find_benchmark_passages(docs, spark.createDataFrame([(1, passage)], "item_id long, text string"), cut=True)
    assert cut.columns == docs.columns
    assert {r.doc_id: r.text for r in cut.collect()} == {1: "Keep this. And é this.", 2: "clean  text", 3: None, 4: ""}
