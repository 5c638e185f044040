"""Ranked search against scoring every document with plain Python. Texts are made up for the tests."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from hotgrid.llm import lexical_search
from hotgrid.llm.lexical_search import search_documents


def terms(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lowered)


def brute_force(docs, items, k):
    docs = [(i, Counter(terms(text))) for i, text in docs if i is not None]
    count, total = sum(bool(d) for _, d in docs), sum(sum(d.values()) for _, d in docs)
    df = Counter(t for _, d in docs for t in d)
    out = []
    for item, text in items:
        scored = []
        for i, held in docs:
            if held:
                m = 75 + 25 * sum(held.values()) * count // total
                score = sum(math.floor(1000 * math.log((2 * count + 2) / (2 * df[t] + 1))) * (10**9 * held[t] // (1000 * held[t] + 12 * m)) for t in terms(text))
                scored += [(-score, i)] * (score > 0)
        out += [(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(scored)[:k], 1)]
    return sorted(out, key=repr)


def search(spark, docs, items, k=20):
    docs = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "1 as term", "2 as item_row", "3 as block")
    found = search_documents(docs, spark.createDataFrame(items, "item_id long, text string"), k)
    return sorted((tuple(r) for r in found.collect()), key=repr)


@pytest.mark.parametrize("block_docs", [40, 65_536])
def test_equals_brute_force(spark, monkeypatch, block_docs):
    monkeypatch.setattr(lexical_search, "BLOCK_DOCS", block_docs)
    monkeypatch.setattr(lexical_search, "ITEMS_PER_PART", 5)
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(300)] + ["É", "naïve", "Zoo", "zoo", "日本"]
    weights = [1 / (i + 1) for i in range(len(vocabulary))]
    text = lambda n: rng.choice([" ", ", ", "-"]).join(rng.choices(vocabulary, weights, k=n))
    docs = [(i, text(rng.choice([1, 5, 60, 300]))) for i in range(700)]
    docs += [(1000 + i, docs[5][1]) for i in range(60)] + [(5, docs[5][1]), (None, "w1 w2"), (2000, None), (2001, ""), (2002, " ,. "), (2003, "w7 " * 60_000)]
    items = [(i, text(12)) for i in range(15)] + [(3, "w250 w250 zoo"), (None, "w9"), (90, None), (91, ""), (92, "unheard of")]
    assert search(spark, docs, items) == brute_force(docs, items, 20)


def test_empty_tables(spark):
    assert search(spark, [], [(1, "a")]) == []
    assert search(spark, [(1, "a")], []) == []
