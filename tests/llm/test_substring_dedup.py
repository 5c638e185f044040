"""Passage removal against comparing all windows. Texts are made up for the tests."""

from __future__ import annotations

import hashlib
import random

import pytest

from hotgrid.llm import stages
from hotgrid.llm.substring_dedup import COVERS, remove_repeats


def brute_force(docs, size):
    first = {}
    for doc, text in docs:
        words = (text or "").split()
        for i in range(len(words) - size + 1):
            if doc is not None:
                window = tuple(words[i : i + size])
                first[window] = min(first.get(window, doc), doc)
    out = []
    for doc, text in docs:
        words = (text or "").split()
        gone = {j for i in range(len(words) - size + 1) if doc is not None and first[tuple(words[i : i + size])] < doc for j in range(i, i + size)}
        kept = " ".join(w for i, w in enumerate(words) if i not in gone)
        out.append((doc, len(words), len(gone), hashlib.sha256(kept.encode()).hexdigest(), kept))
    return sorted(out, key=str)


@pytest.mark.parametrize("period", COVERS)
def test_covers_hold_every_shift(period):
    assert {(a - b) % period for a in COVERS[period] for b in COVERS[period]} == set(range(period))


@pytest.mark.parametrize("size, broadcast_bytes", [(50, 2_000_000), (12, 0)])
def test_equals_comparing_all_windows(spark, monkeypatch, size, broadcast_bytes):
    monkeypatch.setattr(stages, "BROADCAST_BYTES", broadcast_bytes)
    rng = random.Random(4)
    text = lambda n: [rng.choice("abcdefghé") * rng.randrange(1, 4) for _ in range(n)]
    shared = [text(n) for n in (size - 1, size, size + 1, 2 * size, 200)]
    docs = []
    for i in rng.sample(range(400), 150):
        parts = [text(rng.randrange(40))]
        for _ in range(rng.randrange(4)):
            passage = rng.choice(shared)
            parts += [passage[rng.randrange(3) :], text(rng.randrange(3))]
        docs.append((i, "  ".join(w for p in parts for w in p)))
    docs += [docs[7], (500, docs[3][1]), (501, docs[3][1]), (None, docs[3][1]), (502, None), (503, ""), (504, "a " * 300), (505, "a " * 200)]
    frame = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, start int").repartition(5)
    assert sorted((tuple(r) for r in remove_repeats(frame, size).collect()), key=str) == brute_force(docs, size)


def test_empty_table(spark):
    assert remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0
