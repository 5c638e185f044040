"""Near duplicates against comparing all pairs. Texts are made up for the tests."""

from __future__ import annotations

import random

import numpy as np
import pytest

from hotgrid.llm import jaccard_join
from hotgrid.llm.components import connected_components


def brute_force(docs, k, percent):
    sets = []
    for _, text in docs:
        words = (text or "").lower().split()
        sets.append({tuple(words[i : i + k]) for i in range(max(len(words) - k + 1, 1))} if words else set())
    group = list(range(len(docs)))

    def find(i):
        while group[i] != i:
            i = group[i]
        return i

    for i in range(len(docs)):
        for j in range(i):
            if None not in (docs[i][0], docs[j][0]) and sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                group[find(i)] = find(j)
    least = {}
    for i, (doc, _) in enumerate(docs):
        if doc is not None:
            least[find(i)] = min(doc, least.get(find(i), doc))
    return sorted(((doc, len(s), None if doc is None else least[find(i)] if s else doc) for i, ((doc, _), s) in enumerate(zip(docs, sets))), key=str)


@pytest.mark.parametrize("k, seed", [(5, 1), (1, 2), (2, 3)])
def test_equals_comparing_all_pairs(spark, k, seed):
    rng = random.Random(seed)
    text = lambda n: [rng.choice("abcdefgh") + str(rng.randrange(40)) for _ in range(n)]
    line = text(30)  # stands in many texts
    bases = [text(n) + line * (n % 2) for n in (1, 3, 5, 7, 9, 12, 20, 21, 33, 64, 65, 130, 400, 401, 560, 1040)]
    docs = []
    for i in rng.sample(range(2000), 420):
        words = list(rng.choice(bases))
        for _ in range(rng.randrange(1 + len(words) // 12 + 1)):
            at = rng.randrange(len(words) + 1)
            words[at : at + rng.randrange(3)] = text(rng.randrange(3))
        docs.append((i, " ".join(words)))
    docs += [docs[0], (3000, docs[1][1].upper()), (3001, None), (3002, ""), (3003, " "), (None, docs[2][1]), (3004, "a " * 3000)]
    frame = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, n int").repartition(4)
    got = sorted((tuple(r) for r in jaccard_join.near_duplicates(frame, k).collect()), key=str)
    assert got == brute_force(docs, k, 80)


def test_similar_sets_always_share_a_key():
    rng = np.random.default_rng(9)
    for trial in range(3000):
        size = int(rng.integers(1, 400 if trial % 3 else 20))
        base = rng.integers(0, 2**63, 2 * size + 2, dtype=np.uint64)
        keep = int(rng.integers(int(size * 0.78), size + 1))
        a, b = np.unique(base[:size]), np.unique(np.concatenate([base[:keep], base[size : size + int(rng.integers(0, size // 4 + 1))]]))
        common = len(np.intersect1d(a, b))
        if 100 * common >= 80 * len(np.union1d(a, b)) and not np.array_equal(a, b):
            segments = jaccard_join.Segments(80, base[:: 1 + trial % 5])
            assert np.intersect1d(segments.keys(a), segments.keys(b)).size


def test_components_of_a_long_chain(spark):
    edges = [(i, i + 1) for i in range(0, 60)] + [(100, i) for i in range(101, 120)] + [(7, 7)]
    rows = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {r.node: r.component for r in rows} == {**dict.fromkeys(range(61), 0), **dict.fromkeys(range(100, 120), 100)}


def test_empty_table(spark):
    assert jaccard_join.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_a_common_passage_alone_makes_few_candidates(spark, monkeypatch):
    compared = []
    verify = jaccard_join._verify
    monkeypatch.setattr(jaccard_join, "_verify", lambda docs, pairs, *rest: compared.append(pairs.count()) or verify(docs, pairs, *rest))
    rng = random.Random(8)
    word = lambda: rng.choice("abcdefgh") + str(rng.randrange(10**6))
    passage = [word() for _ in range(400)]
    texts = [" ".join([word() for _ in range(rng.choice([150, 700]))] + passage) for _ in range(400)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert all(r.doc_id == r.component_id for r in jaccard_join.near_duplicates(docs).collect())
    assert sum(compared) <= 2 * len(texts)  # there are 79,800 pairs


def test_frequent_shingles_are_counted_over_all_documents(spark):
    texts = [f"w{i} x{i}" + " a b" * (i % 500 == 0) + " c d" * (i % 530 == 0) for i in range(9000)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    data = np.frombuffer(b"a b", np.uint8)
    expected = next(jaccard_join.shingle_sets(data, np.array([0, 3]), 2))
    assert jaccard_join._frequent_shingles(docs, 2, 18).tolist() == expected.tolist()  # "a b" stands in 18 texts, "c d" in 17


def test_dropping_near_duplicates_keeps_rows_and_columns_of_any_name(spark):
    text = " ".join(map(str, range(50)))
    rows = [(3, text, 1), (2, text + " 50", 2), (2, text + " 50", 2), (2, "another text", 3), (5, None, 4), (6, "", 5), (None, text, 6), (None, text, 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, copies int").selectExpr("*", "1 as _copies", "2 as component_id", "3 as `a.b`")
    kept = jaccard_join.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.copies for r in kept.collect()) == [2, 3, 4, 5, 6, 7]


def test_counters_of_small_tasks_take_little_room():
    counts = np.zeros(jaccard_join.COUNTERS, np.int32)
    counts[:: 100] = 3
    assert sum(map(len, jaccard_join._packed(counts))) < counts.nbytes / 50
