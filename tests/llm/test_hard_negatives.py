"""Hard-negative mining against scoring every pair. Vectors are made up for the tests."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from hotgrid.llm.hard_negatives import AngleIndex, mine_hard_negatives, reference_directions


def brute_force(rows, positives=5, negatives=10):
    rows = [(i, [int(np.floor(256 * np.float64(np.float32(x)))) for x in v], label) for i, v, label in rows
            if i is not None and label is not None and v and None not in v and np.isfinite(v).all()]
    out = []
    for at, (anchor, x, own) in enumerate(rows):
        if anchor % 10 == 0:
            scored = sorted((-sum(a * b for a, b in zip(x, y)), i, label) for j, (i, y, label) in enumerate(rows) if j != at and len(x) == len(y))
            for minus, positive, _ in [s for s in scored if s[2] == own][:positives]:
                fits = [s for s in scored if s[2] != own and 30 * -minus <= 100 * -s[0] <= 90 * -minus][:negatives]
                out += [(anchor, positive, rank, i, -minus, -s) for rank, (s, i, _) in enumerate(fits, 1)]
    return sorted(out)


def mine(spark, rows, **sizes):
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").selectExpr("*", "1 as shard", "2 as low", "3 as row")
    return sorted(tuple(r) for r in mine_hard_negatives(frame, F.col("vec_id") % 10 == 0, **sizes).collect())


def test_equals_brute_force_over_shards_and_blocks(spark):
    rng = np.random.default_rng(4)
    rows = [(i, (v + (i % 4 == 0)).tolist(), int(rng.choice([0, 0, 0, 1, 2, 3]))) for i, v in enumerate(rng.normal(size=(900, 8)).astype(np.float32))]
    rows += [(2001 + i, rows[10][1], i % 2) for i in range(150)]  # many equal vectors
    rows += [(3000, [1e5] * 8, 1), (3001, [1e5] * 8, 1), (3002, [5e4] * 8, 2), (3010, [0.0] * 8, 1), (10, *rows[10][1:])]
    assert mine(spark, rows, shard_rows=200, anchor_rows=40) == brute_force(rows)


def test_unusable_rows_take_no_part(spark):
    rows = [(0, [1.0, 2.0], 1), (1, None, 1), (2, [], 1), (3, [None, 1.0], 1), (4, [float("nan"), 1.0], 2), (None, [1.0, 2.0], 1),
            (5, [1.0, 2.0], None), (6, [1.0, 2.0], 1), (7, [0.5, 1.0], 2), (8, [1.0, 2.0, 3.0], 2)]
    assert mine(spark, rows) == [(0, 6, 1, 7, 256 * 256 * 5, 128 * 256 + 256 * 512)] == brute_force(rows)


def test_empty_table(spark):
    assert mine(spark, []) == []


def test_angle_bounds_hold_and_skip_most_vectors_of_clustered_data():
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(12, 6))
    vectors = np.floor(256 * (centres[rng.integers(12, size=4000)] + rng.normal(size=(4000, 6)) / 20)).astype(np.int64)
    index = AngleIndex(vectors, reference_directions(vectors[:500].astype(float)))
    low, high = index.bounds(vectors[:50])
    overlapping = 0
    for leaf, rows in enumerate(index.leaves):
        scores = vectors[:50] @ vectors[rows].T
        assert (scores >= low[:, leaf, None]).all() and (scores <= high[:, leaf, None]).all()
        overlapping += (high[:, leaf] >= 0.9 * (vectors[:50] ** 2).sum(1)).sum()
    assert overlapping < 0.35 * 50 * len(index.leaves)
