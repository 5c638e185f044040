"""Top-k search against scoring every pair. Vectors are made up for the tests."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from hotgrid.llm.topk_search import top_k_search


def brute_force(rows, k):
    usable = [(i, np.floor(np.array(v, float) * 64).astype(int)) for i, v in rows
              if i is not None and v and None not in v and np.isfinite(v).all()]
    out = set()
    for at, (query, x) in enumerate(usable):
        if query % 5 == 0:
            scored = sorted((-int(x @ y), other) for j, (other, y) in enumerate(usable) if j != at)[:k]
            out |= {(query, rank, other, -score) for rank, (score, other) in enumerate(scored, 1)}
    return out


def search(spark, rows, k, **sizes):
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>").withColumn("row", F.lit("x"))
    return {tuple(r) for r in top_k_search(frame, F.col("vec_id") % 5 == 0, k, **sizes).collect()}


def test_equals_brute_force_over_shards_and_blocks(spark):
    rng = np.random.default_rng(1)
    rows = [(i, np.round(v * 4, 1).astype(np.float32).tolist()) for i, v in enumerate(rng.normal(size=(1500, 6)))]
    rows += [(2000 + i, rows[5][1]) for i in range(600)]  # many equal vectors
    assert search(spark, rows, 20, shard_rows=500, query_rows=200) == brute_force(rows, 20)


def test_unusable_rows_take_no_part(spark):
    rows = [(0, [1.0, 2.0]), (1, None), (2, []), (3, [None, 1.0]), (4, [float("nan"), 1.0]), (5, [float("inf"), 0.0]), (None, [1.0, 1.0]), (6, [0.5, 0.5])]
    assert search(spark, rows, 3) == {(0, 1, 6, 64 * 32 + 128 * 32)}


def test_empty_table(spark):
    assert search(spark, [], 3) == set()


def test_very_large_components_are_scored_exactly(spark):
    rng = np.random.default_rng(2)
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(rng.integers(-(10**6), 10**6, (300, 5)) * rng.choice([1, 10], (300, 1)))]
    rows += [(1000, [5000.0, 1.0, 0.0, 0.0, 0.0]), (1001, [9000.0, 1.0, 0.0, 0.0, 0.0])]
    assert search(spark, rows, 7, shard_rows=80) == {(q, r, i, int(s)) for q, r, i, s in brute_force([(i, np.array(v).tolist()) for i, v in rows], 7)}
