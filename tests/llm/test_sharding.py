"""Rendezvous sharding: shares, stability and slots. Records are made up for the tests."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from hotgrid.llm.sharding import assign_shards, shard_of


def shards(spark, rows, weights):
    return [r[0] for r in spark.range(rows).select(shard_of(["id"], weights)).collect()]


def test_shares_follow_the_weights(spark):
    found = Counter(shards(spark, 40_000, [1, 2, 0, 5]))
    assert found[2] == 0
    for shard, weight in enumerate([1, 2, 0, 5]):
        assert abs(found[shard] - 5000 * weight) < 400


def test_a_new_shard_takes_rows_only_into_itself(spark):
    before, after = shards(spark, 20_000, [1] * 9), shards(spark, 20_000, [1] * 10)
    moved = [b for a, b in zip(before, after) if a != b]
    assert set(moved) == {9} and abs(len(moved) - 2000) < 300


def test_a_heavier_shard_only_gains(spark):
    before, after = shards(spark, 5000, [1, 1, 1]), shards(spark, 5000, [1, 2, 1])
    assert all(a == b or b == 1 for a, b in zip(before, after))


def test_slots_are_gapless_with_a_hot_key_and_clashing_columns(spark):
    rows = spark.range(6000).select(
        F.when(F.col("id") % 3 == 0, 7).when(F.col("id") % 100 == 1, None).otherwise(F.col("id")).alias("doc_id"),
        *[F.col("id").alias(c) for c in ("row", "shard", "slot", "place", "part", "first", "rows", "shift", "a.b")]).repartition(7)
    placed = assign_shards(rows, [1, 1, 1])
    assert placed.columns == ["doc_id", "row", "place", "part", "first", "rows", "shift", "a.b", "shard", "slot"]
    slots, homes = defaultdict(list), defaultdict(set)
    for r in placed.collect():
        slots[r["shard"]].append(r["slot"])
        homes[r["doc_id"]].add(r["shard"])
        assert r["row"] == r["shift"] == r["a.b"]
    assert sum(map(len, slots.values())) == 6000
    assert all(sorted(found) == list(range(len(found))) for found in slots.values())
    assert all(len(home) == 1 for home in homes.values())


def test_empty_table_and_wrong_weights(spark):
    assert assign_shards(spark.createDataFrame([], "doc_id long, text string"), [1, 1]).collect() == []
    for weights in ([], [0, 0], [1, -1]):
        with pytest.raises(ValueError):
            shard_of(["doc_id"], weights)
