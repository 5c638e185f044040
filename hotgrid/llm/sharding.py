"""Places records in weighted shards by rendezvous hashing, and numbers the records of every shard.

Every shard draws a number for a record's key, and the shard with the best draw
takes the record. Draws depend on nothing but the key and the shard, so a new
shard takes records only into itself, and a removed one frees only its own.
Everything is a column expression, so the work stays inside Spark's own engine.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hotgrid.llm.stages import written

ROWS_PER_TASK = 2**33  # monotonically_increasing_id numbers the rows of each task below this


def shard_of(key: Sequence[str | Column], weights: Sequence[float]) -> Column:
    """The shard, from 0, that takes the record with this key.

    A shard's share of the keys is its weight over the sum of weights, so a
    weight of 0 takes none. Equal keys meet in one shard; null counts as a value.
    """
    if not any(w > 0 for w in weights) or any(w < 0 for w in weights):
        raise ValueError("weights must not be negative, and one must be positive")
    record = F.xxhash64(*key)
    # An exponential waiting time of rate `weight`: the first of several comes from each shard in proportion to its weight.
    waits = [F.struct((-F.log((F.shiftrightunsigned(F.xxhash64(record, F.lit(shard)), 11) + 0.5) / float(2**53)) / float(weight)).alias("wait"),
                      F.lit(shard).alias("shard")) for shard, weight in enumerate(weights) if weight > 0]
    return (F.least(*waits) if len(waits) > 1 else waits[0])["shard"]


def assign_shards(records: DataFrame, weights: Sequence[float], key: Sequence[str] = ("doc_id",)) -> DataFrame:
    """Adds ``shard`` and ``slot``, the record's place in its shard, gapless from 0.

    The key alone decides the shard: repeated rows share it and take slots of
    their own, and so do all rows whose key is null. Slots follow the input's
    partitions and, within each, the key; they may differ between runs. Columns
    named ``shard`` or ``slot`` are replaced, all others kept. An empty table
    gives an empty result. ``spark.checkpoint.dir`` must be set.
    """
    kept = [c for c in records.columns if c not in ("shard", "slot")]
    row = F.struct(*[records[f"`{c}`"] for c in kept])
    # A shard's rows in one task are neighbours after a local sort, so no shard is ever gathered in one place.
    placed = written(records.select(row.alias("row"), shard_of([records[f"`{c}`"] for c in key], weights).alias("shard"))
                     .sortWithinPartitions("shard", *[F.col("row")[c] for c in key])
                     .withColumn("place", F.monotonically_increasing_id())
                     .withColumn("part", F.floor(F.col("place") / ROWS_PER_TASK)))
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per task
    runs = written(placed.groupBy("shard", "part").agg(F.min("place").alias("first"), F.count("*").alias("rows"))
                   .select("shard", "part", (F.coalesce(F.sum("rows").over(before), F.lit(0)) - F.col("first")).alias("shift")))
    return placed.join(runs, ["shard", "part"]).select("row.*", "shard", (F.col("place") + F.col("shift")).alias("slot"))
