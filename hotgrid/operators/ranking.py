"""Gapless numbers over a whole table without sorting it in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def add_position(df: DataFrame, bucket: Column, *order: Column | str, name: str = "position") -> DataFrame:
    """Number the rows 1, 2, ... by ``order``.

    ``bucket`` is a whole number that never falls along ``order`` and has few
    distinct values. Rows are sorted within their bucket only; a running sum
    over the bucket sizes gives the rest.
    """
    rows = df.withColumn("_bucket", bucket)
    sizes = rows.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_size"))
    earlier = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)  # one row per bucket
    before = sizes.select(F.col("_bucket").alias("_of"), F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_before"))
    within = F.row_number().over(Window.partitionBy("_bucket").orderBy(*order))
    return (rows.join(before, F.col("_bucket").eqNullSafe(F.col("_of")))
            .withColumn(name, F.col("_before") + within).drop("_bucket", "_of", "_before"))
