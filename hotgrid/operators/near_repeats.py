"""Near repeats: do incidents make further ones nearby more likely in the days that follow?

Pairs of incidents are counted from daily totals per cell, never listed. A
cell's total for one day times its total for a later day is the number of pairs
between those days, so the work grows with the number of active cell-days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hotgrid.functions import cell_index
from hotgrid.operators.hotspots import BINNED_INCIDENTS_SQL

SAME_CELL, NEXT_CELL = 0, 1
WHOLE = "decimal(38,0)"  # numbers of pairs outgrow 64 bits long before the incidents do


def cell_days(binned: DataFrame, grid_size: float = 0.01) -> DataFrame:
    """Dated incidents per cell and day: ``lat_index``, ``lon_index``, ``day`` (since 1970) and ``incidents``."""
    return (binned.where(F.col("week_start").isNotNull())
            .groupBy(cell_index("lat_grid", grid_size).alias("lat_index"), cell_index("lon_grid", grid_size).alias("lon_index"),
                     F.unix_date(F.to_date("date_occ")).alias("day"))
            .agg(F.count(F.lit(1)).alias("incidents")))


def _pairs_within(count: str) -> Column:
    n = F.col(count).cast(WHOLE)
    return n * (n - 1) / 2


def with_surroundings(totals: DataFrame, *time: str) -> DataFrame:
    """Every cell's ``own`` incidents and those ``near`` it, in its up to eight neighbours; per value of ``time``."""
    steps = F.array(*[F.struct(F.lit(lat).alias("lat"), F.lit(lon).alias("lon")) for lat in (-1, 0, 1) for lon in (-1, 0, 1)])
    here = (F.col("step.lat") == 0) & (F.col("step.lon") == 0)
    return (totals.withColumn("step", F.explode(steps))
            .groupBy((F.col("lat_index") + F.col("step.lat")).alias("lat_index"), (F.col("lon_index") + F.col("step.lon")).alias("lon_index"), *time)
            .agg(F.sum(F.when(here, F.col("incidents")).otherwise(0)).alias("own"), F.sum(F.when(here, 0).otherwise(F.col("incidents"))).alias("near")))


def near_repeats(totals: DataFrame, max_lag: int = 28) -> DataFrame:
    """Pairs of incidents by ring and lag, beside the number expected if place and time had nothing to do with each other.

    ``totals`` comes from :func:`cell_days`. Ring 0 is the same cell, ring 1 an
    adjoining one. ``lag_days`` is the time between the two incidents of a pair.
    ``ratio`` above 1 says that incidents follow each other more often than
    expected. A ring and lag without pairs keeps its row.
    """
    # Each cell-day meets the days up to max_lag after it in its own cell, where the neighbours' counts lie as well.
    ahead = Window.partitionBy("lat_index", "lon_index").orderBy("day").rangeBetween(0, max_lag)
    later = (with_surroundings(totals, "day").withColumn("later", F.collect_list(F.struct("day", "own", "near")).over(ahead))
             .where(F.col("own") > 0).select("day", "own", F.explode("later").alias("later"))
             .select((F.col("later.day") - F.col("day")).alias("lag_days"), F.col("own").cast(WHOLE).alias("own"),
                     F.col("later.own").alias("same"), F.col("later.near").alias("next")))
    # On one day, a cell's own pairs are those within its total, and a pair of neighbours is seen from both sides.
    once = F.when(F.col("lag_days") == 0, 2).otherwise(1)
    same = F.when(F.col("lag_days") == 0, _pairs_within("own")).otherwise(F.col("own") * F.col("same"))
    by_lag = later.groupBy("lag_days").agg(F.sum(same).alias("same"), F.sum(F.col("own") * F.col("next") / once).alias("next"))
    observed = by_lag.select("lag_days", F.explode(F.create_map(F.lit(SAME_CELL), "same", F.lit(NEXT_CELL), "next")).alias("ring", "pairs"))

    per_ring = (with_surroundings(totals).where(F.col("own") > 0)
                .agg(F.sum(_pairs_within("own")).alias("same"), F.sum(F.col("own").cast(WHOLE) * F.col("near") / 2).alias("next"), F.sum("own").alias("n")))
    ring_totals = per_ring.select(_pairs_within("n").alias("all_pairs"),
                                  F.explode(F.create_map(F.lit(SAME_CELL), "same", F.lit(NEXT_CELL), "next")).alias("ring", "ring_pairs"))
    days = totals.groupBy("day").agg(F.sum("incidents").alias("incidents"))
    after = days.select(F.col("day").alias("later_day"), F.col("incidents").alias("later_incidents"))
    lag_totals = (days.withColumn("lag_days", F.explode(F.sequence(F.lit(0), F.lit(max_lag))))
                  .join(after, F.col("day") + F.col("lag_days") == F.col("later_day"))
                  .groupBy("lag_days").agg(F.sum(F.when(F.col("lag_days") == 0, _pairs_within("incidents"))
                                                 .otherwise(F.col("incidents").cast(WHOLE) * F.col("later_incidents"))).alias("lag_pairs")))
    expected = F.coalesce(F.try_divide(F.col("ring_pairs").cast("double") * F.col("lag_pairs").cast("double"), F.col("all_pairs").cast("double")), F.lit(0.0))
    spark = totals.sparkSession
    rows = spark.range(max_lag + 1).select(F.col("id").cast("int").alias("lag_days"), F.explode(F.array(F.lit(SAME_CELL), F.lit(NEXT_CELL))).alias("ring"))
    return (rows.join(observed, ["ring", "lag_days"], "left").join(ring_totals, "ring", "left").join(lag_totals, "lag_days", "left")
            .select("ring", "lag_days", F.coalesce("pairs", F.lit(0)).cast("bigint").alias("pairs"), expected.alias("expected"))
            .withColumn("ratio", F.try_divide(F.col("pairs").cast("double"), "expected")))


NEAR_REPEATS_SQL = f"""
WITH rows AS (
  SELECT row_number() OVER () AS n, CAST(date_occ AS DATE) AS day, lat_grid, lon_grid
  FROM ({BINNED_INCIDENTS_SQL}) b WHERE week_start IS NOT NULL),
pairs AS (
  SELECT abs(date_diff('day', a.day, b.day)) AS lag,
    CASE WHEN a.lat_grid = b.lat_grid AND a.lon_grid = b.lon_grid THEN 0
         WHEN round(abs(a.lat_grid - b.lat_grid), 4) <= 0.01 AND round(abs(a.lon_grid - b.lon_grid), 4) <= 0.01 THEN 1 END AS ring
  FROM rows a JOIN rows b ON a.n < b.n),
counted AS (SELECT lag, ring, count(*) AS n FROM pairs GROUP BY lag, ring),
slots AS (SELECT r.ring, l.lag FROM (VALUES (0), (1)) r(ring), range(0, 29) l(lag)),
figures AS (
  SELECT s.ring, s.lag,
    coalesce((SELECT sum(n) FROM counted c WHERE c.ring = s.ring AND c.lag = s.lag), 0) AS pairs,
    coalesce(CAST((SELECT sum(n) FROM counted c WHERE c.ring = s.ring) AS DOUBLE)
      * CAST((SELECT sum(n) FROM counted c WHERE c.lag = s.lag) AS DOUBLE) / (SELECT sum(n) FROM counted), 0) AS expected
  FROM slots s)
SELECT CAST(ring AS INT) AS ring, CAST(lag AS INT) AS lag_days, CAST(pairs AS BIGINT) AS pairs, CAST(expected AS DOUBLE) AS expected,
  pairs / nullif(expected, 0) AS ratio
FROM figures
"""
