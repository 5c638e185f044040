"""Zones: connected areas of adjoining hotspot cells, week by week."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hotgrid.functions import cell_index
from hotgrid.operators.hotspots import CELL_WEEKS_SQL, KEY

AXIS_BITS = 20  # a grid row or column number, moved above 0, fits into so many bits
ZONE_COLUMNS = ("week_start", "zone_lat", "zone_lon", "cells", "crime_count", "min_lat", "max_lat", "min_lon", "max_lon")


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node that it can reach, for every node of ``edges``.

    ``edges`` holds both directions of every edge as ``node`` and ``neighbour``.
    Each pass lets a node, and the node that it points to, point to the smallest
    node seen from any neighbour, and then skips one step of every chain of
    pointers. So long chains need few passes: about the logarithm of their
    length. Each pass is checkpointed, which keeps the plan short and lost work
    small; ``spark.checkpoint.dir`` must be set.
    """
    pointers = edges.groupBy("node").agg(F.min("neighbour").alias("least")).select("node", F.least("node", "least").alias("component")).checkpoint()
    while True:
        target = pointers.select(F.col("node").alias("component"), F.col("component").alias("further"))
        ahead = pointers.join(target, "component")
        seen = (edges.join(ahead.select(F.col("node").alias("neighbour"), "further"), "neighbour")
                .groupBy("node").agg(F.min("further").alias("offer")))
        joined = ahead.join(seen, "node")
        offers = joined.select(F.explode(F.array(F.struct("node", F.least("further", "offer").alias("component")),
                                                 F.struct(F.col("component").alias("node"), F.col("offer").alias("component")))).alias("o")).select("o.*")
        after = offers.groupBy("node").agg(F.min("component").alias("component")).join(pointers.withColumnRenamed("component", "before"), "node").checkpoint()
        pointers = after.select("node", F.least("component", "before").alias("component"))
        if not after.where(F.col("component") < F.col("before")).limit(1).count():
            return pointers


def zone_members(cell_weeks: DataFrame, grid_size: float = 0.01) -> DataFrame:
    """Every hotspot cell-week with ``zone``, the number of its zone's south-westernmost cell (by latitude, then longitude).

    Cells adjoin when they share a side or a corner in the same week.
    """
    middle = 1 << (AXIS_BITS - 1)
    lat, lon = (cell_index(c, grid_size).cast("bigint") + middle for c in ("lat_grid", "lon_grid"))
    number = (F.unix_date("week_start").cast("bigint") * (1 << AXIS_BITS) + lat) * (1 << AXIS_BITS) + lon  # sorts by week, latitude, longitude
    hot = cell_weeks.where(F.col("hotspot") == 1).select(*KEY, "crime_count", number.alias("node")).checkpoint()
    steps = F.array(*[F.lit(row * (1 << AXIS_BITS) + column) for row in (-1, 0, 1) for column in (-1, 0, 1) if row or column])
    around = hot.select("node", F.explode(steps).alias("step")).select("node", (F.col("node") + F.col("step")).alias("neighbour"))
    edges = around.join(hot.select(F.col("node").alias("neighbour")), "neighbour", "left_semi").select("node", "neighbour").checkpoint()
    return (hot.join(connected_components(edges), "node", "left")
            .select(*KEY, "crime_count", "node", F.coalesce("component", "node").alias("zone")))


def zone_table(members: DataFrame) -> DataFrame:
    """One row per zone: its first cell, its number of cells, their incidents and its extent."""
    first = F.struct("lat_grid", "lon_grid")
    return members.groupBy("week_start", "zone").agg(
        F.min_by(first, F.col("node")).alias("first"), F.count(F.lit(1)).alias("cells"), F.sum("crime_count").alias("crime_count"),
        F.min("lat_grid").alias("min_lat"), F.max("lat_grid").alias("max_lat"), F.min("lon_grid").alias("min_lon"), F.max("lon_grid").alias("max_lon"),
    ).select("week_start", F.col("first.lat_grid").alias("zone_lat"), F.col("first.lon_grid").alias("zone_lon"), *ZONE_COLUMNS[3:])


HOTSPOT_ZONES_SQL = f"""
WITH RECURSIVE hot AS (
  SELECT week_start, lat_grid, lon_grid, crime_count, row_number() OVER (ORDER BY week_start, lat_grid, lon_grid) AS cell
  FROM ({CELL_WEEKS_SQL}) c WHERE hotspot = 1),
edges AS (
  SELECT a.cell AS a, b.cell AS b FROM hot a JOIN hot b ON a.week_start = b.week_start
  AND round(abs(a.lat_grid - b.lat_grid), 4) <= 0.01 AND round(abs(a.lon_grid - b.lon_grid), 4) <= 0.01),
reached AS (SELECT cell AS a, cell AS b FROM hot UNION SELECT r.a, e.b FROM reached r JOIN edges e ON r.b = e.a),
zones AS (SELECT a AS cell, min(b) AS zone FROM reached GROUP BY a)
SELECT h.week_start, f.lat_grid AS zone_lat, f.lon_grid AS zone_lon, CAST(count(*) AS BIGINT) AS cells, CAST(sum(h.crime_count) AS BIGINT) AS crime_count,
  min(h.lat_grid) AS min_lat, max(h.lat_grid) AS max_lat, min(h.lon_grid) AS min_lon, max(h.lon_grid) AS max_lon
FROM hot h JOIN zones z ON h.cell = z.cell JOIN hot f ON f.cell = z.zone
GROUP BY h.week_start, f.lat_grid, f.lon_grid
"""
