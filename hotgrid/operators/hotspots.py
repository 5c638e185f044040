"""Space-time binning, cell-week counts and percentile hotspot labels.

The count is a hash aggregate with map-side partial aggregation, so a cell
that holds a large share of all lines costs one partial row per task rather
than a skewed shuffle. The threshold is a scalar subquery over the counts:
no cross join, and the subquery reuses the counts' shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hotgrid.functions import grid_floor, week_label, week_start
from hotgrid.operators.clean import CLEANED_COLUMNS, CLEANED_INCIDENTS_SQL

KEY = ("week_start", "lat_grid", "lon_grid")
CELL = ("lat_grid", "lon_grid")
CELL_WEEK_COLUMNS = ("week_start", "week", "lat_grid", "lon_grid", "crime_count", "threshold", "hotspot")
LABELLED_COLUMNS = CLEANED_COLUMNS + ("week_start", "week", "lat_grid", "lon_grid", "crime_count", "hotspot")


def assign_week(df: DataFrame, ts_col: str = "date_occ") -> DataFrame:
    """Add ``week_start`` (Monday) and the ``week`` label; null when undated."""
    return df.withColumn("week_start", week_start(F.col(ts_col))).withColumn("week", week_label(F.col("week_start")))


def parse_week_label(df: DataFrame, label_col: str = "week") -> DataFrame:
    """Recover ``week_start`` from a ``start/end`` week label; null if no real ``yyyy-MM-dd`` date stands before the slash."""
    label = F.col(label_col)
    return df.withColumn("week_start", F.when(label.rlike(r"^\d{4}-\d{2}-\d{2}/"), F.substring_index(label, "/", 1).try_cast("date")))


def assign_grid(df: DataFrame, size: float = 0.01) -> DataFrame:
    """Add ``lat_grid`` and ``lon_grid``, the corner of the grid square."""
    return df.withColumns({"lat_grid": grid_floor(F.col("lat"), size), "lon_grid": grid_floor(F.col("lon"), size)})


def bin_incidents(cleaned: DataFrame, size: float = 0.01) -> DataFrame:
    return assign_grid(assign_week(cleaned), size)


def cell_week_counts(binned: DataFrame) -> DataFrame:
    """Dated incidents per (week_start, lat_grid, lon_grid); repeated lines count."""
    return (binned.where(F.col("week_start").isNotNull())
            .groupBy(*KEY).agg(F.count(F.lit(1)).alias("crime_count")))


def hotspot_threshold(counts: DataFrame, q: float = 0.75) -> Column:
    """Exact, linearly interpolated ``q`` quantile of ``crime_count``, as a scalar subquery."""
    return counts.select(F.percentile("crime_count", q)).scalar()


def label_hotspots(counts: DataFrame, q: float = 0.75, threshold: float | None = None) -> DataFrame:
    """Add ``week``, ``threshold`` and ``hotspot`` (count at or above the threshold).

    Pass ``threshold`` to label against a value frozen from an earlier run.
    Other columns of ``counts`` are kept.
    """
    value = F.lit(float(threshold)) if threshold is not None else hotspot_threshold(counts, q)
    return (counts.withColumn("week", week_label(F.col("week_start")))
            .withColumn("threshold", value.cast("double"))
            .withColumn("hotspot", (F.col("crime_count") >= F.col("threshold")).cast("int")))


def cell_week_table(labelled_counts: DataFrame) -> DataFrame:
    return labelled_counts.select(*CELL_WEEK_COLUMNS)


def attach_labels(binned: DataFrame, cell_weeks: DataFrame) -> DataFrame:
    """Many-to-one left join giving every incident its cell-week count and label.

    Undated incidents keep their cell but get null week, count and label. The
    join side is sized by the planner: broadcast when its statistics are small,
    sort-merge otherwise, with adaptive skew splitting of hot cell-weeks.
    """
    labels = cell_weeks.select(*KEY, "crime_count", "hotspot")
    return binned.join(labels, list(KEY), "left").select(*LABELLED_COLUMNS)


def weekly_trend(labelled: DataFrame) -> DataFrame:
    """Incidents, active cells and hotspot cells per week, from labelled incidents."""
    cells = labelled.groupBy(*KEY).agg(F.count(F.lit(1)).alias("incidents"), F.max("hotspot").alias("hotspot"))
    return cells.groupBy("week_start").agg(F.sum("incidents").alias("incidents"), F.count(F.lit(1)).alias("cells"),
                                           F.count_if(F.col("hotspot") == 1).alias("hotspot_cells"))


def hotspot_summary(cell_weeks: DataFrame) -> DataFrame:
    """Cell-weeks, threshold, class counts, hotspot share, distinct cells and weeks."""
    return cell_weeks.agg(
        F.count(F.lit(1)).alias("cell_weeks"),
        F.max("threshold").alias("threshold"),
        F.count_if(F.col("hotspot") == 1).alias("hotspots"),
        F.count_if(F.col("hotspot") == 0).alias("non_hotspots"),
        F.count_distinct("lat_grid", "lon_grid").alias("cells"),
        F.count_distinct("week_start").alias("weeks"),
    ).select(
        "cell_weeks", "threshold", "hotspots", "non_hotspots",
        F.bround(F.try_divide(F.col("hotspots") * 100.0, F.col("cell_weeks")), 2).alias("hotspot_pct"),
        "cells", "weeks",
    )


def current_lines(raw: DataFrame) -> DataFrame:
    """The latest line of every report number: last ingested, ties to the largest ``record_id``.

    A map-side aggregate, so a report delivered very often is no burden.
    """
    latest = F.max_by(F.struct(*raw.columns), F.struct("ingested_at", "record_id"))
    return raw.groupBy(F.col("dr_no").alias("_report")).agg(latest.alias("line")).select("line.*")


def restated_labels(cell_weeks: DataFrame, restated: DataFrame) -> DataFrame:
    """Cell-weeks whose count or label differs in ``restated``; cell-weeks absent there count as 0."""
    after = restated.select(*KEY, F.col("crime_count").alias("restated_count"), F.col("hotspot").alias("restated_hotspot"))
    joined = cell_weeks.join(after, list(KEY), "left").fillna(0, ["restated_count", "restated_hotspot"])
    return (joined.where((F.col("crime_count") != F.col("restated_count")) | (F.col("hotspot") != F.col("restated_hotspot")))
            .select(*KEY, "crime_count", "restated_count", "hotspot", "restated_hotspot", "threshold",
                    restated.select(F.max("threshold")).scalar().alias("restated_threshold")))


def add_late_lines(streamed: DataFrame, late: DataFrame, threshold: float) -> DataFrame:
    """Counts and labels of ``streamed`` cell-weeks before and after their ``late`` lines are added.

    Cell-weeks that have nothing but late lines are included.
    """
    added = late.groupBy(*KEY).agg(F.count(F.lit(1)).alias("late_count"), F.max("ingested_at").alias("last_arrival"))
    both = streamed.select(*KEY, F.col("crime_count").alias("streamed_count")).join(added, list(KEY), "full_outer").fillna(0, ["streamed_count", "late_count"])
    count = F.col("streamed_count") + F.col("late_count")
    label = lambda n: (n >= F.lit(float(threshold))).cast("int")
    return both.select(*KEY, "streamed_count", "late_count", count.alias("crime_count"), label(F.col("streamed_count")).alias("streamed_hotspot"),
                       label(count).alias("hotspot"), "last_arrival")


def hotspot_threshold_approx(counts: DataFrame, eps: float = 0.001) -> DataFrame:
    """Approximate 0.75 quantile of the counts (rank error ``eps * n``) and the cell-weeks at or above it."""
    accuracy = max(1, int(round(1.0 / eps)))
    threshold = counts.select(F.percentile_approx("crime_count", 0.75, accuracy).cast("double")).scalar()
    return (counts.withColumn("threshold", threshold)
            .agg(F.max("threshold").alias("threshold"),
                 F.count_if(F.col("crime_count") >= F.col("threshold")).alias("hotspots")))


# DuckDB SQL stating the expected result, over the raw table ``incident_reports``.
BINNED_INCIDENTS_SQL = f"""
SELECT cleaned.*,
  CAST(date_trunc('week', date_occ) AS DATE) AS week_start,
  round(floor(lat / CAST(0.01 AS DOUBLE)) * CAST(0.01 AS DOUBLE), 4) AS lat_grid,
  round(floor(lon / CAST(0.01 AS DOUBLE)) * CAST(0.01 AS DOUBLE), 4) AS lon_grid
FROM ({CLEANED_INCIDENTS_SQL}) cleaned
"""

CELL_WEEKS_SQL = f"""
SELECT week_start,
  strftime(week_start, '%Y-%m-%d') || '/' || strftime(week_start + 6, '%Y-%m-%d') AS week,
  lat_grid, lon_grid, crime_count,
  CAST(quantile_cont(crime_count, 0.75) OVER () AS DOUBLE) AS threshold,
  CAST(crime_count >= quantile_cont(crime_count, 0.75) OVER () AS INT) AS hotspot
FROM (SELECT week_start, lat_grid, lon_grid, CAST(count(*) AS BIGINT) AS crime_count
      FROM ({BINNED_INCIDENTS_SQL}) binned WHERE week_start IS NOT NULL
      GROUP BY week_start, lat_grid, lon_grid) counts
"""

LABELLED_INCIDENTS_SQL = f"""
SELECT b.record_id, b.date_occ, b.year, b.month, b.day, b.day_of_week, b.hour, b.area, b.area_name,
  b.crm_cd, b.crm_cd_desc, b.premis_desc, b.lat, b.lon, b.week_start, c.week, b.lat_grid, b.lon_grid,
  c.crime_count, c.hotspot
FROM ({BINNED_INCIDENTS_SQL}) b
LEFT JOIN ({CELL_WEEKS_SQL}) c
  ON b.week_start = c.week_start AND b.lat_grid = c.lat_grid AND b.lon_grid = c.lon_grid
"""

HOTSPOT_SUMMARY_SQL = f"""
SELECT CAST(count(*) AS BIGINT) AS cell_weeks, max(threshold) AS threshold,
  CAST(sum(CASE WHEN hotspot = 1 THEN 1 ELSE 0 END) AS BIGINT) AS hotspots,
  CAST(sum(CASE WHEN hotspot = 0 THEN 1 ELSE 0 END) AS BIGINT) AS non_hotspots,
  round_even(100.0 * sum(CASE WHEN hotspot = 1 THEN 1 ELSE 0 END) / count(*), 2) AS hotspot_pct,
  CAST(count(DISTINCT (lat_grid, lon_grid)) AS BIGINT) AS cells,
  CAST(count(DISTINCT week_start) AS BIGINT) AS weeks
FROM ({CELL_WEEKS_SQL}) cw
"""


def hotspot_streaks(cell_weeks: DataFrame) -> DataFrame:
    """Per grid cell with any hotspot week: hotspot weeks, runs of consecutive hotspot weeks, the longest run.

    Consecutive means calendar weeks 7 days apart. Runs are found by the
    gaps-and-islands rule: week number minus row number is constant within a
    run. The window is per cell over its hotspot weeks only.
    """
    hot = (cell_weeks.where(F.col("hotspot") == 1)
           .select(*CELL, "week_start", (F.unix_date("week_start") / 7).cast("bigint").alias("_week_no")))
    run = F.col("_week_no") - F.row_number().over(Window.partitionBy(*CELL).orderBy("_week_no"))
    runs = (hot.withColumn("_run", run).groupBy(*CELL, "_run")
            .agg(F.count(F.lit(1)).alias("length"), F.min("week_start").alias("start"),
                 F.max("week_start").alias("end")))
    return runs.groupBy(*CELL).agg(
        F.sum("length").alias("hotspot_weeks"), F.count(F.lit(1)).alias("streaks"),
        F.max("length").alias("longest_streak"), F.min("start").alias("first_hot_week"),
        F.max("end").alias("last_hot_week"))


HOTSPOT_STREAKS_SQL = f"""
WITH hot AS (SELECT lat_grid, lon_grid, week_start, CAST(date_diff('day', DATE '1970-01-01', week_start) / 7 AS BIGINT)
                    - row_number() OVER (PARTITION BY lat_grid, lon_grid ORDER BY week_start) AS run
             FROM ({CELL_WEEKS_SQL}) c WHERE hotspot = 1),
runs AS (SELECT lat_grid, lon_grid, run, count(*) AS length, min(week_start) AS s, max(week_start) AS e
         FROM hot GROUP BY ALL)
SELECT lat_grid, lon_grid, CAST(sum(length) AS BIGINT) AS hotspot_weeks, CAST(count(*) AS BIGINT) AS streaks,
  CAST(max(length) AS BIGINT) AS longest_streak, min(s) AS first_hot_week, max(e) AS last_hot_week
FROM runs GROUP BY lat_grid, lon_grid
"""

_CURRENT_CELL_WEEKS_SQL = CELL_WEEKS_SQL.replace("incident_reports", "current_lines")
RESTATED_LABELS_SQL = f"""
WITH current_lines AS (
  SELECT * FROM incident_reports
  QUALIFY row_number() OVER (PARTITION BY dr_no ORDER BY ingested_at DESC NULLS LAST, record_id DESC) = 1),
restated AS ({_CURRENT_CELL_WEEKS_SQL})
SELECT c.week_start, c.lat_grid, c.lon_grid, c.crime_count, coalesce(r.crime_count, 0) AS restated_count,
  c.hotspot, coalesce(r.hotspot, 0) AS restated_hotspot, c.threshold, (SELECT max(threshold) FROM restated) AS restated_threshold
FROM ({CELL_WEEKS_SQL}) c
LEFT JOIN restated r ON c.week_start = r.week_start AND c.lat_grid = r.lat_grid AND c.lon_grid = r.lon_grid
WHERE c.crime_count <> coalesce(r.crime_count, 0) OR c.hotspot <> coalesce(r.hotspot, 0)
"""

WEEKLY_TREND_SQL = f"""
SELECT week_start, CAST(sum(crime_count) AS BIGINT) AS incidents, count(*) AS cells, CAST(sum(hotspot) AS BIGINT) AS hotspot_cells
FROM ({CELL_WEEKS_SQL}) c GROUP BY week_start
"""
