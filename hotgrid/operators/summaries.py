"""Exploratory summaries over one representative incident per cell-week.

Each chart of an exploratory notebook becomes the table behind it. Counts
here therefore count cell-weeks, not incidents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hotgrid.operators.hotspots import LABELLED_INCIDENTS_SQL

WEEKDAYS = ("Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday")
TOP_CATEGORY_COLUMNS = ("crm_cd_desc", "premis_desc", "area_name", "day_of_week")


def class_balance(first_rows: DataFrame) -> DataFrame:
    """Cell-weeks per hotspot label and their share in percent (2 places, halves to even)."""
    counts = first_rows.groupBy("hotspot").agg(F.count(F.lit(1)).alias("cell_weeks"))
    total = F.sum("cell_weeks").over(Window.partitionBy())  # at most one row per label
    return counts.select("hotspot", "cell_weeks",
                         F.bround(F.col("cell_weeks") * 100.0 / total, 2).alias("pct")).orderBy("hotspot")


def coverage(first_rows: DataFrame) -> DataFrame:
    """Distinct weeks, grid cells and area names."""
    return first_rows.agg(
        F.count_distinct("week_start").alias("weeks"),
        F.count_distinct("lat_grid", "lon_grid").alias("cells"),
        F.count_distinct("area_name").alias("areas"),
    )


def coverage_approx(dated: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Distinct weeks, cells and area names by HyperLogLog++ (relative error ``rsd``).

    A cell enters the sketch as one 64-bit hash of its two coordinates, which
    keeps the aggregate on the fast path.
    """
    return dated.agg(
        F.approx_count_distinct("week_start", rsd).alias("weeks"),
        F.approx_count_distinct(F.xxhash64("lat_grid", "lon_grid"), rsd).alias("cells"),
        F.approx_count_distinct("area_name", rsd).alias("areas"),
    )


def peak_values(first_rows: DataFrame) -> DataFrame:
    """Most frequent crime type, weekday, hour and year; ties to the smallest value."""
    return first_rows.agg(
        F.mode("crm_cd_desc", True).alias("top_crime_type"),
        F.mode("day_of_week", True).alias("top_weekday"),
        F.mode("hour", True).alias("top_hour"),
        F.mode("year", True).alias("top_year"),
    )


def top_categories(first_rows: DataFrame, column: str = "crm_cd_desc", k: int = 10) -> DataFrame:
    """The ``k`` most frequent values of ``column``; ties by value ascending."""
    if column not in TOP_CATEGORY_COLUMNS:
        raise ValueError(f"column must be one of {TOP_CATEGORY_COLUMNS}")
    counts = first_rows.groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("cell_weeks"))
    top = counts.orderBy(F.desc("cell_weeks"), F.asc("value")).limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("cell_weeks"), F.asc("value")))  # over k rows
    return top.select(rank.alias("rank"), "value", "cell_weeks")


def counts_by(first_rows: DataFrame, column: str) -> DataFrame:
    return (first_rows.groupBy(column).agg(F.count(F.lit(1)).alias("cell_weeks")).orderBy(column))


def counts_by_year(first_rows: DataFrame) -> DataFrame:
    return counts_by(first_rows, "year")


def counts_by_hour(first_rows: DataFrame) -> DataFrame:
    return counts_by(first_rows, "hour")


def counts_by_weekday(first_rows: DataFrame) -> DataFrame:
    """Seven rows, Monday first; a weekday that never occurs has a null count.

    One conditional count per weekday in a single global aggregate, unpivoted
    into rows, so no dimension table or join is needed.
    """
    day = F.col("day_of_week")
    counts = first_rows.agg(*[F.count_if(day == name).alias(name) for name in WEEKDAYS])
    rows = F.array(*[F.struct(F.lit(i + 1).alias("day_order"), F.lit(name).alias("day_of_week"),
                              F.nullif(F.col(name), F.lit(0)).alias("cell_weeks"))
                     for i, name in enumerate(WEEKDAYS)])
    return counts.select(F.inline(rows))


def cell_footprint(first_rows: DataFrame) -> DataFrame:
    """Every grid cell with the number of weeks in which it had incidents."""
    return first_rows.groupBy("lat_grid", "lon_grid").agg(F.count(F.lit(1)).alias("cell_weeks"))


def hotspot_footprint(first_rows: DataFrame) -> DataFrame:
    """Every grid cell with the number of weeks in which it was a hotspot."""
    return (first_rows.where(F.col("hotspot") == 1)
            .groupBy("lat_grid", "lon_grid").agg(F.count(F.lit(1)).alias("hotspot_weeks")))


# DuckDB SQL stating the expected result, over the raw table ``incident_reports``.

FIRST_PER_CELL_WEEK_SQL = f"""
SELECT * FROM ({LABELLED_INCIDENTS_SQL}) labelled
WHERE week_start IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY week_start, lat_grid, lon_grid ORDER BY record_id) = 1
"""

CLASS_BALANCE_SQL = f"""
SELECT hotspot, CAST(count(*) AS BIGINT) AS cell_weeks,
  round_even(100.0 * count(*) / sum(count(*)) OVER (), 2) AS pct
FROM ({FIRST_PER_CELL_WEEK_SQL}) f GROUP BY hotspot ORDER BY hotspot
"""

COVERAGE_SQL = f"""
SELECT CAST(count(DISTINCT week_start) AS BIGINT) AS weeks,
  CAST(count(DISTINCT (lat_grid, lon_grid)) AS BIGINT) AS cells,
  CAST(count(DISTINCT area_name) AS BIGINT) AS areas
FROM ({FIRST_PER_CELL_WEEK_SQL}) f
"""


def _mode_sql(column: str, alias: str) -> str:
    return (f"(SELECT {column} FROM first_rows WHERE {column} IS NOT NULL GROUP BY {column} "
            f"ORDER BY count(*) DESC, {column} LIMIT 1) AS {alias}")


PEAK_VALUES_SQL = f"""
WITH first_rows AS ({FIRST_PER_CELL_WEEK_SQL})
SELECT {_mode_sql('crm_cd_desc', 'top_crime_type')}, {_mode_sql('day_of_week', 'top_weekday')},
  {_mode_sql('hour', 'top_hour')}, {_mode_sql('year', 'top_year')}
"""

TOP_CATEGORIES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, crm_cd_desc) AS INT) AS rank,
  crm_cd_desc AS value, CAST(count(*) AS BIGINT) AS cell_weeks
FROM ({FIRST_PER_CELL_WEEK_SQL}) f GROUP BY crm_cd_desc ORDER BY rank LIMIT 10
"""

COUNTS_BY_YEAR_SQL = f"""
SELECT year, CAST(count(*) AS BIGINT) AS cell_weeks FROM ({FIRST_PER_CELL_WEEK_SQL}) f GROUP BY year ORDER BY year
"""

COUNTS_BY_HOUR_SQL = f"""
SELECT hour, CAST(count(*) AS BIGINT) AS cell_weeks FROM ({FIRST_PER_CELL_WEEK_SQL}) f GROUP BY hour ORDER BY hour
"""

COUNTS_BY_WEEKDAY_SQL = f"""
SELECT d.day_order, d.day_of_week, CAST(c.cell_weeks AS BIGINT) AS cell_weeks
FROM (VALUES (1, 'Monday'), (2, 'Tuesday'), (3, 'Wednesday'), (4, 'Thursday'), (5, 'Friday'),
             (6, 'Saturday'), (7, 'Sunday')) d(day_order, day_of_week)
LEFT JOIN (SELECT day_of_week, count(*) AS cell_weeks FROM ({FIRST_PER_CELL_WEEK_SQL}) f GROUP BY day_of_week) c
  ON c.day_of_week = d.day_of_week
ORDER BY d.day_order
"""

CELL_FOOTPRINT_SQL = f"""
SELECT lat_grid, lon_grid, CAST(count(*) AS BIGINT) AS cell_weeks
FROM ({FIRST_PER_CELL_WEEK_SQL}) f GROUP BY lat_grid, lon_grid
"""

HOTSPOT_FOOTPRINT_SQL = f"""
SELECT lat_grid, lon_grid, CAST(count(*) AS BIGINT) AS hotspot_weeks
FROM ({FIRST_PER_CELL_WEEK_SQL}) f WHERE hotspot = 1 GROUP BY lat_grid, lon_grid
"""
