"""Cleaning: parse dates, hours, codes and coordinates; drop unusable rows.

All steps are narrow projections and one filter, so cleaning never shuffles
and runs unchanged on a stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hotgrid.functions import (
    hour_from_hhmm,
    null_if_missing,
    parse_decimal,
    parse_occurrence,
    weekday_name,
)

CLEANED_COLUMNS = (
    "record_id", "date_occ", "year", "month", "day", "day_of_week", "hour", "area", "area_name",
    "crm_cd", "crm_cd_desc", "premis_desc", "lat", "lon",
)

# Category columns whose missing values become this placeholder.
UNKNOWN = "Unknown"


def parse_fields(raw: DataFrame) -> DataFrame:
    """Typed versions of the raw text columns; every raw row is kept.

    Adds ``occurred`` (timestamp_ntz), ``hhmm_hour``, ``area_code``,
    ``crime_code``, ``lat_value`` and ``lon_value``; unparseable text is null.
    """
    def code(name):
        return parse_decimal(null_if_missing(F.col(name))).try_cast("int")

    return raw.withColumns({
        "occurred": parse_occurrence(F.col("date_occ")),
        "hhmm_hour": hour_from_hhmm(F.col("time_occ")),
        "area_code": code("area"),
        "crime_code": code("crm_cd"),
        "lat_value": parse_decimal(null_if_missing(F.col("lat"))),
        "lon_value": parse_decimal(null_if_missing(F.col("lon"))),
    })


def usable_coordinates() -> F.Column:
    """Both coordinates parse as numbers and neither is zero; no range check. Null, not false, where one is no number."""
    return (F.col("lat_value") != 0) & (F.col("lon_value") != 0)  # each mention parses the text again


def clean_incidents(raw: DataFrame, keep=()) -> DataFrame:
    """The 14-column cleaned incident table (plus the raw columns named in ``keep``).

    Undated rows stay with null calendar fields; the hour falls back to the
    occurrence time's hour and then to -1; codes default to -1 and the three
    category texts to ``Unknown``.
    """
    parsed = parse_fields(raw).where(usable_coordinates())
    occurred = F.col("occurred")

    def category(name):
        return F.coalesce(null_if_missing(F.col(name)), F.lit(UNKNOWN))

    return parsed.select(
        F.col("record_id").cast("bigint").alias("record_id"),
        occurred.alias("date_occ"),
        F.year(occurred).alias("year"),
        F.month(occurred).alias("month"),
        F.dayofmonth(occurred).alias("day"),
        weekday_name(occurred).alias("day_of_week"),
        F.coalesce(F.col("hhmm_hour"), F.hour(occurred), F.lit(-1)).alias("hour"),
        F.coalesce(F.col("area_code"), F.lit(-1)).alias("area"),
        category("area_name").alias("area_name"),
        F.coalesce(F.col("crime_code"), F.lit(-1)).alias("crm_cd"),
        category("crm_cd_desc").alias("crm_cd_desc"),
        category("premis_desc").alias("premis_desc"),
        F.col("lat_value").alias("lat"),
        F.col("lon_value").alias("lon"),
        *keep,
    )


def cleaning_report(raw: DataFrame) -> DataFrame:
    """Rows in, kept and removed; kept bounding box; distinct areas and crime types."""
    parsed = parse_fields(raw).withColumn("_kept", usable_coordinates())
    kept = F.col("_kept")

    def category(name):
        return F.when(kept, F.coalesce(null_if_missing(F.col(name)), F.lit(UNKNOWN)))

    return parsed.agg(
        F.count(F.lit(1)).alias("rows_in"),
        F.count_if(kept).alias("rows_kept"),
        F.min(F.when(kept, F.col("lat_value"))).alias("min_lat"),
        F.max(F.when(kept, F.col("lat_value"))).alias("max_lat"),
        F.min(F.when(kept, F.col("lon_value"))).alias("min_lon"),
        F.max(F.when(kept, F.col("lon_value"))).alias("max_lon"),
        F.count_distinct(category("area_name")).alias("area_names"),
        F.count_distinct(category("crm_cd_desc")).alias("crime_types"),
    ).select(
        "rows_in", "rows_kept", (F.col("rows_in") - F.col("rows_kept")).alias("rows_removed"),
        "min_lat", "max_lat", "min_lon", "max_lon", "area_names", "crime_types",
    )


def cleaning_report_from(rows_in: int, cleaned: DataFrame) -> DataFrame:
    """The cleaning report from a raw row count and the written cleaned table (no second parse)."""
    return cleaned.agg(
        F.count(F.lit(1)).alias("rows_kept"),
        F.min("lat").alias("min_lat"), F.max("lat").alias("max_lat"),
        F.min("lon").alias("min_lon"), F.max("lon").alias("max_lon"),
        F.count_distinct("area_name").alias("area_names"), F.count_distinct("crm_cd_desc").alias("crime_types"),
    ).select(F.lit(rows_in).cast("bigint").alias("rows_in"), "rows_kept",
             (F.lit(rows_in) - F.col("rows_kept")).cast("bigint").alias("rows_removed"),
             "min_lat", "max_lat", "min_lon", "max_lon", "area_names", "crime_types")


def hour_distribution(cleaned: DataFrame) -> DataFrame:
    """Cleaned incidents per hour value, the unknown hour -1 included."""
    return cleaned.groupBy("hour").agg(F.count(F.lit(1)).alias("incidents")).orderBy("hour")


# DuckDB SQL stating the expected result: cleaned incidents over the raw table ``incident_reports``.
_MISSING = "('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '<NA>', '#N/A')"
_NUMBER = r"'^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$'"

PARSED_INCIDENTS_SQL = f"""
SELECT *,
  CASE WHEN regexp_full_match(date_occ, '\\d{{1,2}}/\\d{{1,2}}/\\d{{4}} \\d{{1,2}}:\\d{{2}}:\\d{{2}} [AaPp][Mm]')
       THEN try_strptime(date_occ, '%m/%d/%Y %I:%M:%S %p') END AS occurred,
  CASE WHEN regexp_replace(time_occ, '[^0-9]', '', 'g') <> ''
        AND CAST(left(lpad(regexp_replace(time_occ, '[^0-9]', '', 'g'),
                           CAST(greatest(4, length(regexp_replace(time_occ, '[^0-9]', '', 'g'))) AS INTEGER), '0'), 2) AS INT)
            BETWEEN 0 AND 23
       THEN CAST(left(lpad(regexp_replace(time_occ, '[^0-9]', '', 'g'),
                           CAST(greatest(4, length(regexp_replace(time_occ, '[^0-9]', '', 'g'))) AS INTEGER), '0'), 2) AS INT)
  END AS hhmm_hour,
  CASE WHEN area NOT IN {_MISSING} AND regexp_matches(trim(area), {_NUMBER})
       THEN TRY_CAST(trunc(CAST(trim(area) AS DOUBLE)) AS INT) END AS area_code,
  CASE WHEN crm_cd NOT IN {_MISSING} AND regexp_matches(trim(crm_cd), {_NUMBER})
       THEN TRY_CAST(trunc(CAST(trim(crm_cd) AS DOUBLE)) AS INT) END AS crime_code,
  CASE WHEN lat NOT IN {_MISSING} AND regexp_matches(trim(lat), {_NUMBER})
       THEN CAST(trim(lat) AS DOUBLE) END AS lat_value,
  CASE WHEN lon NOT IN {_MISSING} AND regexp_matches(trim(lon), {_NUMBER})
       THEN CAST(trim(lon) AS DOUBLE) END AS lon_value,
  CASE WHEN area_name IS NULL OR area_name IN {_MISSING} THEN 'Unknown' ELSE area_name END AS area_name_clean,
  CASE WHEN crm_cd_desc IS NULL OR crm_cd_desc IN {_MISSING} THEN 'Unknown' ELSE crm_cd_desc END AS crm_cd_desc_clean,
  CASE WHEN premis_desc IS NULL OR premis_desc IN {_MISSING} THEN 'Unknown' ELSE premis_desc END AS premis_desc_clean
FROM incident_reports
"""

CLEANED_INCIDENTS_SQL = f"""
SELECT CAST(record_id AS BIGINT) AS record_id,
  occurred AS date_occ,
  CAST(year(occurred) AS INT) AS year,
  CAST(month(occurred) AS INT) AS month,
  CAST(day(occurred) AS INT) AS day,
  dayname(occurred) AS day_of_week,
  CAST(COALESCE(hhmm_hour, hour(occurred), -1) AS INT) AS hour,
  COALESCE(area_code, -1) AS area,
  area_name_clean AS area_name,
  COALESCE(crime_code, -1) AS crm_cd,
  crm_cd_desc_clean AS crm_cd_desc,
  premis_desc_clean AS premis_desc,
  lat_value AS lat,
  lon_value AS lon
FROM ({PARSED_INCIDENTS_SQL}) parsed
WHERE lat_value IS NOT NULL AND lon_value IS NOT NULL AND lat_value <> 0 AND lon_value <> 0
"""

CLEANING_REPORT_SQL = f"""
WITH parsed AS ({PARSED_INCIDENTS_SQL}),
kept AS (SELECT * FROM parsed
         WHERE lat_value IS NOT NULL AND lon_value IS NOT NULL AND lat_value <> 0 AND lon_value <> 0)
SELECT (SELECT count(*) FROM parsed) AS rows_in,
       count(*) AS rows_kept,
       (SELECT count(*) FROM parsed) - count(*) AS rows_removed,
       min(lat_value) AS min_lat, max(lat_value) AS max_lat,
       min(lon_value) AS min_lon, max(lon_value) AS max_lon,
       count(DISTINCT area_name_clean) AS area_names,
       count(DISTINCT crm_cd_desc_clean) AS crime_types
FROM kept
"""

HOUR_DISTRIBUTION_SQL = f"""
SELECT hour, count(*) AS incidents FROM ({CLEANED_INCIDENTS_SQL}) cleaned GROUP BY hour ORDER BY hour
"""
