"""Table I/O. Parquet is the stage format; CSV is read and written on request."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hotgrid.sources.csv_feed import read_csv_feed

# Source columns of the raw incident feed that cleaning reads, all as text.
INCIDENT_SOURCE_COLUMNS = (
    "date_occ", "time_occ", "area", "area_name", "crm_cd", "crm_cd_desc", "premis_desc", "lat", "lon",
)


def table_path(source_dir: str, name: str) -> str:
    """Path of table ``name`` stored as ``<source_dir>/<name>.parquet``."""
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(source_dir, name))


def read_incidents(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Raw incident lines with every source column as nullable text.

    Parquet input keeps its ``record_id``. Header CSV files are read by
    :func:`hotgrid.sources.csv_feed.read_csv_feed`, which numbers their records.
    """
    if fmt == "parquet":
        raw = spark.read.parquet(path)
    elif fmt == "csv":
        raw = read_csv_feed(spark, path, None)
    else:
        raise ValueError(f"unsupported format {fmt!r}")
    return raw.withColumns({c: F.col(c).cast("string") for c in INCIDENT_SOURCE_COLUMNS if c in raw.columns})


def _csv_writer(writer):
    """Header CSV that keeps text exactly: no trimming of leading or trailing blanks."""
    return (writer.option("header", True).option("escape", '"')
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False))


def write_stage(df: DataFrame, path: str, fmt: str = "parquet", partition_by: list[str] | None = None) -> None:
    """Write a stage table to a new ``path``; an existing path is an error, never replaced."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if fmt == "csv":
        _csv_writer(writer).csv(path)
    else:
        writer.format(fmt).save(path)


def read_stage(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    if fmt == "csv":
        return (spark.read.option("header", True).option("inferSchema", True).option("escape", '"')
                .option("multiLine", True).csv(path))
    return spark.read.format(fmt).load(path)


def append_log(df: DataFrame, path: str) -> None:
    """Append prediction records to the log table, keeping earlier ones."""
    df.write.mode("append").parquet(path)


def export_log_csv(log: DataFrame, path: str) -> None:
    """Write the log as a header CSV dataset in the given column order.

    Every part file carries the header, so the folder reads back as one table
    with ``header=true``; an empty log still writes the header. ``path`` must
    not exist yet.
    """
    _csv_writer(log.write.mode("errorifexists")).csv(path)


def write_json(spark: SparkSession, record: dict, path: str) -> None:
    """Write one small record (metrics, feature lists) as a JSON file."""
    spark.createDataFrame([(json.dumps(record, sort_keys=False),)], "value string") \
        .coalesce(1).write.mode("errorifexists").text(path)
