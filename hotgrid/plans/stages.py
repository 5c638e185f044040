"""Lazy stage builders shared by the reports.

The per-cell-week rollup is the one expensive step behind most reports: it
is computed once from the raw feed and written as Parquet into the shared
folder, which cuts lineage and lets the threshold subquery and the report
read only their columns of the small rollup instead of rescanning the feed.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hotgrid.operators import clean as clean_ops
from hotgrid.operators import features as feature_ops
from hotgrid.operators import hotspots as hotspot_ops
from hotgrid.session import run_dir
from hotgrid.sources import read_incidents, read_stage, read_table, table_path, write_stage

INCIDENTS = "incident_reports"
REQUESTS = "scoring_requests"
LOG = "prediction_history"
VOCABULARY = "ui_vocabulary"


def raw_incidents(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_incidents(spark, table_path(source_dir, INCIDENTS))


def cleaned_incidents(spark: SparkSession, source_dir: str) -> DataFrame:
    return clean_ops.clean_incidents(raw_incidents(spark, source_dir))


def binned_incidents(spark: SparkSession, source_dir: str, grid_size: float = 0.01) -> DataFrame:
    return hotspot_ops.bin_incidents(cleaned_incidents(spark, source_dir), grid_size)


_ROLLUPS: dict = {}


def input_signature(spark: SparkSession, path: str) -> str:
    """Digest of the paths, sizes and modification times of the files behind ``path``; their contents aren't read."""
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
             .select("path", "length", "modificationTime"))
    count, digest = files.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64(*files.columns))).first()
    return f"{count}:{digest}"


def mark_ready(spark: SparkSession, path: str, tag: str) -> None:
    """Mark a finished version folder; ``tag`` says what it was made from."""
    (spark.createDataFrame([(f"{tag}\t{path}",)], "value string").coalesce(1)
     .write.mode("errorifexists").text(f"{path}/ready"))


def newest_ready(spark: SparkSession, parent: str, tag: str) -> str | None:
    """The newest finished version under ``parent`` that carries ``tag``, or ``None``."""
    try:
        marks = spark.read.text(f"{parent}/*/ready").where(F.startswith("value", F.lit(f"{tag}\t"))).collect()
    except AnalysisException:  # no version is finished yet
        return None
    return max((m.value.split("\t", 1)[1] for m in marks), default=None)


def labelled_rollup(spark: SparkSession, source_dir: str, q: float = 0.75, grid_size: float = 0.01) -> DataFrame:
    """Written cell-week rollup with ``threshold`` and ``hotspot``.

    The table is reused by later reports in the same application while
    the incident files are unchanged, so the feed is scanned once per
    application rather than once per report.
    """
    key = (spark.sparkContext.applicationId, source_dir.rstrip("/"), grid_size,
           input_signature(spark, table_path(source_dir, INCIDENTS)))
    rollup = _ROLLUPS.get(key)
    if rollup is None:
        path = run_dir(spark, source_dir, "rollups")
        write_stage(feature_ops.cell_week_rollup(binned_incidents(spark, source_dir, grid_size)), path)
        rollup = read_stage(spark, path)
        _ROLLUPS.clear()
        _ROLLUPS[key] = rollup
    return hotspot_ops.label_hotspots(rollup, q)


def cell_weeks(spark: SparkSession, source_dir: str, q: float = 0.75) -> DataFrame:
    return hotspot_ops.cell_week_table(labelled_rollup(spark, source_dir, q))


def representative_incidents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The first incident of every dated cell-week, labelled."""
    return feature_ops.first_per_cell_week(labelled_rollup(spark, source_dir))


def labelled_incidents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every cleaned incident with its cell-week count and label (lazy join)."""
    return hotspot_ops.attach_labels(binned_incidents(spark, source_dir), cell_weeks(spark, source_dir))


def feature_rows(spark: SparkSession, source_dir: str, test_year: int = 2024) -> DataFrame:
    """The feature table computed straight from the rollup, without writing stages."""
    rolled = labelled_rollup(spark, source_dir).withColumns(
        {"year": F.col("first.year"), "month": F.col("first.month")})
    return feature_ops.feature_table(rolled, test_year)


def requests(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, REQUESTS)


def prediction_log(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, LOG)


def vocabulary(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, VOCABULARY)
