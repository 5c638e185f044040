"""Reports over the incident feed, each a ``(spark, source_dir) -> DataFrame`` query.

Reports over cell-weeks read the checkpointed rollup of
:func:`hotgrid.plans.stages.labelled_rollup`; profiling reports read the raw
or cleaned feed in a single aggregate pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hotgrid.operators import clean as clean_ops
from hotgrid.operators import features as feature_ops
from hotgrid.operators import hotspots as hotspot_ops
from hotgrid.operators import profile as profile_ops
from hotgrid.operators import summaries as summary_ops
from hotgrid.plans import stages


# Profiling of the raw and cleaned feed.

def table_overview(spark: SparkSession, source_dir: str, show_rows: int = 5) -> DataFrame:
    """Row count and each raw column's position, name and type; shows the first rows by ``record_id``."""
    if show_rows:
        first_raw_rows(spark, source_dir, show_rows).show(truncate=40, vertical=True)
    return profile_ops.table_overview(stages.raw_incidents(spark, source_dir))


def first_raw_rows(spark: SparkSession, source_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` raw lines by ``record_id``."""
    return profile_ops.first_rows(stages.raw_incidents(spark, source_dir), n)


def null_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return profile_ops.null_counts(stages.raw_incidents(spark, source_dir))


def duplicate_count(spark: SparkSession, source_dir: str) -> DataFrame:
    return profile_ops.duplicate_count(stages.raw_incidents(spark, source_dir))


def date_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    return profile_ops.date_audit(stages.raw_incidents(spark, source_dir))


def cleaning_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return clean_ops.cleaning_report(stages.raw_incidents(spark, source_dir))


def hour_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    return clean_ops.hour_distribution(stages.cleaned_incidents(spark, source_dir))


def describe_numeric(spark: SparkSession, source_dir: str) -> DataFrame:
    return profile_ops.describe_numeric(stages.cleaned_incidents(spark, source_dir))


def describe_numeric_approx(spark: SparkSession, source_dir: str, eps: float = 0.001) -> DataFrame:
    """As :func:`describe_numeric`, quartiles from a sketch with rank error ``eps``."""
    return profile_ops.describe_numeric(stages.cleaned_incidents(spark, source_dir),
                                        approx_accuracy=int(round(1 / eps)))


def describe_categorical(spark: SparkSession, source_dir: str) -> DataFrame:
    return profile_ops.describe_categorical(stages.cleaned_incidents(spark, source_dir))


# Cell-week labels.

def hotspot_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return hotspot_ops.hotspot_summary(stages.cell_weeks(spark, source_dir))


def hotspot_threshold_approx(spark: SparkSession, source_dir: str, eps: float = 0.001) -> DataFrame:
    counts = hotspot_ops.cell_week_counts(stages.binned_incidents(spark, source_dir))
    return hotspot_ops.hotspot_threshold_approx(counts, eps)


def inconsistent_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cell-weeks of the labelled incidents that disagree on count or label (none when built here)."""
    return feature_ops.inconsistent_groups(stages.labelled_incidents(spark, source_dir))


# Summaries over the first incident of each cell-week.

def first_per_cell_week(spark: SparkSession, source_dir: str) -> DataFrame:
    return stages.representative_incidents(spark, source_dir)


def class_balance(spark: SparkSession, source_dir: str) -> DataFrame:
    return summary_ops.class_balance(stages.representative_incidents(spark, source_dir))


def coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    return summary_ops.coverage(stages.representative_incidents(spark, source_dir))


def coverage_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate distinct weeks, cells and areas over all dated incidents."""
    dated = stages.binned_incidents(spark, source_dir).where(F.col("week_start").isNotNull())
    return summary_ops.coverage_approx(dated)


def peak_values(spark: SparkSession, source_dir: str) -> DataFrame:
    return summary_ops.peak_values(stages.representative_incidents(spark, source_dir))


def top_categories(spark: SparkSession, source_dir: str, column: str = "crm_cd_desc", k: int = 10) -> DataFrame:
    return summary_ops.top_categories(stages.representative_incidents(spark, source_dir), column, k)


def counts_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    return summary_ops.counts_by_year(stages.representative_incidents(spark, source_dir))


def counts_by_weekday(spark: SparkSession, source_dir: str) -> DataFrame:
    return summary_ops.counts_by_weekday(stages.representative_incidents(spark, source_dir))


def counts_by_hour(spark: SparkSession, source_dir: str) -> DataFrame:
    return summary_ops.counts_by_hour(stages.representative_incidents(spark, source_dir))


def cell_footprint(spark: SparkSession, source_dir: str) -> DataFrame:
    return summary_ops.cell_footprint(stages.representative_incidents(spark, source_dir))


def hotspot_footprint(spark: SparkSession, source_dir: str) -> DataFrame:
    return summary_ops.hotspot_footprint(stages.representative_incidents(spark, source_dir))


# Feature table reports.

def split_report(spark: SparkSession, source_dir: str, test_year: int = 2024) -> DataFrame:
    return feature_ops.split_report(stages.feature_rows(spark, source_dir, test_year))


def check_chronology(spark: SparkSession, source_dir: str, test_year: int = 2024) -> DataFrame:
    return feature_ops.check_chronology(stages.feature_rows(spark, source_dir, test_year))


def calendar_lag_features(spark: SparkSession, source_dir: str) -> DataFrame:
    return feature_ops.calendar_lag_features(stages.cell_weeks(spark, source_dir))


# Reports added for hotspot monitoring and feed quality.

def hotspot_streaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per cell: hotspot weeks, runs of consecutive hotspot weeks and the longest run."""
    return hotspot_ops.hotspot_streaks(stages.cell_weeks(spark, source_dir))


def reporting_delay_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Kept, dated lines by days from occurrence to ingestion, and how many arrived after their week closed."""
    return profile_ops.reporting_delay_profile(stages.raw_incidents(spark, source_dir))


def amended_reports(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report numbers delivered with more than one crime/premise version."""
    return profile_ops.amended_reports(stages.raw_incidents(spark, source_dir))
