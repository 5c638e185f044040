"""Batch jobs over the incident feed: clean, label, roll up and split.

Every job call writes its tables into a fresh run folder: a new dated
subfolder of ``output_dir`` when one is given, otherwise of a folder under
``spark.checkpoint.dir`` derived from ``source_dir``. Nothing earlier is
deleted or overwritten, so frames returned by earlier calls stay readable.
Each job returns what it wrote, read back. Writing each stage cuts lineage,
so a lost executor only recomputes the current stage, and gives the planner
file statistics for sizing joins.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hotgrid.operators import clean as clean_ops
from hotgrid.operators import features as feature_ops
from hotgrid.operators import hotspots as hotspot_ops
from hotgrid.plans import stages
from hotgrid.session import checkpoint_root, new_folder, run_dir, work_dir
from hotgrid.sources import read_stage, table_path, write_json, write_stage
from hotgrid.sources.csv_feed import read_csv_feed


# Columns of the labelled incidents as other tools expect them in a CSV file.
CSV_HEADER = {
    "date_occ": "DATE OCC", "year": "YEAR", "month": "MONTH", "day": "DAY", "day_of_week": "DAY_OF_WEEK", "hour": "HOUR", "area": "AREA",
    "area_name": "AREA NAME", "crm_cd": "Crm Cd", "crm_cd_desc": "Crm Cd Desc", "premis_desc": "Premis Desc", "lat": "LAT", "lon": "LON",
    "week": "WEEK", "lat_grid": "LAT_GRID", "lon_grid": "LON_GRID", "crime_count": "CRIME_COUNT", "hotspot": "Hotspot",
}


class DataQualityError(RuntimeError):
    """Raised when a gate finds rows that must stop a build."""


def run_folder(spark: SparkSession, source_dir: str, output_dir: str | None) -> str:
    """A fresh folder for one job call: a new subfolder of ``output_dir``, or of the shared root."""
    return new_folder(output_dir) if output_dir else run_dir(spark, source_dir, "runs")


def _print_row(title: str, df: DataFrame) -> None:
    row = df.first()
    print(f"{title}: {json.dumps(row.asDict() if row else {}, default=str)}")


def clean_into(spark: SparkSession, source_dir: str, run: str) -> DataFrame:
    raw = stages.raw_incidents(spark, source_dir)
    write_stage(clean_ops.clean_incidents(raw), f"{run}/cleaned")
    cleaned = read_stage(spark, f"{run}/cleaned")
    _print_row("cleaning report", clean_ops.cleaning_report_from(raw.count(), cleaned))
    return cleaned


def labels_into(spark: SparkSession, source_dir: str, run: str, q: float = 0.75, grid_size: float = 0.01
                ) -> DataFrame:
    cleaned = clean_into(spark, source_dir, run)
    binned = hotspot_ops.bin_incidents(cleaned, grid_size)
    labels = hotspot_ops.label_hotspots(hotspot_ops.cell_week_counts(binned), q)
    write_stage(hotspot_ops.cell_week_table(labels), f"{run}/cell_weeks")
    cell_weeks = read_stage(spark, f"{run}/cell_weeks")
    write_stage(hotspot_ops.attach_labels(binned, cell_weeks), f"{run}/labelled")
    _print_row("hotspot summary", hotspot_ops.hotspot_summary(cell_weeks))
    return cell_weeks.select(*hotspot_ops.CELL_WEEK_COLUMNS)


def labelled_into(spark: SparkSession, source_dir: str, run: str) -> DataFrame:
    labels_into(spark, source_dir, run)
    return read_stage(spark, f"{run}/labelled").select(*hotspot_ops.LABELLED_COLUMNS)


def _check_chronology_or_fail(table: DataFrame) -> None:
    row = feature_ops.check_chronology(table).first()
    if not row["passed"]:
        raise DataQualityError(
            f"test split starts {row['first_test_week']} before training ends {row['last_train_week']}")


def features_into(spark: SparkSession, source_dir: str, run: str, test_year: int = 2024) -> DataFrame:
    labelled = labelled_into(spark, source_dir, run)
    checkpoint_root(spark)
    rolled = feature_ops.rollup_labelled(labelled).checkpoint(eager=True)
    bad = rolled.where(~F.col("consistent")).count()
    if bad:
        raise DataQualityError(f"{bad} cell-weeks have more than one count or label")
    write_stage(feature_ops.feature_table(rolled, test_year), f"{run}/features", partition_by=["split"])
    write_json(spark, {"numeric": list(feature_ops.NUMERIC_FEATURES),
                       "categorical": list(feature_ops.CATEGORICAL_FEATURES),
                       "target": feature_ops.TARGET}, f"{run}/feature_columns.json")
    table = read_stage(spark, f"{run}/features").select(*feature_ops.FEATURE_TABLE_COLUMNS)
    _check_chronology_or_fail(table)
    return table


def load_csv_feed_job(spark: SparkSession, feed_dir: str, output_dir: str | None = None) -> DataFrame:
    """Load the incident feed from the CSV files in ``feed_dir``, numbering its records over all files.

    Writes ``incident_reports.parquet``, so the run folder serves all other jobs
    and reports as their source.
    """
    run = run_folder(spark, feed_dir, output_dir)
    write_stage(read_csv_feed(spark, feed_dir), table_path(run, stages.INCIDENTS))
    return read_stage(spark, table_path(run, stages.INCIDENTS))


def clean_incidents_job(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Read the raw feed as text, clean it and write the ``cleaned`` table; print the cleaning report."""
    return clean_into(spark, source_dir, run_folder(spark, source_dir, output_dir))


def hotspot_labels_job(spark: SparkSession, source_dir: str, output_dir: str | None = None,
                       q: float = 0.75, grid_size: float = 0.01) -> DataFrame:
    """Clean, bin and count; label cell-weeks against the ``q`` quantile; write both tables.

    Writes ``cell_weeks`` and the labelled incident table ``labelled`` and
    prints the hotspot summary. The threshold subquery reuses the counting
    shuffle, so the cleaned table is scanned once for the cell-week table.
    """
    return labels_into(spark, source_dir, run_folder(spark, source_dir, output_dir), q, grid_size)


def labelled_incidents_job(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the labelled incident table (with the cell-week table it joins)."""
    return labelled_into(spark, source_dir, run_folder(spark, source_dir, output_dir))


def feature_table_job(spark: SparkSession, source_dir: str, output_dir: str | None = None,
                      test_year: int = 2024) -> DataFrame:
    """Roll labelled incidents up to cell-weeks, add history, split by year and write.

    Stops with :class:`DataQualityError` when a cell-week's incidents disagree
    on count or label, or when the test split begins before training ends.
    Writes ``features`` partitioned by ``split`` (the train and test tables)
    and ``feature_columns.json``.
    """
    parent, tag = _feature_tables(spark, source_dir, output_dir, test_year)
    path = new_folder(parent)
    table = features_into(spark, source_dir, path, test_year)
    stages.mark_ready(spark, path, tag)
    return table


def _feature_tables(spark: SparkSession, source_dir: str, output_dir: str | None, test_year: int) -> tuple[str, str]:
    """Folder of all written feature tables, and the tag of those made from the current incident files."""
    parent = f"{output_dir.rstrip('/')}/feature_tables" if output_dir else work_dir(spark, source_dir, "feature_tables")
    return parent, f"{stages.input_signature(spark, table_path(source_dir, stages.INCIDENTS))}:{test_year}"


def current_features(spark: SparkSession, source_dir: str, output_dir: str | None = None, test_year: int = 2024
                     ) -> DataFrame:
    """The feature table written last from the current incident files; written first if there is none."""
    path = stages.newest_ready(spark, *_feature_tables(spark, source_dir, output_dir, test_year))
    if path is None:
        return feature_table_job(spark, source_dir, output_dir, test_year)
    return read_stage(spark, f"{path}/features").select(*feature_ops.FEATURE_TABLE_COLUMNS)


def snapshot_features_job(spark: SparkSession, source_dir: str, output_dir: str | None = None,
                          test_year: int = 2024) -> DataFrame:
    """History-free variant: first incident per cell-week, twelve features and label, split by year."""
    run = run_folder(spark, source_dir, output_dir)
    labelled = labelled_into(spark, source_dir, run)
    first = feature_ops.first_per_cell_week_from_labelled(labelled)
    write_stage(feature_ops.snapshot_features(first, test_year), f"{run}/snapshot", partition_by=["split"])
    table = read_stage(spark, f"{run}/snapshot")
    _check_chronology_or_fail(table)
    return table.select(*feature_ops.SNAPSHOT_COLUMNS).orderBy("week_start", "year", "month", "day", "hour")


def restated_labels_job(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Recount cell-weeks with every report counted once, in its latest version; list those that were wrong.

    Writes ``current_lines`` (one line per report number), ``restated_cell_weeks``
    with a threshold of their own, and ``restated_labels``, the returned differences.
    """
    run = run_folder(spark, source_dir, output_dir)
    write_stage(hotspot_ops.current_lines(stages.raw_incidents(spark, source_dir)), f"{run}/current_lines")
    binned = hotspot_ops.bin_incidents(clean_ops.clean_incidents(read_stage(spark, f"{run}/current_lines")))
    labels = hotspot_ops.label_hotspots(hotspot_ops.cell_week_counts(binned))
    write_stage(hotspot_ops.cell_week_table(labels), f"{run}/restated_cell_weeks")
    restated = read_stage(spark, f"{run}/restated_cell_weeks")
    write_stage(hotspot_ops.restated_labels(stages.cell_weeks(spark, source_dir), restated), f"{run}/restated_labels")
    return read_stage(spark, f"{run}/restated_labels")


def labelled_csv_job(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Hand the labelled incidents over as CSV (``labelled_csv``) and return the weekly trend that the files give."""
    run = run_folder(spark, source_dir, output_dir)
    labelled = labelled_into(spark, source_dir, run)
    write_stage(labelled.select(*[F.col(c).alias(name) for c, name in CSV_HEADER.items()]), f"{run}/labelled_csv", "csv")
    return weekly_trend_from_csv(spark, f"{run}/labelled_csv")


def weekly_trend_from_csv(spark: SparkSession, path: str) -> DataFrame:
    """Incidents, active cells and hotspot cells per week of labelled incidents in CSV files.

    Rows without a week are left out. Stops with :class:`DataQualityError` when
    a week label holds no date. The needed columns are written first, so the
    files are parsed once for both the check and the trend.
    """
    fields = run_dir(spark, path, "csv_weeks")
    write_stage(read_csv_feed(spark, path, ("week", "lat_grid", "lon_grid", "hotspot")).where(F.col("week").isNotNull()), fields)
    rows = hotspot_ops.parse_week_label(read_stage(spark, fields))
    unread = rows.where(F.col("week_start").isNull()).select("week").limit(3).collect()
    if unread:
        raise DataQualityError(f"week labels without a date: {', '.join(repr(r[0]) for r in unread)}")
    return hotspot_ops.weekly_trend(rows.select("week_start", *[F.col(c).cast("double").alias(c) for c in hotspot_ops.CELL], F.col("hotspot").cast("int").alias("hotspot")))
