"""Scoring requests with the saved forest and analysing the prediction log."""

from __future__ import annotations

import datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hotgrid.operators import features as feature_ops
from hotgrid.operators import models as model_ops
from hotgrid.operators import prediction_log as log_ops
from hotgrid.operators import requests as request_ops
from hotgrid.operators.ranking import add_position
from hotgrid.plans import incidents, modeling, stages
from hotgrid.session import work_dir
from hotgrid.sources import append_log, read_stage, table_path, write_stage
from hotgrid.sources import export_log_csv as write_log_csv

SCORED_COLUMNS = ("request_id", *log_ops.LOG_COLUMNS)
FORECAST_FEATURES = ("week_start", "lat_grid", "lon_grid", "year", "month", *feature_ops.MODE_COLUMNS, *feature_ops.HISTORY_FEATURES)


class InvalidLogRows(RuntimeError):
    """Raised instead of appending log rows that break the log's rules."""


def normalize_requests(spark: SparkSession, source_dir: str) -> DataFrame:
    return request_ops.normalize_requests(stages.requests(spark, source_dir))


def check_requests(spark: SparkSession, source_dir: str) -> DataFrame:
    return request_ops.check_requests(stages.requests(spark, source_dir))


def check_ranges(spark: SparkSession, source_dir: str, bounds: dict | None = None) -> DataFrame:
    return request_ops.check_ranges(normalize_requests(spark, source_dir), stages.vocabulary(spark, source_dir),
                                    bounds)


def score_validated(validated: DataFrame, preprocessor, model, at) -> DataFrame:
    """Score the requests without findings and shape them as log records stamped ``at``."""
    valid = validated.where(F.size("violations") == 0).drop("violations", "raw")
    scored = model_ops.score(valid, preprocessor, model, keep=("request_id", *request_ops.FORM_FEATURES))
    return log_ops.log_records(scored, at)


def quarantine_rows(validated: DataFrame) -> DataFrame:
    """Rejected requests: their raw text and the list of findings."""
    return validated.where(F.size("violations") > 0).select("raw.*", "violations")


def score_requests_job(spark: SparkSession, source_dir: str, output_dir: str | None = None,
                       at: datetime.datetime | None = None, model_path: str | None = None,
                       log_path: str | None = None) -> DataFrame:
    """Normalise and validate requests, quarantine the rejected ones, score the rest, append to the log.

    ``model_path`` holds a saved preprocessor and forest (default: the forest
    trained from ``source_dir``, trained first if absent); loading fails when
    either artifact is missing. ``at`` stamps every row of this run.
    """
    out = incidents.run_folder(spark, source_dir, output_dir)
    path = model_path or modeling.trained_model_dir(spark, source_dir, "random_forest", output_dir)
    preprocessor, model = modeling.load_artifacts(path, "random_forest")
    at = at or datetime.datetime.now(datetime.timezone.utc).replace(tzinfo=None)
    write_stage(request_ops.validated_requests(stages.requests(spark, source_dir),
                                               stages.vocabulary(spark, source_dir)), f"{out}/validated")
    validated = read_stage(spark, f"{out}/validated")
    write_stage(quarantine_rows(validated), f"{out}/quarantine")
    stamp = F.lit(at.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")
    write_stage(score_validated(validated, preprocessor, model, stamp), f"{out}/scored_requests")
    scored = read_stage(spark, f"{out}/scored_requests").select(*SCORED_COLUMNS)
    log_path = log_path or work_dir(spark, source_dir, "prediction_log")
    append_checked(log_ops.with_entry_ids(scored, last_entry(spark, log_path)), log_path)
    return scored


def prediction_log_job(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Score the submitted requests into the existing prediction log; returns the whole extended log.

    The run folder receives the log as ``prediction_history.parquet``, so every
    log report runs on it with that folder as its source, and each report's
    result under ``reports``. Rejected requests are quarantined by the scoring
    job, which also refuses invalid new entries.
    """
    out = incidents.run_folder(spark, source_dir, output_dir)
    scored = score_requests_job(spark, source_dir, output_dir)
    write_stage(log_ops.extend_log(stages.prediction_log(spark, source_dir), scored), table_path(out, stages.LOG))
    for report in (log_kpis, probability_histogram, daily_trend, map_points, log_facets, check_predictions):
        write_stage(report(spark, out), f"{out}/reports/{report.__name__}")
    return stages.prediction_log(spark, out)


def forecast_next_week_job(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Rank the grid cells by the probability of being a hotspot in the first week after the data.

    Cells need three active weeks of history. Uses the saved forest, trained
    first if there is none, and writes the ``forecast`` table.
    """
    out = incidents.run_folder(spark, source_dir, output_dir)
    artifacts = modeling.load_artifacts(modeling.trained_model_dir(spark, source_dir, "random_forest", output_dir), "random_forest")
    rows = feature_ops.next_week_rows(stages.labelled_rollup(spark, source_dir))
    write_stage(model_ops.score(rows, *artifacts, keep=FORECAST_FEATURES), f"{out}/scored_cells")
    scored = read_stage(spark, f"{out}/scored_cells")
    ranked = add_position(scored, -F.floor(F.col("probability") * 1000), F.desc("probability"), "lat_grid", "lon_grid", name="rank")
    write_stage(ranked.withColumn("rank", F.col("rank").cast("int")), f"{out}/forecast")
    return read_stage(spark, f"{out}/forecast")


# Prediction-log reports over the ``prediction_history`` table.

def log_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    return log_ops.log_kpis(stages.prediction_log(spark, source_dir))


def probability_histogram(spark: SparkSession, source_dir: str, bins: int = 10) -> DataFrame:
    return log_ops.probability_histogram(stages.prediction_log(spark, source_dir), bins)


def daily_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    return log_ops.daily_trend(stages.prediction_log(spark, source_dir))


def map_points(spark: SparkSession, source_dir: str) -> DataFrame:
    return log_ops.map_points(stages.prediction_log(spark, source_dir))


def log_facets(spark: SparkSession, source_dir: str) -> DataFrame:
    return log_ops.log_facets(stages.prediction_log(spark, source_dir))


def filter_log(spark: SparkSession, source_dir: str, label: str | None = None, area: str | None = None,
               probability: tuple[float, float] = (0.0, 1.0), dates: tuple | None = None) -> DataFrame:
    return log_ops.filter_log(stages.prediction_log(spark, source_dir), label, area, probability, dates)


def check_predictions(spark: SparkSession, source_dir: str) -> DataFrame:
    return log_ops.check_predictions(stages.prediction_log(spark, source_dir))


def export_log_csv(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the whole log as CSV in export order with a header; returns the exported frame."""
    out = incidents.run_folder(spark, source_dir, output_dir)
    frame = log_ops.export_frame(stages.prediction_log(spark, source_dir))
    write_log_csv(frame, f"{out}/prediction_log_csv")
    return frame


def last_entry(spark: SparkSession, log_path: str) -> int:
    """The largest ``entry_id`` of a log, or 0 for a log that doesn't exist yet."""
    try:
        return spark.read.parquet(log_path).agg(F.max("entry_id")).first()[0] or 0
    except AnalysisException:
        return 0


def append_checked(log_rows: DataFrame, log_path: str) -> None:
    """Append rows to a log table after :func:`check_predictions` finds nothing."""
    bad = log_ops.check_predictions(log_rows).limit(1).count()
    if bad:
        raise InvalidLogRows("rows with an invalid probability or prediction were not appended")
    append_log(log_rows, log_path)
