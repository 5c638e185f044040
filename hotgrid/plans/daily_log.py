"""The prediction log stored by day, so that new entries are appended and dated reports read only their days."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hotgrid.functions import parse_log_time
from hotgrid.operators import models as model_ops
from hotgrid.operators import prediction_log as log_ops
from hotgrid.operators import requests as request_ops
from hotgrid.plans import incidents, modeling, scoring, stages
from hotgrid.sources import read_stage, write_stage

DAILY_LOG = ("entry_id bigint, request_id bigint, logged_at string, year int, month int, day_of_week string, hour int, area int, area_name string, "
             "lat_grid double, lon_grid double, dominant_crime_type string, dominant_premise string, prev_week_crime_count bigint, "
             "prev_2_week_crime_count bigint, prev_3_week_crime_count bigint, rolling_4_week_crime_count bigint, grid_total_previous_crimes bigint, "
             "prediction int, prediction_label string, probability double, log_date date")


def append_entries(entries: DataFrame, log_path: str) -> None:
    """Add log entries to the folders of their days; stored entries aren't touched.

    An entry without a valid time goes to a folder of its own. A busy day is
    written by several tasks.
    """
    types = dict(part.strip().split() for part in DAILY_LOG.split(","))
    given = entries.withColumn("log_date", F.to_date(parse_log_time(F.col("logged_at"))))
    columns = [(F.col(c) if c in given.columns else F.lit(None)).cast(kind).alias(c) for c, kind in types.items()]
    given.select(*columns).hint("rebalance", "log_date").write.mode("append").partitionBy("log_date").parquet(log_path)


def read_daily_log(spark: SparkSession, log_path: str, first: datetime.date | None = None, last: datetime.date | None = None) -> DataFrame:
    """The log, or its days from ``first`` to ``last``; other days aren't read. Every log report runs on it."""
    log = spark.read.schema(DAILY_LOG).parquet(log_path)
    if first:
        log = log.where(F.col("log_date") >= F.lit(first))
    return log.where(F.col("log_date") <= F.lit(last)) if last else log


def append_requests(spark: SparkSession, requests: DataFrame, vocabulary: DataFrame, model_path: str, log_path: str, out: str) -> None:
    """Score the valid ones of ``requests`` into the log, each at its own submission time; quarantine the others under ``out``."""
    write_stage(request_ops.validated_requests(requests, vocabulary), f"{out}/validated")
    validated = read_stage(spark, f"{out}/validated")
    write_stage(scoring.quarantine_rows(validated), f"{out}/quarantine")
    valid = validated.where(F.size("violations") == 0).withColumn("logged_at", F.date_format("raw.submitted_at", "yyyy-MM-dd HH:mm:ss"))
    scored = model_ops.score(valid, *modeling.load_artifacts(model_path, "random_forest"), keep=("request_id", "logged_at", *request_ops.FORM_FEATURES))
    write_stage(scored, f"{out}/scored")
    scored = read_stage(spark, f"{out}/scored")
    if log_ops.check_predictions(scored.withColumn("entry_id", F.col("request_id"))).limit(1).count():
        raise scoring.InvalidLogRows("rows with an invalid probability or prediction were not appended")
    append_entries(scored, log_path)


def entries_by_day(log: DataFrame) -> DataFrame:
    """Entries per day, those of the earlier log apart from those scored into this one; undated ones share a row."""
    new = F.col("request_id").isNotNull()
    return log.groupBy("log_date").agg(F.count_if(~new).alias("old_entries"), F.count_if(new).alias("new_entries"))


def log_by_day_job(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Store the existing prediction log by day (``log_by_day``), append all scored requests, and count both per day."""
    out = incidents.run_folder(spark, source_dir, output_dir)
    log_path = f"{out}/log_by_day"
    append_entries(stages.prediction_log(spark, source_dir), log_path)
    append_requests(spark, stages.requests(spark, source_dir), stages.vocabulary(spark, source_dir),
                    modeling.trained_model_dir(spark, source_dir, "random_forest", output_dir), log_path, out)
    return entries_by_day(read_daily_log(spark, log_path))
