"""Alerts for cell-weeks whose count reaches the hotspot threshold while their week is still open."""

from __future__ import annotations

import math

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from hotgrid.operators import clean as clean_ops
from hotgrid.operators import hotspots as hotspot_ops
from hotgrid.session import run_stamp
from hotgrid.streaming.jobs import DAY_MICROS, closing_micros, on_time, read_landing

ALERTS = "week_start date, lat_grid double, lon_grid double, record_id bigint, alerted_at timestamp, batch_id bigint, attempt string"
OPEN_COUNTS = "week_start date, lat_grid double, lon_grid double, seen bigint"
FINISHED_BATCHES = "newest bigint, batch_id bigint, attempt string"


def _last_finished(spark: SparkSession, output_path: str, batch_id: int) -> Row | None:
    """The finished batch before ``batch_id``, in the attempt that readers take."""
    try:
        finished = spark.read.schema(FINISHED_BATCHES).parquet(f"{output_path}/finished")
    except AnalysisException:  # no batch is finished yet
        return None
    return finished.where(F.col("batch_id") < batch_id).orderBy(F.desc("batch_id"), "attempt").first()


def reaching_lines(lines: DataFrame, totals: DataFrame, needed: int) -> DataFrame:
    """The line with which each cell-week's count reaches ``needed``.

    ``totals`` has the lines ``seen`` before and those ``added`` now. Only the
    lines of cell-weeks that get there now are sorted.
    """
    reached = (totals.where((F.col("seen") < needed) & (F.col("seen") + F.col("added") >= needed))
               .select(*hotspot_ops.KEY, (F.lit(needed) - F.col("seen")).alias("missing")))
    place = F.row_number().over(Window.partitionBy(*hotspot_ops.KEY).orderBy("ingested_at", "record_id"))
    return (lines.join(reached, list(hotspot_ops.KEY)).withColumn("place", place).where(F.col("place") == F.col("missing"))
            .select(*hotspot_ops.KEY, "record_id", F.col("ingested_at").alias("alerted_at")))


def start_hotspot_alerts(spark: SparkSession, landing: str, schema: StructType, threshold: float, output_path: str, checkpoint: str,
                         trigger: dict | None = None, max_files_per_trigger: int | None = None, grace_days: int = 7) -> StreamingQuery:
    """Append one alert for every cell-week as soon as its on-time lines number at least ``threshold``.

    An alert names the line that reached the threshold (``record_id``) and its
    ``ingested_at`` as ``alerted_at``. Files must land in order of
    ``ingested_at``; within a micro-batch, lines are put in order of
    ``ingested_at`` and ``record_id``, so the size of batches doesn't matter. The
    checkpoint holds the count of every cell-week, up to the threshold, until
    lines have arrived ``grace_days`` after the week closed. A file may land so
    many days behind others; older lines are dropped. Late lines never count.

    Each micro-batch writes its alerts and the open counts, and then one row to
    the list of finished batches. A batch that is repeated after a failure starts
    from the same counts, and readers take one of its attempts.
    """
    needed = max(1, math.ceil(threshold))

    def add_alerts(batch: DataFrame, batch_id: int) -> None:
        session, attempt = batch.sparkSession, run_stamp()
        last = _last_finished(session, output_path, batch_id)
        oldest = last.newest - grace_days * DAY_MICROS if last and last.newest is not None else None
        newest = max((n for n in (last and last.newest, batch.agg(F.unix_micros(F.max("ingested_at"))).first()[0]) if n is not None), default=None)
        lines = hotspot_ops.bin_incidents(clean_ops.clean_incidents(batch, keep=("ingested_at",))).where(F.col("week_start").isNotNull() & on_time())
        if oldest is not None:
            lines = lines.where(F.unix_micros("ingested_at") >= oldest)
        lines = lines.select(*hotspot_ops.KEY, "record_id", "ingested_at").persist()
        totals = lines.groupBy(*hotspot_ops.KEY).agg(F.count(F.lit(1)).alias("added"))
        if last:
            before = session.read.schema(OPEN_COUNTS).parquet(f"{checkpoint}/open_counts/{last.attempt}")
            totals = before.join(totals, list(hotspot_ops.KEY), "full_outer").fillna(0, ["seen", "added"])
        else:
            totals = totals.withColumn("seen", F.lit(0).cast("bigint"))
        (reaching_lines(lines, totals, needed).withColumns({"batch_id": F.lit(batch_id).cast("bigint"), "attempt": F.lit(attempt)})
         .write.mode("append").parquet(f"{output_path}/alerts"))
        still_open = totals.where(closing_micros() > newest - grace_days * DAY_MICROS) if newest is not None else totals
        (still_open.select(*hotspot_ops.KEY, F.least(F.col("seen") + F.col("added"), F.lit(needed)).cast("bigint").alias("seen"))
         .write.parquet(f"{checkpoint}/open_counts/{attempt}"))
        (session.range(1).select(F.lit(newest).cast("bigint").alias("newest"), F.lit(batch_id).cast("bigint").alias("batch_id"), F.lit(attempt).alias("attempt"))
         .coalesce(1).write.mode("append").parquet(f"{output_path}/finished"))
        lines.unpersist()

    return (read_landing(spark, landing, schema, max_files_per_trigger).writeStream.option("checkpointLocation", f"{checkpoint}/progress")
            .foreachBatch(add_alerts).trigger(**(trigger or {"availableNow": True})).start())


def read_alerts(spark: SparkSession, output_path: str) -> DataFrame:
    """All alerts raised so far."""
    finished = spark.read.schema(FINISHED_BATCHES).parquet(f"{output_path}/finished").groupBy("batch_id").agg(F.min("attempt").alias("attempt"))
    return (spark.read.schema(ALERTS).parquet(f"{output_path}/alerts").join(finished, ["batch_id", "attempt"], "left_semi")
            .select(*hotspot_ops.KEY, "record_id", "alerted_at"))
