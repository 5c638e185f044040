"""Spark session defaults and the shared work folder."""

from __future__ import annotations

import datetime
import hashlib
import uuid

from pyspark.sql import SparkSession


def build_session(master: str | None = None, app_name: str = "hotgrid", shuffle_partitions: int | None = None,
                  extra: dict | None = None) -> SparkSession:
    """Session with the settings the operators assume.

    UTC session time, ANSI mode, adaptive execution with skew-join splitting
    and Arrow transfer. On a cluster leave ``master`` unset and size
    ``shuffle_partitions`` to the data (AQE coalesces small partitions).
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.ansi.enabled": "true",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Stage tables, model artifacts and stream checkpoints default to folders
    under it, so every executor can reach them. The setting must be present.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise ValueError("spark.checkpoint.dir is not set; point it at a folder shared by the cluster")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def work_dir(spark: SparkSession, source_dir: str, *parts: str) -> str:
    """Folder for outputs derived from ``source_dir``, under the shared root."""
    tag = hashlib.sha1(source_dir.rstrip("/").encode("utf-8")).hexdigest()[:12]
    return "/".join([checkpoint_root(spark), "hotgrid", tag, *parts])


def run_stamp() -> str:
    """Sortable, unique name for one run's folder."""
    stamp = datetime.datetime.now(datetime.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{stamp}-{uuid.uuid4().hex[:8]}"


def new_folder(parent: str) -> str:
    """A fresh subfolder of ``parent`` for one run's outputs."""
    return f"{parent.rstrip('/')}/{run_stamp()}"


def run_dir(spark: SparkSession, source_dir: str, *parts: str) -> str:
    """A fresh folder for one run's outputs under the shared root, so earlier results stay readable."""
    return work_dir(spark, source_dir, *parts, run_stamp())
