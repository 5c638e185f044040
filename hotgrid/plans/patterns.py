"""Jobs on how incidents and hotspots lie in space and time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hotgrid.operators import near_repeats as repeat_ops
from hotgrid.operators import zones as zone_ops
from hotgrid.plans import stages
from hotgrid.plans.incidents import run_folder
from hotgrid.session import checkpoint_root
from hotgrid.sources import read_stage, write_stage


def near_repeat_job(spark: SparkSession, source_dir: str, output_dir: str | None = None, max_lag: int = 28) -> DataFrame:
    """Pairs of incidents in the same or an adjoining cell by days between them, against the number expected by chance.

    Writes ``cell_days`` (daily totals per cell) and ``near_repeats``.
    """
    run = run_folder(spark, source_dir, output_dir)
    write_stage(repeat_ops.cell_days(stages.binned_incidents(spark, source_dir)), f"{run}/cell_days")
    write_stage(repeat_ops.near_repeats(read_stage(spark, f"{run}/cell_days"), max_lag), f"{run}/near_repeats")
    return read_stage(spark, f"{run}/near_repeats")


def hotspot_zones_job(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Each week's connected areas of hotspot cells.

    Writes ``zone_members`` (the zone of every hotspot cell-week) and ``zones``.
    """
    run = run_folder(spark, source_dir, output_dir)
    checkpoint_root(spark)
    members = zone_ops.zone_members(stages.cell_weeks(spark, source_dir))
    write_stage(members, f"{run}/zone_members")
    write_stage(zone_ops.zone_table(read_stage(spark, f"{run}/zone_members")), f"{run}/zones")
    return read_stage(spark, f"{run}/zones")
