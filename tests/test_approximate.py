"""Approximate queries stay within their stated error of the exact answers; the forest beats chance."""

from __future__ import annotations

from pyspark.sql import functions as F

from hotgrid.operators import profile
from hotgrid.plans import modeling, reports, stages
from tests.conftest import data_root


def _rank_ok(sorted_values, value, q, eps=0.001):
    n = len(sorted_values)
    return any(v == value and abs(j - q * n) <= eps * n + 1 for j, v in enumerate(sorted_values, start=1))


def test_threshold_approx_is_within_rank_error(spark, odd_dir):
    counts = sorted(r.crime_count for r in stages.cell_weeks(spark, odd_dir).select("crime_count").collect())
    row = reports.hotspot_threshold_approx(spark, odd_dir).first()
    assert _rank_ok(counts, row.threshold, 0.75)
    assert row.hotspots == sum(1 for c in counts if c >= row.threshold)


def test_describe_numeric_approx_quartiles_are_within_rank_error(spark, odd_dir):
    cleaned = stages.cleaned_incidents(spark, odd_dir)
    exact = {r.column_name: r for r in reports.describe_numeric(spark, odd_dir).collect()}
    for r in reports.describe_numeric_approx(spark, odd_dir).collect():
        values = sorted(x[0] for x in cleaned.select(F.col(r.column_name).cast("double")).collect()
                        if x[0] is not None)
        for q, got in ((0.25, r.q25), (0.5, r.q50), (0.75, r.q75)):
            assert _rank_ok(values, got, q), (r.column_name, q, got)
        e = exact[r.column_name]
        assert (r["count"], r["min"], r["max"]) == (e["count"], e["min"], e["max"])


def test_coverage_approx_is_within_five_percent(spark, odd_dir):
    dated = stages.binned_incidents(spark, odd_dir).where(F.col("week_start").isNotNull())
    exact = dated.agg(F.count_distinct("week_start").alias("weeks"),
                      F.count_distinct("lat_grid", "lon_grid").alias("cells"),
                      F.count_distinct("area_name").alias("areas")).first()
    approx = reports.coverage_approx(spark, odd_dir).first()
    for c in ("weeks", "cells", "areas"):
        assert abs(approx[c] - exact[c]) <= 0.05 * exact[c] + 0.5, c


def test_value_histogram_counts_every_non_null_value(spark, odd_dir):
    cleaned = stages.cleaned_incidents(spark, odd_dir)
    hist = profile._value_histogram(cleaned, ["lat", "hour"])
    totals = {r.column_name: r.n for r in hist.groupBy("column_name").agg(F.sum("n").alias("n")).collect()}
    assert totals == {"lat": cleaned.where(F.col("lat").isNotNull()).count(),
                      "hour": cleaned.where(F.col("hour").isNotNull()).count()}


def test_forest_beats_chance_on_the_held_out_year(spark, tmp_path):
    source = f"{data_root()}/sf0.01"
    metrics = modeling.train_forest_job(spark, source, str(tmp_path)).first()
    assert metrics.tn + metrics.fp + metrics.fn + metrics.tp >= 1000
    assert metrics.roc_auc > 0.5
