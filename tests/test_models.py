"""Training jobs: metric identities, reload round trip and importances."""

from __future__ import annotations

import datetime
import threading
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from hotgrid.operators import features as feature_ops
from hotgrid.operators import models as model_ops
from hotgrid.operators import quality
from hotgrid.operators.quality import GateFailed
from hotgrid.plans import incidents, modeling, scoring, stages
from hotgrid.sources import read_stage


@pytest.fixture(scope="module")
def trained(spark, tiny_dir, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("models"))
    metrics = {name: modeling.train_model_job(spark, tiny_dir, name, out).collect()[0]
               for name in model_ops.MODEL_NAMES}
    return out, metrics


def test_metrics_agree_with_the_test_split(spark, tiny_dir, trained):
    out, metrics = trained
    test = stages.feature_rows(spark, tiny_dir).where(F.col("split") == "test")
    n, hot = test.count(), test.where(F.col("hotspot") == 1).count()
    for m in metrics.values():
        assert m.tn + m.fp + m.fn + m.tp == n
        assert m.tp + m.fn == hot
        assert m.accuracy == pytest.approx((m.tp + m.tn) / n)
        for value in (m.accuracy, m.precision, m.recall, m.f1_score):
            assert 0.0 <= value <= 1.0
        assert m.roc_auc is None or 0.0 <= m.roc_auc <= 1.0


def test_reloaded_forest_scores_identically(spark, tiny_dir, trained):
    out, _ = trained
    path = modeling.latest_model_dir(spark, tiny_dir, "random_forest", out)
    saved = read_stage(spark, f"{path}/test_scores")
    preprocessor, model = modeling.load_artifacts(path, "random_forest")
    test = feature_ops.time_split(stages.feature_rows(spark, tiny_dir))[1]
    again = model_ops.score(test, preprocessor, model, keep=modeling.SCORE_KEYS)
    key = list(modeling.SCORE_KEYS)
    diff = saved.join(again, key).where(
        (saved.prediction != again.prediction) | (saved.probability != again.probability))
    assert diff.count() == 0
    assert saved.where((F.col("probability") < 0) | (F.col("probability") > 1)).count() == 0
    assert set(r.prediction_label for r in saved.select("prediction_label").distinct().collect()) <= {
        "HOTSPOT", "NOT A HOTSPOT"}


def test_missing_artifacts_fail(spark, tiny_dir, scratch):
    with pytest.raises(Exception):
        modeling.load_artifacts(f"{scratch}/nothing", "random_forest")
    assert modeling.latest_model_dir(spark, tiny_dir, "random_forest", scratch) is None


def test_training_again_adds_a_version_and_keeps_the_first(spark, tiny_dir, trained):
    out, _ = trained
    first = modeling.latest_model_dir(spark, tiny_dir, "decision_tree", out)
    modeling.train_model_job(spark, tiny_dir, "decision_tree", out)
    second = modeling.latest_model_dir(spark, tiny_dir, "decision_tree", out)
    assert second > first
    modeling.load_artifacts(first, "decision_tree")


def test_importances_cover_every_slot_and_sum_to_one(spark, tiny_dir, trained):
    out, _ = trained
    imp = modeling.feature_importances(spark, tiny_dir, out)
    slots = modeling.preprocessor_slots(spark, tiny_dir)
    assert sorted(r.feature for r in imp.collect()) == sorted(r.slot_name for r in slots.collect())
    summary = modeling.importance_summary(spark, tiny_dir, out).collect()[0]
    assert summary.importance_sum == pytest.approx(1.0, abs=1e-6)
    assert 0.0 <= summary.lowest <= summary.highest <= 1.0
    top = modeling.top_importances(spark, tiny_dir, 20, out).collect()
    first = imp.where(F.col("rank") <= 20).orderBy("rank").collect()
    assert [(r.rank, r.feature) for r in top] == [(r.rank, r.feature) for r in first]


def test_compare_models_lists_three_models(spark, tiny_dir, trained):
    out, _ = trained
    rows = modeling.compare_models(spark, tiny_dir, out).collect()
    assert sorted(r.model for r in rows) == sorted(model_ops.MODEL_NAMES)


def test_inconsistent_labels_are_found_however_partitioned(spark, tiny_dir, scratch):
    labelled = incidents.labelled_incidents_job(spark, tiny_dir, scratch)
    key = ["week_start", "lat_grid", "lon_grid"]
    busy = (labelled.where(F.col("week_start").isNotNull()).groupBy(*key)
            .agg(F.min("record_id").alias("victim"), F.count(F.lit(1)).alias("n"))
            .where(F.col("n") > 1).orderBy("victim").first())
    broken = labelled.withColumn(
        "crime_count", F.when(F.col("record_id") == busy.victim, F.col("crime_count") + 1)
        .otherwise(F.col("crime_count")))
    assert feature_ops.inconsistent_groups(labelled.repartition(7, "record_id")).count() == 0
    found = feature_ops.inconsistent_groups(broken.repartition(5)).collect()
    assert [(r.week_start, r.lat_grid, r.lon_grid, r.count_values) for r in found] == [
        (busy.week_start, busy.lat_grid, busy.lon_grid, 2)]
    assert feature_ops.rollup_labelled(broken).where(~F.col("consistent")).count() == 1


def test_models_share_one_feature_table(spark, tiny_dir, trained):
    out, _ = trained
    assert len(list(Path(out, "feature_tables").iterdir())) == 1


def test_training_stops_on_unfit_inputs(spark, tiny_dir, trained):
    table = incidents.current_features(spark, tiny_dir, trained[0]).withColumn("noise", F.lit(1))
    modeling.check_inputs(table)
    numeric = feature_ops.NUMERIC_FEATURES
    for unfit, used in ((table, (*numeric, "crime_count")), (table, (*numeric, "noise")), (table.drop("hour"), numeric),
                        (table.withColumn("hour", F.when(F.col("split") == "train", F.col("hour"))), numeric)):
        with pytest.raises(GateFailed):
            modeling.check_inputs(unfit, used)


def test_unchanged_files_reuse_the_rollup_and_changed_ones_do_not(spark, tiny_dir, scratch):
    folder = f"{scratch}/incident_reports.parquet"
    lines = spark.read.parquet(f"{tiny_dir}/incident_reports.parquet")
    lines.write.parquet(folder)
    first = stages.input_signature(spark, folder)
    before = stages.cell_weeks(spark, scratch).agg(F.sum("crime_count")).first()[0]
    assert stages.input_signature(spark, folder) == first
    lines.write.mode("append").parquet(folder)
    assert stages.input_signature(spark, folder) != first
    assert stages.cell_weeks(spark, scratch).agg(F.sum("crime_count")).first()[0] == 2 * before


def test_model_inputs_are_clean_and_each_rule_counts_columns(spark, tiny_dir, trained):
    table = incidents.current_features(spark, tiny_dir, trained[0])
    assert {r.violations for r in quality.check_model_inputs(*modeling.model_inputs(table)).collect()} == {0}
    train, test = modeling.model_inputs(table)
    unfit = (test.drop("hour").withColumns({"hotspot": F.lit(1), "noise": F.lit(1), "area": F.col("area").cast("string"),
                                            "lat_grid": F.lit(float("nan")), "area_name": F.lit(None).cast("string")}))
    found = {(r.split, r.rule): r.violations for r in quality.check_model_inputs(train, unfit).collect()}
    assert len(found) == 10 and {rule: n for (split, rule), n in found.items() if split == "test"} == {
        "leaked": 1, "missing": 1, "unexpected": 1, "not_numeric": 1, "nulls": 2}
    with pytest.raises(GateFailed, match="noise"):
        quality.check_model_inputs(train, unfit, strict=True)


def test_importance_findings(spark, tiny_dir, trained):
    assert {r.rule: r.violations for r in modeling.check_importances(spark, tiny_dir, trained[0]).collect()} == {
        "missing_column": 0, "not_numeric": 0, "missing_name": 0}
    rows = [("a", "0.5"), (" ", "x"), (None, None), ("b", "NaN"), ("b", "NaN")]
    table = spark.createDataFrame(rows, "feature string, importance string")
    counts = lambda df: {r.rule: r.violations for r in quality.check_importances(df).collect()}
    assert counts(table) == {"missing_column": 0, "not_numeric": 4, "missing_name": 2}
    assert counts(table.drop("feature")) == {"missing_column": 1, "not_numeric": 4, "missing_name": 0}
    with pytest.raises(GateFailed):
        quality.check_importances(table, strict=True)


def test_forecast_continues_each_cells_history(spark, tiny_dir, trained):
    forecast = scoring.forecast_next_week_job(spark, tiny_dir, trained[0]).collect()
    weeks = {}
    for r in stages.cell_weeks(spark, tiny_dir).orderBy("week_start").collect():
        weeks.setdefault((r.lat_grid, r.lon_grid), []).append((r.week_start, r.crime_count))
    coming = max(w[-1][0] for w in weeks.values()) + datetime.timedelta(days=7)
    assert {(r.lat_grid, r.lon_grid) for r in forecast} == {cell for cell, w in weeks.items() if len(w) >= 3}
    for r in forecast:
        counts = [n for _, n in weeks[r.lat_grid, r.lon_grid]]
        assert (r.week_start, r.year, r.month) == (coming, coming.year, coming.month)
        assert [r.prev_week_crime_count, r.prev_2_week_crime_count, r.prev_3_week_crime_count] == counts[:-4:-1]
        assert (r.rolling_4_week_crime_count, r.grid_total_previous_crimes) == (sum(counts[-4:]), sum(counts))
    ranked = sorted(forecast, key=lambda r: (-r.probability, r.lat_grid, r.lon_grid))
    assert [r.rank for r in ranked] == list(range(1, len(forecast) + 1))


def test_training_rows_are_spread_by_their_number(spark, monkeypatch):
    monkeypatch.setattr(modeling, "ROWS_PER_TASK", 10)
    rows = spark.range(35).selectExpr("date_add(date'2024-01-01', int(id) * 7) as week_start", "34.1 as lat_grid", "-118.2 as lon_grid").coalesce(1)
    assert modeling.spread_rows(rows).rdd.getNumPartitions() == 4
    assert sorted(modeling.spread_rows(rows).collect()) == sorted(rows.collect())
    assert modeling.spread_rows(rows.limit(10)).rdd.getNumPartitions() == 1


def test_training_has_no_more_tasks_than_cores_until_rows_need_them(spark, monkeypatch):
    rows = spark.range(35).selectExpr("date_add(date'2024-01-01', int(id) * 7) as week_start", "34.1 as lat_grid", "-118.2 as lon_grid").coalesce(1)
    monkeypatch.setattr(modeling, "ROWS_PER_TASK", 1)
    assert modeling.spread_rows(rows).rdd.getNumPartitions() == spark.sparkContext.defaultParallelism
    monkeypatch.setattr(modeling, "MOST_ROWS_PER_TASK", 2)
    assert modeling.spread_rows(rows).rdd.getNumPartitions() == 18


def test_fits_run_at_once_and_keep_their_order(spark):
    both = threading.Barrier(2, timeout=60)  # is passed only by two jobs that run at the same time

    def job(number):
        both.wait()
        return spark.range(number).count()

    assert modeling.at_once(spark, [partial(job, n) for n in (5, 3)]) == [5, 3]
    with pytest.raises(ZeroDivisionError):
        modeling.at_once(spark, [lambda: 1 / 0])
