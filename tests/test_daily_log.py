"""The prediction log by day, and labelled incidents as CSV."""

from __future__ import annotations

import datetime
import os

import pytest
from pyspark.sql import functions as F

from hotgrid.operators import hotspots
from hotgrid.plans import daily_log, incidents, modeling, scoring, stages
from tests.oracle import assert_same


def test_log_by_day_counts_old_and_new_entries(spark, odd_dir, scratch):
    days = {r.log_date: r for r in daily_log.log_by_day_job(spark, odd_dir, scratch).collect()}
    assert {d: r.old_entries for d, r in days.items() if d and r.old_entries} == {r.day: r.entries for r in scoring.daily_trend(spark, odd_dir).collect()}
    assert sum(r.old_entries for r in days.values()) == stages.prediction_log(spark, odd_dir).count()
    assert sum(r.new_entries for r in days.values()) == scoring.score_requests_job(spark, odd_dir, scratch).count()


def test_appending_in_parts_gives_the_same_log_and_keeps_stored_files(spark, tiny_dir, scratch):
    model = modeling.trained_model_dir(spark, tiny_dir, "random_forest")
    requests, vocabulary = stages.requests(spark, tiny_dir), stages.vocabulary(spark, tiny_dir)
    parts = {"whole": [F.lit(True)], "halves": [F.col("request_id") % 2 == 0, F.col("request_id") % 2 == 1]}
    logs = {}
    for name, conditions in parts.items():
        path, stored = f"{scratch}/{name}", set()
        for i, condition in enumerate(conditions):
            daily_log.append_requests(spark, requests.where(condition), vocabulary, model, path, f"{scratch}/{name}_{i}")
            files = {(f"{folder}/{file}", os.path.getmtime(f"{folder}/{file}")) for folder, _, names in os.walk(path) for file in names if file.startswith("part-")}
            assert stored <= files
            stored = files
        logs[name] = daily_log.read_daily_log(spark, path)
    assert logs["whole"].exceptAll(logs["halves"]).count() == 0 == logs["halves"].exceptAll(logs["whole"]).count()
    day = logs["whole"].agg(F.min("log_date")).first()[0]
    some = daily_log.read_daily_log(spark, f"{scratch}/whole", day, day + datetime.timedelta(days=1))
    assert 0 < some.count() < logs["whole"].count()
    assert "PartitionFilters: [isnotnull(log_date" in some._jdf.queryExecution().toString()


def test_weekly_trend_comes_from_the_csv_files(spark, odd_dir):
    assert_same(incidents.labelled_csv_job(spark, odd_dir), odd_dir, hotspots.WEEKLY_TREND_SQL)


@pytest.mark.parametrize("label", ["2024-02-30/2024-03-07", "2024/W1", "soon"])
def test_week_label_without_a_date_stops_the_trend(spark, scratch, label):
    with open(f"{scratch}/a.csv", "w") as out:
        out.write(f"WEEK,LAT_GRID,LON_GRID,Hotspot\n2024-01-01/2024-01-07,1.0,2.0,1\n,1.0,2.0,1\n{label},1.0,2.0,0\n")
    with pytest.raises(incidents.DataQualityError, match=label):
        incidents.weekly_trend_from_csv(spark, scratch)


def test_weekly_trend_parses_its_files_once(spark, scratch, monkeypatch):
    parsed = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            parsed.add(batch.num_rows)
            yield batch

    rows = spark.createDataFrame([("2024-01-01/2024-01-07", "34.1", "-118.2", "1")] * 3, "week string, lat_grid string, lon_grid string, hotspot string")
    monkeypatch.setattr(incidents, "read_csv_feed", lambda *_: rows.mapInArrow(count, rows.schema))
    trend = incidents.weekly_trend_from_csv(spark, scratch).collect()
    assert [(r.incidents, r.cells, r.hotspot_cells) for r in trend] == [(3, 1, 1)] and parsed.value == 3
