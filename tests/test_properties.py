"""Properties that must hold whatever the data: conservation, partition independence, brute-force agreement."""

from __future__ import annotations

import datetime
import random

import pytest
from pyspark.sql import functions as F

from hotgrid.functions import hour_from_hhmm
from hotgrid.operators import features, hotspots
from hotgrid.plans import stages


def test_cell_week_counts_add_up_to_dated_incidents(spark, odd_dir):
    binned = stages.binned_incidents(spark, odd_dir)
    dated = binned.where(F.col("week_start").isNotNull()).count()
    cell_weeks = stages.cell_weeks(spark, odd_dir)
    assert cell_weeks.agg(F.sum("crime_count")).first()[0] == dated
    labelled = stages.labelled_incidents(spark, odd_dir)
    assert labelled.count() == stages.cleaned_incidents(spark, odd_dir).count()
    assert labelled.where(F.col("week_start").isNull() & F.col("hotspot").isNotNull()).count() == 0


def test_splits_are_disjoint_and_complete(spark, odd_dir):
    table = stages.feature_rows(spark, odd_dir)
    train, test = features.time_split(table)
    assert train.count() + test.count() == table.count()
    assert train.join(test, list(hotspots.KEY)).count() == 0
    assert table.groupBy(*hotspots.KEY).count().where(F.col("count") > 1).count() == 0


def test_rollup_does_not_depend_on_partitioning(spark, tiny_dir):
    binned = stages.binned_incidents(spark, tiny_dir)
    one = features.cell_week_rollup(binned)
    many = features.cell_week_rollup(binned.repartition(13, "record_id"))
    assert one.exceptAll(many).count() == 0 and many.exceptAll(one).count() == 0


def _random_cells(seed: int, cells: int = 4, weeks: int = 40):
    rng = random.Random(seed)
    start = datetime.date(2020, 1, 6)
    rows = []
    for c in range(cells):
        for w in range(weeks):
            if rng.random() < 0.55:
                rows.append((start + datetime.timedelta(weeks=w), 34.0 + c / 100, -118.0, rng.randint(1, 9), 0))
    return rows


def test_history_features_match_brute_force(spark):
    rows = _random_cells(3)
    df = spark.createDataFrame(rows, "week_start date, lat_grid double, lon_grid double, crime_count bigint, "
                                     "hotspot int")
    got = {(r.week_start, r.lat_grid): tuple(r[c] for c in features.HISTORY_FEATURES)
           for r in features.drop_warmup(features.add_history(df)).collect()}
    expected = {}
    for lat in {r[1] for r in rows}:
        series = sorted((r[0], r[3]) for r in rows if r[1] == lat)
        counts = [c for _, c in series]
        for i in range(3, len(series)):
            expected[(series[i][0], lat)] = (counts[i - 1], counts[i - 2], counts[i - 3], sum(counts[max(0, i - 4):i]),
                                             sum(counts[:i]))
    assert got == expected


def test_calendar_lags_match_brute_force(spark):
    rows = _random_cells(5)
    df = spark.createDataFrame(rows, "week_start date, lat_grid double, lon_grid double, crime_count bigint, "
                                     "hotspot int")
    got = {(r.week_start, r.lat_grid): tuple(r[c] for c in features.HISTORY_FEATURES)
           for r in features.calendar_lag_features(df).collect()}
    expected = {}
    for lat in {r[1] for r in rows}:
        by_week = {r[0]: r[3] for r in rows if r[1] == lat}
        first = min(by_week)

        def c(day):
            return by_week.get(day, 0)

        for week in by_week:
            if week >= first + datetime.timedelta(days=21):
                back = [c(week - datetime.timedelta(weeks=k)) for k in range(1, 5)]
                total = sum(v for d, v in by_week.items() if d < week)
                expected[(week, lat)] = (back[0], back[1], back[2], sum(back), total)
    assert got == expected


@pytest.mark.parametrize("text,hour", [
    ("5", 0), ("30", 0), ("530", 5), ("1230", 12), ("2359", 23), ("2400", None), ("99999", None), ("12:30", 12), (" 945 ", 9), ("abc", None), ("", None), (None, None),
])
def test_hours_of_written_times(spark, text, hour):
    assert spark.createDataFrame([(text,)], "t string").select(hour_from_hhmm(F.col("t"))).first()[0] == hour


def test_every_time_of_day_gives_its_hour(spark):
    times = spark.range(24 * 60).selectExpr("cast(id div 60 as int) as hour", "cast(100 * (id div 60) + id % 60 as string) as t")
    assert times.where(hour_from_hhmm(F.col("t")) != F.col("hour")).count() == 0


def test_cleaning_report_from_the_written_table_matches_the_raw_report(spark, odd_dir):
    from hotgrid.operators import clean
    raw = stages.raw_incidents(spark, odd_dir)
    direct = clean.cleaning_report(raw).first().asDict()
    from_table = clean.cleaning_report_from(raw.count(), clean.clean_incidents(raw)).first().asDict()
    assert direct == from_table


def test_csv_round_trip_cleans_to_the_same_table(spark, odd_dir, scratch):
    from hotgrid.operators import clean
    from hotgrid.sources import read_incidents, write_stage
    raw = stages.raw_incidents(spark, odd_dir).drop("ingested_at")
    write_stage(raw, f"{scratch}/raw_csv", fmt="csv")
    again = read_incidents(spark, f"{scratch}/raw_csv", fmt="csv")
    from_parquet = clean.clean_incidents(raw)
    from_csv = clean.clean_incidents(again)
    assert from_csv.exceptAll(from_parquet).count() == 0 and from_parquet.exceptAll(from_csv).count() == 0


def test_changing_a_week_leaves_history_up_to_that_week_unchanged(spark):
    rows = _random_cells(11, cells=3, weeks=30)
    schema = "week_start date, lat_grid double, lon_grid double, crime_count bigint, hotspot int"
    changed_week = sorted({r[0] for r in rows})[12]
    altered = [(w, la, lo, c + 100 if w == changed_week else c, h) for w, la, lo, c, h in rows]

    def history(data):
        df = features.add_history(spark.createDataFrame(data, schema))
        return {(r.week_start, r.lat_grid): tuple(r[c] for c in features.HISTORY_FEATURES) for r in df.collect()}

    before, after = history(rows), history(altered)
    for key, value in before.items():
        if key[0] <= changed_week:
            assert after[key] == value, key
    assert any(after[k] != v for k, v in before.items() if k[0] > changed_week)
