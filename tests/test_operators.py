"""Hand-built cases with known answers for the operators' exact semantics.

All rows here are made up for the tests.
"""

from __future__ import annotations

import datetime

import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from hotgrid.functions import grid_floor, hour_from_hhmm, parse_occurrence, week_label, week_start
from hotgrid.operators import clean, evaluate, features, hotspots, preprocess, profile

RAW_SCHEMA = ("record_id bigint, date_occ string, time_occ string, area string, area_name string, crm_cd string, "
              "crm_cd_desc string, premis_desc string, lat string, lon string")


def raw_rows(spark, rows):
    return spark.createDataFrame(rows, RAW_SCHEMA)


def test_hour_from_hhmm(spark):
    texts = ["30", "530", "1230", "2359", "12:30", "2400", "abc", "", None, " 0711 ", "99999"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(hour_from_hhmm(F.col("t"))).collect()]
    assert got == [0, 5, 12, 23, 12, None, None, None, None, 7, None]


def test_hour_falls_back_to_occurrence_time_then_minus_one(spark):
    df = raw_rows(spark, [
        (1, "03/01/2020 01:30:00 PM", "2400", "1", "A", "510", "X", "P", "34.1", "-118.2"),
        (2, "bad date", "2400", "1", "A", "510", "X", "P", "34.1", "-118.2"),
    ])
    got = {r.record_id: r.hour for r in clean.clean_incidents(df).collect()}
    assert got == {1: 13, 2: -1}


def test_drop_invalid_coordinates(spark):
    df = raw_rows(spark, [
        (1, None, None, None, None, None, None, None, "0", "-118.2"),
        (2, None, None, None, None, None, None, None, "34.1", "0"),
        (3, None, None, None, None, None, None, None, None, "-118.2"),
        (4, None, None, None, None, None, None, None, "95", "200"),
        (5, None, None, None, None, None, None, None, "NaN", "-118.2"),
        (6, None, None, None, None, None, None, None, " 34.1 ", "1d"),
        (7, None, None, None, None, None, None, None, "0.0", "-118.2"),
    ])
    kept = clean.clean_incidents(df).collect()
    assert [r.record_id for r in kept] == [4]
    row = kept[0]
    assert (row.area, row.crm_cd, row.area_name, row.crm_cd_desc, row.premis_desc) == (-1, -1, "Unknown", "Unknown",
                                                                                        "Unknown")


def test_codes_and_categories(spark):
    df = raw_rows(spark, [
        (1, "03/01/2020 12:00:00 AM", "1200", "1.0", " Padded ", "x", "NA", "", "34.1", "-118.2"),
        (2, "02/30/2022 12:00:00 AM", "1200", "NA", "N/A", "510", "null", "#N/A", "34.1", "-118.2"),
    ])
    rows = {r.record_id: r for r in clean.clean_incidents(df).collect()}
    assert (rows[1].area, rows[1].area_name, rows[1].crm_cd, rows[1].crm_cd_desc, rows[1].premis_desc) == (
        1, " Padded ", -1, "Unknown", "Unknown")
    assert rows[1].day_of_week == "Sunday" and rows[1].year == 2020
    assert rows[2].date_occ is None and rows[2].day_of_week is None and rows[2].area == -1
    assert (rows[2].area_name, rows[2].crm_cd) == ("Unknown", 510)


def test_parse_occurrence_is_strict(spark):
    texts = ["03/01/2020 12:00:00 AM", "3/1/2020 1:30:00 PM", "02/30/2022 12:00:00 AM", "2022-07-04", "N/A",
             "03/01/2020 12:00:00 am", "003/01/2020 12:00:00 AM", "03/01/2020 00:00:00 AM", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_occurrence(F.col("t"))).collect()]
    assert got == [datetime.datetime(2020, 3, 1), datetime.datetime(2020, 3, 1, 13, 30), None, None, None,
                   datetime.datetime(2020, 3, 1), None, None, None]


def test_dates_do_not_depend_on_the_session_zone(spark):
    df = spark.createDataFrame([("03/08/2020 02:30:00 AM",)], "t string")  # skipped by daylight saving in Los Angeles
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        assert df.select(parse_occurrence(F.col("t"))).first()[0] == datetime.datetime(2020, 3, 8, 2, 30)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_monday_weeks(spark):
    days = [datetime.date(2020, 1, 1), datetime.date(2023, 12, 31), datetime.date(2024, 1, 1)]
    df = spark.createDataFrame([(d,) for d in days], "d date")
    got = [r[0] for r in df.select(week_label(week_start(F.col("d")))).collect()]
    assert got == ["2019-12-30/2020-01-05", "2023-12-25/2023-12-31", "2024-01-01/2024-01-07"]


def test_grid_floor_in_binary_doubles(spark):
    values = [34.0522, 34.05, -118.2437, -118.25, -118.2501]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    assert [r[0] for r in df.select(grid_floor(F.col("v"))).collect()] == [34.05, 34.04, -118.25, -118.25, -118.26]


@pytest.mark.parametrize("counts,threshold,hot", [([1, 2, 3, 10], 4.75, 1), ([2, 2, 2, 2], 2.0, 4)])
def test_threshold_interpolates_and_ties_are_hot(spark, counts, threshold, hot):
    df = spark.createDataFrame([(datetime.date(2024, 1, 1), float(i), 0.0, c) for i, c in enumerate(counts)],
                               "week_start date, lat_grid double, lon_grid double, crime_count bigint")
    rows = hotspots.label_hotspots(df).collect()
    assert {r.threshold for r in rows} == {threshold}
    assert sum(r.hotspot for r in rows) == hot


def _incident(record_id, day, weekday, hour, area=1, area_name="A", crime="X", premise="P"):
    return (record_id, datetime.datetime.combine(day, datetime.time()), day.year, day.month, day.day, weekday, hour,
            area, area_name, 100, crime, premise, 34.1, -118.2)


CLEANED_SCHEMA = ("record_id bigint, date_occ timestamp_ntz, year int, month int, day int, day_of_week string, "
                  "hour int, area int, area_name string, crm_cd int, crm_cd_desc string, premis_desc string, "
                  "lat double, lon double")


def test_rollup_modes_break_ties_to_smallest_and_year_is_first_in_file_order(spark):
    monday = datetime.date(2024, 1, 1)
    rows = [_incident(3, monday + datetime.timedelta(days=4), "Friday", 3),
            _incident(1, monday, "Monday", 9),
            _incident(2, monday + datetime.timedelta(days=6), "Sunday", 7)]
    binned = hotspots.bin_incidents(spark.createDataFrame(rows, CLEANED_SCHEMA))
    r = features.cell_week_rollup(binned).collect()[0]
    assert (r.day_of_week, r.hour, r.crime_count, r["first"].record_id) == ("Friday", 3, 3, 1)


def test_history_counts_rows_not_calendar_weeks(spark):
    start = datetime.date(2020, 1, 6)
    weeks, counts = [1, 2, 5, 6, 7, 9], [2, 5, 1, 4, 3, 6]
    df = spark.createDataFrame(
        [(start + datetime.timedelta(weeks=w - 1), 34.0, -118.0, c) for w, c in zip(weeks, counts)],
        "week_start date, lat_grid double, lon_grid double, crime_count bigint")
    got = (features.drop_warmup(features.add_history(df)).orderBy("week_start")
           .select(*features.HISTORY_FEATURES).collect())
    assert [tuple(r) for r in got] == [(1, 5, 2, 8, 8), (4, 1, 5, 12, 12), (3, 4, 1, 13, 15)]


def test_calendar_lags_fill_quiet_weeks_with_zero(spark):
    start = datetime.date(2020, 1, 6)
    weeks, counts = [1, 2, 5, 6, 7, 9], [2, 5, 1, 4, 3, 6]
    df = spark.createDataFrame(
        [(start + datetime.timedelta(weeks=w - 1), 34.0, -118.0, c, 0) for w, c in zip(weeks, counts)],
        "week_start date, lat_grid double, lon_grid double, crime_count bigint, hotspot int")
    got = features.calendar_lag_features(df).orderBy("week_start").select(*features.HISTORY_FEATURES).collect()
    # weeks 5, 6, 7 and 9 are at least three weeks after week 1
    assert [tuple(r) for r in got] == [(0, 0, 5, 7, 7), (1, 0, 0, 6, 8), (4, 1, 0, 5, 12), (0, 3, 4, 8, 15)]


def test_scaling_uses_population_deviation(spark):
    train = spark.createDataFrame([(v,) for v in (1, 2, 3)], "year int")
    stats = preprocess.scaler_statistics(train, ["year"]).collect()[0]
    scaled = [(v - stats.mean) / stats.scale for v in (1, 2, 3)]
    assert [round(v, 6) for v in scaled] == [-1.224745, 0.0, 1.224745]


def test_one_hot_in_sorted_order_and_unseen_values_all_zero(spark):
    num = ["year"]
    cats = ["day_of_week"]
    train = spark.createDataFrame([(2020, v) for v in ("b", "a", "c")], "year int, day_of_week string")
    model = preprocess.fit_preprocessor(train, num, cats)
    test = spark.createDataFrame([(2020, v) for v in ("a", "c", "zz")], "year int, day_of_week string")
    vectors = model.transform(test).select(vector_to_array("features").alias("v")).collect()
    assert [r.v[1:] for r in vectors] == [[1.0, 0.0, 0.0], [0.0, 0.0, 1.0], [0.0, 0.0, 0.0]]
    assert preprocess.slot_names(model, num, cats) == ["num__year", "cat__day_of_week_a", "cat__day_of_week_b",
                                                        "cat__day_of_week_c"]


def test_balanced_weights(spark):
    train = spark.range(120_622 + 51_370).select((F.col("id") >= 120_622).cast("int").alias("hotspot"))
    got = {r.hotspot: round(r.weight, 6) for r in preprocess.balanced_weights(train).collect()}
    assert got == {0: 0.712938, 1: 1.674051}


def test_binary_metrics_from_published_counts(spark):
    counts = spark.createDataFrame([(23_528, 5_323, 880, 5_310)], "tn bigint, fp bigint, fn bigint, tp bigint")
    r = evaluate.metrics_from_counts(counts).collect()[0]
    assert [round(r[c], 6) for c in ("accuracy", "precision", "recall", "f1_score")] == [
        0.822979, 0.499389, 0.857835, 0.631279]


def test_metrics_are_zero_on_empty_denominators(spark):
    scored = spark.createDataFrame([(0, 0, 0.1), (0, 0, 0.2)], "hotspot int, prediction int, probability double")
    r = evaluate.binary_metrics(scored).collect()[0]
    assert (r.accuracy, r.precision, r.recall, r.f1_score) == (1.0, 0.0, 0.0, 0.0)
    cm = {(x.actual, x.predicted): x.rows for x in evaluate.confusion_matrix(scored).collect()}
    assert cm == {(0, 0): 2, (0, 1): 0, (1, 0): 0, (1, 1): 0}


def test_roc_auc_gives_ties_half_credit(spark):
    scored = spark.createDataFrame([(0, 0.1), (0, 0.5), (1, 0.5), (1, 0.9)], "hotspot int, probability double")
    assert evaluate.roc_auc(scored).collect()[0].roc_auc == 0.875
    assert evaluate.roc_auc(scored.repartition(3)).collect()[0].roc_auc == 0.875
    one_class = spark.createDataFrame([(1, 0.3), (1, 0.7)], "hotspot int, probability double")
    assert evaluate.roc_auc(one_class).collect()[0].roc_auc is None


def test_roc_auc_matches_brute_force_pairs(spark):
    import random
    rng = random.Random(7)
    rows = [(rng.randint(0, 1), round(rng.random(), 2)) for _ in range(400)]
    pos = [s for y, s in rows if y == 1]
    neg = [s for y, s in rows if y == 0]
    brute = sum((n < p) + 0.5 * (n == p) for p in pos for n in neg) / (len(pos) * len(neg))
    scored = spark.createDataFrame(rows, "hotspot int, probability double")
    assert evaluate.roc_auc(scored).collect()[0].roc_auc == pytest.approx(brute, abs=1e-12)


REQUEST_SCHEMA = ("request_id bigint, year string, month string, day_of_week string, hour string, area string, "
                  "area_name string, lat_grid string, lon_grid string, dominant_crime_type string, "
                  "dominant_premise string, prev_week_crime_count string, prev_2_week_crime_count string, "
                  "prev_3_week_crime_count string, rolling_4_week_crime_count string, "
                  "grid_total_previous_crimes string, crime_count string, hotspot string")


def _request(request_id, **changes):
    # a made-up scoring form
    base = dict(year="2025", month="March", day_of_week="Tuesday", hour="9", area="7", area_name="Wilshire",
                lat_grid="34.06", lon_grid="-118.34", dominant_crime_type="BURGLARY",
                dominant_premise="PARKING LOT", prev_week_crime_count="3", prev_2_week_crime_count="0",
                prev_3_week_crime_count="5", rolling_4_week_crime_count="11", grid_total_previous_crimes="64",
                crime_count=None, hotspot=None)
    base.update(changes)
    return (request_id, *base.values())


def test_log_rows_with_violations_are_not_appended(spark, scratch):
    from hotgrid.plans.scoring import InvalidLogRows, append_checked
    good = spark.createDataFrame([(1, 1, 0.7)], "entry_id bigint, prediction int, probability double")
    bad = spark.createDataFrame([(2, 2, 0.7)], "entry_id bigint, prediction int, probability double")
    append_checked(good, f"{scratch}/log")
    with pytest.raises(InvalidLogRows):
        append_checked(bad, f"{scratch}/log")
    assert [r.entry_id for r in spark.read.parquet(f"{scratch}/log").collect()] == [1]


def test_describe_categorical_keeps_columns_without_values(spark):
    rows = spark.createDataFrame([("a", None), ("a", None), (None, None)], "area_name string, premise string")
    got = {tuple(r) for r in profile.describe_categorical(rows, ["area_name", "premise"]).collect()}
    assert got == {("area_name", 2, 1, "a", 2), ("premise", 0, 0, None, None)}


def test_describe_categorical_of_an_empty_feed_keeps_its_rows(spark):
    got = {tuple(r) for r in profile.describe_categorical(spark.createDataFrame([], "a string, b string"), ["a", "b"]).collect()}
    assert got == {("a", 0, 0, None, None), ("b", 0, 0, None, None)}


def test_quartiles_with_stray_values(spark):
    rows = [(float(i),) for i in range(1, 1000)] + [(-1e12,), (1e12,)]
    (got,) = profile.describe_numeric(spark.createDataFrame(rows, "lat double"), ["lat"]).collect()
    assert (got.q25, got.q50, got.q75) == (250.0, 500.0, 750.0)


def test_csv_stage_keeps_quotes_and_line_breaks(spark, scratch):
    from hotgrid.sources.tables import read_stage, write_stage
    rows = [(1, 'says "so", twice'), (2, "two\nlines")]  # made-up text with awkward characters
    write_stage(spark.createDataFrame(rows, "id int, text string"), f"{scratch}/stage", "csv")
    assert sorted(tuple(r) for r in read_stage(spark, f"{scratch}/stage", "csv").collect()) == rows


def test_csv_records_are_numbered_by_file_and_line(spark, tmp_path):
    from hotgrid.sources.tables import read_incidents
    # made-up lines; the second file is the largest, which Spark reads first
    for name, texts in {"a.csv": ["1", "2"], "b.csv": ["3", '"4\nstill 4"', *map(str, range(5, 40))], "c.csv": ["40"]}.items():
        (tmp_path / name).write_text("LOCATION,LAT\n" + "".join(f"{t},34.1\n" for t in texts))
    rows = read_incidents(spark, str(tmp_path), "csv").orderBy("record_id").collect()
    assert [int(r.location.split("\n")[0]) for r in rows] == list(range(1, 41))
    assert len({r.record_id for r in rows}) == 40
