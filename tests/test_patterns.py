"""Near repeats and hotspot zones against plain counting. Incidents are made up for the tests."""

from __future__ import annotations

import datetime
import random

import pytest

from hotgrid.operators import near_repeats as repeat_ops
from hotgrid.operators import zones as zone_ops
from hotgrid.plans import patterns, reports
from tests.oracle import assert_same

JOBS = [(patterns.near_repeat_job, repeat_ops.NEAR_REPEATS_SQL), (patterns.hotspot_zones_job, zone_ops.HOTSPOT_ZONES_SQL)]
MONDAY = datetime.date(2024, 1, 1)


@pytest.mark.parametrize("job,sql", JOBS, ids=["near_repeats", "zones"])
def test_matches_sql(spark, tiny_dir, odd_dir, job, sql):
    for folder in (tiny_dir, odd_dir):
        assert_same(job(spark, folder), folder, sql)


def pairs_one_by_one(rows, max_lag):
    found, rings, lags = {}, {0: 0, 1: 0}, {}
    for i, (day, lat, lon) in enumerate(rows):
        for other, lat2, lon2 in rows[:i]:
            lag, apart = abs((day - other).days), max(abs(round((lat - lat2) * 100)), abs(round((lon - lon2) * 100)))
            lags[lag] = lags.get(lag, 0) + 1
            if apart <= 1:
                rings[apart] += 1
                found[apart, lag] = found.get((apart, lag), 0) + 1
    every = len(rows) * (len(rows) - 1) // 2
    return {(ring, lag): (found.get((ring, lag), 0), rings[ring] * lags.get(lag, 0) / every if every else 0.0) for ring in (0, 1) for lag in range(max_lag + 1)}


@pytest.mark.parametrize("count", [0, 1, 400])
def test_near_repeats_equal_counting_every_pair(spark, count):
    rng = random.Random(count)
    rows = [(MONDAY + datetime.timedelta(days=rng.choice([0, 3, rng.randrange(60)])), round(34 + rng.randrange(4) / 100, 4), round(-118 - rng.randrange(4) / 100, 4))
            for _ in range(count)]
    frame = spark.createDataFrame([(d, d, a, o) for d, a, o in rows], "week_start date, date_occ date, lat_grid double, lon_grid double")
    got = {(r.ring, r.lag_days): (r.pairs, r.expected) for r in repeat_ops.near_repeats(repeat_ops.cell_days(frame), 10).collect()}
    expected = pairs_one_by_one(rows, 10)
    assert got.keys() == expected.keys()
    for key, (pairs, by_chance) in expected.items():
        assert got[key] == (pairs, pytest.approx(by_chance))


def zones(spark, cells):
    frame = spark.createDataFrame([(week, lat / 100, lon / 100, n, hot) for week, lat, lon, n, hot in cells],
                                  "week_start date, lat_grid double, lon_grid double, crime_count long, hotspot int")
    return zone_ops.zone_table(zone_ops.zone_members(frame)).collect()


def test_a_winding_chain_is_one_zone(spark):
    chain = [(r, c) for r in range(0, 40, 2) for c in (range(10) if r % 4 == 0 else range(9, -1, -1))]
    links = [(r + 1, 9 if r % 4 == 0 else 0) for r in range(0, 38, 2)]
    cells = [(MONDAY, 3400 + r, -11800 + c, 2, 1) for r, c in chain + links]
    assert len(cells) == 219
    (zone,) = zones(spark, cells)
    assert (zone.cells, zone.crime_count, zone.zone_lat, zone.zone_lon) == (219, 438, 34.0, -118.0)


def test_corners_join_but_weeks_and_gaps_part(spark):
    later = MONDAY + datetime.timedelta(days=7)
    found = zones(spark, [(MONDAY, 0, 0, 1, 1), (MONDAY, 1, -1, 1, 1), (MONDAY, 0, 2, 1, 1), (MONDAY, 0, 1, 9, 0), (later, 0, 1, 1, 1)])
    assert sorted((z.week_start, z.cells, z.zone_lat, z.zone_lon) for z in found) == [(MONDAY, 1, 0.0, 0.02), (MONDAY, 2, 0.0, 0.0), (later, 1, 0.0, 0.01)]
    assert zones(spark, []) == []


def test_zones_cover_every_hotspot(spark, odd_dir):
    assert sum(z.cells for z in patterns.hotspot_zones_job(spark, odd_dir).collect()) == reports.hotspot_summary(spark, odd_dir).first().hotspots
