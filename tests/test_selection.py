"""Backtests, tuning, calibration and drift against plain restatements. Small tables are made up for the tests."""

from __future__ import annotations

import datetime
import math
import os
import random
from collections import Counter

import pytest

from hotgrid.operators import calibration as calibration_ops
from hotgrid.operators import drift as drift_ops
from hotgrid.operators import evaluate as eval_ops
from hotgrid.operators import features as feature_ops
from hotgrid.plans import incidents, selection
from tests.oracle import assert_same

FOREST = {"num_trees": 5}


@pytest.fixture(scope="module")
def table(spark, tiny_dir):
    return incidents.current_features(spark, tiny_dir).toPandas()


@pytest.fixture(scope="module")
def tiny_dir():
    from tests.conftest import data_root
    return f"{data_root()}/sf0.001"


def test_backtest_judges_every_later_year(spark, tiny_dir, table):
    rows = {r.test_year: r for r in selection.backtest_job(spark, tiny_dir, **FOREST).collect()}
    years = sorted(set(table.year))
    assert sorted(rows) == years[1:]
    for year, r in rows.items():
        test = table[table.year == year]
        assert (r.train_rows, r.test_rows, r.test_hotspots) == ((table.year < year).sum(), len(test), test.hotspot.sum())
        assert (r.tn + r.fp + r.fn + r.tp, r.tp + r.fn) == (r.test_rows, r.test_hotspots)


def test_tuning_chooses_the_best_candidate_and_saves_it(spark, tiny_dir, scratch):
    rows = selection.tune_forest_job(spark, tiny_dir, scratch, candidates=[(1, 50), (6, 5)], **FOREST).collect()
    assert {(r.max_depth, r.min_leaf_rows) for r in rows} == {(1, 50), (6, 5)}
    assert [r.roc_auc for r in rows if r.chosen] == [max(r.roc_auc for r in rows)]
    run = next(f"{scratch}/{name}" for name in os.listdir(scratch) if os.path.exists(f"{scratch}/{name}/candidates"))
    assert {"preprocessor", "classifier", "metrics"} <= set(os.listdir(run))


def test_calibration_covers_the_test_split_and_keeps_the_order(spark, tiny_dir, scratch, table):
    rows = selection.calibrate_forest_job(spark, tiny_dir, scratch, **FOREST).collect()
    assert len({(r.stage, r.bin) for r in rows}) == len(rows) == 20
    for stage in ("raw", "calibrated"):
        assert sum(r.test_rows for r in rows if r.stage == stage) == (table.split == "test").sum()
    run = next(f"{scratch}/{name}" for name in os.listdir(scratch) if os.path.exists(f"{scratch}/{name}/calibrated"))
    scored = sorted((r.probability, r.calibrated) for r in spark.read.parquet(f"{run}/calibrated").collect())
    assert all(a[1] <= b[1] for a, b in zip(scored, scored[1:]) if a[0] < b[0])
    errors = {r.stage: r.mean_squared_error for r in spark.read.parquet(f"{run}/squared_errors").collect()}
    assert errors.keys() == {"raw", "calibrated"}


def test_calibration_has_the_least_squared_error(spark):
    rng = random.Random(2)
    rows = [(round(p, 2), int(rng.random() < p * p)) for p in (rng.random() for _ in range(400))]
    frame = spark.createDataFrame(rows, "probability double, hotspot int")
    blocks = []  # neighbouring probabilities whose shares would fall are pooled
    for p in sorted({p for p, _ in rows}):
        labels = [y for q, y in rows if q == p]
        blocks.append([sum(labels), len(labels), [p]])
        while len(blocks) > 1 and blocks[-2][0] * blocks[-1][1] >= blocks[-1][0] * blocks[-2][1]:
            last = blocks.pop()
            blocks[-1] = [a + b for a, b in zip(blocks[-1], last)]
    expected = {p: total / count for total, count, members in blocks for p in members}
    got = calibration_ops.calibrate(frame, calibration_ops.fit_calibration(frame)).collect()
    assert all(r.calibrated == pytest.approx(expected[r.probability]) for r in got)


def plain_drift(base, current, numeric):
    base, current = ([v for v in side if v is not None and v == v] for side in (base, current))
    if not base or not current:
        return len(base), len(current), None
    edges = sorted({next(v for v in sorted(base) if 10 * sum(b <= v for b in base) >= k * len(base)) for k in range(1, 10)}) if numeric else []
    place = (lambda v: sum(e < v for e in edges)) if numeric else (lambda v: v)
    p, q = Counter(map(place, base)), Counter(map(place, current))
    psi = 0.0
    for bin_ in p.keys() | q.keys():
        a, b = max(p[bin_] / len(base), 0.0001), max(q[bin_] / len(current), 0.0001)
        psi += (b - a) * math.log(b / a)
    return len(base), len(current), psi


def test_drift_equals_a_plain_version(spark):
    rng = random.Random(3)
    side = lambda top, words: [(rng.choice([None, math.nan, 1.0, 1.0, rng.randrange(top) / 2]), rng.choice([None, *words]), None) for _ in range(300)]
    base, current = side(20, ["a", "b", " a"]), side(31, ["a", "B", "c"])
    frames = [spark.createDataFrame(rows, "n double, t string, gone string") for rows in (base, current)]
    got = {r.feature: r for r in drift_ops.feature_drift(*frames, ["n"], ["t", "gone"]).collect()}
    for i, feature in enumerate(("n", "t", "gone")):
        rows, now, psi = plain_drift([r[i] for r in base], [r[i] for r in current], feature == "n")
        assert (got[feature].base_rows, got[feature].current_rows, got[feature].psi) == (rows, now, psi if psi is None else pytest.approx(psi))
    assert got["n"].unseen_rows is None and got["gone"].unseen_rows == 0
    assert got["t"].unseen_rows == sum(t in ("B", "c") for _, t, _ in current)


def test_drift_job_covers_every_model_feature(spark, tiny_dir):
    rows = selection.feature_drift_job(spark, tiny_dir).collect()
    assert {r.feature for r in rows} == {*feature_ops.NUMERIC_FEATURES, *feature_ops.CATEGORICAL_FEATURES}


def test_neighbour_features_match_sql(spark, tiny_dir, scratch):
    assert_same(selection.neighbour_features_job(spark, tiny_dir, **FOREST), tiny_dir, feature_ops.NEIGHBOUR_FEATURES_SQL)


def test_patrol_coverage_equals_plain_ranking(spark, tiny_dir):
    rng = random.Random(4)
    rows = [(w, x / 100, y / 100, rng.choice([0.1, 0.5, 0.9]), rng.randrange(4), rng.randrange(1, 9)) for w in (1, 2) for x in range(5) for y in range(5) if rng.random() < 0.9]
    frame = spark.createDataFrame(rows, "week_start int, lat_grid double, lon_grid double, probability double, prev_week_crime_count long, crime_count long")
    for r in eval_ops.patrol_coverage(frame).collect():
        week = [row for row in rows if row[0] == r.week_start]
        chosen = -(-r.area_pct * len(week) // 100)
        covered = [sum(row[5] for row in sorted(week, key=lambda row: (-row[i], row[1], row[2]))[:chosen]) for i in (3, 4, 5)]
        assert (r.cells, r.chosen, r.incidents) == (len(week), chosen, sum(row[5] for row in week))
        assert [r.forest_incidents, r.baseline_incidents, r.best_incidents] == covered
    covered = selection.patrol_coverage_job(spark, tiny_dir).collect()
    assert all(max(r.forest_incidents, r.baseline_incidents) <= r.best_incidents <= r.incidents for r in covered)


def test_retraining_serves_the_better_forest(spark, tiny_dir, scratch, table):
    day = datetime.date(2024, 7, 1)
    rows = {r.model: r for r in selection.retrain_forest_job(spark, tiny_dir, scratch, day, **FOREST).collect()}
    weeks = table.week_start
    assert rows["current"].fitted_rows == (table.split == "train").sum()
    assert rows["candidate"].fitted_rows == (weeks <= day - datetime.timedelta(days=7)).sum()
    assert rows["current"].judged_rows == rows["candidate"].judged_rows == ((weeks >= day) & (table.split == "test")).sum()
    assert rows["candidate"].served == (rows["candidate"].roc_auc > rows["current"].roc_auc) != rows["current"].served
    run = next(f"{scratch}/{name}" for name in os.listdir(scratch) if os.path.exists(f"{scratch}/{name}/decision"))
    assert {"preprocessor", "classifier"} <= set(os.listdir(f"{run}/served"))
    nothing = selection.retrain_forest_job(spark, tiny_dir, scratch, datetime.date(2030, 1, 1), **FOREST).collect()
    assert [(r.judged_rows, r.roc_auc, r.served) for r in sorted(nothing)] == [(0, None, False), (0, None, True)]
