"""Jobs that judge and tune the forest over time: backtests, parameter choice, calibration and feature drift."""

from __future__ import annotations

import datetime
from collections.abc import Sequence
from functools import partial

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hotgrid.operators import calibration as calibration_ops
from hotgrid.operators import drift as drift_ops
from hotgrid.operators import evaluate as eval_ops
from hotgrid.operators import features as feature_ops
from hotgrid.operators import models as model_ops
from hotgrid.operators import preprocess as prep_ops
from hotgrid.plans import incidents, modeling, stages
from hotgrid.sources import read_stage, write_stage

CANDIDATES = tuple((depth, leaf) for depth in (5, 10, 15) for leaf in (5, 10))
METRICS = "accuracy double, precision double, recall double, f1_score double, roc_auc double"
COUNTS = "tn bigint, fp bigint, fn bigint, tp bigint"


class UnfitSplit(ValueError):
    """Raised when the rows to fit on are missing or hold one class only."""


def _metrics(test: DataFrame, preprocessor, model) -> dict:
    """Test metrics of a fitted forest, computed in one pass over its written scores."""
    scored = model_ops.score(test, preprocessor, model, keep=modeling.SCORE_KEYS).checkpoint()
    return eval_ops.model_metrics(scored).first().asDict()


def _classes(rows: DataFrame) -> int:
    return rows.select(feature_ops.TARGET).distinct().count()


def _split_by_last_year(train: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Training rows before their latest year, and those of that year."""
    last = train.agg(F.max("year")).first()[0]
    earlier = train.where(F.col("year") < last) if last is not None else train
    if last is None or _classes(earlier) < 2:
        raise UnfitSplit(f"training rows before {last} are missing or hold one class only, so nothing can be fitted on them")
    return earlier, train.where(F.col("year") == last)


def backtest_job(spark: SparkSession, source_dir: str, output_dir: str | None = None, **forest) -> DataFrame:
    """Test the forest on every year but the first, each time fitted anew on all earlier years; writes ``backtest``.

    A year whose earlier rows hold one class only keeps its row, without metrics.
    """
    run = incidents.run_folder(spark, source_dir, output_dir)
    table = incidents.current_features(spark, source_dir, output_dir)
    modeling.check_inputs(table)
    years = {r["year"]: r for r in table.groupBy("year").agg(F.count(F.lit(1)).alias("rows"), F.sum(F.col("hotspot").cast("bigint")).alias("hotspots")).collect()}

    def judge(year: int) -> dict:
        return _metrics(table.where(F.col("year") == year), *modeling.fit_model(table.where(F.col("year") < year), "random_forest", **forest))

    rows, fitted, seen, hot = [], [], 0, 0
    for year in sorted(years):
        if seen:
            rows.append((year, seen, years[year]["rows"], years[year]["hotspots"]))
            if 0 < hot < seen:
                fitted.append(year)
        seen, hot = seen + years[year]["rows"], hot + years[year]["hotspots"]
    fitted.reverse()  # the largest first, so that none is left to run alone at the end
    found = dict(zip(fitted, modeling.at_once(spark, [partial(judge, year) for year in fitted])))
    rows = [(*row, *[found.get(row[0], {}).get(c) for c in modeling.METRIC_COLUMNS]) for row in rows]
    schema = f"test_year int, train_rows bigint, test_rows bigint, test_hotspots bigint, {METRICS}, {COUNTS}"
    write_stage(spark.createDataFrame(rows, schema), f"{run}/backtest")
    return read_stage(spark, f"{run}/backtest")


def tune_forest_job(spark: SparkSession, source_dir: str, output_dir: str | None = None, candidates: Sequence[tuple[int, int]] = CANDIDATES,
                    **forest) -> DataFrame:
    """Choose depth and leaf size on the last training year; fit the best on all training rows and test it once.

    ``candidates`` are pairs of depth and smallest leaf. Writes ``candidates``
    (returned), the chosen ``preprocessor`` and ``classifier``, and its
    ``metrics`` on the test split.
    """
    run = incidents.run_folder(spark, source_dir, output_dir)
    table = incidents.current_features(spark, source_dir, output_dir)
    modeling.check_inputs(table)
    train, test = feature_ops.time_split(table)
    earlier, last = _split_by_last_year(train)
    preprocessor = prep_ops.fit_preprocessor(earlier)  # the same for all candidates
    vectors = modeling.training_vectors(earlier, preprocessor).persist(StorageLevel.MEMORY_AND_DISK)
    found = [_metrics(last, preprocessor, model_ops.random_forest(max_depth=depth, min_leaf=leaf, **forest).fit(vectors)) for depth, leaf in candidates]
    vectors.unpersist()
    best = max(range(len(candidates)), key=lambda i: (-1.0 if found[i]["roc_auc"] is None else found[i]["roc_auc"], -i))
    depth, leaf = candidates[best]
    modeling.save_artifacts(run, *modeling.fit_model(train, "random_forest", max_depth=depth, min_leaf=leaf, **forest))
    scored = model_ops.score(test, *modeling.load_artifacts(run, "random_forest"), keep=modeling.SCORE_KEYS)
    eval_ops.model_metrics(scored.checkpoint()).coalesce(1).write.mode("errorifexists").json(f"{run}/metrics")
    rows = [(*pair, *[m[c] for c in modeling.METRIC_COLUMNS[:5]], i == best) for i, (pair, m) in enumerate(zip(candidates, found))]
    write_stage(spark.createDataFrame(rows, f"max_depth int, min_leaf_rows int, {METRICS}, chosen boolean"), f"{run}/candidates")
    return read_stage(spark, f"{run}/candidates")


def calibrate_forest_job(spark: SparkSession, source_dir: str, output_dir: str | None = None, **forest) -> DataFrame:
    """Fit the forest before the last training year, calibrate it on that year, and compare both stages on the test split.

    Writes ``reliability`` (returned), ``squared_errors``, and the
    ``preprocessor``, ``classifier`` and ``calibration`` that belong together.
    """
    run = incidents.run_folder(spark, source_dir, output_dir)
    table = incidents.current_features(spark, source_dir, output_dir)
    modeling.check_inputs(table)
    train, test = feature_ops.time_split(table)
    earlier, last = _split_by_last_year(train)
    artifacts = modeling.fit_model(earlier, "random_forest", **forest)
    modeling.save_artifacts(run, *artifacts)
    calibration = calibration_ops.fit_calibration(model_ops.score(last, *artifacts, keep=modeling.SCORE_KEYS))
    calibration.write().save(f"{run}/calibration")
    write_stage(calibration_ops.calibrate(model_ops.score(test, *artifacts, keep=modeling.SCORE_KEYS), calibration), f"{run}/calibrated")
    calibrated = read_stage(spark, f"{run}/calibrated")
    write_stage(calibration_ops.squared_errors(calibrated), f"{run}/squared_errors")
    write_stage(calibration_ops.reliability(calibrated), f"{run}/reliability")
    return read_stage(spark, f"{run}/reliability")


def patrol_coverage_job(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """How many of each week's incidents the saved forest's top-ranked cells would have covered; writes ``patrol_coverage``."""
    run = incidents.run_folder(spark, source_dir, output_dir)
    artifacts = modeling.load_artifacts(modeling.trained_model_dir(spark, source_dir, "random_forest", output_dir), "random_forest")
    test = feature_ops.time_split(incidents.current_features(spark, source_dir, output_dir))[1]
    write_stage(model_ops.score(test, *artifacts, keep=(*modeling.SCORE_KEYS, "crime_count", "prev_week_crime_count")), f"{run}/scored")
    write_stage(eval_ops.patrol_coverage(read_stage(spark, f"{run}/scored")), f"{run}/patrol_coverage")
    return read_stage(spark, f"{run}/patrol_coverage")


def neighbour_features_job(spark: SparkSession, source_dir: str, output_dir: str | None = None, **forest) -> DataFrame:
    """Add the surrounding cells' earlier counts to the training tables and test whether the forest gains from them.

    Writes ``features``, by split, with all model features, and ``metrics``: those
    of a forest with the new features beside those of the saved one.
    """
    run = incidents.run_folder(spark, source_dir, output_dir)
    table = feature_ops.neighbour_features(incidents.current_features(spark, source_dir, output_dir), stages.cell_weeks(spark, source_dir))
    write_stage(table, f"{run}/features", partition_by=["split"])
    table, numeric = read_stage(spark, f"{run}/features"), (*feature_ops.NUMERIC_FEATURES, *feature_ops.NEIGHBOUR_FEATURES)
    modeling.check_inputs(table, numeric, approved=numeric)
    train, test = feature_ops.time_split(table)
    found = modeling.at_once(spark, [
        lambda: _metrics(test, *modeling.fit_model(train, "random_forest", numeric, **forest)),
        lambda: modeling.read_metrics(spark, modeling.trained_model_dir(spark, source_dir, "random_forest", output_dir)).first().asDict()])
    rows = [(name, *[m[c] for c in modeling.METRIC_COLUMNS]) for name, m in zip(("with_neighbours", "without"), found)]
    write_stage(spark.createDataFrame(rows, f"features string, {METRICS}, {COUNTS}"), f"{run}/metrics")
    return table.select("week_start", "lat_grid", "lon_grid", *feature_ops.NEIGHBOUR_FEATURES, "hotspot", "split")


def retrain_forest_job(spark: SparkSession, source_dir: str, output_dir: str | None = None, day: datetime.date = datetime.date(2024, 7, 1), **forest
                       ) -> DataFrame:
    """Fit a candidate on all weeks that ended by ``day`` and serve it only if it beats the current forest on the weeks after.

    Both are judged on the test rows from ``day`` on. Writes the ``candidate``
    model, the ``served`` model with its preprocessor, and ``decision``
    (returned). The current model keeps its own folder, so it can be served again.
    """
    run = incidents.run_folder(spark, source_dir, output_dir)
    table = incidents.current_features(spark, source_dir, output_dir)
    modeling.check_inputs(table)
    train, test = feature_ops.time_split(table)
    fitted = {"current": train, "candidate": table.where(F.date_add("week_start", 7) <= F.lit(day))}
    judged = test.where(F.col("week_start") >= F.lit(day))
    judged_rows = judged.count()

    def fit_and_judge(name: str) -> tuple:
        if name == "current":
            model = modeling.load_artifacts(modeling.trained_model_dir(spark, source_dir, "random_forest", output_dir), "random_forest")
        else:
            model = modeling.fit_model(fitted[name], "random_forest", **forest)
            modeling.save_artifacts(f"{run}/candidate", *model)
        return model, _metrics(judged, *model) if judged_rows else dict.fromkeys(modeling.METRIC_COLUMNS)

    names = [name for name, rows in fitted.items() if _classes(rows) >= 2]
    models, found = {}, {name: dict.fromkeys(modeling.METRIC_COLUMNS) for name in fitted}
    for name, result in zip(names, modeling.at_once(spark, [partial(fit_and_judge, name) for name in names])):
        models[name], found[name] = result
    old, new = (found[name]["roc_auc"] for name in ("current", "candidate"))
    served = "candidate" if old is not None and new is not None and new > old else "current"
    if served in models:
        modeling.save_artifacts(f"{run}/served", *models[served])
    rows = [(name, fitted[name].count(), judged_rows, *[found[name][c] for c in modeling.METRIC_COLUMNS], name == served) for name in fitted]
    write_stage(spark.createDataFrame(rows, f"model string, fitted_rows bigint, judged_rows bigint, {METRICS}, {COUNTS}, served boolean"), f"{run}/decision")
    return read_stage(spark, f"{run}/decision")


def feature_drift_job(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Compare the features of all logged predictions with the training rows; writes ``feature_drift``."""
    run = incidents.run_folder(spark, source_dir, output_dir)
    train = feature_ops.time_split(incidents.current_features(spark, source_dir, output_dir))[0]
    write_stage(drift_ops.feature_drift(train, stages.prediction_log(spark, source_dir)), f"{run}/feature_drift")
    return read_stage(spark, f"{run}/feature_drift")
