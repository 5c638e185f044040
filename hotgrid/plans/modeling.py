"""Training and evaluation jobs, and the reports over their artifacts.

A training job builds the feature table, fits the preprocessor on the
training split only, fits a balanced classifier, saves both, reloads them,
scores the test split and writes the metrics (and, for the forest, the slot
importances). Later reports load the saved artifacts instead of refitting.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import partial

from pyspark import StorageLevel, inheritable_thread_target
from pyspark.ml import PipelineModel
from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    LogisticRegressionModel,
    RandomForestClassificationModel,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hotgrid.operators import evaluate as eval_ops
from hotgrid.operators import features as feature_ops
from hotgrid.operators import hotspots as hotspot_ops
from hotgrid.operators import models as model_ops
from hotgrid.operators import preprocess as prep_ops
from hotgrid.operators import quality as quality_ops
from hotgrid.plans import incidents, stages
from hotgrid.session import new_folder, work_dir
from hotgrid.sources import read_stage, table_path, write_stage

_LOADERS = {
    "logistic_regression": LogisticRegressionModel,
    "decision_tree": DecisionTreeClassificationModel,
    "random_forest": RandomForestClassificationModel,
}
METRIC_COLUMNS = ("accuracy", "precision", "recall", "f1_score", "roc_auc", "tn", "fp", "fn", "tp")
SCORE_KEYS = ("week_start", "lat_grid", "lon_grid", "hotspot")
ROWS_PER_TASK = 20_000  # enough work for a task of its own
MOST_ROWS_PER_TASK = 100_000  # a forest keeps some 4 KB for every training row
FITS_AT_ONCE = 2  # each keeps its own training rows in memory


def models_root(spark: SparkSession, source_dir: str, name: str, output_dir: str | None = None) -> str:
    """Folder holding the saved versions of one model: ``<output_dir>/models/<name>`` or one per source."""
    if output_dir:
        return f"{output_dir.rstrip('/')}/models/{name}"
    return work_dir(spark, source_dir, "models", name)


def _estimator(name: str, train_rows: int, params: dict):
    if name == "logistic_regression":
        return model_ops.logistic_regression(train_rows, **params)
    if name == "decision_tree":
        return model_ops.decision_tree(**params)
    if name == "random_forest":
        return model_ops.random_forest(**params)
    raise ValueError(f"unknown model {name!r}; expected one of {model_ops.MODEL_NAMES}")


def load_artifacts(path: str, name: str):
    """Load the saved preprocessor and classifier; fails when either is missing."""
    return PipelineModel.load(f"{path}/preprocessor"), _LOADERS[name].load(f"{path}/classifier")


def model_inputs(table: DataFrame, test_year: int = 2024, numeric=feature_ops.NUMERIC_FEATURES,
                 categorical=feature_ops.CATEGORICAL_FEATURES) -> tuple[DataFrame, DataFrame]:
    """Train and test rows with exactly the columns that preprocessing reads."""
    used = [c for c in (*numeric, *categorical) if c in table.columns]
    return tuple(split.select(*used) for split in feature_ops.time_split(table, test_year))


def check_model_inputs(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """How many model inputs of the written feature table break each rule, by split."""
    return quality_ops.check_model_inputs(*model_inputs(incidents.current_features(spark, source_dir, output_dir)))


def check_inputs(table: DataFrame, numeric=feature_ops.NUMERIC_FEATURES, categorical=feature_ops.CATEGORICAL_FEATURES,
                 test_year: int = 2024, approved=feature_ops.NUMERIC_FEATURES) -> None:
    """Stop training when a model input is leaked, unexpected, missing or not numeric, or null in either split.

    ``approved`` lists the numeric features that a model may use.
    """
    quality_ops.check_model_inputs(*model_inputs(table, test_year, numeric, categorical), approved, strict=True)


def spread_rows(train: DataFrame) -> DataFrame:
    """``train`` in partitions of about ``ROWS_PER_TASK`` rows, but no more partitions than cores.

    The table's files are small for their number of rows, so a scan alone would
    give a few tasks all the training work. Every partition sends statistics of
    all tree nodes, so more partitions than cores only add work; there are more
    when one would hold over ``MOST_ROWS_PER_TASK`` rows.
    """
    rows, cores = train.count(), train.sparkSession.sparkContext.defaultParallelism
    parts = max(min(-(-rows // ROWS_PER_TASK), cores), -(-rows // MOST_ROWS_PER_TASK))
    return train.repartition(parts, *hotspot_ops.KEY) if parts > 1 else train


def training_vectors(train: DataFrame, preprocessor) -> DataFrame:
    """Encoded features, label and balanced weight of every training row."""
    train = spread_rows(train)
    weighted = train.withColumns({prep_ops.WEIGHT_COL: prep_ops.weight_column(train), prep_ops.LABEL_COL: F.col("hotspot").cast("double")})
    return preprocessor.transform(weighted).select(prep_ops.FEATURES_COL, prep_ops.LABEL_COL, prep_ops.WEIGHT_COL)


def fit_model(train: DataFrame, name: str, numeric=feature_ops.NUMERIC_FEATURES, categorical=feature_ops.CATEGORICAL_FEATURES, **params) -> tuple:
    """Preprocessor and classifier, both fitted on the rows of ``train`` alone."""
    preprocessor = prep_ops.fit_preprocessor(train, numeric, categorical)
    vectors = training_vectors(train, preprocessor).persist(StorageLevel.MEMORY_AND_DISK)
    model = _estimator(name, vectors.count(), params).fit(vectors)
    vectors.unpersist()
    return preprocessor, model


def at_once(spark: SparkSession, jobs: Sequence[Callable]) -> list:
    """Results of ``jobs``, in their order, with ``FITS_AT_ONCE`` of them running at a time.

    A fit waits for its slowest task and for the driver at every tree level; the
    tasks of another fit use the cores that are idle meanwhile.
    """
    with ThreadPoolExecutor(FITS_AT_ONCE) as pool:
        started = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
        return [job.result() for job in started]


def save_artifacts(path: str, preprocessor, model) -> None:
    preprocessor.write().save(f"{path}/preprocessor")
    model.write().save(f"{path}/classifier")


def train_model_job(spark: SparkSession, source_dir: str, name: str, output_dir: str | None = None,
                    test_year: int = 2024, numeric=feature_ops.NUMERIC_FEATURES,
                    categorical=feature_ops.CATEGORICAL_FEATURES, **params) -> DataFrame:
    """Fit, save, reload and evaluate one model; returns the one-row test metrics.

    A new version folder under :func:`models_root` receives ``preprocessor``,
    ``classifier``, ``test_scores``, ``metrics`` (JSON), for the forest
    ``importances``, and last a ``ready`` marker. All models train from the
    same written feature table while the incident files are unchanged.
    """
    signature = stages.input_signature(spark, table_path(source_dir, stages.INCIDENTS))
    path = new_folder(models_root(spark, source_dir, name, output_dir))
    table = incidents.current_features(spark, source_dir, output_dir, test_year)
    train, test = feature_ops.time_split(table, test_year)
    check_inputs(table, numeric, categorical, test_year)
    save_artifacts(path, *fit_model(train, name, numeric, categorical, **params))

    preprocessor, model = load_artifacts(path, name)
    write_stage(model_ops.score(test, preprocessor, model, keep=SCORE_KEYS), f"{path}/test_scores")
    scored = read_stage(spark, f"{path}/test_scores")
    eval_ops.model_metrics(scored).coalesce(1).write.mode("errorifexists").json(f"{path}/metrics")
    if name == "random_forest":
        names = prep_ops.slot_names(preprocessor, numeric, categorical)
        write_stage(model_ops.feature_importances(spark, model, names), f"{path}/importances")
    stages.mark_ready(spark, path, signature)
    row = read_metrics(spark, path).first()
    return spark.createDataFrame([row], read_metrics(spark, path).schema)


def latest_model_dir(spark: SparkSession, source_dir: str, name: str, output_dir: str | None = None) -> str | None:
    """The newest complete version of a saved model trained on the current incident files, or ``None``."""
    return stages.newest_ready(spark, models_root(spark, source_dir, name, output_dir),
                               stages.input_signature(spark, table_path(source_dir, stages.INCIDENTS)))


def read_metrics(spark: SparkSession, path: str) -> DataFrame:
    schema = ("accuracy double, precision double, recall double, f1_score double, roc_auc double, "
              "tn bigint, fp bigint, fn bigint, tp bigint")
    return spark.read.schema(schema).json(f"{path}/metrics").select(*METRIC_COLUMNS)


def train_logistic_job(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    return train_model_job(spark, source_dir, "logistic_regression", output_dir)


def train_tree_job(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    return train_model_job(spark, source_dir, "decision_tree", output_dir)


def train_forest_job(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    return train_model_job(spark, source_dir, "random_forest", output_dir)


def trained_model_dir(spark: SparkSession, source_dir: str, name: str, output_dir: str | None = None) -> str:
    """Folder of the newest trained version of a model, training one first if there is none."""
    path = latest_model_dir(spark, source_dir, name, output_dir)
    if path is None:
        train_model_job(spark, source_dir, name, output_dir)
        path = latest_model_dir(spark, source_dir, name, output_dir)
    return path


def compare_models(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """The three models' test metrics side by side; models not trained yet are trained at once, the slow forest first."""
    missing = [n for n in reversed(model_ops.MODEL_NAMES) if latest_model_dir(spark, source_dir, n, output_dir) is None]
    if missing:
        incidents.current_features(spark, source_dir, output_dir)  # written once for all of them
        at_once(spark, [partial(train_model_job, spark, source_dir, n, output_dir) for n in missing])
    frames = [read_metrics(spark, trained_model_dir(spark, source_dir, n, output_dir))
              .select(F.lit(n).alias("model"), "accuracy", "precision", "recall", "f1_score", "roc_auc")
              for n in model_ops.MODEL_NAMES]
    result = frames[0]
    for f in frames[1:]:
        result = result.unionByName(f)
    return result


def check_importances(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Findings of the saved importance table; reports over it stop when there are any."""
    return quality_ops.check_importances(feature_importances(spark, source_dir, output_dir))


def feature_importances(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    path = trained_model_dir(spark, source_dir, "random_forest", output_dir)
    return read_stage(spark, f"{path}/importances").select("feature", "importance", "rank")


def top_importances(spark: SparkSession, source_dir: str, k: int = 20, output_dir: str | None = None) -> DataFrame:
    path = trained_model_dir(spark, source_dir, "random_forest", output_dir)
    importances = read_stage(spark, f"{path}/importances")
    quality_ops.check_importances(importances, strict=True)
    top = model_ops.top_importances(importances, k)
    out = new_folder(f"{path}/top_importances")
    write_stage(top, out)
    return read_stage(spark, out).select("rank", "feature", "importance")


def importance_summary(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    importances = feature_importances(spark, source_dir, output_dir)
    quality_ops.check_importances(importances, strict=True)
    return model_ops.importance_summary(importances)


def score_test_split(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Every test row scored by the saved forest."""
    path = trained_model_dir(spark, source_dir, "random_forest", output_dir)
    preprocessor, model = load_artifacts(path, "random_forest")
    test = feature_ops.time_split(stages.feature_rows(spark, source_dir))[1]
    return model_ops.score(test, preprocessor, model, keep=SCORE_KEYS)


# Reports over the training split and the formula scorer.

def check_features(spark: SparkSession, source_dir: str, test_year: int = 2024) -> DataFrame:
    """Gate findings of the feature table (train and test splits)."""
    return quality_ops.check_features(stages.feature_rows(spark, source_dir, test_year))


def train_rows(spark: SparkSession, source_dir: str, test_year: int = 2024) -> DataFrame:
    return feature_ops.time_split(stages.feature_rows(spark, source_dir, test_year), test_year)[0]


def scaler_statistics(spark: SparkSession, source_dir: str) -> DataFrame:
    return prep_ops.scaler_statistics(train_rows(spark, source_dir))


def encoder_vocabulary(spark: SparkSession, source_dir: str) -> DataFrame:
    return prep_ops.encoder_vocabulary(train_rows(spark, source_dir))


def preprocessor_slots(spark: SparkSession, source_dir: str) -> DataFrame:
    return prep_ops.preprocessor_slots(train_rows(spark, source_dir))


def category_vocabulary(spark: SparkSession, source_dir: str) -> DataFrame:
    return prep_ops.category_vocabulary(train_rows(spark, source_dir))


def balanced_weights(spark: SparkSession, source_dir: str) -> DataFrame:
    return prep_ops.balanced_weights(train_rows(spark, source_dir))


def formula_scored_test(spark: SparkSession, source_dir: str, test_year: int = 2024) -> DataFrame:
    """Test rows scored by ``round(r / (r + 4t), 6)`` with the hotspot threshold ``t``."""
    rollup = stages.labelled_rollup(spark, source_dir)
    table = feature_ops.feature_table(
        rollup.withColumns({"year": F.col("first.year"), "month": F.col("first.month")}), test_year)
    threshold = rollup.select(F.max("threshold")).scalar()
    return eval_ops.formula_scores(feature_ops.time_split(table, test_year)[1], threshold)


def confusion_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    return eval_ops.confusion_matrix(formula_scored_test(spark, source_dir))


def binary_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    return eval_ops.binary_metrics(formula_scored_test(spark, source_dir))


def classification_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return eval_ops.classification_report(formula_scored_test(spark, source_dir))


def roc_auc(spark: SparkSession, source_dir: str) -> DataFrame:
    return eval_ops.roc_auc(formula_scored_test(spark, source_dir))
