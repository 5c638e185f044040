"""Balanced classifiers, table scoring and forest importances (MLlib).

Training runs as executor jobs over a cached vector table; only model
parameters reach the driver.
"""

from __future__ import annotations

from pyspark.ml.classification import (
    DecisionTreeClassifier,
    LogisticRegression,
    RandomForestClassifier,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hotgrid.operators.preprocess import FEATURES_COL, LABEL_COL, WEIGHT_COL

HOTSPOT_LABEL = "HOTSPOT"
OTHER_LABEL = "NOT A HOTSPOT"
MODEL_NAMES = ("logistic_regression", "decision_tree", "random_forest")


def logistic_regression(train_rows: int, c: float = 1.0, max_iter: int = 1000, tol: float = 1e-4
                        ) -> LogisticRegression:
    """Balanced L2 logistic regression of strength ``c``.

    The objective ``c * sum(w * loss) + |b|^2 / 2`` over balanced weights
    (which sum to the row count) equals MLlib's weighted-mean loss with
    ``regParam = 1 / (c * rows)`` on already-scaled features.
    """
    return LogisticRegression(featuresCol=FEATURES_COL, labelCol=LABEL_COL, weightCol=WEIGHT_COL,
                              maxIter=max_iter, tol=tol, regParam=1.0 / (c * max(train_rows, 1)), elasticNetParam=0.0,
                              standardization=False, fitIntercept=True, family="binomial")


def decision_tree(max_depth: int = 10, min_leaf: int = 10, max_bins: int = 64, seed: int = 42
                  ) -> DecisionTreeClassifier:
    """Balanced Gini decision tree."""
    return DecisionTreeClassifier(featuresCol=FEATURES_COL, labelCol=LABEL_COL, weightCol=WEIGHT_COL,
                                  maxDepth=max_depth, minInstancesPerNode=min_leaf, impurity="gini",
                                  maxBins=max_bins, seed=seed, cacheNodeIds=True)


def random_forest(num_trees: int = 150, max_depth: int = 15, min_leaf: int = 5, max_bins: int = 64,
                  seed: int = 42) -> RandomForestClassifier:
    """Balanced random forest with square-root feature sampling and bootstrap rows."""
    return RandomForestClassifier(featuresCol=FEATURES_COL, labelCol=LABEL_COL, weightCol=WEIGHT_COL,
                                  numTrees=num_trees, maxDepth=max_depth, minInstancesPerNode=min_leaf,
                                  featureSubsetStrategy="sqrt", impurity="gini", bootstrap=True,
                                  maxBins=max_bins, seed=seed, cacheNodeIds=True, maxMemoryInMB=512)


def score(df: DataFrame, preprocessor, model, keep=()) -> DataFrame:
    """Class, label text and class-1 probability (6 places) for every row of ``df``."""
    scored = model.transform(preprocessor.transform(df))
    prediction = F.col("prediction").cast("int")
    return scored.select(
        *keep,
        prediction.alias("prediction"),
        F.when(prediction == 1, HOTSPOT_LABEL).otherwise(OTHER_LABEL).alias("prediction_label"),
        F.round(vector_to_array(F.col("probability"))[1], 6).alias("probability"),
    )


def feature_importances(spark, model, names: list[str]) -> DataFrame:
    """Impurity importance per named slot, ranked descending, ties by name."""
    values = model.featureImportances.toArray().tolist()
    table = spark.createDataFrame([(n, float(v)) for n, v in zip(names, values)], "feature string, importance double")
    rank = F.row_number().over(Window.orderBy(F.desc("importance"), F.asc("feature")))  # one row per slot
    return table.select("feature", "importance", rank.cast("int").alias("rank"))


def top_importances(importances: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most important slots with their rank."""
    top = importances.orderBy(F.desc("importance"), F.asc("feature")).limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("importance"), F.asc("feature")))  # k rows
    return top.select(rank.cast("int").alias("rank"), "feature", "importance")


def importance_summary(importances: DataFrame) -> DataFrame:
    """Slot count, importance sum, highest and lowest importance."""
    return importances.agg(F.count(F.lit(1)).alias("slots"), F.sum("importance").alias("importance_sum"),
                           F.max("importance").alias("highest"), F.min("importance").alias("lowest"))
