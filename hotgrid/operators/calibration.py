"""Calibration: turns a classifier's scores into probabilities that match observed shares."""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hotgrid.operators.features import TARGET

BINS = 10


def fit_calibration(scored: DataFrame) -> IsotonicRegressionModel:
    """The non-decreasing map from ``probability`` to the label with the least squared error.

    Rows collapse to one weighted row per probability first. Those have six
    places, so at most a million rows are fitted, however many were scored.
    """
    shares = scored.groupBy("probability").agg(F.avg(F.col(TARGET).cast("double")).alias("share"), F.count(F.lit(1)).cast("double").alias("rows"))
    vectors = VectorAssembler(inputCols=["probability"], outputCol="score").transform(shares)
    return IsotonicRegression(featuresCol="score", labelCol="share", weightCol="rows").fit(vectors)


def calibrate(scored: DataFrame, model: IsotonicRegressionModel) -> DataFrame:
    """Adds ``calibrated`` to scored rows; a higher ``probability`` never gets a lower value."""
    vectors = VectorAssembler(inputCols=["probability"], outputCol="score").transform(scored)
    within = F.least(F.greatest(F.col("calibrated"), F.lit(0.0)), F.lit(1.0))
    return model.setFeaturesCol("score").setPredictionCol("calibrated").transform(vectors).withColumn("calibrated", within).drop("score")


def _stages(calibrated: DataFrame) -> DataFrame:
    return calibrated.select(TARGET, F.inline(F.array(F.struct(F.lit("raw").alias("stage"), F.col("probability").alias("p")),
                                                      F.struct(F.lit("calibrated").alias("stage"), F.col("calibrated").alias("p")))))


def reliability(calibrated: DataFrame) -> DataFrame:
    """Mean probability and observed hotspot share by stage and tenth of the probability; empty bins keep their row."""
    bins = (_stages(calibrated).groupBy("stage", F.least(F.floor(F.col("p") * BINS), F.lit(BINS - 1)).cast("int").alias("bin"))
            .agg(F.count(F.lit(1)).alias("test_rows"), F.avg("p").alias("mean_probability"), F.avg(F.col(TARGET).cast("double")).alias("observed_share")))
    rows = calibrated.sparkSession.range(BINS).select(F.explode(F.array(F.lit("raw"), F.lit("calibrated"))).alias("stage"), F.col("id").cast("int").alias("bin"))
    return rows.join(bins, ["stage", "bin"], "left").fillna(0, ["test_rows"])


def squared_errors(calibrated: DataFrame) -> DataFrame:
    """Mean squared error of each stage's probability."""
    return _stages(calibrated).groupBy("stage").agg(F.avg(F.pow(F.col("p") - F.col(TARGET), F.lit(2.0))).alias("mean_squared_error"))
