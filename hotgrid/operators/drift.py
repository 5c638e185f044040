"""Feature drift: how far the features of served requests have moved from the training data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hotgrid.operators.features import CATEGORICAL_FEATURES, NUMERIC_FEATURES

LEAST_SHARE = 0.0001  # an empty bin counts as this share, so that the index stays finite


def _value_counts(table: DataFrame, columns: Sequence[str], kind: str) -> DataFrame:
    """Rows per feature and value, without nulls and NaN."""
    values = F.inline(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast(kind).alias("value")) for c in columns]))
    present = F.col("value").isNotNull() & (~F.isnan("value") if kind == "double" else F.lit(True))
    return table.select(values).where(present).groupBy("feature", "value").agg(F.count(F.lit(1)).alias("rows"))


def decile_edges(counts: DataFrame) -> dict[str, list[float]]:
    """Distinct deciles of every feature: the smallest values that 1/10, 2/10, ... of the rows don't exceed."""
    so_far = Window.partitionBy("feature").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)  # one row per distinct value
    total = Window.partitionBy("feature")
    reached = counts.select("feature", "value", F.sum("rows").over(so_far).alias("reached"), F.sum("rows").over(total).alias("total"))
    edges = (reached.withColumn("k", F.explode(F.sequence(F.lit(1), F.lit(9)))).where(F.col("reached") * 10 >= F.col("k") * F.col("total"))
             .groupBy("feature", "k").agg(F.min("value").alias("edge")).groupBy("feature").agg(F.array_sort(F.collect_set("edge")).alias("edges")))
    return {r["feature"]: r["edges"] for r in edges.collect()}


def _bin(edges: dict[str, list[float]]) -> Column:
    """Number of edges below a value."""
    number = F.lit(None).cast("int")
    for feature, own in edges.items():
        number = F.when(F.col("feature") == feature, sum(((F.col("value") > F.lit(e)).cast("int") for e in own), F.lit(0))).otherwise(number)
    return F.coalesce(number, F.lit(0)).cast("string")


def feature_drift(base: DataFrame, current: DataFrame, numeric: Sequence[str] = NUMERIC_FEATURES, text: Sequence[str] = CATEGORICAL_FEATURES) -> DataFrame:
    """Population stability index of every feature of ``current`` against ``base``.

    Numeric features are compared by deciles of ``base``, text features by value.
    0 means equal shares; from about 0.25 on, a feature is usually seen as
    moved. ``unseen_rows`` counts the rows of ``current`` whose text value never
    occurs in ``base``. The index is null if either side has no values.
    """
    numbers, words = (tuple(_value_counts(table, columns, kind) for table in (base, current)) for columns, kind in ((numeric, "double"), (text, "string")))
    place = _bin(decile_edges(numbers[0]))
    sides = []
    for name, count, value in zip(("base", "current"), numbers, words):
        binned = count.select("feature", place.alias("bin"), "rows", F.lit(False).alias("is_text")).unionByName(
            value.select("feature", F.col("value").alias("bin"), "rows", F.lit(True).alias("is_text")))
        sides.append(binned.groupBy("feature", "is_text", "bin").agg(F.sum("rows").alias(name)))
    bins = sides[0].join(sides[1], ["feature", "is_text", "bin"], "full_outer")
    totals = bins.groupBy("feature").agg(F.coalesce(F.sum("base"), F.lit(0)).alias("base_rows"), F.coalesce(F.sum("current"), F.lit(0)).alias("current_rows"))
    share = lambda side: F.greatest(F.coalesce(F.try_divide(F.coalesce(F.col(side), F.lit(0)).cast("double"), F.col(f"{side}_rows").cast("double")), F.lit(0.0)),
                                    F.lit(LEAST_SHARE))
    p, q = share("base"), share("current")
    index = (bins.join(totals, "feature").groupBy("feature", "base_rows", "current_rows")
             .agg(F.sum((q - p) * F.log(q / p)).alias("psi"), F.sum(F.when(F.col("base").isNull() & F.col("is_text"), F.col("current")).otherwise(0)).alias("unseen")))
    features = base.sparkSession.createDataFrame([(c, c in text) for c in (*numeric, *text)], "feature string, is_text boolean")
    return features.join(index, "feature", "left").fillna(0, ["base_rows", "current_rows", "unseen"]).select(
        "feature", "base_rows", "current_rows", F.when((F.col("base_rows") > 0) & (F.col("current_rows") > 0), F.col("psi")).alias("psi"),
        F.when(F.col("is_text"), F.col("unseen")).alias("unseen_rows"))
