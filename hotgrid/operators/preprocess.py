"""Encoding fitted on the training split: scaling statistics, one-hot vocabularies, weights.

Statistics are one global aggregate; vocabularies are distinct values ranked
per feature, bounded by the number of categories. The fitted preprocessor is
an MLlib ``PipelineModel``, so it saves, loads and transforms batch and
streaming frames alike.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, SQLTransformer, StringIndexer, VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hotgrid.operators.features import CATEGORICAL_FEATURES, FEATURE_TABLE_SQL, NUMERIC_FEATURES, TARGET

# Scoring-form fields and the training columns they list.
FORM_FIELDS = {"area_names": "area_name", "crime_types": "dominant_crime_type", "premises": "dominant_premise"}

FEATURES_COL = "features"
LABEL_COL = "label"
WEIGHT_COL = "weight"


def _long(df: DataFrame, columns, name_col: str) -> DataFrame:
    return df.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias(name_col), F.col(c).cast("string").alias("value")) for c in columns])))


def scaler_statistics(train: DataFrame, columns=NUMERIC_FEATURES) -> DataFrame:
    """Mean and population standard deviation (1 when 0) of each numeric feature."""
    stats = train.agg(*[F.avg(F.col(c).cast("double")).alias(f"{c}__mean") for c in columns],
                      *[F.stddev_pop(F.col(c).cast("double")).alias(f"{c}__std") for c in columns])
    rows = [F.struct(F.lit(c).alias("feature"), F.col(f"{c}__mean").alias("mean"),
                     F.when(F.col(f"{c}__std") == 0, F.lit(1.0)).otherwise(F.col(f"{c}__std")).alias("scale"))
            for c in columns]
    return stats.select(F.inline(F.array(*rows)))


def encoder_vocabulary(train: DataFrame, columns=CATEGORICAL_FEATURES) -> DataFrame:
    """Each categorical feature's distinct values in code-point order with a 0-based slot."""
    values = _long(train, columns, "feature").where(F.col("value").isNotNull()).distinct()
    slot = F.row_number().over(Window.partitionBy("feature").orderBy("value")) - 1
    return values.select("feature", "value", slot.cast("int").alias("slot"))


def preprocessor_slots(train: DataFrame, numeric=NUMERIC_FEATURES, categorical=CATEGORICAL_FEATURES) -> DataFrame:
    """Names of the encoded vector's slots: scaled numerics, then one-hot slots per feature."""
    vocab = encoder_vocabulary(train, categorical)
    order = F.array_position(F.array(*[F.lit(c) for c in categorical]), F.col("feature"))
    cat = vocab.select((F.lit(len(numeric)) - 1 + F.row_number().over(Window.orderBy(order, "slot")))
                       .cast("int").alias("position"),
                       F.concat(F.lit("cat__"), F.col("feature"), F.lit("_"), F.col("value")).alias("slot_name"))
    num = train.sparkSession.createDataFrame([(i, f"num__{c}") for i, c in enumerate(numeric)],
                                             "position int, slot_name string")
    return num.unionByName(cat)


def category_vocabulary(train: DataFrame) -> DataFrame:
    """Sorted distinct areas, crime types and premises of the training split, per form field."""
    long = train.select(F.inline(F.array(*[
        F.struct(F.lit(field).alias("field"), F.col(col).alias("value")) for field, col in FORM_FIELDS.items()])))
    values = long.where(F.col("value").isNotNull()).distinct()
    position = F.row_number().over(Window.partitionBy("field").orderBy("value")) - 1
    return values.select("field", "value", position.cast("int").alias("position"))


def balanced_weights(train: DataFrame, label: str = TARGET) -> DataFrame:
    """Weight ``n / (k * rows)`` per class present; weights over all rows sum to ``n``."""
    counts = train.groupBy(label).agg(F.count(F.lit(1)).alias("rows"))
    whole = Window.partitionBy()  # one row per class
    weight = F.sum("rows").over(whole) / (F.count(F.lit(1)).over(whole) * F.col("rows"))
    return counts.select(F.col(label).cast("int").alias(label), "rows", weight.alias("weight")).orderBy(label)


def weight_column(train: DataFrame, label: str = TARGET) -> Column:
    """Balanced weight of each row as an expression of the label (fitted class counts)."""
    rows = balanced_weights(train, label).collect()
    expr = F.lit(None).cast("double")
    for r in rows:
        expr = F.when(F.col(label) == r[label], F.lit(float(r["weight"]))).otherwise(expr)
    return expr


def _scaling_sql(stats: list, columns) -> str:
    parts = []
    for c in columns:
        mean, scale = stats[c]
        parts.append(f"(CAST({c} AS DOUBLE) - CAST('{mean!r}' AS DOUBLE)) / CAST('{scale!r}' AS DOUBLE) AS {c}__scaled")
    return "SELECT *, " + ", ".join(parts) + " FROM __THIS__"


def fit_preprocessor(train: DataFrame, numeric=NUMERIC_FEATURES, categorical=CATEGORICAL_FEATURES) -> PipelineModel:
    """Z-score the numeric block with training statistics, one-hot the categorical block, assemble.

    Categories are indexed in ascending order; an unseen value gets the extra
    index that the encoder drops, so it encodes as all zeros.
    """
    stats = {r["feature"]: (float(r["mean"]), float(r["scale"]))
             for r in scaler_statistics(train, numeric).collect()}
    stages = [
        SQLTransformer(statement=_scaling_sql(stats, numeric)),
        StringIndexer(inputCols=list(categorical), outputCols=[f"{c}__index" for c in categorical],
                      stringOrderType="alphabetAsc", handleInvalid="keep"),
        OneHotEncoder(inputCols=[f"{c}__index" for c in categorical],
                      outputCols=[f"{c}__onehot" for c in categorical], dropLast=True, handleInvalid="error"),
        VectorAssembler(inputCols=[f"{c}__scaled" for c in numeric] + [f"{c}__onehot" for c in categorical],
                        outputCol=FEATURES_COL),
    ]
    return Pipeline(stages=stages).fit(train)


def slot_names(preprocessor: PipelineModel, numeric=NUMERIC_FEATURES, categorical=CATEGORICAL_FEATURES) -> list[str]:
    """Slot names of a fitted preprocessor, in vector order."""
    indexer = next(s for s in preprocessor.stages if hasattr(s, "labelsArray"))
    names = [f"num__{c}" for c in numeric]
    for c, labels in zip(categorical, indexer.labelsArray):
        names += [f"cat__{c}_{v}" for v in labels]
    return names


# DuckDB SQL stating the expected result, over the training rows of the feature table.
_TRAIN_SQL = f"SELECT * FROM ({FEATURE_TABLE_SQL}) ft WHERE split = 'train'"

SCALER_STATISTICS_SQL = f"WITH train AS ({_TRAIN_SQL})\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS feature, avg(CAST({c} AS DOUBLE)) AS mean, "
    f"CASE WHEN stddev_pop(CAST({c} AS DOUBLE)) = 0 THEN 1.0 ELSE stddev_pop(CAST({c} AS DOUBLE)) END AS scale "
    f"FROM train" for c in NUMERIC_FEATURES)

_VOCAB_SQL = f"WITH train AS ({_TRAIN_SQL})\n" + "\nUNION ALL\n".join(
    f"SELECT DISTINCT '{c}' AS feature, {c} AS value FROM train WHERE {c} IS NOT NULL" for c in CATEGORICAL_FEATURES)

ENCODER_VOCABULARY_SQL = f"""
SELECT feature, value, CAST(row_number() OVER (PARTITION BY feature ORDER BY value) - 1 AS INT) AS slot
FROM ({_VOCAB_SQL}) v
"""

_ORDER = "CASE feature " + " ".join(f"WHEN '{c}' THEN {i}" for i, c in enumerate(CATEGORICAL_FEATURES)) + " END"
PREPROCESSOR_SLOTS_SQL = (
    "SELECT position, slot_name FROM (\n"
    + "\nUNION ALL\n".join(f"SELECT {i} AS position, 'num__{c}' AS slot_name" for i, c in enumerate(NUMERIC_FEATURES))
    + f"\nUNION ALL\nSELECT CAST({len(NUMERIC_FEATURES) - 1} + row_number() OVER (ORDER BY {_ORDER}, value) AS INT), "
      f"'cat__' || feature || '_' || value FROM ({_VOCAB_SQL}) v)"
)

CATEGORY_VOCABULARY_SQL = f"WITH train AS ({_TRAIN_SQL})\n" + f"""
SELECT field, value, CAST(row_number() OVER (PARTITION BY field ORDER BY value) - 1 AS INT) AS position
FROM (""" + "\nUNION ALL\n".join(
    f"SELECT DISTINCT '{field}' AS field, {col} AS value FROM train WHERE {col} IS NOT NULL"
    for field, col in FORM_FIELDS.items()) + ") v"

BALANCED_WEIGHTS_SQL = f"""
SELECT CAST(hotspot AS INT) AS hotspot, CAST(count(*) AS BIGINT) AS rows,
  sum(count(*)) OVER () / (count(*) OVER () * count(*)) AS weight
FROM ({_TRAIN_SQL}) t GROUP BY hotspot ORDER BY hotspot
"""

CHECK_FEATURES_SQL = f"""
WITH ft AS ({FEATURE_TABLE_SQL})
SELECT DISTINCT split, 'crime_count' AS column_name, 'leaked' AS rule, CAST(NULL AS BIGINT) AS null_rows FROM ft
""" + "".join(
    f"\nUNION ALL\nSELECT split, '{c}', 'nulls', CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) FROM ft "
    f"GROUP BY split HAVING count(*) FILTER (WHERE {c} IS NULL) > 0"
    for c in (*NUMERIC_FEATURES, *CATEGORICAL_FEATURES, TARGET))
