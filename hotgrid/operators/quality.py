"""Data-quality gates that return a findings table (and can raise instead).

Schema rules come from the frame's schema; null counts come from one
aggregate grouped by split. ``strict=True`` raises on any finding.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, NumericType

from hotgrid.operators.features import CATEGORICAL_FEATURES, NUMERIC_FEATURES, TARGET

LEAK_COLUMNS = ("crime_count", "hotspot")
KEY_COLUMNS = ("week_start", "split")


class GateFailed(RuntimeError):
    """A gate found rows that must stop the run."""


def _finding(column: str, rule: str, null_rows=None):
    return F.struct(F.lit(column).alias("column_name"), F.lit(rule).alias("rule"),
                    (null_rows if null_rows is not None else F.lit(None)).cast("bigint").alias("null_rows"))


def check_features(features: DataFrame, numeric=NUMERIC_FEATURES, categorical=CATEGORICAL_FEATURES,
                   target: str = TARGET, ignore=KEY_COLUMNS, strict: bool = False) -> DataFrame:
    """``(split, column_name, rule, null_rows)`` for leaked, missing, unexpected, non-numeric and null columns."""
    spec = list(numeric) + list(categorical)
    schema = {f.name: f.dataType for f in features.schema.fields}
    checked = [c for c in features.columns if c not in ignore]
    static = []
    for c in checked:
        if c in LEAK_COLUMNS and c != target:
            static.append(_finding(c, "leaked"))
        elif c not in spec and c != target:
            static.append(_finding(c, "unexpected"))
    static += [_finding(c, "missing") for c in spec if c not in schema]
    static += [_finding(c, "not_numeric") for c in numeric if c in schema and not isinstance(schema[c], NumericType)]
    present = [c for c in spec + [target] if c in schema]
    split = F.col("split") if "split" in schema else F.lit("all")
    nulls = features.groupBy(split.alias("split")).agg(
        *[F.count_if(F.col(c).isNull()).alias(f"{c}__nulls") for c in present])
    entries = static + [F.when(F.col(f"{c}__nulls") > 0, _finding(c, "nulls", F.col(f"{c}__nulls")))
                        for c in present]
    found = nulls.select("split", F.explode(F.filter(F.array(*entries), lambda e: e.isNotNull())).alias("f")) \
                 .select("split", "f.column_name", "f.rule", "f.null_rows")
    if strict and found.limit(1).count():
        raise GateFailed("feature table failed its checks")
    return found


MODEL_INPUT_RULES = ("leaked", "missing", "unexpected", "not_numeric", "nulls")


def _input_violations(rows: DataFrame, numeric, categorical) -> dict[str, list[str]]:
    """The columns of ``rows`` that break each rule of :data:`MODEL_INPUT_RULES`."""
    types = {f.name: f.dataType for f in rows.schema.fields}
    approved = [*numeric, *categorical]
    present = [c for c in approved if c in types]

    def is_null(c: str):
        missing = F.col(c).isNull()
        return missing | F.isnan(c) if isinstance(types[c], (DoubleType, FloatType)) else missing

    holes = rows.agg(F.count(F.lit(1)), *[F.coalesce(F.bool_or(is_null(c)), F.lit(False)) for c in present]).first()[1:]
    return {
        "leaked": [c for c in types if c in LEAK_COLUMNS],
        "missing": [c for c in approved if c not in types],
        "unexpected": [c for c in types if c not in approved and c not in LEAK_COLUMNS],
        "not_numeric": [c for c in numeric if c in types and not isinstance(types[c], NumericType)],
        "nulls": [c for c, hole in zip(present, holes) if hole],
    }


def check_model_inputs(train: DataFrame, test: DataFrame, numeric=NUMERIC_FEATURES, categorical=CATEGORICAL_FEATURES,
                       strict: bool = False) -> DataFrame:
    """``(split, rule, violations)``: how many columns of each split break each rule; always ten rows.

    The frames are checked with all their columns, exactly as a model gets
    them. NaN counts as null. ``strict`` raises and names the columns.
    """
    found = {split: _input_violations(rows, numeric, categorical) for split, rows in (("train", train), ("test", test))}
    broken = [f"{rule} in {split}: {', '.join(cols)}" for split, rules in found.items() for rule, cols in rules.items() if cols]
    if strict and broken:
        raise GateFailed("; ".join(broken))
    return train.sparkSession.createDataFrame(
        [(split, rule, len(found[split][rule])) for split in found for rule in MODEL_INPUT_RULES],
        "split string, rule string, violations bigint")


def check_importances(importances: DataFrame, strict: bool = False) -> DataFrame:
    """``(rule, violations)``: absent columns, rows whose importance is no number, rows without a feature name.

    Always three rows. Null, NaN and other text are no numbers. An absent
    column counts under ``missing_column`` only.
    """
    have = set(importances.columns)
    value = F.col("importance").cast("string").try_cast("double")
    no_number = F.count_if(value.isNull() | F.isnan(value)) if "importance" in have else F.lit(0)
    no_name = F.count_if(F.coalesce(F.col("feature").rlike(r"^\s*$"), F.lit(True))) if "feature" in have else F.lit(0)
    absent = F.lit(len({"feature", "importance"} - have))
    rules = [F.struct(F.lit(rule).alias("rule"), count.cast("bigint").alias("violations"))
             for rule, count in (("missing_column", absent), ("not_numeric", no_number), ("missing_name", no_name))]
    found = importances.agg(F.array(*rules).alias("found")).select(F.inline("found"))
    if strict:
        broken = [f"{r.rule}: {r.violations}" for r in found.where("violations > 0").collect()]
        if broken:
            raise GateFailed("importance table failed its checks: " + ", ".join(broken))
    return found
