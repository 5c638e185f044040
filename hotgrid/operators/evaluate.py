"""Classifier evaluation: confusion counts, binary metrics, report and exact ROC AUC.

Everything is an aggregate over the scored table. The AUC gives ties half
credit; it is computed over distinct scores, with the running count of
negatives taken per score bucket so no single task sorts every score.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hotgrid.operators.features import FEATURE_TABLE_SQL, TARGET
from hotgrid.operators.hotspots import CELL_WEEKS_SQL

AUC_BUCKETS = 1024


def formula_scores(test: DataFrame, threshold: Column, rolling: str = "rolling_4_week_crime_count") -> DataFrame:
    """A simple baseline scorer: ``p = round(r / (r + 4t), 6)``, prediction ``p > 0.5``."""
    r = F.col(rolling).cast("double")
    probability = F.round(F.try_divide(r, r + F.lit(4.0) * threshold), 6)
    return test.withColumn("probability", probability) \
               .withColumn("prediction", (F.col("probability") > 0.5).cast("int"))


def confusion_counts(scored: DataFrame, label: str = TARGET, prediction: str = "prediction") -> DataFrame:
    """One row of ``tn``, ``fp``, ``fn``, ``tp``."""
    y, p = F.col(label), F.col(prediction)
    return scored.agg(F.count_if((y == 0) & (p == 0)).alias("tn"), F.count_if((y == 0) & (p == 1)).alias("fp"),
                      F.count_if((y == 1) & (p == 0)).alias("fn"), F.count_if((y == 1) & (p == 1)).alias("tp"))


def confusion_matrix(scored: DataFrame, label: str = TARGET, prediction: str = "prediction") -> DataFrame:
    """All four (actual, predicted) pairs with their row counts, zeros kept."""
    cells = [(0, 0, "tn"), (0, 1, "fp"), (1, 0, "fn"), (1, 1, "tp")]
    return confusion_counts(scored, label, prediction).select(F.inline(F.array(*[
        F.struct(F.lit(a).alias("actual"), F.lit(p).alias("predicted"), F.col(n).alias("rows"))
        for a, p, n in cells])))


def _ratio(num: Column, den: Column) -> Column:
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def metrics_from_counts(counts: DataFrame) -> DataFrame:
    tn, fp, fn, tp = (F.col(c) for c in ("tn", "fp", "fn", "tp"))
    return counts.select(
        _ratio(tp + tn, tp + tn + fp + fn).alias("accuracy"),
        _ratio(tp, tp + fp).alias("precision"),
        _ratio(tp, tp + fn).alias("recall"),
        _ratio(2 * tp, 2 * tp + fp + fn).alias("f1_score"),
        "tn", "fp", "fn", "tp",
    )


def binary_metrics(scored: DataFrame, label: str = TARGET, prediction: str = "prediction") -> DataFrame:
    """Accuracy and class-1 precision, recall and F1; 0 on a zero denominator."""
    return metrics_from_counts(confusion_counts(scored, label, prediction)) \
        .select("accuracy", "precision", "recall", "f1_score")


def classification_report(scored: DataFrame, label: str = TARGET, prediction: str = "prediction") -> DataFrame:
    """Per-class precision, recall, F1 and support, then accuracy, macro and weighted averages."""
    counts = confusion_counts(scored, label, prediction)
    tn, fp, fn, tp = (F.col(c) for c in ("tn", "fp", "fn", "tp"))
    n = tn + fp + fn + tp

    def per_class(tp_, fp_, fn_):
        p, r = _ratio(tp_, tp_ + fp_), _ratio(tp_, tp_ + fn_)
        return p, r, _ratio(2 * tp_, 2 * tp_ + fp_ + fn_)

    p0, r0, f0 = per_class(tn, fn, fp)
    p1, r1, f1 = per_class(tp, fp, fn)
    s0, s1 = tn + fp, tp + fn
    accuracy = _ratio(tp + tn, n)

    def weighted(a, b):
        return _ratio(a * s0 + b * s1, n)

    def row(name, p, r, f, s):
        return F.struct(F.lit(name).alias("label"), p.alias("precision"), r.alias("recall"), f.alias("f1"),
                        s.cast("bigint").alias("support"))

    none = F.lit(None).cast("double")
    return counts.select(F.inline(F.array(
        row("0", p0, r0, f0, s0), row("1", p1, r1, f1, s1), row("accuracy", none, none, accuracy, n),
        row("macro avg", (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, n),
        row("weighted avg", weighted(p0, p1), weighted(r0, r1), weighted(f0, f1), n),
    )))


def roc_auc(scored: DataFrame, label: str = TARGET, score: str = "probability") -> DataFrame:
    """Exact area under the ROC curve; ties count half; null when a class is absent.

    ``sum over positives of (negatives below + negatives equal / 2) / (P * N)``.
    Rows collapse to distinct scores first; scores are then grouped into
    monotone buckets, the negatives below each bucket come from a prefix sum
    over bucket totals, and the rest from a window within the bucket.
    """
    y = F.col(label)
    per_score = (scored.where(F.col(score).isNotNull() & y.isin(0, 1))
                 .groupBy(F.col(score).alias("s"))
                 .agg(F.count_if(y == 1).alias("pos"), F.count_if(y == 0).alias("neg")))
    bucketed = per_score.withColumn("bucket", F.floor(F.col("s") * AUC_BUCKETS))
    bucket_neg = bucketed.groupBy("bucket").agg(F.sum("neg").alias("bucket_neg"))
    below_bucket = bucket_neg.withColumn(
        "neg_before_bucket",
        F.coalesce(F.sum("bucket_neg").over(Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)))  # one row per bucket
    within = Window.partitionBy("bucket").orderBy("s").rowsBetween(Window.unboundedPreceding, -1)
    ranked = (bucketed.join(below_bucket.select("bucket", "neg_before_bucket"), "bucket")
              .withColumn("neg_below", F.col("neg_before_bucket") + F.coalesce(F.sum("neg").over(within), F.lit(0))))
    totals = ranked.agg(F.sum(F.col("pos") * (F.col("neg_below") + F.col("neg") / 2.0)).alias("u"),
                        F.sum("pos").alias("p"), F.sum("neg").alias("n"))
    return totals.select(F.when((F.col("p") > 0) & (F.col("n") > 0),
                                F.col("u") / (F.col("p").cast("double") * F.col("n"))).alias("roc_auc"))


def model_metrics(scored: DataFrame, label: str = TARGET) -> DataFrame:
    """One row: accuracy, precision, recall, F1, ROC AUC and the confusion counts."""
    metrics = metrics_from_counts(confusion_counts(scored, label))
    auc = roc_auc(scored, label).select(F.col("roc_auc")).scalar()
    return metrics.select("accuracy", "precision", "recall", "f1_score", auc.alias("roc_auc"),
                          "tn", "fp", "fn", "tp")


def patrol_coverage(scored: DataFrame, percents: tuple[int, ...] = (5, 10, 20)) -> DataFrame:
    """Incidents in the cells that a patrol would choose each week, by three rankings.

    ``scored`` has one row per cell-week with ``probability``,
    ``prev_week_crime_count`` and ``crime_count``. The share of cells is rounded
    up. The best ranking knows the week's counts and shows what is attainable.
    """
    rankings = {"forest_incidents": "probability", "baseline_incidents": "prev_week_crime_count", "best_incidents": "crime_count"}
    place = lambda column: F.row_number().over(Window.partitionBy("week_start").orderBy(F.desc_nulls_last(column), "lat_grid", "lon_grid"))  # one row per cell
    week = Window.partitionBy("week_start")
    ranked = (scored.withColumns({name: place(column) for name, column in rankings.items()}).withColumn("cells", F.count(F.lit(1)).over(week))
              .withColumn("area_pct", F.explode(F.array(*map(F.lit, percents)))))
    chosen = F.call_function("div", F.col("area_pct") * F.col("cells") + 99, F.lit(100))
    covered = [F.coalesce(F.sum(F.when(F.col(name) <= F.col("chosen"), F.col("crime_count"))), F.lit(0)).alias(name) for name in rankings]
    return ranked.withColumn("chosen", chosen).groupBy("week_start", "area_pct", "cells", "chosen").agg(F.sum("crime_count").alias("incidents"), *covered)


# DuckDB SQL stating the expected result: the formula scorer on the test split of the feature table.
FORMULA_SCORES_SQL = f"""
SELECT ft.*, CAST(round(CAST(rolling_4_week_crime_count AS DOUBLE)
                        / (rolling_4_week_crime_count + 4.0 * th.t), 6) AS DOUBLE) AS probability,
  CAST(round(CAST(rolling_4_week_crime_count AS DOUBLE) / (rolling_4_week_crime_count + 4.0 * th.t), 6) > 0.5 AS INT)
    AS prediction
FROM ({FEATURE_TABLE_SQL}) ft, (SELECT max(threshold) AS t FROM ({CELL_WEEKS_SQL}) c) th
WHERE ft.split = 'test'
"""

_COUNTS_SQL = f"""
SELECT CAST(count(*) FILTER (WHERE hotspot = 0 AND prediction = 0) AS BIGINT) AS tn,
  CAST(count(*) FILTER (WHERE hotspot = 0 AND prediction = 1) AS BIGINT) AS fp,
  CAST(count(*) FILTER (WHERE hotspot = 1 AND prediction = 0) AS BIGINT) AS fn,
  CAST(count(*) FILTER (WHERE hotspot = 1 AND prediction = 1) AS BIGINT) AS tp
FROM ({FORMULA_SCORES_SQL}) s
"""

CONFUSION_MATRIX_SQL = f"""
WITH c AS ({_COUNTS_SQL})
SELECT 0 AS actual, 0 AS predicted, tn AS rows FROM c UNION ALL
SELECT 0, 1, fp FROM c UNION ALL SELECT 1, 0, fn FROM c UNION ALL SELECT 1, 1, tp FROM c
"""


def _div(num: str, den: str) -> str:
    return f"COALESCE(CAST({num} AS DOUBLE) / NULLIF({den}, 0), 0.0)"


BINARY_METRICS_SQL = f"""
SELECT {_div('tp + tn', 'tp + tn + fp + fn')} AS accuracy, {_div('tp', 'tp + fp')} AS precision,
  {_div('tp', 'tp + fn')} AS recall, {_div('2 * tp', '2 * tp + fp + fn')} AS f1_score
FROM ({_COUNTS_SQL}) c
"""

CLASSIFICATION_REPORT_SQL = f"""
WITH c AS ({_COUNTS_SQL}),
k AS (SELECT {_div('tn', 'tn + fn')} AS p0, {_div('tn', 'tn + fp')} AS r0, {_div('2 * tn', '2 * tn + fn + fp')} AS f0,
             {_div('tp', 'tp + fp')} AS p1, {_div('tp', 'tp + fn')} AS r1, {_div('2 * tp', '2 * tp + fp + fn')} AS f1,
             tn + fp AS s0, tp + fn AS s1, tn + fp + fn + tp AS n, {_div('tp + tn', 'tn + fp + fn + tp')} AS acc
      FROM c)
SELECT '0' AS label, p0 AS precision, r0 AS recall, f0 AS f1, CAST(s0 AS BIGINT) AS support FROM k UNION ALL
SELECT '1', p1, r1, f1, CAST(s1 AS BIGINT) FROM k UNION ALL
SELECT 'accuracy', NULL, NULL, acc, CAST(n AS BIGINT) FROM k UNION ALL
SELECT 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, CAST(n AS BIGINT) FROM k UNION ALL
SELECT 'weighted avg', {_div('p0 * s0 + p1 * s1', 'n')}, {_div('r0 * s0 + r1 * s1', 'n')},
  {_div('f0 * s0 + f1 * s1', 'n')}, CAST(n AS BIGINT) FROM k
"""

ROC_AUC_SQL = f"""
WITH s AS (SELECT probability AS s, count(*) FILTER (WHERE hotspot = 1) AS pos, count(*) FILTER (WHERE hotspot = 0) AS neg
           FROM ({FORMULA_SCORES_SQL}) x WHERE probability IS NOT NULL GROUP BY probability),
r AS (SELECT *, COALESCE(sum(neg) OVER (ORDER BY s ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below
      FROM s)
SELECT CASE WHEN sum(pos) > 0 AND sum(neg) > 0
            THEN sum(pos * (below + neg / 2.0)) / (CAST(sum(pos) AS DOUBLE) * sum(neg)) END AS roc_auc
FROM r
"""
