"""Profiling of raw and cleaned tables: global aggregates, one pass each."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from hotgrid.functions import RAW_MISSING_TOKENS, parse_occurrence, week_start
from hotgrid.operators.clean import (
    CLEANED_INCIDENTS_SQL,
    PARSED_INCIDENTS_SQL,
    parse_fields,
    usable_coordinates,
)

NUMERIC_PROFILE_COLUMNS = ("year", "month", "day", "hour", "area", "crm_cd", "lat", "lon")
TEXT_PROFILE_COLUMNS = ("day_of_week", "area_name", "crm_cd_desc", "premis_desc")
LOAD_METADATA_COLUMNS = ("record_id", "ingested_at")


def _stack(df: DataFrame, rows: list) -> DataFrame:
    return df.select(F.inline(F.array(*rows)))


def table_overview(df: DataFrame) -> DataFrame:
    """One row per column: 1-based position, name, Spark SQL type name and the table's row count."""
    total = df.agg(F.count(F.lit(1)).alias("row_count"))
    rows = [F.struct(F.lit(i + 1).alias("position"), F.lit(f.name).alias("column_name"),
                     F.lit(f.dataType.simpleString()).alias("data_type"), F.col("row_count"))
            for i, f in enumerate(df.schema.fields)]
    return _stack(total, rows)


def first_rows(df: DataFrame, n: int = 5, order_by: str = "record_id") -> DataFrame:
    """The first ``n`` rows by ``order_by`` (a distributed top-n)."""
    return df.orderBy(order_by).limit(n)


def is_missing(df: DataFrame, name: str) -> Column:
    col = F.col(name)
    if isinstance(df.schema[name].dataType, StringType):
        return col.isNull() | col.isin(list(RAW_MISSING_TOKENS))
    return col.isNull()


def null_counts(df: DataFrame) -> DataFrame:
    """Missing values per column: nulls, plus missing-value tokens in text columns."""
    counts = df.agg(*[F.count_if(is_missing(df, c)).alias(c) for c in df.columns])
    rows = [F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").alias("missing")) for c in df.columns]
    return _stack(counts, rows)


def duplicate_count(df: DataFrame, exclude=LOAD_METADATA_COLUMNS) -> DataFrame:
    """Lines minus distinct lines over the source columns; missing values compare equal.

    A grouped count with map-side combine: repeated lines collapse before the
    shuffle, so a line repeated many times does not skew a task.
    """
    cols = [c for c in df.columns if c not in exclude]
    normalised = [F.when(~is_missing(df, c), F.col(c)).alias(c) for c in cols]
    groups = df.select(*normalised).groupBy(*cols).agg(F.count(F.lit(1)).alias("n"))
    return groups.agg(F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("bigint").alias("duplicate_rows"))


def _value_histogram(df: DataFrame, columns) -> DataFrame:
    """Distinct ``(column_name, value, n)`` over the numeric columns, nulls left out."""
    long = df.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value")) for c in columns])))
    return long.where(F.col("value").isNotNull()).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))


def describe_numeric(cleaned: DataFrame, columns=NUMERIC_PROFILE_COLUMNS, approx_accuracy: int | None = None
                     ) -> DataFrame:
    """Count, mean, sample deviation, min, quartiles and max per numeric column.

    Exact statistics come from one scan into a per-column histogram of
    distinct values (a hash aggregate that combines map-side). Quartiles
    interpolate between order statistics with the histogram counts as
    frequencies; the deviation is a second pass over the histogram around the
    exact mean. The work after the scan grows with distinct values, not rows.
    Pass ``approx_accuracy`` for sketch quartiles with rank error ``1/accuracy``
    over the rows instead.
    """
    if approx_accuracy:
        return _describe_numeric_approx(cleaned, columns, approx_accuracy)
    hist = _value_histogram(cleaned, columns)
    stats = hist.groupBy("column_name").agg(
        F.sum("n").alias("count"), (F.sum(F.col("value") * F.col("n")) / F.sum("n")).alias("mean"),
        F.min("value").alias("min"), F.max("value").alias("max"), F.percentile_approx("value", [0.001, 0.999], 10_000).alias("usual"))
    placed = _with_positions(hist.join(stats, "column_name"))
    shape = placed.groupBy("column_name").agg(
        F.sum(F.col("n") * (F.col("value") - F.col("mean")) ** 2).alias("ss"),
        *[_value_at(q).alias(f"q{int(q * 100)}") for q in (0.25, 0.5, 0.75)])
    order = F.array_position(F.array(*[F.lit(c) for c in columns]), F.col("column_name"))
    names = cleaned.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    return (names.join(stats, "column_name", "left").join(shape, "column_name", "left")
            .select("column_name", F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"), "mean",
                    F.when(F.col("count") > 1, F.sqrt(F.col("ss") / (F.col("count") - 1))).alias("std"),
                    "min", "q25", "q50", "q75", "max", order.alias("_order"))
            .orderBy("_order").drop("_order"))


def _with_positions(values: DataFrame, buckets: int = 1024) -> DataFrame:
    """Add ``first`` and ``last``, the positions (from 0) that a value takes in its sorted column.

    Running sums go over value buckets and then within each bucket, so no task
    sorts a whole column. Buckets divide the usual range of values; stray values
    beyond it fall into the outermost ones.
    """
    low, high = F.col("usual")[0], F.col("usual")[1]
    share = F.greatest(F.least(F.try_divide(F.col("value") - low, high - low), F.lit(1.0)), F.lit(0.0))
    values = values.withColumn("bucket", F.coalesce(F.floor(share * buckets), F.lit(0)))
    sizes = values.groupBy("column_name", "bucket").agg(F.sum("n").alias("size"))
    below = F.sum("size").over(Window.partitionBy("column_name").orderBy("bucket")) - F.col("size")
    within = F.sum("n").over(Window.partitionBy("column_name", "bucket").orderBy("value"))
    return (values.withColumn("within", within)
            .join(sizes.select("column_name", "bucket", below.alias("below")), ["column_name", "bucket"])
            .withColumn("last", F.col("below") + F.col("within") - 1)
            .withColumn("first", F.col("last") - F.col("n") + 1))


def _value_at(q: float) -> Column:
    """Aggregate: the ``q`` quantile, interpolated between the two values around its position."""
    place = (F.max("count") - 1) * q
    at = lambda rounded: F.max(F.when(F.col("first") <= rounded, F.when(F.col("last") >= rounded, F.col("value"))))
    exact = (F.col("count") - 1) * q
    low, high = at(F.floor(exact)), at(F.ceil(exact))
    return low + (high - low) * (place - F.floor(place))


def _describe_numeric_approx(cleaned: DataFrame, columns, accuracy: int) -> DataFrame:
    aggs = []
    for c in columns:
        x = F.col(c).cast("double")
        aggs += [F.count(x).alias(f"{c}__count"), F.avg(x).alias(f"{c}__mean"),
                 F.stddev_samp(x).alias(f"{c}__std"), F.min(x).alias(f"{c}__min"),
                 F.percentile_approx(x, [0.25, 0.5, 0.75], accuracy).alias(f"{c}__q"), F.max(x).alias(f"{c}__max")]
    stats = cleaned.agg(*aggs)
    rows = [F.struct(F.lit(c).alias("column_name"), F.col(f"{c}__count").alias("count"),
                     F.col(f"{c}__mean").alias("mean"), F.col(f"{c}__std").alias("std"),
                     F.col(f"{c}__min").alias("min"), F.col(f"{c}__q")[0].alias("q25"),
                     F.col(f"{c}__q")[1].alias("q50"), F.col(f"{c}__q")[2].alias("q75"),
                     F.col(f"{c}__max").alias("max"))
            for c in columns]
    return _stack(stats, rows)


def describe_categorical(cleaned: DataFrame, columns=TEXT_PROFILE_COLUMNS) -> DataFrame:
    """Non-null count, distinct values, most frequent value (ties to the smallest) and its count.

    A column without any value keeps its row, with counts of 0 and no top value.
    """
    long = cleaned.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns])))
    counts = long.groupBy("column_name", "value").agg(F.count("value").alias("n"))
    best = F.min(F.when(F.col("value").isNotNull(), F.struct((-F.col("n")).alias("neg_n"), F.col("value").alias("value"))))
    found = counts.groupBy("column_name").agg(F.sum("n").alias("count"), F.count("value").alias("distinct"), best.alias("best"))
    names = cleaned.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    return names.join(found, "column_name", "left").fillna(0, ["count", "distinct"]).select(
        "column_name", "count", "distinct", F.col("best.value").alias("top"), (-F.col("best.neg_n")).alias("freq"))


def date_audit(raw: DataFrame, column: str = "date_occ") -> DataFrame:
    """Unparseable occurrence dates (nulls included) and the earliest and latest valid ones."""
    parsed = parse_occurrence(F.col(column))
    return raw.agg(F.count_if(parsed.isNull()).alias("unparseable"),
                   F.min(parsed).alias("earliest"), F.max(parsed).alias("latest"))


# DuckDB SQL stating the expected result, over the raw table ``incident_reports``.

# Columns of the raw incident table in stored order; the last is a timestamp.
RAW_INCIDENT_COLUMNS = (
    "record_id", "dr_no", "date_rptd", "date_occ", "time_occ", "area", "area_name", "rpt_dist_no", "crm_cd",
    "crm_cd_desc", "mocodes", "vict_age", "vict_sex", "premis_cd", "premis_desc", "weapon_desc", "status",
    "location", "cross_street", "lat", "lon", "ingested_at",
)
_TOKENS = "(" + ", ".join("'" + t + "'" for t in RAW_MISSING_TOKENS) + ")"


def _is_missing_sql(column: str) -> str:
    if column in LOAD_METADATA_COLUMNS:
        return f"{column} IS NULL"
    return f"({column} IS NULL OR {column} IN {_TOKENS})"


TABLE_OVERVIEW_SQL = """
SELECT CAST(ordinal_position AS INT) AS position, column_name,
  CASE data_type WHEN 'BIGINT' THEN 'bigint' WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int'
    WHEN 'DOUBLE' THEN 'double' WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp'
    WHEN 'TIMESTAMP' THEN 'timestamp_ntz' ELSE lower(data_type) END AS data_type,
  (SELECT CAST(count(*) AS BIGINT) FROM incident_reports) AS row_count
FROM information_schema.columns WHERE table_name = 'incident_reports' ORDER BY ordinal_position
"""

NULL_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, CAST(count(*) FILTER (WHERE {_is_missing_sql(c)}) AS BIGINT) AS missing "
    f"FROM incident_reports" for c in RAW_INCIDENT_COLUMNS)

_SOURCE = [c for c in RAW_INCIDENT_COLUMNS if c not in LOAD_METADATA_COLUMNS]
DUPLICATE_COUNT_SQL = f"""
SELECT CAST((SELECT count(*) FROM incident_reports) - count(*) AS BIGINT) AS duplicate_rows
FROM (SELECT DISTINCT {", ".join(f"CASE WHEN {_is_missing_sql(c)} THEN NULL ELSE {c} END AS {c}" for c in _SOURCE)}
      FROM incident_reports) d
"""

DATE_AUDIT_SQL = f"""
SELECT CAST(count(*) FILTER (WHERE occurred IS NULL) AS BIGINT) AS unparseable,
  min(occurred) AS earliest, max(occurred) AS latest
FROM ({PARSED_INCIDENTS_SQL}) p
"""

DESCRIBE_NUMERIC_SQL = "WITH cleaned AS (" + CLEANED_INCIDENTS_SQL + ")\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, CAST(count({c}) AS BIGINT) AS count, avg(CAST({c} AS DOUBLE)) AS mean, "
    f"stddev_samp(CAST({c} AS DOUBLE)) AS std, CAST(min({c}) AS DOUBLE) AS min, "
    f"quantile_cont(CAST({c} AS DOUBLE), 0.25) AS q25, quantile_cont(CAST({c} AS DOUBLE), 0.5) AS q50, "
    f"quantile_cont(CAST({c} AS DOUBLE), 0.75) AS q75, CAST(max({c}) AS DOUBLE) AS max FROM cleaned"
    for c in NUMERIC_PROFILE_COLUMNS)

DESCRIBE_CATEGORICAL_SQL = "WITH cleaned AS (" + CLEANED_INCIDENTS_SQL + ")\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, CAST(sum(n) AS BIGINT) AS count, CAST(count(*) AS BIGINT) AS distinct, "
    f"first(v ORDER BY n DESC, v) AS top, CAST(max(n) AS BIGINT) AS freq "
    f"FROM (SELECT {c} AS v, count(*) AS n FROM cleaned WHERE {c} IS NOT NULL GROUP BY {c})"
    for c in TEXT_PROFILE_COLUMNS)


# Delay buckets in days between occurrence and ingestion: label, lowest day, highest day (None: open).
DELAY_BUCKETS = (("up to 1 day", 0, 1), ("2-7 days", 2, 7), ("8-14 days", 8, 14), ("15-28 days", 15, 28),
                 ("29-90 days", 29, 90), ("over 90 days", 91, None))
_DAY_MICROS = 86_400_000_000


def reporting_delay_profile(raw: DataFrame) -> DataFrame:
    """Kept, dated lines per delay bucket, their share, and how many arrived after their week closed.

    Delay is whole days from the occurrence date to the UTC ingestion date. A
    week closes 21 days after its Monday (14 days after it ends), as in the
    streaming counter. One global aggregate of conditional counts, unpivoted.
    """
    parsed = parse_fields(raw).where(usable_coordinates() & F.col("occurred").isNotNull())
    ingested_day = F.floor(F.unix_micros(F.col("ingested_at")) / _DAY_MICROS)
    delay = ingested_day - F.unix_date(F.to_date("occurred"))
    late = ingested_day >= F.unix_date(week_start(F.col("occurred"))) + 21
    aggs = [F.count(F.lit(1)).alias("_total")]
    for i, (_, lo, hi) in enumerate(DELAY_BUCKETS):
        inside = (delay >= lo) if hi is None else delay.between(lo, hi)
        if i == 0:
            inside = delay <= hi
        aggs += [F.count_if(inside).alias(f"_n{i}"), F.count_if(inside & late).alias(f"_late{i}")]
    counts = parsed.agg(*aggs)
    rows = [F.struct(F.lit(i + 1).alias("bucket_order"), F.lit(label).alias("delay"),
                     F.col(f"_n{i}").alias("lines"),
                     F.bround(F.try_divide(F.col(f"_n{i}") * 100.0, F.col("_total")), 2).alias("pct"),
                     F.col(f"_late{i}").alias("after_week_close"))
            for i, (label, _, _) in enumerate(DELAY_BUCKETS)]
    return counts.select(F.inline(F.array(*rows)))


def amended_reports(raw: DataFrame) -> DataFrame:
    """Report numbers delivered with more than one crime/premise version, first and last version by file order."""
    def text(c):
        return F.when(~is_missing(raw, c), F.col(c))

    lines = raw.select("dr_no", "record_id", text("crm_cd_desc").alias("crime"), text("premis_desc").alias("premise"))
    version = F.struct("crime", "premise")
    return (lines.groupBy("dr_no")
            .agg(F.count(F.lit(1)).alias("lines"), F.count_distinct(version).alias("versions"),
                 F.min("record_id").alias("first_record_id"), F.max("record_id").alias("last_record_id"),
                 F.min_by(version, "record_id").alias("_first"), F.max_by(version, "record_id").alias("_last"))
            .where(F.col("versions") > 1)
            .select("dr_no", "lines", "versions", "first_record_id", "last_record_id",
                    F.col("_first.crime").alias("first_crime"), F.col("_last.crime").alias("last_crime"),
                    F.col("_first.premise").alias("first_premise"), F.col("_last.premise").alias("last_premise")))


def _delay_case_sql() -> str:
    parts = []
    for i, (_, lo, hi) in enumerate(DELAY_BUCKETS):
        if i == 0:
            parts.append(f"WHEN delay <= {hi} THEN {i + 1}")
        elif hi is None:
            parts.append(f"WHEN delay >= {lo} THEN {i + 1}")
        else:
            parts.append(f"WHEN delay BETWEEN {lo} AND {hi} THEN {i + 1}")
    return "CASE " + " ".join(parts) + " END"


REPORTING_DELAY_PROFILE_SQL = f"""
WITH p AS (SELECT * FROM ({PARSED_INCIDENTS_SQL}) x
           WHERE lat_value IS NOT NULL AND lon_value IS NOT NULL AND lat_value <> 0 AND lon_value <> 0
             AND occurred IS NOT NULL),
d AS (SELECT date_diff('day', DATE '1970-01-01', CAST(ingested_at AT TIME ZONE 'UTC' AS DATE))
             - date_diff('day', DATE '1970-01-01', CAST(occurred AS DATE)) AS delay,
             date_diff('day', DATE '1970-01-01', CAST(ingested_at AT TIME ZONE 'UTC' AS DATE))
             >= date_diff('day', DATE '1970-01-01', CAST(date_trunc('week', occurred) AS DATE)) + 21 AS late
      FROM p),
b AS (SELECT {_delay_case_sql()} AS bucket_order, late FROM d),
labels AS (SELECT * FROM (VALUES {", ".join(f"({i + 1}, '{label}')" for i, (label, _, _) in enumerate(DELAY_BUCKETS))})
           t(bucket_order, delay))
SELECT CAST(l.bucket_order AS INT) AS bucket_order, l.delay, CAST(count(b.bucket_order) AS BIGINT) AS lines,
  round_even(100.0 * count(b.bucket_order) / (SELECT count(*) FROM d), 2) AS pct,
  CAST(count(b.bucket_order) FILTER (WHERE b.late) AS BIGINT) AS after_week_close
FROM labels l LEFT JOIN b ON b.bucket_order = l.bucket_order
GROUP BY l.bucket_order, l.delay ORDER BY l.bucket_order
"""

AMENDED_REPORTS_SQL = f"""
WITH l AS (SELECT dr_no, record_id,
             CASE WHEN {_is_missing_sql('crm_cd_desc')} THEN NULL ELSE crm_cd_desc END AS crime,
             CASE WHEN {_is_missing_sql('premis_desc')} THEN NULL ELSE premis_desc END AS premise
           FROM incident_reports)
SELECT dr_no, CAST(count(*) AS BIGINT) AS lines, CAST(count(DISTINCT {{'c': crime, 'p': premise}}) AS BIGINT) AS versions,
  min(record_id) AS first_record_id, max(record_id) AS last_record_id,
  arg_min({{'c': crime, 'p': premise}}, record_id).c AS first_crime,
  arg_max({{'c': crime, 'p': premise}}, record_id).c AS last_crime,
  arg_min({{'c': crime, 'p': premise}}, record_id).p AS first_premise,
  arg_max({{'c': crime, 'p': premise}}, record_id).p AS last_premise
FROM l GROUP BY dr_no HAVING count(DISTINCT {{'c': crime, 'p': premise}}) > 1
"""
