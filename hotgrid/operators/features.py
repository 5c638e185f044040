"""Cell-week rollup, history features and the chronological split.

History is computed with one window specification per cell ordered by week,
so all five features share a single exchange and sort. A cell's window holds
one row per active week, so its size is bounded by the time span rather than
by the number of incidents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hotgrid.functions import cell_index
from hotgrid.operators.clean import CLEANED_COLUMNS
from hotgrid.operators.hotspots import CELL, CELL_WEEKS_SQL, KEY, LABELLED_COLUMNS, LABELLED_INCIDENTS_SQL
from hotgrid.operators.near_repeats import with_surroundings

NUMERIC_FEATURES = (
    "year", "month", "hour", "area", "lat_grid", "lon_grid",
    "prev_week_crime_count", "prev_2_week_crime_count", "prev_3_week_crime_count",
    "rolling_4_week_crime_count", "grid_total_previous_crimes",
)
CATEGORICAL_FEATURES = ("day_of_week", "area_name", "dominant_crime_type", "dominant_premise")
HISTORY_FEATURES = NUMERIC_FEATURES[6:]
TARGET = "hotspot"
FEATURE_TABLE_COLUMNS = (
    "week_start", "lat_grid", "lon_grid", "year", "month", "day_of_week", "hour", "area", "area_name",
    "dominant_crime_type", "dominant_premise", *HISTORY_FEATURES, "crime_count", "hotspot", "split",
)
SNAPSHOT_COLUMNS = (
    "week_start", "lat_grid", "lon_grid", "year", "month", "day", "day_of_week", "hour", "area", "area_name",
    "crm_cd", "crm_cd_desc", "premis_desc", "hotspot", "split",
)
CALENDAR_LAG_COLUMNS = ("week_start", "lat_grid", "lon_grid", *HISTORY_FEATURES, "crime_count", "hotspot")

# Most-frequent-value columns of the rollup; ties go to the smallest value.
MODE_COLUMNS = {
    "day_of_week": "day_of_week",
    "hour": "hour",
    "area": "area",
    "area_name": "area_name",
    "dominant_crime_type": "crm_cd_desc",
    "dominant_premise": "premis_desc",
}


def _modes() -> list[Column]:
    return [F.mode(source, True).alias(name) for name, source in MODE_COLUMNS.items()]


def cell_week_rollup(binned: DataFrame) -> DataFrame:
    """One row per dated cell-week from binned incidents, in one aggregate.

    ``crime_count`` counts the incidents, ``first`` is the struct of the
    incident with the smallest ``record_id`` and the ``MODE_COLUMNS`` hold the
    most frequent values. All parts merge map-side, so a hot cell-week is
    combined before the shuffle.
    """
    return (binned.where(F.col("week_start").isNotNull())
            .groupBy(*KEY)
            .agg(F.count(F.lit(1)).alias("crime_count"),
                 F.min_by(F.struct(*CLEANED_COLUMNS), "record_id").alias("first"),
                 *_modes()))


def first_per_cell_week(labelled_rollup: DataFrame) -> DataFrame:
    """The first incident (smallest ``record_id``) of each dated cell-week, with its label."""
    return labelled_rollup.select(
        *[F.col("first")[c].alias(c) for c in CLEANED_COLUMNS],
        "week_start", "week", "lat_grid", "lon_grid", "crime_count", "hotspot",
    )


def first_per_cell_week_from_labelled(labelled: DataFrame) -> DataFrame:
    """Same as :func:`first_per_cell_week`, starting from the labelled incident table."""
    first = (labelled.where(F.col("week_start").isNotNull()).groupBy(*KEY)
             .agg(F.min_by(F.struct(*LABELLED_COLUMNS), "record_id").alias("first")))
    return first.select(*[F.col("first")[c].alias(c) for c in LABELLED_COLUMNS])


def rollup_labelled(labelled: DataFrame) -> DataFrame:
    """Roll the labelled incident table up to cell-weeks.

    Carries ``consistent``: false when a cell-week's incidents disagree on
    their count or label. Min and max replace a distinct count, so the check
    merges map-side like the rest of the aggregate.
    """
    dated = labelled.where(F.col("week_start").isNotNull())
    rolled = dated.groupBy(*KEY).agg(
        F.min_by("year", "record_id").alias("year"),
        F.min_by("month", "record_id").alias("month"),
        *_modes(),
        F.min("crime_count").alias("crime_count"),
        F.max("crime_count").alias("_max_count"),
        F.min("hotspot").alias("hotspot"),
        F.max("hotspot").alias("_max_hotspot"),
    )
    consistent = F.coalesce(
        (F.col("crime_count") == F.col("_max_count")) & (F.col("hotspot") == F.col("_max_hotspot")), F.lit(True))
    return rolled.withColumn("consistent", consistent).drop("_max_count", "_max_hotspot")


def inconsistent_groups(labelled: DataFrame) -> DataFrame:
    """Dated cell-weeks with more than one distinct non-null count or label."""
    dated = labelled.where(F.col("week_start").isNotNull())
    return (dated.select(*KEY, "crime_count", "hotspot").distinct()  # few rows are left per cell-week
            .groupBy(*KEY)
            .agg(F.count_distinct("crime_count").alias("count_values"),
                 F.count_distinct("hotspot").alias("label_values"))
            .where((F.col("count_values") > 1) | (F.col("label_values") > 1)))


def add_history(df: DataFrame, lags=(1, 2, 3), rolling: int = 4) -> DataFrame:
    """Counts of the cell's earlier rows (active weeks, not calendar weeks).

    Lags look 1, 2 and 3 rows back; the rolling sum covers up to ``rolling``
    previous rows; the running total covers all previous rows.
    """
    w = Window.partitionBy(*CELL).orderBy("week_start")
    names = ["prev_week_crime_count", "prev_2_week_crime_count", "prev_3_week_crime_count"]
    cols = {names[i]: F.lag("crime_count", n).over(w) for i, n in enumerate(lags)}
    cols["rolling_4_week_crime_count"] = F.sum("crime_count").over(w.rowsBetween(-rolling, -1))
    cols["grid_total_previous_crimes"] = F.sum("crime_count").over(w.rowsBetween(Window.unboundedPreceding, -1))
    return df.withColumns(cols)


def next_week_rows(rolled: DataFrame) -> DataFrame:
    """One row per cell for the first week after the data, with the history that the cell has by then.

    Categories are those of the cell's latest week. Cells with fewer than
    three active weeks lack history and are left out.
    """
    week = F.date_add(rolled.select(F.max("week_start")).scalar(), 7)
    latest = (rolled.groupBy(*CELL).agg(F.max_by(F.struct(*MODE_COLUMNS), "week_start").alias("last"))
              .select(week.alias("week_start"), *CELL, "last.*"))
    counts = rolled.select("week_start", *CELL, "crime_count")
    history = add_history(counts.unionByName(latest.select("week_start", *CELL), allowMissingColumns=True))
    return (drop_warmup(history.where(F.col("crime_count").isNull()).drop("crime_count", "week_start"))
            .join(latest, list(CELL))
            .withColumns({"year": F.year("week_start"), "month": F.month("week_start")}))


def drop_warmup(df: DataFrame) -> DataFrame:
    """Drop rows lacking any history feature: each cell's first three rows."""
    return df.dropna(subset=list(HISTORY_FEATURES))


def split_column(test_year: int = 2024) -> Column:
    return F.when(F.col("year") < test_year, "train").otherwise("test")


def feature_table(rolled: DataFrame, test_year: int = 2024) -> DataFrame:
    """History features, warm-up rows dropped and the ``split`` column, in table order.

    ``rolled`` needs the key, ``year``, ``month``, the mode columns,
    ``crime_count`` and ``hotspot``.
    """
    return (drop_warmup(add_history(rolled))
            .withColumn("split", split_column(test_year))
            .select(*FEATURE_TABLE_COLUMNS))


def time_split(features: DataFrame, test_year: int = 2024) -> tuple[DataFrame, DataFrame]:
    """``(train, test)``: train is ``year < test_year``, test the rest."""
    return features.where(F.col("year") < test_year), features.where(F.col("year") >= test_year)


def split_report(features: DataFrame) -> DataFrame:
    """Rows, class counts, year range and week range per split."""
    return features.groupBy("split").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("hotspot") == 1).alias("hotspots"),
        F.count_if(F.col("hotspot") == 0).alias("non_hotspots"),
        F.min("year").alias("min_year"),
        F.max("year").alias("max_year"),
        F.min("week_start").alias("first_week"),
        F.max("week_start").alias("last_week"),
    )


def check_chronology(features: DataFrame) -> DataFrame:
    """One row: last training week, first test week, and whether the test split starts no earlier."""
    split = F.col("split")
    return features.agg(
        F.max(F.when(split == "train", F.col("week_start"))).alias("last_train_week"),
        F.min(F.when(split == "test", F.col("week_start"))).alias("first_test_week"),
    ).withColumn("passed", F.coalesce(~(F.col("first_test_week") < F.col("last_train_week")), F.lit(True)))


def snapshot_features(first_rows: DataFrame, test_year: int = 2024) -> DataFrame:
    """History-free variant: the first incident's values per cell-week, complete rows only."""
    cols = [c for c in SNAPSHOT_COLUMNS if c != "split"]
    return first_rows.select(*cols).dropna().withColumn("split", split_column(test_year))


NEIGHBOUR_FEATURES = ("near_prev_week_count", "near_4_week_count", "near_total_previous_count")


def neighbour_features(table: DataFrame, cell_weeks: DataFrame, grid_size: float = 0.01) -> DataFrame:
    """``table`` with the earlier counts of the up to eight cells around each cell; quiet weeks and cells count 0.

    The counts come from ``cell_weeks``, over the calendar week before, the four
    weeks before and all weeks before.
    """
    place = {"lat_index": cell_index("lat_grid", grid_size), "lon_index": cell_index("lon_grid", grid_size), "day": F.unix_date("week_start")}
    around = with_surroundings(cell_weeks.select(*[c.alias(n) for n, c in place.items()], F.col("crime_count").alias("incidents")), "day")
    past = Window.partitionBy("lat_index", "lon_index").orderBy("day")
    near = lambda first, last: F.coalesce(F.sum("near").over(past.rangeBetween(first, last)), F.lit(0)).cast("bigint")
    counts = around.select("lat_index", "lon_index", "day", "own", near(-7, -7).alias(NEIGHBOUR_FEATURES[0]), near(-28, -7).alias(NEIGHBOUR_FEATURES[1]),
                           near(Window.unboundedPreceding, -7).alias(NEIGHBOUR_FEATURES[2])).where("own > 0").drop("own")
    return table.withColumns(place).join(counts, list(place)).drop(*place)


def calendar_lag_features(cell_weeks: DataFrame) -> DataFrame:
    """History counted in calendar weeks, quiet weeks as zero, for every active cell-week.

    Range frames over the day number look exactly 7, 14, 21 and up to 28 days
    back, so no zero rows are generated. Rows less than three weeks after the
    cell's first active week are left out.
    """
    day = F.unix_date(F.col("week_start"))
    w = Window.partitionBy(*CELL).orderBy(day)

    def weeks_back(lo, hi):
        return F.coalesce(F.sum("crime_count").over(w.rangeBetween(-7 * lo, -7 * hi)), F.lit(0)).cast("bigint")

    first_week = F.min("week_start").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (cell_weeks.withColumns({
        "prev_week_crime_count": weeks_back(1, 1),
        "prev_2_week_crime_count": weeks_back(2, 2),
        "prev_3_week_crime_count": weeks_back(3, 3),
        "rolling_4_week_crime_count": weeks_back(4, 1),
        "grid_total_previous_crimes": F.coalesce(
            F.sum("crime_count").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).cast("bigint"),
        "_first_week": first_week,
    }).where(F.col("week_start") >= F.date_add(F.col("_first_week"), 21))
        .select(*CALENDAR_LAG_COLUMNS))


# DuckDB SQL stating the expected result, over the raw table ``incident_reports``.


def _rollup_mode(source: str, alias: str) -> str:
    return f"""{alias} AS (
  SELECT week_start, lat_grid, lon_grid, first({source} ORDER BY n DESC, {source}) AS {alias}
  FROM (SELECT week_start, lat_grid, lon_grid, {source}, count(*) AS n FROM dated
        WHERE {source} IS NOT NULL GROUP BY ALL) GROUP BY ALL)"""


_MODE_CTES = ",\n".join(_rollup_mode(source, alias) for alias, source in MODE_COLUMNS.items())
_MODE_JOINS = "\n".join(f"JOIN {alias} USING (week_start, lat_grid, lon_grid)" for alias in MODE_COLUMNS)

FEATURE_TABLE_SQL = f"""
WITH dated AS (SELECT * FROM ({LABELLED_INCIDENTS_SQL}) l WHERE week_start IS NOT NULL),
firsts AS (
  SELECT week_start, lat_grid, lon_grid, arg_min(year, record_id) AS year, arg_min(month, record_id) AS month,
    min(crime_count) AS crime_count, min(hotspot) AS hotspot
  FROM dated GROUP BY ALL),
{_MODE_CTES},
rolled AS (SELECT * FROM firsts {_MODE_JOINS}),
history AS (
  SELECT *,
    lag(crime_count, 1) OVER w AS prev_week_crime_count,
    lag(crime_count, 2) OVER w AS prev_2_week_crime_count,
    lag(crime_count, 3) OVER w AS prev_3_week_crime_count,
    CAST(sum(crime_count) OVER (w ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING) AS BIGINT) AS rolling_4_week_crime_count,
    CAST(sum(crime_count) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS BIGINT)
      AS grid_total_previous_crimes
  FROM rolled WINDOW w AS (PARTITION BY lat_grid, lon_grid ORDER BY week_start))
SELECT week_start, lat_grid, lon_grid, year, month, day_of_week, hour, area, area_name, dominant_crime_type,
  dominant_premise, prev_week_crime_count, prev_2_week_crime_count, prev_3_week_crime_count,
  rolling_4_week_crime_count, grid_total_previous_crimes, crime_count, hotspot,
  CASE WHEN year < 2024 THEN 'train' ELSE 'test' END AS split
FROM history
WHERE prev_week_crime_count IS NOT NULL AND prev_2_week_crime_count IS NOT NULL
  AND prev_3_week_crime_count IS NOT NULL AND rolling_4_week_crime_count IS NOT NULL
  AND grid_total_previous_crimes IS NOT NULL
"""

SPLIT_REPORT_SQL = f"""
SELECT split, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(*) FILTER (WHERE hotspot = 1) AS BIGINT) AS hotspots,
  CAST(count(*) FILTER (WHERE hotspot = 0) AS BIGINT) AS non_hotspots,
  min(year) AS min_year, max(year) AS max_year, min(week_start) AS first_week, max(week_start) AS last_week
FROM ({FEATURE_TABLE_SQL}) ft GROUP BY split
"""

CHECK_CHRONOLOGY_SQL = f"""
SELECT max(week_start) FILTER (WHERE split = 'train') AS last_train_week,
  min(week_start) FILTER (WHERE split = 'test') AS first_test_week,
  COALESCE(NOT (min(week_start) FILTER (WHERE split = 'test') < max(week_start) FILTER (WHERE split = 'train')),
           TRUE) AS passed
FROM ({FEATURE_TABLE_SQL}) ft
"""

INCONSISTENT_GROUPS_SQL = f"""
SELECT week_start, lat_grid, lon_grid, CAST(count(DISTINCT crime_count) AS BIGINT) AS count_values,
  CAST(count(DISTINCT hotspot) AS BIGINT) AS label_values
FROM ({LABELLED_INCIDENTS_SQL}) l WHERE week_start IS NOT NULL
GROUP BY ALL HAVING count(DISTINCT crime_count) > 1 OR count(DISTINCT hotspot) > 1
"""

CALENDAR_LAG_FEATURES_SQL = f"""
WITH cw AS (SELECT *, date_diff('day', DATE '1970-01-01', week_start) AS d FROM ({CELL_WEEKS_SQL}) c),
h AS (
  SELECT *,
    COALESCE(sum(crime_count) OVER (w RANGE BETWEEN 7 PRECEDING AND 7 PRECEDING), 0) AS p1,
    COALESCE(sum(crime_count) OVER (w RANGE BETWEEN 14 PRECEDING AND 14 PRECEDING), 0) AS p2,
    COALESCE(sum(crime_count) OVER (w RANGE BETWEEN 21 PRECEDING AND 21 PRECEDING), 0) AS p3,
    COALESCE(sum(crime_count) OVER (w RANGE BETWEEN 28 PRECEDING AND 7 PRECEDING), 0) AS r4,
    COALESCE(sum(crime_count) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS total,
    min(d) OVER (PARTITION BY lat_grid, lon_grid) AS first_d
  FROM cw WINDOW w AS (PARTITION BY lat_grid, lon_grid ORDER BY d))
SELECT week_start, lat_grid, lon_grid, CAST(p1 AS BIGINT) AS prev_week_crime_count,
  CAST(p2 AS BIGINT) AS prev_2_week_crime_count, CAST(p3 AS BIGINT) AS prev_3_week_crime_count,
  CAST(r4 AS BIGINT) AS rolling_4_week_crime_count, CAST(total AS BIGINT) AS grid_total_previous_crimes,
  crime_count, hotspot
FROM h WHERE d >= first_d + 21
"""

SNAPSHOT_FEATURES_SQL = f"""
SELECT week_start, lat_grid, lon_grid, year, month, day, day_of_week, hour, area, area_name, crm_cd, crm_cd_desc,
  premis_desc, hotspot, CASE WHEN year < 2024 THEN 'train' ELSE 'test' END AS split
FROM ({LABELLED_INCIDENTS_SQL}) l WHERE week_start IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY week_start, lat_grid, lon_grid ORDER BY record_id) = 1
ORDER BY week_start, year, month, day, hour
"""

NEIGHBOUR_FEATURES_SQL = f"""
WITH f AS ({FEATURE_TABLE_SQL}), c AS ({CELL_WEEKS_SQL}),
near AS (
  SELECT f.week_start, f.lat_grid, f.lon_grid, date_diff('day', c.week_start, f.week_start) AS back, c.crime_count AS n
  FROM f JOIN c ON c.week_start < f.week_start AND round(abs(c.lat_grid - f.lat_grid), 4) <= 0.01 AND round(abs(c.lon_grid - f.lon_grid), 4) <= 0.01
    AND NOT (c.lat_grid = f.lat_grid AND c.lon_grid = f.lon_grid)),
sums AS (
  SELECT week_start, lat_grid, lon_grid, sum(CASE WHEN back = 7 THEN n END) AS a, sum(CASE WHEN back <= 28 THEN n END) AS b, sum(n) AS t
  FROM near GROUP BY week_start, lat_grid, lon_grid)
SELECT f.week_start, f.lat_grid, f.lon_grid, CAST(coalesce(a, 0) AS BIGINT) AS near_prev_week_count, CAST(coalesce(b, 0) AS BIGINT) AS near_4_week_count,
  CAST(coalesce(t, 0) AS BIGINT) AS near_total_previous_count, f.hotspot, f.split
FROM f LEFT JOIN sums s ON f.week_start = s.week_start AND f.lat_grid = s.lat_grid AND f.lon_grid = s.lon_grid
"""
