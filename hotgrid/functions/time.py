"""Calendar expressions: strict timestamp parsing and Monday weeks.

Timestamps are parsed into ``timestamp_ntz`` with the ``try_`` parser, so
impossible dates (``02/30/2022``) become null instead of raising under ANSI
mode. Weeks are computed on dates, independent of the session zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Occurrence dates: M/d/yyyy h:mm:ss AM|PM, one- or two-digit month, day and hour.
OCCURRENCE_PATTERN = r"^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2}):(\d{2}) ([AaPp][Mm])$"

# Prediction log times: yyyy-MM-dd HH:mm:ss.
LOG_TIME_PATTERN = r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})$"


def _strict_timestamp(col: Column, pattern: str, fmt: str) -> Column:
    """``timestamp_ntz`` of text matching ``pattern`` that names a real time in ``fmt``; else null.

    The regex pins the shape (field widths, separators); the formatter rejects
    impossible dates such as ``02/30/2022``. The text is read as UTC and counted
    from the epoch, so the wall-clock value is the same in every session zone.
    """
    instant = F.when(col.rlike(pattern), F.try_to_timestamp(F.concat(col, F.lit(" +00:00")), F.lit(f"{fmt} XXX")))
    since_epoch = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.unix_seconds(instant).cast("decimal(18,6)"))
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + since_epoch


def parse_occurrence(col: Column) -> Column:
    """``timestamp_ntz`` of ``MM/dd/yyyy hh:mm:ss AM`` text (one- or two-digit month, day, hour)."""
    return _strict_timestamp(col, OCCURRENCE_PATTERN, "M/d/yyyy h:mm:ss a")


def parse_log_time(col: Column) -> Column:
    """``timestamp_ntz`` of ``yyyy-MM-dd HH:mm:ss`` text naming a real time; else null."""
    return _strict_timestamp(col, LOG_TIME_PATTERN, "yyyy-MM-dd HH:mm:ss")


# English weekday names in ``dayofweek`` order (1 is Sunday).
WEEKDAY_NAMES_FROM_SUNDAY = ("Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday")


def weekday_name(ts: Column) -> Column:
    """Full English weekday name (``Monday``), by lookup rather than a date formatter."""
    names = F.array(*[F.lit(n) for n in WEEKDAY_NAMES_FROM_SUNDAY])
    return F.when(ts.isNotNull(), F.element_at(names, F.dayofweek(ts)))


def week_start(ts: Column) -> Column:
    """The Monday on or before the timestamp's date (``dayofweek``: 1 is Sunday)."""
    day = F.to_date(ts)
    return F.date_sub(day, (F.dayofweek(day) + 5) % 7)


def week_label(start: Column) -> Column:
    """``yyyy-MM-dd/yyyy-MM-dd`` label of the Monday-to-Sunday week."""
    label = F.concat_ws(
        "/", F.date_format(start, "yyyy-MM-dd"), F.date_format(F.date_add(start, 6), "yyyy-MM-dd")
    )
    return F.when(start.isNotNull(), label)
