"""Column expressions shared by the operators; all run inside the JVM."""

from hotgrid.functions.text import (
    FORM_MISSING_TOKENS,
    RAW_MISSING_TOKENS,
    hour_from_hhmm,
    integral_value,
    null_if_missing,
    parse_decimal,
)
from hotgrid.functions.time import (
    parse_log_time,
    parse_occurrence,
    week_label,
    week_start,
    weekday_name,
)
from hotgrid.functions.grid import cell_index, grid_floor

__all__ = [
    "FORM_MISSING_TOKENS",
    "RAW_MISSING_TOKENS",
    "cell_index",
    "grid_floor",
    "hour_from_hhmm",
    "integral_value",
    "null_if_missing",
    "parse_decimal",
    "parse_log_time",
    "parse_occurrence",
    "week_label",
    "week_start",
    "weekday_name",
]
