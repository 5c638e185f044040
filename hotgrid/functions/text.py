"""Text cleaning expressions: missing-value tokens, numbers and HHMM hours."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that the raw incident feed uses for a missing value (compared exactly).
RAW_MISSING_TOKENS = ("", "NA", "N/A", "n/a", "NULL", "null", "None", "NaN", "nan", "<NA>", "#N/A")

# Text that the scoring form uses for a missing value (compared after trimming).
FORM_MISSING_TOKENS = ("", "NA", "N/A", "n/a", "NULL", "null", "None", "NaN", "nan")

# A plain decimal number with an optional exponent. Java's number parser also
# accepts forms such as "1d", "0x10" or "Infinity"; those are not numbers here.
DECIMAL_PATTERN = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$"


def null_if_missing(col: Column, tokens=RAW_MISSING_TOKENS) -> Column:
    """Null when the text is null or exactly one of ``tokens``."""
    return F.when(~col.isin(list(tokens)), col)


def parse_decimal(col: Column) -> Column:
    """Double value of decimal text with surrounding blanks; null otherwise."""
    text = F.trim(col)
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))


def integral_value(number: Column, type_name: str = "int") -> Column:
    """A double as a whole number (22.0 -> 22, 2.5 -> null)."""
    return F.when(number == F.floor(number), number.try_cast(type_name))


def hour_from_hhmm(col: Column) -> Column:
    """Hour of unpadded HHMM text: keep the digits, left-pad to four, take two.

    ``30`` gives 0, ``530`` gives 5, ``12:30`` gives 12; ``2400``, text without
    digits and null give null. Minutes are not checked.
    """
    digits = F.regexp_replace(col, r"[^0-9]", "")
    padded = F.when(F.length(digits) < 4, F.lpad(digits, 4, "0")).otherwise(digits)
    hour = F.substring(padded, 1, 2).try_cast("int")
    return F.when((digits != "") & hour.between(0, 23), hour)
