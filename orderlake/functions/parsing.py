"""Parsing of missing values, dates and numbers in ERP exports.

Malformed input becomes null and never fails a job, regardless of ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    date_format,
    lit,
    nullif,
    when,
    year,
)

COMPACT_DATE_FORMAT = "yyyyMMdd"
DECIMAL_PRECISION = 18

# Validate first: Spark's casts also accept year 0, non-ASCII digits and surrounding control characters.
_COMPACT_DATE = r"\A(?!0000)[0-9]{8}\z"
_MANTISSA = r"(?:[0-9]++\.?[0-9]*+|\.[0-9]++)"
_DECIMAL = rf"\A\s*+[+-]?{_MANTISSA}(?:[eE][+-]?0*[0-9]{{1,4}})?\s*+\z"
# The cast treats 0e50 as an overflow and would hang rounding 1e-999999999; both should parse as 0.
_SCALED_ZERO = rf"(?=[0.]++[eE]){_MANTISSA}[eE][+-]?[0-9]++"
_UNDERFLOW = rf"{_MANTISSA}[eE]-0*+[0-9]{{5,}}"
_EXTREME_ZERO = rf"\A\s*+[+-]?(?:{_SCALED_ZERO}|{_UNDERFLOW})\s*+\z"


def blank_to_null(text: Column | str) -> Column:
    """Convert empty strings to null. Whitespace-only strings are preserved."""
    return nullif(text, lit(""))


def is_blank(text: Column) -> Column:
    """Return whether the text is null or empty, in a form that supports Parquet predicate pushdown."""
    return text.isNull() | (text == "")


def parse_compact_date(text: Column) -> Column:
    """Parse exactly eight digits as a `yyyyMMdd` date, returning null for anything else."""
    iso_date = concat_ws("-", text.substr(1, 4), text.substr(5, 2), text.substr(7, 2))
    return when(text.rlike(_COMPACT_DATE), iso_date.try_cast("date"))


def format_compact_date(date_col: Column | str) -> Column:
    """Format a date in the export's `yyyyMMdd` format, returning null for years outside 1-9999."""
    return when(
        year(date_col).between(1, 9999), date_format(date_col, COMPACT_DATE_FORMAT)
    )


def parse_decimal(text: Column, scale: int) -> Column:
    """Parse a decimal, rounding half away from zero. Return null on malformed input or overflow."""
    parsed = when(
        text.rlike(_DECIMAL), text.try_cast(f"decimal({DECIMAL_PRECISION},{scale})")
    )
    return coalesce(parsed, when(text.rlike(_EXTREME_ZERO), 0))
