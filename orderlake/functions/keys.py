"""Keys and identifiers that downstream consumers of the report and masked data depend on."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat, concat_ws, length, lit, md5, repeat

KEY_SEPARATOR = "|"


def business_key(
    segment: Column | str, plant: Column | str, material: Column | str
) -> Column:
    """Build the business key of a demand series. Plant and material are required; segment is optional."""
    return concat(coalesce(segment, lit("")), plant, material)


def surrogate_key(*columns: Column | str) -> Column:
    """Build a deterministic surrogate key as the MD5 hash of the non-null column values."""
    return md5(concat_ws(KEY_SEPARATOR, *columns))


def padded_id(number: Column, prefix: str, width: int) -> Column:
    """Build an ID from a prefix and a zero-padded number. Numbers wider than `width` are not truncated."""
    digits = number.cast("string")
    return concat(lit(prefix), repeat(lit("0"), width - length(digits)), digits)
