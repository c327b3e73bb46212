"""Pack short string columns into one to avoid per-field slot and padding overhead in a shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    concat_ws,
    get,
    is_valid_utf8,
    split,
    when,
)

from orderlake.functions.parsing import blank_to_null

SEPARATOR = "\x1f"


def bundled(rows: DataFrame, texts: Sequence[str]) -> DataFrame:
    """Pack the `texts` columns into a delimited string, or an array if splitting would be lossy."""
    if not texts:
        return rows
    packed_col, array_col = _bundle_column_names(texts)
    values = array(*texts)
    concatenated = concat_ws(" ", *texts)
    needs_array = concatenated.contains(SEPARATOR) | ~is_valid_utf8(concatenated)
    bundle_exprs = {
        packed_col: when(~needs_array, array_join(values, SEPARATOR, "")),
        array_col: when(needs_array, values),
    }
    return rows.withColumns(bundle_exprs).drop(*texts)


def unbundled(rows: DataFrame, texts: Sequence[str]) -> DataFrame:
    """Unpack columns packed by `bundled`. Empty strings become null, as in all typed tables."""
    if not texts:
        return rows
    packed_col, array_col = _bundle_column_names(texts)
    split_df = rows.withColumn(
        array_col, coalesce(array_col, split(packed_col, SEPARATOR))
    )
    values = {
        name: blank_to_null(get(array_col, index)) for index, name in enumerate(texts)
    }
    return split_df.withColumns(values).drop(packed_col, array_col)


def _bundle_column_names(texts: Sequence[str]) -> tuple[str, str]:
    return f"_joined_{texts[0]}", f"_apart_{texts[0]}"
