"""Row-level lineage helpers. These only work on DataFrames that come directly from a file scan."""

from __future__ import annotations

from collections.abc import Sequence
from os.path import commonprefix
from urllib.parse import urlsplit

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, monotonically_increasing_id, replace, struct

SOURCE_FILE = "_source_file"


def with_source_file(df: DataFrame) -> DataFrame:
    """Add a column with each row's source file path."""
    return df.withColumn(SOURCE_FILE, col("_metadata.file_path"))


def sort_within_partitions(df: DataFrame, sort_cols: Sequence[str]) -> DataFrame:
    """Sort within partitions, temporarily shortening `_source_file` to save memory.

    A path is often longer than the rest of its row. During the sort, the common path prefix is
    replaced with a NUL character, which cannot occur in a path.
    """
    common_prefix = commonprefix([urlsplit(file).path for file in df.inputFiles()])
    prefix = lit(common_prefix)
    placeholder = lit("\0")
    shortened_df = df.withColumn(SOURCE_FILE, replace(SOURCE_FILE, prefix, placeholder))
    sorted_df = shortened_df.sortWithinPartitions(*sort_cols)
    return sorted_df.withColumn(SOURCE_FILE, replace(SOURCE_FILE, placeholder, prefix))


def line_sort_key() -> Column:
    """Return a sort key that restores a text file's line order regardless of input splits."""
    return struct("_metadata.file_block_start", monotonically_increasing_id())
