"""Helpers for the intermediate tables used by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from orderlake.operators.frames import quoted
from orderlake.operators.joins import measured
from orderlake.sources.workspace import fresh_folder

MAX_BROADCAST_BYTES = 32 << 20


def column(name: str) -> Column:
    """Return a column reference, quoting the name so it may contain special characters."""
    return col(quoted(name))


def stored(df: DataFrame, label: str) -> DataFrame:
    """Materialize `df` as Parquet in the shared directory so later reads can prune columns."""
    spark = df.sparkSession
    path = fresh_folder(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Eagerly materialize a flat DataFrame. Joins broadcast it if small, or else shuffle it."""
    return measured(df, MAX_BROADCAST_BYTES)
