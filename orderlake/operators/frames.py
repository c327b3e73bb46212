"""Small helpers for reshaping DataFrames without a shuffle."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from datetime import date
from functools import reduce
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, inline, lit, struct


def quoted(name: str) -> str:
    """Quote and escape a column name for use as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def explode_records(records: Iterable[Mapping[str, Any]]) -> Column:
    """Explode each row into one row per record; a record maps names to columns or literals."""
    structs = [
        struct(*(lit(value).alias(name) for name, value in record.items()))
        for record in records
    ]
    return inline(array(*structs))


def create_literal_df(
    spark: SparkSession, records: Sequence[Mapping[str, Any]]
) -> DataFrame:
    """Create a small DataFrame of literals, using Arrow to avoid starting Python workers."""
    return spark.createDataFrame(pa.Table.from_pylist(records))


def blanks_to_null(df: DataFrame) -> DataFrame:
    """Replace empty strings with null in all string columns."""
    return df.selectExpr(
        *(
            (
                f"nullif({quoted(name)}, '') AS {quoted(name)}"
                if dtype == "string"
                else quoted(name)
            )
            for name, dtype in df.dtypes
        )
    )


def filter_valid_on(
    versions: DataFrame,
    as_of: date | Column,
    start: str = "valid_from",
    end: str = "valid_to",
) -> DataFrame:
    """Keep the versions valid on `as_of`. Bounds are inclusive; a null bound never matches."""
    return versions.filter(lit(as_of).between(col(start), col(end)))


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return `table_name` and `row_count` for each table, including empty tables."""
    return union_all(
        df.agg(lit(name).alias("table_name"), count("*").alias("row_count"))
        for name, df in tables.items()
    )


def columns_except(df: DataFrame, *excluded: str) -> Sequence[str]:
    """Return the column names not in `excluded`, in schema order."""
    return [name for name in df.columns if name not in excluded]
