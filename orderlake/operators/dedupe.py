"""Deterministic deduplication: keep one full row per key, regardless of input order.

Rows are reduced map-side first, so even a key that accounts for a third of the table shuffles
only one row per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, count, row_number, struct

from orderlake.operators.frames import columns_except, quoted


def first_row_agg(columns: Sequence[str], prefer: Sequence[Column] = ()) -> Column:
    """Aggregate a group to a struct of its first row, ordered by `prefer` and then `columns`.

    The order is ascending with nulls last. The `prefer` expressions must not be null.
    """
    sort_keys = [expr.alias(f"_prefer_{index}") for index, expr in enumerate(prefer)]
    for index, name in enumerate(map(quoted, columns)):
        sort_keys += [F.expr(f"{name} IS NULL AS _missing_{index}"), F.expr(name)]
    return F.min(struct(*sort_keys))


def deduplicate_by_key(
    df: DataFrame,
    key: Sequence[str],
    prefer: Sequence[Column] = (),
    count_as: str | None = None,
) -> DataFrame:
    """Keep the first row per key, ordered by `prefer` and then the other columns left to right.

    Null keys are grouped like any other value. If set, `count_as` names an extra column holding
    the key's row count before deduplication.
    """
    first_row = first_row_agg(columns_except(df, *key), prefer).alias("_winner")
    count_aggs = [count("*").alias(count_as)] if count_as else []
    aggregated = df.groupBy(*key).agg(first_row, *count_aggs)
    return _unpack_first_row(aggregated, df.columns + ([count_as] if count_as else []))


def deduplicate_by_ordering(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Keep the first row per key, assuming `key` and `order_by` determine all other columns.

    The other columns are not compared, so Spark can prune unused ones before the shuffle. It also
    applies the row number limit in each task before the shuffle, so hot keys do not cause skew.
    """
    window = Window.partitionBy(*key).orderBy(*map(asc_nulls_last, order_by))
    ranked = df.withColumn("_rank", row_number().over(window))
    return ranked.filter(col("_rank") == 1).drop("_rank")


def filter_unique_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Keep rows whose key contains no nulls and occurs exactly once."""
    counted = deduplicate_by_key(df.dropna(subset=list(key)), key, count_as="_copies")
    return counted.filter(col("_copies") == 1).drop("_copies")


def latest_per_key(
    df: DataFrame, key: Sequence[str], sequence: Sequence[str]
) -> DataFrame:
    """Keep the row with the highest `sequence` values for each key."""
    sort_key = struct(*sequence, *columns_except(df, *key, *sequence))
    return _unpack_first_row(
        df.groupBy(*key).agg(F.max(sort_key).alias("_winner")), df.columns
    )


def _unpack_first_row(aggregated: DataFrame, columns: Sequence[str]) -> DataFrame:
    top_level_cols = set(aggregated.columns)
    return aggregated.selectExpr(
        *(
            quoted(name) if name in top_level_cols else f"_winner.{quoted(name)}"
            for name in columns
        )
    )
