"""Skew-tolerant joins that let Spark split hot keys across tasks.

Master tables grow with the business, so they are only broadcast after their size is measured.
"""

from __future__ import annotations

import zlib
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, broadcast, expr, lit
from pyspark.sql.types import LongType

from orderlake.operators.frames import columns_except, quoted, union_all
from orderlake.sources.workspace import checkpoint

MAX_BROADCAST_BYTES = 128 << 20
# Per-field overhead in a Spark row, excluding string data: its slot, padding, or a wide decimal.
_FIELD_BYTES = 16
_MAP_ENTRY_BYTES = 64


def lookup_join(
    df: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str = "left",
    nulls_match: bool = False,
    where: Column | None = None,
) -> DataFrame:
    """Join the non-key columns of `table` onto `df`, allowing skew join optimization.

    Adaptive query execution (AQE) only splits a skewed partition if the join's shuffles are not
    shared. If an aggregation or join on the same key comes directly before or after, Spark reuses
    one shuffle for both, leaving all rows of a hot key in a single task. Also joining on a hash of
    the key, seeded differently for each lookup, prevents that reuse.

    `where` is an additional join condition. The column order of `df` is preserved.
    """
    if mismatched := [
        col for col in on if df.schema[col].dataType != table.schema[col].dataType
    ]:
        raise TypeError(
            f"the two sides of a lookup give different types to {', '.join(mismatched)}"
        )
    keys = {quoted(col): f"_lookup_{index}" for index, col in enumerate(on)}
    aliased_keys = [f"{key} AS {alias}" for key, alias in keys.items()]
    right = table.selectExpr(*aliased_keys, *map(quoted, columns_except(table, *on)))

    seed = zlib.crc32(",".join(df.columns + table.columns).encode())
    if [df.schema[col].dataType for col in on] == [LongType()] and not nulls_match:
        # XOR also prevents shuffle reuse, and keeps Spark's fast path for a single long join key.
        conditions = [
            f"({key} ^ {seed}L) = ({alias} ^ {seed}L)" for key, alias in keys.items()
        ]
    else:
        hashes = (
            f"xxhash64({seed}, {', '.join(side)})" for side in (keys, keys.values())
        )
        equality_op = "<=>" if nulls_match else "="
        key_conditions = (f"{key} {equality_op} {alias}" for key, alias in keys.items())
        conditions = [" = ".join(hashes), *key_conditions]
    join_expr = expr(" AND ".join(conditions))
    return df.join(right, join_expr if where is None else join_expr & where, how).drop(
        *keys.values()
    )


def semi_join(df: DataFrame, table: DataFrame, on: Sequence[str]) -> DataFrame:
    """Keep rows whose join key has at least one match in `table`."""
    return lookup_join(df, table.select(*on).distinct(), on, "left_semi")


def anti_join(df: DataFrame, table: DataFrame, on: Sequence[str]) -> DataFrame:
    """Keep rows whose join key has no match in `table`."""
    return lookup_join(df, table.select(*on).distinct(), on, "left_anti")


def left_join(
    df: DataFrame, tables: Sequence[DataFrame], on: Sequence[str]
) -> DataFrame:
    """Left join `df` to tables that may themselves have duplicate or skewed join keys.

    Spark never splits skewed partitions on the right side of a left join. Padding that side with
    a null-filled row for each missing key allows an inner join, which can be split on both sides.
    A single pass over the keys of all tables finds the keys missing from each.
    """
    tables = [table.dropna(subset=list(on)) for table in tables]
    sides = enumerate([df, *tables])
    keys = (side.select(*on, lit(1 << bit).alias("_in")) for bit, side in sides)
    key_bitmasks = union_all(keys).groupBy(*on).agg(bit_or("_in").alias("_in"))
    for bit, table in enumerate(tables, 1):
        missing_keys = key_bitmasks.filter(
            f"bit_get(_in, 0) > bit_get(_in, {bit})"
        ).select(*on)
        df = lookup_join(
            df, union_all([table, missing_keys]), on, "inner", nulls_match=True
        )
    return df


def measured(table: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES) -> DataFrame:
    """Materialize a lookup table and add a broadcast hint if it fits within `max_bytes`.

    Spark cannot estimate the size of a join result, so it would start shuffling the large side of
    a lookup before discovering that the other side is small. Columns must be scalars or maps from
    a code to a few numbers.
    """
    checkpointed = checkpoint(table)
    string_cols = [quoted(name) for name, dtype in table.dtypes if dtype == "string"]
    string_sizes = [f"ifnull(octet_length({name}), 0)" for name in string_cols]
    map_cols = [
        quoted(name) for name, dtype in table.dtypes if dtype.startswith("map<")
    ]
    map_sizes = [
        f"{_MAP_ENTRY_BYTES}L * greatest(size({name}), 0)" for name in map_cols
    ]
    row_bytes = expr(
        " + ".join([f"{_FIELD_BYTES * len(table.columns)}L", *string_sizes, *map_sizes])
    )
    coalesced = checkpointed.coalesce(
        table.sparkSession.sparkContext.defaultParallelism
    )
    total_bytes = coalesced.agg(F.sum(row_bytes)).first()[0] or 0
    return broadcast(coalesced) if total_bytes <= max_bytes else checkpointed
