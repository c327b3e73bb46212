"""Row numbers, running sums and lead values over groups too large for a single task.

A window function sends each group to a single task, or the entire table if it is unpartitioned.
These operators instead sort rows into evenly sized range partitions, so a group may span several.
Each partition is processed independently, then adjusted with values carried over from the others.
The carryover is only a few rows per partition, regardless of data size.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    from_json,
    get,
    lead,
    lit,
    min_by,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
    struct,
    when,
)

from orderlake.operators.joins import lookup_join
from orderlake.sources.workspace import checkpoint

# monotonically_increasing_id() stores the row index in these low bits and the partition ID above.
_INDEX_BITS = 33


def _range_partition_and_sort(
    df: DataFrame, order_by: Sequence[Column | str]
) -> DataFrame:
    """Sort rows and add a partition ID (`_slice`) and row ID (`_place`) that follow the order.

    The source partition ID is the final sort key. It lets a large group of duplicates span
    partitions and, unlike a row ID, is stable when a retried task reads rows in a different order.
    Range boundaries are sampled, so the checkpoint pins them for all downstream readers.
    """
    sorted_df = df.withColumn("_place", spark_partition_id()).orderBy(
        *order_by, "_place"
    )
    indexed = checkpoint(sorted_df.withColumn("_place", monotonically_increasing_id()))
    return indexed.withColumn("_slice", shiftright("_place", _INDEX_BITS).cast("int"))


def add_row_numbers(
    df: DataFrame, order_by: Sequence[Column | str], name: str
) -> DataFrame:
    """Add consecutive global row numbers starting at 1, using a single shuffle."""
    return add_row_numbers_with_offsets(df, order_by, name)[0]


def add_row_numbers_with_offsets(
    df: DataFrame, order_by: Sequence[Column | str], name: str
) -> tuple[DataFrame, list[int]]:
    """Return the sorted, numbered rows and the first row number of each partition.

    The final offset is one past the last row number.
    """
    partitioned = _range_partition_and_sort(df, order_by)
    sizes = dict(partitioned.groupBy("_slice").count().collect())
    ordered_sizes = (sizes.get(index, 0) for index in range(max(sizes, default=0) + 1))
    offsets = list(accumulate(ordered_sizes, initial=1))
    offset = get(from_json(lit(str(offsets)), "array<bigint>"), col("_slice"))
    local_index = col("_place").bitwiseAND((1 << _INDEX_BITS) - 1)
    return (
        partitioned.withColumn(name, offset + local_index).drop("_slice", "_place"),
        offsets,
    )


def add_window_columns(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    running: Mapping[str, Column],
    following: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add running sum and lead columns over ordered groups of any size.

    `running` maps output names to non-null expressions summed from the group's first row through
    the current row; summing 1 gives the row number. `following` maps output names to expressions
    evaluated on the group's next row, giving null for the last row.
    """
    following = following or {}
    partitioned = _range_partition_and_sort(df, [*group_by, *order_by])
    window_keys = ["_slice", *group_by]
    carryover = broadcast(
        _compute_partition_carryover(partitioned, group_by, running, following)
    )

    window = Window.partitionBy(*window_keys).orderBy("_place")
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    is_last_row = lead("_place").over(window).isNull()
    new_cols = {
        name: F.sum(value).over(running_window) + coalesce(f"_carried_{name}", lit(0))
        for name, value in running.items()
    } | {
        name: when(is_last_row, col(f"_carried_{name}")).otherwise(
            lead(value).over(window)
        )
        for name, value in following.items()
    }
    result = lookup_join(
        partitioned, carryover, window_keys, nulls_match=True
    ).withColumns(new_cols)
    return result.select(*df.columns, *new_cols)


def _compute_partition_carryover(
    df: DataFrame,
    group_by: Sequence[str],
    running: Mapping[str, Column],
    following: Mapping[str, Column],
) -> DataFrame:
    """Compute prefix sums and the next partition's first values for groups that span partitions.

    Only a partition's first and last groups can cross a boundary, so the result has at most two
    rows per partition.
    """
    group = struct(*group_by)
    bounds = df.groupBy("_slice").agg(
        F.min(group).alias("_first"), F.max(group).alias("_last")
    )
    boundary_groups = (
        df.join(broadcast(bounds), "_slice")
        .filter((group == col("_first")) | (group == col("_last")))
        .groupBy("_slice", *group_by)
        .agg(
            *(F.sum(value).alias(name) for name, value in running.items()),
            *(min_by(value, "_place").alias(name) for name, value in following.items()),
        )
    )
    group_window = Window.partitionBy(*group_by).orderBy("_slice")
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    return boundary_groups.select(
        "_slice",
        *group_by,
        *(
            F.sum(name).over(preceding_window).alias(f"_carried_{name}")
            for name in running
        ),
        *(
            lead(name).over(group_window).alias(f"_carried_{name}")
            for name in following
        ),
    )
