"""Fixed-size sketches for aggregations that would otherwise shuffle every value."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    inline,
    struct,
    when,
)

# 2^14 registers take 8 KB and give a standard error of 0.8%.
REGISTER_BITS = 14


def distinct_sketch(column: Column | str) -> Column:
    """Aggregate non-null values into a HyperLogLog sketch, mergeable with `hll_union_agg`."""
    return hll_sketch_agg(column, REGISTER_BITS)


def distinct_estimate(sketch: Column | str) -> Column:
    """Estimate the distinct count from a sketch, independent of row order.

    An unmerged sketch's estimate depends on insertion order. Merging the sketch with itself forces
    the estimate to use only the registers.
    """
    return hll_sketch_estimate(hll_union(sketch, sketch))


def find_heavy_hitters(df: DataFrame, column: str, min_share: float) -> DataFrame:
    """Find values that occur in at least `min_share` of the non-null rows, with exact counts.

    The first pass builds a frequent-items summary with no false negatives and at most
    2 / `min_share` candidates. The second counts each candidate, with all other values in one
    bucket. Returns `value`, `row_count` and `total_rows`.
    """
    values = df.select(col(column).alias("value")).dropna()
    candidates = values.freqItems(["value"], min_share / 2).first()[0]
    grouped = values.groupBy(
        when(col("value").isin(candidates), col("value")).alias("value")
    )
    return (
        grouped.agg(count("*").alias("row_count"))
        .agg(
            collect_list(struct("value", "row_count")).alias("candidates"),
            F.sum("row_count").alias("total_rows"),
        )
        .select(inline("candidates"), "total_rows")
        .filter(
            col("value").isNotNull()
            & (col("row_count") / col("total_rows") >= min_share)
        )
    )
