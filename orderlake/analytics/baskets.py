"""Market basket analysis: find positively associated materials so they can be planned together.

Enumerating every pair in a standing order with thousands of materials would dominate the runtime,
so candidates are generated with prefix filtering. A pair that shares n orders must share one that
is not among either material's n - 1 largest. Those largest orders are therefore excluded from
candidate generation and checked afterwards for each candidate pair.

All materials rank orders by the same sort key, so a pair's excluded orders are all among the n - 1
largest of one material: the one whose n-th largest order is smaller. Only those are checked.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    expr,
    lit,
    row_number,
    struct,
    zeroifnull,
)

from orderlake.functions.amounts import safe_divide
from orderlake.operators.frames import explode_records
from orderlake.operators.joins import lookup_join, measured
from orderlake.plans.silver import MATERIAL_KEY, ORDER_KEY
from orderlake.sources.workspace import checkpoint

MIN_SHARED_ORDERS = 5

_PAIR_KEY = [*MATERIAL_KEY, "companion_material"]


def ordered_together(
    lines: DataFrame, min_shared_orders: int = MIN_SHARED_ORDERS
) -> DataFrame:
    """Return material pairs with at least `min_shared_orders` orders in common and lift above 1.

    Each pair appears in both directions. `confidence` is the fraction of the material's orders that
    also contain the companion. `lift` is confidence divided by the companion's share of all orders.
    """
    order_materials = checkpoint(lines.select(*ORDER_KEY, *MATERIAL_KEY).distinct())
    total_orders = order_materials.select(ORDER_KEY).distinct().count()
    order_counts = order_materials.groupBy(MATERIAL_KEY).agg(
        count("*").alias("material_orders")
    )

    frequent_pairs = _count_shared_orders(order_materials, min_shared_orders).filter(
        col("shared_orders") >= min_shared_orders
    )
    directed_pairs = _symmetrize_pairs(frequent_pairs, "shared_orders")
    companion_counts = order_counts.toDF("companion_material", "companion_orders")
    pair_counts = lookup_join(
        lookup_join(directed_pairs, order_counts, MATERIAL_KEY),
        companion_counts,
        ["companion_material"],
    )

    observed = col("shared_orders").cast("decimal(19,0)") * total_orders
    expected = col("material_orders").cast("decimal(19,0)") * col("companion_orders")
    return pair_counts.filter(observed > expected).select(
        "*",
        safe_divide(col("shared_orders"), col("material_orders")).alias("confidence"),
        safe_divide(observed, expected).alias("lift"),
    )


def _count_shared_orders(
    order_materials: DataFrame, min_shared_orders: int
) -> DataFrame:
    """Compute exact `shared_orders` for pairs that could reach `min_shared_orders`, in one direction."""
    num_deferred = max(min_shared_orders - 1, 0)
    order_sizes = order_materials.groupBy(ORDER_KEY).count().filter(col("count") > 1)
    with_sizes = checkpoint(
        lookup_join(order_materials, order_sizes, ORDER_KEY, "inner")
    )
    sort_key = struct("count", *ORDER_KEY)
    size_window = Window.partitionBy(MATERIAL_KEY).orderBy(
        *map(desc, ["count", *ORDER_KEY])
    )
    ranked = with_sizes.withColumn("rank", row_number().over(size_window))
    rank = col("rank")
    largest_orders = checkpoint(ranked.filter(rank <= num_deferred + 1))
    cutoffs = largest_orders.filter(rank > num_deferred).select(
        *MATERIAL_KEY, sort_key.alias("limit")
    )
    prefix_orders = lookup_join(with_sizes, cutoffs, MATERIAL_KEY, "inner").filter(
        sort_key <= col("limit")
    )
    prefix_orders = prefix_orders.select(*ORDER_KEY, *MATERIAL_KEY, "limit")

    companions = prefix_orders.toDF(*ORDER_KEY, _PAIR_KEY[1], "companion_limit")
    tiebreaker = expr(
        "`limit` = companion_limit AND material_number < companion_material"
    )
    is_canonical_pair = (col("limit") < col("companion_limit")) | tiebreaker
    candidates = lookup_join(
        prefix_orders, companions, ORDER_KEY, "inner", where=is_canonical_pair
    )
    pairs = candidates.groupBy(_PAIR_KEY).agg(count("*").alias("shared_orders"))

    companion_lookup = with_sizes.select(
        *ORDER_KEY, col(*MATERIAL_KEY).alias(_PAIR_KEY[1]), lit(1).alias("found")
    )

    def join_deferred_orders(pairs: DataFrame, rank_filter: Column) -> DataFrame:
        orders = measured(
            largest_orders.filter(rank_filter).select(*MATERIAL_KEY, *ORDER_KEY)
        )
        return lookup_join(
            lookup_join(pairs, orders, MATERIAL_KEY, "inner"),
            companion_lookup,
            [*ORDER_KEY, _PAIR_KEY[1]],
        )

    # Most candidates occur once and must match every deferred order, so prune on the smallest first.
    shared_orders = col("shared_orders")
    if num_deferred > 0:
        updated_count = (shared_orders + zeroifnull("found")).alias("shared_orders")
        pairs = (
            join_deferred_orders(pairs, rank == num_deferred)
            .select(*_PAIR_KEY, updated_count)
            .filter(shared_orders > 1)
        )
    if num_deferred > 1:
        remaining_by_pair = join_deferred_orders(pairs, rank < num_deferred).groupBy(
            _PAIR_KEY
        )
        pairs = remaining_by_pair.agg(
            (F.max(shared_orders) + count("found")).alias("shared_orders")
        )
    return pairs


def _symmetrize_pairs(pairs: DataFrame, *passthrough_columns: str) -> DataFrame:
    directions = (
        dict(zip(_PAIR_KEY, map(col, key_order)))
        for key_order in (_PAIR_KEY, _PAIR_KEY[::-1])
    )
    return pairs.select(explode_records(directions), *passthrough_columns)
