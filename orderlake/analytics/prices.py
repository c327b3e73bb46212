"""Price elasticity of demand, so that planners can account for discounts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    lit,
    log,
    regr_sxx,
    regr_sxy,
    regr_syy,
    sqrt,
    try_divide,
    when,
)

from orderlake.operators.dedupe import filter_unique_keys
from orderlake.operators.joins import lookup_join
from orderlake.plans.silver import ITEM, MATERIAL_KEY, MATERIAL_PLANT_KEY

# Prices and quantities are only comparable between rows that share this key.
FIXED_EFFECT_KEY = [*MATERIAL_PLANT_KEY, "sales_uom_vbap", "item_currency"]
ZERO_TOLERANCE = 0.0001


def estimate_price_elasticities(
    orders: DataFrame, material_groups: DataFrame, order_types: Sequence[str]
) -> DataFrame:
    """Estimate price elasticity (percent change in quantity per 1% price rise) by material group.

    Fits an OLS regression of log quantity on log price with one intercept per `FIXED_EFFECT_KEY`
    cell, so only within-cell variation contributes. Lines with a duplicated key and cells with a
    single price are excluded. Negligible slopes and standard errors are reported as 0.
    """
    lines = filter_unique_keys(
        orders.select(*ITEM, *FIXED_EFFECT_KEY, "order_type", "order_qty", "net_price"),
        ITEM,
    )
    log_quantity = log("order_qty")
    log_price = log("net_price")
    cell_stats = (
        lines.filter(col("order_type").isin(*order_types))
        .filter("order_qty > 0 AND net_price > 0")
        .dropna(subset=FIXED_EFFECT_KEY)
        .groupBy(FIXED_EFFECT_KEY)
        .agg(
            count("*").alias("lines"),
            (F.min("net_price") < F.max("net_price")).alias("varies"),
            regr_sxx(log_quantity, log_price).alias("xx"),
            regr_sxy(log_quantity, log_price).alias("xy"),
            regr_syy(log_quantity, log_price).alias("yy"),
        )
        .filter("varies")
    )
    slope = try_divide(F.sum("xy"), F.sum("xx"))
    residual_sum_squares = greatest(F.sum("yy") - slope * F.sum("xy"), lit(0.0))
    degrees_of_freedom = F.sum("lines") - count("*") - 1
    standard_error = sqrt(
        try_divide(residual_sum_squares, degrees_of_freedom * F.sum("xx"))
    )
    return (
        lookup_join(cell_stats, material_groups, MATERIAL_KEY)
        .groupBy("material_group")
        .agg(
            count("*").alias("cell_count"),
            F.sum("lines").alias("line_count"),
            _zero_if_negligible(slope).alias("elasticity"),
            _zero_if_negligible(standard_error).alias("standard_error"),
        )
    )


def _zero_if_negligible(value: Column) -> Column:
    return when(F.abs(value) <= ZERO_TOLERANCE, 0.0).otherwise(value)
