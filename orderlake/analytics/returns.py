"""Compare returned quantities, which the report excludes, with the demand they offset."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when, year

from orderlake.functions.amounts import safe_divide, total
from orderlake.functions.periods import MonthRange

# The ERP's order types for returns. Their quantities are negative.
RETURN_ORDER_TYPES = ("ORD-TYPE-R",)


def compute_yearly_return_rates(
    lines: DataFrame,
    history: MonthRange,
    return_types: Sequence[str] = RETURN_ORDER_TYPES,
) -> DataFrame:
    """Compute ordered and returned base units and the return rate, per series and year.

    `lines` must come from a scope that includes the `return_types`. The rate is null for a year
    in which nothing was ordered.
    """
    is_return = col("order_type").isin(*return_types)
    quantity = col("quantity_base_uom")
    ordered_qty = col("ordered_quantity")
    returned_qty = col("returned_quantity")
    return (
        lines.filter(history.holds("delivery_date"))
        .groupBy("business_key", year("delivery_date").alias("delivery_year"))
        .agg(
            total(when(~is_return, quantity)).alias("ordered_quantity"),
            total(when(is_return, -quantity)).alias("returned_quantity"),
        )
        .withColumn(
            "return_rate", when(ordered_qty > 0, safe_divide(returned_qty, ordered_qty))
        )
    )
