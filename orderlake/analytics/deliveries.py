"""Delivery analytics: scheduled demand, the open order book, confirmation rates and lead times."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    explode,
    greatest,
    least,
    lit,
    percentile_approx,
    sequence,
    when,
)

from orderlake.functions.amounts import UnitConversion, safe_divide, total
from orderlake.functions.periods import MonthRange, month_start, week_start
from orderlake.operators.dedupe import deduplicate_by_key
from orderlake.operators.joins import lookup_join
from orderlake.plans import silver
from orderlake.plans.fields import conform
from orderlake.plans.masters import RATIO_KEY
from orderlake.plans.silver import ITEM, LINE_KEY

LEAD_TIME_QUANTILES = {"p50_days": 0.5, "p90_days": 0.9, "p95_days": 0.95}

# The relative rank error of a quantile is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 1_000


def weekly_demand(
    lines: DataFrame, vbep: DataFrame, uom_ratios: DataFrame
) -> DataFrame:
    """Sum demand in base units per series and week, using each schedule line's own delivery date."""
    schedule_lines = conform(
        vbep, "vbep", *LINE_KEY, "delivery_date", "scheduled_qty"
    ).dropna()
    items = lines.select(*ITEM, *RATIO_KEY, "base_uom", "business_key")
    scheduled_demand = lookup_join(
        deduplicate_by_key(schedule_lines, LINE_KEY),
        lookup_join(items, uom_ratios, RATIO_KEY),
        ITEM,
        "inner",
    )
    return scheduled_demand.groupBy(
        "business_key", week_start("delivery_date").alias("week_start")
    ).agg(
        count("*").alias("line_count"),
        F.sum(UnitConversion("scheduled_qty").base_quantity()).alias("quantity"),
    )


def order_book(lines: DataFrame, vbak: DataFrame, months: MonthRange) -> DataFrame:
    """Aggregate open lines (ordered but not yet due) per series and month end.

    A line is open from the end of its order month to the end of the month before its delivery.
    Lines with the same order and delivery months are pre-aggregated before exploding to monthly rows.
    """
    order_months = (
        conform(vbak, "vbak", "order_number", "order_date")
        .dropna()
        .groupBy("order_number")
        .agg(greatest(months.number(F.min("order_date")), lit(1)).alias("opens"))
    )
    open_intervals = (
        lookup_join(lines, order_months, ["order_number"], "inner")
        .withColumn("due", months.number("delivery_date"))
        .withColumn("closes", least(col("due") - 1, lit(months.count)))
        .filter(col("opens") <= col("closes"))
        .groupBy("business_key", "opens", "closes", "due")
        .agg(count("*").alias("lines"), total("quantity_base_uom").alias("quantity"))
    )
    is_due_next_month = col("due") == col("month") + 1
    return (
        open_intervals.withColumn("month", explode(sequence("opens", "closes")))
        .groupBy("business_key", months.end(col("month")).alias("month_end"))
        .agg(
            F.sum("lines").alias("open_lines"),
            F.sum("quantity").alias("open_quantity"),
            total(when(is_due_next_month, col("quantity"))).alias("due_next_month"),
        )
    )


def compute_confirmation_rates(vbap: DataFrame, vbep: DataFrame) -> DataFrame:
    """Compute the share of fully confirmed schedule lines per plant and month."""
    schedule_lines = (
        conform(
            vbep, "vbep", *LINE_KEY, "delivery_date", "scheduled_qty", "confirmed_qty"
        )
        .dropna()
        .filter(col("scheduled_qty") > 0)
    )
    demand_items = conform(
        silver.filter_demand_items(vbap), "vbap", *ITEM, "plant"
    ).dropna()
    item_plants = deduplicate_by_key(demand_items, ITEM)
    return (
        lookup_join(
            deduplicate_by_key(schedule_lines, LINE_KEY), item_plants, ITEM, "inner"
        )
        .groupBy("plant", month_start("delivery_date").alias("month_start"))
        .agg(
            count("*").alias("line_count"),
            count_if(col("confirmed_qty") >= col("scheduled_qty")).alias("full_lines"),
        )
        .withColumn("full_rate", safe_divide(col("full_lines"), col("line_count")))
    )


def estimate_lead_time_quantiles(orders: DataFrame) -> DataFrame:
    """Estimate quantiles of order-to-delivery lead time in days, per plant and order type."""
    lead_times = orders.select(
        "plant", "order_type", datediff("delivery_date", "order_date").alias("days")
    ).dropna()
    quantiles = percentile_approx(
        "days", list(LEAD_TIME_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return lead_times.groupBy("plant", "order_type").agg(
        count("*").alias("line_count"),
        *(
            quantiles[index].alias(name)
            for index, name in enumerate(LEAD_TIME_QUANTILES)
        ),
    )
