"""Deduplicated demand lines: one report row per order line, the input to all planning views.

For each `sk_demand`, the first row when sorted by the report columns is kept, and `copies` holds
the row count before deduplication.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from orderlake.functions.keys import KEY_SEPARATOR, surrogate_key
from orderlake.operators.dedupe import (
    deduplicate_by_ordering,
    first_row_agg,
    deduplicate_by_key,
)
from orderlake.operators.joins import lookup_join
from orderlake.plans import gold, silver
from orderlake.plans.gold import REPORT_COLUMNS
from orderlake.plans.masters import MasterData
from orderlake.plans.silver import ITEM, LINE_KEY, ORDER_KEY, MATERIAL_PLANT_KEY
from orderlake.settings import RunContext
from orderlake.sources.delivery import TableProvider

# Report columns sourced from the item and the header, in report order. Master data columns are
# determined by material and plant, so they never act as tie-breakers.
_ITEM_COLUMNS = [
    *MATERIAL_PLANT_KEY,
    "item_category",
    "sales_uom",
    "quantity_base_uom",
    "order_qty",
]
_HEADER_COLUMNS = ["order_type", "sales_org", "distribution_channel", "customer_number"]


def unique_lines(report: DataFrame) -> DataFrame:
    """Deduplicate an existing report by `sk_demand`."""
    return deduplicate_by_key(
        report.select(*REPORT_COLUMNS), ["sk_demand"], count_as="copies"
    )


def unique_lines_from_extracts(tables: TableProvider, run: RunContext) -> DataFrame:
    """Compute the same result as `unique_lines` without building the report.

    The report contains every combination of a line's duplicate headers, items and schedule lines.
    The first combination consists of each table's first row, so deduplicating before the joins
    avoids fan-out. Items and schedule lines can then be joined without another shuffle.
    """
    headers, items, schedule_lines = silver.order_pieces(
        gold.push_down_scope(tables, run.scope)
    )
    deduped_headers = headers.groupBy("order_number").agg(
        first_row_agg(_HEADER_COLUMNS).alias("header"), count("*").alias("headers")
    )
    deduped_schedule_lines = (
        schedule_lines.groupBy(*ITEM)
        .agg(
            F.min("delivery_date").alias("delivery_date"),
            count("delivery_date").alias("lines"),
        )
        .filter(col("lines") > 0)
        .withColumn("schedule_line", lit(silver.FIRST_SCHEDULE_LINE))
    )
    demand = gold.to_demand_rows(items, MasterData.from_extracts(tables, run.day))
    # Spark prunes this aggregation and its join from queries that do not use `copies`.
    item_counts = demand.groupBy(*ITEM).agg(count("*").alias("items"))
    deduped_items = deduplicate_by_ordering(demand, ITEM, _ITEM_COLUMNS).join(
        item_counts, ITEM, "left"
    )

    copies = col("headers") * col("items") * col("lines")
    demand_lines = (
        lookup_join(
            deduped_items.join(deduped_schedule_lines, ITEM),
            deduped_headers,
            ORDER_KEY,
            "inner",
        )
        .select("*", "header.*", surrogate_key(*LINE_KEY).alias("sk_demand"))
        .select(*REPORT_COLUMNS, copies.alias("copies"))
    )
    return (
        _merge_key_collisions(demand_lines)
        if _keys_can_collide(tables["vbap"])
        else demand_lines
    )


def _keys_can_collide(vbap: DataFrame) -> bool:
    """Check for the key separator in item numbers: order `a` item `b|c` collides with order `a|b` item `c`."""
    return vbap.filter(col("posnr").contains(KEY_SEPARATOR)).count() > 0


def _merge_key_collisions(demand_lines: DataFrame) -> DataFrame:
    merged_df = demand_lines.groupBy("sk_demand").agg(
        first_row_agg(REPORT_COLUMNS).alias("line"), F.sum("copies").alias("copies")
    )
    return merged_df.select("line.*", "copies").select(*demand_lines.columns)
