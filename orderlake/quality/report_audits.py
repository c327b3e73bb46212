"""Audit the report for excluded or misstated demand and identify the data that needs fixing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    struct,
    when,
)

from orderlake.functions.amounts import FALLBACK, UnitConversion
from orderlake.functions.parsing import is_blank
from orderlake.operators.frames import create_literal_df, explode_records, union_all
from orderlake.operators.joins import lookup_join
from orderlake.plans import gold, silver
from orderlake.plans.fields import conform, fields
from orderlake.plans.masters import MasterData, attributes_from_extracts
from orderlake.plans.silver import ITEM, MATERIAL_PLANT_KEY
from orderlake.settings import RunContext
from orderlake.sources.delivery import TableProvider

# Present on both orders and the material master; the report uses the master values.
SHARED_ATTRIBUTES = ("profit_center", "purchasing_group", "base_uom")


def build_exclusion_funnel(tables: TableProvider, run: RunContext) -> DataFrame:
    """Count raw items by their first matching exclusion reason, or as `reported` if none applies.

    Headers and schedule lines are pre-aggregated by join key, so duplicates cause no fan-out.
    """
    headers = (
        conform(tables["vbak"], "vbak", "order_number", "order_type")
        .groupBy("order_number")
        .agg(
            count_if(col("order_type").isin(*run.scope.order_types)).alias(
                "wanted_headers"
            )
        )
    )
    lines = (
        conform(silver.first_lines(tables["vbep"]), "vbep", *ITEM, "delivery_date")
        .groupBy(*ITEM)
        .agg(count("delivery_date").alias("dated_lines"))
    )
    material_plants = attributes_from_extracts(tables, run.day).select(
        *MATERIAL_PLANT_KEY, gold.has_organisation().alias("organised")
    )
    items = tables["vbap"].select(
        "abgru", "pstyv", *fields("vbap", *ITEM, *MATERIAL_PLANT_KEY)
    )
    joined = lookup_join(
        lookup_join(lookup_join(items, lines, ITEM), headers, ["order_number"]),
        material_plants,
        MATERIAL_PLANT_KEY,
    )

    reasons = {
        "rejected": ~is_blank(col("abgru")),
        "excluded_category": (
            is_blank(col("pstyv")) | col("pstyv").isin(*silver.EXCLUDED_CATEGORIES)
        ),
        "no_header": col("wanted_headers").isNull(),
        "no_first_line": col("dated_lines").isNull(),
        "other_plant": col("plant").isNull() | ~col("plant").isin(*run.scope.plants),
        "other_order_type": col("wanted_headers") == 0,
        "no_delivery_date": col("dated_lines") == 0,
        "no_plant_master": col("organised").isNull(),
        "no_organisation": ~col("organised"),
        "reported": lit(True),
    }
    outcome = coalesce(*(when(condition, name) for name, condition in reasons.items()))
    item_outcomes = joined.select(outcome.alias("outcome"), lit(True).alias("is_item"))
    all_outcomes = create_literal_df(
        items.sparkSession, [{"outcome": name} for name in reasons]
    )
    grouped = union_all([item_outcomes, all_outcomes]).groupBy("outcome")
    return grouped.agg(count("is_item").alias("item_rows"))


def find_missing_master_data(orders: DataFrame, master_data: MasterData) -> DataFrame:
    """Count order lines affected by missing master data, per material, plant and gap type."""
    flagged_master_data = MasterData(
        master_data.attributes.withColumn("listed", lit(True)), master_data.ratios
    )
    lines = gold.with_master_data(
        orders.dropna(subset="material_number"), flagged_master_data
    )
    has_master = col("listed").isNotNull()
    gaps = {
        "no_plant_master": ~has_master,
        "no_organisation": has_master & ~gold.has_organisation(),
        "no_price": has_master & col("unit_price").isNull(),
        "no_ratio": has_master
        & col("order_qty").isNotNull()
        & (UnitConversion().rule() == FALLBACK),
    }
    detected_gaps = array_compact(
        array(*(when(condition, name) for name, condition in gaps.items()))
    )
    return (
        lines.select(
            *MATERIAL_PLANT_KEY, "delivery_date", explode(detected_gaps).alias("gap")
        )
        .groupBy(*MATERIAL_PLANT_KEY, "gap")
        .agg(
            count("*").alias("line_count"),
            F.max("delivery_date").alias("last_delivery"),
        )
    )


def find_master_conflicts(orders: DataFrame, attributes: DataFrame) -> DataFrame:
    """Return conflicting value pairs between order lines and the material master, per plant."""
    order_values = orders.groupBy(*MATERIAL_PLANT_KEY, *SHARED_ATTRIBUTES).agg(
        count("*").alias("lines")
    )
    master_values = attributes.select(
        *MATERIAL_PLANT_KEY, struct(*SHARED_ATTRIBUTES).alias("master")
    )
    value_pairs = explode_records(
        {
            "attribute": name,
            "order_value": col(name),
            "master_value": col("master")[name],
        }
        for name in SHARED_ATTRIBUTES
    )
    return (
        lookup_join(order_values, master_values, MATERIAL_PLANT_KEY, "inner")
        .select(*MATERIAL_PLANT_KEY, "lines", value_pairs)
        .filter(col("order_value") != col("master_value"))
        .groupBy("plant", "attribute", "order_value", "master_value")
        .agg(
            F.sum("lines").alias("line_count"),
            count_distinct("material_number").alias("material_count"),
        )
    )
