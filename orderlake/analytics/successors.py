"""Resolve material supersession chains and roll up demand history to successors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from orderlake.functions.amounts import total
from orderlake.functions.parsing import blank_to_null
from orderlake.functions.periods import MonthRange, month_start
from orderlake.operators.chains import resolve_chains
from orderlake.operators.frames import union_all
from orderlake.operators.joins import lookup_join
from orderlake.plans.fields import fields
from orderlake.plans.silver import MATERIAL_PLANT_KEY


def resolve_successor_chains(marc: DataFrame) -> DataFrame:
    """Resolve the final successor of each material at each plant.

    `marc` must include `nfmat`, which is not in the declared schema. A material without a successor
    maps to itself. If its chain contains a cycle, `final_material` is null and `in_loop` is true.
    """
    successor_links = (
        marc.select(*fields("marc", *MATERIAL_PLANT_KEY), "nfmat")
        .dropna(subset=MATERIAL_PLANT_KEY)
        .groupBy(*MATERIAL_PLANT_KEY)
        .agg(F.min(blank_to_null("nfmat")).alias("final_material"))
    )
    current = successor_links.filter(col("final_material").isNull()).withColumns(
        {"final_material": col("material_number"), "hops": lit(0)}
    )
    superseded = resolve_chains(
        successor_links.dropna(), "material_number", "final_material", within=["plant"]
    )
    return union_all([current, superseded]).select(
        *MATERIAL_PLANT_KEY,
        "final_material",
        col("hops").cast("int"),
        col("final_material").isNull().alias("in_loop"),
    )


def roll_up_demand_to_successors(
    lines: DataFrame, chains: DataFrame, history: MonthRange
) -> DataFrame:
    """Aggregate total and inherited monthly demand per final material, plant and base unit.

    Demand is not reassigned for a material whose successor chain contains a cycle.
    """
    material_demand = (
        lines.filter(history.holds("delivery_date"))
        .groupBy(
            *MATERIAL_PLANT_KEY,
            "base_uom",
            month_start("delivery_date").alias("month_start"),
        )
        .agg(total("quantity_base_uom").alias("own"))
    )
    successors = chains.filter(col("hops") > 0).select(
        *MATERIAL_PLANT_KEY, col("final_material").alias("heir")
    )
    final_material = coalesce("heir", "material_number").alias("final_material")
    return (
        lookup_join(material_demand, successors, MATERIAL_PLANT_KEY)
        .groupBy(final_material, "plant", "base_uom", "month_start")
        .agg(
            F.sum("own").alias("quantity"),
            total(when(col("heir").isNotNull(), col("own"))).alias(
                "inherited_quantity"
            ),
            count("*").alias("material_count"),
        )
    )
