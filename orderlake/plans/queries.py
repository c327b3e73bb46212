"""Queries that build the silver tables and the report directly from a directory of Parquet extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlake.functions.amounts import UnitConversion
from orderlake.plans import gold, lines, masters, silver
from orderlake.plans.silver import ITEM, MATERIAL_PLANT_KEY
from orderlake.settings import DEFAULT_RUN, RunContext
from orderlake.sources.delivery import ParquetDelivery


def silver_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed order lines: active items joined to their header and first schedule line."""
    return silver.orders(ParquetDelivery(spark, data_dir))


def silver_materials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all plant-level materials with their general data and English description."""
    return silver.materials(ParquetDelivery(spark, data_dir))


def silver_valuation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the moving average and standard price for each material and plant."""
    return silver.valuation(ParquetDelivery(spark, data_dir))


def silver_uom_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid conversion ratios from alternative units to base units."""
    return silver.uom_conversion(ParquetDelivery(spark, data_dir))


def silver_profit_centers(
    spark: SparkSession, data_dir: str, run: RunContext = DEFAULT_RUN
) -> DataFrame:
    """Return each profit center's segment and department as of the run date."""
    return silver.profit_centers(ParquetDelivery(spark, data_dir), run.day)


def material_plant_attributes(
    spark: SparkSession, data_dir: str, run: RunContext = DEFAULT_RUN
) -> DataFrame:
    """Return the report's master data attributes, with one row per material and plant."""
    return masters.attributes_from_extracts(ParquetDelivery(spark, data_dir), run.day)


def base_quantity_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order line's quantity in whole base units and the conversion rule applied."""
    tables = ParquetDelivery(spark, data_dir)
    uom_master_data = masters.MasterData(
        attributes=masters.unique_materials_from_extracts(tables).select(
            *MATERIAL_PLANT_KEY, "base_uom"
        ),
        ratios=masters.unique_ratios(silver.uom_conversion(tables)),
    )
    conversion = UnitConversion()
    return gold.with_master_data(silver.orders(tables), uom_master_data).select(
        *ITEM,
        *MATERIAL_PLANT_KEY,
        "sales_uom",
        "base_uom",
        "order_qty",
        conversion.rule().alias("conversion_rule"),
        conversion.base_quantity().alias("quantity_base_uom"),
    )


def demand_report(
    spark: SparkSession, data_dir: str, run: RunContext = DEFAULT_RUN
) -> DataFrame:
    """Build the demand report in a single plan, without writing intermediate tables."""
    return gold.report_from_extracts(ParquetDelivery(spark, data_dir), run)


def unique_demand_lines(
    spark: SparkSession, data_dir: str, run: RunContext = DEFAULT_RUN
) -> DataFrame:
    """Return the report deduplicated by order line, with each line's original row count in `copies`."""
    return lines.unique_lines_from_extracts(ParquetDelivery(spark, data_dir), run)
