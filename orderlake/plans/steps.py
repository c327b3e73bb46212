"""Intermediate steps of the report pipeline, each as a query over a directory of Parquet extracts.

Use these to debug a report figure by inspecting the output of a single filter, conversion or
lookup applied to the full delivery.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, substring_index

from orderlake.functions.amounts import UnitConversion, line_value
from orderlake.functions.keys import business_key, surrogate_key
from orderlake.operators.dedupe import deduplicate_by_key
from orderlake.operators.frames import blanks_to_null, filter_valid_on
from orderlake.operators.joins import lookup_join
from orderlake.plans import bronze, gold, masters, silver
from orderlake.plans.fields import conform, fields
from orderlake.plans.queries import material_plant_attributes, silver_orders
from orderlake.plans.silver import ITEM, LINE_KEY, MATERIAL_PLANT_KEY
from orderlake.settings import DEFAULT_RUN, RunContext
from orderlake.sources.delivery import ParquetDelivery
from orderlake.sources.extracts import EXTRACTS


def stamped_headers(
    spark: SparkSession, data_dir: str, run: RunContext = DEFAULT_RUN
) -> DataFrame:
    """Return bronze order headers with their ingestion timestamp and source file name."""
    headers = bronze.landed(ParquetDelivery(spark, data_dir), "vbak", run)
    return headers.withColumn("_source_file", substring_index("_source_file", "/", -1))


def typed_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all order headers with conformed column names and types."""
    return conform(ParquetDelivery(spark, data_dir)["vbak"], "vbak")


def typed_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all order items with conformed column names and types."""
    return conform(ParquetDelivery(spark, data_dir)["vbap"], "vbap")


def typed_schedule_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all schedule lines with conformed column names and types."""
    return conform(ParquetDelivery(spark, data_dir)["vbep"], "vbep")


def date_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct raw delivery date with its row count and parsed value."""
    lines = ParquetDelivery(spark, data_dir)["vbep"]
    value_counts = lines.groupBy("edatu").agg(count("*").alias("row_count"))
    return value_counts.select("*", *fields("vbep", "delivery_date"))


def quantity_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct raw order quantity with its row count and parsed value."""
    items = ParquetDelivery(spark, data_dir)["vbap"]
    value_counts = items.groupBy("kwmeng").agg(count("*").alias("row_count"))
    return value_counts.select("*", *fields("vbap", "order_qty"))


def first_schedule_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw first schedule lines, which supply each item's delivery date."""
    return silver.first_lines(ParquetDelivery(spark, data_dir)["vbep"])


def active_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw items that have not been rejected."""
    return silver.active_items(ParquetDelivery(spark, data_dir)["vbap"])


def items_in_demand_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw items whose category counts as demand."""
    return silver.exclude_categories(ParquetDelivery(spark, data_dir)["vbap"])


def material_texts(
    spark: SparkSession, data_dir: str, language: str = silver.TEXT_LANGUAGE
) -> DataFrame:
    """Return the raw material descriptions in the given language."""
    return silver.filter_by_language(ParquetDelivery(spark, data_dir)["makt"], language)


def organisation_candidates(
    spark: SparkSession, data_dir: str, run: RunContext = DEFAULT_RUN
) -> DataFrame:
    """Join each material-plant pair to every version of its profit center valid on the run date.

    Where validity periods overlap, this shows all candidate versions before deduplication.
    """
    tables = ParquetDelivery(spark, data_dir)
    material_plants = conform(
        tables["marc"], "marc", *MATERIAL_PLANT_KEY, "profit_center"
    ).distinct()
    versions = filter_valid_on(
        silver.profit_center_versions(tables), run.day
    ).distinct()
    return lookup_join(material_plants, versions, ["profit_center"], "inner")


def one_item_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate raw items by key, keeping one whole row and the key's row count in `copies`."""
    items = blanks_to_null(ParquetDelivery(spark, data_dir)["vbap"])
    return deduplicate_by_key(items, EXTRACTS["vbap"].key, count_as="copies")


def joined_schedule_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join schedule lines to their items and headers, without applying any filters."""
    order_tables = (
        step(spark, data_dir)
        for step in (typed_headers, typed_items, typed_schedule_lines)
    )
    return silver.to_order_lines(silver.join_order_tables(*order_tables))


def stated_base_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the item, schedule line and resolved base units for each order line."""
    joined = silver.join_order_tables(
        *silver.order_pieces(ParquetDelivery(spark, data_dir))
    )
    return silver.with_base_unit(joined).select(
        *ITEM, "item_base_uom", "line_base_uom", "base_uom"
    )


def orders_in_scope(
    spark: SparkSession, data_dir: str, run: RunContext = DEFAULT_RUN
) -> DataFrame:
    """Return order lines that have a delivery date and match the run's plants and order types."""
    return gold.orders_in_scope(ParquetDelivery(spark, data_dir), run.scope)


def lines_with_material(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich order lines with material master attributes, joined on material and plant."""
    materials = masters.unique_materials_from_extracts(ParquetDelivery(spark, data_dir))
    return gold.with_attributes(
        silver_orders(spark, data_dir).select(*ITEM, *MATERIAL_PLANT_KEY), materials
    )


def lines_with_base_unit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich order lines with the material master's base unit, the quantity conversion target."""
    return lines_with_material(spark, data_dir).select(
        *ITEM, *MATERIAL_PLANT_KEY, "base_uom"
    )


def lines_with_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich order lines with the conversion ratio for their sales unit."""
    ratios = masters.unique_ratios(
        silver.uom_conversion(ParquetDelivery(spark, data_dir))
    )
    return gold.with_ratio(silver_orders(spark, data_dir), ratios).select(
        *ITEM, *ratios.columns
    )


def lines_with_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich order lines with the price and valuation class for their material and plant."""
    lines = silver_orders(spark, data_dir).select(*ITEM, *MATERIAL_PLANT_KEY)
    return masters.with_price(lines, silver.valuation(ParquetDelivery(spark, data_dir)))


def lines_with_organisation(
    spark: SparkSession, data_dir: str, run: RunContext = DEFAULT_RUN
) -> DataFrame:
    """Enrich order lines with the material master's profit center, its segment and department."""
    lines = lines_with_material(spark, data_dir).select(*ITEM, "profit_center")
    profit_centers = silver.profit_centers(ParquetDelivery(spark, data_dir), run.day)
    return masters.with_organisation(lines, profit_centers)


def placed_lines(
    spark: SparkSession, data_dir: str, run: RunContext = DEFAULT_RUN
) -> DataFrame:
    """Return the order lines that have both a segment and a department."""
    return lines_with_organisation(spark, data_dir, run).filter(gold.has_organisation())


def confirmed_base_quantities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each schedule line's confirmed quantity in its own base unit, with the rule used."""
    ratios = masters.unique_ratios(
        silver.uom_conversion(ParquetDelivery(spark, data_dir))
    )
    conversion = UnitConversion("confirmed_qty", base_uom="line_base_uom")
    item_materials = (
        typed_items(spark, data_dir).select(*ITEM, "material_number").distinct()
    )
    lines = lookup_join(
        typed_schedule_lines(spark, data_dir), item_materials, ITEM, "inner"
    )
    return lookup_join(lines, ratios, masters.RATIO_KEY).select(
        *LINE_KEY,
        "confirmed_qty",
        conversion.rule().alias("conversion_rule"),
        conversion.base_quantity().alias("quantity_base_uom"),
    )


def series_names(
    spark: SparkSession, data_dir: str, run: RunContext = DEFAULT_RUN
) -> DataFrame:
    """Return the business key of every material-plant pair in the master, ordered or not."""
    key = business_key("segment_profit_center", "plant", "material_number").alias(
        "business_key"
    )
    return material_plant_attributes(spark, data_dir, run).select(
        *MATERIAL_PLANT_KEY, key
    )


def line_identifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each schedule line's surrogate key, for tracing report rows back to their source."""
    lines = typed_schedule_lines(spark, data_dir)
    return lines.select(*LINE_KEY, surrogate_key(*LINE_KEY).alias("sk_demand"))


def item_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's source net value and its computed value (price times quantity)."""
    computed_value = line_value(col("net_price"), col("order_qty")).alias(
        "computed_value"
    )
    return typed_items(spark, data_dir).select(*ITEM, "net_value", computed_value)
