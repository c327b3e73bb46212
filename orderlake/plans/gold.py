"""Gold demand report: order lines in base units, with price, organisation, and surrogate and business keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, try_element_at

from orderlake.functions.amounts import UnitConversion
from orderlake.functions.keys import business_key, surrogate_key
from orderlake.operators.bundles import bundled, unbundled
from orderlake.operators.frames import columns_except
from orderlake.operators.joins import lookup_join
from orderlake.plans import silver
from orderlake.plans.masters import RATIO_KEY, MasterData
from orderlake.plans.silver import LINE_KEY, MATERIAL_PLANT_KEY
from orderlake.settings import RunContext, Scope
from orderlake.sources.delivery import TableProvider
from orderlake.sources.store import TableStore

REPORT_TABLE = "gold.demand_rpt"

# Output columns of the report. `business_key` is renamed to KEY in the published table.
REPORT_COLUMNS = """
    sk_demand order_number order_item schedule_line delivery_date material_number plant
    item_category mrp_controller profit_center segment_profit_center department purchasing_group
    base_uom sales_uom quantity_base_uom order_qty material_description unit_price valuation_class
    order_type sales_org distribution_channel customer_number business_key
""".split()
PUBLISHED_KEY = "KEY"

# String columns of an order line that pass through to the report and are not lookup keys.
_PASSTHROUGH_TEXT_COLUMNS = """
    order_item schedule_line item_category order_type sales_org distribution_channel
    customer_number order_number
""".split()


def filter_to_scope(orders: DataFrame, scope: Scope) -> DataFrame:
    """Keep order lines with an in-scope plant and order type and a non-null delivery date."""
    return orders.filter(
        col("plant").isin(*scope.plants)
        & col("order_type").isin(*scope.order_types)
        & col("delivery_date").isNotNull()
    )


def push_down_scope(tables: TableProvider, scope: Scope) -> TableProvider:
    """Return the three raw order tables with the scope filters pushed down to the file scans."""
    return {
        "vbak": tables["vbak"].filter(col("auart").isin(*scope.order_types)),
        "vbap": tables["vbap"].filter(col("werks").isin(*scope.plants)),
        "vbep": tables["vbep"],
    }


def orders_in_scope(tables: TableProvider, scope: Scope) -> DataFrame:
    """Build the in-scope order lines directly from the extracts."""
    return filter_to_scope(silver.orders(push_down_scope(tables, scope)), scope)


def has_organisation() -> Column:
    """Return a predicate checking that the organisation columns the report requires are non-null."""
    return col("segment_profit_center").isNotNull() & col("department").isNotNull()


def with_ratio(orders: DataFrame, ratios: DataFrame) -> DataFrame:
    """Set `sales_uom` to the item's sales unit and look up its conversion ratio."""
    return lookup_join(
        orders.withColumn("sales_uom", col("sales_uom_vbap")), ratios, RATIO_KEY
    )


def with_attributes(orders: DataFrame, attributes: DataFrame) -> DataFrame:
    """Join master data attributes on material and plant, replacing order columns of the same name."""
    return lookup_join(
        orders.drop(*columns_except(attributes, *MATERIAL_PLANT_KEY)),
        attributes,
        MATERIAL_PLANT_KEY,
    )


def with_master_data(orders: DataFrame, master_data: MasterData) -> DataFrame:
    """Join ratios, then attributes, so the wide attributes are never shuffled with the order lines."""
    return with_attributes(
        with_ratio(orders, master_data.ratios), master_data.attributes
    )


def _with_listed_master_data(orders: DataFrame, master_data: MasterData) -> DataFrame:
    """Like `with_master_data`, but rows with no match on material and plant may also lack a ratio."""
    if master_data.combined is None:
        return with_master_data(orders, master_data)
    sales_uom = col("sales_uom_vbap")
    ratio = try_element_at("unit_ratios", sales_uom)
    ratio_columns = {name: ratio[name] for name in ("numerator", "denominator")}
    enriched_df = with_attributes(orders, master_data.combined)
    return enriched_df.withColumns({"sales_uom": sales_uom, **ratio_columns}).drop(
        "unit_ratios"
    )


def to_demand_rows(orders: DataFrame, master_data: MasterData) -> DataFrame:
    """Join master data, keep rows with an organisation, and add `quantity_base_uom` and `business_key`."""
    enriched_df = _with_listed_master_data(orders, master_data).filter(
        has_organisation()
    )
    return enriched_df.withColumns(
        {
            "quantity_base_uom": UnitConversion().base_quantity(),
            "business_key": business_key(
                "segment_profit_center", "plant", "material_number"
            ),
        }
    )


def demand_report(
    orders: DataFrame, master_data: MasterData, *extra_columns: str
) -> DataFrame:
    """Build the report from in-scope order lines, including `extra_columns`. Duplicates are kept."""
    if master_data.combined is None:
        demand = to_demand_rows(orders, master_data)
    else:
        demand = unbundled(
            to_demand_rows(bundled(orders, _PASSTHROUGH_TEXT_COLUMNS), master_data),
            _PASSTHROUGH_TEXT_COLUMNS,
        )
    keyed_df = demand.withColumn("sk_demand", surrogate_key(*LINE_KEY))
    return keyed_df.select(*REPORT_COLUMNS, *extra_columns)


def report_from_silver(silver_tables: TableProvider, scope: Scope) -> DataFrame:
    """Build the report from the five silver tables."""
    master_data = (
        MasterData.from_silver(silver_tables).at_plants(scope.plants).computed()
    )
    return demand_report(filter_to_scope(silver_tables["orders"], scope), master_data)


def report_from_extracts(tables: TableProvider, run: RunContext) -> DataFrame:
    """Build the report from the extracts in a single plan, without writing intermediate tables."""
    return demand_report(
        orders_in_scope(tables, run.scope), MasterData.from_extracts(tables, run.day)
    )


def to_published_format(report: DataFrame, run: RunContext) -> DataFrame:
    """Convert the report to the schema and sort order of the published table.

    Sorting each partition by plant and key lets filtered reads skip most of each file. It needs no
    shuffle, and a hot key stays distributed across all files.
    """
    renamed_df = report.withColumnRenamed("business_key", PUBLISHED_KEY)
    timestamped_df = renamed_df.withColumn("_processed_at", run.timestamp)
    return timestamped_df.sortWithinPartitions("plant", PUBLISHED_KEY)


def from_published_format(published_df: DataFrame) -> DataFrame:
    """Convert the published table back to the report schema."""
    return published_df.withColumnRenamed(PUBLISHED_KEY, "business_key").select(
        *REPORT_COLUMNS
    )


def read_published_report(store: TableStore) -> DataFrame:
    """Read the currently published report from the table store."""
    return from_published_format(store.read(REPORT_TABLE))
