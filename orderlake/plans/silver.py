"""Silver layer: conformed order lines and their four master data tables.

Duplicate source rows are kept, and fan out in joins, so that the data quality checks can count them.
The functions accept raw extracts or bronze tables.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, unix_date

from orderlake.functions.parsing import is_blank
from orderlake.operators.bundles import bundled, unbundled
from orderlake.operators.colocation import PLACE, colocated
from orderlake.operators.dedupe import deduplicate_by_key
from orderlake.operators.frames import filter_valid_on
from orderlake.operators.joins import left_join, lookup_join
from orderlake.plans.fields import conform
from orderlake.sources.delivery import TableProvider

# ERP codes: the schedule line that provides an item's delivery date, the item categories excluded
# from demand, and the language keys for material descriptions and profit centers.
FIRST_SCHEDULE_LINE = "0001"
EXCLUDED_CATEGORIES = ("YOPR",)
TEXT_LANGUAGE = "E"
PROFIT_CENTER_LANGUAGE = "P"

TABLES = ("orders", "materials", "valuation", "uom_conversion", "profit_centers")

# Join keys.
ORDER_KEY = ["order_number"]
ITEM = [*ORDER_KEY, "order_item"]
LINE_KEY = [*ITEM, "schedule_line"]
MATERIAL_KEY = ["material_number"]
MATERIAL_PLANT_KEY = [*MATERIAL_KEY, "plant"]

# Order line columns that hold longer strings rather than short codes.
_FREE_TEXT_COLUMNS = ("material_number", "item_description", "customer_po")

# Output columns of the orders table.
ORDER_COLUMNS = """
    order_number order_item order_date order_type sales_org distribution_channel division
    header_net_value currency customer_number customer_po schedule_line delivery_date
    confirmed_qty sales_uom material_number plant item_category order_qty sales_uom_vbap
    net_price net_value item_currency profit_center item_description purchasing_group base_uom
""".split()


def active_items(vbap: DataFrame) -> DataFrame:
    """Keep raw items with no rejection reason. A single space counts as a rejection reason."""
    return vbap.filter(is_blank(col("abgru")))


def exclude_categories(
    vbap: DataFrame, excluded: Sequence[str] = EXCLUDED_CATEGORIES
) -> DataFrame:
    """Drop raw items whose category is null, empty or excluded."""
    return vbap.filter(~col("pstyv").isin("", *excluded))


def first_lines(vbep: DataFrame, line_number: str = FIRST_SCHEDULE_LINE) -> DataFrame:
    """Keep raw schedule lines that match `line_number` exactly, with no fallback to other lines."""
    return vbep.filter(col("etenr") == line_number)


def filter_by_language(df: DataFrame, language: str) -> DataFrame:
    """Keep raw rows with the given language key."""
    return df.filter(col("spras") == language)


def filter_demand_items(vbap: DataFrame) -> DataFrame:
    """Keep raw items that count as demand: active items with a non-excluded category."""
    return exclude_categories(active_items(vbap))


def order_pieces(tables: TableProvider) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the conformed headers, demand items and first schedule lines, ready to be joined."""
    return (
        conform(tables["vbak"], "vbak"),
        conform(filter_demand_items(tables["vbap"]), "vbap"),
        conform(first_lines(tables["vbep"]), "vbep"),
    )


def join_order_tables(
    headers: DataFrame, items: DataFrame, schedule_lines: DataFrame
) -> DataFrame:
    """Inner join conformed headers, items and schedule lines, dropping orphan rows and null keys.

    The narrow schedule lines are joined to headers first. The wide items are then shuffled only
    once, by order and item, which distributes a very large order evenly across the write tasks.
    Spark can split skewed partitions on either side of both joins.
    """
    return lookup_join(
        items, lookup_join(schedule_lines, headers, ORDER_KEY, "inner"), ITEM, "inner"
    )


def join_copartitioned_order_tables(
    headers: DataFrame, items: DataFrame, schedule_lines: DataFrame
) -> DataFrame:
    """Like `join_order_tables`, but shuffle and sort each table only once, by order number.

    Scans the order numbers first, and falls back to `join_order_tables` if they are skewed.
    """
    order_dfs = (headers, items, schedule_lines)
    text_columns_by_table = [_non_key_text_columns(df) for df in order_dfs]
    bundled_dfs = list(map(bundled, order_dfs, text_columns_by_table))
    if (copartitioned_dfs := colocated(bundled_dfs, ORDER_KEY)) is None:
        joined_df = join_order_tables(*bundled_dfs)
    else:
        headers, items, schedule_lines = (df.hint("merge") for df in copartitioned_dfs)
        joined_df = items.join(schedule_lines, [*PLACE, *ITEM]).join(
            headers, [*PLACE, *ORDER_KEY]
        )
    return reduce(unbundled, text_columns_by_table, joined_df)


def _non_key_text_columns(df: DataFrame) -> list[str]:
    """List the non-key string columns, grouping short codes first for better compression."""
    text_columns = [
        name for name, dtype in df.dtypes if dtype == "string" and name not in ITEM
    ]
    return sorted(text_columns, key=lambda name: name in _FREE_TEXT_COLUMNS)


def with_base_unit(joined_df: DataFrame) -> DataFrame:
    """Add `base_uom` from the item, falling back to the schedule line."""
    return joined_df.withColumn("base_uom", coalesce("item_base_uom", "line_base_uom"))


def to_order_lines(joined_df: DataFrame) -> DataFrame:
    """Convert the joined order tables to the silver orders schema."""
    return with_base_unit(joined_df).select(*ORDER_COLUMNS)


def orders(tables: TableProvider) -> DataFrame:
    """Return active items joined to their header and first schedule line."""
    return to_order_lines(join_order_tables(*order_pieces(tables)))


def conform_material_tables(
    tables: TableProvider,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the conformed plant data, general material data and descriptions, ready to be joined."""
    return (
        conform(tables["marc"], "marc"),
        conform(tables["mara"], "mara"),
        conform(filter_by_language(tables["makt"], TEXT_LANGUAGE), "makt"),
    )


def materials(tables: TableProvider) -> DataFrame:
    """Return all plant-level materials with base unit, group, type and description where available."""
    plant_data, general_data, descriptions = conform_material_tables(tables)
    return left_join(plant_data, [general_data, descriptions], MATERIAL_KEY)


def valuation(tables: TableProvider) -> DataFrame:
    """Return conformed material prices. The valuation area maps to the plant."""
    return conform(tables["mbew"], "mbew")


def uom_conversion(tables: TableProvider) -> DataFrame:
    """Return the unit conversion ratios that have a positive denominator."""
    return conform(tables["marm"], "marm").filter(col("denominator") > 0)


def profit_center_versions(
    tables: TableProvider, language: str = PROFIT_CENTER_LANGUAGE
) -> DataFrame:
    """Return all conformed profit center versions, including expired and future-dated ones."""
    return conform(filter_by_language(tables["cepc"], language), "cepc")


def select_latest_version(versions: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Resolve overlapping versions by keeping the row with the latest `valid_from` per key."""
    return deduplicate_by_key(versions, key_columns, prefer=[-unix_date("valid_from")])


def profit_centers(tables: TableProvider, as_of_date: date) -> DataFrame:
    """Return one row per profit center, using the version valid on `as_of_date`."""
    return select_latest_version(
        filter_valid_on(profit_center_versions(tables), as_of_date), ["profit_center"]
    )


def build_conformed_tables(
    tables: TableProvider, as_of_date: date
) -> dict[str, DataFrame]:
    """Build all five silver tables, keyed by table name."""
    return {
        "orders": to_order_lines(
            join_copartitioned_order_tables(*order_pieces(tables))
        ),
        "materials": materials(tables),
        "valuation": valuation(tables),
        "uom_conversion": uom_conversion(tables),
        "profit_centers": profit_centers(tables, as_of_date),
    }
