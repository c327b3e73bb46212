"""Data quality checks and audits over a directory of Parquet extracts."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.operators.frames import blanks_to_null, union_all
from orderlake.plans import gold, masters, silver
from orderlake.plans.silver import ITEM, MATERIAL_PLANT_KEY
from orderlake.quality import extract_audits, report_audits, spelling, suites
from orderlake.quality.profile import profile_columns
from orderlake.quality.rules import Rule, evaluate_rules, find_failing_rows
from orderlake.session import map_concurrently
from orderlake.settings import DEFAULT_RUN, RunContext
from orderlake.sources.delivery import ParquetDelivery
from orderlake.sources.extracts import EXTRACTS
from orderlake.sources.store import TableStore
from orderlake.sources.workspace import checkpoint

# Examples of custom validation rules that a caller can add to the standard checks.
ORDER_CONDITIONS = {
    "delivery_after_order": "delivery_date >= order_date",
    "confirmed_within_order": "confirmed_qty <= order_qty",
    "same_sales_unit": "sales_uom = sales_uom_vbap",
}


def bronze_key_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the key of each of the ten extracts is non-null and unique."""
    tables = ParquetDelivery(spark, data_dir)
    return suites.bronze_checks(
        {name: blanks_to_null(tables[name]) for name in EXTRACTS}
    )


def silver_quality_checks(
    spark: SparkSession, data_dir: str, run: RunContext = DEFAULT_RUN
) -> DataFrame:
    """Run the data quality checks on the conformed tables."""
    return suites.silver_checks(
        silver.build_conformed_tables(ParquetDelivery(spark, data_dir), run.day)
    )


def gold_quality_checks(
    spark: SparkSession, data_dir: str, run: RunContext = DEFAULT_RUN
) -> DataFrame:
    """Run the data quality checks on the report."""
    return suites.gold_checks(
        gold.report_from_extracts(ParquetDelivery(spark, data_dir), run)
    )


def custom_rule_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate custom rules on order lines, once with null results passing and once failing."""
    rules = [
        Rule(name, condition, null_fails)
        for name, condition in ORDER_CONDITIONS.items()
        for null_fails in (False, True)
    ]
    return evaluate_rules(silver.orders(ParquetDelivery(spark, data_dir)), rules)


def failed_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order lines that cause warnings, each with its failed checks."""
    lines = silver.orders(ParquetDelivery(spark, data_dir))
    projected = lines.select(
        *ITEM, *MATERIAL_PLANT_KEY, "order_qty", "net_price", "delivery_date"
    )
    return find_failing_rows(projected, suites.order_line_rules())


def repeated_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the duplicate keys in each extract and whether their rows conflict."""
    return extract_audits.find_duplicate_keys(ParquetDelivery(spark, data_dir))


def unreadable_value_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing, parsed and unparseable values for each date and numeric column."""
    return extract_audits.count_parse_failures(ParquetDelivery(spark, data_dir))


def orphan_reference_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orphaned rows for each foreign key between extracts."""
    tables = ParquetDelivery(spark, data_dir)
    return union_all(
        extract_audits.count_orphans(tables, fk) for fk in extract_audits.FOREIGN_KEYS
    )


def misspelt_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find item material, plant and unit codes missing from master data and suggest corrections."""
    return spelling.find_unknown_codes(ParquetDelivery(spark, data_dir))


def header_value_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders whose header and item totals differ, e.g. in truncated or duplicated extracts."""
    return extract_audits.find_unreconciled_orders(ParquetDelivery(spark, data_dir))


def extract_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls, lengths and cardinality of every source column, including undeclared ones."""
    tables = map_concurrently(spark, ParquetDelivery(spark, data_dir).whole, EXTRACTS)
    measures = [
        "row_count",
        "null_count",
        "min_length",
        "max_length",
        "distinct_estimate",
    ]
    return profile_columns(tables, measures)


def report_loss_funnel(
    spark: SparkSession, data_dir: str, run: RunContext = DEFAULT_RUN
) -> DataFrame:
    """Count the raw items excluded by each report rule and those that reach the report."""
    return report_audits.build_exclusion_funnel(ParquetDelivery(spark, data_dir), run)


def master_data_gaps(
    spark: SparkSession, data_dir: str, run: RunContext = DEFAULT_RUN
) -> DataFrame:
    """List the master data missing for in-scope demand, for data owners to fix."""
    tables = ParquetDelivery(spark, data_dir)
    master_data = masters.MasterData.from_extracts(tables, run.day)
    return report_audits.find_missing_master_data(
        gold.orders_in_scope(tables, run.scope), master_data
    )


def order_master_conflicts(
    spark: SparkSession, data_dir: str, run: RunContext = DEFAULT_RUN
) -> DataFrame:
    """Find where master data overrides an order's profit center, purchasing group or base unit."""
    tables = ParquetDelivery(spark, data_dir)
    attributes = masters.attributes_from_extracts(tables, run.day)
    return report_audits.find_master_conflicts(silver.orders(tables), attributes)
