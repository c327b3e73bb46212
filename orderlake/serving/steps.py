"""Individual serving steps, each as a query over the report built from a folder of extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlake.plans.queries import demand_report
from orderlake.serving.queries import MAIN_PLANT_ORDERS
from orderlake.serving.reads import ReportFilter, summarize_report
from orderlake.serving.records import record_json, enforce_required_fields


def filtered_report(
    spark: SparkSession, data_dir: str, filters: ReportFilter = MAIN_PLANT_ORDERS
) -> DataFrame:
    """Return all report rows that match the filters, without pagination."""
    return filters.apply(demand_report(spark, data_dir))


def matching_row_count(
    spark: SparkSession, data_dir: str, filters: ReportFilter = MAIN_PLANT_ORDERS
) -> DataFrame:
    """Count the rows that match the filters."""
    return summarize_report(filtered_report(spark, data_dir, filters)).select(
        "row_count"
    )


def matching_series_count(
    spark: SparkSession, data_dir: str, filters: ReportFilter = MAIN_PLANT_ORDERS
) -> DataFrame:
    """Return the exact count of distinct business keys that match the filters."""
    return summarize_report(filtered_report(spark, data_dir, filters)).select(
        "distinct_keys"
    )


def matching_date_range(
    spark: SparkSession, data_dir: str, filters: ReportFilter = MAIN_PLANT_ORDERS
) -> DataFrame:
    """Return the earliest and latest delivery dates of the rows that match the filters."""
    filtered_df = filtered_report(spark, data_dir, filters)
    return summarize_report(filtered_df).select("first_delivery", "last_delivery")


def validated_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full report, failing on evaluation if a required field is null."""
    return enforce_required_fields(demand_report(spark, data_dir))


def json_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each report row's surrogate key and serialized JSON record."""
    return validated_report(spark, data_dir).select(
        "sk_demand", record_json().alias("record")
    )
