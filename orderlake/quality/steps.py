"""Queries that run individual rule types on Parquet extracts and read a single run's quality log.

The refresh only validates rows that reach the silver tables; these queries check all source rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlake.plans.silver import ITEM, LINE_KEY
from orderlake.plans.steps import typed_items, typed_schedule_lines
from orderlake.quality.log import LOG_TABLE, log_results, summarize_log
from orderlake.quality.queries import bronze_key_checks
from orderlake.quality.rules import (
    UniqueRule,
    check_table,
    not_before,
    not_null,
    positive,
)
from orderlake.quality.suites import EARLIEST_DELIVERY
from orderlake.settings import DEFAULT_RUN, RunContext
from orderlake.sources.delivery import ParquetDelivery
from orderlake.sources.store import TableStore


def item_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null or empty values in each order item column."""
    items_df = ParquetDelivery(spark, data_dir)["vbap"]
    return check_table(
        "vbap", items_df, [not_null(column) for column in items_df.columns]
    )


def schedule_line_uniqueness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate schedule line numbers and duplicate delivery dates within order items."""
    rules = [UniqueRule(LINE_KEY), UniqueRule([*ITEM, "delivery_date"])]
    return check_table("vbep", typed_schedule_lines(spark, data_dir), rules)


def item_signs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count order items with a non-positive quantity and those with a negative price."""
    rules = [positive("order_qty"), positive("net_price", allow_zero=True)]
    return check_table("vbap", typed_items(spark, data_dir), rules)


def schedule_line_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count schedule lines with a delivery date before `EARLIEST_DELIVERY`."""
    rule = not_before("delivery_date", EARLIEST_DELIVERY)
    return check_table("vbep", typed_schedule_lines(spark, data_dir), [rule])


def _store_with_key_checks(
    spark: SparkSession, data_dir: str, run: RunContext
) -> TableStore:
    store = TableStore.scratch(spark)
    log_results(store, run, "bronze", bronze_key_checks(spark, data_dir))
    return store


def logged_key_checks(
    spark: SparkSession, data_dir: str, run: RunContext = DEFAULT_RUN
) -> DataFrame:
    """Log a run's bronze key checks and return the stored log entries."""
    return _store_with_key_checks(spark, data_dir, run).read(LOG_TABLE)


def key_check_tallies(
    spark: SparkSession, data_dir: str, run: RunContext = DEFAULT_RUN
) -> DataFrame:
    """Log a run's bronze key checks and return the pass and warning counts."""
    return summarize_log(_store_with_key_checks(spark, data_dir, run))
