"""Queries that merge the header and item feeds of a Parquet delivery into a scratch store."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws

from orderlake.changes import header_files, items
from orderlake.changes.items import ITEM_KEY, ItemTable
from orderlake.changes.report import ReferenceData, diff_reports, update_report
from orderlake.functions.keys import KEY_SEPARATOR
from orderlake.operators.joins import lookup_join, measured
from orderlake.plans import gold
from orderlake.settings import DEFAULT_RUN, RunContext
from orderlake.sources.delivery import ParquetDelivery
from orderlake.sources.store import TableStore
from orderlake.sources.workspace import checkpoint


def header_files_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order headers after upserting all delivered files."""
    tables = ParquetDelivery(spark, data_dir)
    store = TableStore.scratch(spark)
    header_files.initialize_headers(store, tables["vbak"])
    header_files.merge_headers(
        store, header_files.parse_contents(tables["vbak_files"]), "all"
    )
    return header_files.read_current_headers(store)


def item_changes_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order items after merging their changes, one export day at a time."""
    tables = ParquetDelivery(spark, data_dir)
    item_table = ItemTable(TableStore.scratch(spark))
    item_table.load(tables["vbap"])
    item_table.merge_daily(tables["vbap_changes"])
    return item_table.current()


def item_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return every version of the changed items, with its validity period."""
    versions = items.build_version_history(
        ParquetDelivery(spark, data_dir)["vbap_changes"]
    )
    return TableStore.scratch(spark).replace(items.HISTORY_TABLE, versions)


def report_incremental_update(
    spark: SparkSession,
    data_dir: str,
    run: RunContext = DEFAULT_RUN,
    first_update_at: datetime = datetime(2026, 1, 5),
) -> DataFrame:
    """Return the stored report after applying changes in two batches, split by export time."""
    tables = ParquetDelivery(spark, data_dir)
    store = TableStore.scratch(spark)
    reference_data = ReferenceData.from_extracts(tables, run)
    report = gold.demand_report(
        gold.orders_in_scope(tables, run.scope), reference_data.masters
    )
    store.replace(gold.REPORT_TABLE, gold.to_published_format(report, run))

    first_run = RunContext(first_update_at)
    second_run = RunContext(first_update_at + timedelta(weeks=1))
    changes = tables["vbap_changes"]
    in_first_batch = col("exported_at") < first_run.timestamp
    update_report(
        store,
        reference_data,
        changes.filter(in_first_batch),
        first_run.run_id,
        first_run,
    )
    update_report(
        store,
        reference_data,
        changes.filter(~in_first_batch),
        second_run.run_id,
        second_run,
    )
    return gold.read_published_report(store)


def report_run_diff(
    spark: SparkSession, data_dir: str, run: RunContext = DEFAULT_RUN
) -> DataFrame:
    """Return a line-level diff of the report before and after all item changes.

    Lines of unchanged items cannot differ, so both reports are built for the changed items only.
    Items are matched on their concatenated key columns, consistent with the surrogate key.
    """
    tables = ParquetDelivery(spark, data_dir)
    reference_data = ReferenceData.from_extracts(tables, run)
    changes = tables["vbap_changes"]
    item_key = concat_ws(KEY_SEPARATOR, *ITEM_KEY).alias("item")
    changed_keys = measured(changes.select(item_key).distinct())
    old_items = checkpoint(
        lookup_join(
            tables["vbap"].select("*", item_key), changed_keys, ["item"], "left_semi"
        )
    )
    signed_rows = checkpoint(
        reference_data.signed_rows(old_items, items.apply_changes(old_items, changes))
    )
    return diff_reports(
        old=signed_rows.filter(col("sign") < 0), new=signed_rows.filter(col("sign") > 0)
    )
