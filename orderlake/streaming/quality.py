"""Hourly data quality checks on the item change stream, to detect broken exports within an hour."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, window
from pyspark.sql.streaming import StreamingQuery

from orderlake.changes.items import is_delete
from orderlake.operators.frames import explode_records
from orderlake.plans.fields import fields
from orderlake.quality.rules import status
from orderlake.quality.suites import item_rules
from orderlake.sources.store import TableStore
from orderlake.streaming.sink import Sink, add_to_totals

HOURLY_CHECKS_TABLE = "live.hourly_checks"
CHECKED_CHANGES_TABLE = "live.hourly_checks_changes"

HOURLY_CHECK_KEY = ["window_start", "check_name"]


def check_changes(changes_df: DataFrame, sink: Sink) -> StreamingQuery:
    """Count changes and rule failures per hourly event-time window, including late arrivals.

    Processed changes are stored for deduplication: a replayed change is not newer than its stored
    copy, so it is ignored. Deletes are skipped because they have no values to validate.
    """
    rules = item_rules()
    failure_flags_df = (
        changes_df.filter(~is_delete())
        .select("change_id", "changed_at", *fields("vbap"))
        .select(
            "change_id",
            "changed_at",
            *(rule.fails().alias(rule.name) for rule in rules),
        )
    )

    def process_batch(batch_df: DataFrame, label: str) -> None:
        new_df = sink.store.upsert(
            CHECKED_CHANGES_TABLE,
            batch_df.distinct(),
            label,
            ["change_id"],
            ["changed_at"],
        )
        hourly_counts_df = new_df.groupBy(window("changed_at", "1 hour")).agg(
            count("*").alias("change_count"),
            *(count_if(rule.name).alias(rule.name) for rule in rules),
        )
        check_counts_df = hourly_counts_df.select(
            col("window.start").alias("window_start"),
            "change_count",
            explode_records(
                {"check_name": rule.name, "fail_count": col(rule.name)}
                for rule in rules
            ),
        )
        add_to_totals(
            sink.store, HOURLY_CHECKS_TABLE, check_counts_df, label, HOURLY_CHECK_KEY
        )

    return sink.start("hourly_checks", failure_flags_df, process_batch)


def read_hourly_results(store: TableStore) -> DataFrame:
    """Return the hourly result of each item rule for the changes received so far."""
    counts_df = store.read(HOURLY_CHECKS_TABLE)
    return counts_df.select(*HOURLY_CHECK_KEY, "change_count", "fail_count", status())
