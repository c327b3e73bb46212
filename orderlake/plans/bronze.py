"""Bronze layer: all ingested rows as strings, with source file and ingestion time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from orderlake.operators.frames import blanks_to_null, columns_except
from orderlake.settings import RunContext
from orderlake.sources.delivery import Delivery
from orderlake.sources.provenance import SOURCE_FILE, sort_within_partitions


def with_audit_columns(df: DataFrame, run: RunContext) -> DataFrame:
    """Append the run timestamp as `_ingested_at` and move the existing `_source_file` to the end."""
    ingested_at = run.timestamp.alias("_ingested_at")
    return df.select(*columns_except(df, SOURCE_FILE), ingested_at, SOURCE_FILE)


def landed(
    delivery: Delivery, table_name: str, run: RunContext, sort_by: Sequence[str] = ()
) -> DataFrame:
    """Build a bronze table from a delivery, without filtering or deduplicating rows.

    `sort_by` sorts the rows within each partition, and therefore within each output file.
    """
    df = blanks_to_null(delivery.traced(table_name))
    return with_audit_columns(
        sort_within_partitions(df, sort_by) if sort_by else df, run
    )
