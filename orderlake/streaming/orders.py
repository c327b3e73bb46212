"""Streaming jobs that ingest header files, upsert item states and assemble order lines."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.streaming import StreamingQuery

from orderlake.changes import header_files
from orderlake.changes.items import ItemTable
from orderlake.operators.frames import union_all
from orderlake.operators.joins import lookup_join
from orderlake.operators.touched import BatchKeyFilter
from orderlake.plans import silver
from orderlake.settings import RunContext
from orderlake.sources.delivery import TableProvider
from orderlake.sources.workspace import checkpoint
from orderlake.streaming.sink import Sink

ORDER_LINES_TABLE = "live.order_lines"
ORDER_PIECES_TABLE = "live.order_pieces"

ORDER_RECORD_TYPES = ("header", "item", "line")


def land_header_files(files_df: DataFrame, sink: Sink) -> StreamingQuery:
    """Ingest each incoming header file exactly once and record it in the file registry."""

    def process_batch(batch_df: DataFrame, label: str) -> None:
        run = RunContext(datetime.now(UTC))
        header_files.land_files(
            sink.store, header_files.parse_contents(batch_df), run, label
        )

    return sink.start("header_files", files_df, process_batch)


def upsert_items(changes_df: DataFrame, sink: Sink) -> StreamingQuery:
    """Merge incoming changes into the item table, which is the job's only state."""
    return sink.start("item_changes", changes_df, ItemTable(sink.store).merge)


def assemble_order_lines(streams: TableProvider, sink: Sink) -> StreamingQuery:
    """Append an order line once its header, item and first schedule line have all arrived.

    A match can arrive arbitrarily late, so all records are retained. A stream-stream join would
    keep them in the state store, with all rows for a key in one task. Storing them in a table
    makes each micro-batch a batch join, where Spark can split partitions skewed by very large
    orders or duplicate records.
    """
    dfs_by_type = dict(zip(ORDER_RECORD_TYPES, silver.order_pieces(streams)))
    columns_by_type = {
        record_type: df.columns for record_type, df in dfs_by_type.items()
    }
    records_df = union_all(
        df.withColumn("piece", lit(record_type))
        for record_type, df in dfs_by_type.items()
    )

    def process_batch(batch_df: DataFrame, label: str) -> None:
        sorted_df = batch_df.sortWithinPartitions(*silver.ORDER_KEY)
        new_df = sink.store.append(ORDER_PIECES_TABLE, sorted_df, label)
        existing_df = _find_join_candidates(
            sink.store.read(ORDER_PIECES_TABLE, before=label), new_df
        )
        sink.store.append(
            ORDER_LINES_TABLE,
            _join_completed_lines(existing_df, new_df, columns_by_type),
            label,
        )

    has_join_key = (
        "order_number IS NOT NULL AND (order_item IS NOT NULL OR piece = 'header')"
    )
    return sink.start("order_lines", records_df.filter(has_join_key), process_batch)


def _find_join_candidates(existing_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the existing records that can join with a new record to form an order line.

    A new header needs all records of its order. A new item or schedule line only needs the headers
    and the records of the same item, regardless of order size.
    """
    key_filter = BatchKeyFilter.by(new_df, silver.ITEM)
    is_header = col("order_item").isNull()
    new_header_keys_df = key_filter.keys.filter(is_header).select(*silver.ORDER_KEY)
    pruned_df = key_filter.near(existing_df, *silver.ORDER_KEY)
    full_orders_df = lookup_join(
        pruned_df, new_header_keys_df, silver.ORDER_KEY, "left_semi"
    )
    remaining_df = lookup_join(
        pruned_df, new_header_keys_df, silver.ORDER_KEY, "left_anti"
    )
    headers_df = key_filter.among(remaining_df.filter(is_header), silver.ORDER_KEY)
    return checkpoint(
        union_all([full_orders_df, headers_df, key_filter.among(remaining_df)])
    )


def _join_completed_lines(
    existing_df: DataFrame,
    new_df: DataFrame,
    columns_by_type: Mapping[str, Sequence[str]],
) -> DataFrame:
    """Join records into order lines, keeping those that include at least one new record."""
    records_df = union_all([existing_df, new_df.withColumn("is_new", lit(True))])
    join_inputs = (
        records_df.filter(col("piece") == record_type).selectExpr(
            *columns_by_type[record_type], f"is_new AS new_{record_type}"
        )
        for record_type in ORDER_RECORD_TYPES
    )
    has_new_record = coalesce(
        *(f"new_{record_type}" for record_type in ORDER_RECORD_TYPES)
    )
    return silver.to_order_lines(
        silver.join_order_tables(*join_inputs).filter(has_new_record)
    )
