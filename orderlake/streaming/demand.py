"""Streaming queries that incrementally update monthly demand.

Totals are persisted in the table store instead of Spark's streaming state. Each micro-batch thus
runs as a regular batch job, where AQE can split partitions skewed by a hot material, and consumers
can read the totals as a table.
"""

from __future__ import annotations

import zlib
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count
from pyspark.sql.streaming import StreamingQuery

from orderlake.changes.items import ITEM_KEY, ItemTable, is_delete
from orderlake.changes.report import ReferenceData
from orderlake.functions.amounts import total
from orderlake.functions.periods import month_start
from orderlake.operators.joins import lookup_join
from orderlake.operators.touched import BatchKeyFilter, cluster_by_key
from orderlake.plans import gold, silver
from orderlake.plans.fields import conform
from orderlake.plans.masters import MasterData
from orderlake.plans.silver import ITEM, ORDER_KEY
from orderlake.session import map_concurrently
from orderlake.settings import RunContext
from orderlake.sources.delivery import ParquetDelivery, TableProvider
from orderlake.sources.extracts import ORDER_TABLES
from orderlake.sources.store import TableStore
from orderlake.sources.workspace import checkpoint
from orderlake.streaming.sink import Sink, add_to_totals

MONTHLY_DEMAND_TABLE = "live.monthly_demand"
ITEM_DEMAND_TABLE = "live.monthly_demand_items"
ARRIVED_LINES_TABLE = "live.monthly_demand_lines"
CORRECTIONS_TABLE = "live.demand_corrections"
CORRECTED_ITEMS_TABLE = "live.demand_corrections_items"

SERIES_MONTH_KEY = ["business_key", "month_start"]

# Source tables that determine a schedule line's series and quantity.
_PER_ITEM_SOURCES = ("vbak", "vbap", "marc", "mara", "marm", "cepc")


def aggregate_monthly_demand(
    vbep: DataFrame, standing: ParquetDelivery, run: RunContext, sink: Sink
) -> StreamingQuery:
    """Aggregate the report rows of incoming schedule lines into totals by series and month.

    A line supplies only a date; series and quantity come from the item, header and master data.
    These are pre-joined, so each micro-batch needs just one join to a narrow lookup table.

    All lines are retained. If the other tables' files, the scope or the run date change, totals are
    recomputed on the next start or micro-batch, so a line is counted once its item arrives.
    """
    store = sink.store

    def process_pending_batches() -> None:
        _rebuild_if_stale(store, standing, run)
        for batch_label, lines_df in store.pending(
            ARRIVED_LINES_TABLE, MONTHLY_DEMAND_TABLE
        ).items():
            item_demand_df = store.read(
                ITEM_DEMAND_TABLE, narrow=BatchKeyFilter.by(lines_df, ITEM).among
            )
            deltas_df = _aggregate_monthly_totals(lines_df, item_demand_df)
            add_to_totals(
                store, MONTHLY_DEMAND_TABLE, deltas_df, batch_label, SERIES_MONTH_KEY
            )

    def process_batch(batch_df: DataFrame, batch_label: str) -> None:
        line_counts_df = (
            conform(silver.first_lines(batch_df), "vbep", *ITEM, "delivery_date")
            .dropna()
            .groupBy(*ITEM, month_start("delivery_date").alias("month_start"))
            .count()
        )
        store.append(ARRIVED_LINES_TABLE, line_counts_df, batch_label)
        process_pending_batches()

    if store.exists(ARRIVED_LINES_TABLE):
        process_pending_batches()
    return sink.start("monthly_demand", vbep, process_batch)


def _rebuild_if_stale(
    store: TableStore, standing: ParquetDelivery, run: RunContext
) -> None:
    """Rebuild the item demand table if stale and recompute totals for already processed lines."""
    settings_hash = zlib.crc32(repr((run.scope, run.day)).encode())
    fingerprint = f"{standing.fingerprint(*_PER_ITEM_SOURCES)}-{settings_hash}"
    if store.folder.exists(_lineage_marker(store, ITEM_DEMAND_TABLE, fingerprint)):
        return
    item_demand_df = cluster_by_key(checkpoint(_demand_per_item(standing, run)), *ITEM)
    item_demand_df = store.replace(ITEM_DEMAND_TABLE, item_demand_df)
    if store.exists(MONTHLY_DEMAND_TABLE):
        first_pending_label = next(
            iter(store.pending(ARRIVED_LINES_TABLE, MONTHLY_DEMAND_TABLE)), None
        )
        totals_df = _aggregate_monthly_totals(
            store.read(ARRIVED_LINES_TABLE, before=first_pending_label), item_demand_df
        )
        batch_label = f"renewal-{store.edition(ITEM_DEMAND_TABLE)}"
        previous_df = store.read(MONTHLY_DEMAND_TABLE)
        store.upsert(
            MONTHLY_DEMAND_TABLE,
            totals_df,
            batch_label,
            SERIES_MONTH_KEY,
            removed=previous_df,
        )
    store.folder.write(_lineage_marker(store, ITEM_DEMAND_TABLE, fingerprint))


def _lineage_marker(store: TableStore, table: str, fingerprint: str) -> str:
    """Return the marker path that links the table's current version to its input fingerprint."""
    return f"_streams/built/{table}-{store.edition(table)}-{fingerprint}"


def _aggregate_monthly_totals(
    lines_df: DataFrame, item_demand_df: DataFrame
) -> DataFrame:
    return (
        lookup_join(lines_df, item_demand_df, ITEM, "inner")
        .groupBy(*SERIES_MONTH_KEY)
        .agg(
            F.sum(col("count") * col("line_count")).alias("line_count"),
            F.sum(col("count") * col("quantity")).alias("quantity"),
        )
    )


def _demand_per_item(standing: TableProvider, run: RunContext) -> DataFrame:
    """Return the report row count and quantity one schedule line contributes, by item and series."""
    headers_df, items_df, _ = silver.order_pieces(
        gold.push_down_scope(standing, run.scope)
    )
    order_items_df = lookup_join(items_df, headers_df, ORDER_KEY, "inner")
    return (
        gold.to_demand_rows(order_items_df, MasterData.from_extracts(standing, run.day))
        .groupBy(*ITEM, "business_key")
        .agg(
            count("*").alias("line_count"), total("quantity_base_uom").alias("quantity")
        )
    )


def track_corrections(
    changes_df: DataFrame, standing: ParquetDelivery, run: RunContext, sink: Sink
) -> StreamingQuery:
    """Track demand deltas from item changes, relative to the report, by series and month.

    A change that supersedes an item's state retracts that state's report rows and adds its own.
    Out-of-order and duplicate changes are ignored, and a reverted change nets to zero.
    """
    item_table = ItemTable(sink.store, CORRECTED_ITEMS_TABLE)
    order_tables = map_concurrently(
        sink.store.spark,
        partial(_get_clustered_order_table, sink.store, standing),
        ORDER_TABLES,
    )
    master_data = MasterData.from_extracts(standing, run.day).computed()
    reference_data = ReferenceData(
        order_tables["vbak"], order_tables["vbep"], master_data, run.scope
    )

    def process_batch(batch_df: DataFrame, batch_label: str) -> None:
        applied_df = item_table.merge(batch_df, batch_label)
        superseded_df = item_table.overtaken(
            applied_df, batch_label, order_tables["vbap"]
        )
        deltas_df = (
            reference_data.signed_rows(
                withdrawn=superseded_df, added=applied_df.filter(~is_delete())
            )
            .groupBy("business_key", month_start("delivery_date").alias("month_start"))
            .agg(
                F.sum("sign").alias("line_delta"),
                total(col("sign") * col("quantity_base_uom")).alias("quantity_delta"),
            )
        )
        add_to_totals(
            sink.store, CORRECTIONS_TABLE, deltas_df, batch_label, SERIES_MONTH_KEY
        )

    return sink.start("demand_corrections", changes_df, process_batch)


def _get_clustered_order_table(
    store: TableStore, standing: ParquetDelivery, name: str
) -> DataFrame:
    """Return a copy of an order table clustered by key, so batch reads can skip unrelated orders."""
    table = f"{CORRECTIONS_TABLE}_{name}"
    fingerprint = standing.fingerprint(name)
    if not store.folder.exists(_lineage_marker(store, table, fingerprint)):
        source_df = standing[name]
        store.replace(
            table,
            cluster_by_key(
                source_df,
                *(key_col for key_col in ITEM_KEY if key_col in source_df.columns),
            ),
        )
        store.folder.write(_lineage_marker(store, table, fingerprint))
    return store.read(table)


def read_open_corrections(store: TableStore) -> DataFrame:
    """Return the series and months where current demand differs from the published report."""
    has_delta = (col("line_delta") != 0) | (col("quantity_delta") != 0)
    return store.read(CORRECTIONS_TABLE).filter(has_delta)
