"""Queries that run each stream until it has processed all files in a Parquet delivery."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlake.changes.header_files import FILE_REGISTRY_TABLE
from orderlake.changes.items import ItemTable
from orderlake.settings import DEFAULT_RUN, RunContext
from orderlake.sources.delivery import ParquetDelivery
from orderlake.sources.store import TableStore
from orderlake.streaming.demand import MONTHLY_DEMAND_TABLE, read_open_corrections
from orderlake.streaming.jobs import STREAMS
from orderlake.streaming.orders import ORDER_LINES_TABLE
from orderlake.streaming.quality import read_hourly_results
from orderlake.streaming.sink import Sink


def _run_stream_to_completion(
    name: str, spark: SparkSession, data_dir: str, run: RunContext = DEFAULT_RUN
) -> TableStore:
    store = TableStore.scratch(spark)
    STREAMS[name](ParquetDelivery(spark, data_dir), Sink(store), run).awaitTermination()
    return store


def stream_file_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all header files as a stream and return the file registry."""
    return _run_stream_to_completion("header-files", spark, data_dir).read(
        FILE_REGISTRY_TABLE
    )


def stream_item_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the CDC stream and return the latest state of each changed item."""
    return ItemTable(_run_stream_to_completion("items", spark, data_dir)).changed()


def stream_order_line_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the header, item and schedule line streams into order lines."""
    return _run_stream_to_completion("order-lines", spark, data_dir).read(
        ORDER_LINES_TABLE
    )


def stream_monthly_demand(
    spark: SparkSession, data_dir: str, run: RunContext = DEFAULT_RUN
) -> DataFrame:
    """Aggregate the schedule line stream into line count and quantity per series and month."""
    return _run_stream_to_completion("monthly-demand", spark, data_dir, run).read(
        MONTHLY_DEMAND_TABLE
    )


def stream_demand_corrections(
    spark: SparkSession, data_dir: str, run: RunContext = DEFAULT_RUN
) -> DataFrame:
    """Return the net change in monthly demand per series caused by the CDC stream."""
    return read_open_corrections(
        _run_stream_to_completion("corrections", spark, data_dir, run)
    )


def stream_quality_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return item data quality results for each hourly window of the CDC stream."""
    return read_hourly_results(
        _run_stream_to_completion("hourly-checks", spark, data_dir)
    )
