"""CLI command handlers. The first line of each docstring is the command's help text."""

from __future__ import annotations

import csv
import inspect
import sys
from argparse import Namespace
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from orderlake.catalog import discover_queries
from orderlake.changes import header_files
from orderlake.jobs import follow_ups, overviews
from orderlake.jobs.lease import exclusive
from orderlake.jobs.planning import publish_planning_tables
from orderlake.jobs.refresh import TIME_LIMITS, refresh
from orderlake.jobs.share import refresh_from_export
from orderlake.masking.export import MaskedExport
from orderlake.masking.policy import MASTER_POLICY, ORDER_POLICY
from orderlake.plans.gold import read_published_report
from orderlake.serving import reads
from orderlake.serving.export import export_pages
from orderlake.serving.names import publish_names
from orderlake.serving.records import record_json, enforce_required_fields
from orderlake.serving.statements import run_statement
from orderlake.settings import RunContext, Scope
from orderlake.sources.delivery import CsvDelivery, Delivery, ParquetDelivery
from orderlake.sources.store import TableStore
from orderlake.streaming.jobs import STREAMS
from orderlake.streaming.sink import Sink


def run_refresh(spark: SparkSession, options: Namespace) -> None:
    """Land a delivery, conform it and publish the report.

    Rerunning with the same run time resumes an interrupted run.
    """
    store = TableStore(spark, options.store)
    run = _build_run(options)
    timeouts = {stage: getattr(options, f"{stage}_seconds") for stage in TIME_LIMITS}
    refresh(_open_delivery(spark, options), store, run, time_limits=timeouts)
    _write_result(overviews.summarize_tables(store, run).orderBy("table_name"))


def run_update(spark: SparkSession, options: Namespace) -> None:
    """Apply a Parquet feed of item changes to the published report."""
    changes = ParquetDelivery(spark, options.source)["vbap_changes"]
    follow_ups.apply_item_changes(
        TableStore(spark, options.store), changes, RunContext(options.run_time)
    )


def run_headers(spark: SparkSession, options: Namespace) -> None:
    """Land a folder of order header files and merge them into the stored headers."""
    parsed = header_files.parse_folder(spark, options.source)
    follow_ups.ingest_header_files(
        TableStore(spark, options.store), parsed, RunContext(options.run_time)
    )


def run_plan(spark: SparkSession, options: Namespace) -> None:
    """Build and store monthly series, planning views and forecasts from the published report."""
    run = RunContext(options.run_time, history_months=options.history_months)
    publish_planning_tables(TableStore(spark, options.store), run)


def run_mask(spark: SparkSession, options: Namespace) -> None:
    """Export pseudonymized master data with synthetic orders or masked real orders."""
    delivery = _open_delivery(spark, options)
    vault = TableStore(spark, options.vault)
    run = RunContext(options.run_time)
    salt = options.salt_file.read_text().strip() if options.salt_file else ""
    policy = replace(MASTER_POLICY, unmapped=options.unmapped, salt=salt)
    export = MaskedExport.prepare(delivery, vault, options.out, options.real_orders)
    export.write_masters(policy)
    if options.real_orders:
        export.write_real_orders(replace(ORDER_POLICY, unmapped=options.unmapped))
    else:
        export.write_stand_in_orders(options.orders, run.day, options.seed, policy)
    if options.store:
        refresh_from_export(export, TableStore(spark, options.store), run)


def run_page(spark: SparkSession, options: Namespace) -> None:
    """Print one page of the published report as JSON."""
    filters = reads.ReportFilter(options.plant, options.order_type, options.key)
    page = reads.read_page(
        _read_report(spark, options), filters, options.page, options.page_size
    )
    print(page.to_json())


def run_history(spark: SparkSession, options: Namespace) -> None:
    """Output all records for a business key as JSON Lines, latest delivery first."""
    history = enforce_required_fields(
        reads.read_key_history(_read_report(spark, options), options.key)
    )
    records = history.orderBy("row_position").select(record_json())
    if options.out:
        records.write.text(options.out)
    else:
        for (record,) in records.toLocalIterator():
            print(record)


def run_export(spark: SparkSession, options: Namespace) -> None:
    """Write the whole published report as JSON pages."""
    export_pages(_read_report(spark, options), options.out)


def run_sql(spark: SparkSession, options: Namespace) -> None:
    """Run a SQL statement against the stored tables, using names like gold_demand_rpt."""
    result = run_statement(
        TableStore(spark, options.store), options.statement, dict(options.param)
    )
    _write_result(result, options.out)


def run_views(spark: SparkSession, options: Namespace) -> None:
    """Register additional stored tables in the Spark catalog, as refresh and update do."""
    with exclusive(TableStore(spark, options.store), "views") as store:
        publish_names(store, options.tables)


def run_superseded(spark: SparkSession, options: Namespace) -> None:
    """List a store's superseded folders, which new readers no longer need."""
    store = TableStore(spark, options.store)
    for table in store.tables():
        for folder in store.superseded(table):
            print(folder)


def run_stream(spark: SparkSession, options: Namespace) -> None:
    """Run a streaming job over a Parquet delivery as new files arrive."""
    sink = Sink(TableStore(spark, options.store), options.interval)
    start_stream = STREAMS[options.name]
    start_stream(
        ParquetDelivery(spark, options.source), sink, _build_run(options)
    ).awaitTermination()


def run_query(spark: SparkSession, options: Namespace) -> None:
    """Run a named query over a Parquet delivery."""
    query = discover_queries()[options.name]
    query_kwargs = (
        {"run": _build_run(options)}
        if "run" in inspect.signature(query).parameters
        else {}
    )
    _write_result(query(spark, options.source, **query_kwargs), options.out)


def _build_run(options: Namespace) -> RunContext:
    return RunContext(
        options.run_time, Scope.parse(options.plants, options.order_types)
    )


def _open_delivery(spark: SparkSession, options: Namespace) -> Delivery:
    if options.parquet:
        return ParquetDelivery(spark, options.source)
    return CsvDelivery(spark, options.source, options.line_breaks)


def _read_report(spark: SparkSession, options: Namespace) -> DataFrame:
    return read_published_report(TableStore(spark, options.store))


def _write_result(result: DataFrame, output_dir: str | None = None) -> None:
    if output_dir:
        result.write.parquet(output_dir)
    else:
        writer = csv.writer(sys.stdout, lineterminator="\n")
        writer.writerow(result.columns)
        writer.writerows(result.toLocalIterator())
