"""Serving queries over the report built from a folder of Parquet extracts."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, lit

from orderlake.operators.frames import union_all
from orderlake.plans import gold
from orderlake.plans.queries import demand_report
from orderlake.serving import export, reads
from orderlake.serving.reads import ReportFilter
from orderlake.serving.statements import run_statement
from orderlake.settings import DEFAULT_RUN
from orderlake.sources.store import TableStore
from orderlake.sources.workspace import fresh_folder

MAIN_PLANT_ORDERS = ReportFilter(
    plant="PLNT-01", order_type="ORD-TYPE-A", business_key=""
)

PLANT_DEMAND_STATEMENT = """
    SELECT :plant AS plant_parameter, count(*) AS line_count, count(DISTINCT KEY) AS series_count,
           coalesce(sum(quantity_base_uom), 0) AS quantity
    FROM gold_demand_rpt
    WHERE plant = :plant AND delivery_date >= :first_day
"""


def _store_with_report(spark: SparkSession, data_dir: str) -> TableStore:
    store = TableStore.scratch(spark)
    store.replace(
        gold.REPORT_TABLE,
        gold.to_published_format(demand_report(spark, data_dir), DEFAULT_RUN),
    )
    return store


def _read_stored_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return gold.read_published_report(_store_with_report(spark, data_dir))


def report_page(
    spark: SparkSession,
    data_dir: str,
    filters: ReportFilter = MAIN_PLANT_ORDERS,
    page: int = 2,
    page_size: int = reads.DEFAULT_PAGE_SIZE,
) -> DataFrame:
    """Return one filtered page of the stored report, with the total match count on each row."""
    result = reads.read_page(
        _read_stored_report(spark, data_dir), filters, page, page_size
    )
    return result.items.select(
        "row_position",
        lit(result.page).alias("page"),
        lit(result.page_size).alias("page_size"),
        lit(result.total).cast("bigint").alias("total"),
        *gold.REPORT_COLUMNS,
    )


def report_by_key(
    spark: SparkSession, data_dir: str, business_key: str | None = None
) -> DataFrame:
    """Return a key's history, latest delivery first. Defaults to the key with the most rows."""
    report = _read_stored_report(spark, data_dir)
    if business_key is None:
        key_counts_df = report.groupBy("business_key").count()
        top_key_row = key_counts_df.orderBy(desc("count"), "business_key").first()
        if top_key_row is None:
            return reads.with_row_position(report)
        business_key = top_key_row["business_key"]
    return reads.read_key_history(report, business_key)


def report_json_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the stored report as gzipped JSON pages, and list the pages that were written."""
    folder = fresh_folder(spark, "pages")
    export.export_pages(_read_stored_report(spark, data_dir), folder, gzip=True)
    return export.read_pages(spark, folder)


def report_filter_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the matching rows for every filter combination."""
    return reads.count_by_filter_combination(demand_report(spark, data_dir))


def report_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the report's row count, distinct key count and delivery date range."""
    return reads.summarize_report(demand_report(spark, data_dir))


def report_sql_query(
    spark: SparkSession,
    data_dir: str,
    plants: Sequence[str] = ("PLNT-02", "plnt-02", "x' OR '1'='1"),
    first_day: date = date(2025, 1, 1),
) -> DataFrame:
    """Aggregate demand from `first_day` onward by running a parameterized query per plant.

    The last default plant is a SQL injection payload; as a bound parameter it matches nothing.
    """
    store = _store_with_report(spark, data_dir)
    return union_all(
        run_statement(
            store, PLANT_DEMAND_STATEMENT, {"plant": plant, "first_day": first_day}
        )
        for plant in plants
    )
