"""Operational summaries of a refresh, read from the table store."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, substring_index

from orderlake.functions.amounts import total
from orderlake.jobs.progress import Progress
from orderlake.jobs.refresh import STAGES, Stage
from orderlake.operators.frames import create_literal_df, row_counts, union_all
from orderlake.plans.gold import REPORT_TABLE
from orderlake.quality.log import LOG_TABLE, tallies
from orderlake.quality.profile import profile_columns
from orderlake.serving.names import catalog_name
from orderlake.settings import RunContext
from orderlake.sources.extracts import EXTRACTS
from orderlake.sources.store import TableStore


def summarize_tables(
    store: TableStore, run: RunContext, stages: Sequence[Stage] = STAGES
) -> DataFrame:
    """Return the row count and the run's quality check totals for each table in the stages."""
    table_dfs = {table: store.read(table) for stage in stages for table in stage.tables}
    checks_df = store.read(LOG_TABLE).filter(
        (col("run_id") == run.run_id) & col("table_name").isin(*table_dfs)
    )
    return (
        union_all(
            [
                row_counts(table_dfs),
                checks_df.select("table_name", "status", "fail_count"),
            ]
        )
        .groupBy("table_name", lit(run.run_id).alias("run_id"))
        .agg(F.sum("row_count").alias("row_count"), *tallies())
    )


def summarize_stages(store: TableStore, run: RunContext) -> DataFrame:
    """Return attempt, row and quality check counts for each stage of a completed run."""
    attempts = {
        stage: Progress(store.folder, run).attempts(stage.name) for stage in STAGES
    }
    table_stages = [
        {"table_name": table, "stage": stage.name, "attempts": attempts[stage]}
        for stage in STAGES
        for table in stage.tables
    ]
    return (
        summarize_tables(store, run)
        .join(create_literal_df(store.spark, table_stages), "table_name")
        .groupBy("stage", col("attempts").cast("int").alias("attempts"))
        .agg(
            F.sum("row_count").alias("stored_rows"),
            F.sum(col("pass_count") + col("warn_count")).alias("logged_checks"),
            F.sum("fail_total").alias("fail_total"),
        )
    )


def summarize_stage_outcomes(store: TableStore, run: RunContext) -> DataFrame:
    """Return each stage's outcome and current row and check counts, even if the run failed."""
    progress = Progress(store.folder, run)
    outcomes = [
        {
            "stage": stage.name,
            "status": progress.status(stage.name),
            "attempts": progress.attempts(stage.name),
            "timeouts": progress.timeouts(stage.name),
        }
        for stage in STAGES
    ]
    metric_dfs = [
        create_literal_df(
            store.spark, [row | {"rows": 0, "checks": 0} for row in outcomes]
        )
    ]
    stage_name = substring_index("table_name", ".", 1).alias("stage")
    if existing_tables := [
        table for stage in STAGES for table in stage.tables if store.exists(table)
    ]:
        counts_df = row_counts({table: store.read(table) for table in existing_tables})
        metric_dfs.append(counts_df.select(stage_name, col("row_count").alias("rows")))
    if store.exists(LOG_TABLE):
        checks_df = store.read(LOG_TABLE).filter(col("run_id") == run.run_id)
        metric_dfs.append(checks_df.select(stage_name, lit(1).alias("checks")))
    return (
        union_all(metric_dfs)
        .groupBy(lit(run.run_id).alias("run_id"), "stage")
        .agg(
            F.max("status").alias("status"),
            *(F.max(name).cast("int").alias(name) for name in ("attempts", "timeouts")),
            F.sum("rows").alias("stored_rows"),
            F.sum("checks").alias("logged_checks"),
        )
    )


def summarize_catalog_tables(spark: SparkSession, tables: Sequence[str]) -> DataFrame:
    """Return each table's row count and the report's total quantity, read through the catalog."""

    def summarize_table(table: str) -> DataFrame:
        quantity = total("quantity_base_uom") if table == REPORT_TABLE else lit(None)
        return spark.table(catalog_name(table)).agg(
            lit(catalog_name(table)).alias("table_name"),
            count("*").alias("row_count"),
            quantity.cast("bigint").alias("quantity"),
        )

    return union_all(map(summarize_table, tables))


def profile_landed_columns(store: TableStore) -> DataFrame:
    """Return row count, null count and total length per bronze column for source reconciliation."""
    bronze_tables = {
        f"bronze.{name}": store.layer("bronze")[name].select(*extract.columns)
        for name, extract in EXTRACTS.items()
    }
    return profile_columns(bronze_tables, ["row_count", "null_count", "total_length"])


def summarize_published_scope(store: TableStore) -> DataFrame:
    """Summarize the report by plant, order type and segment, with the quality log's row count."""
    return (
        store.read(REPORT_TABLE)
        .groupBy("plant", "order_type", "segment_profit_center")
        .agg(
            count("*").alias("line_count"), total("quantity_base_uom").alias("quantity")
        )
        .withColumn("logged_checks", lit(store.read(LOG_TABLE).count()).cast("bigint"))
    )
