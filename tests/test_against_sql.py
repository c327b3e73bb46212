"""Tests that every query with a SQL equivalent matches DuckDB's result on dirty input data."""

import pytest

from orderlake.analytics import sql as analytics
from orderlake.catalog import discover_queries
from orderlake.changes import sql as changes
from orderlake.forecasting import sql as forecasting
from orderlake.masking import sql as masking
from orderlake.plans import sql as plans
from orderlake.plans import steps_sql as plan_steps
from orderlake.quality import sql as quality
from orderlake.quality import steps_sql as quality_steps
from orderlake.serving import sql as serving
from orderlake.sources import sql as sources
from orderlake.streaming import sql as streaming
from tests.compare import assert_matches_sql

QUERIES = discover_queries()

# Most reference SQL statements are named after their query.
STATEMENTS = {
    name: getattr(module, f"{name.upper()}_SQL")
    for name in QUERIES
    for module in (
        analytics,
        changes,
        forecasting,
        masking,
        plans,
        plan_steps,
        quality,
        quality_steps,
        serving,
        sources,
    )
    if hasattr(module, f"{name.upper()}_SQL")
} | {
    "validated_report": plans.DEMAND_REPORT_SQL,
    "replaced_headers": sources.DECLARED_HEADERS_SQL,
    "report_sql_query": serving.PLANT_DEMAND_SQL,
    "item_changes_merge": changes.MERGED_ITEMS_SQL,
    "report_incremental_update": changes.UPDATED_REPORT_SQL,
    "stream_item_upsert": streaming.LATEST_ITEM_STATES_SQL,
    "stream_order_line_join": plans.SILVER_ORDERS_SQL,
    "stream_monthly_demand": streaming.MONTHLY_TOTALS_SQL,
    "stream_demand_corrections": streaming.DEMAND_CORRECTIONS_SQL,
    "stream_quality_windows": streaming.HOURLY_CHECKS_SQL,
    "intermittent_demand_forecast": forecasting.CROSTON_FORECAST_SQL,
}

# These queries must return rows even for empty input, or read their data eagerly when built.
EMPTY_INPUT_QUERIES = """
    silver_refresh gold_demand_report report_page report_by_key report_filter_totals report_summary
    report_sql_query bronze_key_checks custom_rule_checks quality_log_history unreadable_value_audit
    orphan_reference_audit report_loss_funnel pseudonym_dictionary_extend masking_manifest
    masked_order_export valued_pairs item_changes_merge item_version_history
    report_incremental_update stream_order_line_join stream_monthly_demand
    stream_demand_corrections stream_quality_windows abc_value_classes demand_value_rollup
    material_successor_chains
""".split()


@pytest.mark.parametrize("name", STATEMENTS)
def test_matches_sql_on_dirty_data(spark, rough_dir, many_partitions, name):
    assert_matches_sql(QUERIES[name](spark, rough_dir), STATEMENTS[name], rough_dir)


@pytest.mark.parametrize(
    "name", ["demand_report", "unique_demand_lines", "demand_outlier_months"]
)
def test_matches_sql_without_ansi_mode_aqe_or_auto_broadcast(
    spark, medium_dir, configure, name
):
    configure(
        {
            "spark.sql.ansi.enabled": "false",
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    assert_matches_sql(QUERIES[name](spark, medium_dir), STATEMENTS[name], medium_dir)
