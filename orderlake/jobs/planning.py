"""Build the planning tables from a single scan of the published report."""

from __future__ import annotations

from pyspark.sql import DataFrame

from orderlake.analytics import baskets, deliveries, prices, series, value
from orderlake.forecasting import classic, model
from orderlake.forecasting.consumption import PLAN_TABLE, consume_forecast
from orderlake.forecasting.history import DemandHistory
from orderlake.jobs.lease import exclusive
from orderlake.plans import gold, silver
from orderlake.plans.lines import unique_lines
from orderlake.plans.masters import unique_ratios
from orderlake.serving.names import publish_names
from orderlake.session import map_concurrently
from orderlake.settings import RunContext
from orderlake.sources.store import TableStore

LINES_TABLE = "gold.demand_lines"


def publish_planning_tables(store: TableStore, run: RunContext) -> None:
    """Write and register the deduplicated report lines, monthly series, analytics and forecasts."""
    with exclusive(store, f"planning {run.run_id}") as store:
        lines_df = store.replace(
            LINES_TABLE, unique_lines(gold.read_published_report(store))
        )
        monthly_df = store.replace(
            series.SERIES_TABLE, series.build_monthly_series(lines_df, run.history)
        )
        tables = _build_line_tables(store, lines_df, run) | _build_series_tables(
            monthly_df, run
        )
        map_concurrently(
            store.spark, lambda table: store.replace(table, tables[table]), tables
        )
        publish_names(store, [LINES_TABLE, series.SERIES_TABLE, *tables])


def _build_line_tables(
    store: TableStore, lines_df: DataFrame, run: RunContext
) -> dict[str, DataFrame]:
    bronze_tables = store.layer("bronze")
    ratios_df = unique_ratios(store.read("silver.uom_conversion"))
    versions_df = silver.profit_center_versions(bronze_tables)
    history = DemandHistory.of(lines_df, bronze_tables["mara"], run.history)
    forecast_df = model.forecast_demand(history)
    return {
        "gold.weekly_demand": deliveries.weekly_demand(
            lines_df, bronze_tables["vbep"], ratios_df
        ),
        "gold.order_book": deliveries.order_book(
            lines_df, bronze_tables["vbak"], run.history
        ),
        "gold.value_rollup": value.value_rollup(lines_df),
        "gold.value_by_historic_org": value.by_historic_org(lines_df, versions_df),
        "gold.abc_classes": value.abc_classes(lines_df, run.last_year),
        "gold.top_customers": value.top_customers(lines_df, run.last_year),
        "gold.ordered_together": baskets.ordered_together(lines_df),
        "gold.price_elasticity": prices.estimate_price_elasticities(
            store.read("silver.orders"), history.groups, run.scope.order_types
        ),
        model.FORECAST_TABLE: forecast_df,
        PLAN_TABLE: consume_forecast(forecast_df, history),
    }


def _build_series_tables(
    monthly_df: DataFrame, run: RunContext
) -> dict[str, DataFrame]:
    return {
        "gold.year_comparison": series.year_comparison(monthly_df),
        "gold.demand_patterns": series.classify_demand_patterns(monthly_df),
        "gold.outlier_months": series.outlier_months(monthly_df),
        "gold.demand_rates": classic.forecast_croston(monthly_df, run.history),
    }
