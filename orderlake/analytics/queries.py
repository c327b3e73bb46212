"""Demand planning queries over a directory of Parquet extracts, as of a given run date."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from orderlake.analytics import (
    baskets,
    coverage,
    deliveries,
    prices,
    returns,
    series,
    successors,
)
from orderlake.plans import masters, silver
from orderlake.plans.queries import demand_report, unique_demand_lines
from orderlake.settings import DEFAULT_RUN, RunContext
from orderlake.sources.delivery import ParquetDelivery
from orderlake.sources.store import TableStore


def _build_series(spark: SparkSession, data_dir: str, run: RunContext) -> DataFrame:
    return series.build_monthly_series(
        unique_demand_lines(spark, data_dir, run), run.history
    )


def monthly_demand_series(
    spark: SparkSession, data_dir: str, run: RunContext = DEFAULT_RUN
) -> DataFrame:
    """Write and return the gap-filled monthly demand series for each business key."""
    return TableStore.scratch(spark).replace(
        series.SERIES_TABLE, _build_series(spark, data_dir, run)
    )


def demand_year_comparison(
    spark: SparkSession, data_dir: str, run: RunContext = DEFAULT_RUN
) -> DataFrame:
    """Return monthly demand per series with rolling, year-to-date and year-over-year metrics."""
    return series.year_comparison(_build_series(spark, data_dir, run))


def demand_pattern_classes(
    spark: SparkSession, data_dir: str, run: RunContext = DEFAULT_RUN
) -> DataFrame:
    """Classify each series as smooth, erratic, intermittent or lumpy."""
    return series.classify_demand_patterns(_build_series(spark, data_dir, run))


def demand_outlier_months(
    spark: SparkSession, data_dir: str, run: RunContext = DEFAULT_RUN
) -> DataFrame:
    """Return demand spikes in each series, with the level to cap them at for forecasting."""
    return series.outlier_months(_build_series(spark, data_dir, run))


def weekly_scheduled_demand(
    spark: SparkSession, data_dir: str, run: RunContext = DEFAULT_RUN
) -> DataFrame:
    """Return demand per series and week, using all of an item's schedule lines, not just the first."""
    tables = ParquetDelivery(spark, data_dir)
    lines = unique_demand_lines(spark, data_dir, run)
    uom_ratios = masters.unique_ratios(silver.uom_conversion(tables))
    return deliveries.weekly_demand(lines, tables["vbep"], uom_ratios)


def open_order_book(
    spark: SparkSession, data_dir: str, run: RunContext = DEFAULT_RUN
) -> DataFrame:
    """Return open demand (ordered but not yet due) per series at each month end."""
    headers = ParquetDelivery(spark, data_dir)["vbak"]
    return deliveries.order_book(
        unique_demand_lines(spark, data_dir, run), headers, run.history
    )


def return_rates(
    spark: SparkSession, data_dir: str, run: RunContext = DEFAULT_RUN
) -> DataFrame:
    """Compute yearly return rates per series, showing how much demand overstates consumption."""
    scope = replace(
        run.scope, order_types=run.scope.order_types + returns.RETURN_ORDER_TYPES
    )
    lines = unique_demand_lines(spark, data_dir, replace(run, scope=scope))
    return returns.compute_yearly_return_rates(lines, run.history)


def materials_ordered_together(
    spark: SparkSession,
    data_dir: str,
    run: RunContext = DEFAULT_RUN,
    min_shared_orders: int = baskets.MIN_SHARED_ORDERS,
) -> DataFrame:
    """Return material pairs that co-occur in orders more often than expected by chance."""
    return baskets.ordered_together(
        unique_demand_lines(spark, data_dir, run), min_shared_orders
    )


def price_elasticity(
    spark: SparkSession, data_dir: str, run: RunContext = DEFAULT_RUN
) -> DataFrame:
    """Estimate the price elasticity of demand for each material group."""
    tables = ParquetDelivery(spark, data_dir)
    material_groups = masters.material_groups(tables["mara"])
    return prices.estimate_price_elasticities(
        silver.orders(tables), material_groups, run.scope.order_types
    )


def confirmation_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of fully confirmed schedule lines per plant and month, to show supply shortfalls."""
    tables = ParquetDelivery(spark, data_dir)
    return deliveries.compute_confirmation_rates(tables["vbap"], tables["vbep"])


def approx_lead_time_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 95th percentiles of order lead time in days."""
    return deliveries.estimate_lead_time_quantiles(
        silver.orders(ParquetDelivery(spark, data_dir))
    )


def material_successor_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final successor of each material at each plant."""
    return successors.resolve_successor_chains(
        ParquetDelivery(spark, data_dir).whole("marc")
    )


def successor_demand_history(
    spark: SparkSession, data_dir: str, run: RunContext = DEFAULT_RUN
) -> DataFrame:
    """Return monthly demand with the history of superseded materials rolled up to their successors."""
    lines = unique_demand_lines(spark, data_dir, run)
    chains = material_successor_chains(spark, data_dir)
    return successors.roll_up_demand_to_successors(lines, chains, run.history)


def approx_report_coverage(
    spark: SparkSession, data_dir: str, run: RunContext = DEFAULT_RUN
) -> DataFrame:
    """Estimate distinct counts of series, customers and orders in the report, by plant and year."""
    return coverage.estimate_report_coverage(demand_report(spark, data_dir, run))


def approx_dominant_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customer, material and order keys that each account for at least 1% of their extract."""
    return coverage.find_skewed_keys(ParquetDelivery(spark, data_dir))
