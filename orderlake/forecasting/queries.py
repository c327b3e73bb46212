"""Forecast queries over Parquet extracts. Forecasts that include actuals hold out the last quarter."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from orderlake.analytics.series import build_monthly_series
from orderlake.forecasting import classic, model, order_models, seasons
from orderlake.forecasting.consumption import consume_forecast
from orderlake.forecasting.hierarchy import forecast_hierarchy
from orderlake.forecasting.history import DemandHistory
from orderlake.forecasting.new_series import forecast_new_series
from orderlake.forecasting.smoothing import HORIZON
from orderlake.operators.joins import anti_join
from orderlake.plans.queries import material_plant_attributes, unique_demand_lines
from orderlake.plans.silver import MATERIAL_PLANT_KEY
from orderlake.settings import DEFAULT_RUN, RunContext
from orderlake.sources.delivery import ParquetDelivery
from orderlake.sources.store import TableStore


def _build_series(spark: SparkSession, data_dir: str, run: RunContext) -> DataFrame:
    return build_monthly_series(unique_demand_lines(spark, data_dir, run), run.history)


def _build_history(
    spark: SparkSession, data_dir: str, run: RunContext
) -> DemandHistory:
    mara = ParquetDelivery(spark, data_dir)["mara"]
    return DemandHistory.of(
        unique_demand_lines(spark, data_dir, run), mara, run.history
    )


def intermittent_demand_forecast(
    spark: SparkSession, data_dir: str, run: RunContext = DEFAULT_RUN
) -> DataFrame:
    """Forecast each series' monthly demand rate using Croston's method for intermittent demand."""
    return classic.forecast_croston(_build_series(spark, data_dir, run), run.history)


def baseline_forecast_accuracy(
    spark: SparkSession, data_dir: str, run: RunContext = DEFAULT_RUN
) -> DataFrame:
    """Compute the per-series error of three naive baseline forecasts over last year's months."""
    return classic.evaluate_baselines(
        _build_series(spark, data_dir, run), run.last_year
    )


def demand_forecast(
    spark: SparkSession, data_dir: str, run: RunContext = DEFAULT_RUN
) -> DataFrame:
    """Write and return each series' forecasts and actuals for the holdout months."""
    backtest_df = model.backtest(_build_history(spark, data_dir, run)).drop(
        "upper_forecast"
    )
    return TableStore.scratch(spark).replace(model.BACKTEST_TABLE, backtest_df)


def demand_upper_forecast(
    spark: SparkSession, data_dir: str, run: RunContext = DEFAULT_RUN
) -> DataFrame:
    """Return the 90th-percentile demand forecast for the holdout months."""
    return model.backtest(_build_history(spark, data_dir, run)).drop("forecast")


def demand_outlook(
    spark: SparkSession, data_dir: str, run: RunContext = DEFAULT_RUN
) -> DataFrame:
    """Write and return the mean, point and upper forecast for the months after the history."""
    forecasts = model.forecast_demand(_build_history(spark, data_dir, run))
    return TableStore.scratch(spark).replace(model.FORECAST_TABLE, forecasts)


def demand_plan(
    spark: SparkSession, data_dir: str, run: RunContext = DEFAULT_RUN
) -> DataFrame:
    """Return the demand plan for the coming months: booked orders plus the unconsumed forecast."""
    history = _build_history(spark, data_dir, run)
    return consume_forecast(model.forecast_demand(history), history)


def coherent_forecast_hierarchy(
    spark: SparkSession, data_dir: str, run: RunContext = DEFAULT_RUN
) -> DataFrame:
    """Return coherent holdout forecasts: series sum to their segments, and segments to the total."""
    history = _build_history(spark, data_dir, run)
    forecasts = forecast_hierarchy(history, run.history.count - HORIZON)
    return forecasts.select(
        "node_level", "node", history.month_start(), "actual", "forecast"
    )


def new_series_forecast(
    spark: SparkSession, data_dir: str, run: RunContext = DEFAULT_RUN
) -> DataFrame:
    """Forecast the coming months' demand for listed material-plant pairs that have no orders."""
    history = _build_history(spark, data_dir, run)
    attributes = material_plant_attributes(spark, data_dir, run)
    forecasts = forecast_new_series(history, attributes, run.scope, run.history.count)
    return anti_join(forecasts, history.activity, MATERIAL_PLANT_KEY).select(
        "business_key",
        *MATERIAL_PLANT_KEY,
        history.month_start(),
        "basis",
        "peer_demand",
        "forecast",
    )


def seasonal_profile_clusters(
    spark: SparkSession, data_dir: str, run: RunContext = DEFAULT_RUN
) -> DataFrame:
    """Group series into four clusters by seasonal demand profile."""
    return seasons.cluster_profiles(
        seasons.build_seasonal_profiles(_build_series(spark, data_dir, run))
    )


def item_rejection_risk(
    spark: SparkSession, data_dir: str, run: RunContext = DEFAULT_RUN
) -> DataFrame:
    """Return the rejection risk and actual outcome of items ordered since the start of last year."""
    risks = order_models.predict_rejection_risk(
        ParquetDelivery(spark, data_dir), date(run.last_year, 1, 1)
    )
    return risks.withColumnsRenamed({"order_number": "vbeln", "order_item": "posnr"})


def delivery_lead_time_estimate(
    spark: SparkSession, data_dir: str, run: RunContext = DEFAULT_RUN
) -> DataFrame:
    """Return estimated and actual days to delivery for lines ordered since the start of last year."""
    tables = ParquetDelivery(spark, data_dir)
    return order_models.predict_lead_times(tables, date(run.last_year, 1, 1))
