"""Classical forecasting methods that need no training, used as model baselines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    lag,
    lit,
    sort_array,
    struct,
    when,
)

from orderlake.analytics.series import series_window
from orderlake.forecasting.smoothing import MONTHS_PER_YEAR
from orderlake.functions.amounts import safe_divide
from orderlake.functions.periods import MonthRange
from orderlake.operators.frames import explode_records


def forecast_croston(
    series: DataFrame, history: MonthRange, alpha: float = 0.1
) -> DataFrame:
    """Forecast with Croston's method (1972): smoothed demand size / smoothed interval in months."""

    def update_state(state: Column, demand: Column) -> Column:
        def smooth(name: str, observed: Column) -> Column:
            smoothed = (1 - alpha) * state[name] + alpha * observed
            return coalesce(smoothed, observed).alias(name)

        return struct(
            smooth("demand_size", demand["quantity"]),
            smooth("demand_interval", demand["month"] - state["month"]),
            demand["month"].alias("month"),
        )

    demand = struct(history.number("month_start").alias("month"), "quantity")
    demands = sort_array(collect_list(when(col("quantity") > 0, demand)))
    initial_state = expr("struct(NULL, NULL, 0)").cast(
        "struct<demand_size: double, demand_interval: double, month: int>"
    )
    rate = coalesce(col("demand_size") / col("demand_interval"), lit(0.0))
    return (
        series.groupBy("business_key")
        .agg(aggregate(demands, initial_state, update_state).alias("state"))
        .select("business_key", "state.demand_size", "state.demand_interval")
        .withColumn("forecast", rate)
    )


def evaluate_baselines(series: DataFrame, year: int) -> DataFrame:
    """Score three naive forecasts per series on the months of `year` that have a year of history.

    Forecasts are scaled by 12 so that the errors are summed as integers.
    """
    window = series_window()
    scaled_forecasts = {
        "last_month": lag("quantity").over(window) * MONTHS_PER_YEAR,
        "last_year": lag("quantity", MONTHS_PER_YEAR).over(window) * MONTHS_PER_YEAR,
        "mean_12": F.sum("quantity").over(window.rowsBetween(-MONTHS_PER_YEAR, -1)),
    }
    error = F.abs(col("twelfths") - col("quantity") * MONTHS_PER_YEAR).cast(
        "decimal(20,0)"
    )
    return (
        series.withColumns(scaled_forecasts)
        .filter((F.year("month_start") == year) & col("last_year").isNotNull())
        .select(
            "*",
            explode_records(
                {"method": name, "twelfths": col(name)} for name in scaled_forecasts
            ),
        )
        .groupBy("business_key", "method")
        .agg(
            count("*").cast("int").alias("test_months"),
            F.sum("quantity").alias("actual_total"),
            safe_divide(F.sum(error), lit(MONTHS_PER_YEAR)).alias("absolute_error"),
            safe_divide(F.sum(error), F.sum(F.abs("quantity")) * MONTHS_PER_YEAR).alias(
                "relative_error"
            ),
        )
    )
