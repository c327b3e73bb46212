"""Forecast consumption: net the forecast against orders already booked for the same months.

Booked orders consume forecast demand rather than add to it, so supply is planned for the larger
of the two and only the unconsumed forecast stays open. The mean forecast is used because the
point forecast is 0 for slow-moving items, which would leave them without supply.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, greatest

from orderlake.forecasting.history import DemandHistory
from orderlake.forecasting.smoothing import HORIZON

PLAN_TABLE = "gold.demand_plan"


def consume_forecast(forecasts: DataFrame, history: DemandHistory) -> DataFrame:
    """Return `forecast`, `booked`, `open_forecast` and `planned_demand` per series and future month.

    A series that has bookings but no history has a forecast of 0.
    """
    last_month = history.months.count
    bookings = history.activity.filter(
        col("month").between(last_month + 1, last_month + HORIZON)
    ).select("business_key", history.month_start(), col("demand").alias("booked"))
    join_keys = ["business_key", "month_start"]
    mean_forecasts = forecasts.select(*join_keys, col("expected").alias("forecast"))
    joined = mean_forecasts.join(bookings, join_keys, "full").fillna(
        0, ["forecast", "booked"]
    )
    planned_demand = greatest("forecast", "booked")
    return joined.select(
        *join_keys,
        "forecast",
        "booked",
        (planned_demand - col("booked")).alias("open_forecast"),
        planned_demand.alias("planned_demand"),
    )
