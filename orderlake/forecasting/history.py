"""Demand history prepared as model input, with one row per series."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    greatest,
    lit,
    sort_array,
    struct,
)

from orderlake.functions.amounts import total
from orderlake.functions.periods import MonthRange
from orderlake.operators.joins import lookup_join
from orderlake.plans.masters import material_groups
from orderlake.plans.silver import MATERIAL_KEY, MATERIAL_PLANT_KEY
from orderlake.sources.workspace import checkpoint


def collect_past_months() -> Column:
    """Aggregate a group's months into a sorted `past` array, bounded in size by the date range."""
    return sort_array(collect_list(struct("month", "line_count", "demand"))).alias(
        "past"
    )


@dataclass(frozen=True)
class DemandHistory:
    """Demand per series and month, for months with at least one order line.

    In `activity`, `month` is the 1-based index into `months`, `quantity` is the net quantity and
    `demand` is that quantity floored at 0. A forecast *origin* is the last month a forecast may use.
    """

    activity: DataFrame
    groups: DataFrame
    months: MonthRange

    @classmethod
    def of(cls, lines: DataFrame, mara: DataFrame, months: MonthRange) -> DemandHistory:
        """Aggregate the unique demand lines and checkpoint the result for reuse across model steps."""
        dimension_columns = [*MATERIAL_PLANT_KEY, "segment_profit_center"]
        activity = (
            lines.groupBy("business_key", months.number("delivery_date").alias("month"))
            .agg(
                count("*").alias("line_count"),
                total("quantity_base_uom").alias("quantity"),
                *(F.min(name).alias(name) for name in dimension_columns),
            )
            .withColumn("demand", greatest("quantity", lit(0)))
        )
        return cls(checkpoint(activity), material_groups(mara), months)

    def known_at(self, origin: int) -> DataFrame:
        """Return the activity from the first month of the history through `origin`."""
        return self.activity.filter(col("month").between(1, origin))

    def series_at(self, origin: int) -> DataFrame:
        """Return each series started by `origin`, with its `past` and its material group as `pool`."""
        grouped = self.known_at(origin).groupBy("business_key")
        series = grouped.agg(
            collect_past_months(), F.min("material_number").alias("material_number")
        )
        return lookup_join(series, self.groups, MATERIAL_KEY).select(
            "business_key", col("material_group").alias("pool"), "past"
        )

    def with_actuals(self, forecasts: DataFrame) -> DataFrame:
        """Join the `actual` quantity to forecasts on `business_key` and `month`, defaulting to 0."""
        actuals = self.activity.select(
            "business_key", "month", col("quantity").alias("actual")
        )
        return forecasts.join(actuals, ["business_key", "month"], "left").fillna(
            0, "actual"
        )

    def month_start(self) -> Column:
        """Return the first day of a row's `month`."""
        return self.months.start(col("month")).alias("month_start")
