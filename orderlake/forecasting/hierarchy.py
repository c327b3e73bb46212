"""Hierarchical forecasts reconciled across the series, segment and total levels.

Each node first gets a base forecast from its own history. A bottom-up pass averages it with the
sum of its children's forecasts, then a top-down pass scales the children to sum to their parent's
final forecast. Unlike least-squares reconciliation, scaling keeps every forecast non-negative.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, inline, lit, struct, when

from orderlake.forecasting.history import DemandHistory, collect_past_months
from orderlake.forecasting.smoothing import compute_expected_demand
from orderlake.functions.amounts import safe_divide, total
from orderlake.operators.frames import explode_records, union_all
from orderlake.operators.joins import lookup_join
from orderlake.sources.workspace import checkpoint

SERIES = "series"
SEGMENT = "segment"
TOTAL = "total"
ROOT_NODE = "all"


def forecast_hierarchy(history: DemandHistory, origin: int) -> DataFrame:
    """Return `actual` and `forecast` per `node_level`, `node` and `month` after `origin`."""
    segments = history.activity.groupBy("business_key").agg(
        F.min("segment_profit_center").alias("segment")
    )
    series = checkpoint(history.series_at(origin).join(segments, "business_key"))
    aggregate_nodes = (
        series.select("segment", inline("past"))
        .select("*", _explode_nodes(SEGMENT, TOTAL))
        .groupBy("node_level", "node", "month")
        .agg(F.sum("line_count").alias("line_count"), F.sum("demand").alias("demand"))
        .groupBy("node_level", col("node").alias("segment"))
        .agg(collect_past_months())
        .withColumn("pool", col("segment"))
    )
    nodes = union_all([series.withColumn("node_level", lit(SERIES)), aggregate_nodes])
    base_forecasts = compute_expected_demand(
        nodes.withColumn("pool", struct("node_level", "pool")), origin
    )
    reconciled = _reconcile(checkpoint(base_forecasts.drop("past", "pool")))
    return (
        history.with_actuals(reconciled)
        .select("month", "actual", "forecast", _explode_nodes(SERIES, SEGMENT, TOTAL))
        .groupBy("node_level", "node", "month")
        .agg(F.sum("actual").alias("actual"), F.sum("forecast").alias("forecast"))
    )


def _explode_nodes(*levels: str) -> Column:
    """Explode a series into one row per level, with the node it belongs to at that level."""
    node_by_level = {
        SERIES: col("business_key"),
        SEGMENT: col("segment"),
        TOTAL: ROOT_NODE,
    }
    return explode_records(
        {"node_level": level, "node": node_by_level[level]} for level in levels
    )


def _reconcile(base_forecasts: DataFrame) -> DataFrame:
    """Return series forecasts after both reconciliation passes; higher levels are their sums."""

    def sum_level(level: str) -> Column:
        return total(when(col("node_level") == level, col("expected")))

    blended_segments = (sum_level(SERIES) + sum_level(SEGMENT)) / 2
    segment_scales = base_forecasts.groupBy("segment", "month").agg(
        safe_divide(blended_segments, sum_level(SERIES)).alias("segment_scale")
    )
    total_scales = base_forecasts.groupBy("month").agg(
        safe_divide((blended_segments + sum_level(TOTAL)) / 2, blended_segments).alias(
            "total_scale"
        )
    )
    series = base_forecasts.filter(col("node_level") == SERIES)
    scaled_forecast = col("expected") * col("segment_scale") * col("total_scale")
    with_segment_scale = lookup_join(series, segment_scales, ["segment", "month"])
    return with_segment_scale.join(broadcast(total_scales), "month").select(
        "business_key",
        "segment",
        "month",
        coalesce(scaled_forecast, lit(0.0)).alias("forecast"),
    )
