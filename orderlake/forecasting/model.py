"""Point and upper forecasts for all series, calibrated on the model's historical errors.

The spread of demand around its expected value depends mostly on order frequency: an intermittent
series is 0 in most months and many times its mean in the others. The model therefore backtests
expected demand over the last year, buckets series into bands by expected line count, and estimates
quantiles of the actual-to-expected ratio per band. Sparse bands are shrunk toward the pooled
quantiles, which are in turn shrunk toward an exponential prior that assumes only the mean.

The upper forecast is a fixed quantile. For the point forecast the median would minimize absolute
error, but intermittent series have a median of 0, so the medians miss half the total volume. For a
given total, error is minimized by using the same quantile for all series; the model selects the
one that comes closest to `VOLUME_SHARE` of the expected total.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    floor,
    get,
    greatest,
    least,
    lit,
    log1p,
    log2,
    try_divide,
    when,
)

from orderlake.forecasting.history import DemandHistory
from orderlake.forecasting.smoothing import HORIZON, compute_expected_demand
from orderlake.sources.workspace import checkpoint

BACKTEST_TABLE = "gold.demand_backtest"
FORECAST_TABLE = "gold.demand_outlook"

CALIBRATION_ORIGINS = 12
UPPER_QUANTILE = 0.9
VOLUME_SHARE = 0.95

# Bands double in width, from at most one line in eight months to eight or more lines per month.
_LOWEST_BAND, _BANDS = -4, 8
_QUANTILES = np.linspace(0.5, UPPER_QUANTILE, 41)
# Bins per unit in the log-scale ratio histogram. This limits each band to a few thousand bins,
# however large the ratios get, and the counts are independent of partitioning and row order.
_RATIO_BINS = 200
# With this many distinct ratios, a band's empirical quantiles get about two thirds of the weight.
_SHRINKAGE_SCALE = 10


def forecast_demand(history: DemandHistory) -> DataFrame:
    """Return each series' mean, point and upper forecast for the months after the history."""
    origin = history.months.count
    return forecast_series(history.series_at(origin), origin).select(
        "business_key", history.month_start(), "expected", "forecast", "upper_forecast"
    )


def backtest(history: DemandHistory) -> DataFrame:
    """Hold out the last `HORIZON` months and return their point and upper forecasts with actuals."""
    origin = history.months.count - HORIZON
    return history.with_actuals(
        forecast_series(history.series_at(origin), origin)
    ).select(
        "business_key", history.month_start(), "actual", "forecast", "upper_forecast"
    )


def forecast_series(series: DataFrame, origin: int) -> DataFrame:
    """Return `expected`, `forecast` and `upper_forecast` per series and `month` after `origin`."""
    actual = get(F.filter("past", lambda entry: entry["month"] == col("month")), 0)[
        "demand"
    ]
    ratio = try_divide(coalesce(actual, lit(0)), "expected")
    band = floor(log2("expected_lines")).cast("int") - _LOWEST_BAND
    predictions = checkpoint(
        compute_expected_demand(series, origin, CALIBRATION_ORIGINS)
        .filter((col("month") <= origin) | (col("origin") == origin))
        .select(
            "business_key",
            "month",
            "expected",
            least(greatest(band, lit(0)), lit(_BANDS - 1)).alias("band"),
            F.round(log1p(ratio) * _RATIO_BINS).cast("int").alias("step"),
        )
    )
    is_future = col("month") > origin
    point_multipliers, upper_multipliers = _calibrate_multipliers(
        predictions, is_future
    )
    return predictions.filter(is_future).select(
        "business_key",
        "month",
        "expected",
        (col("expected") * get(lit(point_multipliers), col("band"))).alias("forecast"),
        (col("expected") * get(lit(upper_multipliers), col("band"))).alias(
            "upper_forecast"
        ),
    )


def _calibrate_multipliers(
    predictions: DataFrame, is_future: Column
) -> tuple[list[float], list[float]]:
    """Return the per-band multipliers that scale expected demand to point and upper forecasts."""
    bin_stats = predictions.groupBy(
        "band", when(~is_future, col("step")).alias("step")
    ).agg(
        count("*").alias("cases"),
        # Sum as decimal so the result does not depend on row order.
        F.sum(
            when(is_future, col("expected")).otherwise(0).cast("decimal(28,3)")
        ).alias("volume"),
    )
    histograms = [Counter() for _ in range(_BANDS)]
    volumes = np.zeros(_BANDS)
    for row in bin_stats.collect():
        volumes[row.band] += float(row.volume)
        if row.step is not None:
            histograms[row.band][row.step] = row.cases
    pooled = _estimate_smoothed_quantiles(
        sum(histograms, Counter()), prior=-np.log1p(-_QUANTILES)
    )
    quantiles = np.array(
        [
            _estimate_smoothed_quantiles(histogram, prior=pooled)
            for histogram in histograms
        ]
    )
    best_index = np.abs(volumes @ quantiles - VOLUME_SHARE * volumes.sum()).argmin()
    return quantiles[:, best_index].tolist(), quantiles[:, -1].tolist()


def _estimate_smoothed_quantiles(histogram: Counter, prior: np.ndarray) -> np.ndarray:
    """Estimate quantiles from a ratio histogram, shrinking toward `prior` when data is sparse.

    Shrinkage depends on the number of non-empty bins, so duplicating a series does not reduce it.
    """
    if not histogram:
        return prior
    bins, counts = np.array(sorted(histogram.items())).T
    empirical = np.expm1(
        bins[np.searchsorted(np.cumsum(counts) / counts.sum(), _QUANTILES)]
        / _RATIO_BINS
    )
    return empirical + (prior - empirical) * np.exp(-len(histogram) / _SHRINKAGE_SCALE)
