"""Expected demand as the product of smoothed line rate, typical line size and seasonal factor.

Most series are too sparse to estimate their own seasonality, so factors are estimated per *pool*
of similar series. They are based on order line counts, which makes them robust to outlier orders.
The typical line size is a quantile, so it is robust to outliers as well.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    explode,
    floor,
    get,
    inline,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    zeroifnull,
)

from orderlake.operators.joins import lookup_join

MONTHS_PER_YEAR = 12
HORIZON = 3

# Exponential decay factor: the weight of a month relative to the following month.
DECAY = 0.9
# Approximate line count per calendar month at which a pool's observed seasonality gets 50% weight.
SEASON_PRIOR_LINES = 10
# Line sizes are right-skewed, so their mean is closer to this quantile than to the median.
TYPICAL_LINE_QUANTILE = 2 / 3


def compute_seasonal_factors(series: DataFrame, origin: int) -> DataFrame:
    """Compute twelve `seasons` factors per `pool`: each calendar month's line count relative to average."""
    monthly_line_counts = [
        F.sum(when(col("month") % MONTHS_PER_YEAR == s, col("line_count")))
        for s in range(MONTHS_PER_YEAR)
    ]
    occurrences = [
        sum(month % MONTHS_PER_YEAR == s for month in range(1, origin + 1))
        for s in range(MONTHS_PER_YEAR)
    ]
    factors = [
        (coalesce(line_count, lit(0)) + SEASON_PRIOR_LINES)
        / (F.sum("line_count") * (num_months / origin) + SEASON_PRIOR_LINES)
        for line_count, num_months in zip(monthly_line_counts, occurrences)
    ]
    pools = series.select("pool", inline("past")).groupBy("pool")
    return pools.agg(array(*factors).alias("seasons"))


def get_seasonal_factor(month: Column) -> Column:
    """Look up a month's factor in the row's `seasons` array, defaulting to 1."""
    return coalesce(get("seasons", month % MONTHS_PER_YEAR), lit(1.0))


def compute_expected_demand(
    series: DataFrame, origin: int, num_earlier_origins: int = 0
) -> DataFrame:
    """Expand each series (with `pool` and `past`) to one row per `origin` and forecast `month`.

    `expected` is the month's mean demand and `expected_lines` its mean line count. Months before a
    series' first line count as zero, since most late-starting series are intermittent, not new.
    """
    origins = lit(list(range(max(origin - num_earlier_origins, 1), origin + 1)))

    def with_exposure(end: Column) -> Column:
        exposure = _discounted_sum(
            sequence(lit(1), end),
            end,
            lambda month: (month, get_seasonal_factor(month)),
        )
        return struct(end.alias("origin"), exposure.alias("exposure"))

    discounted_lines = _discounted_sum(
        "past", col("origin"), lambda entry: (entry["month"], entry["line_count"])
    )
    expected_lines = col("line_rate") * get_seasonal_factor(col("month"))
    exposures = transform(origins, with_exposure)
    pools = compute_seasonal_factors(series, origin).withColumn("origins", exposures)
    return (
        lookup_join(series, pools, ["pool"], nulls_match=True)
        .select("*", inline("origins"))
        .withColumns(
            {
                "line_rate": discounted_lines / col("exposure"),
                "line_size": _typical_line_demand(),
            }
        )
        .withColumn(
            "month", explode(sequence(col("origin") + 1, col("origin") + HORIZON))
        )
        .select(
            *series.columns,
            "origin",
            "month",
            (expected_lines * col("line_size")).alias("expected"),
            expected_lines.alias("expected_lines"),
        )
    )


def _typical_line_demand() -> Column:
    """Return the typical demand per line over a row's months through `origin`, or 0 if there are none."""
    observed = F.filter("past", lambda entry: entry["month"] <= col("origin"))
    line_sizes = sort_array(
        transform(observed, lambda entry: entry["demand"] / entry["line_count"])
    )
    quantile_index = floor((size(observed) - 1) * TYPICAL_LINE_QUANTILE).cast("int")
    return zeroifnull(get(line_sizes, quantile_index))


def _discounted_sum(
    items: Column | str, end: Column, extract: Callable[[Column], tuple[Column, Column]]
) -> Column:
    """Sum an array's amounts through month `end`, discounting each exponentially by its age.

    `extract` returns an item's month and amount.
    """

    def accumulate(acc: Column, item: Column) -> Column:
        month, amount = extract(item)
        return when(month <= end, acc + F.pow(DECAY, end - month) * amount).otherwise(
            acc
        )

    return aggregate(items, lit(0.0), accumulate)
