"""Monthly demand time series: rolling metrics, pattern classification and outlier detection.

Order lines are aggregated by month first, so each window partition has at most one row per month
of history, regardless of how many lines the series has.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    lag,
    lead,
    lit,
    median,
    pmod,
    sequence,
    shiftright,
    when,
    year,
)

from orderlake.functions.amounts import safe_divide, total
from orderlake.functions.periods import MonthRange

SERIES_TABLE = "gold.monthly_demand"

# Thresholds from Syntetos, Boylan and Croston (2005) for the average demand interval (ADI) in months
# and the squared coefficient of variation of demand sizes.
ADI_THRESHOLD = Fraction("1.32")
CV_SQUARED_THRESHOLD = Fraction("0.49")

_HALF_BITS = 32


def series_window() -> WindowSpec:
    """Return a window partitioned by business key and ordered by month."""
    return Window.partitionBy("business_key").orderBy("month_start")


def build_monthly_series(lines: DataFrame, history: MonthRange) -> DataFrame:
    """Aggregate monthly line count and quantity per business key, zero-filling after its first month."""
    monthly_totals = (
        lines.filter(history.holds("delivery_date"))
        .groupBy("business_key", history.number("delivery_date").alias("active"))
        .agg(
            count("*").alias("line_count"), total("quantity_base_uom").alias("quantity")
        )
    )
    month_window = Window.partitionBy("business_key").orderBy("active")
    interval_end = lead("active", default=history.count + 1).over(month_window) - 1
    intervals = monthly_totals.withColumn("until", interval_end)
    return intervals.withColumn("month", explode(sequence("active", "until"))).select(
        "business_key",
        history.start(col("month")).alias("month_start"),
        *(
            when(col("month") == col("active"), col(name)).otherwise(0).alias(name)
            for name in ("line_count", "quantity")
        ),
    )


def year_comparison(series: DataFrame) -> DataFrame:
    """Compute rolling sums, year-to-date totals and year-over-year growth for each month."""
    month_window = series_window()
    ytd_window = Window.partitionBy("business_key", year("month_start")).orderBy(
        "month_start"
    )
    metrics = series.select(
        "business_key",
        "month_start",
        "quantity",
        F.sum("quantity").over(month_window.rowsBetween(-2, 0)).alias("last_3_months"),
        F.sum("quantity")
        .over(month_window.rowsBetween(-11, 0))
        .alias("last_12_months"),
        F.sum("quantity").over(ytd_window).alias("year_to_date"),
        lag("quantity", 12).over(month_window).alias("year_before"),
    )
    prior_year_qty = col("year_before")
    growth = when(
        prior_year_qty > 0,
        safe_divide(col("quantity") - prior_year_qty, prior_year_qty),
    )
    return metrics.withColumn("growth", growth)


def classify_demand_patterns(series: DataFrame) -> DataFrame:
    """Classify each series by demand frequency (ADI) and demand size variability (squared CV).

    Thresholds are compared using integer arithmetic, so boundary cases are classified correctly.
    Squared quantities can overflow 38-digit decimals, so each quantity is split into high and low bits.
    """
    demand_size = when(col("quantity") > 0, col("quantity"))
    high_bits = shiftright(demand_size, _HALF_BITS).cast("decimal(10,0)")
    low_bits = demand_size.bitwiseAND(2**_HALF_BITS - 1).cast("decimal(10,0)")
    factor_pairs = [
        (high_bits, high_bits),
        (high_bits * 2, low_bits),
        (low_bits, low_bits),
    ]
    series_stats = series.groupBy("business_key").agg(
        count("*").cast("int").alias("month_count"),
        count(demand_size).cast("int").alias("demand_months"),
        F.sum(demand_size.cast("decimal(19,0)")).alias("sizes"),
        array(
            *(count(demand_size) * F.sum(left * right) for left, right in factor_pairs)
        ).alias("squares"),
        array(*(F.sum(left) * F.sum(right) for left, right in factor_pairs)).alias(
            "squared"
        ),
    )
    month_count = col("month_count")
    demand_months = col("demand_months")
    is_frequent = (
        month_count * ADI_THRESHOLD.denominator
        < demand_months * ADI_THRESHOLD.numerator
    )
    is_stable = _exact_difference_digits(1 + CV_SQUARED_THRESHOLD)[0] < 0
    high_digit, middle_digit, low_digit = (
        digit.cast("double") for digit in _exact_difference_digits(Fraction(1))
    )
    variance_numerator = (
        high_digit * 2**_HALF_BITS + middle_digit
    ) * 2**_HALF_BITS + low_digit
    pattern = (
        when(demand_months == 0, "none")
        .when(is_frequent, when(is_stable, "smooth").otherwise("erratic"))
        .otherwise(when(is_stable, "intermittent").otherwise("lumpy"))
    )
    return series_stats.select(
        "business_key",
        "month_count",
        "demand_months",
        safe_divide(month_count, demand_months).alias("mean_interval"),
        safe_divide(variance_numerator, F.pow("sizes", 2)).alias("squared_cv"),
        pattern.alias("demand_pattern"),
    )


def _exact_difference_digits(ratio: Fraction) -> list[Column]:
    """Return `squares - ratio * squared`, scaled by `ratio.denominator`, as three base-2**32 digits.

    The two low-order digits are non-negative, so the leading digit determines the sign.
    """
    digits, carry = [], lit(0)
    for index in (2, 1, 0):
        scaled_sum_squares = col("squares")[index]
        squared_sum = col("squared")[index]
        difference = (
            scaled_sum_squares * ratio.denominator
            - squared_sum * ratio.numerator
            + carry
        )
        digits.insert(0, pmod(difference, lit(2**_HALF_BITS)) if index else difference)
        carry = ((difference - digits[0]) / 2**_HALF_BITS).cast("decimal(38,0)")
    return digits


def outlier_months(
    series: DataFrame, min_demand_months: int = 12, mad_multiplier: int = 5
) -> DataFrame:
    """Return months more than `mad_multiplier` median absolute deviations above the series median.

    Only months with positive demand are used, and a series needs at least `min_demand_months` of them.
    """
    key_window = Window.partitionBy("business_key")
    abs_deviation = F.abs(col("quantity") - col("median_quantity"))
    return (
        series.filter(col("quantity") > 0)
        .withColumn("demand_months", count("*").over(key_window))
        .filter(col("demand_months") >= min_demand_months)
        .withColumn("median_quantity", median("quantity").over(key_window))
        .withColumn("spread", median(abs_deviation).over(key_window))
        .withColumn(
            "upper_limit", col("median_quantity") + mad_multiplier * col("spread")
        )
        .filter((col("spread") > 0) & (col("quantity") > col("upper_limit")))
        .select(
            "business_key", "month_start", "quantity", "median_quantity", "upper_limit"
        )
    )
