from collections import Counter
from datetime import date

import pytest

from orderlake.analytics import queries, series
from orderlake.plans.sql import DEMAND_REPORT_SQL, SILVER_ORDERS_SQL
from tests.compare import connect_duckdb, collect_sorted
from tests.deliveries import read_table


@pytest.fixture
def as_series(spark):
    def build_series(**quantities_by_key):
        rows = [
            (key, date(2023 + index // 12, index % 12 + 1, 1), quantity)
            for key, monthly_quantities in quantities_by_key.items()
            for index, quantity in enumerate(monthly_quantities)
        ]
        return spark.createDataFrame(
            rows, "business_key string, month_start date, quantity bigint"
        )

    return build_series


def test_demand_pattern_thresholds_are_exact_and_overflow_safe(as_series):
    series_df = as_series(
        on_variation_limit=[3, 17],
        on_interval_limit=[5] * 25 + [0] * 8,
        under_both=[4, 16],
        returns_only=[-3, 0],
        huge=[9 * 10**18, 1, 0] * 12,
        huge_and_equal=[9 * 10**18] * 36,
        huge_on_limit=[3 * 10**17, 17 * 10**17],
        huge_under_limit=[3 * 10**17 + 1, 17 * 10**17],
        nearly_huge=[2_700_000_000_000_000] * 36,
    )
    assert dict(
        collect_sorted(
            series.classify_demand_patterns(series_df), "business_key", "demand_pattern"
        )
    ) == {
        "on_variation_limit": "erratic",
        "on_interval_limit": "intermittent",
        "under_both": "smooth",
        "returns_only": "none",
        "huge": "lumpy",
        "huge_and_equal": "smooth",
        "huge_on_limit": "erratic",
        "huge_under_limit": "smooth",
        "nearly_huge": "smooth",
    }


def test_only_months_strictly_above_threshold_are_outliers(as_series):
    series_df = as_series(
        peaked=[9, 10, 11] * 4 + [15, 16, 0],
        flat=[10] * 12 + [99],
        short=[9, 10, 11, 99],
    )
    assert collect_sorted(series.outlier_months(series_df)) == [
        ("peaked", date(2024, 2, 1), 16, 10.0, 15.0)
    ]


def test_approx_coverage_is_within_tolerance(spark, medium_dir):
    connection = connect_duckdb(medium_dir)
    exact_counts = connection.sql(f"""
        SELECT plant, year(delivery_date) AS delivery_year, count(*), count(DISTINCT business_key),
               count(DISTINCT customer_number), count(DISTINCT order_number)
        FROM ({DEMAND_REPORT_SQL}) GROUP BY CUBE (plant, delivery_year)
    """).fetchall()
    estimates = queries.approx_report_coverage(spark, medium_dir)
    actual = {row[:3]: row[3:] for row in estimates.collect()}
    assert actual == {
        row[:3]: pytest.approx(row[3:], rel=0.05, abs=2) for row in exact_counts
    }


def test_lead_time_quantiles_are_within_rank_tolerance(spark, medium_dir):
    connection = connect_duckdb(medium_dir)
    groups = connection.sql(f"""
        SELECT plant, order_type, list(days)
        FROM (SELECT *, delivery_date - order_date AS days FROM ({SILVER_ORDERS_SQL}))
        WHERE plant IS NOT NULL AND order_type IS NOT NULL AND days IS NOT NULL GROUP BY ALL
    """).fetchall()
    estimates = queries.approx_lead_time_quantiles(spark, medium_dir)
    actual = {row[:2]: row[2:] for row in estimates.collect()}
    assert len(actual) == len(groups)
    for plant, order_type, lead_times in groups:
        count, *estimates = actual[plant, order_type]
        assert count == len(lead_times)
        for quantile, estimate in zip((0.5, 0.9, 0.95), estimates):
            assert estimate in lead_times
            assert (
                sum(days < estimate for days in lead_times) / count <= quantile + 0.01
            )
            assert (
                sum(days <= estimate for days in lead_times) / count >= quantile - 0.01
            )


def test_dominant_keys_occur_in_at_least_one_percent_of_rows(spark, medium_dir):
    expected = []
    for source in ("vbak.kunnr", "vbap.matnr", "vbep.vbeln"):
        table, column = source.split(".")
        counts = Counter(
            row[column] for row in read_table(medium_dir, table) if row[column]
        )
        total = counts.total()
        expected += [
            (source, key, n, total) for key, n in counts.items() if n * 100 >= total
        ]
    assert collect_sorted(queries.approx_dominant_keys(spark, medium_dir)) == sorted(
        expected
    )


@pytest.mark.parametrize(
    "query", [queries.approx_report_coverage, queries.approx_dominant_keys]
)
def test_approx_queries_return_no_rows_for_empty_input(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []
