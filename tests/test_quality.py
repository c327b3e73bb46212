import logging
from collections import Counter

import pytest
from pyspark.sql.functions import col

from orderlake.quality import queries
from orderlake.quality.rules import Rule, UniqueRule, evaluate_rules, not_null, positive
from orderlake.sources.extracts import EXTRACTS
from tests.compare import collect_sorted
from tests.deliveries import SCHEMAS, item, make_single_order_delivery, read_table


@pytest.fixture
def prices(spark):
    rows = [("a", None), ("a", None), (" ", 0), ("", -1), (None, 2)]
    return spark.createDataFrame(rows, "name string, price int")


def test_rules_count_failures_and_null_results_pass_by_default(prices):
    rules = [
        not_null("name"),
        positive("price", allow_zero=True),
        UniqueRule(["name", "price"]),
        Rule("cheap", "price < 5"),
        Rule("surely cheap", col("price") < 5, null_fails=True),
    ]
    assert collect_sorted(
        evaluate_rules(prices, rules), "check_name", "status", "fail_count"
    ) == [
        ("cheap", "PASS", 0),
        ("not_null:name", "WARN", 2),
        ("positive:price", "WARN", 1),
        ("surely cheap", "WARN", 2),
        ("unique:name,price", "WARN", 1),
    ]


def test_failed_order_lines_match_check_failure_counts(spark, rough_dir):
    failed_rows = collect_sorted(
        queries.failed_order_lines(spark, rough_dir), "failed_checks"
    )
    checks_df = queries.silver_quality_checks(spark, rough_dir).filter(
        "table_name = 'silver.orders'"
    )
    failure_counts = Counter(
        name for (names,) in failed_rows for name in names.split(",")
    )
    assert failure_counts == Counter(
        dict(collect_sorted(checks_df, "check_name", "fail_count"))
    )


def test_misspelt_codes_suggests_only_unambiguous_matches(spark, deliver):
    valid_codes = ["000123", "ab", "AB"]
    tables = make_single_order_delivery(
        marc=[dict(matnr=code, werks="PLNT-01") for code in valid_codes],
        vbap=[
            item(matnr=code)
            for code in (*valid_codes, "123 ", "123 ", "Ab", "1230", "", None)
        ],
    )
    assert collect_sorted(queries.misspelt_codes(spark, deliver(**tables).folder)) == [
        ("matnr", "123 ", 2, 1, "000123"),
        ("matnr", "1230", 1, 0, None),
        ("matnr", "Ab", 1, 2, None),
    ]


@pytest.mark.parametrize("delivery", ["rough_dir", "empty_dir"])
def test_column_profile_matches_python_reference(spark, request, delivery):
    folder = request.getfixturevalue(delivery)
    profile = {
        row[:2]: row[2:]
        for row in queries.extract_column_profile(spark, folder).collect()
    }
    assert set(profile) == {
        (table, column) for table in EXTRACTS for column in SCHEMAS[table]
    }
    for table in EXTRACTS:
        rows = read_table(folder, table)
        for column in SCHEMAS[table]:
            non_empty = [row[column] for row in rows if row[column]]
            lengths = list(map(len, non_empty)) or [None]
            distinct_count = pytest.approx(len(set(non_empty)), rel=0.05, abs=2)
            expected = (
                len(rows),
                len(rows) - len(non_empty),
                min(lengths),
                max(lengths),
                distinct_count,
            )
            assert profile[table, column] == expected
