import csv
import hashlib
import io
from datetime import date, datetime, timedelta, timezone
from decimal import ROUND_HALF_UP, Context, Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, struct, transform

from orderlake.functions.amounts import UnitConversion, line_value
from orderlake.functions.csv_text import ends_inside_quotes, split_record, unquote
from orderlake.functions.keys import business_key, padded_id, surrogate_key
from orderlake.functions.parsing import parse_compact_date, parse_decimal
from orderlake.functions.periods import MonthRange
from orderlake.settings import RunContext, Scope

TEXT_SCHEMA = "text string"
CONVERSION_SCHEMA = (
    "order_qty decimal(18,3), numerator decimal(18,6), denominator decimal(18,6), "
    "sales_uom string, base_uom string"
)
few_examples = settings(max_examples=8, deadline=None, database=None)


@pytest.fixture(scope="module")
def compute(spark):
    def evaluate(expression, schema, rows):
        rows = [row if isinstance(row, tuple) else (row,) for row in rows]
        return [
            row[0]
            for row in spark.createDataFrame(rows, schema).select(expression).collect()
        ]

    return evaluate


def test_parse_compact_date_accepts_only_valid_yyyymmdd(compute):
    invalid_dates = ["00000000", "00000101", "20240230"]
    unparseable = [
        *invalid_dates,
        "2024011",
        "05.03.2024",
        " 20240101",
        "20240101\n",
        "",
        None,
    ]
    parsed = compute(
        parse_compact_date(col("text")),
        TEXT_SCHEMA,
        ["20240229", "99991231", *unparseable],
    )
    assert parsed == [date(2024, 2, 29), date(9999, 12, 31)] + [None] * len(unparseable)


def test_parse_decimal_rounds_half_away_from_zero(compute):
    cases = {
        "1.2345": "1.235",
        "-1.2345": "-1.235",
        "1e2": "100",
        "\t+.5 ": "0.5",
        "7.": "7",
    }
    parsed = compute(parse_decimal(col("text"), 3), TEXT_SCHEMA, list(cases))
    assert parsed == list(map(Decimal, cases.values()))


def test_parse_decimal_returns_null_for_invalid_input(compute):
    too_large = ["1e15", "999999999999999.9995"]
    inputs = ["1,5", "5-", "n/a", "NaN", ".", "1e", "١٢", "\x011", "", *too_large]
    assert set(compute(parse_decimal(col("text"), 3), TEXT_SCHEMA, inputs)) == {None}


def test_parse_decimal_handles_extreme_exponents_without_hanging(compute):
    inputs = [
        "1e-999999999",
        "-5e-99999999999999",
        "0e50",
        "0.0e+999999999999",
        "1e999999999",
    ]
    assert compute(parse_decimal(col("text"), 3), TEXT_SCHEMA, inputs) == [
        0,
        0,
        0,
        0,
        None,
    ]


@pytest.mark.parametrize(
    ("quantity", "ratio", "sales_uom", "expected"),
    [
        ("10", ("12", "1"), "BOX", ("ratio", 120)),
        ("3", ("1", "3"), "KG", ("ratio", 1)),
        ("-5", ("1", "2"), "KG", ("ratio", -2)),
        ("1", ("9996", "10000"), "KG", ("ratio", 1)),
        ("1", ("9994", "10000"), "KG", ("ratio", 0)),
        ("2.7", ("12", "1"), "ST", ("same_unit", 2)),
        ("2.7", (None, None), None, ("fallback", 2)),
        ("1e14", ("10", "1"), "BOX", ("fallback", 10**14)),
        ("9e14", ("9e11", "0.000001"), "BOX", ("fallback", 9 * 10**14)),
        (None, ("12", "1"), "BOX", ("fallback", None)),
    ],
)
def test_unit_conversion(compute, quantity, ratio, sales_uom, expected):
    row = (*(text and Decimal(text) for text in (quantity, *ratio)), sales_uom, "ST")
    rule_and_quantity = struct(
        UnitConversion().rule(), UnitConversion().base_quantity()
    )
    assert compute(rule_and_quantity, CONVERSION_SCHEMA, [row]) == [expected]


@few_examples
@given(
    st.lists(
        st.tuples(
            st.decimals(-10_000, 10_000, places=3),
            st.decimals(-1_000, 1_000, places=6),
            st.decimals("0.000001", 1_000, places=6),
        ),
        min_size=20,
    )
)
def test_unit_conversion_matches_high_precision_arithmetic(compute, cases):
    context = Context(prec=80, rounding=ROUND_HALF_UP)

    def quantize(number, scale):
        return context.quantize(number, Decimal(1).scaleb(-scale))

    expected = [
        int(
            quantize(
                quantize(
                    context.multiply(quantity, quantize(context.divide(*ratio), 20)), 6
                ),
                3,
            )
        )
        for quantity, *ratio in cases
    ]
    rows = [(*case, "BOX", "ST") for case in cases]
    assert (
        compute(UnitConversion().base_quantity(), CONVERSION_SCHEMA, rows) == expected
    )


def test_line_value_rounds_half_to_even(compute):
    prices = [Decimal("0.125"), Decimal("0.135")]
    values = compute(line_value(col("price"), lit(1)), "price decimal(18,4)", prices)
    assert values == [Decimal("0.12"), Decimal("0.14")]


def test_business_key_requires_plant_and_material_but_not_segment(compute):
    rows = [("S", "P", "M"), (None, "P", "M"), ("S", None, "M")]
    keys = compute(business_key("s", "p", "m"), "s string, p string, m string", rows)
    assert keys == ["SPM", "PM", None]


def test_surrogate_key_is_md5_of_concatenated_columns(compute):
    rows = [("O1", "000010"), ("O1", "000020"), ("O1", None)]
    keys = compute(surrogate_key("a", "b"), "a string, b string", rows)
    assert keys == [
        hashlib.md5(text).hexdigest() for text in (b"O1|000010", b"O1|000020", b"O1")
    ]


def test_padded_id_does_not_truncate(compute):
    assert compute(padded_id(col("n"), "P-", 2), "n int", [7, 100]) == ["P-07", "P-100"]


@few_examples
@given(st.lists(st.lists(st.text('a ,"\\é'), min_size=2), min_size=10))
def test_split_record_round_trips_csv_writer_output(compute, records):
    buffer = io.StringIO()
    csv.writer(buffer).writerows(records)
    fields = transform(split_record(col("text")), unquote)
    assert compute(fields, TEXT_SCHEMA, buffer.getvalue().splitlines()) == records


def test_split_record_handles_long_quoted_field(compute):
    fields = transform(split_record(col("text")), unquote)
    assert compute(fields, TEXT_SCHEMA, ['"' + 'a"",' * 50_000 + '",b']) == [
        ['a",' * 50_000, "b"]
    ]


def test_mid_field_quote_does_not_start_quoted_field(compute):
    lines = ['a,"b', 'a,"b""', 'a,12" pipe', 'a,"b",c', '"a,""b"']
    assert (
        compute(ends_inside_quotes(col("text")), TEXT_SCHEMA, lines)
        == [True, True] + [False] * 3
    )


def test_month_range_numbering_is_one_based(compute):
    months = MonthRange.before(date(2026, 2, 17), 14)
    assert months == MonthRange(date(2024, 12, 1), 14)
    days = [date(2024, 11, 30), date(2024, 12, 1), date(2026, 1, 31), date(2026, 2, 1)]
    actual = compute(
        struct(months.number("day"), months.holds("day")), "day date", days
    )
    assert actual == [(0, False), (1, True), (14, True), (15, False)]


def test_scope_parse_trims_whitespace_and_drops_empty_entries():
    assert Scope.parse(" A , b,,", "") == Scope(("A", "b"), ())


def test_run_context_converts_aware_timestamp_to_utc():
    run = RunContext(datetime(2025, 12, 31, 23, tzinfo=timezone(timedelta(hours=-3))))
    assert (run.run_id, run.day) == ("20260101T020000Z", date(2026, 1, 1))


def test_run_context_lookback_uses_complete_months_and_years():
    run = RunContext(datetime(2026, 3, 20), history_months=4)
    assert (run.history, run.last_year) == (MonthRange(date(2025, 11, 1), 4), 2025)
    with pytest.raises(ValueError, match="one month"):
        RunContext(run.started_at, history_months=0)
