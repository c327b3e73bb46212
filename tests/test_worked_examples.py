"""Test planning views and audits on a few synthetic orders against hand-calculated results."""

import random
from collections import Counter
from datetime import date
from itertools import permutations

import pytest

from orderlake.analytics import queries as analytics
from orderlake.analytics.baskets import ordered_together
from orderlake.changes.queries import report_run_diff
from orderlake.forecasting.queries import (
    baseline_forecast_accuracy,
    intermittent_demand_forecast,
)
from orderlake.quality.queries import master_data_gaps, report_loss_funnel
from tests.compare import assert_same_rows
from tests.deliveries import change, header, item, line, make_single_order_delivery

KEY = "S1PLNT-01M1"
JUNE = date(2025, 6, 1)


@pytest.fixture
def expect(spark, deliver):
    """Check a query on one order (10 units at 15.50, due 30 June) with optional table overrides."""

    def assert_query_result(query, expected, **tables):
        assert_same_rows(
            query(
                spark, deliver(**make_single_order_delivery(**tables)).folder
            ).collect(),
            expected,
        )

    return assert_query_result


def build_daily_orders(quantities: dict[str, int]) -> dict[str, list[dict]]:
    """Build source tables with one order per delivery date."""
    return dict(
        vbak=[header(day) for day in quantities],
        vbap=[item(day, kwmeng=str(quantity)) for day, quantity in quantities.items()],
        vbep=[line(day, edatu=day) for day in quantities],
    )


def listing(matnr: str, **overrides) -> dict:
    return dict(matnr=matnr, werks="PLNT-01", prctr="P1") | overrides


def test_weekly_demand_sums_base_units_by_delivery_week(expect):
    schedule_lines = [
        line(edatu="20250630", wmeng="1"),
        line(etenr="0002", edatu="20250706", wmeng="0.5"),
        line(etenr="0002", edatu="20250801", wmeng="99"),
        line(etenr="0003", edatu="20250707", wmeng="2"),
        line(etenr="0004", wmeng="n/a"),
    ]
    expected = [(KEY, date(2025, 6, 30), 2, 18), (KEY, date(2025, 7, 7), 1, 24)]
    expect(
        analytics.weekly_scheduled_demand,
        expected,
        vbap=[item(vrkme="BOX")],
        vbep=schedule_lines,
    )


def test_order_is_open_from_creation_until_delivery_date_exclusive(expect):
    expected = [(KEY, date(2025, 4, 30), 1, 10, 0), (KEY, date(2025, 5, 31), 1, 10, 10)]
    headers = [header(erdat="20250430"), header(erdat="20250501")]
    expect(analytics.open_order_book, expected, vbak=headers)


def test_confirmation_rate_counts_only_fully_confirmed_lines(expect):
    confirmed_quantities = ["10", "11", "9.999", "0", None]
    lines = [
        line(etenr=str(i), bmeng=quantity)
        for i, quantity in enumerate(confirmed_quantities)
    ]
    lines += [line(etenr="9", wmeng="0"), line("no item")]
    expect(analytics.confirmation_rate, [("PLNT-01", JUNE, 4, 2, 0.5)], vbep=lines)


def test_successor_inherits_demand_history_per_base_unit(expect):
    quantities = {"M1": "10", "M2": "5", "M3": "1", "LOOP": "7"}
    expected = [
        ("M3", "PLNT-01", "ST", JUNE, 11, 10, 2),
        ("M3", "PLNT-01", "KG", JUNE, 5, 5, 1),
        ("LOOP", "PLNT-01", None, JUNE, 7, 0, 1),
    ]
    successors = {"M1": "M2", "M2": "M3", "M3": None, "LOOP": "BACK", "BACK": "LOOP"}
    expect(
        analytics.successor_demand_history,
        expected,
        vbap=[
            item(posnr=matnr, matnr=matnr, kwmeng=qty)
            for matnr, qty in quantities.items()
        ],
        vbep=[line(posnr=matnr) for matnr in quantities],
        marc=[
            listing(matnr, nfmat=successor) for matnr, successor in successors.items()
        ],
        mara=[
            dict(matnr=matnr, meins=unit)
            for matnr, unit in zip(quantities, ["ST", "KG", "ST"])
        ],
    )


def test_return_rate_divides_returns_by_same_year_orders(expect):
    tables = build_daily_orders({"20250110": 20, "20250301": -5, "20240301": -3})
    for return_header in tables["vbak"][1:]:
        return_header["auart"] = "ORD-TYPE-R"
    expect(
        analytics.return_rates,
        [(KEY, 2025, 20, 5, 0.25), (KEY, 2024, 0, 3, None)],
        **tables,
    )


def test_loss_funnel_attributes_item_to_first_failed_rule(expect):
    items_by_outcome = {
        "rejected": [item("gone", abgru=" ", pstyv="YOPR")],
        "excluded_category": [item("gone", pstyv=None), item(pstyv="YOPR")],
        "no_header": [item("gone", werks="X")],
        "no_first_line": [item(posnr="later", werks="X")],
        "other_plant": [item("sample", werks=None)],
        "other_order_type": [item("sample")],
        "no_delivery_date": [item(posnr="undated", matnr="unknown")],
        "no_plant_master": [item(matnr="unknown")],
        "no_organisation": [],
        "reported": [item()] * 3,
    }
    expect(
        report_loss_funnel,
        [(outcome, len(rows)) for outcome, rows in items_by_outcome.items()],
        vbak=[
            header(),
            header(auart="ORD-TYPE-S"),
            header("sample", auart="ORD-TYPE-S"),
        ],
        vbap=sum(items_by_outcome.values(), []),
        vbep=[
            line(),
            line("sample", edatu=None),
            line(posnr="later", etenr="1"),
            line(posnr="undated", edatu="20250230"),
        ],
    )


def test_reports_all_master_data_gaps_unless_plant_master_is_missing(expect):
    due_date = date(2025, 6, 30)
    gaps = [
        ("M2", "PLNT-01", gap, 2, due_date)
        for gap in ("no_organisation", "no_price", "no_ratio")
    ]
    expect(
        master_data_gaps,
        [*gaps, ("M3", "PLNT-01", "no_plant_master", 1, due_date)],
        vbap=[item(matnr=matnr, vrkme="BOX") for matnr in ("M1", "M2", "M2", "M3")],
        marc=[listing("M1"), listing("M2", prctr="unknown")],
        mbew=[dict(matnr="M1", bwkey="PLNT-01", verpr="0")],
    )


def test_run_diff_includes_only_changes_visible_in_report(spark, deliver):
    tables = make_single_order_delivery(
        vbap=[item(posnr=posnr) for posnr in "123"],
        vbep=[line(posnr=posnr) for posnr in "1234"],
        vbap_changes=[
            change(1, "U", 2, posnr="1", vrkme="BOX"),
            change(2, "U", 2, posnr="2", netpr="99"),
            change(3, "D", 2, posnr="3"),
            change(4, "I", 2, posnr="4"),
        ],
    )
    assert_same_rows(
        report_run_diff(spark, deliver(**tables).folder).drop("sk_demand").collect(),
        [
            ("changed", KEY, KEY, 10, 120, "sales_uom,quantity_base_uom"),
            ("removed", KEY, None, 10, None, None),
            ("added", None, KEY, None, 10, None),
        ],
    )


def test_croston_smooths_sizes_and_intervals_of_positive_demand(expect):
    orders = build_daily_orders({"20230215": 10, "20230315": -4, "20230615": 20})
    expect(intermittent_demand_forecast, [(KEY, 11.0, 2.2, 5.0)], **orders)


def test_baselines_are_backtested_on_months_with_a_year_of_history(expect):
    errors = {"last_month": 3.0, "last_year": 15.0, "mean_12": 4.0}
    expected = [
        (KEY, method, 1, 6, error, error / 6) for method, error in errors.items()
    ]
    orders = build_daily_orders({"20241215": 21, "20251115": 3, "20251215": 6})
    expect(baseline_forecast_accuracy, expected, **orders)


def test_price_elasticity_is_estimated_within_groups(expect):
    # Doubling the price cuts quantity to a quarter in the EUR group; the USD group is unchanged.
    sales = [
        ("EUR", "1", "40"),
        ("EUR", "2", "10"),
        ("USD", "50", "700"),
        ("USD", "100", "700"),
    ]
    sales += [("GBP", "3", "1"), ("GBP", "3", "2"), (None, "1", "5"), ("EUR", "0", "9")]
    items = [
        item(posnr=str(i), waerk=currency, netpr=price, kwmeng=quantity)
        for i, (currency, price, quantity) in enumerate(sales)
    ]
    items += [item(posnr="twice", waerk="EUR", netpr="9")] * 2
    lines = [line(posnr=row["posnr"]) for row in items]
    expect(
        analytics.price_elasticity, [("G1", 2, 4, -1.0, 1.0)], vbap=items, vbep=lines
    )


@pytest.mark.parametrize("min_shared", [1, 4])
def test_pair_counts_are_exact_without_expanding_largest_baskets(spark, min_shared):
    rng = random.Random(0)
    baskets = [rng.sample(range(25), size) for size in [25, 20, 18, *[1, 2, 4, 6] * 12]]
    support = Counter(material for basket in baskets for material in basket)
    pair_counts = Counter(
        pair for basket in baskets for pair in permutations(basket, 2)
    )
    expected = [
        (
            a,
            b,
            count,
            support[a],
            support[b],
            count / support[a],
            count * len(baskets) / support_product,
        )
        for (a, b), count in pair_counts.items()
        if count >= min_shared
        and count * len(baskets) > (support_product := support[a] * support[b])
    ]
    rows = [
        (order, material)
        for order, basket in enumerate(baskets)
        for material in basket * 2
    ]
    lines_df = spark.createDataFrame(rows, "order_number long, material_number long")
    assert_same_rows(ordered_together(lines_df, min_shared).collect(), expected)
