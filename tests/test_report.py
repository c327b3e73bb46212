"""Tests for the demand report's business rules, using hand-written orders."""

import hashlib
from dataclasses import replace
from datetime import date
from decimal import Decimal

import pytest

from orderlake.plans import gold, silver
from orderlake.plans.lines import unique_lines, unique_lines_from_extracts
from orderlake.settings import DEFAULT_RUN, Scope
from orderlake.sources.delivery import ParquetDelivery
from tests.compare import collect_sorted
from tests.deliveries import header, item, line, make_single_order_delivery


@pytest.fixture
def report(deliver):
    def build_report(scope=Scope(), **tables):
        run = replace(DEFAULT_RUN, scope=scope)
        return gold.report_from_extracts(
            deliver(**make_single_order_delivery(**tables)), run
        )

    return build_report


def test_report_line_has_keys_base_quantity_price_and_master_data(report):
    (row,) = report(
        vbap=[item(vrkme="BOX", prctr="P9", ekgrp="E9", meins="KG")]
    ).collect()
    assert row.sk_demand == hashlib.md5(b"O1|000010|0001").hexdigest()
    assert row.business_key == "S1PLNT-01M1"
    assert (row.quantity_base_uom, row.order_qty, row.unit_price) == (
        120,
        10,
        Decimal("15.5"),
    )
    assert (row.profit_center, row.purchasing_group, row.base_uom) == ("P1", "E1", "ST")
    assert (row.delivery_date, row.department) == (date(2025, 6, 30), "Tools")


@pytest.mark.parametrize(
    ("scope", "expected"),
    [
        (Scope(("PLNT-01",), ("ORD-TYPE-A",)), [("O1", "000010"), ("O1", "000020")]),
        (Scope(("PLNT-99",), ("ORD-TYPE-A",)), []),
        (Scope((), ()), []),
    ],
)
def test_scope_filters_by_plant_and_order_type(report, scope, expected):
    keys = [("O1", "000010"), ("O1", "000020"), ("O2", "000010")]
    rows = report(
        scope,
        vbak=[header("O1"), header("O2", auart="ORD-TYPE-B")],
        vbap=[item(*key) for key in keys],
        vbep=[line(*key) for key in keys],
    ).collect()
    assert sorted((row.order_number, row.order_item) for row in rows) == expected
    assert len({row.sk_demand for row in rows}) == len(expected)


def test_report_includes_only_active_demand_items_with_delivery_dates(report):
    cases = {
        "kept": (dict(abgru=""), {}),
        "rejected by a space": (dict(abgru=" "), {}),
        "not demand": (dict(pstyv="YOPR"), {}),
        "no category": (dict(pstyv=None), {}),
        "empty category": (dict(pstyv=""), {}),
        "unknown material": (dict(matnr="m1"), {}),
        "line number unpadded": ({}, dict(etenr="1")),
        "undated": ({}, dict(edatu="00000000")),
        "": ({}, {}),
    }
    report_df = report(
        vbap=[item(posnr=name, **overrides) for name, (overrides, _) in cases.items()],
        vbep=[line(posnr=name, **overrides) for name, (_, overrides) in cases.items()],
    )
    assert collect_sorted(report_df, "order_item") == [("kept",)]


def test_report_is_empty_without_profit_centers(report):
    assert report(cepc=[]).isEmpty()


def test_report_deduplicates_master_data_but_not_orders(report):
    master_tables = {
        name: rows * 3
        for name, rows in make_single_order_delivery().items()
        if not name.startswith("vb")
    }
    master_tables["marm"] += [dict(matnr="M1", meinh="BOX", umrez="6", umren="1")]
    report_df = report(**master_tables, vbak=[header()] * 2, vbap=[item(vrkme="BOX")])
    assert collect_sorted(report_df, "quantity_base_uom") == [(60,), (60,)]


def test_profit_centers_use_latest_valid_version_with_inclusive_bounds(deliver):
    def make_version(prctr, datab, datbi, nprctr="S"):
        return dict(prctr=prctr, datab=datab, datbi=datbi, nprctr=nprctr, spras="P")

    versions = [
        make_version("starts", "20260101", "99991231"),
        make_version("ends", "20200101", "20260101"),
        make_version("ended", "20200101", "20251231"),
        make_version("unbounded", "20200101", None),
        make_version("overlap", "20200101", "99991231", "A"),
        make_version("overlap", "20250101", "99991231", None),
    ]
    profit_centers = silver.profit_centers(deliver(cepc=versions), date(2026, 1, 1))
    actual = collect_sorted(profit_centers, "profit_center", "segment_profit_center")
    assert actual == [("ends", "S"), ("overlap", None), ("starts", "S")]


def test_unique_lines_from_report_and_extracts_match(spark, rough_dir):
    tables = ParquetDelivery(spark, rough_dir)
    lines_from_report = unique_lines(gold.report_from_extracts(tables, DEFAULT_RUN))
    assert collect_sorted(lines_from_report) == collect_sorted(
        unique_lines_from_extracts(tables, DEFAULT_RUN)
    )


def test_unique_lines_counts_duplicates_without_join_explosion(deliver):
    duplicated_tables = {
        name: rows * 10_000 for name, rows in make_single_order_delivery().items()
    }
    lines = unique_lines_from_extracts(deliver(**duplicated_tables), DEFAULT_RUN)
    assert collect_sorted(lines, "quantity_base_uom", "copies") == [(10, 10**12)]
