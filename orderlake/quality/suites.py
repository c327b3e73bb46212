"""Data quality suites run on every refresh: 31 bronze, 13 silver and 8 gold checks."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from orderlake.operators.frames import union_all
from orderlake.plans.gold import PUBLISHED_KEY, REPORT_TABLE
from orderlake.plans.silver import MATERIAL_PLANT_KEY
from orderlake.quality.rules import (
    Rule,
    UniqueRule,
    check_table,
    not_before,
    not_null,
    positive,
)
from orderlake.sources.delivery import TableProvider
from orderlake.sources.extracts import EXTRACTS

# Earlier delivery dates are treated as data entry errors.
EARLIEST_DELIVERY = date(2015, 1, 1)


def item_rules() -> list[Rule]:
    """Return the validation rules for order items. A zero price is allowed for free samples."""
    return [
        not_null("order_number"),
        not_null("material_number"),
        not_null("plant"),
        positive("order_qty"),
        positive("net_price", allow_zero=True),
    ]


def order_line_rules() -> list[Rule]:
    """Return the validation rules for order items joined to their schedule lines."""
    return [*item_rules(), not_before("delivery_date", EARLIEST_DELIVERY)]


def bronze_checks(extracts: TableProvider) -> DataFrame:
    """Check that each extract's key is non-null and unique. Missing strings must be null."""
    return union_all(
        check_table(
            f"bronze.{name}",
            extracts[name],
            [*map(not_null, spec.key), UniqueRule(spec.key)],
        )
        for name, spec in EXTRACTS.items()
    )


def silver_checks(tables: TableProvider) -> DataFrame:
    """Run the quality checks on the silver tables. Unit conversion ratios are not checked."""
    rules = {
        "orders": order_line_rules(),
        "materials": [
            *map(not_null, MATERIAL_PLANT_KEY),
            UniqueRule(MATERIAL_PLANT_KEY),
        ],
        "valuation": [*map(not_null, MATERIAL_PLANT_KEY)],
        "profit_centers": [
            not_null("profit_center"),
            not_null("segment_profit_center"),
        ],
    }
    return union_all(
        check_table(f"silver.{name}", tables[name], rules[name]) for name in rules
    )


def gold_checks(report: DataFrame) -> DataFrame:
    """Run the quality checks on the report. Check names use the published column names."""
    rules = [
        not_null("sk_demand", allow_empty=True),
        UniqueRule(["sk_demand"]),
        *map(not_null, [PUBLISHED_KEY, *MATERIAL_PLANT_KEY]),
        not_null("segment_profit_center", allow_empty=True),
        positive("quantity_base_uom"),
        not_before("delivery_date", EARLIEST_DELIVERY),
    ]
    return check_table(
        REPORT_TABLE, report.withColumnRenamed("business_key", PUBLISHED_KEY), rules
    )
