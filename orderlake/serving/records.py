"""Serialize report rows to JSON records and pages for consumers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    lit,
    raise_error,
    sort_array,
    struct,
    to_json,
)

from orderlake.plans.gold import PUBLISHED_KEY, REPORT_COLUMNS

# Consumers require these fields to be non-null.
REQUIRED_FIELDS = (
    "sk_demand",
    "order_number",
    "order_item",
    "schedule_line",
    "material_number",
    "plant",
)
# Serialized as strings so consumers don't lose precision by parsing decimals as floats.
TEXT_FIELDS = ("delivery_date", "order_qty", "unit_price")


def enforce_required_fields(report: DataFrame) -> DataFrame:
    """Add lazy assertions that fail the job when a required field evaluates to null."""
    return report.withColumns(
        {
            name: coalesce(name, raise_error(f"a report record has no {name}"))
            for name in REQUIRED_FIELDS
        }
    )


def record_json() -> Column:
    """Serialize a report row as a JSON object, including null fields."""
    fields = [
        (col(name).cast("string") if name in TEXT_FIELDS else col(name)).alias(
            PUBLISHED_KEY if name == "business_key" else name
        )
        for name in REPORT_COLUMNS
    ]
    return to_json(struct(*fields), {"ignoreNullFields": "false"})


def page_json(total: int, page: Column, page_size: int) -> Column:
    """Aggregate a page's rows into a JSON object, with items sorted by `row_position`."""
    records = collect_list(struct("row_position", record_json().alias("record")))
    return page_envelope_json(
        total, page, page_size, array_join(sort_array(records)["record"], ",")
    )


def page_envelope_json(
    total: int, page: Column, page_size: int, items: Column
) -> Column:
    """Wrap comma-separated JSON records in the pagination envelope."""
    return concat(
        lit(f'{{"total":{total},"page":'),
        page.cast("string"),
        lit(f',"page_size":{page_size},"items":['),
        items,
        lit("]}"),
    )
