"""Filter, paginate and summarize the report. Filter values are always literals, never SQL."""

from __future__ import annotations

from dataclasses import asdict, dataclass
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_distinct,
    desc_nulls_last,
    lit,
    row_number,
    when,
)

from orderlake.operators.frames import create_literal_df, explode_records, union_all
from orderlake.operators.ordering import add_row_numbers
from orderlake.plans.gold import REPORT_COLUMNS
from orderlake.plans.silver import LINE_KEY
from orderlake.serving.records import page_json, enforce_required_fields

DEFAULT_PAGE_SIZE = 50
MAX_PAGE_SIZE = 500

# Pages up to this row position use a top-k query, where every task sends up to k rows to a
# single task. Deeper pages are found by numbering all rows in parallel.
MAX_TOP_K = 5_000


class KeyNotFound(LookupError):
    """Raised when the report has no rows for the requested business key."""


@dataclass(frozen=True)
class ReportFilter:
    """Exact-match filters on report columns. None or empty values are ignored."""

    plant: str | None = None
    order_type: str | None = None
    business_key: str | None = None

    def apply(self, report: DataFrame) -> DataFrame:
        """Return the rows that match all active filters."""
        for column, value in asdict(self).items():
            if value:
                report = report.filter(col(column) == lit(value))
        return report


@dataclass(frozen=True)
class Page:
    """One page of results. `total` counts all matching rows, even if the page is out of range."""

    total: int
    page: int
    page_size: int
    items: DataFrame

    def to_json(self) -> str:
        """Validate the records and serialize the page as a JSON object."""
        body = page_json(self.total, lit(self.page), self.page_size)
        return enforce_required_fields(self.items).agg(body).first()[0]


def serving_order() -> list[Column]:
    """Sort by latest delivery first, with all other columns as tiebreakers for stable paging."""
    tiebreakers = [
        name for name in REPORT_COLUMNS if name not in (*LINE_KEY, "delivery_date")
    ]
    return [
        desc_nulls_last("delivery_date"),
        *map(asc_nulls_last, LINE_KEY + tiebreakers),
    ]


def with_row_position(report: DataFrame) -> DataFrame:
    """Add a 1-based `row_position` column in serving order."""
    numbered_df = add_row_numbers(report, serving_order(), "row_position")
    return numbered_df.select("row_position", *REPORT_COLUMNS)


def read_page(
    report: DataFrame,
    filters: ReportFilter = ReportFilter(),
    page: int = 1,
    page_size: int = DEFAULT_PAGE_SIZE,
) -> Page:
    """Return one page of matching rows, with `row_position` numbered across all matches."""
    if page < 1:
        raise ValueError(f"pages are numbered from 1, not {page}")
    if not 1 <= page_size <= MAX_PAGE_SIZE:
        raise ValueError(f"a page holds 1 to {MAX_PAGE_SIZE} rows, not {page_size}")

    filtered_df = filters.apply(report)
    total = filtered_df.count()
    offset = (page - 1) * page_size
    page_end = min(offset + page_size, total) if offset < total else 0
    if page_end <= MAX_TOP_K:
        sort_order = serving_order()
        position = (
            row_number()
            .over(Window.orderBy(*sort_order))
            .cast("bigint")
            .alias("row_position")
        )
        numbered_df = (
            filtered_df.orderBy(*sort_order)
            .limit(page_end)
            .select(position, *REPORT_COLUMNS)
        )
    else:
        numbered_df = with_row_position(filtered_df)
    items_df = numbered_df.filter(
        col("row_position").between(min(offset, total) + 1, page_end)
    )
    return Page(total, page, page_size, items_df)


def read_key_history(report: DataFrame, business_key: str) -> DataFrame:
    """Return a key's rows with `row_position`, unpaginated. Raise `KeyNotFound` if none exist."""
    history_df = report.filter(col("business_key") == lit(business_key))
    if history_df.isEmpty():
        raise KeyNotFound(f"the report has no rows for {business_key!r}")
    return with_row_position(history_df)


def summarize_report(report: DataFrame) -> DataFrame:
    """Return one row with the report's row count, distinct key count and delivery date range."""
    return report.agg(
        count("*").alias("row_count"),
        count_distinct("business_key").alias("distinct_keys"),
        F.min("delivery_date").alias("first_delivery"),
        F.max("delivery_date").alias("last_delivery"),
    )


def count_by_filter_combination(report: DataFrame) -> DataFrame:
    """Count rows for every filter combination that has matches. Null marks an unused filter.

    Rows are pre-aggregated at the finest grain before being expanded to the eight grouping sets.
    """
    columns = list(asdict(ReportFilter()))
    base_counts_df = report.groupBy(*columns).agg(count("*").alias("total"))
    grouping_sets = explode_records(
        {
            name: when(lit(is_active), col(name))
            for name, is_active in zip(columns, mask)
        }
        for mask in product((True, False), repeat=len(columns))
    )
    zero_total_df = create_literal_df(report.sparkSession, [{"total": 0}])
    expanded_df = union_all(
        [base_counts_df.select(grouping_sets, "total"), zero_total_df]
    )
    return expanded_df.groupBy(*columns).agg(F.sum("total").alias("total"))
