"""Low-cost estimates of cardinality and key skew."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, hll_union_agg, lit, year

from orderlake.operators.frames import union_all
from orderlake.operators.sketches import (
    distinct_estimate,
    distinct_sketch,
    find_heavy_hitters,
)
from orderlake.sources.delivery import TableProvider

DISTINCT_COUNT_COLUMNS = {
    "series_estimate": "business_key",
    "customer_estimate": "customer_number",
    "order_estimate": "order_number",
}

# The customer of an order, the material of an item and the order of a schedule line.
SKEW_PRONE_COLUMNS = ("vbak.kunnr", "vbap.matnr", "vbep.vbeln")


def estimate_report_coverage(report: DataFrame) -> DataFrame:
    """Estimate distinct series, customers and orders by plant and year, with subtotals and a total.

    HyperLogLog sketches are built once per plant and year, then merged for the coarser groupings.
    """
    sketches = report.groupBy(
        "plant", year("delivery_date").alias("delivery_year")
    ).agg(
        count("*").alias("lines"),
        *(
            distinct_sketch(column).alias(name)
            for name, column in DISTINCT_COUNT_COLUMNS.items()
        ),
    )
    estimates = sketches.cube("plant", "delivery_year").agg(
        F.sum("lines").alias("line_count"),
        *(
            distinct_estimate(hll_union_agg(name)).alias(name)
            for name in DISTINCT_COUNT_COLUMNS
        ),
    )
    return estimates.filter(col("line_count") > 0)


def find_skewed_keys(
    tables: TableProvider,
    columns: Sequence[str] = SKEW_PRONE_COLUMNS,
    min_share: float = 0.01,
) -> DataFrame:
    """Find the values of each `table.column` that occur in at least `min_share` of its non-empty rows."""

    def find_for_column(qualified_name: str) -> DataFrame:
        table, column = qualified_name.split(".")
        return find_heavy_hitters(
            tables[table].filter(col(column) != ""), column, min_share
        ).select(
            lit(qualified_name).alias("source_column"),
            col("value").alias("key_value"),
            col("row_count").alias("estimated_rows"),
            "total_rows",
        )

    return union_all(map(find_for_column, columns))
