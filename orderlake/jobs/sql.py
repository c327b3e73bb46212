"""DuckDB reference SQL over the raw extracts for testing each stage's tables and quality log."""

from __future__ import annotations

from orderlake.plans import sql as layers
from orderlake.quality.sql import SILVER_QUALITY_CHECKS_SQL, TALLIES, union


def build_overview_sql(row_counts_sql: str, checks_sql: str) -> str:
    """Build SQL that returns each table's row count and quality check totals."""
    return f"""
    SELECT table_name, '20260101T060000Z' AS run_id, row_count, {TALLIES}
    FROM ({row_counts_sql}) LEFT JOIN ({checks_sql}) USING (table_name) GROUP BY table_name, row_count
    """


SILVER_COUNTS_SQL = union(
    f"SELECT 'silver.{name}' AS table_name, count(*) AS row_count FROM ({query})"
    for name, query in {
        "orders": layers.SILVER_ORDERS_SQL,
        "materials": layers.SILVER_MATERIALS_SQL,
        "valuation": layers.SILVER_VALUATION_SQL,
        "uom_conversion": layers.SILVER_UOM_CONVERSION_SQL,
        "profit_centers": layers.SILVER_PROFIT_CENTERS_SQL,
    }.items()
)

SILVER_OVERVIEW_SQL = build_overview_sql(SILVER_COUNTS_SQL, SILVER_QUALITY_CHECKS_SQL)
