"""DuckDB reference SQL over the raw extracts, used to test the Spark plan for each rule type."""

from orderlake.plans.sql import TYPED_ITEMS_SQL, TYPED_SCHEDULE_LINES_SQL
from orderlake.quality.sql import (
    BRONZE_KEY_CHECKS_SQL,
    NOT_POSITIVE,
    TALLIES,
    TOO_EARLY,
    checks,
    surplus,
    missing_counts_sql,
)
from orderlake.sources.extracts import EXTRACTS

ITEM_COMPLETENESS_SQL = checks(
    "vbap", "FROM vbap", missing_counts_sql(*EXTRACTS["vbap"].columns)
)

SCHEDULE_LINE_UNIQUENESS_SQL = checks(
    "vbep",
    TYPED_SCHEDULE_LINES_SQL,
    surplus("order_number", "order_item", "schedule_line")
    | surplus("order_number", "order_item", "delivery_date"),
)

ITEM_SIGNS_SQL = checks("vbap", TYPED_ITEMS_SQL, NOT_POSITIVE)

SCHEDULE_LINE_DATES_SQL = checks("vbep", TYPED_SCHEDULE_LINES_SQL, TOO_EARLY)

LOGGED_KEY_CHECKS_SQL = f"""
SELECT '20260101T060000Z' AS run_id, *, TIMESTAMP '2026-01-01 06:00:00' AS checked_at
FROM ({BRONZE_KEY_CHECKS_SQL})
"""

KEY_CHECK_TALLIES_SQL = (
    f"SELECT run_id, {TALLIES} FROM ({LOGGED_KEY_CHECKS_SQL}) GROUP BY run_id"
)
