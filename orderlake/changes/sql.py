"""DuckDB reference SQL that applies item changes to the raw extracts, to test the Spark plans."""

from orderlake.plans.gold import REPORT_COLUMNS
from orderlake.plans.sql import (
    DEMAND_REPORT_SQL,
    UNIQUE_DEMAND_LINES_SQL,
    cleaned_extract_sql,
    number,
)
from orderlake.sources.extracts import EXTRACTS

_ITEM_COLUMNS = ", ".join(EXTRACTS["vbap"].columns)

CHANGES_SQL = f"""
SELECT DISTINCT change_id, change_type, changed_at,
       {", ".join(f"nullif({name}, '') AS {name}" for name in EXTRACTS["vbap"].columns)}
FROM vbap_changes
"""

DECIDING_CHANGES_SQL = f"""
SELECT * FROM ({CHANGES_SQL}) WHERE vbeln IS NOT NULL AND posnr IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY vbeln, posnr ORDER BY changed_at DESC, change_id DESC) = 1
"""

MERGED_ITEMS_SQL = f"""
WITH decided AS ({DECIDING_CHANGES_SQL})
SELECT {_ITEM_COLUMNS}, NULL::BIGINT AS change_id
FROM {cleaned_extract_sql("vbap")} ANTI JOIN decided USING (vbeln, posnr)
UNION ALL SELECT {_ITEM_COLUMNS}, change_id FROM decided WHERE change_type <> 'D'
"""


def with_merged_items(statement: str) -> str:
    """Wrap a SQL statement so that `vbap` resolves to the merged items."""
    return f"WITH vbap AS ({MERGED_ITEMS_SQL}) SELECT * FROM ({statement})"


ITEM_VERSION_HISTORY_SQL = f"""
SELECT change_id, vbeln, posnr,
       (count(*) FILTER (change_type <> 'D') OVER in_order)::INT AS version,
       changed_at AS valid_from, lead(changed_at) OVER in_order AS valid_to,
       valid_to IS NULL AS is_current, matnr, werks, abgru, {number("kwmeng", 3)} AS order_qty
FROM ({CHANGES_SQL}) WHERE vbeln IS NOT NULL AND posnr IS NOT NULL
WINDOW in_order AS (PARTITION BY vbeln, posnr ORDER BY changed_at, change_id)
QUALIFY change_type <> 'D'
"""

UPDATED_REPORT_SQL = with_merged_items(DEMAND_REPORT_SQL)

_DIFFERING = ", ".join(
    f"CASE WHEN o.{name} IS DISTINCT FROM n.{name} THEN '{name}' END"
    for name in REPORT_COLUMNS
)

REPORT_RUN_DIFF_SQL = f"""
SELECT coalesce(o.sk_demand, n.sk_demand) AS sk_demand,
       CASE WHEN o.sk_demand IS NULL THEN 'added' WHEN n.sk_demand IS NULL THEN 'removed'
            ELSE 'changed' END AS change_kind,
       o.business_key AS old_business_key, n.business_key AS new_business_key,
       o.quantity_base_uom AS old_quantity, n.quantity_base_uom AS new_quantity,
       CASE WHEN change_kind = 'changed' THEN concat_ws(',', {_DIFFERING}) END AS changed_columns
FROM ({UNIQUE_DEMAND_LINES_SQL}) o
FULL JOIN ({with_merged_items(UNIQUE_DEMAND_LINES_SQL)}) n ON n.sk_demand = o.sk_demand
WHERE concat_ws(',', {_DIFFERING}) <> ''
"""
