"""DuckDB reference queries that compute each stream's expected result from the full tables."""

from orderlake.changes.sql import CHANGES_SQL, DECIDING_CHANGES_SQL, UPDATED_REPORT_SQL
from orderlake.plans.sql import DEMAND_REPORT_SQL, number

LATEST_ITEM_STATES_SQL = f"""
SELECT vbeln, posnr, change_id, changed_at, change_type = 'D' AS is_deleted,
       if(is_deleted, NULL, matnr) AS matnr, if(is_deleted, NULL, werks) AS werks,
       if(is_deleted, NULL, abgru) AS abgru,
       if(is_deleted, NULL, {number("kwmeng", 3)}) AS order_qty
FROM ({DECIDING_CHANGES_SQL})
"""

MONTHLY_TOTALS_SQL = f"""
SELECT business_key, date_trunc('month', delivery_date)::DATE AS month_start,
       count(*) AS line_count,
       coalesce(sum(quantity_base_uom), 0)::BIGINT AS quantity
FROM ({DEMAND_REPORT_SQL}) GROUP BY ALL
"""

DEMAND_CORRECTIONS_SQL = f"""
SELECT business_key, date_trunc('month', delivery_date)::DATE AS month_start,
       sum(sign)::BIGINT AS line_delta,
       coalesce(sum(sign * quantity_base_uom), 0)::BIGINT AS quantity_delta
FROM (SELECT *, -1 AS sign FROM ({DEMAND_REPORT_SQL})
      UNION ALL SELECT *, 1 FROM ({UPDATED_REPORT_SQL}))
GROUP BY ALL HAVING line_delta <> 0 OR quantity_delta <> 0
"""

HOURLY_CHECKS_SQL = f"""
SELECT date_trunc('hour', changed_at) AS window_start, check_name, count(*) AS change_count,
       count(*) FILTER (fails) AS fail_count, if(fail_count = 0, 'PASS', 'WARN') AS status
FROM (
    SELECT changed_at,
           unnest(['not_null:order_number', 'not_null:material_number', 'not_null:plant',
                   'positive:order_qty', 'positive:net_price']) AS check_name,
           unnest([vbeln IS NULL, matnr IS NULL, werks IS NULL,
                   {number("kwmeng", 3)} <= 0, {number("netpr", 2)} < 0]) AS fails
    FROM ({CHANGES_SQL}) WHERE change_type <> 'D')
GROUP BY 1, 2
"""
