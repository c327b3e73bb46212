"""DuckDB reference SQL over the raw extracts, used to test the Spark serving queries."""

from orderlake.plans.sql import DEMAND_REPORT_SQL, LINE_DETAILS

ROW_POSITION = f"""
    row_number() OVER (
        ORDER BY delivery_date DESC, order_number, order_item, schedule_line, {LINE_DETAILS}
    ) AS row_position
"""

FILTERED_REPORT_SQL = f"""
SELECT * FROM ({DEMAND_REPORT_SQL}) WHERE plant = 'PLNT-01' AND order_type = 'ORD-TYPE-A'
"""

REPORT_PAGE_SQL = f"""
SELECT {ROW_POSITION}, 2 AS page, 50 AS page_size, count(*) OVER () AS total, *
FROM ({FILTERED_REPORT_SQL}) QUALIFY row_position BETWEEN 51 AND 100
"""

REPORT_BY_KEY_SQL = f"""
WITH report AS ({DEMAND_REPORT_SQL})
SELECT {ROW_POSITION}, * FROM report
WHERE business_key = (
    SELECT business_key FROM report GROUP BY ALL ORDER BY count(*) DESC, business_key LIMIT 1)
"""

REPORT_FILTER_TOTALS_SQL = f"""
SELECT plant, order_type, business_key, count(*) AS total FROM ({DEMAND_REPORT_SQL})
GROUP BY CUBE (plant, order_type, business_key)
"""

REPORT_SUMMARY_SQL = f"""
SELECT count(*) AS row_count, count(DISTINCT business_key) AS distinct_keys,
       min(delivery_date) AS first_delivery, max(delivery_date) AS last_delivery
FROM ({DEMAND_REPORT_SQL})
"""

PLANT_DEMAND_SQL = f"""
SELECT plant_parameter, count(plant) AS line_count, count(DISTINCT business_key) AS series_count,
       coalesce(sum(quantity_base_uom), 0)::BIGINT AS quantity
FROM unnest(['PLNT-02', 'plnt-02', 'x'' OR ''1''=''1']) parameters (plant_parameter)
LEFT JOIN ({DEMAND_REPORT_SQL}) ON plant = plant_parameter AND delivery_date >= DATE '2025-01-01'
GROUP BY plant_parameter
"""

MATCHING_ROW_COUNT_SQL = f"SELECT count(*) AS row_count FROM ({FILTERED_REPORT_SQL})"

MATCHING_SERIES_COUNT_SQL = f"""
SELECT count(DISTINCT business_key) AS distinct_keys FROM ({FILTERED_REPORT_SQL})
"""

MATCHING_DATE_RANGE_SQL = f"""
SELECT min(delivery_date) AS first_delivery, max(delivery_date) AS last_delivery
FROM ({FILTERED_REPORT_SQL})
"""

JSON_RECORDS_SQL = f"""
SELECT sk_demand, to_json(fields)::VARCHAR AS record
FROM (SELECT * EXCLUDE (business_key)
               REPLACE (order_qty::VARCHAR AS order_qty, unit_price::VARCHAR AS unit_price),
             business_key AS "KEY"
      FROM ({DEMAND_REPORT_SQL})) fields
"""
