"""DuckDB reference SQL for the planning queries over the raw extracts, used to test the Spark plans."""

from orderlake.plans.sql import (
    DEMAND_ITEMS_SQL,
    ORDER_TYPES,
    PROFIT_CENTER_VERSIONS_SQL,
    SILVER_ORDERS_SQL,
    TYPED_SCHEDULE_LINES_SQL,
    UNIQUE_DEMAND_LINES_SQL,
    UNIQUE_RATIOS_SQL,
    cleaned_extract_sql,
    with_base_quantity,
)

_MONTH = "date_trunc('month', delivery_date)::DATE AS month_start"
_MONTHS = """(SELECT month::DATE AS month_start
              FROM range(DATE '2023-01-01', DATE '2026-01-01', INTERVAL 1 MONTH) months (month))"""
_IN_HISTORY = "delivery_date BETWEEN DATE '2023-01-01' AND DATE '2025-12-31'"
_VALUE = "quantity_base_uom::DECIMAL(19, 0) * unit_price"
_DEMAND_VALUE = f"coalesce(sum({_VALUE}), 0)::DECIMAL(38, 4) AS demand_value"

MONTHLY_DEMAND_SERIES_SQL = f"""
WITH active AS (
    SELECT business_key, {_MONTH}, count(*) AS lines, sum(quantity_base_uom) AS units
    FROM ({UNIQUE_DEMAND_LINES_SQL}) WHERE {_IN_HISTORY} GROUP BY ALL)
SELECT business_key, month_start, coalesce(lines, 0) AS line_count,
       coalesce(units, 0)::BIGINT AS quantity
FROM (SELECT business_key, min(month_start) AS first_month FROM active GROUP BY ALL)
JOIN {_MONTHS} ON month_start >= first_month
LEFT JOIN active USING (business_key, month_start)
"""

DEMAND_YEAR_COMPARISON_SQL = f"""
WITH series AS ({MONTHLY_DEMAND_SERIES_SQL})
SELECT *, CASE WHEN year_before > 0 THEN (quantity - year_before) / year_before END AS growth
FROM (
    SELECT s.business_key, s.month_start, s.quantity,
           sum(e.quantity) FILTER (datediff('month', e.month_start, s.month_start) < 3)::BIGINT
               AS last_3_months,
           sum(e.quantity) FILTER (datediff('month', e.month_start, s.month_start) < 12)::BIGINT
               AS last_12_months,
           sum(e.quantity) FILTER (year(e.month_start) = year(s.month_start))::BIGINT
               AS year_to_date,
           max(e.quantity) FILTER (datediff('month', e.month_start, s.month_start) = 12)
               AS year_before
    FROM series s
    JOIN series e ON e.business_key = s.business_key AND e.month_start <= s.month_start
    GROUP BY 1, 2, 3)
"""

DEMAND_PATTERN_CLASSES_SQL = f"""
SELECT business_key, month_count, demand_months,
       month_count / nullif(demand_months, 0) AS mean_interval,
       (demand_months * squares - sizes * sizes) / (sizes * sizes) AS squared_cv,
       CASE WHEN demand_months = 0 THEN 'none'
            WHEN 100 * month_count < 132 * demand_months
            THEN if(100 * demand_months * squares < 149 * sizes * sizes, 'smooth', 'erratic')
            ELSE if(100 * demand_months * squares < 149 * sizes * sizes, 'intermittent', 'lumpy')
       END AS demand_pattern
FROM (
    SELECT business_key, count(*)::INT AS month_count,
           count(*) FILTER (quantity > 0)::INT AS demand_months,
           sum(quantity) FILTER (quantity > 0) AS sizes,
           sum(quantity::HUGEINT * quantity) FILTER (quantity > 0) AS squares
    FROM ({MONTHLY_DEMAND_SERIES_SQL}) GROUP BY business_key)
"""

DEMAND_OUTLIER_MONTHS_SQL = f"""
WITH months AS (SELECT * FROM ({MONTHLY_DEMAND_SERIES_SQL}) WHERE quantity > 0),
middles AS (
    SELECT business_key, median(quantity::DOUBLE) AS median_quantity FROM months
    GROUP BY ALL HAVING count(*) >= 12),
spreads AS (
    SELECT business_key, median_quantity, median(abs(quantity - median_quantity)) AS spread
    FROM months JOIN middles USING (business_key) GROUP BY ALL)
SELECT business_key, month_start, quantity, median_quantity,
       median_quantity + 5 * spread AS upper_limit
FROM months JOIN spreads USING (business_key) WHERE spread > 0 AND quantity > upper_limit
"""

DEMAND_VALUE_ROLLUP_SQL = f"""
SELECT year(delivery_date)::INT AS delivery_year,
       CASE grouping(segment_profit_center, department, plant)
            WHEN 0 THEN 'plant' WHEN 1 THEN 'department' WHEN 3 THEN 'segment' ELSE 'total'
       END AS org_level,
       segment_profit_center, department, plant, count(*) AS line_count,
       count(*) - count({_VALUE}) AS unvalued_lines, {_DEMAND_VALUE}
FROM ({UNIQUE_DEMAND_LINES_SQL})
GROUP BY delivery_year, ROLLUP (segment_profit_center, department, plant)
"""

DEMAND_BY_HISTORIC_ORG_SQL = f"""
SELECT year(delivery_date)::INT AS delivery_year, historic_segment,
       segment_profit_center AS current_segment, count(*) AS line_count, {_DEMAND_VALUE}
FROM (
    SELECT l.*, v.segment_profit_center AS historic_segment
    FROM ({UNIQUE_DEMAND_LINES_SQL}) l
    LEFT JOIN ({PROFIT_CENTER_VERSIONS_SQL}) v
           ON v.profit_center = l.profit_center AND delivery_date BETWEEN valid_from AND valid_to
    QUALIFY row_number() OVER (
        PARTITION BY sk_demand ORDER BY valid_from DESC, v.segment_profit_center) = 1)
GROUP BY 1, 2, 3
"""

ABC_VALUE_CLASSES_SQL = f"""
SELECT plant, business_key, demand_value, value_rank, running / whole AS cumulative_share,
       CASE WHEN (running - demand_value) * 100 < whole * 80 THEN 'A'
            WHEN (running - demand_value) * 100 < whole * 95 THEN 'B' ELSE 'C' END AS abc_class
FROM (
    SELECT *, row_number() OVER by_value AS value_rank, sum(demand_value) OVER by_value AS running,
           sum(demand_value) OVER (PARTITION BY plant) AS whole
    FROM (SELECT plant, business_key, {_DEMAND_VALUE} FROM ({UNIQUE_DEMAND_LINES_SQL})
          WHERE year(delivery_date) = 2025 GROUP BY 1, 2)
    WHERE demand_value > 0
    WINDOW by_value AS (PARTITION BY plant ORDER BY demand_value DESC, business_key))
"""

TOP_CUSTOMERS_PER_PLANT_SQL = f"""
SELECT plant,
       (row_number() OVER (PARTITION BY plant ORDER BY demand_value DESC, customer_number))::INT
           AS value_rank,
       customer_number, demand_value, order_count,
       demand_value / nullif(sum(demand_value) OVER (PARTITION BY plant), 0) AS plant_share
FROM (SELECT plant, customer_number, {_DEMAND_VALUE}, count(DISTINCT order_number) AS order_count
      FROM ({UNIQUE_DEMAND_LINES_SQL})
      WHERE year(delivery_date) = 2025 AND customer_number IS NOT NULL GROUP BY 1, 2)
QUALIFY value_rank <= 10
"""

_CONVERTED_SCHEDULE_LINES = with_base_quantity(
    f"""
    SELECT business_key, s.delivery_date, scheduled_qty, sales_uom, base_uom, numerator, denominator
    FROM (SELECT order_number, order_item, delivery_date, scheduled_qty
          FROM ({TYPED_SCHEDULE_LINES_SQL})
          WHERE schedule_line IS NOT NULL AND delivery_date IS NOT NULL
            AND scheduled_qty IS NOT NULL
          QUALIFY row_number() OVER (PARTITION BY order_number, order_item, schedule_line
                                     ORDER BY delivery_date, scheduled_qty) = 1) s
    JOIN ({UNIQUE_DEMAND_LINES_SQL}) USING (order_number, order_item)
    LEFT JOIN ({UNIQUE_RATIOS_SQL}) USING (material_number, sales_uom)
    """,
    "scheduled_qty",
)

WEEKLY_SCHEDULED_DEMAND_SQL = f"""
SELECT business_key, date_trunc('week', delivery_date)::DATE AS week_start, count(*) AS line_count,
       sum(quantity_base_uom)::BIGINT AS quantity
FROM ({_CONVERTED_SCHEDULE_LINES}) GROUP BY 1, 2
"""

OPEN_ORDER_BOOK_SQL = f"""
SELECT business_key, last_day(month_start) AS month_end, count(*) AS open_lines,
       coalesce(sum(quantity_base_uom), 0)::BIGINT AS open_quantity,
       coalesce(sum(quantity_base_uom) FILTER (datediff('month', month_start, delivery_date) = 1),
                0)::BIGINT AS due_next_month
FROM ({UNIQUE_DEMAND_LINES_SQL})
JOIN (SELECT order_number, min(order_date) AS ordered FROM ({SILVER_ORDERS_SQL}) GROUP BY ALL)
    USING (order_number)
JOIN {_MONTHS} ON ordered <= last_day(month_start) AND delivery_date > last_day(month_start)
GROUP BY 1, 2
"""

CONFIRMATION_RATE_SQL = f"""
SELECT plant, {_MONTH}, count(*) AS line_count,
       count(*) FILTER (confirmed_qty >= scheduled_qty) AS full_lines,
       full_lines / line_count AS full_rate
FROM (SELECT * FROM ({TYPED_SCHEDULE_LINES_SQL})
      WHERE schedule_line IS NOT NULL AND delivery_date IS NOT NULL
        AND confirmed_qty IS NOT NULL AND scheduled_qty > 0
      QUALIFY row_number() OVER (PARTITION BY order_number, order_item, schedule_line
                                 ORDER BY delivery_date, scheduled_qty, confirmed_qty) = 1)
JOIN (SELECT order_number, order_item, min(plant) AS plant FROM ({DEMAND_ITEMS_SQL}) GROUP BY ALL)
    USING (order_number, order_item)
WHERE plant IS NOT NULL GROUP BY 1, 2
"""

MATERIAL_SUCCESSOR_CHAINS_SQL = f"""
WITH RECURSIVE links AS (
    SELECT matnr AS material_number, werks AS plant, min(nfmat) AS successor FROM {cleaned_extract_sql("marc")}
    WHERE matnr IS NOT NULL AND werks IS NOT NULL GROUP BY ALL),
ends AS (
    SELECT material_number, plant FROM links WHERE successor IS NULL
    UNION (SELECT successor, plant FROM links WHERE successor IS NOT NULL
           EXCEPT SELECT material_number, plant FROM links)),
walked_back AS (
    SELECT material_number, plant, material_number AS final_material, 0 AS hops FROM ends
    UNION ALL
    SELECT l.material_number, l.plant, final_material, hops + 1
    FROM walked_back w JOIN links l ON l.successor = w.material_number AND l.plant = w.plant)
SELECT material_number, plant, final_material, hops, hops IS NULL AS in_loop
FROM links LEFT JOIN walked_back USING (material_number, plant)
"""

SUCCESSOR_DEMAND_HISTORY_SQL = f"""
SELECT coalesce(final_material, material_number) AS final_material, plant, base_uom, {_MONTH},
       coalesce(sum(quantity_base_uom), 0)::BIGINT AS quantity,
       coalesce(sum(quantity_base_uom) FILTER (c.final_material <> material_number), 0)::BIGINT
           AS inherited_quantity,
       count(DISTINCT material_number) AS material_count
FROM ({UNIQUE_DEMAND_LINES_SQL})
JOIN ({MATERIAL_SUCCESSOR_CHAINS_SQL}) c USING (material_number, plant)
WHERE {_IN_HISTORY} GROUP BY 1, 2, 3, 4
"""

_LINES_WITH_RETURNS = UNIQUE_DEMAND_LINES_SQL.replace(
    ORDER_TYPES, "('ORD-TYPE-A', 'ORD-TYPE-B', 'ORD-TYPE-C', 'ORD-TYPE-R')"
)

RETURN_RATES_SQL = f"""
SELECT business_key, year(delivery_date)::INT AS delivery_year,
       coalesce(sum(quantity_base_uom) FILTER (order_type <> 'ORD-TYPE-R'), 0)::BIGINT
           AS ordered_quantity,
       coalesce(-sum(quantity_base_uom) FILTER (order_type = 'ORD-TYPE-R'), 0)::BIGINT
           AS returned_quantity,
       if(ordered_quantity > 0, returned_quantity / ordered_quantity, NULL) AS return_rate
FROM ({_LINES_WITH_RETURNS}) WHERE {_IN_HISTORY} GROUP BY 1, 2
"""

MATERIALS_ORDERED_TOGETHER_SQL = f"""
WITH members AS MATERIALIZED (
    SELECT *, count(*) OVER (PARTITION BY material_number) AS orders,
           count(DISTINCT order_number) OVER () AS baskets
    FROM (SELECT DISTINCT order_number, material_number FROM ({UNIQUE_DEMAND_LINES_SQL})))
SELECT a.material_number, b.material_number AS companion_material, count(*) AS shared_orders,
       a.orders AS material_orders, b.orders AS companion_orders, count(*) / a.orders AS confidence,
       count(*) / a.orders / (b.orders / a.baskets) AS lift
FROM members a JOIN members b USING (order_number)
WHERE a.material_number <> b.material_number
GROUP BY 1, 2, a.orders, b.orders, a.baskets
HAVING count(*) >= 5 AND count(*) * a.baskets > a.orders * b.orders
"""

PRICE_ELASTICITY_SQL = f"""
WITH sole AS (
    SELECT * FROM ({SILVER_ORDERS_SQL})
    QUALIFY count(*) OVER (PARTITION BY order_number, order_item) = 1),
centred AS (
    SELECT material_number, [material_number, plant, sales_uom_vbap, item_currency] AS cell,
           ln(net_price) - avg(ln(net_price)) OVER cells AS x,
           ln(order_qty) - avg(ln(order_qty)) OVER cells AS y
    FROM sole
    WHERE order_type IN {ORDER_TYPES} AND order_qty > 0 AND net_price > 0
      AND material_number || plant || sales_uom_vbap || item_currency IS NOT NULL
    WINDOW cells AS (PARTITION BY material_number, plant, sales_uom_vbap, item_currency)
    QUALIFY count(DISTINCT net_price) OVER cells > 1),
fitted AS (
    SELECT *, sum(x * y) OVER alike / sum(x * x) OVER alike AS slope
    FROM centred
    LEFT JOIN (SELECT matnr AS material_number, min(matkl) AS material_group
               FROM {cleaned_extract_sql("mara")} GROUP BY 1) USING (material_number)
    WINDOW alike AS (PARTITION BY material_group)),
estimates AS (
    SELECT material_group, count(DISTINCT cell) AS cell_count, count(*) AS line_count, slope,
           sqrt(sum(pow(y - slope * x, 2)) / nullif(line_count - cell_count - 1, 0) / sum(x * x))
               AS spread
    FROM fitted GROUP BY material_group, slope)
SELECT material_group, cell_count, line_count, if(abs(slope) <= 0.0001, 0, slope) AS elasticity,
       if(spread <= 0.0001, 0, spread) AS standard_error
FROM estimates
"""
