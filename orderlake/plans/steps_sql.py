"""DuckDB reference queries over the raw extracts, used to test the intermediate Spark steps."""

from orderlake.plans.silver import ORDER_COLUMNS
from orderlake.plans.sql import (
    DEMAND_ITEMS_SQL,
    IN_SCOPE,
    MATERIAL_PLANT_ATTRIBUTES_SQL,
    SILVER_ORDERS_SQL,
    SILVER_PROFIT_CENTERS_SQL,
    TYPED_HEADERS_SQL,
    TYPED_ITEMS_SQL,
    TYPED_SCHEDULE_LINES_SQL,
    UNIQUE_MATERIALS_SQL,
    UNIQUE_PRICES_SQL,
    UNIQUE_RATIOS_SQL,
    VERSIONS_IN_FORCE_SQL,
    cleaned_extract_sql,
    day,
    number,
    with_base_quantity,
)

STAMPED_HEADERS_SQL = f"""
SELECT mandt, vbeln, erdat, auart, vkorg, vtweg, spart, netwr, waerk, kunnr, bstnk,
       TIMESTAMP '2026-01-01 06:00:00' AS _ingested_at, 'vbak.parquet' AS _source_file
FROM {cleaned_extract_sql("vbak")}
"""

DATE_READINGS_SQL = f"""
SELECT edatu, count(*) AS row_count, {day("edatu")} AS delivery_date FROM vbep GROUP BY edatu
"""

QUANTITY_READINGS_SQL = f"""
SELECT kwmeng, count(*) AS row_count, {number("kwmeng", 3)} AS order_qty FROM vbap GROUP BY kwmeng
"""

FIRST_SCHEDULE_LINES_SQL = "SELECT * FROM vbep WHERE etenr = '0001'"

ACTIVE_ITEMS_SQL = "SELECT * FROM vbap WHERE coalesce(abgru, '') = ''"

ITEMS_IN_DEMAND_CATEGORIES_SQL = "SELECT * FROM vbap WHERE nullif(pstyv, '') <> 'YOPR'"

MATERIAL_TEXTS_SQL = "SELECT mandt, matnr, spras, maktx FROM makt WHERE spras = 'E'"

ORGANISATION_CANDIDATES_SQL = f"""
SELECT DISTINCT matnr AS material_number, werks AS plant, versions.*
FROM {cleaned_extract_sql("marc")} JOIN ({VERSIONS_IN_FORCE_SQL}) versions ON prctr = profit_center
"""

ONE_ITEM_PER_KEY_SQL = f"""
SELECT *, count(*) OVER (PARTITION BY vbeln, posnr) AS copies FROM {cleaned_extract_sql("vbap")} item
QUALIFY row_number() OVER (PARTITION BY vbeln, posnr ORDER BY item) = 1
"""

JOINED_SCHEDULE_LINES_SQL = f"""
SELECT {", ".join(ORDER_COLUMNS[:-1])}, coalesce(item_base_uom, line_base_uom) AS base_uom
FROM ({TYPED_HEADERS_SQL})
JOIN ({TYPED_SCHEDULE_LINES_SQL}) USING (order_number)
JOIN ({TYPED_ITEMS_SQL}) USING (order_number, order_item)
"""

STATED_BASE_UNITS_SQL = f"""
SELECT order_number, order_item, item_base_uom, line_base_uom,
       coalesce(item_base_uom, line_base_uom) AS base_uom
FROM ({TYPED_HEADERS_SQL})
JOIN ({DEMAND_ITEMS_SQL}) USING (order_number)
JOIN ({TYPED_SCHEDULE_LINES_SQL}) USING (order_number, order_item)
WHERE schedule_line = '0001'
"""

ORDERS_IN_SCOPE_SQL = f"SELECT * FROM ({SILVER_ORDERS_SQL}) WHERE {IN_SCOPE}"

_LINES = f"(SELECT order_number, order_item, material_number, plant FROM ({SILVER_ORDERS_SQL}))"

LINES_WITH_MATERIAL_SQL = f"""
SELECT * FROM {_LINES} LEFT JOIN ({UNIQUE_MATERIALS_SQL}) USING (material_number, plant)
"""

LINES_WITH_BASE_UNIT_SQL = f"""
SELECT order_number, order_item, material_number, plant, base_uom FROM ({LINES_WITH_MATERIAL_SQL})
"""

LINES_WITH_RATIO_SQL = f"""
SELECT * FROM (SELECT order_number, order_item, material_number, sales_uom_vbap AS sales_uom
               FROM ({SILVER_ORDERS_SQL}))
LEFT JOIN ({UNIQUE_RATIOS_SQL}) USING (material_number, sales_uom)
"""

LINES_WITH_PRICE_SQL = f"""
SELECT * FROM {_LINES} LEFT JOIN ({UNIQUE_PRICES_SQL}) USING (material_number, plant)
"""

LINES_WITH_ORGANISATION_SQL = f"""
SELECT order_number, order_item, profit_center, segment_profit_center, department
FROM ({LINES_WITH_MATERIAL_SQL}) LEFT JOIN ({SILVER_PROFIT_CENTERS_SQL}) USING (profit_center)
"""

PLACED_LINES_SQL = f"""
{LINES_WITH_ORGANISATION_SQL} WHERE segment_profit_center IS NOT NULL AND department IS NOT NULL
"""

_LINES_WITH_UNITS = f"""
SELECT *, line_base_uom AS base_uom
FROM ({TYPED_SCHEDULE_LINES_SQL})
JOIN (SELECT DISTINCT order_number, order_item, material_number FROM ({TYPED_ITEMS_SQL}))
    USING (order_number, order_item)
LEFT JOIN ({UNIQUE_RATIOS_SQL}) USING (material_number, sales_uom)
"""

CONFIRMED_BASE_QUANTITIES_SQL = f"""
SELECT order_number, order_item, schedule_line, confirmed_qty, conversion_rule, quantity_base_uom
FROM ({with_base_quantity(_LINES_WITH_UNITS, "confirmed_qty")})
"""

SERIES_NAMES_SQL = f"""
SELECT material_number, plant, concat(segment_profit_center, plant, material_number) AS business_key
FROM ({MATERIAL_PLANT_ATTRIBUTES_SQL})
"""

LINE_IDENTIFIERS_SQL = f"""
SELECT order_number, order_item, schedule_line,
       md5(concat_ws('|', order_number, order_item, schedule_line)) AS sk_demand
FROM ({TYPED_SCHEDULE_LINES_SQL})
"""

ITEM_VALUES_SQL = f"""
SELECT order_number, order_item, net_value,
       if(abs(exact) % 0.02 = 0.005, trunc(exact, 2), round(exact, 2))::DECIMAL(38, 2)
           AS computed_value
FROM (SELECT *, net_price::DECIMAL(20, 2) * order_qty AS exact FROM ({TYPED_ITEMS_SQL}))
"""
