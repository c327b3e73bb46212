"""DuckDB SQL reference implementation of the layers over the raw extracts, used to test the Spark plans."""

from __future__ import annotations


def day(column: str) -> str:
    """Return SQL that parses a `yyyyMMdd` date."""
    return (
        f"CASE WHEN regexp_full_match({column}, '[0-9]{{8}}') AND {column} >= '0001' "
        f"THEN try_strptime({column}, '%Y%m%d')::DATE END"
    )


def number(column: str, scale: int) -> str:
    """Return SQL that parses a string as a decimal with the given scale."""
    pattern = (
        r"[[:space:]]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[[:space:]]*"
    )
    return (
        f"CASE WHEN regexp_full_match({column}, '{pattern}') "
        f"THEN TRY_CAST({column} AS DECIMAL(18, {scale})) END"
    )


def cleaned_extract_sql(table_name: str) -> str:
    """Return SQL that reads an extract with empty strings converted to null."""
    return f"(SELECT nullif(COLUMNS('(.*)'), '') AS \"\\1\" FROM {table_name})"


def with_base_quantity(rows: str, quantity_column: str) -> str:
    """Return SQL that adds `conversion_rule` and `quantity_base_uom` to rows with units and a ratio.

    DuckDB divides decimals as doubles, so each rounding step is done on scaled integers.
    """

    def to_scaled_integer(column: str, scale: int) -> str:
        return f"(abs({column})::DECIMAL(30, {scale}) * {10**scale})::HUGEINT"

    numerator = to_scaled_integer("numerator", 6)
    denominator = to_scaled_integer("denominator", 6)
    quotient = f"(({numerator} * {10**20} + {denominator} // 2) // {denominator})"
    millionths = f"(({to_scaled_integer(quantity_column, 3)} * {quotient} + {5 * 10**16}) // {10**17})"
    return f"""
    SELECT * EXCLUDE (thousandths),
           CASE WHEN sales_uom = base_uom THEN 'same_unit'
                WHEN thousandths < {10**18} THEN 'ratio' ELSE 'fallback' END AS conversion_rule,
           CASE WHEN conversion_rule = 'ratio'
                THEN (sign({quantity_column}) * sign(numerator) * (thousandths // 1000))::BIGINT
                ELSE trunc({quantity_column})::BIGINT END AS quantity_base_uom
    FROM (SELECT *, CASE WHEN abs({quantity_column}::DOUBLE * numerator / denominator) < 1.1e15
                         THEN ({millionths} + 500) // 1000 END AS thousandths
          FROM ({rows}))
    """


PLANTS = "('PLNT-01', 'PLNT-02', 'PLNT-03', 'PLNT-04', 'PLNT-05', 'PLNT-06')"
ORDER_TYPES = "('ORD-TYPE-A', 'ORD-TYPE-B', 'ORD-TYPE-C')"

TYPED_HEADERS_SQL = f"""
SELECT vbeln AS order_number, {day("erdat")} AS order_date, auart AS order_type,
       vkorg AS sales_org, vtweg AS distribution_channel, spart AS division,
       {number("netwr", 2)} AS header_net_value, waerk AS currency, kunnr AS customer_number,
       bstnk AS customer_po
FROM {cleaned_extract_sql("vbak")}
"""

TYPED_SCHEDULE_LINES_SQL = f"""
SELECT vbeln AS order_number, posnr AS order_item, etenr AS schedule_line,
       {day("edatu")} AS delivery_date, {number("wmeng", 3)} AS scheduled_qty,
       {number("bmeng", 3)} AS confirmed_qty, vrkme AS sales_uom, meins AS line_base_uom
FROM {cleaned_extract_sql("vbep")}
"""

TYPED_ITEMS_SQL = f"""
SELECT vbeln AS order_number, posnr AS order_item, matnr AS material_number, werks AS plant,
       pstyv AS item_category, {number("kwmeng", 3)} AS order_qty, vrkme AS sales_uom_vbap,
       meins AS item_base_uom, {number("netpr", 2)} AS net_price, {number("netwr", 2)} AS net_value,
       waerk AS item_currency, prctr AS profit_center, arktx AS item_description,
       ekgrp AS purchasing_group
FROM {cleaned_extract_sql("vbap")}
"""

DEMAND_ITEMS_SQL = f"{TYPED_ITEMS_SQL} WHERE abgru IS NULL AND pstyv <> 'YOPR'"

SILVER_ORDERS_SQL = f"""
SELECT order_number, order_item, h.* EXCLUDE (order_number), schedule_line, delivery_date,
       confirmed_qty, sales_uom, i.* EXCLUDE (order_number, order_item, item_base_uom),
       coalesce(item_base_uom, line_base_uom) AS base_uom
FROM ({TYPED_HEADERS_SQL}) h
JOIN ({TYPED_SCHEDULE_LINES_SQL}) l USING (order_number)
JOIN ({DEMAND_ITEMS_SQL}) i USING (order_number, order_item)
WHERE schedule_line = '0001'
"""

SILVER_MATERIALS_SQL = f"""
SELECT c.matnr AS material_number, werks AS plant, dispo AS mrp_controller, prctr AS profit_center,
       ekgrp AS purchasing_group, dismm AS mrp_type, meins AS base_uom, matkl AS material_group,
       mtart AS material_type, maktx AS material_description
FROM {cleaned_extract_sql("marc")} c
LEFT JOIN {cleaned_extract_sql("mara")} a ON a.matnr = c.matnr
LEFT JOIN {cleaned_extract_sql("makt")} t ON t.matnr = c.matnr AND t.spras = 'E'
"""

SILVER_VALUATION_SQL = f"""
SELECT matnr AS material_number, bwkey AS plant, {number("verpr", 4)} AS moving_avg_price,
       {number("stprs", 4)} AS standard_price, bklas AS valuation_class, vprsv AS price_control
FROM {cleaned_extract_sql("mbew")}
"""

SILVER_UOM_CONVERSION_SQL = f"""
SELECT matnr AS material_number, meinh AS alt_uom, {number("umrez", 6)} AS numerator,
       {number("umren", 6)} AS denominator
FROM {cleaned_extract_sql("marm")} WHERE denominator > 0
"""

PROFIT_CENTER_VERSIONS_SQL = f"""
SELECT prctr AS profit_center, nprctr AS segment_profit_center, abtei AS department,
       {day("datab")} AS valid_from, {day("datbi")} AS valid_to
FROM {cleaned_extract_sql("cepc")} WHERE spras = 'P'
"""

VERSIONS_IN_FORCE_SQL = f"""
SELECT * FROM ({PROFIT_CENTER_VERSIONS_SQL}) WHERE DATE '2026-01-01' BETWEEN valid_from AND valid_to
"""

SILVER_PROFIT_CENTERS_SQL = f"""
SELECT * FROM ({VERSIONS_IN_FORCE_SQL})
QUALIFY row_number() OVER (
    PARTITION BY profit_center
    ORDER BY valid_from DESC, segment_profit_center, department, valid_to) = 1
"""

UNIQUE_MATERIALS_SQL = f"""
SELECT * FROM ({SILVER_MATERIALS_SQL}) WHERE material_number IS NOT NULL AND plant IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY material_number, plant
    ORDER BY mrp_controller, profit_center, purchasing_group, mrp_type, base_uom, material_group,
             material_type, material_description) = 1
"""

UNIQUE_PRICES_SQL = f"""
SELECT material_number, plant, moving_avg_price AS unit_price, valuation_class
FROM ({SILVER_VALUATION_SQL})
QUALIFY row_number() OVER (
    PARTITION BY material_number, plant
    ORDER BY moving_avg_price, standard_price, valuation_class) = 1
"""

UNIQUE_RATIOS_SQL = f"""
SELECT material_number, alt_uom AS sales_uom, numerator, denominator
FROM ({SILVER_UOM_CONVERSION_SQL})
QUALIFY row_number() OVER (
    PARTITION BY material_number, alt_uom ORDER BY numerator, denominator) = 1
"""

MATERIAL_PLANT_ATTRIBUTES_SQL = f"""
SELECT material_number, plant, mrp_controller, profit_center, purchasing_group, base_uom,
       material_description, unit_price, valuation_class, segment_profit_center, department
FROM ({UNIQUE_MATERIALS_SQL})
LEFT JOIN ({UNIQUE_PRICES_SQL}) USING (material_number, plant)
LEFT JOIN ({SILVER_PROFIT_CENTERS_SQL}) USING (profit_center)
"""

CONVERTED_ORDERS_SQL = with_base_quantity(
    f"""
    SELECT * FROM (
        SELECT * EXCLUDE (base_uom, profit_center, purchasing_group)
                 REPLACE (sales_uom_vbap AS sales_uom)
        FROM ({SILVER_ORDERS_SQL}))
    LEFT JOIN (SELECT material_number, plant, min(base_uom) AS base_uom
               FROM ({SILVER_MATERIALS_SQL}) GROUP BY ALL) USING (material_number, plant)
    LEFT JOIN ({UNIQUE_RATIOS_SQL}) USING (material_number, sales_uom)
    """,
    "order_qty",
)

BASE_QUANTITY_CONVERSION_SQL = f"""
SELECT order_number, order_item, material_number, plant, sales_uom, base_uom, order_qty,
       conversion_rule, quantity_base_uom
FROM ({CONVERTED_ORDERS_SQL})
"""

IN_SCOPE = (
    f"plant IN {PLANTS} AND order_type IN {ORDER_TYPES} AND delivery_date IS NOT NULL"
)

DEMAND_REPORT_SQL = f"""
SELECT md5(order_number || '|' || order_item || '|' || schedule_line) AS sk_demand, order_number,
       order_item, schedule_line, delivery_date, material_number, plant, item_category,
       mrp_controller, profit_center, segment_profit_center, department, purchasing_group,
       a.base_uom, sales_uom, quantity_base_uom, order_qty, material_description, unit_price,
       valuation_class, order_type, sales_org, distribution_channel, customer_number,
       segment_profit_center || plant || material_number AS business_key
FROM ({CONVERTED_ORDERS_SQL})
JOIN ({MATERIAL_PLANT_ATTRIBUTES_SQL}) a USING (material_number, plant)
WHERE {IN_SCOPE} AND segment_profit_center IS NOT NULL AND department IS NOT NULL
"""

LINE_DETAILS = """
    material_number, plant, item_category, mrp_controller, profit_center, segment_profit_center,
    department, purchasing_group, base_uom, sales_uom, quantity_base_uom, order_qty,
    material_description, unit_price, valuation_class, order_type, sales_org, distribution_channel,
    customer_number, business_key
"""

UNIQUE_DEMAND_LINES_SQL = f"""
SELECT *, count(*) OVER (PARTITION BY sk_demand) AS copies FROM ({DEMAND_REPORT_SQL})
QUALIFY row_number() OVER (
    PARTITION BY sk_demand
    ORDER BY order_number, order_item, schedule_line, delivery_date, {LINE_DETAILS}) = 1
"""
