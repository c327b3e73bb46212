"""DuckDB reference SQL over the raw extracts, used to test the Spark quality checks and audits."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from orderlake.plans.sql import (
    CONVERTED_ORDERS_SQL,
    DEMAND_REPORT_SQL,
    IN_SCOPE,
    MATERIAL_PLANT_ATTRIBUTES_SQL,
    ORDER_TYPES,
    PLANTS,
    SILVER_MATERIALS_SQL,
    SILVER_ORDERS_SQL,
    SILVER_PROFIT_CENTERS_SQL,
    SILVER_VALUATION_SQL,
    cleaned_extract_sql,
    day,
    number,
)
from orderlake.sources.extracts import EXTRACTS


def union(statements: Iterable[str]) -> str:
    """Combine SQL statements with UNION ALL."""
    return "\nUNION ALL\n".join(f"({statement})" for statement in statements)


def checks(table_name: str, rows: str, fail_counts: Mapping[str, str]) -> str:
    """Build SQL that returns one check result per `fail_counts` aggregate over the `rows` query."""
    result_structs = ", ".join(
        f"{{'check_name': '{name}', 'fail_count': {expr}}}"
        for name, expr in fail_counts.items()
    )
    return f"""
    SELECT '{table_name}' AS table_name, check_name,
           CASE WHEN fail_count = 0 THEN 'PASS' ELSE 'WARN' END AS status, fail_count
    FROM (SELECT unnest([{result_structs}], recursive := true) FROM ({rows}))
    """


def missing_counts_sql(*columns: str) -> dict[str, str]:
    """Return SQL aggregates that count null or empty values, keyed by check name."""
    return {
        f"not_null:{name}": f"count(*) FILTER (coalesce({name}, '') = '')"
        for name in columns
    }


def surplus(*columns: str) -> dict[str, str]:
    """Return a SQL aggregate that counts duplicates on `columns`, keyed by check name."""
    return {
        "unique:"
        + ",".join(columns): f"count(*) - count(DISTINCT row({', '.join(columns)}))"
    }


TOO_EARLY = {
    "valid_delivery_date": "count(*) FILTER (delivery_date < DATE '2015-01-01')"
}
NOT_POSITIVE = {
    "positive:order_qty": "count(*) FILTER (order_qty <= 0)",
    "positive:net_price": "count(*) FILTER (net_price < 0)",
}

BRONZE_KEY_CHECKS_SQL = union(
    checks(
        f"bronze.{name}",
        f"FROM {cleaned_extract_sql(name)}",
        missing_counts_sql(*spec.key) | surplus(*spec.key),
    )
    for name, spec in EXTRACTS.items()
)

SILVER_QUALITY_CHECKS_SQL = union(
    [
        checks(
            "silver.orders",
            SILVER_ORDERS_SQL,
            missing_counts_sql("order_number", "material_number", "plant")
            | NOT_POSITIVE
            | TOO_EARLY,
        ),
        checks(
            "silver.materials",
            SILVER_MATERIALS_SQL,
            missing_counts_sql("material_number", "plant")
            | surplus("material_number", "plant"),
        ),
        checks(
            "silver.valuation",
            SILVER_VALUATION_SQL,
            missing_counts_sql("material_number", "plant"),
        ),
        checks(
            "silver.profit_centers",
            SILVER_PROFIT_CENTERS_SQL,
            missing_counts_sql("profit_center", "segment_profit_center"),
        ),
    ]
)

GOLD_QUALITY_CHECKS_SQL = checks(
    "gold.demand_rpt",
    f"SELECT *, business_key AS KEY FROM ({DEMAND_REPORT_SQL})",
    missing_counts_sql(
        "sk_demand", "KEY", "material_number", "plant", "segment_profit_center"
    )
    | surplus("sk_demand")
    | {"positive:quantity_base_uom": "count(*) FILTER (quantity_base_uom <= 0)"}
    | TOO_EARLY,
)

CUSTOM_RULE_CHECKS_SQL = f"""
WITH outcomes AS (
    SELECT delivery_date >= order_date AS delivery_after_order,
           confirmed_qty <= order_qty AS confirmed_within_order,
           sales_uom = sales_uom_vbap AS same_sales_unit
    FROM ({SILVER_ORDERS_SQL}))
SELECT check_name, null_fails, CASE WHEN fail_count = 0 THEN 'PASS' ELSE 'WARN' END AS status,
       fail_count
FROM (
    SELECT 'delivery_after_order', false, count(*) FROM outcomes WHERE NOT delivery_after_order
    UNION ALL SELECT 'delivery_after_order', true, count(*) FROM outcomes
              WHERE delivery_after_order IS NOT TRUE
    UNION ALL SELECT 'confirmed_within_order', false, count(*) FROM outcomes
              WHERE NOT confirmed_within_order
    UNION ALL SELECT 'confirmed_within_order', true, count(*) FROM outcomes
              WHERE confirmed_within_order IS NOT TRUE
    UNION ALL SELECT 'same_sales_unit', false, count(*) FROM outcomes WHERE NOT same_sales_unit
    UNION ALL SELECT 'same_sales_unit', true, count(*) FROM outcomes
              WHERE same_sales_unit IS NOT TRUE
) results (check_name, null_fails, fail_count)
"""

TALLIES = """
    count(*) FILTER (status = 'PASS') AS pass_count,
    count(*) FILTER (status = 'WARN') AS warn_count,
    coalesce(sum(fail_count), 0)::BIGINT AS fail_total
"""

QUALITY_LOG_HISTORY_SQL = f"""
WITH silver AS (SELECT {TALLIES} FROM ({SILVER_QUALITY_CHECKS_SQL}))
SELECT '20260101T060000Z' AS run_id, NULL::VARCHAR AS layer, * FROM silver
UNION ALL SELECT '20260101T120000Z', 'silver', * FROM silver
UNION ALL SELECT '20260101T120000Z', 'gold', {TALLIES} FROM ({GOLD_QUALITY_CHECKS_SQL})
"""

FAILED_ORDER_LINES_SQL = f"""
SELECT order_number, order_item, material_number, plant, order_qty, net_price, delivery_date,
       concat_ws(',',
           CASE WHEN order_number IS NULL THEN 'not_null:order_number' END,
           CASE WHEN material_number IS NULL THEN 'not_null:material_number' END,
           CASE WHEN plant IS NULL THEN 'not_null:plant' END,
           CASE WHEN order_qty <= 0 THEN 'positive:order_qty' END,
           CASE WHEN net_price < 0 THEN 'positive:net_price' END,
           CASE WHEN delivery_date < DATE '2015-01-01' THEN 'valid_delivery_date' END
       ) AS failed_checks
FROM ({SILVER_ORDERS_SQL}) WHERE failed_checks <> ''
"""

REPEATED_KEY_REPORT_SQL = union(f"""
    SELECT '{name}' AS table_name, parts[1] AS key_1, parts[2] AS key_2, parts[3] AS key_3,
           count(*) AS row_count, count(DISTINCT [{", ".join(spec.columns)}]) AS variants
    FROM (SELECT *, [{", ".join(spec.key)}] AS parts FROM {cleaned_extract_sql(name)})
    GROUP BY parts HAVING count(*) > 1
    """ for name, spec in EXTRACTS.items())

_TYPED_COLUMNS = {
    "vbak": {"erdat": day("erdat"), "netwr": number("netwr", 2)},
    "vbap": {
        "kwmeng": number("kwmeng", 3),
        "netpr": number("netpr", 2),
        "netwr": number("netwr", 2),
    },
    "vbep": {"edatu": day("edatu"), "bmeng": number("bmeng", 3)},
    "mbew": {"verpr": number("verpr", 4), "stprs": number("stprs", 4)},
    "marm": {"umrez": number("umrez", 6), "umren": number("umren", 6)},
    "cepc": {"datab": day("datab"), "datbi": day("datbi")},
}

UNREADABLE_VALUE_AUDIT_SQL = union(
    f"""
    WITH cells AS (SELECT {column} AS text, {parse_expr} IS NOT NULL AS readable FROM {cleaned_extract_sql(table)})
    SELECT '{table}' AS table_name, '{column}' AS column_name,
           count(*) - count(text) AS missing_count, count(*) FILTER (readable) AS readable_count,
           count(text) FILTER (NOT readable) AS unreadable_count,
           (SELECT text FROM cells WHERE text IS NOT NULL AND NOT readable
            GROUP BY text ORDER BY count(*) DESC, text LIMIT 1) AS commonest_unreadable
    FROM cells
    """
    for table, columns in _TYPED_COLUMNS.items()
    for column, parse_expr in columns.items()
)

ORPHAN_REFERENCE_AUDIT_SQL = union(
    f"""
    SELECT '{child}' AS child_table, '{parent}' AS parent_table, count(*) AS child_rows,
           count(*) FILTER (NOT complete) AS null_key_rows,
           count(*) FILTER (complete AND found IS NULL) AS orphan_rows,
           count(DISTINCT link) FILTER (complete AND found IS NULL) AS orphan_keys
    FROM (SELECT [{child_key}] AS link, list_count(link) = len(link) AS complete
          FROM {cleaned_extract_sql(child)})
    LEFT JOIN (SELECT DISTINCT [{parent_key}] AS link, true AS found FROM {parent}) USING (link)
    """
    for child, child_key, parent, parent_key in [
        ("vbap", "vbeln", "vbak", "vbeln"),
        ("vbep", "vbeln, posnr", "vbap", "vbeln, posnr"),
        ("vbap", "matnr, werks", "marc", "matnr, werks"),
        ("marc", "matnr", "mara", "matnr"),
        ("marc", "matnr, werks", "mbew", "matnr, bwkey"),
        ("marc", "prctr", "cepc", "prctr"),
    ]
)

HEADER_VALUE_RECONCILIATION_SQL = f"""
SELECT vbeln AS order_number, header_value, coalesce(items, 0) AS item_count,
       coalesce(worth, 0)::DECIMAL(38, 2) AS item_value,
       (header_value - item_value)::DECIMAL(38, 2) AS difference
FROM (SELECT vbeln, min({number("netwr", 2)}) AS header_value FROM {cleaned_extract_sql("vbak")} GROUP BY vbeln)
LEFT JOIN (SELECT vbeln, count(*) AS items, sum({number("netwr", 2)}) AS worth
           FROM {cleaned_extract_sql("vbap")} WHERE abgru IS NULL GROUP BY vbeln) USING (vbeln)
WHERE vbeln IS NOT NULL AND difference <> 0
"""

REPORT_LOSS_FUNNEL_SQL = f"""
WITH first_lines AS (SELECT vbeln, posnr, {day("edatu")} AS due FROM vbep WHERE etenr = '0001'),
traced AS (
    SELECT CASE
        WHEN abgru IS NOT NULL THEN 'rejected'
        WHEN pstyv IS NULL OR pstyv = 'YOPR' THEN 'excluded_category'
        WHEN NOT EXISTS (FROM vbak h WHERE h.vbeln = i.vbeln) THEN 'no_header'
        WHEN NOT EXISTS (FROM first_lines l WHERE l.vbeln = i.vbeln AND l.posnr = i.posnr)
            THEN 'no_first_line'
        WHEN werks IS NULL OR werks NOT IN {PLANTS} THEN 'other_plant'
        WHEN NOT EXISTS (FROM vbak h WHERE h.vbeln = i.vbeln AND auart IN {ORDER_TYPES})
            THEN 'other_order_type'
        WHEN NOT EXISTS (FROM first_lines l
                         WHERE l.vbeln = i.vbeln AND l.posnr = i.posnr AND due IS NOT NULL)
            THEN 'no_delivery_date'
        WHEN a.plant IS NULL THEN 'no_plant_master'
        WHEN segment_profit_center IS NULL OR department IS NULL THEN 'no_organisation'
        ELSE 'reported' END AS found
    FROM {cleaned_extract_sql("vbap")} i
    LEFT JOIN ({MATERIAL_PLANT_ATTRIBUTES_SQL}) a ON material_number = matnr AND plant = werks)
SELECT outcome, count(found) AS item_rows
FROM unnest(['rejected', 'excluded_category', 'no_header', 'no_first_line', 'other_plant',
             'other_order_type', 'no_delivery_date', 'no_plant_master', 'no_organisation',
             'reported']) outcomes (outcome)
LEFT JOIN traced ON found = outcome
GROUP BY outcome
"""

MASTER_DATA_GAPS_SQL = f"""
WITH lines AS (
    SELECT o.*, a.plant IS NOT NULL AS listed, segment_profit_center, department, unit_price
    FROM (FROM ({CONVERTED_ORDERS_SQL}) WHERE {IN_SCOPE} AND material_number IS NOT NULL) o
    LEFT JOIN ({MATERIAL_PLANT_ATTRIBUTES_SQL}) a
           ON a.material_number = o.material_number AND a.plant = o.plant)
SELECT material_number, plant, gap, count(*) AS line_count, max(delivery_date) AS last_delivery
FROM (
    SELECT *, 'no_plant_master' AS gap FROM lines WHERE NOT listed
    UNION ALL SELECT *, 'no_organisation' FROM lines
              WHERE listed AND (segment_profit_center IS NULL OR department IS NULL)
    UNION ALL SELECT *, 'no_price' FROM lines WHERE listed AND unit_price IS NULL
    UNION ALL SELECT *, 'no_ratio' FROM lines
              WHERE listed AND order_qty IS NOT NULL AND conversion_rule = 'fallback')
GROUP BY ALL
"""

ORDER_MASTER_CONFLICTS_SQL = union(f"""
    SELECT plant, '{name}' AS attribute, o.{name} AS order_value, a.{name} AS master_value,
           count(*) AS line_count, count(DISTINCT material_number) AS material_count
    FROM ({SILVER_ORDERS_SQL}) o
    JOIN ({MATERIAL_PLANT_ATTRIBUTES_SQL}) a USING (material_number, plant)
    WHERE o.{name} <> a.{name} GROUP BY ALL
    """ for name in ("profit_center", "purchasing_group", "base_uom"))

MISSPELT_CODES_SQL = """
WITH known AS (
    SELECT 'matnr' AS column_name, matnr AS code FROM marc UNION SELECT 'werks', werks FROM marc
    UNION SELECT 'vrkme', meinh FROM marm UNION SELECT 'vrkme', meins FROM mara
), used AS (
    SELECT column_name, code, count(*) AS item_rows
    FROM (UNPIVOT vbap ON matnr, werks, vrkme INTO NAME column_name VALUE code)
    ANTI JOIN known USING (column_name, code) WHERE code <> '' GROUP BY ALL
)
SELECT used.*, count(known.code) AS candidates,
       if(candidates = 1, min(known.code), NULL) AS suggestion
FROM used LEFT JOIN known
    ON known.column_name = used.column_name AND known.code <> ''
   AND ltrim(upper(trim(known.code, ' ')), '0') = ltrim(upper(trim(used.code, ' ')), '0')
GROUP BY 1, 2, 3
"""
