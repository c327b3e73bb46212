"""DuckDB reference queries that mask the raw extracts, used to test the Spark plans."""

from __future__ import annotations

from orderlake.masking.stand_ins import DEFAULT_SEED
from orderlake.masking.steps import sample_shift_days
from orderlake.plans.sql import SILVER_VALUATION_SQL, cleaned_extract_sql, day


def token_lookup_sql(domain: str, column: str) -> str:
    """Build a scalar subquery that looks up a column's token in the `tokens` table."""
    return f"(SELECT token FROM tokens WHERE domain = '{domain}' AND real_value = {column})"


def delimited_record_sql(table: str, values: str) -> str:
    """Build a query that formats `values` as one pipe-delimited record per extract row."""
    return f"""
    SELECT '{table}' AS table_name,
           array_to_string([coalesce(value, '') FOR value IN fields], '|') AS record
    FROM (SELECT [{values}] AS fields FROM {cleaned_extract_sql(table)})
    """


MASTER_IDENTIFIERS_SQL = """
SELECT * FROM (
    SELECT 'material' AS domain, matnr AS real_value FROM mara
    UNION SELECT 'material', matnr FROM marc
    UNION SELECT 'material', matnr FROM makt
    UNION SELECT 'material', matnr FROM mbew
    UNION SELECT 'material', matnr FROM mvke
    UNION SELECT 'material', matnr FROM marm
    UNION SELECT 'plant', werks FROM marc
    UNION SELECT 'plant', bwkey FROM mbew
    UNION SELECT 'plant', dwerk FROM mvke
    UNION SELECT 'profit_center', prctr FROM cepc
    UNION SELECT 'segment', nprctr FROM cepc
    UNION SELECT 'sales_org', vkorg FROM mvke
) WHERE real_value <> ''
"""

_TOKEN = """
    printf(CASE domain WHEN 'material' THEN 'MAT-%06d' WHEN 'plant' THEN 'PLNT-%02d'
                       WHEN 'profit_center' THEN 'PC-%04d' WHEN 'segment' THEN 'SEG-%03d'
                       WHEN 'sales_org' THEN 'SORG-%02d' WHEN 'order' THEN 'ORD-%09d'
                       WHEN 'customer' THEN 'CUST-%04d' END,
           row_number() OVER numbering) AS token
"""

PSEUDONYM_DICTIONARY_SQL = f"""
SELECT domain, real_value, {_TOKEN} FROM ({MASTER_IDENTIFIERS_SQL})
WINDOW numbering AS (PARTITION BY domain ORDER BY real_value)
"""

EXTENDED_DICTIONARY_SQL = f"""
WITH items AS (
    SELECT 1 AS seen, matnr, werks, prctr FROM vbap
    UNION SELECT 2, matnr, werks, prctr FROM vbap_changes),
sightings AS (
    SELECT *, 0 AS seen FROM ({MASTER_IDENTIFIERS_SQL})
    UNION SELECT 'material', matnr, seen FROM items
    UNION SELECT 'plant', werks, seen FROM items
    UNION SELECT 'profit_center', prctr, seen FROM items)
SELECT domain, real_value, {_TOKEN}, edition
FROM (SELECT domain, real_value, min(seen) AS edition FROM sightings
      WHERE real_value <> '' GROUP BY ALL)
WINDOW numbering AS (PARTITION BY domain ORDER BY edition, real_value)
"""

MASKING_MANIFEST_SQL = f"""
SELECT coalesce(string_agg(token, ',' ORDER BY token) FILTER (domain = 'plant'), '') AS plant_codes,
       'ORD-TYPE-A,ORD-TYPE-B,ORD-TYPE-C' AS order_types,
       count(*) FILTER (domain = 'material') AS material_count,
       count(*) FILTER (domain = 'plant') AS plant_count,
       count(*) FILTER (domain = 'profit_center') AS profit_center_count,
       count(*) FILTER (domain = 'segment') AS segment_count
FROM ({PSEUDONYM_DICTIONARY_SQL})
"""

UNMAPPED_VALUE_AUDIT_SQL = f"""
SELECT table_name, column_name, real_value, count(*) AS row_count
FROM (
    SELECT 'marc', 'nfmat', 'material', nfmat FROM marc
    UNION ALL SELECT 'vbap', 'matnr', 'material', matnr FROM vbap
    UNION ALL SELECT 'vbap', 'werks', 'plant', werks FROM vbap
    UNION ALL SELECT 'marc', 'prctr', 'profit_center', prctr FROM marc
    UNION ALL SELECT 'vbap', 'prctr', 'profit_center', prctr FROM vbap
    UNION ALL SELECT 'vbak', 'vkorg', 'sales_org', vkorg FROM vbak
) cells (table_name, column_name, domain, real_value)
ANTI JOIN ({MASTER_IDENTIFIERS_SQL}) USING (domain, real_value)
WHERE real_value <> '' GROUP BY ALL
"""

VALUED_PAIRS_SQL = f"""
WITH candidates AS (
    SELECT DISTINCT matnr AS material_number, werks AS plant
    FROM {cleaned_extract_sql("marc")} WHERE matnr IS NOT NULL),
valued AS (
    SELECT * FROM candidates SEMI JOIN {cleaned_extract_sql("mbew")}
        ON matnr = material_number AND bwkey IS NOT DISTINCT FROM plant)
SELECT * FROM valued UNION ALL SELECT * FROM candidates WHERE NOT EXISTS (FROM valued)
"""

PAIR_ORDER_DEFAULTS_SQL = f"""
SELECT material_number, plant, coalesce(unit, 'ST') AS base_uom,
       coalesce(sold_in, base_uom) AS sales_uom, coalesce(price, 1) AS unit_price,
       coalesce(center, '') AS profit_center, coalesce(buyers, '') AS purchasing_group,
       coalesce(text, 'Product ' || material_number) AS description
FROM ({VALUED_PAIRS_SQL}) p,
     (SELECT min(meins) AS unit FROM {cleaned_extract_sql("mara")} WHERE matnr = p.material_number),
     (SELECT min(maktx) AS text FROM {cleaned_extract_sql("makt")} WHERE matnr = p.material_number),
     (SELECT min(vrkme) AS sold_in FROM {cleaned_extract_sql("mvke")}
      WHERE matnr = p.material_number AND dwerk IS NOT DISTINCT FROM p.plant),
     (SELECT min(moving_avg_price) AS price FROM ({SILVER_VALUATION_SQL}) v
      WHERE v.material_number = p.material_number AND v.plant IS NOT DISTINCT FROM p.plant),
     (SELECT min(prctr) AS center, min(ekgrp) AS buyers FROM {cleaned_extract_sql("marc")}
      WHERE matnr = p.material_number AND werks IS NOT DISTINCT FROM p.plant)
"""

ORDER_TOKENS_SQL = f"""
SELECT domain, real_value, {_TOKEN}
FROM (SELECT 'order' AS domain, vbeln AS real_value FROM vbak
      UNION SELECT 'order', vbeln FROM vbap
      UNION SELECT 'order', vbeln FROM vbep
      UNION SELECT 'customer', kunnr FROM vbak)
WHERE real_value <> ''
WINDOW numbering AS (PARTITION BY domain ORDER BY real_value)
"""

_ORDER = token_lookup_sql("order", "vbeln")
_MATERIAL = token_lookup_sql("material", "matnr")
_MASKED_ORDER_VALUES = {
    "vbak": f"""mandt, {_ORDER}, erdat, auart, {token_lookup_sql("sales_org", "vkorg")}, vtweg, spart,
                netwr, waerk, {token_lookup_sql("customer", "kunnr")}, '', '', '', ''""",
    "vbap": f"""mandt, {_ORDER}, posnr, {_MATERIAL}, {token_lookup_sql("plant", "werks")}, pstyv, abgru,
                kwmeng, vrkme, meins, netpr, netwr, waerk, {token_lookup_sql("profit_center", "prctr")},
                concat('Product ', {_MATERIAL}), ekgrp""",
    "vbep": f"mandt, {_ORDER}, posnr, etenr, edatu, wmeng, bmeng, vrkme, meins",
}

MASKED_ORDER_RECORDS_SQL = f"""
WITH tokens AS (({PSEUDONYM_DICTIONARY_SQL}) UNION ALL ({ORDER_TOKENS_SQL}))
{" UNION ALL ".join(delimited_record_sql(table, values) for table, values in _MASKED_ORDER_VALUES.items())}
"""

TOKENIZED_PLANT_MATERIALS_SQL = f"""
WITH tokens AS ({PSEUDONYM_DICTIONARY_SQL})
SELECT mandt, coalesce({token_lookup_sql("material", "marc.matnr")}, matnr) AS matnr,
       coalesce({token_lookup_sql("plant", "marc.werks")}, werks) AS werks, dispo,
       coalesce({token_lookup_sql("profit_center", "marc.prctr")}, prctr) AS prctr, ekgrp, dismm
FROM marc
"""

HASHED_PLANNERS_SQL = """
SELECT * EXCLUDE (nfmat) REPLACE (if(dispo = '', '', sha256(dispo)[:12]) AS dispo) FROM marc
"""

NAMELESS_MATERIALS_SQL = """
SELECT * REPLACE (NULL::VARCHAR AS ernam, NULL::VARCHAR AS aenam) FROM mara
"""

GENERIC_TEXTS_SQL = f"""
WITH tokens AS ({PSEUDONYM_DICTIONARY_SQL})
SELECT * REPLACE (concat('Product ', matnr) AS maktx, concat('Product ', matnr) AS maktg)
FROM (SELECT * REPLACE ({token_lookup_sql("material", "makt.matnr")} AS matnr) FROM makt)
"""

SHIFTED_ORDER_DATES_SQL = f"""
SELECT vbeln, if(year(moved) <= 9999, strftime(moved, '%Y%m%d'), NULL) AS shifted
FROM (SELECT *, {day("erdat")} + {sample_shift_days(DEFAULT_SEED)} AS moved FROM vbak)
"""
