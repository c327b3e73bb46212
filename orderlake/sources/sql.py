"""Expected results of the read and write steps, as DuckDB queries over the raw extracts."""

from orderlake.sources.extracts import EXTRACTS

EXTRACT_SIZES_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) AS row_count FROM {name}"
    for name in EXTRACTS
)

DECLARED_HEADERS_SQL = "SELECT * EXCLUDE (telf1, bname, ernam) FROM vbak"

EXPORTED_TEXTS_SQL = """
SELECT nullif(mandt, '') AS mandt, nullif(matnr, '') AS matnr, nullif(spras, '') AS spras,
       nullif(maktx, '') AS maktx, nullif(maktg, '') AS maktg
FROM makt
"""

STORED_SCHEDULE_LINES_SQL = "SELECT * FROM vbep"
