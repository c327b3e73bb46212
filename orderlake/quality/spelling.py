"""Find order item codes that are missing from master data and suggest corrections.

The report matches codes exactly, so `plnt-05` or a material number without its leading zeros drops
a line or leaves it unconverted. The results are suggestions for data owners; nothing is
corrected here.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, lit, ltrim, trim, upper, when

from orderlake.operators.frames import explode_records, union_all
from orderlake.operators.joins import lookup_join
from orderlake.sources.delivery import TableProvider

# Maps each item column to the master (table, column) pairs that define its valid codes.
MASTER_CODE_COLUMNS = {
    "matnr": [("marc", "matnr")],
    "werks": [("marc", "werks")],
    "vrkme": [("marm", "meinh"), ("mara", "meins")],
}


def normalize_code(code: Column | str) -> Column:
    """Trim, uppercase and strip leading zeros to ignore data entry and spreadsheet differences."""
    return ltrim(upper(trim(code)), lit("0"))


def find_unknown_codes(tables: TableProvider) -> DataFrame:
    """Return unknown codes with `item_rows` and a count of master codes that match once normalized.

    If there is exactly one candidate, it is returned as the `suggestion`.
    """
    item_codes = tables["vbap"].select(
        explode_records(
            {"column_name": name, "code": col(name)} for name in MASTER_CODE_COLUMNS
        )
    )
    master_codes = _get_master_codes(tables)
    # Avoid an anti join: Spark would push it below the aggregation and shuffle every exploded row.
    code_counts = (
        union_all([item_codes, master_codes.withColumn("known", lit(True))])
        .filter(col("code") != "")
        .groupBy("column_name", "code")
        .agg(count("*").alias("item_rows"), bool_or("known").alias("known"))
    )
    normalized_code = normalize_code("code").alias("form")
    candidates = master_codes.groupBy("column_name", normalized_code).agg(
        count("*").alias("candidates"),
        when(count("*") == 1, F.min("code")).alias("suggestion"),
    )
    unknown_codes = code_counts.filter(col("known").isNull()).select(
        "column_name", "code", "item_rows", normalized_code
    )
    return (
        lookup_join(unknown_codes, candidates, ["column_name", "form"])
        .drop("form")
        .fillna(0, "candidates")
    )


def _get_master_codes(tables: TableProvider) -> DataFrame:
    codes = union_all(
        tables[table].select(lit(name).alias("column_name"), col(column).alias("code"))
        for name, sources in MASTER_CODE_COLUMNS.items()
        for table, column in sources
    )
    return codes.filter(col("code") != "").distinct()
