"""Profile string columns to verify a delivery against what the source intended to export."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import get, lit, posexplode

from orderlake.operators.frames import blanks_to_null, quoted, union_all
from orderlake.operators.sketches import REGISTER_BITS, distinct_estimate

# SQL aggregate templates for the supported column statistics. Lengths count code points.
MEASURES = {
    "row_count": "count(*)",
    "null_count": "count(*) - count({column})",
    "min_length": "min(length({column}))",
    "max_length": "max(length({column}))",
    "total_length": "coalesce(sum(length({column})), 0)",
    "distinct_estimate": f"hll_sketch_agg({{column}}, {REGISTER_BITS})",
}


def profile_columns(
    tables: Mapping[str, DataFrame], measures: Sequence[str]
) -> DataFrame:
    """Compute the requested `MEASURES` for each table and column. Empty strings count as null.

    Each table is scanned once, and every task emits a single partial aggregate row.
    """
    profile = union_all(
        _profile_table(name, df, measures) for name, df in tables.items()
    )
    if "distinct_estimate" in measures:
        return profile.withColumn(
            "distinct_estimate", distinct_estimate("distinct_estimate")
        )
    return profile


def _profile_table(
    table_name: str, df: DataFrame, measures: Sequence[str]
) -> DataFrame:
    agg_template = ", ".join(
        f"{MEASURES[measure]} AS {measure}" for measure in measures
    )
    structs = ", ".join(
        f"struct({agg_template.format(column=quoted(c))})" for c in df.columns
    )
    stats = blanks_to_null(df).selectExpr(f"array({structs}) AS columns")
    return stats.select(posexplode("columns").alias("place", "measures")).select(
        lit(table_name).alias("table_name"),
        get(lit(df.columns), "place").alias("column_name"),
        "measures.*",
    )
