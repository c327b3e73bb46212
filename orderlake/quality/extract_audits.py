"""Audit raw extracts for duplicate keys, parse failures and unmatched records.

Each audit aggregates a table before matching it to another, so a hot key costs one row per task.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    col,
    count,
    count_if,
    exists,
    isnull,
    lit,
    min_by,
    struct,
    when,
)

from orderlake.functions.amounts import total
from orderlake.functions.parsing import is_blank
from orderlake.operators.frames import (
    blanks_to_null,
    create_literal_df,
    explode_records,
    union_all,
)
from orderlake.operators.joins import lookup_join, measured
from orderlake.plans.fields import FIELDS, TextField, conform
from orderlake.plans.silver import active_items
from orderlake.session import map_concurrently
from orderlake.sources.delivery import TableProvider
from orderlake.sources.extracts import EXTRACTS, Extract


@dataclass(frozen=True)
class ForeignKey:
    """Columns of a child extract that should reference a row of a parent extract."""

    child: str
    child_columns: tuple[str, ...]
    parent: str
    parent_columns: tuple[str, ...]


FOREIGN_KEYS = (
    ForeignKey("vbap", ("vbeln",), "vbak", ("vbeln",)),
    ForeignKey("vbep", ("vbeln", "posnr"), "vbap", ("vbeln", "posnr")),
    ForeignKey("vbap", ("matnr", "werks"), "marc", ("matnr", "werks")),
    ForeignKey("marc", ("matnr",), "mara", ("matnr",)),
    ForeignKey("marc", ("matnr", "werks"), "mbew", ("matnr", "bwkey")),
    ForeignKey("marc", ("prctr",), "cepc", ("prctr",)),
)


def find_duplicate_keys(tables: TableProvider) -> DataFrame:
    """Return duplicate keys. `variants` is 1 for exact duplicates and higher if rows conflict."""
    spark = tables["vbak"].sparkSession
    per_table = map_concurrently(
        spark,
        lambda name: _find_extract_duplicate_keys(tables[name], EXTRACTS[name]),
        EXTRACTS,
    )
    duplicates = union_all(per_table.values())
    key_columns = sorted(name for name in duplicates.columns if name.startswith("key_"))
    return duplicates.select("table_name", *key_columns, "row_count", "variants")


def _find_extract_duplicate_keys(raw_df: DataFrame, extract: Extract) -> DataFrame:
    """Find an extract's duplicate keys, counting keys first so only duplicates shuffle in full."""
    df = blanks_to_null(raw_df.select(*extract.columns))
    key_columns = extract.key
    duplicate_keys = (
        df.groupBy(*key_columns)
        .agg(count("*").alias("row_count"))
        .filter(col("row_count") > 1)
    )
    return (
        lookup_join(
            df, measured(duplicate_keys), key_columns, "inner", nulls_match=True
        )
        .distinct()
        .groupBy(*key_columns, "row_count")
        .agg(lit(extract.name).alias("table_name"), count("*").alias("variants"))
        .withColumnsRenamed(
            {name: f"key_{index}" for index, name in enumerate(key_columns, 1)}
        )
    )


def count_parse_failures(tables: TableProvider) -> DataFrame:
    """Count missing, parsed and unparseable values for each conformed date and numeric column."""
    typed_fields = {
        table: [
            field
            for name, field in table_fields.items()
            if not isinstance(field, TextField) and name != "scheduled_qty"
        ]
        for table, table_fields in FIELDS.items()
    }
    parse_results = union_all(
        tables[table].select(
            lit(table).alias("table_name"),
            explode_records(
                {
                    "column_name": field.source,
                    "text": col(field.source),
                    "readable": field.value().isNotNull(),
                }
                for field in columns
            ),
        )
        for table, columns in typed_fields.items()
        if columns
    )
    unparseable_text = when(
        ~col("readable") & ~is_blank(col("text")), col("text")
    ).alias("lost")
    counts = parse_results.groupBy(
        "table_name", "column_name", "readable", unparseable_text
    ).count()
    all_columns = create_literal_df(
        parse_results.sparkSession,
        [
            {"table_name": table, "column_name": field.source}
            for table, columns in typed_fields.items()
            for field in columns
        ],
    )
    row_count = col("count")
    is_unparseable = col("lost").isNotNull()
    most_frequent_first = when(is_unparseable, struct(-row_count, "lost"))
    return (
        union_all([counts, all_columns])
        .groupBy("table_name", "column_name")
        .agg(
            total(when(~col("readable") & ~is_unparseable, row_count)).alias(
                "missing_count"
            ),
            total(when(col("readable"), row_count)).alias("readable_count"),
            total(when(is_unparseable, row_count)).alias("unreadable_count"),
            min_by("lost", most_frequent_first).alias("commonest_unreadable"),
        )
    )


def count_orphans(tables: TableProvider, foreign_key: ForeignKey) -> DataFrame:
    """Return a one-row summary of a foreign key's total, null-key and orphaned child rows."""
    key_columns = foreign_key.child_columns
    children = tables[foreign_key.child].select(
        *key_columns, lit(True).alias("is_child")
    )
    parents = tables[foreign_key.parent].select(*foreign_key.parent_columns, lit(False))
    per_key = (
        blanks_to_null(children.union(parents))
        .groupBy(*key_columns)
        .agg(
            count_if("is_child").alias("children"),
            bool_and("is_child").alias("unmatched"),
        )
    )
    has_null_key = exists(array(*key_columns), isnull)
    is_orphan = col("unmatched") & ~has_null_key
    return per_key.agg(
        lit(foreign_key.child).alias("child_table"),
        lit(foreign_key.parent).alias("parent_table"),
        total("children").alias("child_rows"),
        total(when(has_null_key, col("children"))).alias("null_key_rows"),
        total(when(is_orphan, col("children"))).alias("orphan_rows"),
        count_if(is_orphan).alias("orphan_keys"),
    )


def find_unreconciled_orders(tables: TableProvider) -> DataFrame:
    """Return orders whose header net value differs from the total of their active items."""
    headers = conform(tables["vbak"], "vbak", "order_number", "header_net_value")
    items = conform(active_items(tables["vbap"]), "vbap", "order_number", "net_value")
    per_order = (
        union_all([headers, items.withColumn("is_item", lit(True))])
        .dropna(subset="order_number")
        .groupBy("order_number")
        .agg(
            F.min("header_net_value").alias("header_value"),
            count("is_item").alias("item_count"),
            total("net_value").cast("decimal(38,2)").alias("item_value"),
        )
    )
    difference = (col("header_value") - col("item_value")).cast("decimal(38,2)")
    return per_order.withColumn("difference", difference).filter(col("difference") != 0)
