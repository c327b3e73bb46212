"""Export the full report as paginated JSON for file-based consumers."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, element_at, expr, from_json, inline, size

from orderlake.operators.ordering import add_row_numbers_with_offsets
from orderlake.serving.reads import MAX_PAGE_SIZE, serving_order
from orderlake.serving.records import (
    page_json,
    page_envelope_json,
    record_json,
    enforce_required_fields,
)
from orderlake.sources.compression import gzip_options

_RECORDS_PER_GZIP_FILE = 100_000
_PAGE_SUMMARY_SCHEMA = "page int, total bigint, items array<struct<sk_demand: string>>"


def export_pages(
    report: DataFrame, folder: str, page_size: int = MAX_PAGE_SIZE, gzip: bool = False
) -> None:
    """Write all pages of the unfiltered report to a new folder, one JSON page per line.

    A missing required field fails the export before anything is written. Rows are already in
    page order after the sort, so only pages that cross a partition boundary are shuffled again.

    Field names repeat in every record, so `gzip` greatly reduces the output size.
    """
    numbered_df, offsets = add_row_numbers_with_offsets(
        enforce_required_fields(report), serving_order(), "row_position"
    )
    total, page = offsets[-1] - 1, col("page")
    paged_df = numbered_df.withColumn(
        "page", expr(f"(row_position - 1) div {page_size:d} + 1")
    )
    is_boundary_page = page.isin(
        [(offset - 1) // page_size + 1 for offset in offsets[1:-1]]
    )

    boundary_pages_df = (
        paged_df.filter(is_boundary_page)
        .groupBy("page")
        .agg(page_json(total, page, page_size))
    )
    local_items_df = _concat_pages_within_partitions(
        paged_df.filter(~is_boundary_page).select("page", record_json())
    )
    local_pages_df = local_items_df.select(
        page_envelope_json(total, page, page_size, col("items"))
    )
    options = gzip_options(max(1, _RECORDS_PER_GZIP_FILE // page_size)) if gzip else {}
    local_pages_df.union(boundary_pages_df.drop("page")).write.options(**options).text(
        folder
    )


def _concat_pages_within_partitions(records_df: DataFrame) -> DataFrame:
    """Concatenate each page's records into `items`. Pages must be contiguous in one partition."""

    def concat_page_records(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(
            zip(*batch.to_pydict().values()) for batch in batches
        )
        for page, group in groupby(rows, itemgetter(0)):
            yield pa.record_batch(
                {"page": [page], "items": [",".join(map(itemgetter(1), group))]}
            )

    return records_df.mapInArrow(concat_page_records, "page long, items string")


def read_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Read each exported page's number, row counts, first and last surrogate key and JSON body."""
    page_summary = from_json("value", _PAGE_SUMMARY_SCHEMA).alias("outline")
    return (
        spark.read.text(folder)
        .select(col("value").alias("body"), inline(array(page_summary)))
        .select(
            "page",
            "total",
            size("items").alias("item_count"),
            element_at("items.sk_demand", 1).alias("first_sk_demand"),
            element_at("items.sk_demand", -1).alias("last_sk_demand"),
            "body",
        )
    )
