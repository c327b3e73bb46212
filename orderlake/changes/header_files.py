"""Ingest order header CSV files whose columns, column order and quoting vary by file.

Spark's CSV reader applies one header to all files. This module instead splits files into lines,
pairs each line with its own file's column positions, and extracts the fields by position.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    bitwise_not,
    coalesce,
    col,
    count_if,
    expr,
    get,
    lit,
    posexplode_outer,
    regexp_extract,
    struct,
    transform,
    unix_micros,
    when,
)

from orderlake.functions.csv_text import (
    split_non_empty_lines,
    split_record,
    unquote,
    strip_line_ending,
)
from orderlake.functions.parsing import blank_to_null
from orderlake.operators.dedupe import deduplicate_by_key
from orderlake.operators.frames import blanks_to_null
from orderlake.operators.joins import lookup_join
from orderlake.plans.bronze import with_audit_columns
from orderlake.settings import RunContext
from orderlake.sources.extracts import EXTRACTS
from orderlake.sources.provenance import SOURCE_FILE, line_sort_key
from orderlake.sources.store import TableStore
from orderlake.sources.workspace import checkpoint

RECORDS_TABLE = "feeds.header_records"
FILE_REGISTRY_TABLE = "feeds.header_files"
HEADERS_TABLE = "feeds.headers"
REJECTED_TABLE = "feeds.headers_rejected"

HEADER_COLUMNS = EXTRACTS["vbak"].columns
FILE_COLUMNS = ["file_id", "file_name", "received_at"]
LANDED = "landed"
EMPTY = "empty"
NO_KEY_COLUMN = "no_key_column"

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_ARRIVAL_ORDER = ["received_at", "file_id"]

logger = logging.getLogger(__name__)


def parse_contents(files: DataFrame) -> DataFrame:
    """Parse files stored as rows of `file_id`, `file_name`, `received_at` and the full `content`.

    Returns one row per record, with its file metadata and `status`. Every file also has one row
    with `is_record` false, so files without records are still tracked. The result is checkpointed
    because it has several consumers, and Spark would otherwise reparse for each of their filters.
    """
    split_files = files.select(
        *FILE_COLUMNS, split_non_empty_lines("content").alias("lines")
    )
    with_positions = _with_column_positions(split_files, get("lines", 0))
    lines = with_positions.select(
        *FILE_COLUMNS, "positions", posexplode_outer("lines").alias("place", "line")
    )
    is_record = coalesce(col("place") > 0, lit(False))
    return checkpoint(_extract_fields(lines.hint("rebalance"), is_record))


def parse_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Parse a folder of CSV files like `parse_contents`, splitting large files across tasks.

    `file_id` is the file name's numeric suffix, as in `VBAK_V110_80001.csv`, and `received_at` is
    the modification time. Empty files are omitted. Each file is read once.
    """
    file_name = col("_metadata.file_name")
    modified_micros = unix_micros("_metadata.file_modification_time")
    lines = checkpoint(
        spark.read.text(folder, lineSep="\n")
        .select(
            regexp_extract(file_name, r"(-?\d+)\.\w+$", 1)
            .try_cast("bigint")
            .alias("file_id"),
            col("_metadata.file_path").alias("file_name"),
            (expr(_EPOCH) + modified_micros * expr("INTERVAL 1 MICROSECOND")).alias(
                "received_at"
            ),
            line_sort_key().alias("place"),
            strip_line_ending("value").alias("line"),
        )
        .filter(col("line") != "")
        .hint("rebalance")
    )
    first_lines = lines.groupBy("file_name").agg(
        F.min(struct("place", "line")).alias("header")
    )
    headers = _with_column_positions(first_lines, col("header.line")).select(
        "file_name", "positions", col("header.place").alias("header_place")
    )
    with_positions = lookup_join(lines, headers, ["file_name"], "inner")
    return checkpoint(
        _extract_fields(with_positions, is_record=col("place") != col("header_place"))
    )


def _with_column_positions(files: DataFrame, header: Column) -> DataFrame:
    """Add each expected column's first position in the header line (1-based; 0 if missing)."""
    expected_columns = lit([name.upper() for name in HEADER_COLUMNS])
    positions = transform(
        expected_columns, lambda name: array_position("names", name).cast("int")
    )
    with_names = files.withColumn("names", transform(split_record(header), unquote))
    return with_names.withColumn("positions", positions)


def _extract_fields(lines: DataFrame, is_record: Column) -> DataFrame:
    positions = {
        name: col("positions")[index] for index, name in enumerate(HEADER_COLUMNS)
    }
    status = when(positions["vbeln"] > 0, LANDED).when(
        positions["vbeln"] == 0, NO_KEY_COLUMN
    )
    with_fields = lines.withColumns(
        {"status": status.otherwise(EMPTY), "fields": split_record(col("line"))}
    )
    return with_fields.select(
        *FILE_COLUMNS,
        "status",
        (is_record & (col("status") == LANDED)).alias("is_record"),
        *(
            blank_to_null(unquote(get("fields", positions[name] - 1))).alias(name)
            for name in HEADER_COLUMNS
        ),
    )


def land_files(
    store: TableStore, parsed: DataFrame, run: RunContext, batch_id: str
) -> None:
    """Append a batch of parsed files to the landed records table and the file registry.

    A file missing the key column lands no records; it is still registered and logs a warning.
    """
    records = parsed.filter("is_record").withColumnRenamed("file_name", SOURCE_FILE)
    store.append(
        RECORDS_TABLE,
        with_audit_columns(records.drop("status", "is_record"), run),
        batch_id,
    )
    file_stats = parsed.groupBy("file_id", "file_name", "status").agg(
        count_if("is_record").alias("record_count"),
        count_if(col("is_record") & col("vbeln").isNull()).alias("null_key_count"),
    )
    registered = store.append(FILE_REGISTRY_TABLE, file_stats, batch_id)
    if skipped_count := registered.filter(col("status") == NO_KEY_COLUMN).count():
        logger.warning(
            "%d header files have no VBELN column; see %s",
            skipped_count,
            FILE_REGISTRY_TABLE,
        )


def read_landed_records(store: TableStore) -> DataFrame:
    """Return all landed records with their `file_id`."""
    return store.read(RECORDS_TABLE).select("file_id", *HEADER_COLUMNS)


def initialize_headers(store: TableStore, vbak: DataFrame) -> None:
    """Initialize the header table from an extract. Any file is treated as newer than the extract."""
    null_file_metadata = {
        "received_at": lit(None).cast("timestamp_ntz"),
        "file_id": lit(None).cast("bigint"),
    }
    headers = blanks_to_null(vbak.select(*HEADER_COLUMNS))
    store.replace(HEADERS_TABLE, headers.withColumns(null_file_metadata))


def merge_headers(store: TableStore, parsed: DataFrame, batch_id: str) -> None:
    """Upsert each order's record from its latest file, unless a newer file was already merged.

    Records without an order number are written to the rejected table.
    """
    records = parsed.filter("is_record").select(*HEADER_COLUMNS, *_ARRIVAL_ORDER)
    store.append(REJECTED_TABLE, records.filter(col("vbeln").isNull()), batch_id)
    latest_file_first = [expr(f"{_EPOCH} - received_at"), bitwise_not("file_id")]
    latest_records = deduplicate_by_key(
        records.dropna(subset="vbeln"), ["vbeln"], prefer=latest_file_first
    )
    store.upsert(
        HEADERS_TABLE, latest_records, batch_id, ["vbeln"], sequence=_ARRIVAL_ORDER
    )


def read_current_headers(store: TableStore) -> DataFrame:
    """Return the header table, with the source `file_id` for rows that came from a file."""
    return store.read(HEADERS_TABLE).drop("received_at")
