"""Read and write UTF-8 CSV files with headers, preserving string values exactly."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, from_csv, inline

from orderlake.functions.csv_text import ends_inside_quotes
from orderlake.session import map_concurrently
from orderlake.sources.compression import gzip_options
from orderlake.sources.csv_records import as_records
from orderlake.sources.extracts import Extract
from orderlake.sources.provenance import SOURCE_FILE, with_source_file

# Escape quotes by doubling, treat backslashes as literals and preserve surrounding whitespace.
_DIALECT = {
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_ROWS_PER_GZIP_FILE = 50_000


class MissingKeyColumn(ValueError):
    """Raised when an export is missing a key column needed to identify its rows."""


def csv_path(folder: str, table: str) -> str:
    """Return the path of a table's export: a file or folder named like `VBAK.csv`."""
    return f"{folder}/{table.upper()}.csv"


def read_csv(spark: SparkSession, path: str, multiline: bool = True) -> DataFrame:
    """Read a CSV export as string columns named by its header, stripping the byte-order mark.

    Empty fields are null, short records are padded, and extra fields and blank lines are dropped.
    All files in a folder must have the same header; a mismatch fails rather than misalign columns.

    Files of any size are split across tasks. Spark's reader cannot split files with multiline
    values, so a parallel scan detects those files and `as_records` reads them instead.
    Set `multiline` to False to skip the scan if the source guarantees single-line values.
    """
    return read_csv_with_source_file(spark, path, multiline).drop(SOURCE_FILE)


def read_csv_with_source_file(
    spark: SparkSession, path: str, multiline: bool = True
) -> DataFrame:
    """Read a CSV export like `read_csv`, adding each row's file path as `_source_file`."""
    csv_df = spark.read.csv(path, header=True, enforceSchema=False, **_DIALECT)
    if not (
        multiline_files := _files_with_open_quotes(spark, path) if multiline else []
    ):
        return with_source_file(csv_df)
    is_multiline_file = col("_metadata.file_path").isin(multiline_files)
    fields = from_csv("record", csv_df.schema.toDDL(), _DIALECT)
    records_df = as_records(
        spark.read.text(path, lineSep="\n").filter(is_multiline_file)
    )
    parsed_df = records_df.withColumn("fields", fields)
    _require_header(parsed_df.filter("is_header"), path)
    multiline_df = parsed_df.filter("NOT is_header").select(
        inline(array("fields")), SOURCE_FILE
    )
    return with_source_file(csv_df.filter(~is_multiline_file)).union(multiline_df)


def _files_with_open_quotes(spark: SparkSession, path: str) -> list[str]:
    """Return the paths of files in which a line ends inside a quoted value."""
    open_quote_df = spark.read.text(path).filter(ends_inside_quotes(col("value")))
    return [
        file
        for (file,) in open_quote_df.select("_metadata.file_path").distinct().collect()
    ]


def _require_header(headers_df: DataFrame, path: str) -> None:
    """Raise `ValueError` if a parsed header differs from the one Spark uses for the schema."""
    expected = [
        name or None
        for name in headers_df.sparkSession.read.csv(path, **_DIALECT).first()
    ]
    for file, names in headers_df.select(SOURCE_FILE, "fields").collect():
        if [name or None for name in names] != expected:
            raise ValueError(f"{file} has the header {list(names)}, not {expected}")


def select_declared_columns(
    df: DataFrame, extract: Extract, *extra_columns: str
) -> DataFrame:
    """Select the declared columns, matched by exact uppercase name, followed by `extra_columns`.

    Missing key columns raise `MissingKeyColumn`; other missing declared columns are set to null.
    """
    source_columns = set(df.columns)
    missing_keys = [
        name.upper() for name in extract.key if name.upper() not in source_columns
    ]
    if missing_keys:
        raise MissingKeyColumn(
            f"the {extract.name} export has no {', '.join(missing_keys)}"
        )
    select_exprs = [
        f"{name.upper() if name.upper() in source_columns else 'string(NULL)'} AS {name}"
        for name in extract.columns
    ]
    return df.selectExpr(*select_exprs, *extra_columns)


def export_csv(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    folder: str,
    gzip: bool = False,
) -> None:
    """Write each table as CSV in the ERP export format. Existing exports are never overwritten.

    With `gzip`, the same content is written to compressed files, each with its own header.
    """
    options = gzip_options(_ROWS_PER_GZIP_FILE) if gzip else {}

    def write_table(name: str) -> None:
        export_df = tables[name].toDF(*map(str.upper, tables[name].columns))
        writer = export_df.write.options(**options)
        writer.csv(csv_path(folder, name), header=True, emptyValue="", **_DIALECT)

    map_concurrently(spark, write_table, tables)
