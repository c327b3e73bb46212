"""Readers for a delivery: a directory with one CSV or Parquet export per table."""

from __future__ import annotations

import hashlib
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from orderlake.sources.csv_files import (
    csv_path,
    select_declared_columns,
    read_csv_with_source_file,
)
from orderlake.sources.extracts import EXTRACTS, declared_schema
from orderlake.sources.files import HadoopFolder
from orderlake.sources.provenance import SOURCE_FILE, with_source_file

# Maximum input size per micro-batch. This also bounds the data a single key can send to one task.
MAX_BATCH_BYTES = 16 << 30


class TableProvider(Protocol):
    """Provides DataFrames by table name, e.g. a delivery, a store layer or a plain dict."""

    def __getitem__(self, name: str, /) -> DataFrame: ...


@dataclass(frozen=True)
class CsvDelivery:
    """Reads exports named like `VBAK.csv`, each a file or directory of files with header rows."""

    spark: SparkSession
    folder: str
    line_breaks: bool = True

    def __getitem__(self, name: str) -> DataFrame:
        """Read a table's declared columns."""
        return select_declared_columns(self._export(name), EXTRACTS[name])

    def traced(self, name: str) -> DataFrame:
        """Read a table's declared columns plus the `_source_file` lineage column."""
        return select_declared_columns(self._export(name), EXTRACTS[name], SOURCE_FILE)

    def whole(self, name: str) -> DataFrame:
        """Read all columns of a table, including undeclared ones, and lowercase their names."""
        df = self._export(name).drop(SOURCE_FILE)
        return df.toDF(*map(str.lower, df.columns))

    def _export(self, name: str) -> DataFrame:
        return read_csv_with_source_file(
            self.spark, csv_path(self.folder, name), self.line_breaks
        )


@dataclass(frozen=True)
class ParquetDelivery:
    """Reads extracts and feeds named like `vbak.parquet`, each a file or directory of files."""

    spark: SparkSession
    folder: str

    def __getitem__(self, name: str) -> DataFrame:
        """Read a table's declared columns."""
        return self.spark.read.schema(declared_schema(name)).parquet(self._path(name))

    def traced(self, name: str) -> DataFrame:
        """Read a table's declared columns plus the `_source_file` lineage column."""
        return with_source_file(self[name])

    def whole(self, name: str) -> DataFrame:
        """Read all columns of a table, including undeclared ones."""
        return self.spark.read.parquet(self._path(name))

    def stream(self, name: str, max_batch_bytes: int = MAX_BATCH_BYTES) -> DataFrame:
        """Read a table's declared columns as a stream that picks up new files."""
        reader = self.spark.readStream.schema(declared_schema(name))
        # The file source only accepts a single file as a glob pattern, hence the braces.
        path_glob = self._path(f"{{{name}}}")
        return reader.option("maxBytesPerTrigger", max_batch_bytes).parquet(path_glob)

    def fingerprint(self, *names: str) -> str:
        """Hash the tables' file metadata to detect added, replaced or removed files."""
        folder = HadoopFolder(self.spark, self.folder)
        listings = [folder.listing(f"{name}.parquet") for name in names]
        return hashlib.sha256(repr(listings).encode()).hexdigest()[:16]

    def _path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"


Delivery = CsvDelivery | ParquetDelivery
