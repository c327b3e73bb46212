"""Individual read and write steps, each exposed as a query over a directory of Parquet extracts.

They demonstrate that tables round-trip unchanged through a file format or the table store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlake.operators.frames import row_counts
from orderlake.sources.csv_files import export_csv
from orderlake.sources.delivery import CsvDelivery, ParquetDelivery
from orderlake.sources.extracts import EXTRACTS
from orderlake.sources.store import TableStore
from orderlake.sources.workspace import fresh_folder


def extract_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count of each extract."""
    delivery = ParquetDelivery(spark, data_dir)
    return row_counts({name: delivery[name] for name in EXTRACTS})


def exported_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the material descriptions, which contain quotes and commas, through CSV."""
    export_dir = fresh_folder(spark, "export")
    export_csv(
        spark, {"makt": ParquetDelivery(spark, data_dir).whole("makt")}, export_dir
    )
    return CsvDelivery(spark, export_dir).whole("makt")


def stored_schedule_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the schedule lines to the bronze layer and read them back by name."""
    layer = TableStore.scratch(spark).layer("bronze")
    layer.replace({"vbep": ParquetDelivery(spark, data_dir)["vbep"]})
    return layer["vbep"]


def replaced_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the header table, overwrite it without the PII columns and read it back."""
    delivery = ParquetDelivery(spark, data_dir)
    store = TableStore.scratch(spark)
    for headers_df in (delivery.whole("vbak"), delivery["vbak"]):
        store.replace("bronze.vbak", headers_df)
    return store.read("bronze.vbak")
