"""Tests that gzipped CSV exports preserve the data and reduce file size."""

from orderlake.sources.csv_files import csv_path, export_csv, read_csv
from tests.compare import collect_sorted
from tests.deliveries import EDGE_CASE_STRINGS


def test_gzip_export_round_trips_edge_case_strings(spark, tmp_path):
    df = spark.createDataFrame(
        [(text, None) for text in EDGE_CASE_STRINGS], "a string, b string"
    )
    export_csv(spark, {"texts": df}, str(tmp_path), gzip=True)
    assert collect_sorted(
        read_csv(spark, csv_path(str(tmp_path), "texts"))
    ) == collect_sorted(df)


def test_gzip_export_is_smaller_and_split_for_parallel_reads(spark, tmp_path):
    df = spark.range(120_000, numPartitions=1).selectExpr("id", "'ORD-TYPE-A' AS auart")
    export_csv(spark, {"plain": df}, str(tmp_path))
    export_csv(spark, {"packed": df}, str(tmp_path), gzip=True)
    (plain_file,), gzip_files = tmp_path.glob("PLAIN.csv/part-*"), list(
        tmp_path.glob("PACKED.csv/part-*")
    )
    assert len(gzip_files) == 3
    assert (
        sum(file.stat().st_size for file in gzip_files) < plain_file.stat().st_size / 3
    )
    assert read_csv(spark, csv_path(str(tmp_path), "packed")).count() == 120_000
