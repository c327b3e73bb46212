"""Tests that headers, items and schedule lines join in one shuffle, except for skewed orders."""

from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from orderlake.operators.bundles import SEPARATOR, bundled, unbundled
from orderlake.plans import silver
from orderlake.settings import DEFAULT_RUN
from orderlake.sources.delivery import ParquetDelivery
from tests.compare import collect_sorted
from tests.costs import force_evaluation, count_shuffled_rows
from tests.deliveries import EDGE_CASE_STRINGS


def test_bundling_round_trips_strings(spark):
    # The strings with control characters are synthetic test data.
    strings = [*EDGE_CASE_STRINGS, None, SEPARATOR, f"a{SEPARATOR}b"]
    df = spark.createDataFrame(
        [(a, b) for a in strings for b in strings], "a string, b string"
    )
    assert collect_sorted(
        unbundled(bundled(df, ["a", "b"]).repartition(2), ["a", "b"])
    ) == collect_sorted(df)


def test_bundling_preserves_invalid_utf8_bytes(spark):
    # The invalid UTF-8 sequence is synthetic test data.
    df = spark.range(1).selectExpr("string(X'41FF') AS a", "'b' AS b")
    assert (
        unbundled(bundled(df, ["a", "b"]), ["a", "b"]).select(F.hex("a")).first()[0]
        == "41FF"
    )


def test_order_join_shuffles_each_input_row_at_most_once(spark, rough_dir, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    tables = ParquetDelivery(spark, rough_dir)
    orders = silver.build_conformed_tables(tables, DEFAULT_RUN.day)["orders"]
    input_row_count = sum(df.count() for df in silver.order_pieces(tables))
    assert (
        0
        < count_shuffled_rows(spark, lambda: force_evaluation(orders))
        <= input_row_count
    )
    assert collect_sorted(orders) == collect_sorted(silver.orders(tables))


def test_copartitioned_join_splits_skewed_order_across_partitions(
    spark, configure, many_partitions
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    items = spark.range(60_000).selectExpr(
        "if(id % 4 > 0, 'O1', string(id)) AS order_number", "string(id) AS order_item"
    )
    joined_df = silver.join_copartitioned_order_tables(
        items.select("order_number").distinct(), items, items
    )
    rows_per_partition = (
        joined_df.select(spark_partition_id().alias("task")).toPandas().value_counts()
    )
    assert rows_per_partition.sum() == 60_000 and rows_per_partition.max() < 15_000
