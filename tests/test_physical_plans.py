"""Physical plan tests for predicate pushdown, column pruning and skew handling."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, repeat, spark_partition_id

from orderlake.analytics.queries import demand_year_comparison
from orderlake.operators.joins import left_join, lookup_join, measured
from orderlake.plans import gold, silver
from orderlake.plans.masters import MasterData
from orderlake.plans.queries import (
    demand_report,
    material_plant_attributes,
    silver_materials,
)
from orderlake.plans.silver import ITEM
from orderlake.serving.queries import report_summary
from orderlake.serving.reads import ReportFilter
from orderlake.settings import DEFAULT_RUN
from tests.deliveries import make_single_order_delivery

ROW_COUNT = 90_000


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df: DataFrame) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return capture_plan


@pytest.fixture
def large_cluster(configure):
    """Lower Spark's size thresholds so that test data is planned like a large dataset."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )


@pytest.fixture
def hot_lines(spark):
    """Skewed order lines, a third of which are for material M1."""
    return spark.range(ROW_COUNT, numPartitions=8).selectExpr(
        "md5(string(id)) AS order_number",
        "if(id % 3 = 0, 'M1', string(id)) AS material_number",
        "'PLNT-01' AS plant",
        "'BOX' AS sales_uom_vbap",
    )


def max_partition_rows(df: DataFrame) -> int:
    return (
        df.withColumn("task", spark_partition_id())
        .toPandas()["task"]
        .value_counts()
        .max()
    )


def test_report_filters_are_pushed_down(spark, small_dir, plan_of):
    pushed_filters = " ".join(
        re.findall(r"PushedFilters: .*", plan_of(demand_report(spark, small_dir)))
    )
    scope_filters = ("In(werks", "In(auart")
    for predicate in (
        *scope_filters,
        "EqualTo(etenr,0001)",
        "EqualTo(spras,E)",
        "IsNull(abgru)",
    ):
        assert predicate in pushed_filters


def test_summary_prunes_unused_tables_and_columns(spark, small_dir, plan_of):
    plan = plan_of(report_summary(spark, small_dir))
    assert set(re.findall(r"(\w+)\.parquet", plan)) == {
        "vbak",
        "vbap",
        "vbep",
        "marc",
        "cepc",
    }
    assert "arktx" not in plan and "kwmeng" not in plan


def test_series_plan_avoids_expensive_operators_and_unused_columns(
    spark, small_dir, plan_of
):
    plan = plan_of(demand_year_comparison(spark, small_dir))
    assert not re.search("Python|Cartesian|NestedLoop|SinglePartition|md5|maktx", plan)


def test_series_plan_partially_deduplicates_items_before_shuffle(
    spark, small_dir, plan_of
):
    plan = plan_of(demand_year_comparison(spark, small_dir))
    assert "row_number(), 1, Partial" in plan
    assert plan.count("vbap.parquet") == 1


def test_request_filters_are_pushed_down_to_published_report(
    spark, small_dir, store, plan_of
):
    store.replace(
        gold.REPORT_TABLE,
        gold.to_published_format(demand_report(spark, small_dir), DEFAULT_RUN),
    )
    report = gold.read_published_report(store)
    plan = plan_of(ReportFilter(plant="P", business_key="K").apply(report))
    assert "EqualTo(plant,P)" in plan and "EqualTo(KEY,K)" in plan


def test_read_after_small_upsert_does_not_shuffle_existing_rows(
    store, hot_lines, configure, plan_of
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "20k"})
    store.replace("shop.lines", hot_lines)
    store.upsert("shop.lines", hot_lines.limit(3), "change", ["order_number"])
    assert "SortMergeJoin" not in plan_of(store.read("shop.lines"))


@pytest.mark.parametrize(
    "query, shuffles",
    [(silver_materials, 5), (material_plant_attributes, 9), (demand_report, 18)],
)
def test_shuffle_count_is_bounded_without_auto_broadcast(
    spark, small_dir, configure, plan_of, query, shuffles
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    assert len(re.findall(r"\) Exchange", plan_of(query(spark, small_dir)))) <= shuffles


def test_lookup_join_splits_skewed_numeric_key(spark, large_cluster):
    ids_df = spark.range(ROW_COUNT, numPartitions=8)
    df = ids_df.selectExpr("md5(string(id)) AS text", "if(id % 3 = 0, 0, id) AS n")
    assert (
        max_partition_rows(lookup_join(df, df.groupBy("n").count(), ["n"]))
        < ROW_COUNT / 10
    )


def test_lookup_table_is_broadcast_only_below_size_limit(spark, large_cluster, plan_of):
    lookup_df = spark.range(100).withColumn("text", repeat(lit("x"), 1_000))
    under_limit, over_limit = (
        measured(lookup_df, max_bytes) for max_bytes in (200_000, 100_000)
    )
    assert "Broadcast" in plan_of(lookup_join(spark.range(10), under_limit, ["id"]))
    assert "Broadcast" not in plan_of(lookup_join(spark.range(10), over_limit, ["id"]))


def test_both_master_lookups_split_skewed_material(deliver, large_cluster, hot_lines):
    master_data = MasterData.from_extracts(
        deliver(**make_single_order_delivery()), DEFAULT_RUN.day
    )
    assert (
        max_partition_rows(gold.with_ratio(hot_lines, master_data.ratios))
        < ROW_COUNT / 10
    )
    assert (
        max_partition_rows(gold.with_master_data(hot_lines, master_data))
        < ROW_COUNT / 10
    )


def test_nested_lookup_join_splits_skewed_key(large_cluster, hot_lines):
    join_keys = ["material_number"]
    lookup_df = lookup_join(
        hot_lines.select(join_keys).distinct(),
        hot_lines.groupBy(join_keys).count(),
        join_keys,
    )
    assert (
        max_partition_rows(lookup_join(hot_lines, lookup_df, join_keys))
        < ROW_COUNT / 10
    )


def test_left_join_splits_skewed_key_on_right_side(large_cluster, hot_lines):
    join_keys = ["material_number"]
    assert (
        max_partition_rows(
            left_join(hot_lines.select(join_keys).distinct(), [hot_lines], join_keys)
        )
        < ROW_COUNT / 10
    )


def test_lookup_join_splits_skewed_key_when_followed_by_aggregation(
    large_cluster, hot_lines
):
    join_keys = ["material_number"]
    joined_df = lookup_join(
        hot_lines, hot_lines.select(join_keys).distinct(), join_keys, "inner"
    )
    assert (
        max_partition_rows(joined_df.groupBy(*join_keys, "order_number").count())
        < ROW_COUNT / 10
    )


def test_order_join_splits_skewed_order_across_partitions(large_cluster, hot_lines):
    items = hot_lines.selectExpr(
        "material_number AS order_number", "order_number AS order_item"
    )
    headers = items.select("order_number").distinct()
    joined_df = silver.join_order_tables(
        headers, items, items.withColumn("due", lit(1))
    )
    assert max_partition_rows(joined_df.groupBy(*ITEM).count()) < ROW_COUNT / 10
