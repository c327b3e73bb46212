import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    desc,
    lead,
    lit,
    row_number,
    spark_partition_id,
)

from orderlake.operators.chains import resolve_chains
from orderlake.operators.dedupe import (
    deduplicate_by_ordering,
    deduplicate_by_key,
    latest_per_key,
    filter_unique_keys,
)
from orderlake.operators.joins import left_join, lookup_join
from orderlake.operators.ordering import add_row_numbers, add_window_columns
from orderlake.operators.sketches import (
    distinct_estimate,
    distinct_sketch,
    find_heavy_hitters,
)
from tests.compare import collect_sorted


@pytest.fixture
def repeats(spark):
    duplicate_key_rows = [
        ("a", None, 1),
        ("a", "x", 9),
        ("a", "y", 2),
        (None, "z", 3),
        (None, "z", 4),
    ]
    rows = [*duplicate_key_rows, ("b", None, None)]
    return spark.createDataFrame(rows, "key string, text string, number int")


def test_deduplicate_by_key_keeps_one_whole_row_with_nulls_last(repeats):
    deduplicated_df = deduplicate_by_key(repeats, ["key"], count_as="copies")
    assert collect_sorted(deduplicated_df) == [
        ("a", "x", 9, 3),
        ("b", None, None, 1),
        (None, "z", 3, 2),
    ]


def test_deduplicate_by_ordering_sorts_by_given_columns_only(repeats):
    deduplicated_df = deduplicate_by_ordering(repeats, ["key"], ["number"])
    assert collect_sorted(deduplicated_df) == [
        ("a", None, 1),
        ("b", None, None),
        (None, "z", 3),
    ]
    assert ("a", "x", 9) in collect_sorted(
        deduplicate_by_ordering(repeats, ["key"], ["text"])
    )


def test_latest_per_key_keeps_highest_sequence_value(repeats):
    latest_df = latest_per_key(repeats, ["key"], ["number"])
    assert collect_sorted(latest_df) == [
        ("a", "x", 9),
        ("b", None, None),
        (None, "z", 4),
    ]


def test_filter_unique_keys_drops_duplicate_and_null_keys(repeats):
    assert collect_sorted(filter_unique_keys(repeats, ["key"])) == [("b", None, None)]


def test_lookup_join_is_null_safe_only_when_enabled(spark):
    lookup_df = spark.createDataFrame([("a", 1), (None, 2)], "key string, found int")
    keys_df = lookup_df.select("key")
    assert collect_sorted(lookup_join(keys_df, lookup_df, ["key"])) == [
        ("a", 1),
        (None, None),
    ]
    assert collect_sorted(
        lookup_join(keys_df, lookup_df, ["key"], nulls_match=True)
    ) == [("a", 1), (None, 2)]


def test_lookup_join_rejects_mismatched_key_types(spark):
    with pytest.raises(TypeError, match="id"):
        lookup_join(spark.range(1), spark.range(1).selectExpr("int(id) AS id"), ["id"])


def test_left_join_matches_native_left_join(spark, repeats):
    right_df = spark.createDataFrame(
        [("a", 1), ("a", 1), (None, 2), ("c", 3)], "key string, more int"
    )
    expected_df = repeats.join(right_df, "key", "left")
    assert collect_sorted(left_join(repeats, [right_df], ["key"])) == collect_sorted(
        expected_df
    )


@pytest.fixture
def skewed(spark, many_partitions):
    """Skewed data: half the rows share one key, a sixth have a null key, the rest form small groups."""
    return spark.range(6_000, numPartitions=5).selectExpr(
        "CASE WHEN id % 2 = 0 THEN 'hot' WHEN id % 3 > 0 THEN string(id % 700) END AS group",
        "xxhash64(id) AS time",
        "nullif(id % 5, 0) AS value",
    )


def test_add_window_columns_matches_native_window_functions(skewed):
    window = Window.partitionBy("group").orderBy(desc("time"))
    amount = coalesce("value", lit(0))
    expected_df = skewed.select(
        "*",
        row_number().over(window),
        F.sum(amount).over(window),
        lead("value").over(window),
    )
    running_sums = {"rank": lit(1), "sum": amount}
    actual_df = add_window_columns(
        skewed, ["group"], [desc("time")], running_sums, {"next": col("value")}
    )
    assert collect_sorted(actual_df) == collect_sorted(expected_df)


def test_add_row_numbers_splits_large_duplicate_group_across_partitions(skewed):
    numbered_df = add_row_numbers(
        skewed.select("group"), [asc_nulls_last("group")], "position"
    )
    rows = collect_sorted(numbered_df.select("position", "group", spark_partition_id()))
    assert [row[0] for row in rows] == list(range(1, 6_001))
    assert [row[1:2] for row in rows] == collect_sorted(skewed, "group")
    assert len({partition_id for _, group, partition_id in rows if group == "hot"}) >= 4


def test_resolve_chains_matches_sequential_traversal(spark):
    rng = random.Random(3)
    edges = {node: node + 1 for node in range(300)}
    edges |= {node: rng.randrange(1_000, 1_230) for node in range(1_000, 1_200)}
    edges |= {2_000: 2_000, 2_001: 2_002, 2_002: 2_003, 2_003: 2_002}

    def traverse(node):
        for hops in range(len(edges) + 1):
            if node not in edges:
                return node, hops
            node = edges[node]
        return None, None

    rows = [("here", *edge) for edge in edges.items()] + [("there", 300, 0)]
    edges_df = spark.createDataFrame(rows, "place string, old int, new int")
    expected = [("here", node, *traverse(node)) for node in edges] + [
        ("there", 300, 0, 1)
    ]
    assert collect_sorted(resolve_chains(edges_df, "old", "new", ["place"])) == expected


def test_distinct_estimate_ignores_duplicates_and_row_order(spark):
    def estimate_cardinality(df):
        return df.agg(distinct_estimate(distinct_sketch(col("id") % 50_000))).first()[0]

    baseline = estimate_cardinality(spark.range(50_000, numPartitions=1))
    assert (
        baseline
        == estimate_cardinality(spark.range(150_000).repartition(5))
        == pytest.approx(50_000, rel=0.03)
    )


def test_find_heavy_hitters_detects_value_at_threshold_among_rare_values(spark):
    key_expr = "CASE id % 200 WHEN 0 THEN -1 WHEN 100 THEN -1 WHEN 1 THEN -2 ELSE id END AS key"
    df = spark.range(40_000, numPartitions=6).selectExpr(key_expr)
    assert collect_sorted(find_heavy_hitters(df, "key", 0.01)) == [(-1, 400, 40_000)]
