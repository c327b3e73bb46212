"""Dense cores of vector clusters, in which neighbours can be counted without pairwise comparison.

By the triangle inequality, two vectors within half the threshold angle of the same centroid are
neighbours. A group of near duplicates of any size therefore needs only one cosine similarity per
vector. Any centroid gives correct results; a poor one just leaves more vectors to compare pairwise.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    collect_list,
    hypot,
    lit,
    size,
    sort_array,
    sqrt,
    struct,
    zip_with,
)

from orderlake.llm.tables import stored
from orderlake.operators.joins import lookup_join

# Well above the rounding error of a cosine, so borderline pairs are left to direct comparison.
_MARGIN = 1e-9


def find_dense_cores(
    entries: DataFrame, nodes: DataFrame, min_cosine: float
) -> DataFrame:
    """Return each core `node`, its neighbour count within the core (`links`) and its `core` id.

    `entries` has one row per `node` in each oversized `bucket`, with that bucket's `count`.
    `nodes` has each node's `vector` and number of `copies`. A core is identified by its smallest
    node, and a node belongs to at most one core.
    """
    members = stored(
        lookup_join(nodes, _assign_clusters(entries), ["node"], "inner").withColumn(
            "vector", _l2_normalize("vector")
        ),
        "crowds",
    )
    half_angle_cosine = math.sqrt((1 + min_cosine) / 2) + _MARGIN
    norm_product = sqrt(_dot("vector", "vector") * _dot("centre", "centre"))
    is_in_core = _dot("vector", "centre") > half_angle_cosine * norm_product
    core_nodes = lookup_join(
        members, _sum_cluster_vectors(members), ["crowd"], "left_semi", where=is_in_core
    )
    core_nodes = stored(core_nodes.drop("vector"), "cores")
    cores = core_nodes.groupBy("crowd").agg(
        F.min("node").alias("core"), F.sum("copies").alias("total")
    )
    assignments = lookup_join(core_nodes, cores, ["crowd"], "inner")
    return assignments.selectExpr("node", "total - copies AS links", "core")


def _assign_clusters(entries: DataFrame) -> DataFrame:
    """Assign each node a cluster id in the `crowd` column.

    A node's primary bucket (`home`) is its largest one. Hyperplanes can split a cluster across
    several primary buckets, so each is remapped to the most common primary bucket of its nodes.
    """
    primary_buckets = stored(
        entries.groupBy("node").agg(_most_frequent("bucket").alias("home")), "homes"
    )
    votes = (
        lookup_join(entries, primary_buckets, ["node"], "inner")
        .groupBy("bucket", "home")
        .count()
    )
    clusters = votes.groupBy("bucket").agg(_most_frequent("home")).toDF("home", "crowd")
    return lookup_join(primary_buckets, clusters, ["home"], "inner").drop("home")


def _sum_cluster_vectors(members: DataFrame) -> DataFrame:
    """Sum the vectors in each cluster, using partial aggregation before the shuffle."""
    elements = members.selectExpr("crowd", "posexplode(vector) AS (axis, part)")
    sums = elements.groupBy("crowd", "axis").agg(F.sum("part").alias("total"))
    return sums.groupBy("crowd").agg(
        sort_array(collect_list(struct("axis", "total")))["total"].alias("centre")
    )


def _most_frequent(column_name: str) -> Column:
    return F.max(struct("count", column_name))[column_name]


def _l2_normalize(vector_col: str) -> Column:
    norm = aggregate(vector_col, lit(0.0), lambda acc, x: hypot(acc, x))
    return zip_with(
        vector_col, array_repeat(norm, size(vector_col)), lambda x, y: x / y
    )


def _dot(left_col: str, right_col: str) -> Column:
    products = zip_with(left_col, right_col, lambda left, right: left * right)
    return aggregate(products, lit(0.0), lambda acc, product: acc + product)
