"""Connected components using the connect, shortcut and alter steps of Liu and Tarjan (2019).

Each iteration computes a minimum per node with map-side aggregation, then runs two joins that Spark
can split across tasks. No task has to hold an entire component or adjacency list, and the edge
count never grows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from orderlake.llm.tables import stored
from orderlake.operators.joins import lookup_join


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return each `node` and its `component` (smallest reachable node) for a two-column edge list.

    The smallest node of each component is omitted. Self-loops and edges with a null are ignored.
    """
    while True:
        oriented_df = stored(_orient_edges(edges_df), "edges")
        parents_df = stored(_find_parents(oriented_df), "parents")
        if parents_df.filter("NOT is_leaf").count() == 0:
            return parents_df.selectExpr("node", "parent AS component")
        edges_df = _contract_edges(oriented_df, parents_df.drop("is_leaf"))


def with_component(df: DataFrame, components_df: DataFrame) -> DataFrame:
    """Add the `component` of each row's `node`. An isolated node is its own component."""
    joined_df = lookup_join(df, components_df, ["node"])
    return joined_df.withColumn("component", coalesce("component", "node"))


def _orient_edges(edges_df: DataFrame) -> DataFrame:
    valid_df = edges_df.toDF("one", "other").filter("one != other")
    return valid_df.selectExpr(
        "greatest(one, other) AS node", "least(one, other) AS smaller"
    )


def _find_parents(edges_df: DataFrame) -> DataFrame:
    """Return each node's smallest neighbor, if smaller than the node. Leaves have one neighbor."""
    neighbors_df = edges_df.selectExpr(
        "stack(2, node, smaller, smaller, node) AS (node, neighbour)"
    )
    is_leaf = F.min("neighbour") == F.max("neighbour")
    nodes_df = neighbors_df.groupBy("node").agg(
        F.min("neighbour").alias("parent"), is_leaf.alias("is_leaf")
    )
    return nodes_df.filter("parent < node")


def _contract_edges(edges_df: DataFrame, parents_df: DataFrame) -> DataFrame:
    """Link each node to its grandparent and remap all other edges to their endpoints' parents."""
    with_parent_df = lookup_join(edges_df, parents_df, ["node"], "inner")
    return lookup_join(
        with_parent_df, parents_df.toDF("smaller", "above"), ["smaller"]
    ).selectExpr("if(smaller = parent, node, parent)", "coalesce(above, smaller)")
