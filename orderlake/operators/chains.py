"""Resolve chains of edges to their terminal nodes using pointer jumping."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, when

from orderlake.operators.joins import lookup_join
from orderlake.sources.workspace import checkpoint


def resolve_chains(
    edges: DataFrame, source: str, target: str, within: Sequence[str]
) -> DataFrame:
    """Replace each edge's `target` with its terminal node and add the path length as `hops`.

    `edges` must have one row per `source` and `within`, with a non-null `target`. A terminal node
    has no outgoing edge. If a chain leads into a cycle, `target` and `hops` are null.

    Each iteration points an edge at its target's target, so a chain of n edges takes log n joins.
    The unresolved edge closest to a terminal node always resolves in the next iteration, so once
    an iteration makes no progress, all remaining edges must lead into cycles.
    """
    paths = checkpoint(
        edges.select(
            *within, source, target, lit(1).cast("bigint").alias("hops")
        ).withColumn("ended", lit(False))
    )
    prev_unresolved_count = None
    while True:
        paths = checkpoint(_jump_pointers(paths, source, target, within))
        unresolved_count = paths.filter(~col("ended")).count()
        if unresolved_count in (0, prev_unresolved_count):
            break
        prev_unresolved_count = unresolved_count
    return paths.select(
        *within,
        source,
        when(col("ended"), col(target)).alias(target),
        when(col("ended"), col("hops")).alias("hops"),
    )


def _jump_pointers(
    paths: DataFrame, source: str, target: str, within: Sequence[str]
) -> DataFrame:
    next_hops = paths.select(
        *within,
        col(source).alias(target),
        struct(target, "hops", "ended").alias("_onward"),
    )
    extended_paths = lookup_join(
        paths.filter(~col("ended")), next_hops, [*within, target]
    ).select(
        *within,
        source,
        coalesce(col("_onward")[target], target).alias(target),
        (col("hops") + coalesce("_onward.hops", lit(0))).alias("hops"),
        coalesce("_onward.ended", lit(True)).alias("ended"),
    )
    return paths.filter("ended").unionByName(extended_paths).hint("rebalance")
