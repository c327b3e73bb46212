"""Pairwise comparison within buckets, using bounded-size tasks and no shuffle of pairs.

Each bucket is split into blocks, and a *tile* is a pair of blocks. Every required comparison falls
in exactly one tile, so buckets of any size are distributed across the cluster without truncation.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from orderlake.llm.batches import release_memory, rebatch_by_key

TILE_KEY = ["bucket", "left_block", "right_block"]
ASSIGNMENT_COLUMNS = [*TILE_KEY, "on_left", "on_right", "node"]

_OUTPUT_ROWS = 4096


def assign_to_tiles(
    members: DataFrame, block_weight: int, *extra_columns: str
) -> DataFrame:
    """Replicate each member to its tiles, selecting `ASSIGNMENT_COLUMNS` and `extra_columns`.

    `members` must have `bucket`, `node` and `settled`, plus the per-bucket `open_weight` and
    `settled_weight`. Rows marked `settled` are not compared with each other, so the cost is linear
    for a large bucket with few unsettled rows. In a diagonal tile (a block paired with itself),
    members are on both sides.
    """
    return (
        members.selectExpr(
            "*",
            f"ceil(open_weight / {block_weight}) AS open_blocks",
            f"ceil(settled_weight / {block_weight}) AS settled_blocks",
        )
        .selectExpr(
            "*",
            "if(settled, open_blocks + pmod(xxhash64(node), settled_blocks),"
            " pmod(xxhash64(node), open_blocks)) AS block",
            "explode(sequence(0L, open_blocks + if(settled, 0, settled_blocks) - 1)) AS partner",
        )
        .selectExpr(
            "bucket",
            "least(block, partner) AS left_block",
            "greatest(block, partner) AS right_block",
            "block <= partner AS on_left",
            "block >= partner AS on_right",
            "node",
            *extra_columns,
        )
    )


def map_tiles(
    assignments: DataFrame,
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: StructType | str,
) -> DataFrame:
    """Apply `func` to every tile with at least two rows.

    Most tiles are tiny, so they are batched together for transfer between the JVM and Python.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        results, num_rows = [], 0
        for tile in rebatch_by_key(batches, TILE_KEY):
            if len(tile) > 1 and len(result := func(tile)):
                results.append(result)
                num_rows += len(result)
            if num_rows >= _OUTPUT_ROWS:
                yield pa.concat_batches(results)
                results, num_rows = [], 0
        if results:
            yield pa.concat_batches(results)
        release_memory()

    return (
        assignments.repartition(*TILE_KEY)
        .sortWithinPartitions(*TILE_KEY)
        .mapInArrow(process_partition, schema)
    )


def merge_labels(labels: np.ndarray, node: int, neighbours: np.ndarray) -> None:
    """Merge the components of a node and its neighbours in place, keeping the smallest label."""
    labels_to_merge = np.append(labels[neighbours], labels[node])
    labels[np.isin(labels, labels_to_merge)] = labels_to_merge.min()
