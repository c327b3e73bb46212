"""Best-fit bin packing of documents into training sequences, with conflict constraints.

Only documents longer than a sequence are split. The chunks are hash-partitioned into shards of
bounded size, which evenly distributes a skewed source or a large duplicate cluster. Each shard is
packed independently.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, greatest, lit, pmod, xxhash64
from pyspark.sql.types import LongType, StructField, StructType

from orderlake.llm.tables import column, stored
from orderlake.operators.frames import union_all

_PLACEMENT_COLUMNS = ("bin_id", "bin_offset", "bin_tokens")
# Bit offset of the shard number within a bin ID.
_SHARD_SHIFT = 32


def pack_documents(
    documents: DataFrame,
    capacity: int = 2048,
    shard_pieces: int = 8192,
    key: str = "doc_id",
    length: str = "n_tokens",
    source: str | None = "source",
    cluster: str | None = "cluster_id",
) -> DataFrame:
    """Pack documents into bins of `capacity` tokens, with no repeated source or cluster in a bin.

    Returns one row per chunk: the key, `source`, `cluster_id`, `token_start` within the document,
    `n_tokens`, `bin_id`, `bin_offset` and `bin_tokens` (the bin's total token count). Each chunk is
    assigned to the fullest bin in its shard that has room and no conflict; ties go to the older bin.

    A null source or cluster never conflicts, and passing None for either column disables that
    constraint. A document with a null, zero or negative length gets one row with zero tokens and
    no bin. Rows are deduplicated on key, length, source and cluster, and a null key is treated as
    a regular value. Other columns are ignored, and empty input returns an empty result. The result
    is independent of row order.
    """
    if capacity < 1 or shard_pieces < 1:
        raise ValueError("capacity and shard_pieces must be at least 1")
    null_string = lit(None).cast("string")
    doc_lengths = stored(
        documents.select(
            column(key).alias("id"),
            (column(source) if source else null_string).alias("source"),
            (column(cluster) if cluster else null_string).alias("cluster_id"),
            greatest(column(length).cast("bigint"), lit(0)).alias("length"),
        ).distinct(),
        "lengths",
    )
    chunks = (
        doc_lengths.selectExpr(
            "*",
            f"explode(sequence(0L, greatest(length - 1, 0), {capacity}L)) AS token_start",
        )
        .withColumn("n_tokens", expr(f"least(length - token_start, {capacity})"))
        .drop("length")
    )
    non_empty_chunks = chunks.filter("n_tokens > 0")
    num_shards = max(1, -(-non_empty_chunks.count() // shard_pieces))

    def pack_shard(shard: pa.Table) -> pa.Table:
        return _pack_shard(shard, capacity)

    schema = StructType(
        [
            *chunks.schema,
            *(StructField(name, LongType()) for name in _PLACEMENT_COLUMNS),
        ]
    )
    packed_df = (
        non_empty_chunks.withColumn(
            "shard", pmod(xxhash64(*chunks.columns), lit(num_shards))
        )
        .groupBy("shard")
        .applyInArrow(pack_shard, schema.toNullable())
    )
    return union_all([packed_df, chunks.filter("n_tokens = 0")]).withColumnRenamed(
        "id", key
    )


def pack_best_fit(
    sizes: Sequence[int],
    source_masks: Sequence[int],
    cluster_masks: Sequence[int],
    capacity: int,
) -> tuple[list[int], list[int]]:
    """Pack items in the given order and return each item's bin and offset within that bin.

    Open bins are kept sorted by residual capacity. The search starts at the first bin with enough
    room and scans forward until one overlaps neither the item's source nor its cluster bitmask.
    """
    open_bins: list[tuple[int, int, int, int]] = []
    bin_ids, offsets, num_bins = [], [], 0
    for size, source_mask, cluster_mask in zip(sizes, source_masks, cluster_masks):
        for idx in range(bisect_left(open_bins, (size,)), len(open_bins)):
            residual, bin_id, bin_sources, bin_clusters = open_bins[idx]
            if not (bin_sources & source_mask or bin_clusters & cluster_mask):
                del open_bins[idx]
                break
        else:
            residual = capacity
            bin_id = num_bins
            bin_sources = 0
            bin_clusters = 0
            num_bins += 1
        bin_ids.append(bin_id)
        offsets.append(capacity - residual)
        if residual > size:
            entry = (
                residual - size,
                bin_id,
                bin_sources | source_mask,
                bin_clusters | cluster_mask,
            )
            insort(open_bins, entry)
    return bin_ids, offsets


def _pack_shard(shard: pa.Table, capacity: int) -> pa.Table:
    chunks = _sort_for_packing(shard.drop_columns("shard"))
    sizes = chunks["n_tokens"].to_pylist()
    bin_ids, offsets = pack_best_fit(
        sizes,
        _build_conflict_bitmaps(chunks["source"]),
        _build_conflict_bitmaps(chunks["cluster_id"]),
        capacity,
    )
    base_bin_id = shard["shard"][0].as_py() << _SHARD_SHIFT
    bin_tokens = np.bincount(bin_ids, sizes).astype(np.int64)
    for name, values in zip(
        _PLACEMENT_COLUMNS, (np.add(bin_ids, base_bin_id), offsets, bin_tokens[bin_ids])
    ):
        chunks = chunks.append_column(name, pa.array(values, pa.int64()))
    return chunks


def _sort_for_packing(chunks: pa.Table) -> pa.Table:
    """Sort chunks with the most frequent source first, then by descending length.

    That source's chunks each need a separate bin anyway. If its short chunks were packed last, the
    existing bins would already be full.
    """
    tiebreakers = [
        (name, "ascending") for name in ("id", "token_start", "source", "cluster_id")
    ]
    sorted_chunks = chunks.sort_by([("n_tokens", "descending"), *tiebreakers])
    sources = sorted_chunks["source"].to_pylist()
    counts = Counter(source for source in sources if source is not None)
    top_source = max(counts, key=counts.get, default=None)
    is_other_source = [source != top_source for source in sources]
    return sorted_chunks.take(np.argsort(is_other_source, kind="stable"))


def _build_conflict_bitmaps(labels: pa.ChunkedArray) -> list[int]:
    """Return a bitmask per row: one bit per repeated label, or 0 for null and unique labels."""
    labels = labels.to_pylist()
    counts = Counter(label for label in labels if label is not None)
    repeated_labels = [label for label, count in counts.items() if count > 1]
    mask_by_label = {label: 1 << idx for idx, label in enumerate(repeated_labels)}
    return [mask_by_label.get(label, 0) for label in labels]
