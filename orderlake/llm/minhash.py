"""Near-duplicate detection with one-permutation MinHash, LSH banding and star-graph candidates.

1. Compute a signature for each text. Texts with identical shingle sets collapse into one *node*.
2. Bucket the nodes by signature band. Compare each node (spoke) only with the smallest node in its
   bucket (hub), so a bucket of n nodes yields n - 1 candidate pairs.
3. The star pass misses pairs that are similar to each other but not to the hub. In buckets that
   still span several components, compare the nodes outside the largest component with the other
   nodes by signature, in tiles.

Every edge is verified on the full shingle sets, and only texts that share a bucket are shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    every,
    lit,
    max_by,
    struct,
    to_json,
)

from orderlake.llm.batches import (
    to_byte_matrix,
    limit_arrow_batch_size,
    release_memory,
    values,
)
from orderlake.llm.components import connected_components, with_component
from orderlake.llm.shingles import probe_ranks, iter_shingle_sets, signature
from orderlake.llm.tables import broadcast_if_small, column, stored
from orderlake.llm.tiles import (
    ASSIGNMENT_COLUMNS,
    map_tiles,
    merge_labels,
    assign_to_tiles,
)
from orderlake.operators.joins import lookup_join

# The lowest byte of a bucket ID holds the band index.
_BAND_MASK = 0xFF
# A text's weight in its block is 1, plus 1 for every this many shingles.
_SHINGLES_PER_WEIGHT = 500
# Star blocks are smaller by this factor because a hub accumulates spokes from all its bands.
_STAR_SPLIT_FACTOR = 8


@dataclass(frozen=True)
class MinHash:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    With the default bands, a pair at exactly 80% similarity has about a 1 in 100,000 chance of
    sharing no bucket.
    """

    shingle_words: int = 5
    min_percent: int = 80
    bands: int = 40
    band_bins: int = 6
    block_weight: int = 1024

    def __post_init__(self) -> None:
        if min(self.shingle_words, self.band_bins, self.block_weight) < 1:
            raise ValueError("shingles, bands and blocks need a size of at least 1")
        if not (0 < self.min_percent <= 100 and 0 < self.bands <= _BAND_MASK + 1):
            raise ValueError("min_percent must be 1 to 100, and bands 1 to 256")

    @property
    def bins(self) -> int:
        """The length of a signature."""
        return self.bands * self.band_bins

    @property
    def min_agreeing_bins(self) -> float:
        """The expected matching bins at the threshold, minus six worst-case standard deviations."""
        return self.bins * self.min_percent / 100 - 3 * math.sqrt(self.bins)


def near_duplicate_texts(
    documents: DataFrame,
    method: MinHash = MinHash(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return the integer key, `n_shingles`, `component_id` and `kept` for each row.

    Two texts share an edge if the Jaccard similarity of their shingle sets meets the threshold in
    `method`. `component_id` is the smallest key in the connected component, and that document is
    flagged as `kept`.

    Null and blank texts have no shingles and match nothing. Rows with a null key also match
    nothing; they have a null component and are kept. Rows that share a key are treated as one
    document with the edges of all its texts, and each gets an output row. Long texts are not
    truncated, other columns are ignored, and empty input returns an empty result.
    """
    limit_arrow_batch_size(documents.sparkSession)
    texts = documents.select(
        column(key).cast("bigint").alias("id"), column(text).alias("text")
    )
    signatures = stored(
        texts.mapInArrow(
            partial(_compute_signatures, method),
            "id long, n_shingles long, fingerprint binary, signature binary",
        ),
        "signatures",
    )
    min_id = F.min("id").alias("node")
    nodes = stored(
        signatures.dropna().groupBy(signatures.columns[1:]).agg(min_id), "nodes"
    )
    components = _cluster_nodes(nodes, texts.toDF("node", "text"), method)
    component_lookup = with_component(nodes, components).select(
        "fingerprint", "component"
    )
    component = coalesce("component", "id")
    return lookup_join(
        signatures, component_lookup, ["fingerprint"], where=col("id").isNotNull()
    ).select(
        col("id").alias(key),
        "n_shingles",
        component.alias("component_id"),
        col("id").eqNullSafe(component).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    method: MinHash = MinHash(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep one row per cluster of near duplicates, preserving all columns.

    The row with the smallest key is kept, with ties broken by the greatest text. All rows with a
    null key are kept.
    """
    clusters = near_duplicate_texts(documents, method, key, text).toDF(
        "id", "size", "first", "kept"
    )
    key_stats = clusters.groupBy("id").agg(
        every("kept").alias("kept"), count("*").alias("rows")
    )
    duplicate_keys = broadcast_if_small(
        key_stats.filter("NOT kept OR rows > 1").drop("rows")
    )
    keyed_rows = documents.select(
        column(key).cast("bigint").alias("id"), struct("*").alias("row")
    )
    flagged_df = lookup_join(keyed_rows, duplicate_keys, ["id"])
    tiebreaker = struct(col("row")[text], to_json("row"))
    deduped_df = (
        flagged_df.filter("kept")
        .groupBy("id")
        .agg(max_by("row", tiebreaker).alias("row"))
    )
    return (
        flagged_df.filter("kept IS NULL")
        .select("row.*")
        .union(deduped_df.select("row.*"))
    )


def _cluster_nodes(nodes: DataFrame, texts: DataFrame, method: MinHash) -> DataFrame:
    """Compute connected components from star edges, then add edges from unresolved buckets."""
    members = stored(_get_bucket_members(nodes, method), "buckets")
    candidate_nodes = broadcast_if_small(members.select("node").distinct())
    texts = stored(
        lookup_join(texts, candidate_nodes, ["node"], "left_semi").distinct(),
        "candidates",
    )
    signatures = lookup_join(
        nodes.select("node", "signature"), candidate_nodes, ["node"], "left_semi"
    )

    def get_verified_edges(assignments: DataFrame) -> DataFrame:
        with_texts = lookup_join(assignments, texts, ["node"], "inner")
        return map_tiles(
            with_texts, partial(_verify_candidates, method), "node long, component long"
        )

    star_components = connected_components(
        get_verified_edges(_assign_star_tiles(members, method))
    )
    assignments = _assign_unresolved_tiles(members, star_components, method)
    candidates = map_tiles(
        lookup_join(assignments, signatures, ["node"], "inner"),
        partial(_filter_candidates, method),
        assignments.schema,
    )
    return connected_components(star_components.union(get_verified_edges(candidates)))


def _get_bucket_members(nodes: DataFrame, method: MinHash) -> DataFrame:
    """Return `bucket`, `node`, `weight`, `hub` and `total` weight for multi-node buckets."""
    width = method.band_bins
    banded_df = nodes.selectExpr(
        "*", f"explode(sequence(0, {method.bands - 1})) AS band"
    ).selectExpr(
        f"(xxhash64(substring(signature, band * {width} + 1, {width})) & {~_BAND_MASK}) | band"
        " AS bucket",
        "node",
        f"1 + n_shingles div {_SHINGLES_PER_WEIGHT} AS weight",
    )
    shared_buckets = (
        banded_df.groupBy("bucket")
        .agg(
            F.min("node").alias("hub"),
            F.sum("weight").alias("total"),
            count("*").alias("n"),
        )
        .filter("n > 1")
    )
    return lookup_join(banded_df, shared_buckets.drop("n"), ["bucket"], "inner")


def _assign_star_tiles(members: DataFrame, method: MinHash) -> DataFrame:
    """Assign each hub-spoke pair to one tile, replicating high-degree hubs across tiles."""
    stars = (
        members.groupBy("hub", "node")
        .agg(F.max("total").alias("settled_weight"), lit(1).alias("open_weight"))
        .selectExpr("*", "hub AS bucket", "node != hub AS settled", "node AS component")
    )
    assignments = assign_to_tiles(
        stars, math.ceil(method.block_weight / _STAR_SPLIT_FACTOR), "component"
    )
    return assignments.filter("left_block != right_block")


def _assign_unresolved_tiles(
    members: DataFrame, components: DataFrame, method: MinHash
) -> DataFrame:
    """Assign spokes to tiles for buckets that still span several components.

    Each bucket's largest component by weight is marked `settled`.
    """
    spokes = with_component(members.filter("node != hub"), components)
    spokes = stored(spokes.drop("hub", "total"), "spokes")
    largest_component = F.max(struct("weight", "component"))
    unresolved_buckets = (
        spokes.groupBy("bucket", "component")
        .agg(F.sum("weight").alias("weight"))
        .groupBy("bucket")
        .agg(
            largest_component["component"].alias("heaviest"),
            largest_component["weight"].alias("settled_weight"),
            (F.sum("weight") - largest_component["weight"]).alias("open_weight"),
        )
        .filter("open_weight > 0")
    )
    unresolved_spokes = lookup_join(spokes, unresolved_buckets, ["bucket"], "inner")
    in_largest = col("component") == col("heaviest")
    return assign_to_tiles(
        unresolved_spokes.withColumn("settled", in_largest),
        method.block_weight,
        "component",
    )


def _compute_signatures(
    method: MinHash, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    ranks = probe_ranks(method.bins)
    for batch in batches:
        sizes, fingerprints, signatures = [], [], []
        for shingles in iter_shingle_sets(batch["text"], method.shingle_words):
            sizes.append(len(shingles))
            fingerprints.append(
                xxhash.xxh3_128_digest(shingles) if len(shingles) else None
            )
            signatures.append(signature(shingles, ranks) if len(shingles) else None)
        yield pa.record_batch(
            {
                "id": batch["id"],
                "n_shingles": pa.array(sizes, pa.int64()),
                "fingerprint": pa.array(fingerprints, pa.binary()),
                "signature": pa.array(signatures, pa.binary()),
            }
        )
    release_memory()


def _filter_candidates(method: MinHash, tile: pa.RecordBatch) -> pa.RecordBatch:
    """Keep the tile rows whose signature is similar to one in another component.

    Pairs that already collide in an earlier band are skipped.
    """
    component, on_left, on_right = values(tile, "component", "on_left", "on_right")
    signatures = to_byte_matrix(tile["signature"])
    band = tile["bucket"][0].as_py() & _BAND_MASK
    is_candidate = np.zeros(len(tile), bool)
    is_pending = on_right.copy()
    for left_idx in np.flatnonzero(on_left):
        is_pending[left_idx] = False
        right_indices = np.flatnonzero(is_pending & (component != component[left_idx]))
        bin_matches = signatures[right_indices] == signatures[left_idx]
        is_similar = (
            bin_matches.sum(axis=1, dtype=np.uint16) >= method.min_agreeing_bins
        )
        if is_similar.any():
            earlier_bands = bin_matches[is_similar].reshape(
                -1, method.bands, method.band_bins
            )[:, :band]
            match_indices = right_indices[is_similar][
                ~earlier_bands.all(axis=2).any(axis=1)
            ]
            is_candidate[match_indices] = True
            is_candidate[left_idx] |= len(match_indices) > 0
    return tile.select([*ASSIGNMENT_COLUMNS, "component"]).filter(
        pa.array(is_candidate)
    )


def _verify_candidates(method: MinHash, tile: pa.RecordBatch) -> pa.RecordBatch:
    """Compare each left row with right rows in other components by exact Jaccard similarity.

    Returns one edge per row merged into a lower component ID, regardless of how many pairs match.
    """
    node, component, on_left, on_right = values(
        tile, "node", "component", "on_left", "on_right"
    )
    shingle_sets = list(iter_shingle_sets(tile["text"], method.shingle_words))
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    labels = component.copy()
    is_pending = on_right & (sizes > 0)
    for left_idx in np.flatnonzero(on_left & (sizes > 0)):
        is_pending[left_idx] = False
        right_indices = np.flatnonzero(is_pending & (labels != labels[left_idx]))
        if len(right_indices):
            overlap = _intersection_sizes(
                shingle_sets[left_idx], [shingle_sets[idx] for idx in right_indices]
            )
            is_similar = 100 * overlap >= method.min_percent * (
                sizes[left_idx] + sizes[right_indices] - overlap
            )
            merge_labels(labels, left_idx, right_indices[is_similar])
    is_relabelled = labels != component
    return pa.record_batch(
        {"node": node[is_relabelled], "component": labels[is_relabelled]}
    )


def _intersection_sizes(
    sorted_set: np.ndarray, other_sets: list[np.ndarray]
) -> np.ndarray:
    """Return the intersection size of `sorted_set` with each other set; none may be empty."""
    elements = np.concatenate(other_sets)
    is_shared = (
        sorted_set.take(np.searchsorted(sorted_set, elements), mode="clip") == elements
    )
    return np.add.reduceat(
        is_shared, np.cumsum([0, *map(len, other_sets[:-1])]), dtype=np.int64
    )
