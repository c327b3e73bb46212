"""Detect near-duplicate vectors with random-hyperplane LSH (Charikar, 2002).

Identical vectors are deduplicated into one *node*. The signs of a node's random projections
determine its bucket in each hash table, and the leading signs also form a compact *sketch*.
Candidates are prefiltered by sketch, so a vector is shuffled only to the few buckets where it may
have a new match, then verified by exact cosine similarity. A pair is counted only in the first
table where it collides, and tiles return counts and spanning edges rather than all pairs. Dense
clusters in an oversized bucket form *cores*, whose members need no pairwise comparison.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, md5, struct, unhex

from orderlake.llm.batches import to_byte_matrix, values
from orderlake.llm.components import connected_components, with_component
from orderlake.llm.tables import broadcast_if_small, column, stored
from orderlake.llm.tiles import (
    ASSIGNMENT_COLUMNS,
    map_tiles,
    merge_labels,
    assign_to_tiles,
)
from orderlake.llm.vector_cores import find_dense_cores
from orderlake.operators.joins import lookup_join

_SKETCH_BITS = 256
_SUSPECT = [*ASSIGNMENT_COLUMNS, "core"]
# Bit offsets of the vector length and table index in a bucket ID. The low bits hold the signs.
_LENGTH_BIT, _TABLE_BIT = 44, 30
_MAX_TABLES = 1 << (_LENGTH_BIT - _TABLE_BIT)
_USABLE = "forall(vector, x -> abs(x) < double('inf')) AND exists(vector, x -> x != 0)"


@dataclass(frozen=True)
class Hyperplanes:
    """LSH tables with `bits` random hyperplanes each, for vectors of any dimension."""

    min_cosine: float
    tables: int
    bits: int
    _normals: dict[int, np.ndarray] = field(
        default_factory=dict, compare=False, repr=False
    )

    @classmethod
    def sized(
        cls, num_vectors: int, min_cosine: float, recall: float, bucket_size: int
    ) -> Hyperplanes:
        """Choose enough bits to keep buckets small and enough tables to reach the target recall."""
        num_bits = min(max(1, (num_vectors // bucket_size).bit_length()), _TABLE_BIT)
        collision_prob = (1 - math.acos(min_cosine) / math.pi) ** num_bits
        num_tables = math.ceil(math.log1p(-recall) / math.log1p(-collision_prob))
        if num_tables > _MAX_TABLES:
            raise ValueError(f"a cosine of {min_cosine} would need {num_tables} tables")
        return cls(min_cosine, num_tables, num_bits)

    @property
    def max_sketch_distance(self) -> float:
        """Hamming distance cutoff: the mean at `min_cosine` + 6 standard deviations + 1."""
        mismatch_prob = math.acos(self.min_cosine) / math.pi
        return (
            _SKETCH_BITS * mismatch_prob
            + 6 * math.sqrt(_SKETCH_BITS * mismatch_prob * (1 - mismatch_prob))
            + 1
        )

    def signs(self, matrix: np.ndarray) -> np.ndarray:
        """Return the projection sign for each vector (row) and hyperplane (column)."""
        dim = matrix.shape[1]
        if dim not in self._normals:
            num_planes = max(_SKETCH_BITS, self.tables * self.bits)
            self._normals[dim] = np.random.default_rng(dim).standard_normal(
                (dim, num_planes)
            )
        return matrix @ self._normals[dim] > 0

    def keys(self, signs: np.ndarray) -> np.ndarray:
        """Return each row's hash keys for the leading tables fully covered by `signs`."""
        num_tables = min(self.tables, signs.shape[1] // self.bits)
        signs_by_table = signs[:, : num_tables * self.bits].reshape(
            len(signs), num_tables, self.bits
        )
        return signs_by_table @ (1 << np.arange(self.bits))


def find_near_duplicate_vectors(
    embeddings_df: DataFrame,
    min_cosine: float = 0.9,
    recall: float = 0.9999,
    bucket_size: int = 128,
    block_size: int = 1024,
    key: str = "vec_id",
    vector: str = "embedding",
) -> DataFrame:
    """Cluster near-duplicates and return each row's integer key, `n_links`, `component_id`, `kept`.

    Vectors are linked if their double-precision cosine similarity is at least `min_cosine`. A pair
    at the threshold is found with probability `recall`, more similar pairs with higher probability,
    and pairs below it never. `component_id` is the smallest key in the connected component, and
    that vector is marked `kept`.

    Vectors that are null, empty, zero, or contain a null or non-finite value are never linked, nor
    are vectors of different lengths. A row with a null key has no links or component and is kept.
    For duplicate keys, one vector is selected by digest and all of the key's rows get its result.
    Other columns are ignored, and empty input produces an empty result.
    """
    if not (0 < min_cosine < 1 and 0 < recall < 1):
        raise ValueError("min_cosine and recall must lie between 0 and 1")
    vectors_df = embeddings_df.select(
        column(key).cast("bigint").alias("id"), column(vector).alias("vector")
    )
    members_df, nodes_df = _deduplicate_vectors(vectors_df)
    planes = Hyperplanes.sized(nodes_df.count(), min_cosine, recall, bucket_size)

    hashed_df = stored(
        nodes_df.mapInArrow(
            partial(_hash_vectors, planes),
            "node long, sketch binary, buckets array<long>",
        ),
        "sketches",
    )
    oversized_df, cores_df = _find_oversized_buckets(
        hashed_df, nodes_df, min_cosine, block_size
    )
    assignments_df = _assign_nodes_to_tiles(
        hashed_df, oversized_df, cores_df, block_size
    )
    candidates_df = map_tiles(
        assignments_df,
        partial(_filter_candidates, planes),
        assignments_df.select(_SUSPECT).schema,
    )
    verified_df = map_tiles(
        lookup_join(candidates_df, nodes_df, ["node"], "inner"),
        partial(_verify_candidates, planes),
        "node long, links long, component long",
    )
    links_df = stored(verified_df.union(cores_df), "links")

    degrees_df = links_df.groupBy("node").agg(F.sum("links").alias("links"))
    row_nodes_df = lookup_join(vectors_df.select("id"), members_df, ["id"]).withColumn(
        "node", coalesce("node", "id")
    )
    components_df = connected_components(links_df.select("node", "component"))
    return with_component(
        lookup_join(row_nodes_df, degrees_df, ["node"]), components_df
    ).select(
        col("id").alias(key),
        expr("ifnull(copies - 1, 0) + ifnull(links, 0) AS n_links"),
        col("component").alias("component_id"),
        expr("id <=> component AS kept"),
    )


def _deduplicate_vectors(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the `node` and `copies` for each valid ID, and the unique nodes with their vectors."""
    valid_df = rows.filter(f"id IS NOT NULL AND {_USABLE}")
    with_digest_df = valid_df.withColumn(
        "digest", unhex(md5(col("vector").cast("string")))
    )
    ids_df = stored(
        with_digest_df.groupBy("id").agg(F.max("digest").alias("digest")), "digests"
    )
    groups_df = stored(
        ids_df.groupBy("digest").agg(
            F.min("id").alias("node"), count("*").alias("copies")
        ),
        "classes",
    )
    canonical_df = lookup_join(
        with_digest_df.withColumnRenamed("id", "node"),
        groups_df,
        ["node", "digest"],
        "inner",
    )
    nodes_df = stored(canonical_df.drop("digest").distinct(), "vectors")
    return lookup_join(ids_df, groups_df, ["digest"], "inner").drop("digest"), nodes_df


def _find_oversized_buckets(
    hashed_df: DataFrame, nodes_df: DataFrame, min_cosine: float, block_size: int
) -> tuple[DataFrame, DataFrame]:
    """Return buckets exceeding `block_size`, each with its largest core, and all core members."""
    entries_df = hashed_df.selectExpr("explode(buckets) AS bucket", "node")
    oversized_df = broadcast_if_small(
        entries_df.groupBy("bucket").count().filter(f"count > {block_size:d}")
    )
    entries_df = lookup_join(entries_df, oversized_df, ["bucket"], "inner")
    if oversized_df.isEmpty():
        cores_df = nodes_df.filter("false").selectExpr(
            "node", "0L AS links", "node AS core"
        )
    else:
        cores_df = stored(find_dense_cores(entries_df, nodes_df, min_cosine), "members")
    largest_cores_df = (
        lookup_join(entries_df, cores_df, ["node"], "inner")
        .groupBy("bucket", "core")
        .count()
        .groupBy("bucket")
        .agg(F.max(struct("count", "core")).alias("largest"))
        .selectExpr(
            "bucket", "largest.count AS settled_weight", "largest.core AS settled_core"
        )
    )
    return (
        broadcast_if_small(lookup_join(oversized_df, largest_cores_df, ["bucket"])),
        cores_df,
    )


def _assign_nodes_to_tiles(
    hashed_df: DataFrame, oversized_df: DataFrame, cores_df: DataFrame, block_size: int
) -> DataFrame:
    """Assign each node and its sketch to its buckets' tiles. Most buckets fit in a single tile."""
    entries_df = lookup_join(hashed_df, cores_df, ["node"]).selectExpr(
        "explode(buckets) AS bucket", "node", "sketch", "core"
    )
    members_df = (
        lookup_join(entries_df, oversized_df, ["bucket"])
        .fillna({"count": 1, "settled_weight": 0})
        .withColumn("open_weight", expr("count - settled_weight"))
        .withColumn("settled", expr("ifnull(core = settled_core, false)"))
    )
    return assign_to_tiles(
        members_df.filter("open_weight > 0"), block_size, "sketch", "core"
    )


def _to_scaled_matrix(vectors: pa.Array) -> np.ndarray:
    """Stack equal-length vectors as float64, scaled by powers of two so squares cannot overflow."""
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    _, exponents = np.frexp(np.abs(matrix).max(axis=1, keepdims=True))
    return np.ldexp(matrix, -exponents)


def _hash_vectors(
    planes: Hyperplanes, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    table_prefixes = np.arange(planes.tables) << _TABLE_BIT
    chunks = (
        batch.slice(start, 1024)
        for batch in batches
        for start in range(0, len(batch), 1024)
    )
    for chunk in chunks:
        dims = pc.list_value_length(chunk["vector"])
        for dim in dims.unique():
            dim_batch = chunk.filter(pc.equal(dims, dim))
            signs = planes.signs(_to_scaled_matrix(dim_batch["vector"]))
            sketches = np.packbits(signs[:, :_SKETCH_BITS], axis=1)
            buckets = planes.keys(signs) | table_prefixes | (dim.as_py() << _LENGTH_BIT)
            yield pa.record_batch(
                dict(
                    node=dim_batch["node"],
                    sketch=list(map(bytes, sketches)),
                    buckets=list(buckets),
                )
            )


def _get_side_indices(tile: pa.RecordBatch) -> list[np.ndarray]:
    return [np.flatnonzero(mask) for mask in values(tile, "on_left", "on_right")]


def _find_new_pairs(
    planes: Hyperplanes, tile: pa.RecordBatch, is_similar: np.ndarray, signs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return row indices of unique similar pairs sharing neither a core nor an earlier bucket."""
    left, right = _get_side_indices(tile)
    if tile["core"].null_count < len(tile):
        cores = pc.coalesce(tile["core"], tile["node"]).to_numpy()
        is_similar = is_similar & (cores[left, None] != cores[right])
    is_diagonal = tile["left_block"][0] == tile["right_block"][0]
    row_idx, col_idx = np.nonzero(np.triu(is_similar, 1) if is_diagonal else is_similar)
    src, dst = left[row_idx], right[col_idx]
    if len(src):
        table_idx = (tile["bucket"][0].as_py() >> _TABLE_BIT) % _MAX_TABLES
        for keys in planes.keys(signs).T[:table_idx]:
            no_collision = keys[src] != keys[dst]
            src, dst = src[no_collision], dst[no_collision]
    return src, dst


def _filter_candidates(planes: Hyperplanes, tile: pa.RecordBatch) -> pa.RecordBatch:
    """Keep tile rows that belong to a new pair within the sketch distance cutoff."""
    left, right = _get_side_indices(tile)
    signs = np.unpackbits(to_byte_matrix(tile["sketch"]), axis=1)
    bipolar_signs = signs.astype(np.float32) * 2 - 1
    distances = (_SKETCH_BITS - bipolar_signs[left] @ bipolar_signs[right].T) / 2
    pairs = _find_new_pairs(
        planes, tile, distances <= planes.max_sketch_distance, signs
    )
    return tile.select(_SUSPECT).take(np.union1d(*pairs))


def _verify_candidates(planes: Hyperplanes, tile: pa.RecordBatch) -> pa.RecordBatch:
    """Verify candidate pairs by exact cosine similarity.

    For each node with new links, return the number of newly linked vectors (including duplicates)
    and the smallest node connected to it within the tile.
    """
    left, right = _get_side_indices(tile)
    node_ids, copies = values(tile, "node", "copies")
    matrix = _to_scaled_matrix(tile["vector"])
    norms = np.linalg.norm(matrix, axis=1)
    similarities = matrix[left] @ matrix[right].T / np.outer(norms[left], norms[right])
    src, dst = _find_new_pairs(
        planes, tile, similarities >= planes.min_cosine, planes.signs(matrix)
    )

    link_counts = np.zeros(len(tile), np.int64)
    np.add.at(link_counts, src, copies[dst])
    np.add.at(link_counts, dst, copies[src])
    labels = node_ids.copy()
    sources, starts = np.unique(src, return_index=True)
    for source, neighbors in zip(sources, np.split(dst, starts[1:])):
        merge_labels(labels, source, neighbors)
    result = pa.record_batch(
        {"node": node_ids, "links": link_counts, "component": labels}
    )
    return result.filter(pa.array(link_counts > 0))
