"""Test near-duplicate vector detection against a brute-force pairwise comparison."""

import math
from collections import Counter
from itertools import chain, combinations

import numpy as np
import pytest

from orderlake.llm import embedding_dedup
from orderlake.llm.embedding_dedup import Hyperplanes, find_near_duplicate_vectors
from orderlake.llm.tiles import map_tiles
from tests.compare import assert_same_rows
from tests.llm.graphs import reference_connected_components

SCHEMA = "vec_id long, embedding array<double>"


def reference_groups(rows):
    unit_vectors = {
        vec_id: np.array(vector) / math.hypot(*vector)
        for vec_id, vector in rows
        if vec_id is not None
        and vector
        and None not in vector
        and 0 < math.hypot(*vector) < math.inf
    }
    edges = [
        (a, b)
        for a, b in combinations(unit_vectors, 2)
        if len(unit_vectors[a]) == len(unit_vectors[b])
        and unit_vectors[a] @ unit_vectors[b] >= 0.9
    ]
    degrees = Counter(chain(*edges))
    components = reference_connected_components(edges)
    return [
        (
            vec_id,
            degrees[vec_id],
            components.get(vec_id, vec_id),
            components.get(vec_id, vec_id) == vec_id,
        )
        for vec_id, _ in rows
    ]


def test_matches_reference_for_edge_cases_and_near_threshold_vectors(table):
    rng = np.random.default_rng(0)
    centre = rng.normal(size=16)
    vectors = [*(centre + 0.35 * rng.normal(size=(90, 16))), *rng.normal(size=(90, 16))]
    vectors += [centre] * 20 + [centre * 1e300, centre * 1e-300, -centre]
    vectors += [centre[:8], centre[:8] * 2]
    rows = [(100 + i, vector.tolist()) for i, vector in enumerate(vectors)]
    rows += [
        rows[0],
        (None, centre.tolist()),
        (1, None),
        (2, []),
        (3, [0.0] * 16),
        (4, [0.0] * 16),
    ]
    for i, invalid_value in enumerate([None, math.nan, math.inf] * 2):
        rows.append((10 + i, [invalid_value, *centre[1:]]))
    df = table(SCHEMA, rows)
    result_df = find_near_duplicate_vectors(
        df, recall=1 - 1e-7, bucket_size=1, block_size=16
    )
    assert_same_rows(result_df.collect(), reference_groups(rows))


def test_finds_all_edges_in_dense_clusters_with_outliers(table):
    rng = np.random.default_rng(1)
    centre = rng.normal(size=24)
    centres = [centre, centre + 0.5 * rng.normal(size=24), rng.normal(size=24)]
    noise_scales = np.linspace(0.01, 0.6, 70)[:, None] ** 2
    vectors = [
        sample
        for mean in centres
        for sample in mean + noise_scales * rng.normal(size=(70, 24))
    ]
    vectors += [vectors[3]] * 5 + [centre * 1e300, centre * 1e-300]
    rows = [(i - 50, vector.tolist()) for i, vector in enumerate(vectors)]
    df = table(SCHEMA, rows)
    result_df = find_near_duplicate_vectors(
        df, recall=1 - 1e-7, bucket_size=1, block_size=16
    )
    assert_same_rows(result_df.collect(), reference_groups(rows))


def test_large_near_duplicate_cluster_avoids_pairwise_comparison(table, monkeypatch):
    assignment_counts = []

    def map_tiles_spy(assignments_df, *args):
        assignment_counts.append(assignments_df.count())
        return map_tiles(assignments_df, *args)

    monkeypatch.setattr(embedding_dedup, "map_tiles", map_tiles_spy)
    rng, size = np.random.default_rng(2), 20_000
    vectors = rng.normal(size=64) + 0.1 * rng.normal(size=(size, 64))
    result_df = find_near_duplicate_vectors(table(SCHEMA, enumerate(vectors.tolist())))
    assert sorted(result_df.collect()) == [
        (vec_id, size - 1, 0, vec_id == 0) for vec_id in range(size)
    ]
    assert sum(assignment_counts) < size


def test_empty_input_returns_no_rows(table):
    assert find_near_duplicate_vectors(table(SCHEMA, [])).collect() == []


@pytest.mark.parametrize("vectors", [0, 10**3, 10**6, 10**10])
def test_meets_recall_target_at_every_dataset_size(vectors):
    hyperplanes = Hyperplanes.sized(vectors, 0.9, 0.9999, 128)
    collision_prob = (1 - math.acos(0.9) / math.pi) ** hyperplanes.bits
    assert (
        1 - collision_prob
    ) ** hyperplanes.tables <= 1e-4 and vectors / 2**hyperplanes.bits <= 128
