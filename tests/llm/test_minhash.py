"""Test MinHash near-duplicate detection against a brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from orderlake.llm.components import connected_components
from orderlake.llm.minhash import MinHash, near_duplicate_texts
from orderlake.llm.shingles import probe_ranks, iter_shingle_sets, signature
from orderlake.llm.tiles import assign_to_tiles
from tests.compare import assert_same_rows, collect_sorted
from tests.llm.conftest import random_text
from tests.llm.graphs import reference_connected_components


def shingles(text, shingle_size):
    words = (text or "").encode().lower().split()
    starts = range(max(1, len(words) - shingle_size + 1) if words else 0)
    return {tuple(words[start : start + shingle_size]) for start in starts}


def reference_groups(documents, shingle_size):
    shingle_sets = [
        (doc_id, shingles(text, shingle_size)) for doc_id, text in documents
    ]
    components = reference_connected_components(
        (a, b)
        for (a, set_a), (b, set_b) in combinations(shingle_sets, 2)
        if None not in (a, b)
        and set_a
        and 100 * len(set_a & set_b) >= 80 * len(set_a | set_b)
    )
    return [
        (
            key,
            len(shingle_set),
            components.get(key, key),
            components.get(key, key) == key,
        )
        for key, shingle_set in shingle_sets
    ]


def apply_random_edits(text, num_edits, rng):
    words = text.split()
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"edit{rng.randrange(3)}"
    return " ".join(words)


def test_matches_reference_for_edge_cases_and_near_threshold_texts(texts):
    rng = random.Random(0)
    base_text = random_text(1, 80)
    long_text = random_text(2, 30_000)
    documents = [
        (100 + i, apply_random_edits(base_text, rng.randint(1, 3), rng))
        for i in range(150)
    ]
    documents += [
        (1, long_text),
        (2, long_text.upper() + " tail"),
        (3, long_text[:50_000] + random_text(3, 20_000)),
        (4, "a b c d e f g"),
        (5, "a b c d e f g h"),
        (6, "Two\twords"),
        (7, " two\n\x0bWORDS "),
        (8, "two words"),
        (9, "É"),
        (10, "é"),
        *[(11, None), (12, None), (13, ""), (14, " \n")],
        *[(15, "the same row")] * 2,
        (None, "the same row"),
        (-16, "The same row"),
    ]
    result_df = near_duplicate_texts(
        texts(documents), MinHash(shingle_words=4, block_weight=16)
    )
    assert_same_rows(result_df.collect(), reference_groups(documents, 4))


def test_links_near_duplicates_that_do_not_match_bucket_representative(texts):
    minhash = MinHash(shingle_words=1, bands=1, band_bins=1)
    words = random_text(1, 40).split()
    hashes = np.concatenate(list(iter_shingle_sets(pa.array(words), 1)))
    documents = [(1, words[hashes.argmin()]), (2, " ".join(words))]
    documents.append(
        (3, " ".join(word for word in words if word != words[hashes.argmax()]))
    )
    result_df = near_duplicate_texts(texts(documents), minhash)
    assert collect_sorted(result_df, "doc_id", "component_id") == [
        (1, 1),
        (2, 2),
        (3, 2),
    ]


def test_empty_input_returns_no_rows(texts):
    assert near_duplicate_texts(texts([])).collect() == []


@pytest.mark.parametrize("size", [5, 50, 2000])
def test_signatures_estimate_jaccard_similarity_even_with_empty_bins(size):
    rng = np.random.default_rng(0)
    ranks = probe_ranks(240)
    estimates = []
    for _ in range(100):
        union = rng.integers(0, 2**64, size, np.uint64)
        signature_a, signature_b = (
            signature(np.sort(hashes), ranks) for hashes in (union, union[size // 5 :])
        )
        estimates.append(np.mean([a == b for a, b in zip(signature_a, signature_b)]))
    assert np.mean(estimates) == pytest.approx(0.8, abs=0.015)
    assert min(estimates) * 240 > MinHash().min_agreeing_bins


def test_connected_components_handles_long_paths_stars_and_cycles(table):
    nodes = random.Random(0).sample(range(-500, 500), 120)
    edges = [
        *zip(nodes[:60], nodes[1:60]),
        *((nodes[60], node) for node in nodes[61:100]),
    ]
    edges += [
        (nodes[100], nodes[101]),
        (nodes[101], nodes[100]),
        (nodes[102], nodes[102]),
    ]
    result_df = connected_components(
        table("a long, b long", [*edges, (None, 1)]).select("a", "b")
    )
    expected = reference_connected_components(edges)
    assert collect_sorted(result_df) == sorted(
        pair for pair in expected.items() if pair[0] != pair[1]
    )


def test_tiles_cover_each_pair_once_unless_both_nodes_are_settled(table):
    members = [(7, node, node >= 30, 30, 70) for node in range(100)]
    schema = (
        "bucket long, node long, settled boolean, open_weight long, settled_weight long"
    )
    tiles = {}
    for row in assign_to_tiles(table(schema, members), 10).collect():
        tiles.setdefault((row.bucket, row.left_block, row.right_block), []).append(row)
    candidate_pairs = sorted(
        tuple(sorted((a.node, b.node)))
        for tile_rows in tiles.values()
        for a, b in combinations(tile_rows, 2)
        if (a.on_left and b.on_right) or (b.on_left and a.on_right)
    )
    assert candidate_pairs == [
        pair for pair in combinations(range(100), 2) if pair[0] < 30
    ]
    assert max(map(len, tiles.values())) < 40
