"""Tests for best-fit packing: bin selection and bin invariants."""

import random
from collections import defaultdict

from hypothesis import given, settings
from hypothesis import strategies as st

from orderlake.llm.packing import pack_best_fit, pack_documents
from tests.compare import collect_sorted

SCHEMA = "doc_id long, n_tokens long, source string, cluster_id long"
BITS = st.sampled_from([0, 1, 2, 4])


@settings(deadline=None)
@given(st.lists(st.tuples(st.integers(1, 10), BITS, BITS), min_size=1))
def test_assigns_each_item_to_tightest_compatible_bin(items):
    bins, expected = [], []
    for size, source, cluster in items:
        candidates = [
            (10 - sum(item[0] for item in bin_items), bin_id)
            for bin_id, bin_items in enumerate([*bins, []])
            if not any(item[1] & source or item[2] & cluster for item in bin_items)
        ]
        free_space, best_bin = min(
            candidate for candidate in candidates if candidate[0] >= size
        )
        bins += [[]] * (best_bin == len(bins))
        bins[best_bin].append((size, source, cluster))
        expected.append((best_bin, 10 - free_space))
    assert list(zip(*pack_best_fit(*zip(*items), 10))) == expected


def test_packs_each_token_once_without_conflicts_regardless_of_row_order(table):
    rng = random.Random(0)
    sources = ["hot"] * 5 + [None, *"abcdefghi"]
    rows = [
        (n, rng.randint(1, 150), rng.choice(sources), n // 3 or None)
        for n in range(600)
    ]
    rows += [rows[0], (None, 70, "a", 1), (700, 10_000, "a", 1)]
    rows += [(701, 0, "a", 1), (702, None, None, None)]
    documents = table(SCHEMA, rows)
    pieces = pack_documents(documents, capacity=100, shard_pieces=300)

    pieces_by_bin = defaultdict(list)
    tokens_by_doc = defaultdict(list)
    for piece in pieces.collect():
        pieces_by_bin[piece.bin_id].append(piece)
        tokens_by_doc[piece.doc_id] += range(
            piece.token_start, piece.token_start + piece.n_tokens
        )
    assert {doc_id: sorted(tokens) for doc_id, tokens in tokens_by_doc.items()} == {
        doc_id: list(range(length or 0)) for doc_id, length, *_ in rows
    }
    assert sorted(piece.doc_id for piece in pieces_by_bin.pop(None)) == [701, 702]
    for bin_pieces in pieces_by_bin.values():
        offsets = [
            piece.bin_offset + i for piece in bin_pieces for i in range(piece.n_tokens)
        ]
        assert (
            sorted(offsets) == list(range(bin_pieces[0].bin_tokens))
            and len(offsets) <= 100
        )
        for column in ("source", "cluster_id"):
            labels = [
                piece[column] for piece in bin_pieces if piece[column] is not None
            ]
            assert len(labels) == len(set(labels))
    assert sum(map(len, tokens_by_doc.values())) > 0.95 * 100 * len(pieces_by_bin)
    assert collect_sorted(
        pack_documents(documents.repartition(5), 100, 300)
    ) == collect_sorted(pieces)


def test_source_constraint_can_be_disabled(table):
    documents = table(SCHEMA, [(1, 5, "a", 1), (2, 5, "a", 2)])
    assert collect_sorted(pack_documents(documents, 10, source=None), "bin_id") == [
        (0,),
        (0,),
    ]


def test_empty_input_returns_no_rows(table):
    assert pack_documents(table(SCHEMA, [])).collect() == []
