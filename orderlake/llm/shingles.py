"""Word shingling and one-permutation MinHash signatures for batches of texts."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from orderlake.llm.batches import batch_by_bytes, mix64

# Keep batches small: words and their hashes use many times the memory of the input text.
_BATCH_BYTES = 512 << 10


def iter_shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Yield the sorted 64-bit hashes of each text's distinct `width`-word shingles.

    Texts are split on ASCII whitespace, and only A-Z are lowercased. A text with fewer than
    `width` words produces a single shingle, and a null or blank text produces none.
    """
    for batch in batch_by_bytes(texts, _BATCH_BYTES):
        word_hashes, offsets = _hash_words(batch)
        shingles = _hash_shingles(word_hashes, width)
        for start, end in pairwise(offsets):
            if end - start >= width:
                sorted_hashes = np.sort(shingles[start : end - width + 1])
                yield sorted_hashes[
                    np.append(True, sorted_hashes[1:] != sorted_hashes[:-1])
                ]
            else:
                yield _hash_shingles(word_hashes[start:end], max(1, end - start))


def probe_ranks(num_bins: int) -> np.ndarray:
    """Return the rank of each bin (row) in the random probe order of each bin (column)."""
    sort_keys = mix64(np.arange(1, num_bins * num_bins + 1, dtype=np.uint64)).reshape(
        num_bins, num_bins
    )
    np.fill_diagonal(sort_keys, 0)
    return sort_keys.argsort(axis=0).argsort(axis=0).astype(np.uint16)


def signature(shingles: np.ndarray, ranks: np.ndarray) -> bytes:
    """Compute a MinHash signature with one byte per bin.

    The fraction of matching bins in two signatures estimates the sets' Jaccard similarity. The
    hash range is split into bins that each keep their minimum, so a set is hashed only once. An
    empty bin uses the first non-empty bin in its probe order (optimal densification, Shrivastava
    2017). `shingles` must be sorted and non-empty.
    """
    bins = np.arange(len(ranks), dtype=np.uint64)
    bin_starts = np.searchsorted(shingles, bins * np.uint64((2**64 - 1) // len(bins)))
    nonempty_bins = np.flatnonzero(
        bin_starts < np.append(bin_starts[1:], len(shingles))
    )
    source_bins = nonempty_bins[ranks[nonempty_bins].argmin(axis=0)]
    return mix64(shingles[bin_starts[source_bins]] + bins).astype(np.uint8).tobytes()


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, list[int]]:
    """Return a flat array of word hashes and the offsets that delimit each text in it."""
    token_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null("")))
    tokens = token_lists.flatten().cast(pa.large_binary())
    is_word = pc.binary_length(tokens).to_numpy() > 0
    encoded = tokens.dictionary_encode()
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, encoded.dictionary.to_pylist()), np.uint64
    )
    word_offsets = np.append(0, np.cumsum(is_word))
    return (
        hashes[encoded.indices.to_numpy()[is_word]],
        word_offsets[token_lists.offsets].tolist(),
    )


def _hash_shingles(word_hashes: np.ndarray, width: int) -> np.ndarray:
    num_shingles = max(0, len(word_hashes) - width + 1)
    hashes = np.zeros(num_shingles, np.uint64)
    for offset in range(width):
        hashes = mix64(hashes + word_hashes[offset : offset + num_shingles])
    return hashes
