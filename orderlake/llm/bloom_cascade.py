"""Bloom filter cascade for exact membership tests over a known universe, using a few bits per key.

The first level contains the member keys. The second contains the first level's false positives in
the universe, the third the member keys that match the second, and so on until a level has no false
positives (Larisch et al., 2017). A key is a member if it matches an odd number of consecutive
levels, starting from the first.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    arrow_udf,
    bit_or,
    col,
    lit,
    transform,
    xxhash64,
)

from orderlake.llm.batches import mix64
from orderlake.llm.tables import MAX_BROADCAST_BYTES
from orderlake.sources.workspace import checkpoint

# Levels after the first have a false positive rate of 1 in 2 ** _NUM_PROBES, so few are needed.
_NUM_PROBES = 4
_WORD_BITS = 64


class CascadeTooLarge(ValueError):
    """Raised when the cascade would exceed the broadcast size limit."""


@dataclass(frozen=True)
class BloomFilter:
    """A single cascade level. Each key is a pair of 64-bit hashes, rehashed at each depth."""

    depth: int
    probes: int
    words: Broadcast

    def passes(self, high: pa.Array, low: pa.Array) -> np.ndarray:
        """Return a boolean mask of the keys whose probed bits are all set."""
        words = self.words.value
        matches = np.ones(len(high), bool)
        for word_idx, bit_mask in _iter_bit_positions(
            high, low, self.depth, self.probes, len(words)
        ):
            matches &= (words[word_idx] & bit_mask) != 0
        return matches


@dataclass(frozen=True)
class BloomCascade:
    """Ordered Bloom filter levels. Results are exact only for keys in the original universe."""

    levels: tuple[BloomFilter, ...]

    def contains_each(self, keys: Column) -> Column:
        """Return a membership flag for each key in a non-null array column."""

        @arrow_udf("array<boolean>")
        def check_membership(high_arrays: pa.Array, low_arrays: pa.Array) -> pa.Array:
            high = high_arrays.flatten()
            low = low_arrays.flatten()
            is_member = np.zeros(len(high), bool)
            remaining = np.arange(len(high))
            for level in self.levels:
                remaining = remaining[
                    level.passes(high.take(remaining), low.take(remaining))
                ]
                is_member[remaining] = level.depth % 2 == 0
            offsets = high_arrays.offsets.to_numpy()
            return pa.ListArray.from_arrays(offsets - offsets[0], is_member)

        return check_membership(transform(keys, _high_hash), transform(keys, _low_hash))


def build_cascade(
    members_df: DataFrame, universe_df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> BloomCascade:
    """Build a cascade separating the `key` values in `members_df` from the rest of `universe_df`.

    Both inputs may contain duplicates. The universe is only scanned; just the keys that match a
    filter are shuffled.
    """
    included_df = checkpoint(_hash_keys(members_df).distinct())
    excluded_df = _hash_keys(universe_df)
    universe_size = excluded_df.agg(approx_count_distinct("high")).first()[0]
    levels, total_words = [], 0
    while num_keys := included_df.count():
        # Size the first level to produce about as many false positives as it has keys.
        num_probes = (
            _NUM_PROBES
            if levels
            else max(_NUM_PROBES, (universe_size // num_keys).bit_length())
        )
        num_words = math.ceil(num_keys * num_probes / math.log(2) / _WORD_BITS)
        total_words += num_words
        if total_words * _WORD_BITS // 8 > max_bytes:
            raise CascadeTooLarge(f"the cascade needs more than {max_bytes} bytes")
        levels.append(
            _build_bloom_filter(included_df, len(levels), num_probes, num_words)
        )
        included_df, excluded_df = (
            checkpoint(
                _apply_bloom_filter(excluded_df, levels[-1]).subtract(included_df)
            ),
            included_df,
        )
    return BloomCascade(tuple(levels))


def _high_hash(key: Column) -> Column:
    return xxhash64(key)


def _low_hash(key: Column) -> Column:
    return xxhash64(lit(1), key)


def _hash_keys(keys_df: DataFrame) -> DataFrame:
    return keys_df.select(
        _high_hash(col("key")).alias("high"), _low_hash(col("key")).alias("low")
    )


def _iter_bit_positions(
    high: pa.Array, low: pa.Array, depth: int, num_probes: int, num_words: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the word index and bit mask of every key, once per probe."""
    high, low = (hashes.to_numpy().view(np.uint64) for hashes in (high, low))
    seeds = mix64(high + mix64(low + np.uint64(depth)))
    for probe in range(num_probes):
        word_idx, bit_idx = np.divmod(
            mix64(seeds + np.uint64(probe)), np.uint64(_WORD_BITS)
        )
        yield word_idx % np.uint64(num_words), np.uint64(1) << bit_idx


def _build_bloom_filter(
    keys_df: DataFrame, depth: int, num_probes: int, num_words: int
) -> BloomFilter:
    """Build a bit array per partition, merge them with bitwise OR and broadcast the result."""

    def set_bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_words = np.zeros(num_words, np.uint64)
        for batch in batches:
            for word_idx, bit_mask in _iter_bit_positions(
                batch["high"], batch["low"], depth, num_probes, num_words
            ):
                np.bitwise_or.at(local_words, word_idx, bit_mask)
        nonzero_idx = np.flatnonzero(local_words)
        yield pa.record_batch(
            {"word": nonzero_idx, "bits": local_words[nonzero_idx].view(np.int64)}
        )

    by_word = keys_df.mapInArrow(set_bits, "word long, bits long").groupBy("word")
    merged = by_word.agg(bit_or("bits").alias("bits")).toArrow()
    words = np.zeros(num_words, np.uint64)
    words[merged["word"].to_numpy()] = merged["bits"].to_numpy().view(np.uint64)
    return BloomFilter(
        depth, num_probes, keys_df.sparkSession.sparkContext.broadcast(words)
    )


def _apply_bloom_filter(keys_df: DataFrame, bloom_filter: BloomFilter) -> DataFrame:
    @arrow_udf("boolean")
    def might_contain(high: pa.Array, low: pa.Array) -> pa.Array:
        return pa.array(bloom_filter.passes(high, low))

    return keys_df.filter(might_contain("high", "low")).distinct()
