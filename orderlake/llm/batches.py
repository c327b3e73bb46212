"""Utilities for processing Arrow data within a task using bounded memory."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
# Spark closes a batch one row past the limit, so this keeps most batches just under 4 MiB.
_ARROW_BATCH_BYTES = 4_000_000


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to about 4 MB, unless a size is already configured.

    By default a text batch can reach 64 MB, and each task holds several copies outside the JVM
    heap. The setting is not restored, because Spark reads it only when a DataFrame is evaluated.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, _ARROW_BATCH_BYTES)


def release_memory() -> None:
    """Release unused Arrow and NumPy memory to the OS, since workers are reused across tasks."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def get_text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes and n + 1 offsets, treating nulls as empty strings."""
    texts = texts.fill_null("").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def batch_by_bytes(texts: pa.Array, batch_bytes: int) -> Iterator[pa.Array]:
    """Split texts into consecutive, evenly sized batches of at most `batch_bytes` plus one text."""
    if not len(texts):
        return
    _, offsets = get_text_buffers(texts)
    num_batches = max(1, -(-int(offsets[-1]) // batch_bytes))
    starts = np.searchsorted(
        offsets, np.arange(num_batches) * (offsets[-1] / num_batches)
    )
    for start, end in pairwise(np.unique([*starts, len(texts)])):
        yield texts.slice(start, end - start)


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key_cols: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Yield one batch per key. The input must be sorted by the integer key columns."""
    pending, pending_key = [], None
    for batch in filter(len, batches):
        keys = np.column_stack([batch[name].to_numpy() for name in key_cols])
        boundaries = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
        for start, end in pairwise([0, *boundaries.tolist(), len(batch)]):
            if pending and keys[start].tolist() != pending_key:
                yield pa.concat_batches(pending)
                pending = []
            pending.append(batch.slice(start, end - start))
            pending_key = keys[start].tolist()
    if pending:
        yield pa.concat_batches(pending)


def values(batch: pa.RecordBatch, *names: str) -> list[np.ndarray]:
    """Return the named columns as NumPy arrays. The columns must not contain nulls."""
    return [batch[name].to_numpy(zero_copy_only=False) for name in names]


def to_byte_matrix(binary_values: pa.Array) -> np.ndarray:
    """Convert equal-length binary values to a uint8 matrix with one row per value."""
    return np.frombuffer(b"".join(binary_values.to_pylist()), np.uint8).reshape(
        len(binary_values), -1
    )


def mix64(numbers: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a fixed pseudo-random permutation of uint64 values."""
    numbers = (numbers ^ (numbers >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    numbers = (numbers ^ (numbers >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return numbers ^ (numbers >> np.uint64(31))
