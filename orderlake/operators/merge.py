"""Merge batches of change records into a table by key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from orderlake.operators.joins import lookup_join
from orderlake.operators.touched import BatchKeyFilter


def filter_newer_records(
    incoming: DataFrame, stored: DataFrame, key: Sequence[str], sequence: Sequence[str]
) -> DataFrame:
    """Keep incoming rows newer than all stored rows for their key, dropping late or replayed ones.

    A stored row with a null sequence is treated as older than any incoming row.
    """
    matched = BatchKeyFilter.by(incoming, key).among(
        stored.filter(col(sequence[0]).isNotNull())
    )
    max_sequences = matched.groupBy(*key).agg(F.max(struct(*sequence)).alias("_stored"))
    is_stale = struct(*sequence) <= col("_stored")
    return lookup_join(incoming, max_sequences, key, "left_anti", where=is_stale)


def filter_latest_batch(
    changes: DataFrame, key: Sequence[str], batch: str
) -> DataFrame:
    """Keep each key's rows from the latest `batch` that contains the key."""
    latest_batches = changes.groupBy(*key).agg(F.max(batch).alias(batch))
    return lookup_join(changes, latest_batches, [*key, batch], "left_semi")


def upsert_by_key(
    base: DataFrame, changes: DataFrame, key: Sequence[str], batch: str
) -> DataFrame:
    """Upsert `changes` into `base`, replacing each changed key's rows with its latest `batch`.

    A key may have multiple rows on either side. Base rows with a null key are never replaced.
    """
    unchanged = lookup_join(base, changes.select(*key).distinct(), key, "left_anti")
    return unchanged.unionByName(filter_latest_batch(changes, key, batch))
