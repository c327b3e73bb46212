"""Exactly-once streaming writes to the table store.

After a restart, Spark replays an unfinished micro-batch with the same batch ID. Writes are
labelled with that ID, and the store commits each label only once, so replays are idempotent.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct, zeroifnull
from pyspark.sql.streaming import StreamingQuery

from orderlake.operators.frames import columns_except
from orderlake.operators.joins import lookup_join
from orderlake.operators.touched import BatchKeyFilter
from orderlake.sources.store import TableStore
from orderlake.sources.workspace import checkpoint

BatchWriter = Callable[[DataFrame, str], object]


@dataclass(frozen=True)
class Sink:
    """A target table store and the trigger interval for streams that write to it.

    With an `interval` such as '5 minutes', a stream runs until it is stopped. Without one, it
    processes the available data and terminates; the next run resumes from the checkpoint.
    """

    store: TableStore
    interval: str | None = None

    def start(
        self, name: str, rows: DataFrame, write_batch: BatchWriter
    ) -> StreamingQuery:
        """Start a query that calls `write_batch` with each micro-batch and its label.

        The checkpoint is stored alongside the tables.
        """
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return (
            rows.writeStream.outputMode("append")
            .option("checkpointLocation", f"{self.store.folder.path}/_streams/{name}")
            .trigger(**trigger)
            .foreachBatch(
                lambda batch_df, batch_id: write_batch(batch_df, f"{name}-{batch_id}")
            )
            .start()
        )


def add_to_totals(
    store: TableStore,
    table: str,
    amounts_df: DataFrame,
    batch_label: str,
    key_columns: Sequence[str],
) -> None:
    """Add a batch's amounts (one row per key) to the stored totals and upsert the result."""
    if store.exists(table):
        amounts_df, measures = checkpoint(amounts_df), columns_except(
            amounts_df, *key_columns
        )
        totals_df = store.read(
            table, narrow=BatchKeyFilter.by(amounts_df, key_columns).among
        )
        stored_df = totals_df.select(*key_columns, struct(*measures).alias("stored"))
        sum_exprs = {
            name: col(name) + zeroifnull(col("stored")[name]) for name in measures
        }
        amounts_df = (
            lookup_join(amounts_df, stored_df, key_columns)
            .withColumns(sum_exprs)
            .drop("stored")
        )
    store.upsert(table, amounts_df, batch_label, key_columns)
