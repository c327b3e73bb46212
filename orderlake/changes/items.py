"""Change data capture (CDC) for order items, handling late-arriving and duplicate changes."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, when

from orderlake.operators.dedupe import latest_per_key
from orderlake.operators.frames import blanks_to_null, union_all
from orderlake.operators.joins import anti_join
from orderlake.operators.ordering import add_window_columns
from orderlake.operators.touched import BatchKeyFilter
from orderlake.plans.fields import fields
from orderlake.session import run_concurrently
from orderlake.sources.extracts import EXTRACTS
from orderlake.sources.store import TableStore

HISTORY_TABLE = "feeds.item_versions"

ITEM_KEY = list(EXTRACTS["vbap"].key)
ITEM_COLUMNS = list(EXTRACTS["vbap"].columns)

# IDs reflect send order rather than event time, so they only break ties on `changed_at`.
CHANGE_ORDER = ["changed_at", "change_id"]
DELETE = "D"


def is_delete() -> Column:
    """Return whether a row is a delete; false for an item that has never changed."""
    return col("change_type").eqNullSafe(DELETE)


def has_item_key() -> Column:
    """Return whether a change has both an order number and an item number; never null."""
    return coalesce((col("vbeln") != "") & (col("posnr") != ""), lit(False))


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest change for each item."""
    valid_changes = changes.filter(has_item_key()).select(
        *ITEM_COLUMNS, "change_type", *CHANGE_ORDER
    )
    return latest_per_key(blanks_to_null(valid_changes), ITEM_KEY, CHANGE_ORDER)


def apply_changes(vbap: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply all changes to the items in a single query plan, without using a store."""
    latest_changes = get_latest_changes(changes)
    unchanged_items = anti_join(vbap.select(*ITEM_COLUMNS), latest_changes, ITEM_KEY)
    return union_all(
        [unchanged_items, latest_changes.filter(~is_delete()).select(*ITEM_COLUMNS)]
    )


@dataclass(frozen=True)
class ItemTable:
    """A stored table with the latest state of each item.

    Deleted items are kept as tombstones so that a late-arriving older change cannot restore them.
    A merge writes only the items that it changes.
    """

    store: TableStore
    name: str = "feeds.items"

    @property
    def rejected_name(self) -> str:
        """Name of the table holding changes rejected for a missing item key."""
        return f"{self.name}_rejected"

    def load(self, vbap: DataFrame) -> None:
        """Initialize the table from an extract. Any change is treated as newer than the extract."""
        null_change_metadata = {
            "change_type": lit(None).cast("string"),
            "changed_at": lit(None).cast("timestamp_ntz"),
            "change_id": lit(None).cast("bigint"),
        }
        items = blanks_to_null(vbap.select(*ITEM_COLUMNS))
        self.store.replace(self.name, items.withColumns(null_change_metadata))

    def merge(self, changes: DataFrame, batch_id: str) -> DataFrame:
        """Merge a batch idempotently and return the changes that superseded the stored state."""
        rejected = changes.filter(~has_item_key()).distinct()
        latest_changes = get_latest_changes(changes)
        applied_changes, _ = run_concurrently(
            self.store.spark,
            lambda: self.store.upsert(
                self.name, latest_changes, batch_id, ITEM_KEY, CHANGE_ORDER
            ),
            lambda: self.store.upsert(
                self.rejected_name, rejected, batch_id, ["change_id"]
            ),
        )
        return applied_changes

    def merge_daily(self, changes: DataFrame) -> None:
        """Merge a feed in daily batches by `exported_at`, skipping days that are already complete.

        The batch ID includes the row count, so a day that has since gained rows is merged again.
        """
        daily_counts = changes.groupBy(
            col("exported_at").cast("date").alias("day")
        ).count()
        completed_batches = self.store.batches(self.name) & self.store.batches(
            self.rejected_name
        )
        for day, row_count in sorted(daily_counts.collect()):
            if (batch_id := f"{day}.{row_count}") not in completed_batches:
                start = lit(day).cast("timestamp_ntz")
                end = start + expr("INTERVAL 1 DAY")
                exported_at = col("exported_at")
                self.merge(
                    changes.filter((exported_at >= start) & (exported_at < end)),
                    batch_id,
                )

    def current(self) -> DataFrame:
        """Return the non-deleted items, each with its latest `change_id`."""
        return (
            self.store.read(self.name)
            .filter(~is_delete())
            .select(*ITEM_COLUMNS, "change_id")
        )

    def overtaken(
        self, applied_changes: DataFrame, batch_id: str, vbap: DataFrame
    ) -> DataFrame:
        """Return the state of the affected items before a batch's `applied_changes`.

        Items with no earlier change fall back to their rows in the `vbap` extract.
        """
        key_filter = BatchKeyFilter.by(applied_changes, ITEM_KEY)
        previous_state = self.store.read(
            self.name, before=batch_id, narrow=key_filter.among
        )
        return apply_changes(key_filter.among(vbap), previous_state)

    def changed(self) -> DataFrame:
        """Return every item that has ever changed, with its latest change and tracked columns."""
        tracked_columns = _tracked_columns()
        changed_items = self.store.read(self.name).filter(col("change_id").isNotNull())
        return changed_items.select(
            *ITEM_KEY,
            "change_id",
            "changed_at",
            is_delete().alias("is_deleted"),
            *(
                when(~is_delete(), column).alias(name)
                for name, column in tracked_columns.items()
            ),
        )


def build_version_history(changes: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of numbered item versions, each valid until the next change.

    A delete closes the previous version without creating one. Items with very many changes
    (skewed keys) are split across tasks like any other range of rows.
    """
    tracked_columns = _tracked_columns()
    distinct_changes = (
        blanks_to_null(changes.filter(has_item_key()))
        .withColumns({**tracked_columns, "deleted": is_delete()})
        .select(*ITEM_KEY, *CHANGE_ORDER, "deleted", *tracked_columns)
        .distinct()
    )
    versions = add_window_columns(
        distinct_changes,
        ITEM_KEY,
        CHANGE_ORDER,
        running={"version": (~col("deleted")).cast("int")},
        following={"valid_to": col("changed_at")},
    )
    return versions.filter(~col("deleted")).select(
        "change_id",
        *ITEM_KEY,
        col("version").cast("int"),
        col("changed_at").alias("valid_from"),
        "valid_to",
        col("valid_to").isNull().alias("is_current"),
        *tracked_columns,
    )


def _tracked_columns() -> dict[str, Column]:
    """Return the item columns planners track: material, plant, rejection reason and quantity."""
    (quantity,) = fields("vbap", "order_qty")
    return {name: col(name) for name in ("matnr", "werks", "abgru")} | {
        "order_qty": quantity
    }
