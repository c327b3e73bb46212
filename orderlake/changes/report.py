"""Incremental report updates and report diffs driven by item changes."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, expr, lit, struct, when

from orderlake.changes.items import ITEM_COLUMNS, ITEM_KEY, ItemTable, is_delete
from orderlake.operators.frames import union_all
from orderlake.operators.touched import BatchKeyFilter
from orderlake.plans import gold, silver
from orderlake.plans.fields import conform, fields
from orderlake.plans.gold import REPORT_COLUMNS
from orderlake.plans.lines import unique_lines
from orderlake.plans.masters import MasterData
from orderlake.plans.silver import ITEM
from orderlake.settings import RunContext, Scope
from orderlake.sources.delivery import TableProvider
from orderlake.sources.store import TableStore
from orderlake.sources.workspace import checkpoint


@dataclass(frozen=True)
class ReferenceData:
    """All report inputs other than the items. Master data is computed once for all batches."""

    vbak: DataFrame
    vbep: DataFrame
    masters: MasterData
    scope: Scope

    @classmethod
    def from_store(cls, store: TableStore, scope: Scope) -> ReferenceData:
        """Load the reference data stored by the last refresh."""
        bronze_tables = store.layer("bronze")
        masters = MasterData.from_silver(store.layer("silver"))
        scoped_masters = masters.at_plants(scope.plants).computed()
        return cls(bronze_tables["vbak"], bronze_tables["vbep"], scoped_masters, scope)

    @classmethod
    def from_extracts(cls, extracts: TableProvider, run: RunContext) -> ReferenceData:
        """Build the reference data from the extracts for the given run."""
        masters = MasterData.from_extracts(extracts, run.day)
        return cls(extracts["vbak"], extracts["vbep"], masters.computed(), run.scope)

    def report_rows(self, vbap: DataFrame, *passthrough_columns: str) -> DataFrame:
        """Build report rows for the given raw items, keeping their `passthrough_columns`.

        Headers and schedule lines are filtered to the items' keys at scan time.
        """
        items = silver.filter_demand_items(vbap).select(
            *passthrough_columns, *fields("vbap")
        )
        key_filter = BatchKeyFilter.by(silver.filter_demand_items(vbap), ITEM_KEY)
        headers = conform(key_filter.among(self.vbak, ITEM_KEY[:1]), "vbak")
        schedule_lines = conform(
            key_filter.among(silver.first_lines(self.vbep)), "vbep"
        )
        orders = gold.filter_to_scope(
            silver.join_order_tables(headers, items, schedule_lines), self.scope
        )
        return gold.demand_report(orders, self.masters, *passthrough_columns)

    def signed_rows(self, withdrawn: DataFrame, added: DataFrame) -> DataFrame:
        """Build report rows in one pass, with `sign` -1 for `withdrawn` and +1 for `added` items."""
        signed_items = union_all(
            items.select(*ITEM_COLUMNS, lit(sign).alias("sign"))
            for sign, items in {-1: withdrawn, +1: added}.items()
        )
        return self.report_rows(checkpoint(signed_items), "sign")


def update_report(
    store: TableStore,
    reference_data: ReferenceData,
    changes: DataFrame,
    batch_id: str,
    run: RunContext,
) -> None:
    """Replace the stored report rows for only the items changed by a batch.

    New rows get the timestamp of `run`. Replaying a batch is idempotent, and an interrupted batch
    is completed by the next call, regardless of that call's batch ID.
    """
    # A refresh rebuilds the report, so each report edition tracks its changes in its own table.
    change_table = ItemTable(
        store, f"{gold.REPORT_TABLE}_changes_{store.edition(gold.REPORT_TABLE)}"
    )
    change_table.merge(changes, batch_id)
    for pending_id, applied_changes in store.pending(
        change_table.name, gold.REPORT_TABLE
    ).items():
        rows = gold.to_published_format(
            reference_data.report_rows(applied_changes.filter(~is_delete())), run
        )
        store.upsert(
            gold.REPORT_TABLE,
            rows,
            pending_id,
            ITEM,
            removed=conform(applied_changes, "vbap", *ITEM),
        )


def diff_reports(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the order lines added, removed or changed between two reports, by `sk_demand`."""

    def pack_rows(report: DataFrame, name: str) -> DataFrame:
        return unique_lines(report).select(
            "sk_demand", struct(*REPORT_COLUMNS).alias(name)
        )

    before, after = col("old"), col("new")
    change_kind = (
        when(before.isNull(), "added")
        .when(after.isNull(), "removed")
        .otherwise("changed")
    )
    changed_columns = [
        when(expr(f"NOT old.{name} <=> new.{name}"), name) for name in REPORT_COLUMNS
    ]
    return (
        pack_rows(old, "old")
        .join(pack_rows(new, "new"), "sk_demand", "full")
        .filter(~before.eqNullSafe(after))
        .select(
            "sk_demand",
            change_kind.alias("change_kind"),
            before["business_key"].alias("old_business_key"),
            after["business_key"].alias("new_business_key"),
            before["quantity_base_uom"].alias("old_quantity"),
            after["quantity_base_uom"].alias("new_quantity"),
            when(change_kind == "changed", concat_ws(",", *changed_columns)).alias(
                "changed_columns"
            ),
        )
    )
