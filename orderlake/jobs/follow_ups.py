"""Incremental jobs that keep a store up to date between refreshes."""

from __future__ import annotations

from pyspark.sql import DataFrame

from orderlake.changes import header_files
from orderlake.changes.report import ReferenceData, update_report
from orderlake.jobs.lease import exclusive
from orderlake.jobs.refresh import refreshed_scope
from orderlake.operators.joins import semi_join, anti_join
from orderlake.plans.gold import REPORT_TABLE
from orderlake.serving.names import publish_names
from orderlake.settings import RunContext
from orderlake.sources.store import TableStore

# Tracks which batch each header file name is assigned to.
ASSIGNED_FILES_TABLE = "feeds.header_files_assigned"


def apply_item_changes(store: TableStore, changes: DataFrame, run: RunContext) -> None:
    """Apply item changes to the report and update its catalog entry.

    Headers, schedule lines, master data and scope come from the last refresh.
    """
    with exclusive(store, f"update {run.run_id}") as store:
        reference_data = ReferenceData.from_store(store, refreshed_scope(store))
        update_report(store, reference_data, changes, run.run_id, run)
        publish_names(store, [REPORT_TABLE])


def ingest_header_files(store: TableStore, parsed: DataFrame, run: RunContext) -> None:
    """Ingest the new header files in `parsed` and merge them into the headers table.

    The table is initialized from the bronze extract. Ingested files may stay in the source directory:
    each is first assigned to a single batch, and a later run resumes any interrupted batch.
    """
    with exclusive(store, f"header files {run.run_id}") as store:
        if not store.exists(header_files.HEADERS_TABLE):
            header_files.initialize_headers(store, store.read("bronze.vbak"))
        new_files = parsed.select("file_name").distinct()
        if store.exists(ASSIGNED_FILES_TABLE):
            new_files = anti_join(
                new_files, store.read(ASSIGNED_FILES_TABLE), ["file_name"]
            )
        store.append(ASSIGNED_FILES_TABLE, new_files, run.run_id)

        # The file registry is written last, so any batch recorded there is complete.
        pending_batches = store.pending(
            ASSIGNED_FILES_TABLE, header_files.FILE_REGISTRY_TABLE
        )
        for batch_id, file_names in pending_batches.items():
            batch_df = semi_join(parsed, file_names, ["file_name"])
            header_files.merge_headers(store, batch_df, batch_id)
            header_files.land_files(store, batch_df, run, batch_id)
