"""Fault injection for failing a job at a chosen point."""

from orderlake.sources.store import TableStore


class FailAfterWriteStore(TableStore):
    """A store over the same tables that raises right after a write to `table` (any if None)."""

    def __init__(self, store: TableStore, table: str | None = None) -> None:
        super().__init__(store.spark, store.folder.path)
        self._table = table

    def _mark_complete(self, table, write, layout) -> None:
        super()._mark_complete(table, write, layout)
        if self._table in (None, table):
            raise OSError("made-up stop")
