"""Run ad hoc SQL statements against the stored tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame

from orderlake.sources.store import TableStore


def register_tables(store: TableStore) -> None:
    """Register current table snapshots as temp views: `gold.demand_rpt` as `gold_demand_rpt`."""
    for table in store.tables():
        store.read(table).createOrReplaceTempView(table.replace(".", "_"))


def run_statement(
    store: TableStore,
    statement: str,
    parameters: Mapping[str, Any] | Sequence[Any] = (),
) -> DataFrame:
    """Run SQL against the store's views, binding parameters to `:name` or `?` markers.

    Spark binds each value as a single literal, which prevents SQL injection.
    """
    register_tables(store)
    bind_values = (
        dict(parameters) if isinstance(parameters, Mapping) else list(parameters)
    )
    return store.spark.sql(statement, args=bind_values)
