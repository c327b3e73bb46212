"""A directory-based table store built on Spark's native file formats.

Spark's overwrite mode deletes a table before writing the new one, and its append mode duplicates
replayed batches. Each write therefore gets its own directory; see `orderlake.sources.writes`.
Readers never see partial data, failed writes have no effect, a job can read the table it is
overwriting, and replayed batches are deduplicated by label.

Each table supports one writer at a time. The store never deletes data; `superseded` lists the
directories that can be cleaned up.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from copy import copy
from dataclasses import dataclass
from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from orderlake.operators.frames import quoted, union_all
from orderlake.operators.merge import (
    filter_newer_records,
    filter_latest_batch,
    upsert_by_key,
)
from orderlake.operators.touched import cluster_by_key
from orderlake.session import map_concurrently
from orderlake.sources.files import HadoopFolder
from orderlake.sources.workspace import fresh_folder
from orderlake.sources.writes import (
    BATCH,
    COMPACT,
    FOLD,
    REPLACE,
    WRITE_COLUMN,
    TableLayout,
    CommitLog,
    Commit,
    get_compaction_candidates,
    get_active_commits,
    list_committed_tables,
)

# Flags a batch row as a tombstone, which only deletes its key.
TOMBSTONE_COLUMN = "_removed"

# Old table versions stay on disk, so full overwrites in columnar formats use stronger compression.
_WRITE_OPTIONS = {"parquet": {"compression": "zstd"}, "orc": {"compression": "zstd"}}


class TableNotFound(LookupError):
    """Raised when a table has no committed writes."""


class TableStore:
    """Manages the tables under `root`, named like `silver.orders`.

    Upserts are merge-on-read: a batch writes only its own rows, and reads apply them with a join.
    Tiered compaction (a `FOLD` commit) merges every `fold_after` commits of one tier into a single
    directory in the next tier. This keeps the directory count and write amplification low, and no
    batch rewrites the whole table.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        file_format: str = "parquet",
        fold_after: int = 32,
    ) -> None:
        self.spark = spark
        self.folder = HadoopFolder(spark, root)
        self.file_format = file_format
        self.fold_after = fold_after
        self._guards: tuple[Callable[[], None], ...] = ()

    @classmethod
    def scratch(cls, spark: SparkSession) -> TableStore:
        """Create an empty store in the cluster's shared checkpoint directory."""
        return cls(spark, fresh_folder(spark, "store"))

    def guarded(self, guard: Callable[[], None]) -> TableStore:
        """Return a handle to this store that aborts a commit if `guard` raises."""
        store = copy(self)
        store._guards = (*self._guards, guard)
        return store

    def require_writable(self) -> None:
        """Run the write guards, propagating any error they raise."""
        for guard in self._guards:
            guard()

    def tables(self) -> list[str]:
        """List all table names."""
        return list_committed_tables(self.folder)

    def layer(self, layer: str) -> Layer:
        """Return a view of one layer's tables, addressed by unqualified name."""
        return Layer(self, layer)

    def exists(self, table: str) -> bool:
        """Return whether the table has any committed writes."""
        return bool(self._writes(table).completed())

    def edition(self, table: str) -> int:
        """Return the table's base commit number, which only increases when it is overwritten."""
        return next((commit.number for commit in self._writes(table).completed()), 0)

    def version(self, table: str) -> tuple[TableLayout, list[str]]:
        """Return the current snapshot's layout and its data directories in commit order."""
        commit_log = self._writes(table)
        active_commits = get_active_commits(self._completed(table))
        return commit_log.layout(active_commits[-1]), list(
            map(commit_log.path_of, active_commits)
        )

    def batches(self, table: str) -> set[str]:
        """Return the labels of the batches committed since the last overwrite."""
        return {
            commit.label
            for commit in self._writes(table).completed()
            if commit.kind == BATCH
        }

    def pending(self, source: str, target: str) -> dict[str, DataFrame]:
        """Return the batches committed to `source` but not `target`, by label in commit order.

        A job that writes the two tables in sequence uses this to recover from an interruption.
        """
        applied_labels = self.batches(target)
        return {
            commit.label: _drop_internal_columns(self._load(source, [commit]))
            for commit in self._writes(source).completed()
            if commit.kind == BATCH and commit.label not in applied_labels
        }

    def read(
        self,
        table: str,
        before: str | None = None,
        narrow: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        """Read the current snapshot, or the one preceding the batch labelled `before`.

        `narrow` filters rows by key. It runs before upserts are merged to reduce the work.
        """
        history = self._completed(table)
        commits = get_active_commits(
            list(takewhile(lambda c: c.label != before, history))
        )
        if not commits:
            return self.read(table).limit(0)
        schema, key_cols, _ = self._writes(table).layout(commits[-1])
        if not key_cols or len(commits) == 1:
            return _drop_internal_columns(narrow(self._scan(table, commits, schema)))
        # A separate scan gives the changes their own size estimate, so small change sets can be
        # merged without shuffling the base table.
        base_df = self._scan(table, commits[:1], schema)
        changes_df = self._scan(table, commits[1:], schema)
        return _drop_internal_columns(
            upsert_by_key(narrow(base_df), narrow(changes_df), key_cols, WRITE_COLUMN)
        )

    def replace(self, table: str, df: DataFrame, label: str = "") -> DataFrame:
        """Overwrite the table's data and schema, creating it if needed. Return the stored rows.

        `label` identifies the inputs. The write is skipped if the latest commit is an overwrite
        with the same label, so a retry only writes the tables that the failed attempt did not.
        """
        commit_log = self._writes(table)
        latest = commit_log.completed()[-1:] if label else []
        if latest and (latest[0].kind, latest[0].label) == (REPLACE, label):
            return self.read(table)
        return self._write(
            table, commit_log.following(REPLACE, label), df, TableLayout(df.schema)
        )

    def append(
        self, table: str, df: DataFrame, label: str, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Append a batch unless `label` is already committed. New columns are null in older rows.

        All batches of a table must use the same partitioning. Return the batch as stored.
        """
        return self._add_batch(
            table, df, label, TableLayout(df.schema, partition_by=partition_by)
        )

    def upsert(
        self,
        table: str,
        df: DataFrame,
        label: str,
        key_cols: Sequence[str],
        sequence: Sequence[str] = (),
        removed: DataFrame | None = None,
    ) -> DataFrame:
        """Upsert `df`, replacing all stored rows with matching keys. Idempotent per `label`.

        Keys must not be null. With `sequence`, rows that are not newer than the stored row by
        those columns are ignored. Stored rows for the keys in `removed` are deleted even if `df`
        has no replacements. Return the rows that were applied.
        """
        active_commits = get_active_commits(self._writes(table).completed())
        if active_commits and sequence:
            df = filter_newer_records(
                df, self._load(table, active_commits), key_cols, sequence
            )
        if removed is not None:
            df = union_all(
                [df, removed.select(*key_cols, lit(True).alias(TOMBSTONE_COLUMN))]
            )
        sorted_df = df.sortWithinPartitions(*key_cols)
        return self._add_batch(
            table, sorted_df, label, TableLayout(df.schema, key_cols)
        )

    def compact(self, table: str) -> str:
        """Compact the table into one directory of plain files if needed, and return its path."""
        commit_log = self._writes(table)
        latest_commit = self._completed(table)[-1]
        if latest_commit.kind in (BATCH, FOLD):
            snapshot_df = self.read(table)
            layout = commit_log.layout(latest_commit)._replace(
                schema=snapshot_df.schema
            )
            latest_commit = commit_log.following(COMPACT)
            self._write(table, latest_commit, snapshot_df, layout)
        return commit_log.path_of(latest_commit)

    def superseded(self, table: str) -> list[str]:
        """List the directories of obsolete and failed writes, which new readers never open."""
        commit_log = self._writes(table)
        active_commits = get_active_commits(self._completed(table))
        older = [commit for commit in commit_log.begun() if commit < active_commits[-1]]
        return [
            commit_log.path_of(commit)
            for commit in older
            if commit not in active_commits
        ]

    def _writes(self, table: str) -> CommitLog:
        return CommitLog(self.folder, table)

    def _completed(self, table: str) -> list[Commit]:
        if history := self._writes(table).completed():
            return history
        raise TableNotFound(f"{table} is not in {self.folder.path}")

    def _add_batch(
        self, table: str, df: DataFrame, label: str, layout: TableLayout
    ) -> DataFrame:
        commit_log = self._writes(table)
        history = self._folded(table)
        new_commit = commit_log.following(BATCH, label)
        if existing_commits := [commit for commit in history if commit.label == label]:
            return _drop_internal_columns(self._load(table, existing_commits))
        if history:
            current_layout = commit_log.layout(history[-1])
            if history[-1].kind != REPLACE and current_layout.key != list(layout.key):
                raise ValueError(
                    f"{table} takes batches by key {current_layout.key}, not {layout.key}"
                )
            layout = layout._replace(
                schema=_merge_schemas(current_layout.schema, layout.schema)
            )
        return self._write(table, new_commit, df, layout)

    def _folded(self, table: str) -> list[Commit]:
        """Compact every full tier and return the resulting commit history."""
        commit_log = self._writes(table)
        while True:
            history = commit_log.completed()
            candidates = get_compaction_candidates(get_active_commits(history))
            if len(candidates) < max(2, self.fold_after):
                return history
            layout = commit_log.layout(candidates[-1])
            df = self._load(table, candidates)
            if layout.key:
                df = cluster_by_key(
                    filter_latest_batch(df, layout.key, WRITE_COLUMN), *layout.key
                )
            compaction_commit = commit_log.following(FOLD, str(candidates[-1].tier + 1))
            self._write(table, compaction_commit, df.drop(WRITE_COLUMN), layout)

    def _write(
        self, table: str, commit: Commit, df: DataFrame, layout: TableLayout
    ) -> DataFrame:
        path = self._writes(table).path_of(commit)
        options = (
            _WRITE_OPTIONS.get(self.file_format, {}) if commit.kind == REPLACE else {}
        )
        writer = df.write.options(**options)
        writer.format(self.file_format).partitionBy(*layout.partition_by).save(path)
        self.require_writable()
        self._mark_complete(table, commit, layout)
        return _drop_internal_columns(self._scan(table, [commit], layout.schema))

    def _mark_complete(self, table: str, commit: Commit, layout: TableLayout) -> None:
        self._writes(table).complete(commit, layout)

    def _load(self, table: str, commits: Sequence[Commit]) -> DataFrame:
        return self._scan(
            table, commits, self._writes(table).layout(commits[-1]).schema
        )

    def _scan(
        self, table: str, commits: Sequence[Commit], schema: StructType
    ) -> DataFrame:
        commit_log = self._writes(table)
        read_schema = StructType(list(schema)).add(WRITE_COLUMN, "string")
        reader = self.spark.read.option("basePath", commit_log.path)
        df = reader.load(
            list(map(commit_log.path_of, commits)), self.file_format, read_schema
        )
        return df.selectExpr(*map(quoted, read_schema.names))


@dataclass(frozen=True)
class Layer:
    """The tables of a store that share a prefix, such as `bronze`."""

    store: TableStore
    name: str

    def __getitem__(self, table: str) -> DataFrame:
        return self.store.read(f"{self.name}.{table}")

    def replace(
        self, tables: Mapping[str, DataFrame], label: str = ""
    ) -> dict[str, DataFrame]:
        """Overwrite tables concurrently with `TableStore.replace` and return them as stored."""
        return map_concurrently(
            self.store.spark,
            lambda table: self.store.replace(
                f"{self.name}.{table}", tables[table], label
            ),
            tables,
        )


def _drop_internal_columns(df: DataFrame) -> DataFrame:
    if TOMBSTONE_COLUMN in df.columns:
        df = df.filter(col(TOMBSTONE_COLUMN).isNull())
    return df.drop(WRITE_COLUMN, TOMBSTONE_COLUMN)


def _merge_schemas(existing: StructType, incoming: StructType) -> StructType:
    """Append new columns to the existing schema. Raise if a column's type has changed."""
    types = {field.name: field.dataType.simpleString() for field in existing}
    for field in incoming:
        if types.get(field.name) not in (None, field.dataType.simpleString()):
            raise ValueError(f"column {field.name} is stored as {types[field.name]}")
    return StructType(
        [*existing, *(field for field in incoming if field.name not in types)]
    )
