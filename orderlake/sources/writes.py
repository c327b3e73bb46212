"""The commit log, which tracks completed writes to a stored table.

Every write goes to a new numbered directory and is only committed once its marker file exists:

    gold/demand_rpt/_write=00000001-replace/             full snapshot
    gold/demand_rpt/_write=00000002-batch-2026-01-05/    incremental batch (failed, so no marker)
    gold/demand_rpt/_complete/00000001-replace.json      commit marker for the snapshot
"""

from __future__ import annotations

import json
import re
from collections.abc import Sequence
from itertools import takewhile
from typing import NamedTuple

from pyspark.sql.types import StructType

from orderlake.sources.files import HadoopFolder

# Spark's partition discovery populates this column from each commit's directory name.
WRITE_COLUMN = "_write"

# Commit kinds: REPLACE overwrites the table, BATCH adds a batch, FOLD compacts the latest commits
# of one tier into one commit of the next, and COMPACT rewrites everything as a single snapshot.
REPLACE = "replace"
BATCH = "batch"
FOLD = "fold"
COMPACT = "compact"

_COMMIT_MARKER_DIR = "_complete"
_TABLE_NAME = re.compile(r"[A-Za-z]\w*\.[A-Za-z]\w*")
_BATCH_LABEL = re.compile(r"[\w.-]+")


class Commit(NamedTuple):
    """One table write. `label` is required for BATCH, optional for REPLACE, the tier for FOLD."""

    number: int
    kind: str
    label: str = ""

    @classmethod
    def named(cls, name: str) -> Commit:
        """Parse a commit from its name."""
        number, *rest = name.split("-", 2)
        return cls(int(number), *rest)

    @property
    def name(self) -> str:
        """The commit name, zero-padded to sort in commit order."""
        return "-".join(filter(None, [f"{self.number:08d}", self.kind, self.label]))

    @property
    def tier(self) -> int | None:
        """The compaction tier, starting at 0 for a batch, or None for a full snapshot."""
        return (
            int(self.label) if self.kind == FOLD else 0 if self.kind == BATCH else None
        )


class TableLayout(NamedTuple):
    """A table's schema, upsert key and partition columns."""

    schema: StructType
    key: Sequence[str] = ()
    partition_by: Sequence[str] = ()


class CommitLog:
    """Tracks the commits of one table in a store."""

    def __init__(self, root: HadoopFolder, table: str) -> None:
        if not _TABLE_NAME.fullmatch(table):
            raise ValueError(f"a table is named like 'silver.orders': {table!r}")
        self._root = root
        self._folder = table.replace(".", "/")
        self.path = f"{root.path}/{self._folder}"

    def begun(self) -> list[Commit]:
        """List all attempted commits that have a data directory, including failed ones."""
        names = self._root.find(f"{self._folder}/{WRITE_COLUMN}=*")
        return [Commit.named(name.partition("=")[2]) for name in names]

    def completed(self) -> list[Commit]:
        """List the completed commits from the last overwrite onward."""
        markers = self._root.find(self._marker("*"))
        names = (marker.rpartition("/")[2].removesuffix(".json") for marker in markers)
        return _commits_since_last(REPLACE, list(map(Commit.named, names)))

    def following(self, kind: str, label: str = "") -> Commit:
        """Return a new commit with the next unused sequence number."""
        if (kind == BATCH or label) and not _BATCH_LABEL.fullmatch(label):
            raise ValueError(
                f"a batch label holds letters, digits, '.', '_' and '-': {label!r}"
            )
        return Commit(
            max((commit.number for commit in self.begun()), default=0) + 1, kind, label
        )

    def path_of(self, commit: Commit) -> str:
        """Return a commit's data directory."""
        return f"{self.path}/{WRITE_COLUMN}={commit.name}"

    def complete(self, commit: Commit, layout: TableLayout) -> None:
        """Publish the commit marker, making the write visible to readers."""
        metadata = layout._asdict() | {"schema": layout.schema.jsonValue()}
        self._root.publish(self._marker(commit.name), json.dumps(metadata))

    def layout(self, commit: Commit) -> TableLayout:
        """Read the table layout as of a completed commit."""
        metadata = json.loads(self._root.read(self._marker(commit.name)))
        return TableLayout(
            **metadata | {"schema": StructType.fromJson(metadata["schema"])}
        )

    def _marker(self, name: str) -> str:
        return f"{self._folder}/{_COMMIT_MARKER_DIR}/{name}.json"


def list_committed_tables(root: HadoopFolder) -> list[str]:
    """List the names of tables with at least one completed commit."""
    markers = root.find(f"*/*/{_COMMIT_MARKER_DIR}/*.json")
    return sorted({".".join(marker.split("/")[:2]) for marker in markers})


def get_active_commits(history: list[Commit]) -> list[Commit]:
    """Return the commits that a reader must scan, excluding those superseded by compaction."""
    active = []
    for commit in _commits_since_last(COMPACT, history):
        if commit.kind == FOLD:
            del active[len(active) - len(get_compaction_candidates(active)) :]
        active.append(commit)
    return active


def get_compaction_candidates(commits: list[Commit]) -> list[Commit]:
    """Return the trailing run of same-tier commits that the next tiered compaction would merge."""
    tier = commits[-1].tier if commits else None
    same_tier = takewhile(
        lambda c: tier is not None and c.tier == tier, reversed(commits)
    )
    return list(same_tier)[::-1]


def _commits_since_last(kind: str, commits: list[Commit]) -> list[Commit]:
    indices = [index for index, commit in enumerate(commits) if commit.kind == kind]
    return commits[max(indices, default=0) :]
