"""Filter a large table to a batch's keys, using data skipping to avoid a full scan or shuffle."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, xxhash64

from orderlake.operators.frames import quoted
from orderlake.operators.joins import lookup_join, measured

# Limits on the number of range predicates and on the smallest keys collected to derive them.
_MAX_RANGES = 8
_MAX_COLLECTED_KEYS = 1000


def cluster_by_key(df: DataFrame, *key: str) -> DataFrame:
    """Sort rows so that each written file and page covers a narrow key range.

    A hash of the full row is the final sort key, so a hot key can be split across files.
    """
    return df.orderBy(*key, xxhash64(*map(quoted, df.columns)))


@dataclass(frozen=True)
class BatchKeyFilter:
    """A filter built from a batch's distinct keys and ranges covering the first key column.

    The ranges are pushed down to the scan to skip files and pages. A semi join on the keys then
    selects the exact rows, without a shuffle if the keys can be broadcast. Only string and integer
    keys get ranges, because timestamps do not round-trip through Python in every time zone.
    """

    keys: DataFrame
    ranges: tuple[tuple, ...] | None

    @classmethod
    def by(cls, batch: DataFrame, key: Sequence[str]) -> BatchKeyFilter:
        """Build a filter for `batch`. Keys grow over time, so old outliers get separate ranges."""
        keys = measured(batch.select(*key).dropna(subset=key[0]).distinct())
        if keys.dtypes[0][1] not in ("string", "int", "bigint"):
            return cls(keys, None)
        smallest_keys = (
            keys.select(key[0]).distinct().orderBy(key[0]).limit(_MAX_COLLECTED_KEYS)
        )
        values = [value for (value,) in smallest_keys.collect()]
        ranges = _split_at_largest_gaps(values)
        if len(values) == _MAX_COLLECTED_KEYS:
            ranges[-1] = (ranges[-1][0], keys.agg(F.max(key[0])).first()[0])
        return cls(keys, tuple(ranges))

    def near(self, table: DataFrame, column: str) -> DataFrame:
        """Keep rows whose `column` falls within a key range, or all rows if `ranges` is None."""
        if self.ranges is None:
            return table
        predicates = (col(column).between(lower, upper) for lower, upper in self.ranges)
        return table.filter(reduce(operator.or_, predicates, lit(False)))

    def among(self, table: DataFrame, on: Sequence[str] = ()) -> DataFrame:
        """Keep rows matching a batch key. `on` names the table's key or key prefix columns."""
        on = on or self.keys.columns
        keys = self.keys.select(*self.keys.columns[: len(on)]).toDF(*on)
        return lookup_join(self.near(table, on[0]), keys, on, "left_semi")


def _split_at_largest_gaps(values: list) -> list[tuple]:
    """Split sorted numbers or strings at their largest gaps into at most `_MAX_RANGES` ranges."""
    if not values:
        return []
    ordinals = values
    if isinstance(values[0], str):
        ordinals = [
            int.from_bytes(text.encode()[:64].ljust(64, b"\0")) for text in values
        ]
    indices_by_gap = sorted(
        range(1, len(values)), key=lambda i: ordinals[i - 1] - ordinals[i]
    )
    starts = sorted(indices_by_gap[: _MAX_RANGES - 1])
    return [
        (values[start], values[end - 1])
        for start, end in zip([0, *starts], [*starts, 0])
    ]
