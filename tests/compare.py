"""Helpers for comparing query results with each other and with DuckDB."""

from __future__ import annotations

import math
from collections.abc import Iterable

import duckdb
from pyspark.sql import DataFrame

from tests.deliveries import SCHEMAS


def _sort_rows(rows: Iterable[Iterable]) -> list[tuple]:
    def sort_key(row: tuple) -> list[tuple]:
        return [(value is None, 0 if value is None else value) for value in row]

    return sorted(map(tuple, rows), key=sort_key)


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples with nulls last, optionally selecting only `columns`."""
    return _sort_rows((df.select(*columns) if columns else df).collect())


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a delivery's tables registered as views."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return connection


def assert_same_rows(actual: Iterable[Iterable], expected: Iterable[Iterable]) -> None:
    """Assert that rows match in any order, counting duplicates. Only floats have a tolerance."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"{row} != {expected_row}"


def _values_match(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9)
    return one == other


def assert_matches_sql(df: DataFrame, query: str, data_dir: str) -> None:
    """Assert that `df` has the same columns and rows as the DuckDB query over the delivery."""
    connection = connect_duckdb(data_dir)
    expected = connection.sql(query)
    assert df.columns == expected.columns
    assert_same_rows(df.collect(), expected.fetchall())
