"""Discover named queries: functions that take a SparkSession and a directory of Parquet extracts."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    "analytics.queries",
    "changes.queries",
    "forecasting.queries",
    "jobs.queries",
    "masking.queries",
    "masking.steps",
    "plans.queries",
    "plans.steps",
    "quality.queries",
    "quality.steps",
    "serving.queries",
    "serving.steps",
    "sources.steps",
    "streaming.queries",
)


def discover_queries() -> dict[str, Query]:
    """Return the queries over the ERP extracts, keyed by function name."""
    modules = [import_module(f"orderlake.{name}") for name in _QUERY_MODULES]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and "data_dir" in inspect.signature(function).parameters
    }
