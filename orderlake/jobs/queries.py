"""Run individual refresh stages on a directory of Parquet extracts, using a temporary store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlake.jobs import overviews
from orderlake.plans import gold, silver
from orderlake.settings import DEFAULT_RUN, RunContext
from orderlake.sources.delivery import ParquetDelivery
from orderlake.sources.store import TableStore
