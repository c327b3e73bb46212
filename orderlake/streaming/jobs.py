"""Registry of streaming jobs by name, each wired to its source files in a Parquet delivery."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql.streaming import StreamingQuery

from orderlake.settings import RunContext
from orderlake.sources.delivery import ParquetDelivery
from orderlake.sources.extracts import ORDER_TABLES
from orderlake.streaming.demand import aggregate_monthly_demand, track_corrections
from orderlake.streaming.orders import (
    assemble_order_lines,
    land_header_files,
    upsert_items,
)
from orderlake.streaming.quality import check_changes
from orderlake.streaming.sink import Sink

STREAMS: dict[str, Callable[[ParquetDelivery, Sink, RunContext], StreamingQuery]] = {
    "header-files": lambda source, sink, run: land_header_files(
        source.stream("vbak_files"), sink
    ),
    "items": lambda source, sink, run: upsert_items(
        source.stream("vbap_changes"), sink
    ),
    "order-lines": lambda source, sink, run: assemble_order_lines(
        {name: source.stream(name) for name in ORDER_TABLES}, sink
    ),
    "monthly-demand": lambda source, sink, run: aggregate_monthly_demand(
        source.stream("vbep"), source, run, sink
    ),
    "corrections": lambda source, sink, run: track_corrections(
        source.stream("vbap_changes"), source, run, sink
    ),
    "hourly-checks": lambda source, sink, run: check_changes(
        source.stream("vbap_changes"), sink
    ),
}
