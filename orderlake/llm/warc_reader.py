"""Parallel reader for WARC archives of any size, robust to records embedded in payloads.

A task that starts mid-archive cannot distinguish a real record from one embedded in a payload, so
each task first lists every *candidate* in its byte range with the offset of its successor. Real
records are those reachable from the start of the file, which pointer jumping finds in a
logarithmic number of joins. Each range is then read from its first real record.
"""

from __future__ import annotations

import io
import re
from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.pandas.types import from_arrow_schema

from orderlake.llm.tables import stored
from orderlake.llm.warc_records import (
    BLANK_LINE,
    GZIP_MAGIC,
    PLAIN_MAGIC,
    Record,
    resolve_filesystem,
    read_record,
)
from orderlake.operators.joins import lookup_join, semi_join
from orderlake.sources.workspace import checkpoint

RANGE_BYTES = 4 << 20
DAMAGED = "damaged"

_RANGES_PER_TASK = 16
_LOCATION_COLUMNS = ["path", "size", "offset"]
_CANDIDATE_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        **dict.fromkeys(["size", "offset", "successor", "exit"], pa.int64()),
    }
)
_RECORD_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "record_type": pa.string(),
        "fields": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
    }
)


def read_warc(
    spark: SparkSession, path: str, range_bytes: int = RANGE_BYTES, strict: bool = True
) -> DataFrame:
    """Read records from a file or directory of `.warc` and per-record gzipped `.warc.gz` archives.

    Returns `path`, `offset` and `length` in the file, `record_type`, the header `fields` keyed by
    lowercase name, and the `payload` without HTTP headers. A corrupt or truncated record fails the
    read if `strict` is set; otherwise the rest of that file becomes one row of type `damaged`.
    """
    archives = checkpoint(
        spark.read.load(path, "binaryFile", pathGlobFilter="*.{warc,warc.gz}")
        .where("length > 0")
        .selectExpr("path", "length AS size", "0L AS offset")
    )
    ranges = archives.withColumn(
        "offset", expr(f"explode(sequence(0L, size - 1, {range_bytes:d}L))")
    )
    num_partitions = max(
        spark.sparkContext.defaultParallelism, ranges.count() // _RANGES_PER_TASK
    )
    candidates = ranges.repartition(num_partitions).mapInArrow(
        partial(_list_candidates, range_bytes), from_arrow_schema(_CANDIDATE_SCHEMA)
    )
    range_starts = _resolve_range_starts(archives, stored(candidates, "boundaries"))
    return range_starts.repartition(num_partitions).mapInArrow(
        partial(_read_ranges, range_bytes, strict), from_arrow_schema(_RECORD_SCHEMA)
    )


def _resolve_range_starts(file_starts: DataFrame, candidates: DataFrame) -> DataFrame:
    """Find the first real record in each byte range that has one.

    A candidate's `exit` is the first offset in its successor chain beyond its range, so only file
    starts and exit targets are considered. Each iteration follows the jumps from all reachable
    offsets, then doubles the jump length.
    """
    exits = candidates.where("exit < size").drop("successor")
    targets = exits.selectExpr("path", "size", "exit AS offset")
    reachable = file_starts
    jumps = checkpoint(semi_join(exits, file_starts.union(targets), _LOCATION_COLUMNS))
    while not jumps.isEmpty():
        next_starts = lookup_join(reachable, jumps, _LOCATION_COLUMNS, "inner").drop(
            "offset"
        )
        reachable = checkpoint(reachable.union(next_starts).hint("rebalance"))
        first_hops = jumps.toDF("path", "size", "origin", "offset")
        doubled_jumps = lookup_join(first_hops, jumps, _LOCATION_COLUMNS, "inner").drop(
            "offset"
        )
        jumps = checkpoint(doubled_jumps.toDF(*jumps.columns))
    return reachable


@contextmanager
def _open_archive(path: str) -> Iterator[io.BufferedReader]:
    filesystem, file_path = resolve_filesystem(path)
    with filesystem.open_input_file(file_path) as raw:
        yield io.BufferedReader(raw, 1 << 20)


def _iter_locations(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, int, int]]:
    for batch in batches:
        yield from zip(*(batch[name].to_pylist() for name in _LOCATION_COLUMNS))


def _list_candidates(
    range_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for path, size, start in _iter_locations(batches):
        is_compressed = path.endswith(".gz")
        magic = GZIP_MAGIC if is_compressed else PLAIN_MAGIC
        exits, rows = {}, []
        with _open_archive(path) as archive:
            archive.seek(start)
            for match in re.finditer(
                re.escape(magic), archive.read(range_bytes + len(magic) - 1)
            ):
                offset = start + match.start()
                if record := read_record(archive, offset, size, is_compressed):
                    location = {"path": path, "size": size, "offset": offset}
                    rows.append(location | {"successor": record.successor})
        # `exit` is null if the successor chain breaks inside the range.
        for row in reversed(rows):
            leaves_range = row["successor"] >= start + range_bytes
            row["exit"] = (
                row["successor"] if leaves_range else exits.get(row["successor"])
            )
            exits[row["offset"]] = row["exit"]
        yield pa.RecordBatch.from_pylist(rows, _CANDIDATE_SCHEMA)


def _read_ranges(
    range_bytes: int, strict: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for path, size, offset in _iter_locations(batches):
        end = min(size, (offset // range_bytes + 1) * range_bytes)
        rows = []
        with _open_archive(path) as archive:
            while offset < end:
                record = read_record(archive, offset, size, path.endswith(".gz"))
                if record is None and strict:
                    raise ValueError(f"{path} has no whole record at offset {offset}")
                record = record or Record({"warc-type": DAMAGED}, b"", size)
                rows.append(_record_to_row(path, offset, record))
                offset = record.successor
        yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)


def _record_to_row(path: str, offset: int, record: Record) -> dict:
    is_http = record.fields.get("content-type", "").startswith("application/http")
    return {
        "path": path,
        "offset": offset,
        "length": record.successor - offset,
        "record_type": record.fields.get("warc-type"),
        "fields": record.fields,
        "payload": record.block.partition(BLANK_LINE)[2] if is_http else record.block,
    }
