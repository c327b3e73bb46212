"""Write web pages to WARC archives with payload deduplication."""

from __future__ import annotations

import base64
import hashlib
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, length, lit, sha2, struct

from orderlake.llm.tables import broadcast_if_small, column
from orderlake.llm.warc_records import BLANK_LINE, resolve_filesystem, serialize_record
from orderlake.operators.joins import lookup_join
from orderlake.sources.files import HadoopFolder

PAGE_ID_FIELD = "Page-ID"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = (
    b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
)


def write_warc(
    pages: DataFrame,
    folder: str,
    captured_at: datetime,
    min_revisit_bytes: int = 1000,
    gzip_level: int | None = 1,
    key: str = "page_id",
    url: str = "url",
    payload: str = "html",
) -> int:
    """Write one record per row to a new folder, one archive per task, and return the record count.

    Among pages with identical payloads of at least `min_revisit_bytes`, the one with the largest
    key becomes a response record and the rest become revisit records that reference it. All other
    pages are responses. If `gzip_level` is set, each record is compressed separately. A `_SUCCESS`
    marker is written on completion.

    Null payloads are written as empty, and large payloads are never truncated. A null URL or key
    omits its header, and null keys sort lowest. Rows tied for the largest key are all responses,
    and duplicate rows each get a record. Other columns are ignored. Empty input writes no archive.
    """
    target = HadoopFolder(pages.sparkSession, folder)
    if target.find("*") or not target.claim("_STARTED", uuid.uuid4().hex):
        raise FileExistsError(f"{target.path} is not empty")
    content = coalesce(column(payload).cast("binary"), lit(b""))
    captures = pages.select(
        column(key).alias("id"),
        column(url).alias("url"),
        content.alias("payload"),
        sha2(content, 256).alias("content_key"),
    )
    originals = broadcast_if_small(
        captures.filter(length("payload") >= min_revisit_bytes)
        .groupBy("content_key")
        .agg(F.max(struct("id", "url")).alias("last"), F.count("*").alias("copies"))
        .filter("copies > 1")
        .selectExpr("content_key", "last.id AS original_id", "last.url AS original_url")
    )
    warc_date = captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    partition_counts = lookup_join(captures, originals, ["content_key"]).mapInArrow(
        partial(_write_archive, target.path, warc_date, gzip_level), "records long"
    )
    count = partition_counts.agg(F.sum("records")).first()[0] or 0
    target.write("_SUCCESS")
    return count


def _write_archive(
    folder: str, stamp: str, gzip_level: int | None, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write to a hidden temp file and rename it, so a task retry replaces the entire archive."""
    pages = (
        page
        for batch in batches
        for start in range(0, len(batch), 64)
        for page in batch.slice(start, 64).to_pylist()
    )
    if (first_page := next(pages, None)) is None:
        return
    filesystem, directory = resolve_filesystem(folder)
    task = TaskContext.get()
    filename = (
        f"part-{task.partitionId():05d}.warc{'' if gzip_level is None else '.gz'}"
    )
    temp_path = f"{directory}/.{filename}.{task.taskAttemptId()}"
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as archive:
        for count, page in enumerate(chain([first_page], pages), 1):
            archive.write(_serialize_record(page, stamp, gzip_level))
    filesystem.move(temp_path, f"{directory}/{filename}")
    yield pa.record_batch({"records": [count]})


def _serialize_record(page: dict, stamp: str, gzip_level: int | None) -> bytes:
    digest = base64.b32encode(hashlib.sha1(page["payload"]).digest()).decode()
    is_revisit = page["original_id"] not in (None, page["id"])
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _make_record_id(page["id"], page["url"], stamp, digest),
        "WARC-Date": stamp,
        "WARC-Target-URI": page["url"],
        "WARC-Payload-Digest": f"sha1:{digest}",
        PAGE_ID_FIELD: page["id"],
        "Content-Type": "application/http;msgtype=response",
    }
    http_header = _HTTP_HEADER_TEMPLATE % len(page["payload"]) + BLANK_LINE
    if not is_revisit:
        return serialize_record(fields, http_header + page["payload"], gzip_level)
    revisit_fields = {
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": _make_record_id(
            page["original_id"], page["original_url"], stamp, digest
        ),
        "WARC-Refers-To-Target-URI": page["original_url"],
        "WARC-Refers-To-Date": stamp,
    }
    return serialize_record(fields | revisit_fields, http_header, gzip_level)


def _make_record_id(*parts: object) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr(parts)).urn}>"
