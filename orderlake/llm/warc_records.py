"""Read and serialize individual WARC records (ISO 28500), uncompressed or gzipped per record."""

from __future__ import annotations

import io
import re
import zlib
from collections.abc import Mapping
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

from pyarrow import fs

PLAIN_MAGIC = b"WARC/1."
GZIP_MAGIC = b"\x1f\x8b\x08"
BLANK_LINE = b"\r\n\r\n"

_VERSIONS = (b"WARC/1.0\r\n", b"WARC/1.1\r\n")
_GZIP_WBITS = 31
_READ_BYTES = 16 << 10
_CONTROL_CHARS = re.compile(r"[\x00-\x20\x7f]")


class Record(NamedTuple):
    """A parsed record: headers by lowercase name, content block, and the next record's offset."""

    fields: dict[str, str]
    block: bytes
    successor: int


def resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark-style URI to a PyArrow filesystem and path."""
    scheme, _, rest = path.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + rest.lstrip("/")
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, '/:@')}"
    )


def serialize_record(
    fields: Mapping[str, object], block: bytes, gzip_level: int | None
) -> bytes:
    """Serialize a record, omitting None fields and percent-encoding whitespace in field values."""
    lines = [
        f"{name}: {_CONTROL_CHARS.sub(lambda match: quote(match[0]), str(value))}"
        for name, value in {**fields, "Content-Length": len(block)}.items()
        if value is not None
    ]
    record = b"".join(
        [_VERSIONS[-1], "\r\n".join(lines).encode(), BLANK_LINE, block, BLANK_LINE]
    )
    return (
        record if gzip_level is None else zlib.compress(record, gzip_level, _GZIP_WBITS)
    )


def read_record(
    archive: BinaryIO, offset: int, size: int, compressed: bool
) -> Record | None:
    """Read the record at `offset` in a `size`-byte archive; return None if invalid or truncated."""
    archive.seek(offset)
    if compressed:
        return _read_member(_GzipMember(archive))
    if (fields := _read_fields(archive)) is None:
        return None
    start = archive.tell()
    length = int(fields["content-length"])
    next_offset = start + length + len(BLANK_LINE)
    if next_offset > size:
        return None
    # Check the terminator first to avoid reading the block when Content-Length is wrong.
    archive.seek(start + length)
    if archive.read(len(BLANK_LINE)) != BLANK_LINE:
        return None
    archive.seek(start)
    return Record(fields, archive.read(length), next_offset)


def _read_member(member: _GzipMember) -> Record | None:
    reader = io.BufferedReader(member)
    try:
        if (fields := _read_fields(reader)) is None:
            return None
        length, body = int(fields["content-length"]), bytearray()
        while len(body) <= length + len(BLANK_LINE) and (
            chunk := reader.read(_READ_BYTES)
        ):
            body += chunk
    except (zlib.error, EOFError):
        return None
    return (
        Record(fields, bytes(body[:length]), member.end)
        if body[length:] == BLANK_LINE
        else None
    )


def _read_fields(stream: BinaryIO) -> dict[str, str] | None:
    if stream.read(len(_VERSIONS[0])) not in _VERSIONS:
        return None
    fields, name = {}, None
    while (line := stream.readline().decode(errors="replace")) != "\r\n":
        if name and line.startswith((" ", "\t")):
            fields[name] += " " + line.strip(" \t\r\n")
        elif ":" in line and line.endswith("\r\n"):
            name, _, value = line.partition(":")
            name = name.lower()
            fields[name] = value.strip(" \t\r\n")
        else:
            return None
    return (
        fields
        if re.fullmatch("[0-9]{1,18}", fields.get("content-length", ""))
        else None
    )


class _GzipMember(io.RawIOBase):
    """Raw stream that decompresses a single gzip member from the input's current position."""

    def __init__(self, stream: BinaryIO) -> None:
        self._stream = stream
        self._inflater = zlib.decompressobj(_GZIP_WBITS)

    @property
    def end(self) -> int:
        return self._stream.tell() - len(self._inflater.unused_data)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        content = b""
        while not content and not self._inflater.eof:
            compressed = self._inflater.unconsumed_tail or self._stream.read(
                _READ_BYTES
            )
            if not compressed:
                raise EOFError("the gzip member is cut off")
            content = self._inflater.decompress(compressed, len(buffer))
        buffer[: len(content)] = content
        return len(content)
