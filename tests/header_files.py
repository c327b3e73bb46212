"""Reference header file parser built on Python's csv module, used to verify the Spark parser."""

from __future__ import annotations

import csv
import io

from orderlake.sources.extracts import EXTRACTS


def reference_parse_file(content: str | None) -> tuple[str, list[tuple]]:
    """Return a file's status and its records as tuples of the declared columns."""
    buffer = io.StringIO((content or "").removeprefix("\ufeff"), newline="")
    rows = [fields for fields in csv.reader(buffer) if fields]
    if not rows:
        return "empty", []
    field_names, *records = rows
    if "VBELN" not in field_names:
        return "no_key_column", []

    def select_declared_columns(fields: list[str]) -> tuple:
        first_value_by_name = dict(reversed(list(zip(field_names, fields))))
        columns = map(str.upper, EXTRACTS["vbak"].columns)
        return tuple(first_value_by_name.get(name) or None for name in columns)

    return "landed", list(map(select_declared_columns, records))


def expected_landed_records(files: list[dict]) -> list[tuple]:
    """Return all records in the files, each prefixed with its file ID."""
    return [
        (file["file_id"], *record)
        for file in files
        for record in reference_parse_file(file["content"])[1]
    ]
