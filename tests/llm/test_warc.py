"""Round-trip tests for WARC archives. The forged and corrupt records are synthetic."""

import gzip
import random
from datetime import UTC, datetime

import pytest
from pyspark.errors import PythonException

from orderlake.llm import queries
from orderlake.llm.warc_reader import read_warc
from orderlake.llm.warc_records import serialize_record
from orderlake.llm.warc_writer import write_warc
from tests.compare import assert_same_rows, collect_sorted

NOON = datetime(2026, 1, 1, 12, tzinfo=UTC)


@pytest.mark.parametrize("gzip_level", [None, 0, 6])
def test_records_embedded_in_payload_are_not_parsed(spark, table, tmp_path, gzip_level):
    forged = serialize_record(
        {"WARC-Type": "response", "Page-ID": 666}, b"forged", gzip_level
    )
    payloads = [
        forged * 60,
        b"\r\n\r\n" + forged[:-4],
        random.Random(0).randbytes(20_000),
        b"",
    ]
    payloads += [b"WARC/1.1\r\nContent-Length: 999999999999\r\n\r\n"]
    payloads += [b"page %d " % n * 20 for n in range(20)]
    pages = [
        (page_id, "x://y/\r\n\r\nWARC/1.1", payload)
        for page_id, payload in enumerate(payloads)
    ]
    pages_df = table("page_id long, url string, html binary", pages).coalesce(2)
    output_dir = tmp_path / "with space"
    assert write_warc(pages_df, str(output_dir), NOON, gzip_level=gzip_level) == len(
        pages
    )

    records = read_warc(spark, str(output_dir), range_bytes=2000).collect()
    actual = [(int(record.fields["page-id"]), record.payload) for record in records]
    assert sorted(actual) == list(enumerate(payloads))
    archives = [file.read_bytes() for file in output_dir.glob("part-*")]
    assert sum(record.length for record in records) == sum(map(len, archives))
    first_archive = archives[0] if gzip_level is None else gzip.decompress(archives[0])
    assert first_archive.startswith(
        b"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:uuid:"
    )


def test_large_duplicate_payloads_become_revisits_of_highest_page_id(
    spark, table, tmp_path
):
    large, small = "é" * 500, "x" * 999
    pages = [
        (1, "a", large),
        (5, None, large),
        *[(3, "c", large)] * 2,
        (None, "d", large),
    ]
    pages += [
        (5, None, large),
        (6, "e", small),
        (7, "f", small),
        (8, "g", None),
        (9, "h", ""),
    ]
    table("page_id long, url string, html string", pages).write.parquet(
        f"{tmp_path}/pages.parquet"
    )
    actual = queries.warc_round_trip(spark, str(tmp_path)).collect()
    assert len({row.payload_digest for row in actual}) == 3
    assert_same_rows(
        [
            (row.page_id, row.payload_bytes, row.record_type, row.refers_to)
            for row in actual
        ],
        [(page_id, 1000, "revisit", 5) for page_id in (1, 3, 3, None)]
        + [
            (*page, "response", None)
            for page in [(5, 1000), (5, 1000), (6, 999), (7, 999)]
        ]
        + [(8, 0, "response", None), (9, 0, "response", None)],
    )


@pytest.mark.parametrize("name, gzip_level", [("cut.warc", None), ("cut.warc.gz", 6)])
def test_truncated_record_raises_or_is_flagged_as_damaged(
    spark, tmp_path, name, gzip_level
):
    record = serialize_record({"WARC-Type": "resource"}, b"content", gzip_level)
    (tmp_path / name).write_bytes(record + record[:-9])
    with pytest.raises(
        PythonException, match=f"no whole record at offset {len(record)}"
    ):
        read_warc(spark, str(tmp_path)).collect()
    lenient_df = read_warc(spark, str(tmp_path), strict=False)
    assert collect_sorted(lenient_df, "offset", "record_type") == [
        (0, "resource"),
        (len(record), "damaged"),
    ]


def test_empty_input_round_trips_and_overwrite_is_rejected(spark, table, tmp_path):
    pages = table("page_id long, url string, html string", [])
    output_dir = str(tmp_path / "archives")
    assert (
        write_warc(pages, output_dir, NOON) == 0
        and read_warc(spark, output_dir).collect() == []
    )
    with pytest.raises(FileExistsError):
        write_warc(pages, output_dir, NOON)
