"""Tests that report pages are exported as gzipped JSON Lines at a fraction of their raw size."""

import gzip
import json

from orderlake.serving import queries
from tests.deliveries import item, line, make_single_order_delivery


def test_exported_pages_are_compressed_and_complete(
    spark, deliver, tmp_path, monkeypatch
):
    output_dir = tmp_path / "pages"
    monkeypatch.setattr(queries, "fresh_folder", lambda *_: str(output_dir))
    items, lines = (
        [make_row(posnr=str(n)) for n in range(1_200)] for make_row in (item, line)
    )
    tables = deliver(**make_single_order_delivery(vbap=items, vbep=lines))
    bodies = [
        page.body for page in queries.report_json_export(spark, tables.folder).collect()
    ]
    gzip_parts = [file.read_bytes() for file in output_dir.glob("part-*")]
    assert sum(map(len, gzip_parts)) < sum(map(len, bodies)) / 5
    json_lines = [
        text.decode()
        for part in gzip_parts
        for text in gzip.decompress(part).splitlines()
    ]
    assert sorted(json_lines) == sorted(bodies)
    assert sorted(len(json.loads(body)["items"]) for body in json_lines) == [
        200,
        500,
        500,
    ]
