"""Builders for test deliveries. All rows, including the corrupted ones, are synthetic."""

from __future__ import annotations

import random
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from orderlake.sources.extracts import EXTRACTS

UNDECLARED_COLUMNS = {
    "vbak": ("telf1", "bname", "ernam"),
    "mara": ("ernam", "aenam"),
    "marc": ("nfmat",),
    "makt": ("maktg",),
    "cepc": ("verak", "verak_user", "name1", "usnam"),
}
_TEXT = pa.string()
_ID = pa.int64()
_TIME = pa.timestamp("us")
SCHEMAS = {
    name: dict.fromkeys(extract.columns + UNDECLARED_COLUMNS.get(name, ()), _TEXT)
    for name, extract in EXTRACTS.items()
}
SCHEMAS["vbap_changes"] = dict(
    change_id=_ID,
    change_type=_TEXT,
    changed_at=_TIME,
    exported_at=_TIME,
    **SCHEMAS["vbap"],
)
SCHEMAS["vbak_files"] = dict(
    file_id=_ID, file_name=_TEXT, received_at=_TIME, content=_TEXT
)

EDGE_CASE_STRINGS = (
    " padded ",
    'a "quoted", text',
    '"',
    "back\\slash\\",
    "two\nlines",
    "two\r\nlines",
    "NA",
    "#1",
    "a|b",
    "\U00020bb7 フランジ",
    "～",
    "x" * 5000,
)


def write_table(path: Path, table_name: str, rows: list[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, pa.schema(SCHEMAS[table_name])), path)


def write_delivery(data_dir: Path, **tables: list[dict]) -> str:
    for name in SCHEMAS:
        write_table(data_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(data_dir)


def read_table(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def header(vbeln="O1", **values) -> dict:
    return dict(vbeln=vbeln, erdat="20250110", auart="ORD-TYPE-A", kunnr="C1") | values


def item(vbeln="O1", posnr="000010", **values) -> dict:
    defaults = dict(
        matnr="M1", werks="PLNT-01", pstyv="NORM", kwmeng="10", vrkme="ST", netpr="2"
    )
    return dict(vbeln=vbeln, posnr=posnr) | defaults | values


def line(vbeln="O1", posnr="000010", **values) -> dict:
    defaults = dict(etenr="0001", edatu="20250630", wmeng="10", bmeng="10")
    return dict(vbeln=vbeln, posnr=posnr) | defaults | values


def change(
    change_id: int, operation: str, day: int, sent: int | None = None, **values
) -> dict:
    """Build a CDC record for `day` of January 2026, exported on day `sent` (default: `day`)."""
    timestamps = dict(
        changed_at=datetime(2026, 1, day),
        exported_at=datetime(2026, 1, sent or day, 12),
    )
    return (
        item(**values) | dict(change_id=change_id, change_type=operation) | timestamps
    )


def make_header_file(file_id: int, content: str | None, day: int = 1) -> dict:
    file_name = f"VBAK_{file_id}.csv"
    received_at = datetime(2026, 1, day)
    return dict(
        file_id=file_id, file_name=file_name, received_at=received_at, content=content
    )


def make_single_order_delivery(**overrides: list[dict]) -> dict[str, list[dict]]:
    """Build one complete order line for material M1 at PLNT-01, with all its master data."""
    profit_center = dict(prctr="P1", datab="20200101", datbi="99991231", spras="P")
    return {
        "vbak": [header()],
        "vbap": [item()],
        "vbep": [line()],
        "mara": [dict(matnr="M1", meins="ST", matkl="G1")],
        "marc": [dict(matnr="M1", werks="PLNT-01", prctr="P1", dispo="D1", ekgrp="E1")],
        "makt": [dict(matnr="M1", spras="E", maktx="Widget")],
        "mbew": [dict(matnr="M1", bwkey="PLNT-01", verpr="15.5", bklas="4000")],
        "marm": [dict(matnr="M1", meinh="BOX", umrez="12", umren="1")],
        "cepc": [profit_center | dict(nprctr="S1", abtei="Tools")],
    } | overrides


def make_dirty_delivery(data_dir: str) -> dict[str, list[dict]]:
    """Build a shuffled delivery with missing values, duplicates, key conflicts and edge cases."""
    rng = random.Random(7)
    tables = {name: read_table(data_dir, name) for name in SCHEMAS}
    for name, extract in EXTRACTS.items():
        rows = tables[name]
        for row in rng.sample(rows, len(rows) // 8):
            rows.append(dict(row))
            rows.append(
                rng.choice(rows) | {column: row[column] for column in extract.key}
            )
            row[rng.choice(list(row))] = rng.choice([None, "", " "])
    for name, rows in _make_edge_case_rows().items():
        tables[name] += rows
    for rows in tables.values():
        rng.shuffle(rows)
    return tables


def _make_edge_case_rows() -> dict[str, list[dict]]:
    keys = [
        ("a|b", "c"),
        ("a", "b|c"),
        *((text, "000010") for text in EDGE_CASE_STRINGS),
    ]
    quantities = [
        "999999999999999.999",
        "-0.0005",
        "1e3",
        " +.5 ",
        "1.",
        "١٢",
        "0x10",
        "-7",
    ]
    quantities += ["\v3\f", "0" * 50 + "7"]
    tables = make_single_order_delivery(
        vbak=[header(vbeln, kunnr=vbeln, bstnk=vbeln) for vbeln, _ in keys],
        vbap=[
            item(
                *key,
                kwmeng=quantities[index % len(quantities)],
                vrkme="BOX",
                arktx=key[0],
            )
            for index, key in enumerate(keys)
        ],
        vbep=[line(*key) for key in keys]
        + [line("a", "b|c", etenr="0002", edatu="99991231")],
        vbap_changes=[
            change(1, "U", 2, vbeln="a|b", posnr="c", kwmeng="5"),
            change(2, "D", 3, vbeln="NA"),
            change(3, "U", 2, sent=6, vbeln="NA"),
            change(4, "X", 4, vbeln="#1", werks=""),
            change(5, "U", 4, vbeln=None),
            change(6, "U", 4, posnr=""),
            change(7, "U", 5, vbeln='"') | dict(changed_at=datetime(2026, 3, 8, 2, 30)),
        ],
        vbak_files=[
            make_header_file(1, None),
            make_header_file(2, "\ufeff"),
            make_header_file(3, "\r\n\nVBELN\r\n"),
            make_header_file(4, "vbeln,KUNNR\n1,2\n"),
            make_header_file(
                5, '\ufeff"KUNNR",VBELN,KUNNR\n" a,""b"" ",NA,x,y\n\nc\\\n"",""\n,#1'
            ),
            make_header_file(6, "VBELN,AUART\nNA,B\nNA,A\nNA,\nVBELN,AUART\n"),
        ],
    )
    successors = {
        "L1": "L2",
        "L2": "L1",
        "L3": "L1",
        "L4": "L4",
        "K1": "K2",
        "K2": "M1",
        "K3": "gone",
    }
    tables["marc"] += [
        dict(matnr=old, werks="PLNT-01", nfmat=new) for old, new in successors.items()
    ]
    tables["vbak"] += [
        header("first day", erdat="00010101"),
        header("last day", erdat="99991231"),
    ]
    tables["marc"] += [dict(matnr="M1", werks=None)]
    tables["mbew"] += [dict(matnr="M1", bwkey="", verpr="n/a")]
    tables["mara"] += [dict(matnr=text) for text in EDGE_CASE_STRINGS]
    return tables
