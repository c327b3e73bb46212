from datetime import datetime

import pytest

from orderlake.changes import header_files, queries
from orderlake.changes.items import ItemTable, build_version_history
from orderlake.changes.report import ReferenceData, update_report
from orderlake.jobs.follow_ups import ingest_header_files
from orderlake.plans import gold
from orderlake.settings import DEFAULT_RUN, RunContext
from tests.compare import assert_same_rows, collect_sorted
from tests.deliveries import (
    change,
    header,
    make_header_file,
    item,
    line,
    make_single_order_delivery,
    read_table,
)
from tests.faults import FailAfterWriteStore
from tests.header_files import expected_landed_records, reference_parse_file


def test_folder_ingestion_matches_per_file_parsing(
    spark, rough_dir, store, tmp_path, configure
):
    configure({"spark.sql.files.maxPartitionBytes": "4k"})
    large_csv = (
        "\n" * 5_000 + "AUART,VBELN\r\n" + "".join(f"A,{n}\r\n" for n in range(5_000))
    )
    files = [*read_table(rough_dir, "vbak_files"), make_header_file(9, large_csv)]
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    for file in files:
        (inbox / file["file_name"]).write_bytes((file["content"] or "").encode())

    for _ in range(2):
        parsed = header_files.parse_folder(spark, str(inbox))
        header_files.land_files(store, parsed, DEFAULT_RUN, "day")
    assert_same_rows(
        header_files.read_landed_records(store).collect(),
        expected_landed_records(files),
    )
    registry = store.read(header_files.FILE_REGISTRY_TABLE)
    assert (4, "no_key_column") in collect_sorted(registry, "file_id", "status")
    assert store.read(header_files.RECORDS_TABLE).columns[-2:] == [
        "_ingested_at",
        "_source_file",
    ]


def test_record_with_malformed_quotes_parses_as_one_row(deliver):
    # Synthetic CSV lines with intentionally malformed quoting.
    tables = deliver(
        vbak_files=[make_header_file(1, 'VBELN,BSTNK\n1,"open\n2,a"b\n3,"x"y\n4,"\n')]
    )
    records = header_files.parse_contents(tables["vbak_files"]).filter("is_record")
    assert [row[0] for row in collect_sorted(records, "vbeln", "bstnk")] == [
        "1",
        "2",
        "3",
        "4",
    ]


def test_header_upsert_matches_applying_files_in_order(spark, rough_dir):
    latest_by_key = {}
    files = read_table(rough_dir, "vbak_files")
    for file in sorted(files, key=lambda file: (file["received_at"], file["file_id"])):
        records = [
            record for record in reference_parse_file(file["content"])[1] if record[1]
        ]
        records.sort(
            key=lambda record: [(value is None, value or "") for value in record]
        )
        latest_by_key |= {
            record[1]: (*record, file["file_id"]) for record in reversed(records)
        }
    unchanged_rows = [
        (*(row[column] or None for column in header_files.HEADER_COLUMNS), None)
        for row in read_table(rough_dir, "vbak")
        if row["vbeln"] not in latest_by_key
    ]
    merged = queries.header_files_upsert(spark, rough_dir)
    assert_same_rows(merged.collect(), [*unchanged_rows, *latest_by_key.values()])


def test_late_header_file_does_not_overwrite_newer_records(deliver, store):
    header_files.initialize_headers(store, deliver(vbak=[header("O1")] * 2)["vbak"])
    newer = make_header_file(1, "VBELN,KUNNR\nO1,new\n,nobody", day=5)
    older = make_header_file(2, "VBELN,KUNNR\nO1,old\nO2,old", day=2)
    for file in (newer, older):
        parsed = header_files.parse_contents(deliver(vbak_files=[file])["vbak_files"])
        header_files.merge_headers(store, parsed, file["file_name"])
    merged = collect_sorted(
        header_files.read_current_headers(store), "vbeln", "kunnr", "file_id"
    )
    assert merged == [("O1", "new", 1), ("O2", "old", 2)]
    assert collect_sorted(store.read(header_files.REJECTED_TABLE), "kunnr") == [
        ("nobody",)
    ]


def test_next_run_completes_interrupted_header_ingestion_without_duplicates(
    deliver, store
):
    def run_ingestion(target_store, day):
        files = [
            make_header_file(file_id, f"VBELN,KUNNR\nO{file_id},C\n,C")
            for file_id in range(day)
        ]
        parsed = header_files.parse_contents(deliver(vbak_files=files)["vbak_files"])
        ingest_header_files(target_store, parsed, RunContext(datetime(2026, 1, day)))

    store.replace("bronze.vbak", deliver()["vbak"])
    with pytest.raises(OSError, match="made-up stop"):
        run_ingestion(FailAfterWriteStore(store, header_files.RECORDS_TABLE), day=1)
    run_ingestion(store, day=2)
    landed = collect_sorted(header_files.read_landed_records(store), "file_id", "vbeln")
    assert landed == [(0, "O0"), (0, None), (1, "O1"), (1, None)]
    for table in (header_files.FILE_REGISTRY_TABLE, header_files.REJECTED_TABLE):
        assert collect_sorted(store.read(table), "file_id") == [(0,), (1,)]


def test_late_changes_do_not_override_newer_updates_or_deletes(deliver, store):
    changes = [
        change(1, "U", 3, posnr="updated", kwmeng="3"),
        change(2, "D", 3, posnr="deleted"),
        change(3, "U", 2, sent=4, posnr="updated", kwmeng="2"),
        change(4, "U", 2, sent=4, posnr="deleted"),
        change(5, "I", 4, posnr="inserted", kwmeng="5"),
        change(6, "U", 4, posnr="inserted", kwmeng="6"),
        change(7, "U", 4, posnr=None),
    ]
    items = [item(posnr=name) for name in ("updated", "deleted", "kept")]
    tables = deliver(vbap=items * 2, vbap_changes=changes * 2)
    item_table = ItemTable(store)
    item_table.load(tables["vbap"])
    item_table.merge_daily(tables["vbap_changes"])
    assert collect_sorted(item_table.current(), "posnr", "kwmeng", "change_id") == [
        ("inserted", "6", 6),
        ("kept", "10", None),
        ("kept", "10", None),
        ("updated", "3", 1),
    ]
    assert collect_sorted(store.read(item_table.rejected_name), "change_id") == [(7,)]


def test_daily_merge_reprocesses_only_days_with_new_changes(deliver, store):
    item_table = ItemTable(store)
    changes = [change(1, "I", 1, posnr="a"), change(2, "I", 2, posnr="b")]
    for feed in (changes, changes, [*changes, change(3, "I", 2, posnr="c")]):
        item_table.merge_daily(deliver(vbap_changes=feed)["vbap_changes"])
    assert len(store.batches(item_table.name)) == 3
    assert collect_sorted(item_table.current(), "posnr") == [("a",), ("b",), ("c",)]


def test_version_history_of_frequently_changed_item_is_contiguous(
    deliver, many_partitions
):
    changes = [
        change(n, "D" if n % 10 == 0 else "U", n // 100 + 1) for n in range(1, 2_000)
    ]
    history = build_version_history(deliver(vbap_changes=changes)["vbap_changes"])
    end_times = [next_event["changed_at"] for next_event in changes[1:]] + [None]
    upserts = [
        (event["change_id"], end)
        for event, end in zip(changes, end_times)
        if event["change_type"] != "D"
    ]
    expected = [(version, *row) for version, row in enumerate(upserts, 1)]
    assert collect_sorted(history, "version", "change_id", "valid_to") == expected


@pytest.fixture
def three_items(deliver):
    return deliver(
        **make_single_order_delivery(
            vbap=[
                item(posnr="kept"),
                item(posnr="rejected"),
                item(posnr="reinstated", abgru="Z"),
            ],
            vbep=[line(posnr=name) for name in ("kept", "rejected", "reinstated")],
            vbap_changes=[
                change(1, "U", 2, posnr="rejected", abgru="Z"),
                change(2, "U", 2, posnr="reinstated"),
            ],
        )
    )


def test_report_update_affects_only_changed_items_and_reapplies_after_refresh(
    three_items, store
):
    reference_data = ReferenceData.from_extracts(three_items, DEFAULT_RUN)
    update_run = RunContext(datetime(2026, 1, 3))
    report = gold.to_published_format(
        gold.report_from_extracts(three_items, DEFAULT_RUN), DEFAULT_RUN
    )
    expected = [("kept", DEFAULT_RUN.started_at), ("reinstated", update_run.started_at)]
    for batch_ids in (["first", "first", "sent-again"], ["first"]):
        store.replace(gold.REPORT_TABLE, report)
        for batch_id in batch_ids:
            update_report(
                store, reference_data, three_items["vbap_changes"], batch_id, update_run
            )
        assert (
            collect_sorted(store.read(gold.REPORT_TABLE), "order_item", "_processed_at")
            == expected
        )


def test_next_run_completes_interrupted_report_update(three_items, store):
    reference_data = ReferenceData.from_extracts(three_items, DEFAULT_RUN)
    report = gold.report_from_extracts(three_items, DEFAULT_RUN)
    store.replace(gold.REPORT_TABLE, gold.to_published_format(report, DEFAULT_RUN))
    changes = three_items["vbap_changes"]
    with pytest.raises(OSError, match="made-up stop"):
        update_report(
            FailAfterWriteStore(store), reference_data, changes, "monday", DEFAULT_RUN
        )
    update_report(store, reference_data, changes, "tuesday", DEFAULT_RUN)
    assert collect_sorted(gold.read_published_report(store), "order_item") == [
        ("kept",),
        ("reinstated",),
    ]
