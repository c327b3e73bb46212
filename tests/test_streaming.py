"""Check that streams match batch results regardless of arrival order, batch size and restarts."""

from dataclasses import replace

import pytest

from orderlake.changes import header_files
from orderlake.changes.items import ItemTable
from orderlake.plans.sql import SILVER_ORDERS_SQL
from orderlake.settings import DEFAULT_RUN, Scope
from orderlake.sources.delivery import ParquetDelivery
from orderlake.sources.store import TableStore
from orderlake.streaming import demand, orders, quality, queries, sql
from orderlake.streaming.jobs import STREAMS
from orderlake.streaming.sink import Sink
from tests.compare import assert_matches_sql, assert_same_rows, collect_sorted
from tests.deliveries import (
    SCHEMAS,
    change,
    header,
    item,
    line,
    make_single_order_delivery,
    read_table,
    write_table,
)
from tests.faults import FailAfterWriteStore
from tests.header_files import expected_landed_records, reference_parse_file


@pytest.fixture
def feed(spark, rough_dir, store, tmp_path):
    """Stream out-of-order rows in two parts, injecting a failure and restart during the second."""

    def run_stream(stream_name: str, *streamed_tables: str) -> None:
        def process_available(target_store: TableStore) -> None:
            source = ParquetDelivery(spark, str(tmp_path))
            STREAMS[stream_name](
                source, Sink(target_store), DEFAULT_RUN
            ).awaitTermination()

        def write_part(part: int) -> None:
            for table in streamed_tables:
                rows = read_table(rough_dir, table)[part::2]
                duplicates = (
                    read_table(rough_dir, table)[:30] if table == "vbap_changes" else []
                )
                write_table(
                    tmp_path / f"{table}.parquet" / f"{part}.parquet",
                    table,
                    rows + duplicates,
                )

        for table in SCHEMAS.keys() - streamed_tables:
            write_table(
                tmp_path / f"{table}.parquet", table, read_table(rough_dir, table)
            )
        write_part(0)
        process_available(store)
        write_part(1)
        with pytest.raises(Exception, match="made-up stop"):
            process_available(FailAfterWriteStore(store))
        process_available(store)

    return run_stream


def test_header_files_are_ingested_exactly_once(feed, store, rough_dir):
    feed("header-files", "vbak_files")
    files = read_table(rough_dir, "vbak_files")
    assert_same_rows(
        header_files.read_landed_records(store).collect(),
        expected_landed_records(files),
    )
    assert store.read(header_files.FILE_REGISTRY_TABLE).count() == len(files)


def test_file_registry_records_status_and_counts_for_every_file(spark, rough_dir):
    expected = []
    for file in read_table(rough_dir, "vbak_files"):
        status, records = reference_parse_file(file["content"])
        null_key_count = sum(record[1] is None for record in records)
        expected.append(
            (file["file_id"], file["file_name"], status, len(records), null_key_count)
        )
    assert_same_rows(queries.stream_file_landing(spark, rough_dir).collect(), expected)


def test_item_states_match_batch_sql(feed, store, rough_dir):
    feed("items", "vbap_changes")
    assert_matches_sql(
        ItemTable(store).changed(), sql.LATEST_ITEM_STATES_SQL, rough_dir
    )


def test_order_lines_match_batch_sql(feed, store, rough_dir):
    feed("order-lines", "vbak", "vbap", "vbep")
    assert_matches_sql(
        store.read(orders.ORDER_LINES_TABLE), SILVER_ORDERS_SQL, rough_dir
    )


def test_order_line_join_waits_for_all_inputs_and_fans_out_on_duplicates(
    spark, store, tmp_path
):
    arrivals = [("vbep", line()), ("vbap", item()), ("vbak", header())] * 2
    for table, _ in arrivals:
        (tmp_path / f"{table}.parquet").mkdir(exist_ok=True)
    source = ParquetDelivery(spark, str(tmp_path))
    counts = []
    for batch_id, (table, row) in enumerate(arrivals):
        write_table(tmp_path / f"{table}.parquet" / f"{batch_id}.parquet", table, [row])
        STREAMS["order-lines"](source, Sink(store), DEFAULT_RUN).awaitTermination()
        counts.append(store.read(orders.ORDER_LINES_TABLE).count())
    assert counts == [0, 0, 1, 2, 4, 8]


def test_monthly_totals_match_batch_sql(feed, store, rough_dir):
    feed("monthly-demand", "vbep")
    assert_matches_sql(
        store.read(demand.MONTHLY_DEMAND_TABLE), sql.MONTHLY_TOTALS_SQL, rough_dir
    )


def test_monthly_totals_reflect_new_orders_late_items_and_scope_changes(
    spark, store, tmp_path
):
    def run_batch(batch_id: int, run=DEFAULT_RUN, **tables: list[dict]) -> list[tuple]:
        for table, rows in tables.items():
            write_table(
                tmp_path / f"{table}.parquet" / f"{batch_id}.parquet", table, rows
            )
        source = ParquetDelivery(spark, str(tmp_path))
        STREAMS["monthly-demand"](source, Sink(store), run).awaitTermination()
        return collect_sorted(
            store.read(demand.MONTHLY_DEMAND_TABLE), "line_count", "quantity"
        )

    assert run_batch(1, **make_single_order_delivery(vbep=[line(), line("late")])) == [
        (1, 10)
    ]
    new_order = dict(
        vbak=[header("O2")], vbap=[item("O2", kwmeng="5")], vbep=[line("O2")]
    )
    assert run_batch(2, **new_order) == [(2, 15)]
    assert run_batch(3, vbak=[header("late")], vbap=[item("late", kwmeng="1")]) == [
        (3, 16)
    ]
    assert run_batch(4, replace(DEFAULT_RUN, scope=Scope(("PLNT-02",)))) == []
    assert run_batch(5, vbep=[line("O2")]) == [(4, 21)]


def test_corrections_match_batch_sql(feed, store, rough_dir):
    store.fold_after = 2
    feed("corrections", "vbap_changes")
    assert_matches_sql(
        demand.read_open_corrections(store), sql.DEMAND_CORRECTIONS_SQL, rough_dir
    )


def test_hourly_checks_match_batch_sql(feed, store, rough_dir):
    feed("hourly-checks", "vbap_changes")
    assert_matches_sql(
        quality.read_hourly_results(store), sql.HOURLY_CHECKS_SQL, rough_dir
    )


def test_state_survives_batch_replay_and_late_data_updates_past_hours(
    spark, store, tmp_path
):
    def write_changes(batch_id: int, *changes: dict) -> None:
        path = tmp_path / "vbap_changes.parquet" / f"{batch_id}.parquet"
        write_table(path, "vbap_changes", list(changes))

    write_changes(1, change(1, "U", 1), change(2, "U", 30))
    changes_df = ParquetDelivery(spark, str(tmp_path)).stream("vbap_changes")
    with pytest.raises(Exception, match="made-up stop"):
        failing_sink = Sink(FailAfterWriteStore(store))
        quality.check_changes(changes_df, failing_sink).awaitTermination()

    query = quality.check_changes(changes_df, Sink(store, interval="100 milliseconds"))
    try:
        query.processAllAvailable()
        write_changes(2, change(1, "U", 1), change(3, "U", 1, sent=31, werks=None))
        query.processAllAvailable()
    finally:
        query.stop()
    plant_checks_df = quality.read_hourly_results(store).filter(
        "check_name = 'not_null:plant'"
    )
    assert collect_sorted(plant_checks_df, "change_count", "status") == [
        (1, "PASS"),
        (2, "WARN"),
    ]
