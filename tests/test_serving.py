import json
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.functions import lit, nullif

from orderlake.plans import gold
from orderlake.plans.queries import demand_report
from orderlake.plans.sql import DEMAND_REPORT_SQL
from orderlake.serving import reads
from orderlake.serving.export import export_pages, read_pages
from orderlake.serving.queries import report_json_export
from orderlake.serving.reads import (
    KeyNotFound,
    ReportFilter,
    read_key_history,
    read_page,
)
from orderlake.serving.sql import ROW_POSITION
from orderlake.serving.statements import run_statement
from orderlake.settings import DEFAULT_RUN
from orderlake.sources.store import TableStore
from tests.compare import connect_duckdb, collect_sorted


@pytest.fixture(scope="module")
def published(spark, rough_dir):
    store = TableStore.scratch(spark)
    store.replace(
        gold.REPORT_TABLE,
        gold.to_published_format(demand_report(spark, rough_dir), DEFAULT_RUN),
    )
    return store


@pytest.fixture(scope="module")
def report(published):
    return gold.read_published_report(published)


@pytest.fixture(scope="module")
def positioned(rough_dir):
    """Expected report rows from DuckDB, prefixed with and sorted by their row number."""
    connection = connect_duckdb(rough_dir)
    statement = f"SELECT {ROW_POSITION}, * FROM ({DEMAND_REPORT_SQL}) ORDER BY 1"
    return connection.sql(statement).fetchall()


def as_record(row: tuple) -> dict:
    values = (
        str(value) if isinstance(value, date | Decimal) else value for value in row[1:]
    )
    return dict(zip([*gold.REPORT_COLUMNS[:-1], "KEY"], values))


def test_read_page_defaults_to_first_50_records(report, positioned):
    items = list(map(as_record, positioned[:50]))
    expected = {"total": len(positioned), "page": 1, "page_size": 50, "items": items}
    assert json.loads(read_page(report).to_json()) == expected


def test_shallow_and_deep_pagination_returns_each_row_once(
    report, positioned, many_partitions, monkeypatch
):
    monkeypatch.setattr(reads, "MAX_TOP_K", 1_000)
    page_numbers = range(1, len(positioned) // 500 + 2)
    pages = (read_page(report, page=page, page_size=500) for page in page_numbers)
    actual_rows = [row for page in pages for row in collect_sorted(page.items)]
    assert len(positioned) > 1_000 and actual_rows == positioned


def test_out_of_range_page_is_empty_with_correct_total(report, positioned):
    page = read_page(report, page=10**12)
    assert (page.total, page.page, page.items.count()) == (len(positioned), 10**12, 0)


def test_filter_value_is_safe_from_sql_injection(report):
    page = read_page(report, ReportFilter(plant="x' OR '1'='1"), page=3, page_size=10)
    assert json.loads(page.to_json()) == {
        "total": 0,
        "page": 3,
        "page_size": 10,
        "items": [],
    }


@pytest.mark.parametrize(("page", "page_size"), [(0, 50), (1, 0), (1, 501)])
def test_read_page_rejects_invalid_pagination_arguments(report, page, page_size):
    with pytest.raises(ValueError, match="page"):
        read_page(report, page=page, page_size=page_size)


def test_read_key_history_returns_rows_in_serving_order(report, positioned):
    key = positioned[0][-1]
    expected = [row[1:] for row in positioned if row[-1] == key]
    assert [
        row[1:] for row in collect_sorted(read_key_history(report, key))
    ] == expected


@pytest.mark.parametrize("key", ["unknown", ""])
def test_read_key_history_raises_for_unknown_key(report, key):
    with pytest.raises(KeyNotFound):
        read_key_history(report, key)


def test_json_export_round_trips_report(spark, rough_dir, positioned, many_partitions):
    pages = collect_sorted(report_json_export(spark, rough_dir))
    records = list(map(as_record, positioned))
    assert [page[0] for page in pages] == list(range(1, -(-len(records) // 500) + 1))
    for page_number, *metadata, body in pages:
        items = records[(page_number - 1) * 500 : page_number * 500]
        assert metadata == [
            len(records),
            len(items),
            items[0]["sk_demand"],
            items[-1]["sk_demand"],
        ]
        assert json.loads(body) == dict(
            total=len(records), page=page_number, page_size=500, items=items
        )


def test_empty_report_exports_no_pages(spark, report, tmp_path):
    export_pages(report.limit(0), str(tmp_path / "pages"))
    assert read_pages(spark, str(tmp_path / "pages")).isEmpty()


def test_export_fails_on_null_required_field(report, tmp_path):
    invalid_df = report.withColumn("plant", nullif("plant", lit("PLNT-02")))
    with pytest.raises(Exception, match="has no plant"):
        export_pages(invalid_df, str(tmp_path / "pages"))
    assert not (tmp_path / "pages").exists()


def test_run_statement_binds_named_and_positional_parameters(published, positioned):
    count_sql = "SELECT count(*) FROM gold_demand_rpt WHERE delivery_date >= "
    start_date = positioned[9][5]
    expected = [(sum(row[5] >= start_date for row in positioned),)]
    assert (
        collect_sorted(
            run_statement(published, count_sql + ":day", {"day": start_date})
        )
        == expected
    )
    assert (
        collect_sorted(run_statement(published, count_sql + "?", [start_date]))
        == expected
    )
