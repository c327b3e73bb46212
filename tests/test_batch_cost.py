"""Tests that rows read and shuffled scale with the size of the batch, not of the tables."""

from contextlib import contextmanager

import pytest
from pyspark.sql.functions import (
    explode,
    format_string,
    lit,
    nullif,
    sequence,
    transform,
)

from orderlake.changes.report import ReferenceData
from orderlake.operators.touched import BatchKeyFilter, cluster_by_key
from orderlake.plans.masters import MasterData
from orderlake.settings import DEFAULT_RUN
from orderlake.sources.delivery import ParquetDelivery
from orderlake.sources.store import TableStore
from orderlake.streaming.jobs import STREAMS
from orderlake.streaming.orders import ORDER_LINES_TABLE
from orderlake.streaming.sink import Sink, add_to_totals
from tests.compare import collect_sorted
from tests.deliveries import header, item, line, make_single_order_delivery, write_table

SIZES = (10_000, 100_000)


@pytest.fixture
def meter(spark):
    """Yield a context manager that counts the input and shuffle rows of stages run inside it."""
    sc = spark.sparkContext._jsc.sc()

    def run_marker_stage() -> int:
        spark.range(1).collect()
        sc.listenerBus().waitUntilEmpty()
        return sc.statusStore().jobsList(None).head().stageIds().head()

    @contextmanager
    def record_costs(costs: list):
        start_id = run_marker_stage()
        yield
        stages = map(
            sc.statusStore().lastStageAttempt, range(start_id + 1, run_marker_stage())
        )
        counts = [
            (stage.inputRecords(), stage.shuffleWriteRecords()) for stage in stages
        ]
        costs.append([sum(metric_values) for metric_values in zip(*counts)])

    # Use small Parquet pages so that small files can be pruned like large ones.
    spark.conf.set("parquet.page.row.count.limit", "200")
    yield record_costs
    spark.conf.unset("parquet.page.row.count.limit")


def assert_cost_bounded(small_table_cost: int, large_table_cost: int) -> None:
    assert 0 < large_table_cost < 2 * small_table_cost and large_table_cost < SIZES[0]


def order_numbers(spark, size: int):
    return spark.range(size, numPartitions=2).selectExpr(
        "format_string('O%07d', id) AS vbeln"
    )


def one_old_and_two_recent_orders(size: int) -> list[str]:
    return [f"O{number:07d}" for number in (5, size - 2, size - 1)]


@pytest.mark.parametrize("kind", ["string", "long"])
@pytest.mark.parametrize("step", [1, 7, 5_000])
def test_range_filter_keeps_all_non_null_batch_keys(spark, kind, step):
    table = spark.range(-3_000, 3_000).select(
        nullif("id", lit(0)).cast(kind).alias("key")
    )
    batch = table.filter(
        f"abs(bigint(key)) < 2000 AND bigint(key) % {step} = 0 OR key IS NULL"
    )
    assert collect_sorted(
        BatchKeyFilter.by(batch, ["key"]).among(table)
    ) == collect_sorted(batch.dropna())


def test_upsert_and_add_to_totals_cost_is_bounded(spark, store, meter):
    costs = []
    for size in SIZES:
        table, key = f"shop.size_{size}", ["vbeln"]
        store.upsert(
            table, order_numbers(spark, size).withColumn("amount", lit(1)), "old", key
        )
        batch = spark.range(1).select(
            explode(lit(one_old_and_two_recent_orders(size))).alias("vbeln")
        )
        with meter(costs):
            store.upsert(
                table, batch.withColumn("amount", lit(2)), "new", key, ["amount"]
            )
            add_to_totals(store, table, batch.withColumn("amount", lit(5)), "more", key)
        assert store.read(table).filter("amount = 7").count() == 3
    for small_table_cost, large_table_cost in zip(*costs):
        assert_cost_bounded(small_table_cost, large_table_cost)


def test_report_rows_cost_is_bounded_for_changed_items(spark, store, deliver, meter):
    costs = []
    for size in SIZES:
        tables = deliver(
            **make_single_order_delivery(
                vbap=[item(number) for number in one_old_and_two_recent_orders(size)]
            )
        )
        indices = sequence(lit(0), lit(size - 1))
        order_keys = explode(transform(indices, lambda n: format_string("O%07d", n)))
        scaled_tables = {
            name: tables[name].withColumn("vbeln", order_keys)
            for name in ("vbak", "vbep")
        }
        vbak, vbep = (
            store.replace(f"shop.{name}", cluster_by_key(df, "vbeln"))
            for name, df in scaled_tables.items()
        )
        master_data = MasterData.from_extracts(tables, DEFAULT_RUN.day).computed()
        with meter(costs):
            df = ReferenceData(vbak, vbep, master_data, DEFAULT_RUN.scope).report_rows(
                tables["vbap"]
            )
            assert len(df.collect()) == 3
    for small_table_cost, large_table_cost in zip(*costs):
        assert_cost_bounded(small_table_cost, large_table_cost)


def test_shuffle_cost_is_bounded_for_new_line_of_existing_order(spark, tmp_path, meter):
    costs = []
    for size in (2_000, 20_000):
        source = ParquetDelivery(spark, str(tmp_path / f"in-{size}"))
        sink = Sink(TableStore(spark, str(tmp_path / f"store-{size}")))

        def ingest_batch(file_name: str, **tables: list[dict]) -> None:
            for table, rows in tables.items():
                write_table(
                    tmp_path / source.folder / f"{table}.parquet" / file_name,
                    table,
                    rows,
                )
            STREAMS["order-lines"](source, sink, DEFAULT_RUN).awaitTermination()

        items, lines = (
            [make_row(posnr=str(n)) for n in range(size)] for make_row in (item, line)
        )
        ingest_batch("1.parquet", vbak=[header()], vbap=items, vbep=lines[1:])
        with meter(costs):
            ingest_batch("2.parquet", vbep=lines[:1])
        assert sink.store.read(ORDER_LINES_TABLE).count() == size
    assert_cost_bounded(*(shuffled_rows for _, shuffled_rows in costs))
