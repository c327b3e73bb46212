import csv
import shutil
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import assert_true, col, lit, spark_partition_id, upper

from orderlake.plans import bronze
from orderlake.settings import DEFAULT_RUN
from orderlake.sources.csv_files import MissingKeyColumn, export_csv, read_csv
from orderlake.sources.delivery import CsvDelivery
from orderlake.sources.store import TableStore, TableNotFound
from orderlake.sources.workspace import get_shared_folder
from tests.compare import assert_same_rows, collect_sorted
from tests.deliveries import EDGE_CASE_STRINGS

TABLE = "layer.table"


@pytest.fixture
def frame(spark):
    return lambda *rows: spark.createDataFrame(list(rows), "key string, version int")


def test_csv_round_trip_preserves_edge_case_strings(spark, tmp_path):
    df = spark.createDataFrame(
        [(text, text) for text in (*EDGE_CASE_STRINGS, None)],
        "first string, second string",
    )
    export_csv(spark, {"texts": df}, str(tmp_path))
    assert collect_sorted(
        CsvDelivery(spark, str(tmp_path)).whole("texts")
    ) == collect_sorted(df)


def test_export_does_not_overwrite_existing_output(spark, tmp_path, frame):
    export_csv(spark, {"t": frame(("a", 1))}, str(tmp_path))
    with pytest.raises(Exception, match="already exists"):
        export_csv(spark, {"t": frame(("b", 2))}, str(tmp_path))


def test_selects_declared_columns_by_exact_name_from_ragged_rows(spark, tmp_path):
    # Synthetic export with a byte-order mark, mixed line endings and an unescaped quote.
    content = '\ufeffSPRAS,EXTRA,MATNR,maktx\r\nE,x,007,y\n"",x,12" pipe,y,z\r\n\nD\n'
    (tmp_path / "MAKT.csv").write_bytes(content.encode())
    makt_df = CsvDelivery(spark, str(tmp_path))["makt"]
    assert makt_df.columns == ["mandt", "matnr", "spras", "maktx"]
    assert collect_sorted(makt_df, "matnr", "spras") == [
        ("007", "E"),
        ('12" pipe', None),
        (None, "D"),
    ]
    assert set(collect_sorted(makt_df, "mandt", "maktx")) == {(None, None)}


@pytest.mark.parametrize("text", ["MATNR,spras\n1,E\n", ""])
def test_missing_key_column_raises(spark, tmp_path, text):
    (tmp_path / "MAKT.csv").write_text(text)
    with pytest.raises(MissingKeyColumn, match="SPRAS"):
        CsvDelivery(spark, str(tmp_path))["makt"]


def test_read_fails_on_mismatched_headers(spark, tmp_path):
    (tmp_path / "one.csv").write_text("A,B\n1,2\n")
    (tmp_path / "two.csv").write_text("B,A\n2,1\n")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_csv(spark, str(tmp_path)).collect()


def test_large_csv_without_multiline_records_is_split(spark, tmp_path, configure):
    configure({"spark.sql.files.maxPartitionBytes": "4k"})
    (tmp_path / "large.csv").write_text("A,B\n" + '1,"x,y"\n' * 5_000)
    df = read_csv(spark, str(tmp_path / "large.csv"))
    assert df.count() == 5_000
    assert df.select(spark_partition_id()).distinct().count() > 5


@pytest.fixture
def small_splits(configure, many_partitions):
    """Lower the maximum partition size so that Spark splits even small test files."""
    configure({"spark.sql.files.maxPartitionBytes": "16k"})


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_large_csv_with_multiline_records_is_split(
    spark, tmp_path, small_splits, line_end
):
    values = [
        *EDGE_CASE_STRINGS,
        "\n",
        '\n\n"a",\n""\n',
        "A,B\nA,B",
        "long\n" * 5_000,
        None,
    ]
    records = [(a, b) for a in values for b in values]
    with open(tmp_path / "large.csv", "w", encoding="utf-8-sig", newline="") as file:
        ragged_rows = [("short",), (), ("too", "long", "surplus")]
        csv.writer(file, lineterminator=line_end).writerows(
            [("A", "B"), *records, *ragged_rows]
        )
    df = read_csv(spark, str(tmp_path / "large.csv"))
    assert df.columns == ["A", "B"]
    assert_same_rows(df.collect(), [*records, ("short", None), ("too", "long")])
    assert df.select(spark_partition_id()).distinct().count() > 5


@pytest.mark.parametrize("odd_values", [['12" pipe'], ['12" pipe', 'hose 3"']])
def test_unescaped_quotes_keep_rows_intact_and_splittable(
    spark, tmp_path, small_splits, odd_values
):
    unescaped = "".join(f"2,{value}\n" for value in odd_values)
    (tmp_path / "large.csv").write_text(
        "A,B\n" + f'1,"two\nlines"\n{unescaped}3,plain\n' * 5_000
    )
    df = read_csv(spark, str(tmp_path / "large.csv"))
    expected_values = ["two\nlines", *odd_values, "plain"]
    assert dict(collect_sorted(df.groupBy("B").count())) == dict.fromkeys(
        expected_values, 5_000
    )
    assert df.select(spark_partition_id()).distinct().count() > 5


@pytest.mark.parametrize(
    "later", ["plain", '"quoted, as usual"', '"two\nlines"', '"also open']
)
def test_unclosed_quote_does_not_drop_rows(
    spark, tmp_path, small_splits, caplog, later
):
    values = dict.fromkeys(range(1_000), "x" * 50) | {10: '"never closed', 700: later}
    body = "".join(f"{row_id},{text}\n" for row_id, text in values.items())
    (tmp_path / "t.csv").write_text(f"A,B\n{body}")
    df = read_csv(spark, str(tmp_path / "t.csv"))
    assert_same_rows(
        df.collect(), [(str(n), text.strip('"')) for n, text in values.items()]
    )
    assert "never closed" in caplog.text


def test_multiline_file_does_not_affect_other_files(spark, tmp_path, small_splits):
    (tmp_path / "large.csv").write_text("\nA,B\n   \n" + "1,plain\n" * 20_000)
    (tmp_path / "tiny one.csv").write_bytes(
        b'\r\nA,B\r\n   \r\n2,"two\r\nlines"\r3,"a\rb"'
    )
    df = read_csv(spark, str(tmp_path))
    assert collect_sorted(df.groupBy("A", "B").count()) == [
        ("1", "plain", 20_000),
        ("2", "two\r\nlines", 1),
        ("3", "a\rb", 1),
    ]
    assert df.filter("A = '1'").select(spark_partition_id()).distinct().count() > 5


def test_multiline_file_with_mismatched_header_raises(spark, tmp_path):
    (tmp_path / "one.csv").write_text("A,B\n" + "1,2\n" * 9)
    (tmp_path / "two.csv").write_text('B,A\n"2\n",1\n')
    with pytest.raises(ValueError, match="two.csv has the header"):
        read_csv(spark, str(tmp_path))


def test_split_records_keep_source_file_in_bronze(spark, tmp_path, small_splits):
    (tmp_path / "MAKT.csv").write_text(
        'MATNR,SPRAS,MAKTX\nM1,E,"two\nlines"\nM2,E,one\n'
    )
    bronze_df = bronze.landed(CsvDelivery(spark, str(tmp_path)), "makt", DEFAULT_RUN)
    source = f"file:{tmp_path}/MAKT.csv"
    assert collect_sorted(bronze_df, "maktx", "_source_file") == [
        ("one", source),
        ("two\nlines", source),
    ]


@pytest.mark.parametrize("file_format", ["parquet", "orc", "json"])
def test_replace_overwrites_data_and_schema(spark, tmp_path, frame, file_format):
    store = TableStore(spark, str(tmp_path), file_format)
    store.replace(TABLE, frame(("a", 1)))
    store.replace(TABLE, store.read(TABLE).select(upper("key").alias("other")))
    assert store.tables() == [TABLE]
    assert (store.read(TABLE).columns, collect_sorted(store.read(TABLE))) == (
        ["other"],
        [("A",)],
    )


def test_failed_write_leaves_table_unchanged(spark, store, frame):
    failing_df = spark.range(100).select(
        assert_true(col("id") < 99).cast("string").alias("key")
    )
    store.replace(TABLE, frame(("a", 1)))
    with pytest.raises(Exception, match="is not true"):
        store.replace(TABLE, failing_df)
    assert collect_sorted(store.read(TABLE)) == [("a", 1)]
    store.replace(TABLE, frame(("b", 2)))
    assert collect_sorted(store.read(TABLE)) == [("b", 2)]


def test_rejects_unknown_tables_and_unsafe_names(store, frame):
    with pytest.raises(TableNotFound):
        store.read(TABLE)
    with pytest.raises(ValueError, match="named like"):
        store.replace("../outside", frame())
    with pytest.raises(ValueError, match="label"):
        store.append(TABLE, frame(), "a/b")


def test_append_is_idempotent_and_accepts_new_columns(store, frame):
    store.append(TABLE, frame(("a", 1)), "first")
    assert collect_sorted(store.append(TABLE, frame(("lost", 0)), "first")) == [
        ("a", 1)
    ]
    store.append(
        TABLE, frame(("b", 2)).select("key", lit(True).alias("flag")), "second"
    )
    assert collect_sorted(store.read(TABLE)) == [("a", 1, None), ("b", None, True)]


def test_rejects_batch_that_changes_column_type_or_key(store, frame):
    store.append(TABLE, frame(("a", 1)), "first")
    with pytest.raises(ValueError, match="stored as int"):
        store.append(TABLE, frame().withColumn("version", lit("text")), "second")
    with pytest.raises(ValueError, match="by key"):
        store.upsert(TABLE, frame(), "second", ["key"])


@pytest.mark.parametrize("fold_after", [1, 32])
def test_upsert_replaces_or_deletes_all_rows_for_a_key(store, frame, fold_after):
    store.fold_after = fold_after
    store.replace(TABLE, frame(("a", 0), ("a", 0), ("b", 0), ("c", 0), (None, 0)))
    edition = store.edition(TABLE)
    store.upsert(TABLE, frame(("a", 1), ("d", 1), ("d", 1)), "one", ["key"])
    store.upsert(
        TABLE, frame(("a", 2)), "two", ["key"], removed=frame(("a", 0), ("b", 0))
    )
    store.upsert(TABLE, frame(("a", 1)), "one", ["key"])
    assert collect_sorted(store.read(TABLE)) == [
        ("a", 2),
        ("c", 0),
        ("d", 1),
        ("d", 1),
        (None, 0),
    ]
    assert collect_sorted(store.read(TABLE, before="two"))[:2] == [("a", 1), ("b", 0)]
    assert (store.edition(TABLE), store.batches(TABLE)) == (edition, {"one", "two"})


@pytest.mark.parametrize("key", [None, ["key"]])
def test_batches_are_compacted_without_rewriting_base(store, frame, key):
    store.fold_after = 2
    store.replace(TABLE, frame(("gone", 0), ("base", 0)))
    _, (base_folder,) = store.version(TABLE)
    batches = [("ab"[batch_id % 2], batch_id) for batch_id in range(7)]
    for batch_id, row in enumerate(batches):
        if key:
            removed_df = None if batch_id else frame(("gone", 0))
            store.upsert(TABLE, frame(row), str(batch_id), key, removed=removed_df)
        else:
            store.append(TABLE, frame(row), str(batch_id))
    remaining_rows = batches[5:] if key else [("gone", 0), *batches]
    assert collect_sorted(store.read(TABLE)) == sorted([("base", 0), *remaining_rows])
    _, folders = store.version(TABLE)
    assert (
        folders[0] == base_folder
        and len(folders) == 4
        and len(store.batches(TABLE)) == 7
    )


def test_upsert_with_sequence_column_ignores_stale_rows(store, frame):
    store.upsert(TABLE, frame(("a", 5), ("b", 5)), "one", ["key"], ["version"])
    applied_df = store.upsert(
        TABLE, frame(("a", 4), ("b", 6), ("c", 1)), "two", ["key"], ["version"]
    )
    assert collect_sorted(applied_df) == [("b", 6), ("c", 1)]
    assert collect_sorted(store.read(TABLE)) == [("a", 5), ("b", 6), ("c", 1)]


def test_replace_resets_batch_history_and_retains_superseded_folders(store, frame):
    store.append(TABLE, frame(("a", 1)), "one")
    store.replace(TABLE, frame())
    store.append(TABLE, frame(("b", 2)), "one")
    (superseded_folder,) = store.superseded(TABLE)
    assert collect_sorted(store.read(TABLE)) == [("b", 2)]
    assert list(Path(superseded_folder.removeprefix("file:")).glob("*.parquet"))


def test_compacted_table_is_self_contained_parquet(spark, store, frame, tmp_path):
    store.replace(TABLE, frame(("a", 0), ("b", 0)))
    store.upsert(TABLE, frame(("a", 1)), "one", ["key"], removed=frame(("b", 0)))
    path = store.compact(TABLE)
    assert store.compact(TABLE) == path
    assert collect_sorted(spark.read.parquet(path)) == [("a", 1)]

    superseded = [Path(folder).name for folder in store.superseded(TABLE)]
    shutil.copytree(
        tmp_path / "store",
        tmp_path / "lean",
        ignore=shutil.ignore_patterns(*superseded),
    )
    vacuumed_store = TableStore(spark, str(tmp_path / "lean"))
    vacuumed_store.upsert(TABLE, frame(("c", 2)), "two", ["key"])
    assert len(superseded) == 2 and vacuumed_store.batches(TABLE) == {"one", "two"}
    assert collect_sorted(vacuumed_store.read(TABLE)) == [("a", 1), ("c", 2)]


def test_compaction_preserves_partitioning_for_later_batches(store, frame):
    store.append(TABLE, frame(("007", 1)), "one", partition_by=["key"])
    store.compact(TABLE)
    store.append(TABLE, frame(("b", 2)), "two", partition_by=["key"])
    assert collect_sorted(store.read(TABLE)) == [("007", 1), ("b", 2)]


def test_read_before_first_batch_returns_empty_table(store, frame):
    store.append(TABLE, frame(("a", 1)), "one")
    snapshot_df = store.read(TABLE, before="one")
    assert (snapshot_df.columns, collect_sorted(snapshot_df)) == (
        ["key", "version"],
        [],
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
