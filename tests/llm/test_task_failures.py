"""Tests that task retries do not change the output of operators that write or number rows."""

from datetime import UTC, datetime

import pytest
from pyspark import TaskContext

from orderlake.llm.decontamination import (
    find_benchmark_matches,
    build_contamination_report,
    index_documents,
)
from orderlake.llm.minhash import near_duplicate_texts
from orderlake.llm.packing import pack_documents
from orderlake.llm.queries import read_table
from orderlake.llm.warc_reader import read_warc
from orderlake.llm.warc_writer import write_warc
from tests.compare import assert_same_rows


def inject_task_failures(df):
    """Fail each task's first attempt after it emits its rows, and reverse each batch on retry."""

    def fail_first_attempt(batches):
        is_first_attempt = TaskContext.get().attemptNumber() == 0
        for batch in batches:
            yield batch if is_first_attempt else batch[::-1]
        if is_first_attempt:
            raise OSError("made-up loss of a task")

    return df.repartition(2).mapInArrow(fail_first_attempt, df.schema)


@pytest.fixture
def documents(spark, small_dir):
    return read_table(spark, small_dir, "documents")


def test_near_duplicates_are_unchanged_by_task_retries(documents):
    actual = near_duplicate_texts(inject_task_failures(documents))
    assert_same_rows(actual.collect(), near_duplicate_texts(documents).collect())


def test_contamination_report_is_unchanged_by_task_retries(spark, small_dir, documents):
    benchmark = read_table(spark, small_dir, "benchmark")

    def collect_report(df):
        postings = index_documents(df, benchmark)
        return build_contamination_report(
            postings, find_benchmark_matches(postings, benchmark)
        ).collect()

    assert_same_rows(
        collect_report(inject_task_failures(documents)), collect_report(documents)
    )


def test_packing_is_unchanged_by_task_retries(documents):
    def collect_packed(df):
        return pack_documents(
            df, shard_pieces=64, length="n_chars", cluster=None
        ).collect()

    assert_same_rows(
        collect_packed(inject_task_failures(documents)), collect_packed(documents)
    )


def test_write_warc_writes_each_page_once_despite_retries(
    spark, small_dir, tmp_path, configure
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "5"})
    pages = read_table(spark, small_dir, "pages")
    output_dir = str(tmp_path / "archives")
    assert (
        write_warc(inject_task_failures(pages), output_dir, datetime.now(UTC))
        == pages.count()
    )
    archived_ids = read_warc(spark, output_dir).selectExpr("bigint(fields['page-id'])")
    assert_same_rows(archived_ids.collect(), pages.select("page_id").collect())
