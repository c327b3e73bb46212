"""Tests for the memory that text-processing tasks use outside the JVM heap, on synthetic text."""

import tracemalloc
from unittest.mock import Mock

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from orderlake.llm import queries
from orderlake.llm.language_id import fit_language_model, filter_by_language
from orderlake.llm.minhash import MinHash, _compute_signatures, near_duplicate_texts
from orderlake.llm.shingles import iter_shingle_sets
from orderlake.llm.token_counts import count_tokens, resolve_tokenizer_path
from tests.llm.conftest import random_text

ARROW_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

OPERATORS = {
    "languages": lambda documents: filter_by_language(
        documents, fit_language_model(documents)
    ),
    "near_duplicates": near_duplicate_texts,
    "tokens": lambda documents: count_tokens(
        documents, resolve_tokenizer_path(queries.TOKENIZER)
    ),
}


@pytest.fixture
def documents(spark, table):
    """Yield a single-document DataFrame with the session's Arrow batch size unset."""
    spark.conf.unset(ARROW_BATCH_BYTES_SETTING)
    yield table(
        "doc_id long, text string, lang string", [(1, random_text(1, 20), "xx")]
    )
    spark.conf.unset(ARROW_BATCH_BYTES_SETTING)


def measure_max_batch_bytes(spark) -> int:
    """Return the byte size of the largest Arrow batch sent to Python for a 20 MB text partition."""

    @arrow_udf("long")
    def batch_bytes(texts: pa.Array) -> pa.Array:
        return pa.repeat(texts.nbytes, len(texts))

    df = spark.range(1000, 2000, numPartitions=1).selectExpr(
        "repeat(string(id), 5000) AS text"
    )
    return df.select(batch_bytes("text").alias("bytes")).agg(F.max("bytes")).first()[0]


@pytest.mark.parametrize("name", OPERATORS)
def test_text_operators_limit_arrow_batch_size(spark, documents, name):
    assert len(OPERATORS[name](documents).collect()) == 1
    assert measure_max_batch_bytes(spark) <= 4 << 20


def test_configured_arrow_batch_size_is_not_overridden(spark, documents):
    spark.conf.set(ARROW_BATCH_BYTES_SETTING, "10m")
    OPERATORS["tokens"](documents)
    assert spark.conf.get(ARROW_BATCH_BYTES_SETTING) == "10m"


def test_shingling_peak_memory_is_bounded():
    texts = pa.array([random_text(1, 400)] * 1100)
    tracemalloc.start()
    try:
        assert sum(1 for _ in iter_shingle_sets(texts, 5)) == len(texts)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 1.5 * texts.nbytes


def test_compute_signatures_releases_unused_arrow_memory(monkeypatch):
    batch = pa.record_batch({"id": [1], "text": [random_text(1, 20)]})
    pools = {name: Mock() for name in ("default_memory_pool", "system_memory_pool")}
    for name, pool in pools.items():
        monkeypatch.setattr(pa, name, Mock(return_value=pool))
    assert len(list(_compute_signatures(MinHash(), iter([batch, batch])))) == 2
    assert [pool.release_unused.call_count for pool in pools.values()] == [1, 1]
