"""Check the corpus queries expressible in SQL against brute-force DuckDB equivalents."""

import duckdb
import pytest

from orderlake.llm import queries, sql
from tests.compare import assert_same_rows


@pytest.mark.parametrize(
    "name",
    [
        "url_filter",
        "minhash_dedup",
        "warc_round_trip",
        "decontamination",
        "embedding_dedup",
    ],
)
def test_query_matches_duckdb_on_sample_corpus(spark, small_dir, name):
    connection = duckdb.connect()
    for table in ("documents", "benchmark", "pages", "embeddings"):
        connection.read_parquet(f"{small_dir}/{table}.parquet").create_view(table)
    expected = connection.sql(getattr(sql, f"{name.upper()}_SQL"))
    result_df = getattr(queries, name)(spark, small_dir)
    assert result_df.columns == expected.columns
    assert_same_rows(result_df.collect(), expected.fetchall())
