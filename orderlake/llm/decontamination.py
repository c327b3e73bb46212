"""Detect benchmark contamination in training documents using a positional index."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    explode,
    greatest,
    lit,
    sort_array,
    struct,
    xxhash64,
)

from orderlake.llm.positional_index import (
    find_phrases,
    document_identity,
    get_indexed_rows,
    hash_terms,
    write_index,
)
from orderlake.llm.tables import broadcast_if_small
from orderlake.operators.joins import lookup_join, semi_join
from orderlake.sources.workspace import fresh_folder

WINDOW_WORDS = 10


def index_documents(
    documents_df: DataFrame,
    benchmark_df: DataFrame | None = None,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Build a session-scoped positional index and return its postings.

    If `benchmark_df` is given, the index is valid only for that benchmark.
    """
    vocabulary_df = None
    if benchmark_df is not None:
        vocabulary_df = benchmark_df.select(
            explode(hash_terms(col("text"))).alias("term")
        )
    index_dir = fresh_folder(documents_df.sparkSession, "postings")
    return write_index(documents_df, index_dir, vocabulary_df, key, text)


def find_benchmark_matches(
    postings_df: DataFrame,
    benchmark_df: DataFrame,
    window_words: int = WINDOW_WORDS,
    slop: int = 0,
) -> DataFrame:
    """Find word n-grams from benchmark items (`item_id`, `text`) in the indexed documents.

    Each n-gram is a window of `window_words` words, or the whole item if it is shorter. Items with
    no words never match, and duplicate items count once. Returns `item_id` with the columns of
    `find_phrases`. A `slop` above 0 includes proximity matches as well as exact matches.
    """
    windows_df = _extract_windows(benchmark_df, window_words).withColumn(
        "phrase_id", xxhash64("terms")
    )
    matches_df = find_phrases(postings_df, windows_df.drop("item_id").distinct(), slop)
    return lookup_join(
        matches_df, windows_df.drop("terms").distinct(), ["phrase_id"], "inner"
    )


def build_contamination_report(
    postings_df: DataFrame, matches_df: DataFrame
) -> DataFrame:
    """Return contamination metrics for each indexed row.

    The columns are `doc_id`, `n_words`, `n_hit`, `n_items`, `items_sha256` and `contaminated`.
    `n_hit` counts the distinct word positions covered by matches. The digest hashes the matched
    item IDs, sorted as strings and comma-separated. An item with a null ID contributes to `n_hit`
    but not to `n_items` or the digest.

    Null or empty text has no words, and long text is searched in full. Rows with a duplicate or
    null ID are evaluated independently. An empty corpus produces no rows, and an empty benchmark
    produces no hits.
    """
    preceding_window = (
        Window.partitionBy("row")
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    new_words = col("end") - greatest("start", F.max("end").over(preceding_window))
    hits_df = (
        matches_df.withColumn("new_words", greatest(new_words, lit(0)))
        .groupBy("row")
        .agg(
            F.sum("new_words").alias("n_hit"),
            sort_array(collect_set(col("item_id").cast("string"))).alias("items"),
        )
    )
    return lookup_join(get_indexed_rows(postings_df), hits_df, ["row"]).selectExpr(
        "doc_id",
        "n_words",
        "ifnull(n_hit, 0) AS n_hit",
        "ifnull(bigint(array_size(items)), 0) AS n_items",
        "sha2(concat_ws(',', items), 256) AS items_sha256",
        "n_hit IS NOT NULL AS contaminated",
    )


def drop_contaminated(
    documents_df: DataFrame,
    benchmark_df: DataFrame,
    window_words: int = WINDOW_WORDS,
    slop: int = 0,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Drop rows whose text matches a benchmark n-gram, preserving all input columns."""
    postings_df = index_documents(documents_df, benchmark_df, key, text)
    matches_df = find_benchmark_matches(postings_df, benchmark_df, window_words, slop)
    contaminated_df = semi_join(
        get_indexed_rows(postings_df), matches_df, ["row"]
    ).select("doc_id", "version")
    packed_df = documents_df.select(
        document_identity(key, text).alias("id"), struct("*").alias("columns")
    )
    clean_df = lookup_join(
        packed_df.select("id.*", "columns"),
        broadcast_if_small(contaminated_df),
        contaminated_df.columns,
        "left_anti",
        nulls_match=True,
    )
    return clean_df.select("columns.*")


def _extract_windows(benchmark_df: DataFrame, window_words: int) -> DataFrame:
    if window_words < 1:
        raise ValueError("a window needs at least one word")
    starts_expr = (
        f"explode(sequence(1, greatest(1, size(terms) - {window_words} + 1))) AS first"
    )
    return (
        benchmark_df.select("item_id", hash_terms(col("text")).alias("terms"))
        .selectExpr("*", starts_expr)
        .selectExpr("item_id", f"slice(terms, first, {window_words}) AS terms")
        .filter("size(terms) > 0")
    )
