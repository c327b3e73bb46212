"""Positional inverted index and phrase search, implemented with DataFrame operations only.

The index is sharded by document: each task writes the postings for its own texts, so building it
requires no shuffle. A search first intersects the posting lists of each phrase's two rarest terms.
The long posting lists of common terms are only checked for the remaining candidate documents.
"""

from __future__ import annotations

from itertools import pairwise
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array_append,
    array_join,
    array_remove,
    asc_nulls_first,
    broadcast,
    coalesce,
    col,
    concat,
    expr,
    left,
    length,
    lit,
    lower,
    monotonically_increasing_id,
    octet_length,
    posexplode_outer,
    row_number,
    split,
    struct,
    substr,
    transform,
    translate,
    when,
    xxhash64,
)

from orderlake.llm.tables import MAX_BROADCAST_BYTES, broadcast_if_small, column, stored
from orderlake.operators.joins import lookup_join
from orderlake.sources.workspace import fresh_folder

# Any non-alphanumeric ASCII character.
_WORD_DELIMITER = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]"
_POSTING_SCHEMA = (
    "term long, row long, position int, document struct<doc_id: long, version: long>"
)
# Sentinel appended after each row's last word. Its postings record document IDs and lengths.
_END_TOKEN = ""
_MAX_VOCABULARY = MAX_BROADCAST_BYTES // 16
# Half the broadcast limit, because slices are only approximately equal in size.
SLICE_ROWS = MAX_BROADCAST_BYTES // 32


def hash_terms(text: Column) -> Column:
    """Return each word's 64-bit hash after lowercasing A-Z, or an empty array for null text."""
    return transform(_split_words(_folded(text)), lambda word: xxhash64(word))


def document_identity(key: str, text: str) -> Column:
    """Return a struct of `doc_id` and `version`, a text hash to distinguish equal or null IDs."""
    version = xxhash64(column(text)).alias("version")
    return struct(column(key).cast("bigint").alias("doc_id"), version)


def write_index(
    documents: DataFrame,
    path: str,
    vocabulary: DataFrame | None = None,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Write one posting per word occurrence to a new directory and return the postings.

    If `vocabulary` is given, only its `term` values are indexed, so searches must be limited to
    those terms. A vocabulary too large to broadcast is ignored, as it would save little space.
    """
    is_end_token = col("word") == _END_TOKEN
    words = posexplode_outer(array_append(_split_words(col("text")), _END_TOKEN))
    postings = (
        documents.select(document_identity(key, text), _folded(column(text)))
        .toDF("document", "text")
        .withColumn("row", monotonically_increasing_id())
        .select("row", "document", words.alias("position", "word"))
        .withColumns(
            {"term": xxhash64("word"), "document": when(is_end_token, col("document"))}
        )
        .drop("word")
    )
    if vocabulary is not None:
        end_term = documents.sparkSession.range(1).select(xxhash64(lit(_END_TOKEN)))
        index_terms = stored(
            vocabulary.select("term").union(end_term).distinct(), "vocabulary"
        )
        if index_terms.count() <= _MAX_VOCABULARY:
            postings = _filter_postings_by_terms(postings, broadcast(index_terms))
    postings.write.parquet(path)
    return read_index(documents.sparkSession, path)


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """Read the postings of a stored index: `term`, `row` ID and zero-based `position`."""
    return spark.read.schema(_POSTING_SCHEMA).parquet(path)


def get_indexed_rows(postings: DataFrame) -> DataFrame:
    """Return `row`, `doc_id`, `version` and `n_words` for each indexed row."""
    end_postings = postings.filter(col("term") == xxhash64(lit(_END_TOKEN)))
    return end_postings.selectExpr("row", "document.*", "bigint(position) AS n_words")


def find_phrases(
    postings: DataFrame, phrases: DataFrame, slop: int = 0, slice_rows: int = SLICE_ROWS
) -> DataFrame:
    """Find all occurrences of `phrases`, each given as a unique `phrase_id` and its `terms`.

    A phrase matches where its terms appear in order with at most `slop` intervening words in total.
    Returns `phrase_id`, `row`, the word positions `start` and `end` (exclusive), and `gaps`, the
    minimum number of intervening words for that start (0 for an exact match). Postings are fetched
    for about `slice_rows` candidate rows at a time, which does not affect the result.
    """
    if slop < 0 or not 0 < slice_rows <= SLICE_ROWS:
        raise ValueError(
            f"slop must not be negative, and slice_rows must be 1 to {SLICE_ROWS}"
        )
    probes = broadcast_if_small(
        _rank_terms_by_rarity(postings, phrases).selectExpr(
            "*", f"explode(sequence(0, {slop:d})) AS shift"
        )
    )
    starts = lookup_join(
        postings, probes.filter("rarity = 1"), ["term"], "inner"
    ).selectExpr("phrase_id", "row", "position - offset - shift AS start")
    second_term_matches = _intersect_postings(
        starts, probes.filter("rarity = least(2, length)"), postings
    )
    starts = stored(second_term_matches.select(*starts.columns).distinct(), "starts")
    candidate_rows = stored(starts.select("row").distinct(), "rows")
    return _filter_ordered_matches(
        _intersect_postings(
            starts,
            probes,
            _filter_postings_by_rows(postings, candidate_rows, slice_rows),
        )
    )


def _split_words(lowercased_text: Column) -> Column:
    return array_remove(split(coalesce(lowercased_text, lit("")), _WORD_DELIMITER), "")


def _folded(text: Column) -> Column:
    """Lowercase A-Z only. `lower` also changes other letters; `translate` is slow on full texts."""

    def lowercase_first_char(segment: Column) -> Column:
        first_char = translate(left(segment, lit(1)), ascii_uppercase, ascii_lowercase)
        return concat(first_char, substr(segment, lit(2)))

    ascii_lowered = array_join(
        transform(split(text, "(?=[A-Z])"), lowercase_first_char), ""
    )
    return when(octet_length(text) == length(text), lower(text)).otherwise(
        ascii_lowered
    )


def _rank_terms_by_rarity(postings: DataFrame, phrases: DataFrame) -> DataFrame:
    """Return each phrase's terms with their `offset` and `rarity` rank (1 is least frequent)."""
    terms = broadcast_if_small(
        phrases.selectExpr(
            "phrase_id", "size(terms) AS length", "posexplode(terms) AS (offset, term)"
        )
    )
    frequencies = _filter_postings_by_terms(postings, terms).groupBy("term").count()
    rarity_window = Window.partitionBy("phrase_id").orderBy(
        asc_nulls_first("count"), "offset"
    )
    terms_with_counts = lookup_join(terms, frequencies, ["term"])
    return terms_with_counts.withColumn(
        "rarity", row_number().over(rarity_window)
    ).drop("count")


def _filter_postings_by_terms(postings: DataFrame, terms: DataFrame) -> DataFrame:
    return lookup_join(postings, terms.select("term"), ["term"], "left_semi")


def _filter_postings_by_rows(
    postings: DataFrame, row_ids: DataFrame, slice_rows: int
) -> DataFrame:
    """Return the postings for any number of row IDs without shuffling the index.

    If there are too many IDs for one broadcast, they are processed in ranges. The index is stored
    in row order, so each range scans only its own part of the index.
    """
    num_slices = -(-row_ids.count() // slice_rows)
    if num_slices <= 1:
        return lookup_join(postings, broadcast(row_ids), ["row"], "left_semi")
    boundaries = row_ids.approxQuantile(
        "row", [i / num_slices for i in range(1, num_slices)], 0.1 / num_slices
    )
    path = fresh_folder(postings.sparkSession, "slices")
    for low, high in pairwise([-1, *map(int, boundaries), 2**63 - 1]):
        in_range = (col("row") > low) & (col("row") <= high)
        slice_row_ids = broadcast_if_small(row_ids.filter(in_range))
        lookup_join(
            postings.filter(in_range), slice_row_ids, ["row"], "left_semi"
        ).write.parquet(path, "append")
    return read_index(postings.sparkSession, path)


def _intersect_postings(
    starts: DataFrame, probes: DataFrame, postings: DataFrame
) -> DataFrame:
    """For each start, return the probes that match a posting at the offset-adjusted position."""
    expected_postings = lookup_join(starts, probes, ["phrase_id"], "inner").withColumn(
        "position", expr("start + offset + shift")
    )
    return lookup_join(
        expected_postings,
        _filter_postings_by_terms(postings, probes),
        ["row", "position", "term"],
        "left_semi",
    )


def _filter_ordered_matches(term_matches: DataFrame) -> DataFrame:
    """Keep start positions where all terms occur in order, greedily taking each earliest match."""
    match_expr = """
        aggregate(
            sort_array(collect_list(struct(offset, shift))),
            named_struct('matched', 0, 'gaps', 0),
            (so_far, hit) -> if(
                hit.offset = so_far.matched AND hit.shift >= so_far.gaps,
                named_struct('matched', so_far.matched + 1, 'gaps', hit.shift),
                so_far))
    """
    return (
        term_matches.filter("offset > 0 OR shift = 0")
        .groupBy("phrase_id", "row", "start", "length")
        .agg(expr(match_expr).alias("walk"))
        .filter("walk.matched = length")
        .selectExpr(
            "phrase_id",
            "row",
            "start",
            "start + length + walk.gaps AS end",
            "walk.gaps",
        )
    )
