"""Queries that run the corpus operators with standard settings on a directory of Parquet tables."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, xxhash64

from orderlake.llm.chat_rotation import rotate_perspectives
from orderlake.llm.decontamination import (
    find_benchmark_matches,
    build_contamination_report,
    index_documents,
)
from orderlake.llm.embedding_dedup import find_near_duplicate_vectors
from orderlake.llm.language_id import fit_language_model, detect_language
from orderlake.llm.licences import scan_licences, build_standard_catalogue
from orderlake.llm.minhash import MinHash, near_duplicate_texts
from orderlake.llm.packing import pack_documents
from orderlake.llm.tables import stored
from orderlake.llm.token_counts import count_tokens, token_count, resolve_tokenizer_path
from orderlake.llm.url_filter import ALLOW, BLOCK, classify_urls
from orderlake.llm.warc_reader import read_warc
from orderlake.llm.warc_writer import PAGE_ID_FIELD, write_warc
from orderlake.operators.frames import create_literal_df, union_all
from orderlake.operators.joins import lookup_join
from orderlake.sources.workspace import fresh_folder

TOKENIZER = "piece_bpe_32k.model"

URL_RULES = [
    {"host": "net", "path": "/", "verdict": BLOCK},
    {"host": "example.net", "path": "/en/", "verdict": ALLOW},
    {"host": "example.com", "path": "/de/", "verdict": BLOCK},
    {"host": "org", "path": "/fr/", "verdict": ALLOW},
]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the corpus directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each document's language, excluding the 25% marked `held_out` from training."""
    documents = read_table(spark, data_dir, "documents")
    is_held_out = expr("crc32(binary(string(doc_id))) % 4 <=> 2")
    model = fit_language_model(documents.filter(~is_held_out))
    return documents.select(
        "doc_id",
        is_held_out.alias("held_out"),
        detect_language(col("text"), model).alias("found"),
    ).select("doc_id", "held_out", "found.*")


def licence_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each document against standard licence texts and extract its declared licences."""
    return scan_licences(
        read_table(spark, data_dir, "documents"), build_standard_catalogue(spark)
    )


def chat_rotation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each conversation as masked training text from each speaker's perspective."""
    return rotate_perspectives(read_table(spark, data_dir, "conversations"))


def url_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked and report the matching rule."""
    return classify_urls(
        read_table(spark, data_dir, "pages"), create_literal_df(spark, URL_RULES)
    )


def minhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at 80% Jaccard similarity over four-word shingles."""
    return near_duplicate_texts(
        read_table(spark, data_dir, "documents"), MinHash(shingle_words=4)
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, read them back, and return each page's record metadata.

    Sizes and digests are computed from the payloads read back. Revisit records inherit them from
    the response they refer to.
    """
    archive_dir = fresh_folder(spark, "archives")
    write_warc(read_table(spark, data_dir, "pages"), archive_dir, datetime.now(UTC))
    metadata = read_warc(spark, archive_dir).selectExpr(
        f"bigint(fields['{PAGE_ID_FIELD.lower()}']) AS page_id",
        "bigint(length(payload)) AS payload_bytes",
        "sha1(payload) AS payload_digest",
        "record_type",
        "coalesce(fields['warc-refers-to'], fields['warc-record-id']) AS response_id",
    )
    records = stored(metadata, "records")
    responses = records.filter("record_type = 'response'")
    originals = (
        responses.drop("record_type")
        .withColumnRenamed("page_id", "refers_to")
        .distinct()
    )
    revisits = records.filter("record_type = 'revisit'").drop(
        "payload_bytes", "payload_digest"
    )
    return union_all(
        [responses, lookup_join(revisits, originals, ["response_id"])]
    ).drop("response_id")


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that are covered by a benchmark 10-gram."""
    benchmark = read_table(spark, data_dir, "benchmark")
    postings = index_documents(read_table(spark, data_dir, "documents"), benchmark)
    return build_contamination_report(
        postings, find_benchmark_matches(postings, benchmark)
    )


def embedding_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's neighbour count and near-duplicate cluster at cosine similarity 0.9."""
    return find_near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bytes and tokens in each document and flag documents over 4,096 tokens."""
    return count_tokens(
        read_table(spark, data_dir, "documents"), resolve_tokenizer_path(TOKENIZER)
    )


def best_fit_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document chunk to a training sequence and a position within it."""
    return build_training_sequences(read_table(spark, data_dir, "documents"))


def build_training_sequences(documents: DataFrame) -> DataFrame:
    """Pack documents by token count, with no duplicate source or text within a sequence."""
    n_tokens = token_count(
        documents.sparkSession, col("text"), resolve_tokenizer_path(TOKENIZER)
    )
    return pack_documents(
        documents.select(
            "doc_id",
            "source",
            xxhash64("text").alias("cluster_id"),
            n_tokens.alias("n_tokens"),
        )
    )
