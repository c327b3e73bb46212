"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the full output of the previous one. The first three filter rows of `documents`
and preserve all columns, including extra ones. All four accept empty input. Text is never truncated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlake.llm.decontamination import drop_contaminated
from orderlake.llm.language_id import fit_language_model, filter_by_language
from orderlake.llm.minhash import drop_near_duplicates
from orderlake.llm.queries import read_table, build_training_sequences
from orderlake.llm.tables import stored


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null, contain no letters, or match none of the labelled languages.

    Unlabelled documents are excluded from model training but are still classified and filtered.
    """
    return filter_by_language(docs, fit_language_model(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (80% similarity on five-word shingles).

    Rows sharing an id are deduplicated to one. Rows with a null id skip comparison and are kept.
    """
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows that share a word 10-gram with a benchmark item or contain a shorter item in full."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all tokens into 2,048-token sequences; a missing source never causes a source conflict."""
    return build_training_sequences(docs)


STAGES = [
    ("language_id", identify_language),
    ("minhash_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents` in `sf_dir`, writing each result to the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
