"""Licence detection by hashing canonicalized text.

Copies of a licence differ in case, line wrapping, comment markers, list markers, copyright lines
and a few spellings. Canonicalization removes these differences, so matching is a hash join on the
digest.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_prepend,
    btrim,
    col,
    expr,
    ifnull,
    lit,
    lower,
    posexplode_outer,
    regexp_replace,
    replace,
    sha2,
    split,
    when,
    xxhash64,
)

from orderlake.llm.licence_texts import (
    EQUIVALENT_SPELLINGS,
    NAMES,
    NOTICE_PREFIXES,
    TEXTS,
)
from orderlake.llm.tables import broadcast_if_small, column
from orderlake.operators.frames import create_literal_df
from orderlake.operators.joins import lookup_join

_LINE_START = r"(?m)^[^\p{L}\p{N}\n\r(©]*+"
_RIGHTS_RESERVED = r"[^\p{L}\p{N}]*+all rights reserved"
# Wrapped licence text can also start a line with "copyright". These following words distinguish
# it from a copyright statement.
_COPYRIGHT_PROSE_SUFFIX = (
    r"[^\p{L}\p{N}]*+(?:notices?|holders?|owners?|laws?|licen[cs]e|and|or)\b"
)
_COPYRIGHT = rf"(?:copyright(?: *+[\d(©<\[]| (?!{_COPYRIGHT_PROSE_SUFFIX}))|©|\(c\) *+\d{{4}}).*+"
_LIST_MARKER = r"\(?(?:\d{1,2}|[a-z])[.)] "
_IGNORED = rf"{_LINE_START}(?:{_COPYRIGHT}(?:{_RIGHTS_RESERVED})?|{_LIST_MARKER})"


def build_standard_catalogue(spark: SparkSession) -> DataFrame:
    """Build a (`licence`, `text`) catalogue of titled and untitled licences and one-line notices."""
    records = [{"licence": licence, "text": text} for licence, text in TEXTS.items()]
    for licence, names in NAMES.items():
        for name in map("".join, product(["", "a ", "the "], [licence, *names])):
            texts = [f"{prefix} {name}" for prefix in NOTICE_PREFIXES]
            texts += [f"{name}\n{TEXTS[licence]}"] if licence in TEXTS else []
            records += [{"licence": licence, "text": text} for text in texts]
    return create_literal_df(spark, records)


def read_licences(spark: SparkSession, path: str) -> DataFrame:
    """Read a catalogue from files named like `GPL-3.0-only.txt`, as in the SPDX licence list."""
    licence_id = regexp_replace("_metadata.file_name", r"\.txt$", "")
    files = spark.read.text(path, wholetext=True)
    return files.select(licence_id.alias("licence"), col("value").alias("text"))


def scan_licences(
    documents: DataFrame, catalogue: DataFrame, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Return the key, canonical `digest`, `licence` and `notices` for each document.

    `licence` is the catalogue entry that matches the full text, or null; a single changed word
    prevents a match. `notices` is the sorted list of entries that match a full line. If several
    entries share a digest, the name that sorts first is used.

    A text that is null, or empty after canonicalization, has a null digest and matches nothing.
    Long texts are not truncated. Rows are deduplicated on key and text, and a null key is treated
    as a regular value. Other columns are ignored, and either input may be empty.
    """
    licence_lookup = broadcast_if_small(
        catalogue.groupBy(_digest(_canonicalize_lines(col("text"))).alias("part"))
        .agg(F.min("licence").alias("licence"))
        .dropna()
    )
    canonical_df = documents.select(
        column(key).alias("id"),
        xxhash64(column(text)).alias("version"),
        _canonicalize_lines(column(text)).alias("lines"),
    )
    full_text_and_lines = array_prepend(
        split(ifnull("lines", lit("")), "\n"), col("lines")
    )
    digests = canonical_df.select(
        "id", "version", posexplode_outer(full_text_and_lines)
    ).select(
        "id",
        "version",
        (col("pos") == 0).alias("whole"),
        _digest(col("col")).alias("part"),
    )
    return (
        lookup_join(digests, licence_lookup, ["part"])
        .filter("whole OR licence IS NOT NULL")
        .groupBy("id", "version")
        .agg(
            expr("max(part) FILTER (WHERE whole) AS digest"),
            expr("max(licence) FILTER (WHERE whole) AS licence"),
            expr(
                "sort_array(collect_set(licence) FILTER (WHERE NOT whole)) AS notices"
            ),
        )
        .select(col("id").alias(key), "digest", "licence", "notices")
    )


def _canonicalize_lines(text: Column) -> Column:
    """Lowercase each line and strip copyright statements, list markers and non-alphanumerics."""
    stripped = regexp_replace(lower(text), _IGNORED, "")
    normalized = replace(replace(stripped, lit("&"), lit("and")), lit("\r"), lit("\n"))
    return regexp_replace(normalized, r"[^\p{L}\p{N}\n]+", "")


def _digest(lines: Column) -> Column:
    joined = replace(lines, lit("\n"))
    for variant, canonical in EQUIVALENT_SPELLINGS.items():
        joined = replace(
            joined, *(lit(word.replace(" ", "")) for word in (variant, canonical))
        )
    return when(btrim(lines, lit("\n")) != "", sha2(joined, 256))
