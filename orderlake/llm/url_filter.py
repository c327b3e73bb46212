"""URL filtering with block and allow rules, without joining the corpus to the rules.

A URL can only match rules made of a suffix of its host and a prefix of its path. The candidates
from all URLs form the universe of a Bloom filter cascade, which gives each task an exact test of
whether a candidate is in the rule set.
"""

from __future__ import annotations

import json
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    expr,
    from_json,
    left,
    length,
    lit,
    regexp_count,
    regexp_extract,
    struct,
    transform,
    translate,
)

from orderlake.llm.bloom_cascade import CascadeTooLarge, build_cascade
from orderlake.llm.tables import MAX_BROADCAST_BYTES, column
from orderlake.operators.joins import lookup_join, semi_join

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_RULE_SHAPES_SCHEMA = "array<struct<labels: int, path_length: int, verdict: string>>"


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    key: str = "page_id",
    url: str = "url",
    max_cascade_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Return the key, `host`, `path`, best matching `rule` (or null) and `verdict` for each row.

    A rule has `host`, `path` and `verdict`. It matches URLs on its host or any subdomain whose
    path starts with the rule's path; a null path matches all paths. The longest rule takes
    precedence, then the one with more host labels, then block over allow. Unmatched URLs are
    allowed. Rules with no host or an unknown verdict are ignored. If the cascade would exceed
    `max_cascade_bytes`, this falls back to a join that gives the same result.

    The host runs from the first `://` to the next `/`, `?` or `#`, with A-Z lowercased, and the
    path continues to `?` or `#`. Both are empty if the URL is null or has no `://`. URLs may be any
    length. Duplicate rows and null keys are preserved, other columns are ignored, and either table
    may be empty. `pages` is scanned three times and must not change between scans.
    """
    host, path = (
        regexp_extract(column(url), _HOST_AND_PATH, group) for group in (1, 2)
    )
    parsed_urls = pages.select(
        column(key).alias("id"), _folded(host).alias("host"), path.alias("path")
    ).fillna("", ["host", "path"])
    rules = _filter_valid_rules(rules)
    candidates = _candidate_rules(rules)
    rule_keys = rules.select(
        concat_ws(" ", "verdict", concat("host", "path")).alias("key")
    )
    universe = parsed_urls.select(explode(candidates["key"]).alias("key"))
    try:
        cascade = build_cascade(rule_keys, universe, max_cascade_bytes)
    except CascadeTooLarge:
        classified = _join_best_rules(parsed_urls, candidates, rule_keys)
    else:
        classified = (
            parsed_urls.withColumn("candidates", candidates)
            .withColumn("is_rule", cascade.contains_each(col("candidates.key")))
            .withColumn(
                "winner", expr("array_max(filter(candidates, (_, n) -> is_rule[n]))")
            )
        )
    verdict = coalesce("winner.verdict", lit(ALLOW)).alias("verdict")
    return classified.select(
        col("id").alias(key), "host", "path", "winner.rule", verdict
    )


def _folded(host: Column) -> Column:
    return translate(host, ascii_uppercase, ascii_lowercase)


def _filter_valid_rules(rules: DataFrame) -> DataFrame:
    """Normalize the rules and drop those with an invalid host, path or verdict."""
    host = _folded(col("host")).alias("host")
    normalized = rules.select(host, "path", "verdict").fillna("", "path")
    return normalized.filter(
        col("host").rlike(r"\A[^/]+\z")
        & col("path").rlike(r"\A(/|\z)")
        & col("verdict").isin(ALLOW, BLOCK)
    )


def _candidate_rules(rules: DataFrame) -> Column:
    """Build the candidate rules for a row's `host` and `path`, as structs that sort by precedence.

    Only the shapes (host label count, path length, verdict) present in `rules` are generated.
    """
    shapes = rules.selectExpr(
        "size(split(host, '[.]')) AS labels", "length(path) AS path_length", "verdict"
    ).distinct()
    shape_array = from_json(
        lit(json.dumps([row.asDict() for row in shapes.collect()])), _RULE_SHAPES_SCHEMA
    )

    def is_applicable(shape: Column) -> Column:
        has_enough_labels = regexp_count("host", lit("[.]")) + 1 >= shape["labels"]
        return has_enough_labels & (length("path") >= shape["path_length"])

    def build_candidate(shape: Column) -> Column:
        host = call_function("substring_index", col("host"), lit("."), -shape["labels"])
        rule = concat(host, left("path", shape["path_length"]))
        return struct(
            length(rule).alias("length"),
            shape["labels"].alias("labels"),
            shape["verdict"].alias("verdict"),
            rule.alias("rule"),
            concat_ws(" ", shape["verdict"], rule).alias("key"),
        )

    return transform(F.filter(shape_array, is_applicable), build_candidate)


def _join_best_rules(
    parsed_urls: DataFrame, candidates: Column, rule_keys: DataFrame
) -> DataFrame:
    join_keys = ["host", "path"]
    exploded = (
        parsed_urls.select(join_keys)
        .distinct()
        .select(*join_keys, explode(candidates).alias("tried"))
    )
    matches = semi_join(
        exploded.withColumn("key", col("tried.key")), rule_keys, ["key"]
    )
    return lookup_join(
        parsed_urls,
        matches.groupBy(join_keys).agg(F.max("tried").alias("winner")),
        join_keys,
    )
