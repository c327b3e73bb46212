"""Tests for URL classification against a brute-force reference, and for Bloom cascade exactness."""

import re
from itertools import product

import pytest
from pyspark.sql.functions import array

from orderlake.llm.bloom_cascade import build_cascade
from orderlake.llm.queries import URL_RULES
from orderlake.llm.url_filter import classify_urls
from tests.compare import assert_same_rows, collect_sorted

PAGES = "page_id long, url string"
RULES = "host string, path string, verdict string"


def reference_verdicts(pages, rules):
    for page_id, url in pages:
        host, path = re.match(
            "([^/?#]*)([^?#]*)", (url or "").partition("://")[2]
        ).groups()
        host = host.encode().lower().decode()
        matching_rules = [
            (
                len(rule_host + path_prefix),
                rule_host.count("."),
                verdict,
                rule_host + path_prefix,
            )
            for rule_host, path_prefix, verdict in rules
            if f".{host}".endswith(f".{rule_host}") and path.startswith(path_prefix)
        ]
        *_, verdict, rule = max(matching_rules, default=("allow", None))
        yield page_id, host, path, rule, verdict


@pytest.mark.parametrize("max_cascade_bytes", [1 << 20, 0])
def test_longest_matching_rule_takes_precedence(table, max_cascade_bytes):
    hosts = "net NET Example.net a.b.example.net badexample.net example.com x.org É.org"
    hosts += " net:80 u@net .net net."
    paths = [
        "",
        "/",
        "/en",
        "/en/",
        "/EN/x",
        "/en/a?b",
        "/de/#/",
        "/fr/" + "x" * 100_000,
        "?/en/",
    ]
    urls = [f"http://{host}{path}" for host, path in product(hosts.split(), paths)]
    pages = list(enumerate([*urls, None, "", "example.net/", "://", "a://b?c://net/"]))
    pages += [pages[1], (None, "x://net/")]
    rules = [tuple(rule.values()) for rule in URL_RULES] * 2
    rules += [
        ("x.org", "", "block"),
        *(("example.com", "/e", verdict) for verdict in ("allow", "block")),
    ]
    no_op_rules = [
        (None, "/", "block"),
        ("", "/", "block"),
        ("ne", "t/", "allow"),
        ("org", "/", None),
    ]

    rules_df = table(RULES, rules + no_op_rules)
    actual = classify_urls(
        table(PAGES, pages), rules_df, max_cascade_bytes=max_cascade_bytes
    )
    assert_same_rows(actual.collect(), reference_verdicts(pages, rules))
    assert ("Join" in actual._jdf.queryExecution().toString()) == (
        max_cascade_bytes == 0
    )


def test_handles_empty_pages_or_rules(table):
    assert (
        classify_urls(
            table(PAGES, []), table(RULES, [("net", None, "block")])
        ).collect()
        == []
    )
    actual = classify_urls(table(PAGES, [(1, "x://net/")]), table(RULES, []))
    assert collect_sorted(actual) == [(1, "net", "/", None, "allow")]


def test_bloom_cascade_eliminates_first_level_false_positives(spark):
    universe = spark.range(60_000, numPartitions=2).selectExpr(
        "id", "string(id % 50000) AS key"
    )
    members = universe.filter("id % 50 = 0")
    cascade = build_cascade(members, universe)
    assert len(cascade.levels) > 2
    assert sum(level.words.value.nbytes for level in cascade.levels) < 3 * 1000
    actual = universe.filter(cascade.contains_each(array("key"))[0])
    assert collect_sorted(actual, "id") == collect_sorted(members, "id")
