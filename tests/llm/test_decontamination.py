"""Test phrase search and the contamination report against a brute-force scan."""

import hashlib
import random
import re
from itertools import combinations

import pytest
from pyspark.sql.functions import col

from orderlake.llm.decontamination import (
    find_benchmark_matches,
    build_contamination_report,
    index_documents,
)
from orderlake.llm.positional_index import (
    SLICE_ROWS,
    find_phrases,
    get_indexed_rows,
    hash_terms,
)
from tests.compare import assert_same_rows, collect_sorted
from tests.llm.conftest import random_text


def words(text):
    ascii_lowercased = (text or "").encode().lower().decode()
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lowercased)


def reference_report(documents, items):
    ngram_index = {}
    for item_id, text in items:
        for start in range(max(1, len(words(text)) - 9) if words(text) else 0):
            ngram_index.setdefault(tuple(words(text)[start : start + 10]), set()).add(
                item_id
            )
    for doc_id, text in documents:
        tokens = words(text)
        matched_positions = set()
        matched_items = set()
        for ngram_size in set(map(len, ngram_index)):
            for start in range(len(tokens) - ngram_size + 1):
                if item_ids := ngram_index.get(
                    tuple(tokens[start : start + ngram_size])
                ):
                    matched_positions.update(range(start, start + ngram_size))
                    matched_items.update(
                        str(matched_id)
                        for matched_id in item_ids
                        if matched_id is not None
                    )
        digest = hashlib.sha256(",".join(sorted(matched_items)).encode()).hexdigest()
        yield doc_id, len(tokens), len(matched_positions), len(
            matched_items
        ), digest, bool(matched_positions)


def test_report_matches_reference_without_python_udfs(texts, table):
    question = random_text(1, 25)
    other_question = random_text(2, 12)
    tokens = question.split()
    items = [
        (9, question),
        (10, question),
        (10, question),
        (None, other_question),
        (3, "École d'ÉTÉ"),
    ]
    items += [(4, "la " * 12), (5, None), (6, "?!"), (7, random_text(3, 30))]
    documents = [
        (1, f"{random_text(4, 30_000)} {question.upper()}"),
        (2, ",\n".join(tokens[3:13])),
        (3, " ".join(tokens[:9] + ["break"] + tokens[9:18])),
        (4, "ÉCOLE D ÉtÉ 😀A"),
        (5, "école d'été"),
        (6, "La " * 25),
        (7, " ".join(tokens[:5] + ["x"] * 5)),
        (7, " ".join(["x"] * 5 + tokens[5:10])),
        *[(8, other_question)] * 2,
        (None, question),
        (None, "clean"),
        (11, None),
        (12, ""),
    ]
    benchmark_df = table("item_id long, text string", items)
    postings = index_documents(texts(documents), benchmark_df)
    report_df = build_contamination_report(
        postings, find_benchmark_matches(postings, benchmark_df)
    )
    assert_same_rows(report_df.collect(), reference_report(documents, items))
    assert not re.search(
        "Python|Pandas|Cartesian", report_df._jdf.queryExecution().toString()
    )


@pytest.mark.parametrize("slice_rows", [SLICE_ROWS, 3])
def test_proximity_search_finds_all_ordered_matches_within_slop(
    texts, table, slice_rows
):
    rng, slop = random.Random(0), 2
    documents = [(i, " ".join(rng.choices("abcd", k=14))) for i in range(12)]
    phrases = list(enumerate(["a b c", "d d a d", "c", "a z"]))
    expected = {}
    for doc_id, text in documents:
        for phrase_id, phrase in phrases:
            for positions in combinations(range(14), len(phrase.split())):
                gaps = positions[-1] - positions[0] + 1 - len(positions)
                if [
                    text.split()[position] for position in positions
                ] == phrase.split() and gaps <= slop:
                    key = (phrase_id, doc_id, positions[0])
                    expected[key] = min(gaps, expected.get(key, gaps))

    postings = index_documents(texts(documents))
    phrases_df = table("phrase_id long, text string", phrases)
    queries_df = phrases_df.withColumn("terms", hash_terms(col("text")))
    matches_df = find_phrases(postings, queries_df, slop, slice_rows).join(
        get_indexed_rows(postings), "row"
    )
    assert collect_sorted(matches_df, "phrase_id", "doc_id", "start", "gaps") == sorted(
        (*key, gaps) for key, gaps in expected.items()
    )


def test_handles_empty_corpus_or_benchmark(texts, table):
    for documents, items in [([], [(1, "some words")]), ([(1, "some words")], [])]:
        benchmark_df = table("item_id long, text string", items)
        postings = index_documents(texts(documents), benchmark_df)
        report_df = build_contamination_report(
            postings, find_benchmark_matches(postings, benchmark_df)
        )
        assert_same_rows(report_df.collect(), reference_report(documents, items))
