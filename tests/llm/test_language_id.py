"""Test cross-parsing against a naive search, and language identification on held-out texts."""

import zlib

import pyarrow as pa
import pyarrow.parquet as pq
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from orderlake.llm import queries
from orderlake.llm.batches import get_text_buffers
from orderlake.llm.language_id import (
    fit_language_model,
    filter_by_language,
    detect_language,
)
from orderlake.llm.suffix_automata import (
    LANE_BYTES,
    count_phrases,
    build_suffix_automaton,
)
from tests.compare import collect_sorted
from tests.llm.conftest import random_text

LABELLED_SCHEMA = "lang string, text string"
SOFT, HARD = "la mi ou é na", "kr tz ug ßa po"


def reference_phrase_count(sample: bytes, text: bytes) -> int:
    count = 0
    while text:
        length = 1
        while length < len(text) and text[: length + 1] in sample:
            length += 1
        text, count = text[length:], count + 1
    return count


@settings(deadline=None, max_examples=50)
@given(
    st.text("abé ", max_size=60), st.lists(st.text("abcé \0", max_size=40), min_size=1)
)
def test_phrase_counts_match_greedy_longest_match_parsing(sample, pieces):
    texts = [*pieces, "".join(pieces) * 9, sample * 40]
    automata = [build_suffix_automaton(sample.encode())]
    expected = [
        reference_phrase_count(sample.encode(), text.encode()) for text in texts
    ]
    for lane_bytes in (1, 7, 64, LANE_BYTES):
        (counts,) = count_phrases(
            automata, *get_text_buffers(pa.array(texts)), lane_bytes
        )
        assert counts.tolist() == expected


def test_detects_language_of_held_out_documents(spark, medium_dir):
    documents = pq.read_table(f"{medium_dir}/documents.parquet").to_pylist()
    labels = {row["doc_id"]: row["lang"] for row in documents}
    rows = queries.language_id(spark, medium_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(labels)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    assert all(0 <= row.score <= 1 for row in rows)
    is_correct = [row.lang_pred == labels[row.doc_id] for row in rows if row.held_out]
    assert sum(is_correct) >= 0.99 * len(is_correct)


def test_handles_edge_case_texts(table, texts):
    examples = [("soft", random_text(seed, 60, SOFT)) for seed in range(30)]
    examples += [(lang, random_text(0, 60, HARD)) for lang in ["hard", "twin"] * 50]
    examples += [(None, "unlabelled"), ("mute", None), ("mute", "123"), ("tiny", "a")]
    model = fit_language_model(table(LABELLED_SCHEMA, examples), sample_rows=20)
    assert model.languages == ["hard", "soft", "tiny", "twin"]

    mixed_language_text = (
        f"{random_text(50, 2000, HARD)} {random_text(51, 40_000, SOFT)}"
    )
    documents_df = texts(
        [
            (1, mixed_language_text),
            *[(2, random_text(52, 9, HARD).title())] * 2,
            (None, random_text(53, 5, SOFT)),
        ]
        + [(3, None), (4, ""), (5, "12 + 3 😀"), (6, "日本語の文章です")]
    )
    predictions_df = documents_df.select(
        "doc_id", detect_language(col("text"), model).alias("it")
    )
    assert collect_sorted(
        predictions_df.filter("NOT doc_id <=> 6"), "doc_id", "it.lang_pred"
    ) == [
        *[(1, "soft"), (2, "hard"), (2, "hard")],
        *[(3, "und"), (4, "und"), (5, "und"), (None, "soft")],
    ]
    filtered_df = filter_by_language(documents_df, model)
    assert filtered_df.columns == documents_df.columns
    assert collect_sorted(filtered_df, "doc_id") == [(1,), (2,), (2,), (None,)]


def test_model_without_training_data_predicts_undetermined(table, texts):
    model = fit_language_model(table(LABELLED_SCHEMA, []))
    documents_df = texts([(1, "words"), (2, "1")])
    predictions_df = documents_df.select(
        detect_language(col("text"), model).alias("it")
    )
    assert (
        collect_sorted(predictions_df, "it.lang_pred", "it.score") == [("und", 0.0)] * 2
    )
    assert collect_sorted(filter_by_language(documents_df, model), "doc_id") == [(1,)]
