"""Language identification by cross-parsing (Ziv and Merhav, 1993).

Each language is modelled as a suffix automaton built from labelled training text. A document is
greedily parsed into the longest phrases that occur in that text. Each phrase costs log2 of the
training text's length plus one terminator bit, which makes costs comparable across languages with
different amounts of training data. The language with the lowest total cost is predicted.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count_distinct,
    expr,
    make_valid_utf8,
    xxhash64,
)

from orderlake.llm.batches import (
    batch_by_bytes,
    limit_arrow_batch_size,
    release_memory,
    get_text_buffers,
)
from orderlake.llm.suffix_automata import (
    ALPHABET_SIZE,
    Automaton,
    count_phrases,
    build_suffix_automaton,
)
from orderlake.llm.tables import broadcast_if_small, column
from orderlake.operators.joins import lookup_join

UNDETERMINED = "und"
# Bounds the size of the broadcast model: each automaton is under 3 MB at the default sample size.
MAX_LANGUAGES = 250

_BATCH_BYTES = 4 << 20
_WORD = regex.compile(r"\p{L}[\p{L}\p{M}]*")


@dataclass(frozen=True)
class LanguageModel:
    """Sorted language labels, with each language's phrase cost in bits and suffix automaton."""

    languages: list[str]
    phrase_bits: np.ndarray
    automata: Broadcast


def fit_language_model(
    labelled_df: DataFrame,
    sample_rows: int = 400,
    excerpt_chars: int = 400,
    text: str = "text",
    label: str = "lang",
) -> LanguageModel:
    """Fit a model on up to `sample_rows` distinct texts per language, `excerpt_chars` from each.

    Texts and excerpt offsets are sampled by text hash, so the model is independent of row order
    and duplicates. Rows with a null label or no letters are ignored.
    """
    limit_arrow_batch_size(labelled_df.sparkSession)
    examples = labelled_df.select(
        column(label).cast("string").alias("language"),
        column(text).alias("text"),
        xxhash64(column(text)).alias("draw"),
    ).where(col("language").isNotNull() & col("text").rlike(r"\p{L}"))
    distinct_text_count = count_distinct("draw").alias("texts")
    text_counts = broadcast_if_small(
        examples.groupBy("language").agg(distinct_text_count)
    )
    if (num_languages := text_counts.count()) > MAX_LANGUAGES:
        raise ValueError(
            f"{label} has {num_languages} values; at most {MAX_LANGUAGES} can be learned"
        )

    def fit_language(excerpts: pa.Table) -> pa.Table:
        return _fit_automaton(excerpts.sort_by("draw").slice(0, sample_rows))

    # Prefilter to about twice the sample size so that no task has to sort all texts of a language.
    is_sampled = expr(f"pmod(xxhash64(draw), texts) < {2 * sample_rows}")
    start_expr = f"1 + pmod(draw, greatest(1, length(text) - {excerpt_chars} + 1))"
    model_rows = sorted(
        lookup_join(examples, text_counts, ["language"], "left_semi", where=is_sampled)
        .selectExpr(
            "language",
            "draw",
            f"substring(text, int({start_expr}), {excerpt_chars}) AS text",
        )
        .distinct()
        .repartition(max(1, num_languages), "language")
        .groupBy("language")
        .applyInArrow(
            fit_language, "language string, size long, labels binary, targets binary"
        )
        .collect()
    )
    automata = [
        (np.frombuffer(row.labels, np.uint8), np.frombuffer(row.targets, np.int32))
        for row in model_rows
    ]
    return LanguageModel(
        [row.language for row in model_rows],
        1 + np.log2([row.size + ALPHABET_SIZE for row in model_rows]),
        labelled_df.sparkSession.sparkContext.broadcast(automata),
    )


def detect_language(text: Column, model: LanguageModel) -> Column:
    """Return a struct of `lang_pred`, `score` and `bits_per_byte`, without truncating the text.

    Text is lowercased and only letters are used. The score is the predicted language's probability,
    normalized over all languages and an unknown-language baseline of eight bits per byte. Ties are
    broken by language name. Returns `und` with score 0 if the text is null or has no letters, or
    if the model has no languages.
    """

    @arrow_udf("lang_pred string, score double, bits_per_byte double")
    def cross_parse(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        automata = model.automata.value
        for texts in batches:
            predictions = [
                _classify_texts(chunk, model, automata)
                for chunk in batch_by_bytes(texts, _BATCH_BYTES)
            ]
            yield pa.concat_arrays(predictions)
        release_memory()

    return cross_parse(make_valid_utf8(text))


def filter_by_language(
    documents: DataFrame,
    model: LanguageModel,
    min_score: float = 0.1,
    text: str = "text",
) -> DataFrame:
    """Keep the rows whose text is in one of the model's languages, preserving all columns.

    Drops texts that have no letters or match no language, such as those in an unknown script. The
    default threshold keeps short texts that are ambiguous between languages. If the model has no
    languages, every text that contains a letter is kept.
    """
    if not model.languages:
        return documents.where(column(text).rlike(r"\p{L}"))
    return documents.where(detect_language(column(text), model)["score"] > min_score)


def _normalize_text(text: str | None) -> str:
    """Return the lowercased words, space-separated, with a leading and a trailing space."""
    words = _WORD.findall(text.lower()) if text else []
    return f" {' '.join(words)} " if words else ""


def _fit_automaton(excerpts: pa.Table) -> pa.Table:
    sample = _normalize_text(" ".join(sorted(excerpts["text"].to_pylist()))).encode()
    labels, targets = build_suffix_automaton(sample)
    return pa.table(
        {
            "language": excerpts["language"][:1],
            "size": [len(sample)],
            "labels": [labels.tobytes()],
            "targets": [targets.tobytes()],
        }
    )


def _classify_texts(
    texts: pa.Array, model: LanguageModel, automata: list[Automaton]
) -> pa.StructArray:
    data, offsets = get_text_buffers(
        pa.array(map(_normalize_text, texts.to_pylist()), pa.large_string())
    )
    byte_lengths = np.diff(offsets)
    predictions = np.full(len(texts), UNDETERMINED, object)
    scores = np.zeros(len(texts))
    entropies = np.full(len(texts), np.nan)
    if automata:
        non_empty = byte_lengths > 0
        costs = (
            count_phrases(automata, data, offsets)[:, non_empty]
            * model.phrase_bits[:, None]
        )
        min_costs = costs.min(axis=0)
        log_normalizer = np.logaddexp2.reduce(
            -np.vstack([costs, 8 * byte_lengths[non_empty]])
        )
        predictions[non_empty] = np.array(model.languages, object)[costs.argmin(axis=0)]
        scores[non_empty] = np.exp2(-min_costs - log_normalizer)
        entropies[non_empty] = min_costs / byte_lengths[non_empty]
    fields = [
        pa.array(predictions, pa.string()),
        pa.array(scores),
        pa.array(entropies, from_pandas=True),
    ]
    return pa.StructArray.from_arrays(fields, ["lang_pred", "score", "bits_per_byte"])
