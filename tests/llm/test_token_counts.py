"""Tests that token counts match each tokenizer library's encoding of the unsplit text."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from orderlake.llm import queries
from orderlake.llm.batches import batch_by_bytes
from orderlake.llm.token_counts import count_tokens, resolve_tokenizer_path
from tests.compare import assert_same_rows
from tests.llm.conftest import random_text

EDGE_CASE_STRINGS = [
    " ",
    " ",
    " ",
    "  ",
    "\n",
    "\t",
    "\r\n",
    "\0",
    "\x7f",
    "\xa0",
    "\u2003",
    "\u3000",
]
EDGE_CASE_STRINGS += (
    "▁ the The 's ing 123 é \u0301 я 日本 😀 . ... <s> </s> <unk> <|endoftext|>".split()
)


def reference_token_counts(documents, tokenizer_name):
    if tokenizer_name.endswith(".model"):
        encode = SentencePieceProcessor(
            model_file=resolve_tokenizer_path(tokenizer_name)
        ).encode
    else:
        tokenizer = Tokenizer.from_file(resolve_tokenizer_path(tokenizer_name))

        def encode(text):
            return tokenizer.encode(text, add_special_tokens=False)

    for doc_id, text in documents:
        n_tokens = len(encode(text or ""))
        yield doc_id, len((text or "").encode()), n_tokens, n_tokens > 4096


@pytest.mark.parametrize(
    "name", ["piece_bpe_32k.model", "byte_bpe_50k.json", "word_bpe_49k.json"]
)
def test_text_splitting_preserves_token_counts(texts, name):
    rng = random.Random(0)
    documents = [
        (n, "".join(rng.choices(EDGE_CASE_STRINGS, k=rng.randrange(12))))
        for n in range(3000)
    ]
    documents += [
        (None, "no id"),
        (1, None),
        (1, None),
        (2, random_text(0, 20_000)),
        (3, "x" * 50_000),
    ]
    actual = count_tokens(texts(documents), resolve_tokenizer_path(name))
    assert_same_rows(actual.collect(), reference_token_counts(documents, name))


def test_sample_corpus_counts_match_reference(spark, small_dir):
    rows = pq.read_table(f"{small_dir}/documents.parquet").to_pylist()
    expected = reference_token_counts(
        [(row["doc_id"], row["text"]) for row in rows], queries.TOKENIZER
    )
    assert_same_rows(queries.token_counts(spark, small_dir).collect(), expected)


@pytest.mark.parametrize("documents", [[], [(1, None), (2, "")]])
def test_handles_empty_and_null_input(texts, documents):
    actual = count_tokens(texts(documents), resolve_tokenizer_path(queries.TOKENIZER))
    assert_same_rows(
        actual.collect(), reference_token_counts(documents, queries.TOKENIZER)
    )


def test_batches_are_balanced_by_bytes_not_rows():
    texts = ["x" * 100] * 10 + [None] + ["y"] * 1000
    batches = [batch.to_pylist() for batch in batch_by_bytes(pa.array(texts), 600)]
    assert sum(batches, []) == texts
    assert [sum(len(text or "") for text in batch) for batch in batches] == [500] * 4
