"""Exact token counting with an Arrow UDF that returns only the counts.

Each task splits its texts into batches of similar byte size. Within a batch, texts are chunked at
boundaries that no token can span, and each distinct chunk is encoded once. Long texts therefore
cost no more per byte than short ones, and token ids are discarded after each tokenizer call.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    octet_length,
)
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from orderlake.llm.batches import (
    batch_by_bytes,
    limit_arrow_batch_size,
    release_memory,
    get_text_buffers,
)
from orderlake.llm.tables import column

BATCH_BYTES = 8 << 20

# Bytes of text per tokenizer call, which bounds the number of token ids held in memory.
_CALL_BYTES = 128 << 10
# Prepended to mid-text chunks so the tokenizer does not treat them as the start of a text.
_DUMMY_PREFIX = "a"
# UTF-8 lead bytes of multi-byte whitespace, control characters and SentencePiece's space symbol.
_TWO_BYTE_SPACE_LEAD_BYTE = 0xC2
_THREE_BYTE_SPACE_LEAD_BYTES = (0xE1, 0xE2, 0xE3, 0xEF)
_SPACE_AFTER_TEXT = re.compile("[^ ▁][ ▁]")
_PROBE_TEXT = "a b 1 2 . , a 1 . a . 1 a  é \n it 's"

TokenCounter = Callable[[list[str]], list[int]]


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in `directory`, which defaults to $TOKENIZER_DIR."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def token_count(
    spark: SparkSession,
    text: Column,
    tokenizer_path: str,
    batch_bytes: int = BATCH_BYTES,
) -> Column:
    """Return a column with the token count of each text, using a `.model` or `.json` tokenizer.

    No special tokens, padding or truncation are applied. Nulls are treated as empty strings. Only
    the driver reads the tokenizer file; its content is broadcast to the executors.
    """
    loader = {".model": _load_sentencepiece, ".json": _load_tokenizers}.get(
        Path(tokenizer_path).suffix
    )
    if loader is None:
        raise ValueError(f"{tokenizer_path} is neither a .model nor a .json tokenizer")
    limit_arrow_batch_size(spark)
    content = spark.sparkContext.broadcast(Path(tokenizer_path).read_bytes())

    @arrow_udf("long")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        token_counter, is_splittable = loader(content.value)
        count_batch = _count_in_chunks if is_splittable else _count_whole
        for texts in batches:
            counts = [
                count_batch(batch, token_counter)
                for batch in batch_by_bytes(texts, batch_bytes)
            ]
            yield pa.array(np.concatenate(counts))
        release_memory()

    return count(make_valid_utf8(coalesce(text, lit(""))))


def count_tokens(
    documents: DataFrame,
    tokenizer_path: str,
    limit: int = 4096,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return the key, `n_bytes`, `n_tokens` and `over_limit` for each row, without a shuffle.

    Null and empty texts have zero bytes and tokens, and long texts are not truncated. Duplicate
    rows and null keys are preserved, other columns are ignored, and empty input gives empty output.
    """
    counts = documents.select(
        column(key),
        coalesce(octet_length(column(text)), lit(0)).cast("bigint").alias("n_bytes"),
        token_count(documents.sparkSession, column(text), tokenizer_path).alias(
            "n_tokens"
        ),
    )
    return counts.withColumn("over_limit", col("n_tokens") > limit)


def _load_sentencepiece(content: bytes) -> tuple[TokenCounter, bool]:
    """Load a SentencePiece model and return its token counter and whether texts can be split.

    Splitting is safe if no vocabulary piece contains a space after a non-space character.
    """
    model = SentencePieceProcessor(model_proto=content)
    pieces = model.id_to_piece(list(range(model.get_piece_size())))

    def get_token_counts(texts: list[str]) -> list[int]:
        return list(map(len, model.encode(texts, num_threads=1)))

    return get_token_counts, not any(map(_SPACE_AFTER_TEXT.search, pieces))


def _load_tokenizers(content: bytes) -> tuple[TokenCounter, bool]:
    """Load a Hugging Face tokenizer and return its token counter and whether texts can be split.

    Splitting is safe if the tokenizer already splits before spaces prior to applying merges.
    """
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    model = Tokenizer.from_buffer(content)
    model.no_truncation()
    model.no_padding()

    def get_token_counts(texts: list[str]) -> list[int]:
        return list(map(len, model.encode_batch_fast(texts, add_special_tokens=False)))

    added_tokens = model.get_added_tokens_decoder().values()
    if model.pre_tokenizer is None or any(token.rstrip for token in added_tokens):
        return get_token_counts, False
    probe = (
        model.normalizer.normalize_str(_PROBE_TEXT) if model.normalizer else _PROBE_TEXT
    )
    pre_tokens = [
        probe[start:end]
        for _, (start, end) in model.pre_tokenizer.pre_tokenize_str(probe)
    ]
    pre_tokens += [token.content for token in added_tokens]
    return get_token_counts, not any(map(_SPACE_AFTER_TEXT.search, pre_tokens))


def _count_whole(
    texts: pa.Array, lengths: TokenCounter, lead_in: str = ""
) -> np.ndarray:
    counts = []
    for batch in batch_by_bytes(texts, _CALL_BYTES):
        counts += lengths(
            [lead_in + text for text in batch.to_numpy(zero_copy_only=False)]
        )
    return np.array(counts, np.int64) - lengths([lead_in])[0]


def _count_in_chunks(texts: pa.Array, lengths: TokenCounter) -> np.ndarray:
    data, offsets = get_text_buffers(texts)
    split_points = _find_safe_split_points(data, offsets)
    chunk_offsets = np.insert(
        split_points, np.searchsorted(split_points, offsets), offsets
    )
    chunks = pa.LargeStringArray.from_buffers(
        len(chunk_offsets) - 1, pa.py_buffer(chunk_offsets), pa.py_buffer(data)
    )
    encoded = chunks.dictionary_encode()
    counts = _count_whole(encoded.dictionary, lengths, _DUMMY_PREFIX)[
        encoded.indices.to_numpy()
    ]
    first_indices = np.searchsorted(split_points, offsets[:-1]) + np.arange(len(texts))
    counts[first_indices] = _count_whole(chunks.take(first_indices), lengths)
    return np.add.reduceat(counts, first_indices)


def _find_safe_split_points(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets of spaces that follow a visible character in the same text."""
    is_space = np.append(data == ord(" "), False)
    is_space[offsets] = False
    space_offsets = np.flatnonzero(is_space)
    preceding_bytes = [
        data.take(space_offsets - distance, mode="clip") for distance in (1, 2, 3)
    ]
    return space_offsets[
        (preceding_bytes[0] > ord(" "))
        & (preceding_bytes[0] != 0x7F)
        & (preceding_bytes[1] != _TWO_BYTE_SPACE_LEAD_BYTE)
        & ~np.isin(preceding_bytes[2], _THREE_BYTE_SPACE_LEAD_BYTES)
    ]
