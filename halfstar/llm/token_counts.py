"""Exact token counts for a SentencePiece model, with a fast path for single-token words.

Before any text is read, each vocabulary string is encoded on its own to verify which ones produce
a single token. A pre-token that equals one of these counts as 1. Only the remaining pre-tokens go through
BPE merging, deduplicated per batch. There is no shuffle, and only the model is broadcast.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, length

from halfstar.llm.buffers import release_memory, sum_per_run, slice_by_text_bytes
from halfstar.llm.documents import text_bytes, to_valid_utf8
from halfstar.llm.piece_model import (
    SPACE_MARKER,
    NORMAL,
    USER_DEFINED,
    PieceModel,
    encode_pre_tokens,
    pre_tokens,
)
from halfstar.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

MAX_CONTEXT_TOKENS = 4096

_CHUNK_BYTES = 4 * 2**20


def find_single_token_words(model: PieceModel) -> list[str]:
    """Return the pre-tokens verified to encode as one token. Vocabulary membership alone does not guarantee this."""
    words = [
        piece.replace(SPACE_MARKER, " ")
        for piece in model.ids(NORMAL, USER_DEFINED)
        if piece.startswith(SPACE_MARKER)
    ]
    encoded = model.native_encoder()([word[1:] for word in words])
    return [word for word, ids in zip(words, encoded) if len(ids) == 1]


class TokenCounter:
    """Count tokens in Arrow text arrays within a single task."""

    def __init__(self, model: PieceModel, single_token_words: list[str]):
        self._encoder = model.native_encoder()
        self._by_word = model.splits_at_spaces()
        self._widths = model.widths()
        self._proven = pa.array(single_token_words, pa.large_binary())

    def count(self, texts: pa.Array) -> pa.Array:
        """Return the number of tokens in each text."""
        if not self._by_word:
            return pa.array(map(len, self._encoder(texts.to_pylist())), pa.int64())
        words, offsets = pre_tokens(texts)
        counts = np.ones(len(words), np.int32)
        to_encode = np.flatnonzero(
            ~pc.is_in(words, self._proven).to_numpy(zero_copy_only=False)
        )
        remaining_words = words.take(to_encode).dictionary_encode()
        token_ids = encode_pre_tokens(
            remaining_words.dictionary, self._encoder, self._widths
        )
        counts[to_encode] = (
            pc.list_value_length(token_ids).take(remaining_words.indices).to_numpy()
        )
        return pa.array(sum_per_run(counts, offsets), pa.int64())


def count_tokens(
    docs: DataFrame, model_path: str, limit: int = MAX_CONTEXT_TOKENS
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, ``n_tokens`` and an ``over_limit`` flag for each input row.

    Texts are never truncated, and BOS and EOS tokens are not counted. Null and empty texts count as 0.
    Duplicate rows and rows with null ids are retained. If the model's tokens can span pre-tokens,
    the fast path does not apply and each text is encoded in full.
    """
    model = PieceModel.read(model_path)
    model_broadcast = docs.sparkSession.sparkContext.broadcast(
        (vars(model), find_single_token_words(model))
    )

    @arrow_udf("bigint")
    def token_count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model_fields, single_token_words = model_broadcast.value
        counter = TokenCounter(PieceModel(**model_fields), single_token_words)
        for texts in batches:
            yield from (
                counter.count(texts[rows])
                for rows in slice_by_text_bytes(texts, _CHUNK_BYTES)
            )
            release_memory()

    with_size = docs.select(
        "doc_id",
        length(text_bytes()).cast("long").alias("n_bytes"),
        to_valid_utf8().alias("text"),
    )
    token_counts = with_size.select(
        "doc_id", "n_bytes", token_count("text").alias("n_tokens")
    )
    return token_counts.withColumn("over_limit", col("n_tokens") > limit)
