"""SentencePiece encoding and decoding using the tokenizers library.

The model file is converted to a ``tokenizers.Tokenizer``, including its normaliser, space marker, byte
fallback, and unigram scores or the merges derived from BPE scores. Where the model allows it, words are
deduplicated within a batch before encoding. The parity check is independent of these steps: it encodes
each full text with the sentencepiece library. No shuffle is needed, and only the model is broadcast.
"""

import os
import re
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from tokenizers import Regex, Tokenizer, decoders, models, normalizers, pre_tokenizers

from halfstar.llm.buffers import (
    to_binary_array,
    as_lists,
    to_struct_array,
    byte_view,
    slice_by_size,
    list_view,
    release_memory,
    slice_by_text_bytes,
)
from halfstar.llm.documents import to_valid_utf8
from halfstar.llm.piece_model import (
    BPE,
    BYTE,
    CONTROL,
    ID_LIST_TYPE,
    SPACE_MARKER,
    NORMAL,
    UNKNOWN,
    UNUSED,
    USER_DEFINED,
    PieceModel,
    encode_pre_tokens,
    pre_tokens,
)
from halfstar.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

# Temporary arrays take about 30x the chunk size. Larger chunks would deduplicate words more effectively.
_CHUNK_BYTES = 2 * 2**20
_CHUNK_IDS = 2**20
_VERIFIED_BYTES = 2**16


def _build_normaliser(model: PieceModel) -> normalizers.Normalizer:
    steps = (
        [normalizers.Precompiled(model.character_map)] if model.character_map else []
    )
    if model.squeezes_spaces:
        steps += [
            normalizers.Replace(Regex(" {2,}"), " "),
            normalizers.Replace(Regex(r"\A | \z"), ""),
        ]
    if model.adds_prefix:
        steps.append(normalizers.Prepend(SPACE_MARKER))
    return normalizers.Sequence([*steps, normalizers.Replace(" ", SPACE_MARKER)])


def _derive_bpe_merges(model: PieceModel) -> list[tuple[str, str]]:
    """Return every pair of pieces that merges into another piece, ordered by descending score.

    SentencePiece breaks ties from the left, for example in runs of spaces. Sorting longer left pieces
    first has the same effect.
    """
    ids = model.ids(NORMAL)
    candidates = [(piece[:i], piece[i:]) for piece in ids for i in range(1, len(piece))]
    merges = [
        (left, right) for left, right in candidates if left in ids and right in ids
    ]
    return sorted(
        merges, key=lambda merge: (-model.scores[ids["".join(merge)]], -len(merge[0]))
    )


def _build_piece_splitter(pieces: Iterable[str]) -> pre_tokenizers.PreTokenizer:
    """Build a pre-tokenizer that splits ``pieces`` after their first character so input text cannot match them."""
    pattern = "|".join(
        f"{re.escape(piece[0])}(?={re.escape(piece[1:])})" for piece in pieces
    )
    return pre_tokenizers.Split(Regex(pattern), "merged_with_previous")


def build_tokenizer(model: PieceModel) -> Tokenizer:
    """Build the equivalent tokenizer. Raise ``ValueError`` for BPE models with user-defined or unused pieces."""
    ((unknown_token, unknown_id),) = model.ids(UNKNOWN).items()
    if model.algorithm == BPE:
        if model.ids(USER_DEFINED, UNUSED):
            raise ValueError(
                "user-defined and unused pieces cannot be expressed as BPE merges"
            )
        vocabulary = model.ids(NORMAL, UNKNOWN, CONTROL, BYTE)
        bpe_options = {
            "unk_token": unknown_token,
            "fuse_unk": True,
            "byte_fallback": model.byte_fallback,
        }
        tokenizer = Tokenizer(
            models.BPE(vocabulary, _derive_bpe_merges(model), **bpe_options)
        )
    else:
        tokenizer = Tokenizer(
            models.Unigram(
                list(zip(model.pieces, model.scores)), unknown_id, model.byte_fallback
            )
        )
        tokenizer.pre_tokenizer = _build_piece_splitter(
            model.ids(UNKNOWN, CONTROL, UNUSED, BYTE)
        )
    tokenizer.normalizer = _build_normaliser(model)
    decoder_steps = [
        decoders.ByteFallback(),
        decoders.Fuse(),
        decoders.Replace(SPACE_MARKER, " "),
    ]
    tokenizer.decoder = decoders.Sequence(
        [*decoder_steps, decoders.Strip(" ", int(model.adds_prefix), 0)]
    )
    return tokenizer


def _pack_ids(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack id lists into binary values so that Arrow can compare and deduplicate them."""
    return to_binary_array(ids.view(np.uint8), offsets * ids.itemsize)


class BatchCodec:
    """Encodes and decodes Arrow columns within one task."""

    def __init__(self, model: PieceModel, tokenizer_json: str, threads: int):
        os.environ.setdefault("RAYON_NUM_THREADS", str(threads))
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._native = model.native_encoder()
        self._by_word = model.splits_at_spaces()
        self._widths = model.widths()
        self._starts_word = np.array(
            [
                model.adds_prefix and piece.startswith(SPACE_MARKER)
                for piece in model.pieces
            ]
        )
        self._has_text = np.array(model.kinds) != CONTROL

    def _rebuilt(self, texts: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]

    def _ids(self, texts: pa.Array) -> pa.Array:
        if not self._by_word:
            return pa.array(self._rebuilt(texts.to_pylist()), ID_LIST_TYPE)
        words, offsets = pre_tokens(texts)
        words = words.dictionary_encode()
        ids = encode_pre_tokens(words.dictionary, self._rebuilt, self._widths).take(
            words.indices
        )
        return as_lists(ids.values, ids.offsets.to_numpy()[offsets])

    def _parity(self, texts: pa.Array, ids: pa.Array) -> np.ndarray:
        matches = np.zeros(len(texts), bool)
        for rows in slice_by_text_bytes(texts, _VERIFIED_BYTES):
            native_ids = pa.array(
                self._native(texts[rows].fill_null("").to_pylist()), ID_LIST_TYPE
            )
            matches[rows] = pc.equal(
                _pack_ids(*list_view(ids[rows])), _pack_ids(*list_view(native_ids))
            )
        return matches

    def encode(self, texts: pa.Array, verify: bool) -> pa.Array:
        """Return each text's ``token_ids`` and, if ``verify`` is set, their ``parity`` with sentencepiece's output."""
        ids = self._ids(texts)
        parity = (
            self._parity(texts, ids) if verify else pa.nulls(len(texts), pa.bool_())
        )
        return to_struct_array(token_ids=ids, parity=parity)

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids to text."""
        ids = pc.list_flatten(id_lists).fill_null(-1).to_numpy()
        lengths = pc.list_value_length(id_lists).fill_null(0).to_numpy()
        skipped = np.flatnonzero(
            (ids < 0)
            | (ids >= len(self._has_text))
            | ~self._has_text.take(ids, mode="clip")
        )
        list_offsets = np.cumulative_sum(lengths, include_initial=True)
        ids, list_offsets = np.delete(ids, skipped), list_offsets - np.searchsorted(
            skipped, list_offsets
        )

        is_word_start = np.append(self._starts_word[ids], True)
        is_word_start[list_offsets] = True
        word_starts = np.flatnonzero(is_word_start)
        words = _pack_ids(ids, word_starts).dictionary_encode()
        data, byte_offsets = byte_view(words.dictionary)
        flat_ids = tuple(data.view(ids.dtype).tolist())
        distinct_words = [
            flat_ids[start:stop]
            for start, stop in pairwise((byte_offsets // ids.itemsize).tolist())
        ]
        texts = pa.array(
            self._tokenizer.decode_batch(distinct_words, skip_special_tokens=False),
            pa.string(),
        )
        return pc.binary_join(
            as_lists(
                texts.take(words.indices), np.searchsorted(word_starts, list_offsets)
            ),
            " ",
        )

    def encode_and_check(self, texts: pa.Array) -> pa.Array:
        """Return each text's ``token_ids`` with the results of the ``parity`` and ``round_trip`` checks."""
        ids, parity = self.encode(texts, verify=True).flatten()
        return to_struct_array(
            token_ids=ids, parity=parity, round_trip=pc.equal(self.decode(ids), texts)
        )


def _chunk_slices(column: pa.Array) -> Iterator[slice]:
    if pa.types.is_list(column.type):
        return slice_by_size(
            pc.list_value_length(column).fill_null(0).to_numpy(), _CHUNK_IDS
        )
    return slice_by_text_bytes(column, _CHUNK_BYTES)


class SentencePieceCodec:
    """Builds column expressions that encode and decode with a SentencePiece model file on the driver.

    Each task processes its batches on ``threads`` threads; set ``spark.task.cpus`` to match.
    """

    def __init__(self, spark: SparkSession, model_path: str, threads: int = 2):
        model = PieceModel.read(model_path)
        self._settings = spark.sparkContext.broadcast(
            (vars(model), build_tokenizer(model).to_str(), threads)
        )

    def encode(self, column: str = "text", verify: bool = True) -> Column:
        """Return a struct of the full text's ``token_ids`` and ``parity``: whether sentencepiece gives the same ids.

        BOS and EOS tokens are not added, and their literal strings are encoded as ordinary text. Null and
        empty texts produce no ids. If ``verify`` is false, ``parity`` is null.
        """
        encode_udf = self._udf(
            lambda codec, texts: codec.encode(texts, verify),
            "token_ids array<int>, parity boolean",
        )
        return encode_udf(to_valid_utf8(column))

    def decode(self, token_ids: Column) -> Column:
        """Decode ids to text, skipping control, null and out-of-vocabulary ids. A null list gives an empty string."""
        return self._udf(BatchCodec.decode, "string")(token_ids.cast("array<int>"))

    def encode_and_check(self, column: str = "text") -> Column:
        """Like ``encode``, with an extra ``round_trip`` field: whether decoding reproduces the original text.

        The round trip fails if normalisation changes the text, or if the text contains the space marker itself.
        """
        schema = "token_ids array<int>, parity boolean, round_trip boolean"
        return self._udf(BatchCodec.encode_and_check, schema)(to_valid_utf8(column))

    def _udf(
        self, transform: Callable[[BatchCodec, pa.Array], pa.Array], schema: str
    ) -> Callable[[Column], Column]:
        broadcast_settings = self._settings

        @arrow_udf(schema)
        def piece_codec(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            model_fields, tokenizer_json, threads = broadcast_settings.value
            codec = BatchCodec(PieceModel(**model_fields), tokenizer_json, threads)
            for batch in batches:
                yield from (
                    transform(codec, batch[rows]) for rows in _chunk_slices(batch)
                )
                release_memory()

        return piece_codec
