"""Tests for token encoding, decoding and counting, using the sentencepiece library as the reference."""

import struct
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from halfstar.llm import piece_codec, queries
from halfstar.llm.piece_codec import BatchCodec, SentencePieceCodec, build_tokenizer
from halfstar.llm.piece_model import (
    BPE,
    BYTE,
    CONTROL,
    ID_LIST_TYPE,
    NORMAL,
    UNIGRAM,
    UNKNOWN,
    PieceModel,
)
from halfstar.llm.tables import get_tokenizer_path
from halfstar.llm.token_counts import (
    TokenCounter,
    count_tokens,
    find_single_token_words,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    read_table_rows,
    add_conflicting_columns,
)
from tests.support import physical_plan, rows_of

TEXTS = st.lists(
    st.text(max_size=40) | st.text("aat  he▁.\r\né<s>", max_size=80),
    min_size=1,
    max_size=8,
)


def _encode_protobuf_field(field_number: int, value: int | bytes) -> bytes:
    def encode_varint(n: int) -> bytes:
        return bytes([n]) if n < 128 else bytes([n & 127 | 128]) + encode_varint(n >> 7)

    if isinstance(value, int):
        return encode_varint(8 * field_number) + encode_varint(value)
    return encode_varint(8 * field_number + 2) + encode_varint(len(value)) + value


def _write_model(
    path: Path,
    algorithm: int,
    scores: dict[str, float],
    normaliser_spec: bytes = _encode_protobuf_field(4, 0),
) -> str:
    """Write a minimal SentencePiece model with a synthetic vocabulary and return its path."""
    entries = [("<unk>", 0, UNKNOWN), ("<s>", 0, CONTROL), ("</s>", 0, CONTROL)]
    entries += [(f"<0x{byte:02X}>", 0, BYTE) for byte in range(256)] + [
        (*entry, NORMAL) for entry in scores.items()
    ]
    pieces = [
        _encode_protobuf_field(1, text.encode())
        + b"\x15"
        + struct.pack("<f", score)
        + _encode_protobuf_field(3, piece_type)
        for text, score, piece_type in entries
    ]
    trainer_spec = _encode_protobuf_field(3, algorithm) + _encode_protobuf_field(35, 1)
    path.write_bytes(
        b"".join(_encode_protobuf_field(1, piece) for piece in pieces)
        + _encode_protobuf_field(2, trainer_spec)
        + _encode_protobuf_field(3, normaliser_spec)
    )
    return str(path)


def _build_codec(model: PieceModel) -> BatchCodec:
    return BatchCodec(model, build_tokenizer(model).to_str(), threads=2)


@pytest.fixture(scope="module")
def model() -> PieceModel:
    return PieceModel.read(get_tokenizer_path())


@pytest.fixture(scope="module")
def native() -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=get_tokenizer_path())


@pytest.fixture(scope="module")
def codec(model) -> BatchCodec:
    return _build_codec(model)


@pytest.fixture(scope="module")
def counter(model) -> TokenCounter:
    return TokenCounter(model, find_single_token_words(model))


@settings(deadline=None, database=None, max_examples=300)
@given(TEXTS)
def test_encode_decode_and_count_match_sentencepiece(native, codec, counter, texts):
    expected = native.encode(texts)
    ids, parity = codec.encode(pa.array(texts), verify=True).flatten()
    assert ids.to_pylist() == expected and all(parity.to_pylist())
    assert codec.decode(ids).to_pylist() == [
        native.decode(token_ids) for token_ids in expected
    ]
    assert counter.count(pa.array(texts)).to_pylist() == list(map(len, expected))


def test_tie_breaking_on_repeated_characters_matches_sentencepiece(native, codec):
    runs = [character * length for character in " a-.=*\r" for length in range(70)]
    texts = [
        prefix + run + suffix
        for run in runs
        for prefix in ("", "x")
        for suffix in ("", "the")
    ]
    assert codec.encode(pa.array(texts), verify=False).field(
        "token_ids"
    ).to_pylist() == native.encode(texts)


def test_decode_skips_control_null_and_out_of_range_ids(native, codec):
    ids = native.encode("to be")
    id_lists = pa.array(
        [[1, ids[0], -5, None, 99_999, ids[1], 2], None, []], ID_LIST_TYPE
    )
    assert codec.decode(id_lists).to_pylist() == ["to be", "", ""]


def test_parity_is_false_only_for_incorrectly_tokenized_texts(tmp_path):
    char_scores = dict.fromkeys("▁abc", -9.0)
    correct_model = PieceModel.read(
        _write_model(tmp_path / "right", BPE, {"ab": -1.0, "bc": -2.0, **char_scores})
    )
    wrong_model = PieceModel.read(
        _write_model(tmp_path / "wrong", BPE, {"ab": -2.0, "bc": -1.0, **char_scores})
    )
    mismatched_codec = BatchCodec(
        correct_model, build_tokenizer(wrong_model).to_str(), threads=2
    )
    assert mismatched_codec.encode(pa.array(["ab bc", "c abc"]), verify=True).field(
        "parity"
    ).to_pylist() == [True, False]


def test_parity_is_false_when_pre_tokenization_is_incorrect(native, codec, monkeypatch):
    original_pre_tokens = piece_codec.pre_tokens
    monkeypatch.setattr(
        piece_codec,
        "pre_tokens",
        lambda texts: original_pre_tokens(pc.replace_substring(texts, "  ", " ")),
    )
    texts = ["to be", "or  not"]
    ids, parity = codec.encode(pa.array(texts), verify=True).flatten()
    assert [
        actual == expected
        for actual, expected in zip(ids.to_pylist(), native.encode(texts))
    ] == [True, False]
    assert parity.to_pylist() == [True, False]


@pytest.mark.parametrize("normalising", [False, True])
def test_rebuilds_unigram_scores_and_normaliser(tmp_path, normalising):
    scores = {
        "▁ab": -3.1,
        "abc": -2.3,
        "c▁a": -0.7,
        "bc": -1.9,
        **dict.fromkeys("▁abc<s>", -4.0),
    }
    normaliser_spec = (
        SentencePieceNormalizer(rule_name="nmt_nfkc").serialized_normalizer_spec()
        if normalising
        else b""
    )
    normaliser_spec += (
        _encode_protobuf_field(3, 1)
        + _encode_protobuf_field(4, int(normalising))
        + _encode_protobuf_field(5, 1)
    )
    path = _write_model(tmp_path / "unigram", UNIGRAM, scores, normaliser_spec)
    model = PieceModel.read(path)
    texts = ["", "  ", " abc  abc ab\tbc ", "ａｂｃ ﬁ é", "<s> a</s> <0x41> <unk>"]
    expected = SentencePieceProcessor(model_file=path).encode(texts)
    assert _build_codec(model).encode(pa.array(texts), verify=True).to_pylist() == [
        {"token_ids": ids, "parity": True} for ids in expected
    ]
    assert TokenCounter(model, find_single_token_words(model)).count(
        pa.array(texts)
    ).to_pylist() == list(map(len, expected))


def test_single_token_words_exclude_pieces_unreachable_by_bpe_merges(tmp_path):
    model = PieceModel.read(
        _write_model(
            tmp_path / "bpe",
            BPE,
            {"▁a": -1.0, "▁bc": -2.0, **dict.fromkeys("▁abc", -9.0)},
        )
    )
    assert find_single_token_words(model) == [" a"]
    assert TokenCounter(model, find_single_token_words(model)).count(
        pa.array(["a bc"])
    ).to_pylist() == [4]


def test_rejects_non_sentencepiece_files():
    with pytest.raises(ValueError, match="is not a"):
        PieceModel.read(get_tokenizer_path("byte_bpe_50k.json"))


def test_encodes_decodes_and_counts_edge_case_rows(spark, native):
    rows = [
        (None, "no id"),
        (0, None),
        *enumerate([*EDGE_CASE_TEXTS, random_text(0, 60_000)]),
    ]
    docs = add_conflicting_columns(
        documents(spark, rows), ["n_tokens", "token_ids", "n_bytes"]
    )
    expected = [
        (doc_id, text or "", native.encode(text or "")) for doc_id, text in rows
    ]

    codec = SentencePieceCodec(spark, get_tokenizer_path())
    encoded_df = docs.select("doc_id", codec.encode()["token_ids"].alias("ids"))
    decoded_df = encoded_df.withColumn("restored", codec.decode(col("ids")))
    assert rows_of(decoded_df) == [
        (doc_id, ids, text.replace("▁", " ")) for doc_id, text, ids in expected
    ]
    assert rows_of(count_tokens(docs, get_tokenizer_path())) == [
        (doc_id, len(text.encode()), len(ids), len(ids) > 4096)
        for doc_id, text, ids in expected
    ]


def test_empty_input_returns_no_rows(spark):
    assert (
        documents(spark, [])
        .select(SentencePieceCodec(spark, get_tokenizer_path()).encode())
        .collect()
        == []
    )
    assert count_tokens(documents(spark, []), get_tokenizer_path()).collect() == []


def test_queries_match_sentencepiece_without_a_shuffle(spark, native, small_data):
    expected = sorted(
        (doc_id, native.encode(text))
        for doc_id, text in read_table_rows(small_data, "documents", "doc_id", "text")
    )
    encoded_df = queries.encoded_documents(spark, small_data)
    counts_df = queries.document_token_counts(spark, small_data)
    assert rows_of(encoded_df) == [
        (doc_id, len(ids), ids, True, True) for doc_id, ids in expected
    ]
    assert rows_of(counts_df.select("doc_id", "n_tokens")) == [
        (doc_id, len(ids)) for doc_id, ids in expected
    ]
    assert "Exchange" not in physical_plan(encoded_df) + physical_plan(counts_df)
