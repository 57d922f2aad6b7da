"""Tests for token alignment, against a reference that encodes each full text with both tokenizer libraries."""

import hashlib
import random
from collections import Counter, defaultdict
from functools import cache
from itertools import accumulate

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from halfstar.llm.alignment import TokenAligner, parse_group_ids
from halfstar.llm.queries import token_alignment
from halfstar.llm.tables import BYTE_LEVEL_TOKENIZER_FILE, get_tokenizer_path
from halfstar.llm.tokenizer_pair import load_tokenizers
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    read_table_rows,
    add_conflicting_columns,
)
from tests.support import physical_plan, rows_of


@pytest.fixture(scope="module")
def aligner(spark):
    return TokenAligner(
        spark, get_tokenizer_path(BYTE_LEVEL_TOKENIZER_FILE), get_tokenizer_path()
    )


@cache
def libraries():
    byte_level = Tokenizer.from_file(get_tokenizer_path(BYTE_LEVEL_TOKENIZER_FILE))
    byte_level.encode_special_tokens = True
    return byte_level, SentencePieceProcessor(model_file=get_tokenizer_path())


@cache
def piece_bytes(id_):
    sp_model = libraries()[1]
    piece = sp_model.id_to_piece(id_)
    return (
        bytes([int(piece[1:-1], 16)])
        if sp_model.is_byte(id_)
        else piece.replace("▁", " ").encode()
    )


def parse_groups(text):
    byte_level, sp_model = libraries()
    b_ids = sp_model.encode(text or "")
    if not text or b"".join(map(piece_bytes, b_ids)) != f" {text}".encode():
        return []
    encoded = byte_level.encode(f" {text}", add_special_tokens=False)
    a_ends = dict(zip(accumulate(map(len, encoded.tokens)), encoded.ids))
    b_ends = dict(zip(accumulate(len(piece_bytes(id_)) for id_ in b_ids), b_ids))
    groups = [([], [])]
    for end in sorted(a_ends | b_ends):
        for ids, ends in zip(groups[-1], (a_ends, b_ends)):
            ids += [ends[end]] if end in ends else []
        if end in a_ends and end in b_ends:
            groups.append(([], []))
    return groups[:-1]


def brute_force(rows):
    aligned = [(doc_id, parse_groups(text)) for doc_id, text in rows]
    counts = Counter((a[-1], b[-1]) for _, groups in aligned for a, b in groups)
    max_counts = defaultdict(int)
    for (_, b_id), n in counts.items():
        max_counts[b_id] = max(max_counts[b_id], n)
    return sorted(
        (
            doc_id,
            sum(len(a) for a, _ in groups),
            sum(len(b) for _, b in groups),
            len(groups),
            sum(counts[a[-1], b[-1]] == max_counts[b[-1]] for a, b in groups),
            sum(counts[a[-1], b[-1]] for a, b in groups),
            ";".join(
                "|".join(",".join(map(str, ids)) for ids in group) for group in groups
            ),
        )
        for doc_id, groups in aligned
    )


def test_token_alignment_query_matches_reference(spark, small_data):
    expected = [
        (*row[:4], *row[3:6], row[6] and hashlib.sha256(row[6].encode()).hexdigest())
        for row in brute_force(
            read_table_rows(small_data, "documents", "doc_id", "text")
        )
    ]
    assert rows_of(token_alignment(spark, small_data)) == expected


def test_aligns_edge_case_texts_duplicate_rows_and_unicode_whitespace(spark, aligner):
    # Synthetic data: random strings built from fragments that affect token boundaries.
    fragments = [
        *"   \n\t\r\x0b\x1c\x85\xa0\u2003\u2028\u3000\u180e\ufeffaé.'7\0🙂",
        "'s",
        "the",
        "<|endoftext|>",
        "</s>",
    ]
    rng = random.Random(3)
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=rng.randint(1, 14))) for _ in range(3000)),
    ]
    rows = [*enumerate(texts), (3, "a "), (3, "a ")]
    docs = add_conflicting_columns(
        documents(spark, rows), ["groups", "n_a", "a_id", "slice"]
    )
    assert rows_of(aligner.align(docs)) == brute_force(rows)


def test_aligns_texts_longer_than_chunk_size_when_cache_is_full(
    spark, aligner, monkeypatch
):
    monkeypatch.setattr("halfstar.llm.alignment._CHUNK_BYTES", 1000)
    monkeypatch.setattr("halfstar.llm.tokenizer_pair._REMEMBERED_BYTES", 100_000)
    rows = [
        (0, random_text(1, 200)),
        (1, " ".join([random_text(1, 3000)] * 9)),
        (2, random_text(1, 500) + " " + "x" * 50_000),
    ]
    assert rows_of(aligner.align(documents(spark, rows).coalesce(1))) == brute_force(
        rows
    )


def test_tasks_emit_pair_rows_only_for_multi_token_groups(spark, aligner):
    text = "the cat and the dog in 1999"
    partial_counts = aligner.tallies(
        documents(spark, [(1, text)] * 5).coalesce(1)
    ).collect()
    multi_token_counts = {
        (a[-1], b[-1]): 5 for a, b in parse_groups(text) if len(a) + len(b) > 2
    }
    assert (
        multi_token_counts
        and {(row.a_id, row.b_id): row.n for row in partial_counts if row.slice is None}
        == multi_token_counts
    )
    assert sum(sum(row.slice or []) for row in partial_counts) == 5 * (
        len(parse_groups(text)) - len(multi_token_counts)
    )


def test_scores_new_texts_against_precomputed_counts_without_shuffle(spark, aligner):
    counts = aligner.link_counts(documents(spark, [(1, "the the cat")]))
    aligned = aligner.align(
        documents(spark, [(None, "the unheard 1999"), (2, None)]), counts
    )
    assert "Exchange" not in physical_plan(aligned)
    assert rows_of(
        aligned.select("doc_id", "n_best", "count_sum", parse_group_ids("groups"))
    ) == [
        (None, 1, 2, parse_groups("the unheard 1999")),
        (2, 0, 0, []),
    ]


def test_empty_input_and_invalid_utf8_produce_no_tokens(spark, aligner):
    assert aligner.align(documents(spark, [])).count() == 0
    invalid = spark.sql("SELECT 1 AS doc_id, CAST(X'61FF' AS STRING) AS text")
    assert rows_of(aligner.align(invalid)) == [(1, 0, 0, 0, 0, 0, "")]


def test_maps_byte_identical_tokens_and_rejects_lossy_tokenizers():
    tokenizer_pair = load_tokenizers(
        get_tokenizer_path(BYTE_LEVEL_TOKENIZER_FILE), get_tokenizer_path()
    )
    a_bytes = tokenizer_pair.a_bytes.to_pylist()
    b_bytes = {id_: piece_bytes(id_) for id_ in range(3, len(tokenizer_pair.b_bytes))}
    b_vocab = set(b_bytes.values())
    assert [b_bytes.get(b_id) for b_id in tokenizer_pair.twins] == [
        token if token in b_vocab else None for token in a_bytes
    ]
    with pytest.raises(ValueError, match="lossless"):
        load_tokenizers(get_tokenizer_path("word_bpe_49k.json"), get_tokenizer_path())
