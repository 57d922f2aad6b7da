"""Tests for suffix arrays and benchmark decontamination against brute-force reference implementations."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from halfstar.llm import decontamination, queries, queries_sql
from halfstar.llm.decontamination import Benchmark
from halfstar.llm.suffix_array import compute_match_lengths, build_suffix_array
from halfstar.llm.window_sieve import WindowHashFilter
from halfstar.llm.words import mix64
from halfstar.sources.tables import create_small_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    random_words,
    random_text,
    run_reference_sql,
    add_conflicting_columns,
    split_words,
)
from tests.support import assert_same_rows, physical_plan, rows_of

ITEMS_SCHEMA = "item_id bigint, text string"


def _expected_overlap(
    doc_id: int | None, text: str | None, items: list[tuple]
) -> tuple:
    words = split_words(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item in items:
        item = split_words(item)
        width = min(13, len(item))
        windows = {tuple(item[i : i + width]) for i in range(len(item) - width + 1)} - {
            ()
        }
        starts = [
            i for i in range(len(words)) if tuple(words[i : i + width]) in windows
        ]
        hit_positions.update(pos for i in starts for pos in range(i, i + width))
        matched_ids.update([str(item_id)] if starts and item_id is not None else [])
    return (
        doc_id,
        len(words),
        len(hit_positions),
        sorted(matched_ids),
        bool(hit_positions) and 20 * len(hit_positions) >= len(words),
    )


def _random_repetitive_text(rng: random.Random, max_words: int) -> str:
    return " ".join(
        rng.choices(["a", "A,", "b"], k=rng.randint(max_words // 2, max_words))
    )


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(0, 2), max_size=40),
    st.integers(1, 8),
    st.sampled_from([3, 2**40]),
)
def test_suffix_array_sorts_all_suffixes(pattern, n_repeats, sentinel):
    symbols = [*pattern * n_repeats, sentinel]
    assert build_suffix_array(np.array(symbols)).tolist() == sorted(
        range(len(symbols)), key=lambda start: symbols[start:]
    )


@pytest.mark.parametrize(
    ("shard_bytes", "block_bytes"),
    [(2**21, 2**23), (700, 400)],
    ids=["whole", "in pieces"],
)
def test_overlaps_match_brute_force(spark, monkeypatch, shard_bytes, block_bytes):
    monkeypatch.setattr(decontamination, "SHARD_BYTES", shard_bytes)
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", block_bytes)
    rng = random.Random(0)
    question = random_words(0, 30)
    items = [
        (2, " ".join(question)),
        (10, " ".join(question[5:])),
        (3, "Two spaces"),
        (3, "Two spaces"),
        (4, "1234567890"),
    ]
    items += [
        (None, "no id"),
        (5, None),
        (6, "?!"),
        *((n, _random_repetitive_text(rng, 30)) for n in range(20, 24)),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        " ".join(question[:12]),
        " ".join(question[12:24]),
        "-".join(question[3:20]),
        "it has no id",
    ]
    texts += [
        f"{random_text(1, n_padding)} {' '.join(question[:13])}"
        for n_padding in (247, 248, 30_000)
    ]
    rows = [
        (None, "two spaces"),
        (-1, "no id"),
        (-1, "no id"),
        *enumerate(texts + [_random_repetitive_text(rng, 80) for _ in range(30)]),
    ]
    docs = add_conflicting_columns(
        documents(spark, rows), ["doc", "spans", "contaminated"]
    )

    benchmark = Benchmark(create_small_table(spark, items, ITEMS_SCHEMA))
    expected = [_expected_overlap(*row, items) for row in rows]
    assert rows_of(benchmark.overlaps(docs).drop("spans")) == expected
    clean_df = benchmark.remove(docs)
    assert clean_df.columns == docs.columns
    assert [row[:2] for row in rows_of(clean_df)] == [
        row for row, overlap in zip(rows, expected) if not overlap[-1]
    ]


def test_finds_longest_matches_across_shards(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "SHARD_BYTES", 200)
    rng = random.Random(1)
    rows = [(-n, _random_repetitive_text(rng, 30)) for n in range(20)]
    items = [(n, _random_repetitive_text(rng, 20)) for n in range(8)]
    expected = []
    for item_id, item in items:
        item = split_words(item)
        neg_length, item_offset, doc_id, doc_offset = min(
            (start - end, start, doc_id, pos)
            for doc_id, words in ((doc_id, split_words(text)) for doc_id, text in rows)
            for start in range(len(item))
            for end in range(start + 1, len(item) + 1)
            for pos in range(len(words))
            if words[pos : pos + end - start] == item[start:end]
        )
        expected.append((str(item_id), -neg_length, item_offset, doc_id, doc_offset))
    benchmark = Benchmark(
        create_small_table(spark, [*items, (9, "unheard of")], ITEMS_SCHEMA)
    )
    assert (
        rows_of(
            benchmark.longest_matches(
                documents(spark, [*rows, (1, random_text(0, 100)), (2, None)])
            )
        )
        == expected
    )


def test_searches_multiple_blocks_in_one_scan_without_collecting_to_driver(
    spark, monkeypatch
):
    def fail_on_collect(*_):
        raise AssertionError("the items left the executors")

    monkeypatch.setattr(decontamination, "BLOCK_BYTES", 300)
    rows = [(n, random_text(n, 15)) for n in range(10)]
    items = create_small_table(spark, rows, ITEMS_SCHEMA)
    docs = documents(spark, rows)
    with monkeypatch.context() as patch:
        patch.setattr(type(items), "toArrow", fail_on_collect)
        patch.setattr(type(spark.sparkContext), "broadcast", fail_on_collect)
        benchmark = Benchmark(items)
    overlaps_df = benchmark.overlaps(docs)
    longest_df = benchmark.longest_matches(docs)
    assert (
        overlaps_df._jdf.queryExecution().optimizedPlan().toString().count("MapInArrow")
        == 1
    )
    assert rows_of(overlaps_df.drop("spans")) == [
        _expected_overlap(*row, rows) for row in rows
    ]
    assert rows_of(longest_df) == [(str(n), 15, 0, n, 0) for n in range(10)]


def _match_length_at(words: list, pos: int, item: list) -> int:
    """Return the length of the longest prefix of ``words[pos:]`` that occurs contiguously in ``item``."""
    ngrams = {
        tuple(item[start:end])
        for start in range(len(item))
        for end in range(start + 1, len(item) + 1)
    }
    return sum(
        tuple(words[pos:end]) in ngrams for end in range(pos + 1, len(words) + 1)
    )


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(-1, 1), max_size=30), st.lists(st.integers(-1, 1), max_size=30)
)
def test_match_lengths_match_brute_force(text, pattern):
    masked_pattern = [symbol if symbol >= 0 else None for symbol in pattern]
    expected = [_match_length_at(text, pos, masked_pattern) for pos in range(len(text))]
    assert (
        compute_match_lengths(
            np.array(text, np.int64), np.array(pattern, np.int64)
        ).tolist()
        == expected
    )


@settings(deadline=None, database=None)
@given(
    st.lists(st.lists(st.integers(1, 3), max_size=7), max_size=8),
    st.lists(st.integers(1, 3), max_size=20),
)
def test_window_hash_filter_returns_only_items_sharing_a_window_with_text(items, text):
    counts = np.array([len(item) for item in items], np.int64)
    words = np.array(sum(items, []), np.uint64)
    expected = [
        item_index
        for item_index, item in enumerate(items)
        if item
        and any(
            _match_length_at(text, pos, item) >= min(4, len(item))
            for pos in range(len(text))
        )
    ]
    assert (
        WindowHashFilter(mix64(words), counts, 4)
        .candidates(mix64(np.array(text, np.uint64)))
        .tolist()
        == expected
    )


def test_longest_match_per_document_matches_brute_force(spark, monkeypatch):
    for name, size in {
        "SHARD_BYTES": 300,
        "BLOCK_BYTES": 200,
        "PASS_BYTES": 900,
    }.items():
        monkeypatch.setattr(decontamination, name, size)
    rng = random.Random(2)
    items = [
        *enumerate(_random_repetitive_text(rng, 30) for _ in range(8)),
        (8, "b b b b"),
        (9, "two spaces"),
    ]
    rows = list(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                f"x {items[0][1]} y {items[0][1]}",
                *(_random_repetitive_text(rng, 60) for _ in range(30)),
            ]
        )
    )
    tokenized_items = [split_words(item) for _, item in items]
    expected = []
    for doc_id, words in ((doc_id, split_words(text)) for doc_id, text in rows):
        matches = [
            (_match_length_at(words, pos, item), pos, item)
            for pos in range(len(words))
            for item in tokenized_items
        ]
        neg_length, start = min(
            ((-n, pos) for n, pos, item in matches if n >= min(13, len(item))),
            default=(0, None),
        )
        expected.append((doc_id, -neg_length, start))
    result = Benchmark(create_small_table(spark, items, ITEMS_SCHEMA)).overlaps(
        documents(spark, rows), longest=True
    )
    assert (
        rows_of(result.select("doc_id", "longest_words", "longest_start")) == expected
    )


def test_long_and_periodic_matches_are_not_truncated(spark):
    items = [(1, "la " * 60_000), (2, random_text(0, 50_000))]
    rows = [(1, "one two " + "la " * 90_000), (2, f"one {items[1][1]} end")]
    result = Benchmark(create_small_table(spark, items, ITEMS_SCHEMA)).overlaps(
        documents(spark, rows), longest=True
    )
    expected = [(1, 90_000, 60_000, 2), (2, 50_000, 50_000, 1)]
    assert (
        rows_of(result.select("doc_id", "n_hit", "longest_words", "longest_start"))
        == expected
    )


def test_handles_empty_tables(spark):
    no_items, one_item = (
        Benchmark(create_small_table(spark, rows, ITEMS_SCHEMA))
        for rows in ([], [(1, "word")])
    )
    assert rows_of(no_items.overlaps(documents(spark, [(1, "word")]))) == [
        (1, 1, 0, [], [], False)
    ]
    assert one_item.overlaps(documents(spark, [])).collect() == []


def test_query_matches_reference_sql_without_shuffle(spark, small_data):
    result = queries.benchmark_overlap(spark, small_data)
    assert_same_rows(
        result, run_reference_sql(small_data, queries_sql.BENCHMARK_OVERLAP)
    )
    assert (
        "Exchange" not in physical_plan(result)
        and not result.filter("contaminated").isEmpty()
    )
