"""Tests for spelling variant grouping against a brute-force pairwise comparison. All words are synthetic."""

import random
from collections import Counter
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, lit, sequence

from halfstar.llm import spelling
from halfstar.llm.edit_scan import SortedLists
from halfstar.llm.spelling import partition_into_blocks, group_variants, extract_words
from halfstar.sources.tables import create_small_table
from tests.llm.support import EDGE_CASE_TEXTS, documents, add_conflicting_columns
from tests.support import rows_of


def is_one_edit_apart(left, right):
    shorter, longer = sorted((left, right), key=len)
    if len(shorter) == len(longer):
        return sum(a != b for a, b in zip(shorter, longer)) == 1
    mismatch_index = next(
        (i for i, (a, b) in enumerate(zip(shorter, longer)) if a != b), len(shorter)
    )
    return shorter[mismatch_index:] == longer[mismatch_index + 1 :]


def brute_force(counts, ratio=10):
    neighbours = {
        word: [other for other in counts if is_one_edit_apart(word, other)]
        for word in counts
    }
    top_neighbours = {
        word: min(others, key=lambda other: (-counts[other], other))
        for word, others in neighbours.items()
        if others
    }
    parents = {
        word: neighbour
        for word, neighbour in top_neighbours.items()
        if counts[neighbour] >= ratio * counts[word]
    }

    def find_root(word):
        return find_root(parents[word]) if word in parents else word

    return sorted(
        (
            w,
            parents.get(w),
            find_root(w),
            n,
            len(neighbours[w]),
            counts.get(parents.get(w)),
        )
        for w, n in counts.items()
    )


def explode_word_counts(spark, counts):
    df = create_small_table(spark, counts.items(), "word string, n int")
    return df.select("word", explode(sequence(lit(1), "n")).alias("n"))


def sets_of_two_lengths(shorter):
    return st.lists(
        st.sets(st.text("ab\0é🙂", min_size=shorter, max_size=shorter + 1), min_size=1)
    )


@settings(deadline=None, suppress_health_check=[HealthCheck.too_slow])
@given(st.integers(0, 5).flatmap(sets_of_two_lengths))
def test_near_pairs_match_brute_force_within_each_list(string_sets):
    rows = [
        (list_id, text, len(text) == min(map(len, texts)))
        for list_id, texts in enumerate(string_sets)
        for text in sorted(texts)
    ]
    is_list_start = np.array(
        [i == 0 or row[0] != rows[i - 1][0] for i, row in enumerate(rows)], bool
    )
    query_indices = np.flatnonzero([row[2] for row in rows])
    sorted_lists = SortedLists(
        pa.array([row[1] for row in rows], pa.string()), is_list_start
    )
    actual = sorted(
        pair for batch in sorted_lists.near_pairs(query_indices) for pair in zip(*batch)
    )
    candidate_pairs = product(query_indices, range(len(rows)))
    assert actual == [
        (i, j)
        for i, j in candidate_pairs
        if rows[i][0] == rows[j][0] and is_one_edit_apart(rows[i][1], rows[j][1])
    ]


@pytest.mark.parametrize("block_words", [3, 4096])
def test_dense_vocabulary_grouping_is_independent_of_block_size(spark, block_words):
    rng = random.Random(1)
    words = {"".join(rng.choices("aéb", k=rng.randint(0, 8))) for _ in range(900)}
    counts = {word: rng.choice([1, 1, 2, 2, 3, 6, 20, 60]) for word in sorted(words)}
    variants_df = group_variants(
        explode_word_counts(spark, counts),
        min_length=0,
        min_count=1,
        ratio=3,
        block_words=block_words,
    )
    assert rows_of(variants_df) == brute_force(counts, ratio=3)


def test_resolves_roots_transitively_and_breaks_ties_lexicographically(spark):
    counts = {
        "aaaaaaa": 2,
        "aaaaaab": 20,
        "aaaaabb": 200,
        "aaaabbb": 2000,
        "aaabbbb": 20_000,
        "aabbbbb": 200_000,
    }
    counts |= {"colours": 2, "colourz": 20, "colouré": 20, "flavour": 3, "flavours": 29}
    actual = rows_of(
        group_variants(
            explode_word_counts(spark, counts | {"aaaaaa": 900, "aaaaaac": 1, None: 5})
        )
    )
    assert actual == brute_force(counts)
    assert ("aaaaaaa", "aaaaaab", "aabbbbb", 2, 1, 20) in actual and (
        "colours",
        "colourz",
        "colourz",
        2,
        2,
        20,
    ) in actual


def test_block_size_is_bounded_when_words_share_prefix_and_suffix(spark, no_broadcast):
    words = [
        (f"inter{''.join(middle)}ationally", 2)
        for middle in product("abcdefg", repeat=4)
    ]
    blocks_df = partition_into_blocks(
        create_small_table(spark, words, "word string, n bigint"), block_words=100
    )
    assert blocks_df.groupBy("block").count().agg(F.max("count")).first()[0] <= 100


def test_rebatching_splits_at_block_boundaries(monkeypatch):
    monkeypatch.setattr(spelling, "_SCANNED_BYTES", 1)
    batches = [
        pa.record_batch({"block": list(blocks)})
        for blocks in ("aa", "aa", "abb", "bc", "d")
    ]
    assert [
        "".join(batch["block"].to_pylist())
        for batch in spelling._rebatch_by_block(iter(batches))
    ] == [
        "aaaaa",
        "bbb",
        "c",
        "d",
    ]


def test_handles_edge_case_documents_and_very_long_words(spark):
    long_word = "ab" * 3000
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ÉCOLIERS×écoliers, Écoliers ÉCOLIERS écoliers1écoliers",
        f"{long_word} " * 20,
    ]
    texts += [f"{long_word}c {long_word[1:]}"] * 2
    docs = add_conflicting_columns(
        documents(spark, [(None, text) for text in texts]), ["run", "n", "block"]
    )
    counts = Counter(
        {
            "a" * 300: 2,
            "Écoliers": 2,
            "écoliers": 2,
            long_word: 20,
            f"{long_word}c": 2,
            long_word[1:]: 2,
        }
    )
    assert rows_of(group_variants(extract_words(docs))) == brute_force(counts)


def test_empty_input_returns_no_rows_and_ratio_must_exceed_one(spark):
    words_df = extract_words(documents(spark, []))
    assert group_variants(words_df).count() == 0
    with pytest.raises(ValueError, match="ratio"):
        group_variants(words_df, ratio=1)
