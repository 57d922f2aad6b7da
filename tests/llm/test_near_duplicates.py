"""Tests for min-max hash signatures, and for near-duplicate grouping against an all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from halfstar.llm import near_duplicates, queries, queries_sql
from halfstar.llm.minhash import Banding, hash_shingles
from halfstar.llm.near_duplicates import NearDuplicateDetector
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    random_words,
    random_text,
    run_reference_sql,
    add_conflicting_columns,
    split_words,
)
from tests.support import assert_same_rows, rows_of


def _shingles(text: str | None) -> set[tuple[str, ...]]:
    words = split_words(text, r"[^\x20\x09-\x0D]+")
    return {
        tuple(words[i : i + 5]) for i in range(max(len(words) - 4, min(len(words), 1)))
    }


def _brute_force(rows: list[tuple], threshold_pct: int) -> list[tuple]:
    shingles = {doc_id: _shingles(text) for doc_id, text in rows}
    group_ids = {doc_id: doc_id for doc_id in shingles}
    for left, right in combinations(shingles, 2):
        if shingles[left] and 100 * len(
            shingles[left] & shingles[right]
        ) >= threshold_pct * len(shingles[left] | shingles[right]):
            low, high = sorted((group_ids[left], group_ids[right]))
            group_ids = {
                doc_id: low if label == high else label
                for doc_id, label in group_ids.items()
            }
    return sorted(
        (doc_id, len(shingles[doc_id]), label, doc_id == label)
        for doc_id, label in group_ids.items()
    )


def _apply_edits(words: list[str], seed: int, n_edits: int) -> str:
    positions = random.Random(seed).sample(range(len(words)), n_edits)
    return " ".join(
        f"edit{seed}x{pos}" if pos in positions else word
        for pos, word in enumerate(words)
    )


def _adversarial_texts() -> list[str | None]:
    """Return chains and clusters near the similarity threshold, shared boilerplate, many duplicates and edge cases."""
    chain_words = random_words(1, 400)
    cluster_words = random_words(2, 110)
    long_words = random_words(3, 20_000)
    texts = [" ".join(chain_words[start : start + 120]) for start in range(0, 280, 8)]
    texts += [_apply_edits(cluster_words, seed, 1 + seed % 2) for seed in range(80)]
    texts += [
        f"{random_text(4, 100)} {random_text(100 + seed, 12 + seed)}"
        for seed in range(30)
    ]
    texts += [
        random_text(5, 30),
        random_text(5, 30)
        .upper()
        .replace("SS", "ß")
        .replace("É", "é")
        .replace(" ", "\t\n"),
    ] * 40
    return [
        *texts,
        _apply_edits(long_words, 0, 0),
        _apply_edits(long_words, 1, 100),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "A b",
        "a B",
        "a b c",
        "É",
        "é",
    ]


def test_min_and_max_hashes_are_unbiased_jaccard_estimators():
    texts = [
        " ".join(random_words(seed, 154)[part])
        for seed in range(60)
        for part in (slice(104), slice(50, None))
    ]
    signatures = Banding(bands=40, rows=5).signatures(
        *hash_shingles(pa.array(texts), 5)
    )
    min_matches, max_matches = np.split(signatures[::2] == signatures[1::2], 2, axis=1)
    assert (min_matches.mean(), max_matches.mean()) == pytest.approx(
        (1 / 3, 1 / 3), abs=0.02
    )
    assert (signatures[:, :100] < signatures[:, 100:]).all()


@pytest.mark.parametrize("similarity", [0.3, 0.8, 0.85, 1.0])
def test_banding_meets_target_false_negative_rate(similarity):
    banding = Banding.for_similarity(similarity, 1e-6)
    assert (
        1 - similarity**banding.rows
    ) ** banding.bands <= 1e-6 and banding.bands % 2 == 0


def test_groups_match_brute_force(spark, no_broadcast, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", 3000)
    texts = _adversarial_texts()
    rows = list(zip(random.Random(0).sample(range(-500, 500), len(texts)), texts))
    docs = add_conflicting_columns(
        documents(spark, rows), ["bucket", "component", "kept", "digest"]
    )
    assert rows_of(NearDuplicateDetector(85).groups(docs)) == _brute_force(rows, 85)


def test_tiled_comparison_finds_all_edges_when_no_pivot_matches(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", 3000)
    original_bucket_members = NearDuplicateDetector._bucket_members
    monkeypatch.setattr(
        NearDuplicateDetector,
        "_bucket_members",
        lambda *args: original_bucket_members(*args).withColumn("pivot", lit(-1)),
    )
    rows = list(enumerate(_adversarial_texts()))
    assert rows_of(
        NearDuplicateDetector().groups(documents(spark, rows))
    ) == _brute_force(rows, 80)


def test_remove_keeps_one_document_per_group_and_preserves_columns(spark):
    words = random_words(0, 104)
    full_text = " ".join(words)
    at_threshold = " ".join(words[:84])
    below_threshold = " ".join(words[-83:])
    expected = [
        (None, full_text),
        (1, full_text),
        (1, full_text),
        (3, below_threshold),
        (4, None),
        (5, None),
        (6, ""),
        (7, ""),
    ]
    docs = add_conflicting_columns(
        documents(
            spark, [*expected, (2, at_threshold), (8, full_text), (8, full_text)]
        ),
        ["kept"],
    )
    result = NearDuplicateDetector().remove(docs)
    assert (
        result.columns == docs.columns
        and [row[:2] for row in rows_of(result)] == expected
    )


def test_empty_input_returns_no_groups(spark):
    assert NearDuplicateDetector().groups(documents(spark, [])).collect() == []


def test_query_matches_reference_sql(spark, medium_data):
    expected = run_reference_sql(medium_data, queries_sql.NEAR_DUPLICATE_GROUPS)
    assert_same_rows(queries.near_duplicate_groups(spark, medium_data), expected)
