"""Tests for the permutation index against brute-force nearest-neighbour search."""

import math
from dataclasses import replace

import numpy as np
import pytest

from halfstar.llm import neighbours, queries
from halfstar.llm.neighbours import (
    InvertedIndex,
    PermutationIndex,
    SearchLimits,
    find_nearest_neighbours,
)
from halfstar.sources.tables import create_small_table
from tests.llm.support import read_table_rows, add_conflicting_columns
from tests.support import rows_of

VECTORS_SCHEMA = "vec_id bigint, embedding array<float>"


def _recall(results: list[tuple], rows: list[tuple], query_ids: list[int]) -> float:
    """Return recall@10, also asserting each query's result count, ordering and distances."""
    ids = np.array([vec_id for vec_id, _ in rows])
    vectors = np.array([vector for _, vector in rows], float)
    hits = 0
    for query_id in query_ids:
        distances = dict(
            zip(ids, np.linalg.norm(vectors - vectors[ids == query_id], axis=1))
        )
        ground_truth = sorted(
            (distance, vec_id)
            for vec_id, distance in distances.items()
            if vec_id != query_id
        )[:10]
        ranks, result_ids, scores = zip(
            *(row[1:] for row in results if row[0] == query_id)
        )
        assert ranks == tuple(range(1, 11)) and list(zip(scores, result_ids)) == sorted(
            zip(scores, result_ids)
        )
        assert scores == pytest.approx(
            [distances[vec_id] for vec_id in result_ids], rel=1e-13
        )
        hits += len(set(result_ids) & {vec_id for _, vec_id in ground_truth})
    assert len(results) == 10 * len(query_ids)
    return hits / len(results)


def test_inverted_index_footrule_distance_matches_definition():
    permutations = np.array(
        [np.random.default_rng(seed).permutation(20)[:6] for seed in range(50)],
        np.int16,
    )
    ranks = np.full((50, 20), 6)
    np.put_along_axis(ranks, permutations, np.arange(6)[None], axis=1)
    assert (
        InvertedIndex(permutations, 20).footrule(permutations[0]).tolist()
        == abs(ranks - ranks[0]).sum(1).tolist()
    )


def test_recall_is_high_across_shards_and_blocks_with_duplicate_vectors(
    spark, monkeypatch
):
    monkeypatch.setattr(neighbours, "SHARD_VECTORS", 2000)
    monkeypatch.setattr(neighbours, "BLOCK_QUERIES", 200)
    vectors = np.random.default_rng(0).normal(size=(6000, 24)).astype(np.float32)
    vectors[::3] = vectors[0]
    rows = list(enumerate(vectors.tolist()))
    df = create_small_table(spark, rows, VECTORS_SCHEMA)
    index = PermutationIndex.build(df, sample_size=2000)
    query_df = df.filter("vec_id % 20 = 0")
    recall = _recall(rows_of(index.search(query_df)), rows, list(range(0, 6000, 20)))
    assert recall >= 0.9 and index.rerank_share < 0.5 and index.entries.count() == 6000
    assert index.measure_recall(query_df) == pytest.approx(recall)


def test_ignores_invalid_vectors_and_breaks_ties_by_smaller_id(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
        [1.0, 2.0, 3.0],
    ]
    rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (3, [1.0, 2.0]),
        (2, [1.0, -2.0]),
        (None, [1.0, 0.0]),
    ]
    rows += enumerate(invalid_vectors, 10)
    df = add_conflicting_columns(
        create_small_table(spark, rows, VECTORS_SCHEMA),
        ["permutation", "shard", "rank", "score"],
    )
    assert rows_of(PermutationIndex.build(df).search(df)) == [
        (1, 1, 2, 2.0),
        (1, 2, 3, 2.0),
        (2, 1, 1, 2.0),
        (2, 2, 3, 4.0),
        (3, 1, 1, 2.0),
        (3, 2, 2, 4.0),
    ]


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]], ids=["no vector", "one vector"])
def test_search_without_candidates_returns_no_rows(spark, rows):
    df = create_small_table(spark, rows, VECTORS_SCHEMA)
    assert PermutationIndex.build(df).search(df).collect() == []


def test_saved_index_can_be_extended_and_finds_new_vectors(spark, tmp_path):
    rows = list(
        enumerate(
            np.random.default_rng(1).normal(size=(1200, 12)).astype(np.float32).tolist()
        )
    )
    df = create_small_table(spark, [*rows, (2000, None), (2001, [1.0])], VECTORS_SCHEMA)
    path = str(tmp_path / "index")
    original_index = PermutationIndex.build(df.filter("vec_id < 800"))
    original_index.save(path)
    index = PermutationIndex.load(spark, path).extended(df.filter("vec_id >= 800"))
    assert (
        np.array_equal(index.pivots.points, original_index.pivots.points)
        and index.rerank_share == original_index.rerank_share
    )
    assert index.entries.count() == 1200
    assert (
        _recall(
            rows_of(index.search(df.filter("vec_id % 20 = 0"))),
            rows,
            list(range(0, 1200, 20)),
        )
        >= 0.9
    )


def test_empty_index_selects_pivots_from_first_added_vectors(spark):
    df = create_small_table(spark, [(1, [1.0, 0.0]), (2, [1.0, 2.0])], VECTORS_SCHEMA)
    index = PermutationIndex.build(
        create_small_table(spark, [], VECTORS_SCHEMA)
    ).extended(df)
    assert rows_of(index.search(df)) == [(1, 1, 2, 2.0), (2, 1, 1, 2.0)]


def test_clustered_data_probes_few_posting_lists_and_falls_back_to_exact_search(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(50, 16))[rng.integers(50, size=5000)] + 0.2 * rng.normal(
        size=(5000, 16)
    )
    rows = list(enumerate(vectors.astype(np.float32).tolist()))
    df = create_small_table(spark, rows, VECTORS_SCHEMA)
    query_ids = list(range(0, 5000, 100))
    index = PermutationIndex.build(df)
    query_df = df.filter("vec_id % 100 = 0")
    assert (
        len(index.pivots.points) == 280
        and index.reach.n_files <= 8
        and index.rerank_share < 0.05
    )
    assert _recall(rows_of(index.search(query_df)), rows, query_ids) >= 0.9
    assert (
        _recall(
            rows_of(replace(index, reach=SearchLimits(1, 0)).search(query_df)),
            rows,
            query_ids,
        )
        == 1
    )


def test_searches_each_vector_dimensionality_separately(spark):
    rows = [
        (1, [1.0, 0.0]),
        (2, [1.0, 2.0]),
        (3, [1.0, 5.0]),
        (4, [1.0, 0.0, 0.0]),
        (5, [1.0, 3.0, 4.0]),
    ]
    df = create_small_table(spark, rows, VECTORS_SCHEMA)
    result = find_nearest_neighbours(df, df.filter("vec_id IN (1, 4)"))
    assert rows_of(result) == [(1, 1, 2, 2.0), (1, 2, 3, 5.0), (4, 1, 5, 5.0)]


def test_query_meets_recall_target(spark, large_data):
    rows = read_table_rows(large_data, "embeddings", "vec_id", "embedding")
    result = queries.nearest_embeddings(spark, large_data)
    assert result.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]
    assert (
        _recall(
            rows_of(result), rows, [vec_id for vec_id, _ in rows if vec_id % 100 == 0]
        )
        >= 0.9
    )
