"""Tests for word tokenization, bitmap-filtered joins and connected components."""

import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from halfstar.llm import documents as joins
from halfstar.llm import graph
from halfstar.llm.words import NON_ALPHANUMERIC_BYTES, TokenizedTexts
from halfstar.sources.tables import create_small_table
from tests.llm.support import documents, split_words
from tests.support import rows_of


@settings(deadline=None, database=None)
@given(st.lists(st.none() | st.text("aaaaaaaBÉ1 .\n\x00_", max_size=60)))
def test_tokenization_matches_regex_and_hashes_do_not_collide(texts):
    words = TokenizedTexts(
        pa.array(["sliced away", *texts], pa.string())[1:], NON_ALPHANUMERIC_BYTES
    )
    expected = [split_words(text) for text in texts]
    actual = [word.decode() for word in words.strings().to_pylist()]
    assert (actual, words.counts.tolist()) == (
        sum(expected, []),
        list(map(len, expected)),
    )
    assert (
        len(set(actual))
        == len(set(words.hashes()))
        == len(set(zip(actual, words.hashes())))
    )


@pytest.mark.parametrize(
    "bitmap_words", [1, 2**21], ids=["full bitmap", "sparse bitmap"]
)
def test_left_and_anti_joins_are_independent_of_bitmap_saturation(
    spark, no_broadcast, monkeypatch, bitmap_words
):
    monkeypatch.setattr(joins, "_BITMAP_WORDS", bitmap_words)
    rows = [(None, "t"), *((doc_id, "t") for doc_id in range(-50, 150))]
    docs = documents(spark, rows)
    join_key = col("doc_id")
    lookup_df = create_small_table(
        spark,
        [(doc_id, -doc_id) for doc_id in range(100)],
        "doc_id bigint, note bigint",
    )
    expected = [(*row, -row[0] if row[0] in range(100) else None) for row in rows]
    assert rows_of(joins.left_join_lookup(docs, join_key, lookup_df)) == expected
    assert rows_of(joins.without(docs, join_key, lookup_df.select("doc_id"))) == [
        row[:2] for row in expected if row[2] is None
    ]


@pytest.mark.parametrize("links_per_task", [40, 1000])
def test_connected_components_are_independent_of_edge_partitioning(
    spark, monkeypatch, links_per_task
):
    monkeypatch.setattr(graph, "LINKS_PER_TASK", links_per_task)
    path = random.Random(0).sample(range(-10, 10), 20)
    edges = [
        *zip(path, path[1:]),
        *((150, leaf) for leaf in range(100, 200)),
        (500, 500),
    ]
    expected = [(node, -10) for node in range(-9, 10)] + [
        (node, 100) for node in range(101, 200)
    ]
    assert (
        rows_of(
            graph.components(create_small_table(spark, edges, "a bigint, b bigint"))
        )
        == expected
    )
