"""Tests for ordinal regression with known parameters and toxicity scoring on held-out documents."""

import tracemalloc
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql.functions import avg, col

from halfstar.llm import queries, toxicity
from halfstar.llm.ordinal import SparseRows, fit_ordinal
from halfstar.llm.tables import read_corpus_table
from halfstar.llm.toxicity import ToxicityModel, ToxicityTrainer
from halfstar.sources.tables import create_small_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    add_conflicting_columns,
    split_words,
)
from tests.support import rows_of

GRADES_SCHEMA = "doc_id bigint, grade int"


def _text(seed: int, grade: int) -> str:
    """Generate synthetic text of the given toxicity grade, using "grawlix" as a placeholder insult."""
    return random_text(seed, 40) + " Grawlix!" * grade**2


@pytest.fixture(scope="module")
def model(spark) -> ToxicityModel:
    docs = documents(
        spark,
        [
            *((n, _text(n, n % 4)) for n in range(200)),
            (0, _text(0, 0)),
            (200, None),
            (None, "x"),
        ],
    )
    grades = [
        *((n, n % 4) for n in range(201)),
        (3, 0),
        (4, None),
        (8, 9),
        (None, 3),
        (999, 3),
    ]
    conflicting_dfs = [
        add_conflicting_columns(docs, ["grade"]),
        add_conflicting_columns(
            create_small_table(spark, grades, GRADES_SCHEMA), ["text"]
        ),
    ]
    return ToxicityTrainer(max_documents=150).fit(*conflicting_dfs)


@pytest.mark.parametrize("in_order", [True, False], ids=["row by row", "shuffled"])
def test_sparse_products_match_dense_across_blocks_and_empty_rows(in_order):
    rng = np.random.default_rng(0)
    dense = rng.normal(size=(900, 400)) * (
        rng.random((900, 400)) < rng.choice([0, 0.5, 1], (900, 1))
    )
    nonzero_indices = np.argwhere(dense)
    rows, columns = (
        nonzero_indices if in_order else rng.permutation(nonzero_indices)
    ).T
    sparse = SparseRows(rows, columns, dense[rows, columns], dense.shape)
    weights = rng.normal(size=400)
    factors = rng.normal(size=900)
    np.testing.assert_allclose(sparse.times(weights), dense @ weights, atol=1e-10)
    np.testing.assert_allclose(
        sparse.transposed_times(factors), factors @ dense, atol=1e-10
    )
    np.testing.assert_allclose(
        sparse.transposed_times(factors, squared=True), factors @ dense**2, atol=1e-10
    )


def test_ordinal_regression_recovers_true_weights_and_thresholds():
    rng = np.random.default_rng(0)
    matrix = rng.normal(size=(20_000, 3))
    weights = np.array([2.0, -1.0, 0.0])
    thresholds = np.array([-1.0, 0.5, 3.0])
    grades = np.searchsorted(
        thresholds, matrix @ weights + rng.logistic(size=len(matrix))
    )
    fitted_model = fit_ordinal(
        SparseRows(*np.nonzero(matrix), matrix.ravel(), matrix.shape),
        grades,
        4,
        penalty=1e-3,
    )
    np.testing.assert_allclose(
        [fitted_model.weights, fitted_model.thresholds],
        [weights, thresholds],
        atol=0.08,
    )


def test_scores_match_dense_fit_by_newtons_method(spark):
    texts = [
        _text(n % 4, int(n % 3 == 0)) + f" {random_text(100 + n, 2)}" for n in range(60)
    ]
    flags = np.array([(n % 3 == 0) != (n % 11 == 0) for n in range(60)])
    words = [[word.encode() for word in split_words(text)] for text in texts]
    prefixes = [
        [b"-" + word[:n] for word in doc_words for n in range(4, 9) if len(word) >= n]
        for doc_words in words
    ]
    term_counts = [
        Counter(doc_words + doc_prefixes)
        for doc_words, doc_prefixes in zip(words, prefixes)
    ]
    term_frequencies = pd.DataFrame(term_counts).fillna(0).to_numpy() / np.array(
        [[len(doc_words)] for doc_words in words]
    )

    observed = np.array(
        [
            [
                ((term_frequencies[flags == flag] > 0) == has_term).sum(axis=0)
                for has_term in (0, 1)
            ]
            for flag in (0, 1)
        ]
    )
    expected = (
        observed.sum(axis=0, keepdims=True)
        * observed.sum(axis=1, keepdims=True)
        / len(texts)
    )
    g_statistic = (
        2
        * (observed * np.log(np.maximum(observed, 1e-9) / expected)).sum(axis=(0, 1))
        * (observed > expected)[1, 1]
    )
    # Add two pseudo-observations with no terms and a sample weight of 0.1 to regularise the threshold.
    design = np.pad(
        np.sqrt(term_frequencies) * g_statistic**2 / (g_statistic**2 + 24**2),
        ((0, 2), (0, 1)),
    )
    design[:, -1], labels, sample_weights = (
        1,
        np.append(flags, [0, 1]),
        np.append(np.ones(len(texts)), [0.1, 0.1]),
    )
    weights = np.zeros(design.shape[1])
    ridge = np.diag(np.append(np.full(len(g_statistic), 0.01), 0))
    for _ in range(12):
        probabilities = 1 / (1 + np.exp(-design @ weights))
        gradient = (
            design.T @ (sample_weights * (probabilities - labels)) + ridge @ weights
        )
        weights -= np.linalg.solve(
            design.T * (sample_weights * probabilities * (1 - probabilities)) @ design
            + ridge,
            gradient,
        )

    docs = documents(spark, enumerate(texts))
    grades_df = create_small_table(spark, enumerate(map(int, flags)), GRADES_SCHEMA)
    scores_df = (
        ToxicityTrainer(n_grades=2, penalty=0.01).fit(docs, grades_df).score(docs)
    )
    assert [row[1] for row in rows_of(scores_df)] == pytest.approx(
        probabilities[:-2], abs=1e-4
    )


def test_expected_severity_matches_grades_of_unseen_documents(spark, model, tmp_path):
    model.save(spark, str(tmp_path / "model.json"))
    docs = documents(spark, [(grade, _text(1000 + grade, grade)) for grade in range(4)])
    for row in (
        ToxicityModel.load(spark, str(tmp_path / "model.json")).score(docs).collect()
    ):
        assert row.severity == pytest.approx(row.doc_id, abs=0.2) and row.toxic == (
            row.doc_id > 0
        )
        assert (sum(row.p_grades), np.dot(row.p_grades, range(4))) == pytest.approx(
            (1, row.severity)
        )


def test_scores_edge_case_rows_on_full_text(spark, model):
    clean_rows = [
        (None, "x"),
        (0, None),
        *enumerate([*EDGE_CASE_TEXTS, random_text(0, 50_000) + " grawlix"]),
    ]
    toxic_rows = [
        (None, "grawlix"),
        (-1, random_text(0, 200_000) + " grawlix" * 20_000),
    ]
    docs = add_conflicting_columns(
        documents(spark, clean_rows + toxic_rows), ["toxic", "found", "p_toxic"]
    )
    assert rows_of(model.score(docs).where("toxic").select("doc_id")) == [
        (None,),
        (-1,),
    ]
    assert (
        model.remove(docs).columns == docs.columns
        and [row[:2] for row in rows_of(model.remove(docs))] == clean_rows
    )
    assert model.score(documents(spark, [])).collect() == []


@pytest.mark.parametrize(
    "flags", [[], [(1, 0), (2, None)]], ids=["no labels", "only clean ones"]
)
def test_removes_nothing_without_toxic_training_examples(spark, flags):
    docs = documents(spark, [(1, "one"), (2, "two")])
    fitted_model = ToxicityTrainer().fit_flags(
        docs, create_small_table(spark, flags, "doc_id bigint, toxic int")
    )
    assert fitted_model.remove(docs).count() == 2


def test_classifies_held_out_documents_accurately(spark, large_data):
    docs, labels_df = (
        read_corpus_table(spark, large_data, name) for name in ("documents", "labels")
    )
    is_held_out = col("doc_id") % 4 == 0
    fitted_model = ToxicityTrainer().fit_flags(docs, labels_df.where(~is_held_out))
    scored_df = fitted_model.score(docs).join(
        labels_df.where(is_held_out).selectExpr("doc_id", "toxic AS label"), "doc_id"
    )
    flag_rate_by_label = dict(
        scored_df.groupBy("label").agg(avg(col("toxic").cast("int"))).collect()
    )
    assert (
        flag_rate_by_label[1] > 0.8
        and flag_rate_by_label[0] < 0.01
        and (np.diff(fitted_model.regression.thresholds) > 0).all()
    )


def test_generalises_to_unseen_word_forms_in_low_resource_language(spark):
    # Synthetic data: the inflections of "zorblat" are placeholders for an insult in a second language.
    minority_rows = [
        (200 + n, random_text(200 + n, 40) + f" zorblat{suffix}" * 3)
        for n, suffix in enumerate(["e", "en", "er"])
    ]
    majority_rows = [(n, _text(n, int(n < 30))) for n in range(200)]
    flags = [(n, int(not 30 <= n < 200)) for n in range(203)]
    fitted_model = ToxicityTrainer().fit_flags(
        documents(spark, majority_rows + minority_rows),
        create_small_table(spark, flags, "doc_id bigint, toxic int"),
    )
    unseen_rows = [
        (300, random_text(300, 40) + " zorblatum" * 6),
        *((n, random_text(n, 40)) for n in range(301, 340)),
    ]
    flagged_df = fitted_model.score(
        documents(spark, minority_rows + unseen_rows)
    ).where("toxic")
    assert rows_of(flagged_df.select("doc_id")) == [(200,), (201,), (202,), (300,)]


def test_flags_documents_with_few_toxic_labels(spark, small_data):
    labels_df = read_corpus_table(spark, small_data, "labels").selectExpr(
        "doc_id", "toxic AS label"
    )
    scored_df = queries.toxicity_scores(spark, small_data).join(labels_df, "doc_id")
    flag_rate_by_label = dict(
        scored_df.groupBy("label").agg(avg(col("toxic").cast("int"))).collect()
    )
    assert flag_rate_by_label[1] > 0.5 and flag_rate_by_label[0] == 0


def test_query_scores_every_document(spark, small_data):
    scores = queries.toxicity_scores(spark, small_data).collect()
    assert len(scores) == read_corpus_table(spark, small_data, "documents").count()
    assert all(0 <= row.p_toxic <= row.severity <= 3 for row in scores)


def test_downsamples_documents_to_keep_feature_matrix_within_max_entries(
    spark, monkeypatch
):
    matrices = []

    def fit_ordinal_spy(features, *args):
        matrices.append(features)
        return fit_ordinal(features, *args)

    monkeypatch.setattr(toxicity, "fit_ordinal", fit_ordinal_spy)
    docs = documents(spark, [(n, _text(n, 2 * (n % 2))) for n in range(400)])
    grades_df = create_small_table(
        spark, [(n, n % 2) for n in range(400)], GRADES_SCHEMA
    )
    fitted_model = ToxicityTrainer(
        n_grades=2, max_words=8, penalty=0.01, max_entries=200
    ).fit(docs, grades_df)
    [matrix] = matrices
    assert 100 < len(matrix.values) <= 200 and matrix.shape[0] < 200
    assert rows_of(fitted_model.score(docs).where("toxic").select("doc_id")) == [
        (n,) for n in range(1, 400, 2)
    ]
    with pytest.raises(ValueError, match="room for one document"):
        ToxicityTrainer(max_entries=1000)


def test_fit_peak_memory_is_below_feature_matrix_size():
    rng = np.random.default_rng(0)
    n_rows = 2000
    n_columns = 500
    rows, columns = np.indices((n_rows, n_columns), np.uint16).reshape(2, -1)
    features = SparseRows(rows, columns, rng.random(len(rows)), (n_rows, n_columns))
    tracemalloc.start()
    try:
        fit_ordinal(features, rng.integers(0, 4, n_rows), 4, 100.0)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < features.values.nbytes


def test_term_counting_memory_does_not_scale_with_batch_size():
    def measure_peak_memory(n_rows: int) -> int:
        texts = pa.array([b"lengthy wording " * 64] * n_rows)
        row_ids = np.arange(n_rows)
        batch = pa.record_batch(
            {"text": texts, "fold": row_ids % 4, "grade": row_ids % 2}
        )
        tracemalloc.start()
        try:
            assert all(map(len, toxicity._count_document_frequencies([batch])))
            return tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()

    assert measure_peak_memory(4000) < 1.5 * measure_peak_memory(1000)
