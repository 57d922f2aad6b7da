"""Document toxicity scoring with ordinal regression on bag-of-words features.

Terms are words and their stems (short byte prefixes shared by inflected forms). Spark counts them in
a bounded sample of labelled documents and selects the top terms, with no significance cutoff. Each
feature is the square root of a term's relative frequency, so a single occurrence in a long text has
little effect. The resulting small regression is solved in NumPy, with a ridge penalty that shrinks
weakly supported terms more than strongly supported ones. Scoring requires no shuffle.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    desc,
    greatest,
    lit,
    ln,
    pmod,
    when,
    xxhash64,
)

from halfstar.llm.buffers import (
    as_lists,
    to_struct_array,
    changes,
    release_memory,
    rebatch_by_text_bytes,
    slice_by_text_bytes,
)
from halfstar.llm.documents import text_bytes
from halfstar.llm.ordinal import OrdinalModel, SparseRows, fit_ordinal
from halfstar.llm.words import NON_ALPHANUMERIC_BYTES, TokenizedTexts
from halfstar.runtime import run_concurrently, register_pickle_by_value
from halfstar.sources import files
from halfstar.sources.outputs import publishing
from halfstar.sources.scratch import scope, store

register_pickle_by_value(__name__)

# Intermediate arrays use roughly 40 times the chunk size in memory.
_CHUNK_BYTES = 2**20

_STEM_BYTES = range(4, 9)

# G statistic at which a term's feature is scaled by 0.5. Corresponds to a p-value of about 1e-6.
_HALF_TRUSTED = 24.0

# Penalties are cross-validated on all folds, from strongest to weakest.
_PENALTIES = (1e-2, 1e-3, 1e-4, 1e-5, 1e-6)
_FOLDS = 4

# Cross-validation fits only rank the penalties, so they use a looser tolerance than the final fit.
_TRIAL_TOLERANCE = 1e-5

_COUNTS = [f"{kind}_{fold}" for fold in range(_FOLDS) for kind in ("clean", "toxic")]

GradingFunction = Callable[[SparseRows, np.ndarray], np.ndarray]


def _hash_terms(words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash of every word and stem."""
    rows = np.repeat(np.arange(len(words.counts)), words.counts)
    word_indices, stems = zip(*(words.stem_hashes(size) for size in _STEM_BYTES))
    return np.append(rows, rows[np.concatenate(word_indices)]), np.concatenate(
        [words.hashes(), *stems]
    ).view(np.int64)


def _extract_features(texts: pa.Array, vocabulary: np.ndarray) -> SparseRows:
    words = TokenizedTexts(texts, NON_ALPHANUMERIC_BYTES)
    width = len(vocabulary)
    text_indices, terms = _hash_terms(words)
    vocab_indices = (
        pc.index_in(terms, pa.array(vocabulary, pa.int64())).fill_null(-1).to_numpy()
    )
    matches = np.flatnonzero(vocab_indices >= 0)
    flat_indices, counts = np.unique(
        text_indices[matches] * width + vocab_indices[matches], return_counts=True
    )
    rows, columns = np.divmod(flat_indices, max(width, 1))
    return SparseRows(
        rows, columns, np.sqrt(counts / words.counts[rows]), (len(texts), width)
    )


@dataclass(frozen=True)
class ToxicityModel:
    """A vocabulary of term hashes and the ordinal regression fitted on it."""

    vocabulary: np.ndarray
    regression: OrdinalModel

    def assess(self, column: str = "text") -> Column:
        """Return a struct of ``severity`` (expected grade), ``p_toxic`` (probability of grade > 0) and ``p_grades``."""
        vocabulary = self.vocabulary
        regression = self.regression

        @arrow_udf("severity double, p_toxic double, p_grades array<double>")
        def grade_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in batches:
                for rows in slice_by_text_bytes(texts, _CHUNK_BYTES):
                    p_above = regression.exceedance(
                        _extract_features(texts[rows], vocabulary)
                    )
                    grade_probs = -np.diff(p_above, prepend=1, append=0)
                    p_grades = as_lists(
                        grade_probs.ravel(),
                        grade_probs.shape[1] * np.arange(len(grade_probs) + 1),
                    )
                    yield to_struct_array(
                        severity=p_above.sum(axis=1),
                        p_toxic=p_above[:, 0],
                        p_grades=p_grades,
                    )
            release_memory()

        return grade_texts(text_bytes(column))

    def score(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return ``doc_id``, the ``assess`` fields and a ``toxic`` flag (``p_toxic > threshold``) for each row.

        Texts are never truncated. Null and empty texts score the same as texts with no vocabulary terms.
        Duplicate rows and null ids are scored like any other row, and empty input gives empty output.
        Other columns are not read, so their names cannot conflict.
        """
        scored = docs.select("doc_id", self.assess().alias("found")).select(
            "doc_id", "found.*"
        )
        return scored.withColumn("toxic", col("p_toxic") > threshold)

    def remove(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Filter out the documents that ``score`` flags as toxic."""
        return docs.filter(self.assess()["p_toxic"] <= threshold)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new JSON file."""
        params = {"vocabulary": self.vocabulary, **vars(self.regression)}
        with publishing(spark, path) as staging_path:
            files.write_json(
                spark,
                staging_path,
                {name: values.tolist() for name, values in params.items()},
            )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ToxicityModel":
        """Load a model written by ``save``."""
        params = files.read_json(spark, path)
        regression = OrdinalModel(
            np.array(params["weights"], float), np.array(params["thresholds"], float)
        )
        return cls(np.array(params["vocabulary"], np.int64), regression)


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """For each chunk, yield every term's document frequency by fold and class (clean or toxic)."""
    for chunk in rebatch_by_text_bytes(batches, _CHUNK_BYTES):
        text_indices, terms = _hash_terms(
            TokenizedTexts(chunk["text"], NON_ALPHANUMERIC_BYTES)
        )
        encoded = pa.array(terms).dictionary_encode()
        width = len(encoded.dictionary)
        flat_indices = np.sort(text_indices * width + encoded.indices.to_numpy())
        rows, columns = np.divmod(flat_indices[changes(flat_indices)], max(width, 1))
        groups = 2 * chunk["fold"].to_numpy().astype(np.int64) + (
            chunk["grade"].to_numpy() > 0
        )
        counts = np.bincount(
            groups[rows] * width + columns, minlength=len(_COUNTS) * width
        ).astype(np.int32)
        doc_freqs = pa.record_batch(
            [encoded.dictionary, *counts.reshape(len(_COUNTS), width)],
            ["term", *_COUNTS],
        )
        del text_indices, terms, encoded, flat_indices, rows, columns
        yield doc_freqs


def _select_top_terms(sample: DataFrame, max_terms: int) -> list[pa.Table]:
    """Select the terms most associated with toxicity by G-test, once per held-out fold and then on all folds."""
    class_counts = (
        sample.groupBy("fold", (col("grade") > 0).alias("toxic")).count().collect()
    )
    chunk_freqs = sample.mapInArrow(
        _count_document_frequencies,
        ", ".join(["term bigint", *(f"{name} int" for name in _COUNTS)]),
    )
    doc_freqs = chunk_freqs.groupBy("term").agg(
        *(F.sum(name).cast("int").alias(name) for name in _COUNTS)
    )
    candidates = store(doc_freqs.filter(greatest(*_COUNTS[1::2]) > 0))

    def log_likelihood(count_a: Column, count_b: Column) -> Column:
        return sum(
            when(n > 0, n * ln(n / (count_a + count_b))).otherwise(0)
            for n in (count_a, count_b)
        )

    def rank_terms(held_out: int) -> pa.Table:
        n_toxic, n_clean = (
            sum(
                n
                for fold, label, n in class_counts
                if fold != held_out and label == target
            )
            for target in (1, 0)
        )
        train_folds = [fold for fold in range(_FOLDS) if fold != held_out]
        totals = {
            label: sum(col(f"{label}_{fold}") for fold in train_folds).cast("long")
            for label in ("toxic", "clean")
        }
        toxic, clean = col("toxic"), col("clean")
        split_log_likelihood = log_likelihood(toxic, clean) + log_likelihood(
            n_toxic - toxic, n_clean - clean
        )
        g_statistic = 2 * (
            split_log_likelihood - log_likelihood(lit(n_toxic), lit(n_clean))
        )
        toxic_terms = candidates.withColumns(totals).filter(
            toxic * n_clean > clean * n_toxic
        )
        return (
            toxic_terms.select("term", g_statistic.alias("g"))
            .orderBy(desc("g"), "term")
            .limit(max_terms)
            .toArrow()
        )

    return run_concurrently(
        sample.sparkSession,
        *(partial(rank_terms, held_out) for held_out in range(_FOLDS + 1)),
    )


@dataclass(frozen=True)
class _TrainingExamples:
    """Labelled documents with features for all terms in ``picked``, the output of ``_select_top_terms``."""

    picked: list[pa.Table]
    vocabulary: np.ndarray
    features: SparseRows
    labels: np.ndarray
    folds: np.ndarray

    def part(
        self, row_mask: np.ndarray, held_out: int
    ) -> tuple[SparseRows, np.ndarray]:
        """Return the features and labels of the rows in ``row_mask``.

        Features are limited to the terms selected without the ``held_out`` fold and scaled by ``trust``.
        """
        columns = np.searchsorted(
            self.vocabulary, self.picked[held_out]["term"].to_numpy()
        )
        return (
            self.features.part(row_mask, columns, self.trust(held_out)),
            self.labels[row_mask],
        )

    def trust(self, held_out: int) -> np.ndarray:
        """Return a confidence weight between 0 and 1 for each term.

        With a uniform ridge penalty, thousands of spurious terms would outweigh the few informative ones.
        """
        g_squared = self.picked[held_out]["g"].to_numpy() ** 2
        return g_squared / (g_squared + _HALF_TRUSTED**2)


def _limit_examples(examples: DataFrame, max_entries: int) -> pa.Table:
    """Collect materialised examples in hashed id order, up to a total of ``max_entries`` feature entries."""
    sizes = (
        examples.select("doc_id", F.size("terms").alias("size"))
        .toArrow()
        .sort_by("doc_id")
    )
    cutoff = np.searchsorted(
        np.cumsum(sizes["size"].to_numpy(), dtype=np.int64), max_entries, "right"
    )
    if cutoff < len(sizes):
        examples = examples.filter(col("doc_id") < sizes["doc_id"][cutoff].as_py())
    return examples.orderBy("doc_id").toArrow()


def _to_sparse_matrix(examples: pa.Table, width: int) -> SparseRows:
    """Build a sparse matrix from ``terms`` and ``values``.

    Indices use the smallest possible dtype because there are millions of entries.
    """
    lengths = pc.list_value_length(examples["terms"]).to_numpy()
    rows = np.repeat(
        np.arange(len(examples), dtype=np.min_scalar_type(len(examples))), lengths
    )
    columns = np.empty(len(rows), np.min_scalar_type(width))
    values = np.empty(len(rows), np.float32)
    end = 0
    for batch in examples.to_batches():
        terms = batch["terms"].flatten().to_numpy()
        start, end = end, end + len(terms)
        columns[start:end], values[start:end] = (
            terms,
            batch["values"].flatten().to_numpy(),
        )
    return SparseRows(rows, columns, values, (len(examples), width))


def _log_loss(
    model: OrdinalModel, features: SparseRows, labels: np.ndarray, max_grade: int
) -> float:
    """Return the binary log loss for ``label > grade``, summed over all rows and all grades below ``max_grade``."""
    margins = features.times(model.weights)[:, None] - model.thresholds[:max_grade]
    return np.logaddexp(
        0, np.where(labels[:, None] > np.arange(max_grade), -margins, margins)
    ).sum()


@dataclass(frozen=True)
class ToxicityTrainer:
    """Fits a ``ToxicityModel`` with grades from 0 (clean) to ``n_grades - 1``.

    Training uses a deterministic sample of at most ``max_documents`` untruncated labelled documents and
    selects at most ``max_words`` words and stems. Only sparse features are collected to the driver, capped
    at ``max_entries`` entries of eight bytes each, so fewer documents fit the weights when texts are long.
    If ``penalty`` is not set, it is cross-validated on labels held out from both term selection and fitting.
    """

    n_grades: int = 4
    max_documents: int = 50_000
    max_words: int = 8192
    penalty: float | None = None
    max_entries: int = 10_000_000

    def __post_init__(self) -> None:
        if self.max_entries < (max_doc_features := (_FOLDS + 1) * self.max_words):
            raise ValueError(
                f"max_entries must leave room for one document, which may have {max_doc_features} features"
            )

    def fit(self, docs: DataFrame, grades: DataFrame) -> ToxicityModel:
        """Fit a model from a label table of ``doc_id`` and ``grade``.

        Labels that are null, out of range or have no matching document are ignored. If a document has
        several labels, the highest is used. With no labels, the model flags nothing as toxic.
        """
        return self._model(self._examples(docs, grades), lambda _, labels: labels)

    def fit_flags(self, docs: DataFrame, flags: DataFrame) -> ToxicityModel:
        """Like ``fit``, but from a binary ``toxic`` label per ``doc_id``.

        Flagged documents are bucketed into equal-sized grades by their density of vocabulary terms.
        """
        grades = flags.select(
            "doc_id", (col("toxic").cast("int") > 0).cast("int").alias("grade")
        )
        return self._model(self._examples(docs, grades), self._by_thickness)

    def _by_thickness(self, features: SparseRows, flagged: np.ndarray) -> np.ndarray:
        density = features.times(np.ones(features.shape[1]))
        quantiles = np.arange(1, self.n_grades - 1) / (self.n_grades - 1)
        bin_edges = (
            np.quantile(density[flagged > 0], quantiles) if flagged.any() else []
        )
        return flagged * (1 + np.searchsorted(bin_edges, density))

    def _model(
        self, examples: _TrainingExamples, grade_fn: GradingFunction
    ) -> ToxicityModel:
        vocabulary = examples.picked[_FOLDS]["term"].to_numpy()
        if not len(examples.labels):
            return ToxicityModel(
                vocabulary,
                OrdinalModel(np.zeros(0), np.full(self.n_grades - 1, np.inf)),
            )
        release_memory()
        penalty = (
            self._best_penalty(examples, grade_fn)
            if self.penalty is None
            else self.penalty
        )
        features, labels = examples.part(examples.folds < _FOLDS, _FOLDS)
        fitted = fit_ordinal(
            features, grade_fn(features, labels), self.n_grades, penalty
        )
        return ToxicityModel(
            vocabulary,
            OrdinalModel(fitted.weights * examples.trust(_FOLDS), fitted.thresholds),
        )

    def _best_penalty(
        self, examples: _TrainingExamples, grade_fn: GradingFunction
    ) -> float:
        """Decrease the penalty until the cross-validation loss stops improving, and return the best one."""
        fold_models: dict[int, OrdinalModel] = {}

        def held_out_loss(fold: int, penalty: float) -> float:
            features, labels = examples.part(examples.folds != fold, fold)
            grades = grade_fn(features, labels)
            fold_models[fold] = fit_ordinal(
                features,
                grades,
                self.n_grades,
                penalty,
                fold_models.get(fold),
                _TRIAL_TOLERANCE,
            )
            return _log_loss(
                fold_models[fold],
                *examples.part(examples.folds == fold, fold),
                examples.labels.max(),
            )

        best_penalty, best_loss = _PENALTIES[0], np.inf
        for penalty in _PENALTIES:
            if (
                loss := sum(held_out_loss(fold, penalty) for fold in range(_FOLDS))
            ) >= best_loss:
                break
            best_penalty, best_loss = penalty, loss
        return best_penalty

    def _examples(self, docs: DataFrame, grades: DataFrame) -> _TrainingExamples:
        valid_grades = grades.select("doc_id", "grade").filter(
            col("grade").between(0, self.n_grades - 1)
        )
        max_grades = valid_grades.groupBy("doc_id").agg(
            F.max("grade").cast("int").alias("grade")
        )
        matched_grades = max_grades.join(
            docs.select("doc_id").distinct(), "doc_id", "left_semi"
        )
        fold = pmod(xxhash64("doc_id"), lit(_FOLDS)).cast("int")
        with scope(docs.sparkSession):
            sampled_grades = store(
                matched_grades.orderBy(xxhash64("doc_id"))
                .limit(self.max_documents)
                .withColumn("fold", fold)
            )
            sample = docs.select("doc_id", text_bytes().alias("text")).join(
                broadcast(sampled_grades), "doc_id"
            )
            top_terms = _select_top_terms(sample, self.max_words)
            vocabulary = np.unique(
                np.concatenate([terms["term"].to_numpy() for terms in top_terms])
            )

            def featurise(
                batches: Iterator[pa.RecordBatch],
            ) -> Iterator[pa.RecordBatch]:
                for chunk in rebatch_by_text_bytes(batches, _CHUNK_BYTES):
                    features = _extract_features(chunk["text"], vocabulary)
                    offsets = np.searchsorted(features.rows, np.arange(len(chunk) + 1))
                    rows = chunk.select(["doc_id", "grade", "fold"])
                    rows = rows.append_column(
                        "terms", as_lists(features.columns.astype(np.int32), offsets)
                    )
                    yield rows.append_column(
                        "values", as_lists(features.values.astype(np.float32), offsets)
                    )

            schema = "doc_id bigint, grade int, fold int, terms array<int>, values array<float>"
            featurised = sample.withColumn("doc_id", xxhash64("doc_id")).mapInArrow(
                featurise, schema
            )
            examples = _limit_examples(
                store(featurised.dropDuplicates(["doc_id"])), self.max_entries
            )

        # Copy the arrays, since views would keep the collected batches in memory during the fit.
        labels, folds = (examples[name].to_numpy().copy() for name in ("grade", "fold"))
        return _TrainingExamples(
            top_terms,
            vocabulary,
            _to_sparse_matrix(examples, len(vocabulary)),
            labels,
            folds,
        )
