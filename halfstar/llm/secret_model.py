"""Train a secret classifier on labelled findings, calibrate its probabilities and select a decision threshold.

A labelled finding has a ``candidate``, the text ``before`` and ``after`` it, and an ``is_secret`` label.
The network is trained on a bounded sample. A quarter of the findings is held out, scored in Spark and
aggregated into a fixed-size histogram, from which probabilities and thresholds are derived.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count_if,
    explode,
    isnotnull,
    least,
    lit,
    pmod,
    sequence,
    substring,
    xxhash64,
)

from halfstar.llm.buffers import byte_view
from halfstar.llm.char_network import (
    CONTEXT_BYTES,
    CHUNK_BYTES,
    CandidateOffsets,
    Weights,
    score,
    sigmoid,
    train,
)
from halfstar.llm.documents import text_bytes
from halfstar.runtime import register_pickle_by_value
from halfstar.sources import files
from halfstar.sources.outputs import publishing
from halfstar.sources.scratch import scope, store

register_pickle_by_value(__name__)

_BINNED_LOGITS_SCHEMA = "logit double, is_secret boolean"
_HOLDOUT_MODULUS = 4
_LOGIT_BIN_WIDTH = 1 / 32
_MAX_LOGIT = 64.0
# The standard normal quantile for a one-sided 95% confidence level.
_CONFIDENCE_Z_SCORE = 1.645


def _recall_lower_bound(true_positives: np.ndarray, total: int) -> np.ndarray:
    """Return the lower bound of the Wilson score interval for recall."""
    margin = _CONFIDENCE_Z_SCORE * np.sqrt(
        true_positives * (total - true_positives) / total + _CONFIDENCE_Z_SCORE**2 / 4
    )
    return (true_positives + _CONFIDENCE_Z_SCORE**2 / 2 - margin) / (
        total + _CONFIDENCE_Z_SCORE**2
    )


@dataclass(frozen=True)
class Calibration:
    """Histogram of holdout scores: ``secrets`` and ``others`` counts per bin, with ascending lower edges ``logits``."""

    logits: np.ndarray
    secrets: np.ndarray
    others: np.ndarray

    @cached_property
    def line(self) -> tuple[float, float]:
        """The slope and intercept mapping logits to log odds, by Platt scaling with smoothed labels (Platt, 1999)."""
        n_secrets = self.secrets.sum()
        n_others = self.others.sum()
        counts = self.secrets + self.others
        targets = self.secrets * (n_secrets + 1) / (n_secrets + 2) + self.others / (
            n_others + 2
        )
        design = np.column_stack(
            [self.logits + _LOGIT_BIN_WIDTH / 2, np.ones(len(counts))]
        )

        def loss(params: np.ndarray) -> float:
            return counts @ np.logaddexp(0, design @ params) - targets @ design @ params

        params = np.array([0.0, math.log((n_secrets + 1) / (n_others + 1))])
        while True:
            probs = sigmoid(design @ params)
            hessian = design.T * (
                counts * probs * (1 - probs)
            ) @ design + 1e-9 * np.eye(2)
            step = np.linalg.solve(hessian, design.T @ (counts * probs - targets))
            next_params = min(
                (params - step / 2**halvings for halvings in range(12)), key=loss
            )
            if loss(next_params) >= loss(params) * (1 - 1e-12):
                return tuple(params.tolist())
            params = next_params

    def probability(self, logits: np.ndarray) -> np.ndarray:
        """Return the calibrated probability of being a secret, assuming the distribution of the labelled findings."""
        return sigmoid(self.line[0] * logits + self.line[1])

    def threshold(self, recall: float) -> float:
        """Return the minimum logit to report: the one with probability 0.5, or lower if needed to reach ``recall``.

        The recall target is met with 95% confidence. If there are too few holdout secrets for that, the
        threshold includes all of them. Nothing is reported unless the holdout set contains both classes.
        """
        if not (self.secrets.any() and self.others.any()):
            return math.inf
        true_positives = np.cumsum(self.secrets[::-1])[::-1]
        meets_recall = (true_positives == true_positives[0]) | (
            _recall_lower_bound(true_positives, true_positives[0]) >= recall
        )
        max_threshold, (slope, intercept) = (
            float(self.logits[meets_recall][-1]),
            self.line,
        )
        return min(
            max_threshold if max_threshold > -_MAX_LOGIT else -math.inf,
            -intercept / slope if slope > 0 else math.inf,
        )

    def rates(self, threshold: float) -> tuple[float, float]:
        """Return the true positive and false positive rates on the holdout set at ``threshold``."""
        meets_threshold = self.logits >= threshold
        return tuple(
            float(counts[meets_threshold].sum() / max(counts.sum(), 1))
            for counts in (self.secrets, self.others)
        )


@dataclass(frozen=True)
class SecretModel:
    """A trained network and its calibration. About 100 kB, regardless of training set size."""

    weights: Weights
    calibration: Calibration


# These are not methods because the model class is pickled to executors that may not have the library installed.
def save_model(spark: SparkSession, model: SecretModel, path: str) -> None:
    """Write the model to a new JSON file, including its histogram so later scans can use a different recall."""
    components = {"weights": model.weights, "calibration": vars(model.calibration)}
    payload = {
        component: {
            name: values.tolist()
            for name, values in fields.items()
            if isinstance(values, np.ndarray)
        }
        for component, fields in components.items()
    }
    with publishing(spark, path) as staging_path:
        files.write_json(spark, staging_path, payload)


def load_model(spark: SparkSession, path: str) -> SecretModel:
    """Load a model written by ``save_model``."""
    payload = files.read_json(spark, path)
    weights = {
        name: np.array(values, np.float32)
        for name, values in payload["weights"].items()
    }
    histogram = {
        name: np.array(values, float) for name, values in payload["calibration"].items()
    }
    return SecretModel(weights, Calibration(**histogram))


def _places(findings: pa.RecordBatch) -> tuple[np.ndarray, CandidateOffsets]:
    data, offsets = byte_view(findings["text"])
    starts, ends = (
        offsets[:-1] + findings[name].to_numpy() for name in ("start", "end")
    )
    return data, CandidateOffsets(offsets[:-1], starts, ends, offsets[1:])


def _bin_logits(
    batches: Iterator[pa.RecordBatch], weights: Weights
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        logits = score(weights, *_places(batch)).clip(-_MAX_LOGIT, _MAX_LOGIT)
        yield pa.record_batch(
            {
                "logit": np.floor(logits / _LOGIT_BIN_WIDTH) * _LOGIT_BIN_WIDTH,
                "is_secret": batch["is_secret"],
            }
        )


def _encode_findings(findings: DataFrame) -> DataFrame:
    """Encode each distinct finding as a UTF-8 ``text`` with the ``start`` and ``end`` offsets of its candidate."""
    before, candidate, after = map(text_bytes, ("before", "candidate", "after"))
    before = substring(before, -CONTEXT_BYTES, CONTEXT_BYTES)
    after = substring(after, 1, CONTEXT_BYTES)
    valid_findings = findings.filter(isnotnull("is_secret") & (F.length(candidate) > 0))
    return valid_findings.select(
        concat(before, candidate, after).alias("text"),
        F.length(before).alias("start"),
        (F.length(before) + F.length(candidate)).alias("end"),
        col("is_secret").cast("boolean"),
        # Hash only the candidate, so a secret seen in many contexts cannot leak between training and holdout sets.
        (pmod(xxhash64(candidate), lit(_HOLDOUT_MODULUS)) == 0).alias("held_out"),
    ).distinct()


def _split_long_candidates(findings: DataFrame) -> DataFrame:
    """Split long candidates into several findings to bound the row size."""
    chunk_start = col("first")
    start = col("start")
    end = col("end")
    length = least(end - chunk_start, lit(CHUNK_BYTES))
    regions = (
        substring("text", offset + 1, size)
        for offset, size in ((0, start), (chunk_start, length), (end, CONTEXT_BYTES))
    )
    chunks = findings.withColumn(
        "first", explode(sequence(start, end - 1, lit(CHUNK_BYTES)))
    )
    return chunks.select(
        concat(*regions).alias("text"),
        start,
        (start + length).alias("end"),
        "is_secret",
    )


@dataclass(frozen=True)
class SecretTrainer:
    """Trains the network for ``steps`` steps on at most ``max_findings`` findings, with half that limit per class.

    A sampled finding is at most 192 bytes; longer ones are split and count as several.
    """

    max_findings: int = 40_000
    steps: int = 700
    seed: int = 0

    def fit(self, findings: DataFrame) -> SecretModel:
        """Fit and calibrate a model. The result does not depend on how the rows are partitioned.

        Null context is treated as empty. Rows without a label or candidate are dropped, duplicates count once,
        and other columns are not read. Unless both classes are present, the model reports nothing.
        """
        with scope(findings.sparkSession):
            encoded = store(_encode_findings(findings))
            sample = self._sample(
                _split_long_candidates(encoded.filter(~col("held_out")))
            )
            labels = sample["is_secret"].to_numpy(zero_copy_only=False)
            weights = train(*_places(sample), labels, self.steps, self.seed)
            scored = encoded.filter("held_out").mapInArrow(
                partial(_bin_logits, weights=weights), _BINNED_LOGITS_SCHEMA
            )
            bins = scored.groupBy("logit").agg(
                count_if("is_secret"), count_if(~col("is_secret"))
            )
            histogram = bins.toArrow().sort_by("logit")
        return SecretModel(
            weights,
            Calibration(
                *(column.to_numpy().astype(float) for column in histogram.columns)
            ),
        )

    def _sample(self, chunks: DataFrame) -> pa.RecordBatch:
        """Sample the rows with the lowest hashes per class. A pre-filter stops every task sending a full top-k."""
        class_counts = dict(chunks.groupBy("is_secret").count().collect())
        max_per_class = self.max_findings // 2
        row_hash = xxhash64(lit(self.seed), *chunks.columns)
        positives, negatives = (
            chunks.filter(
                (col("is_secret") == label)
                & (
                    row_hash / 2.0**64 + 0.5
                    <= 2 * max_per_class / class_counts.get(label, 1)
                )
            )
            .orderBy(row_hash)
            .limit(max_per_class)
            for label in (True, False)
        )
        sample = (
            positives.union(negatives)
            .toArrow()
            .sort_by([(name, "ascending") for name in chunks.columns])
        )
        return pa.record_batch(
            [column.combine_chunks() for column in sample.columns], sample.column_names
        )
