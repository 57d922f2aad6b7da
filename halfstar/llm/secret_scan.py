"""Detect credentials in text using regex rules and a network that scores each candidate in context.

A candidate is a rule match, or any run of token characters that is not a plain word. Rule matches are
always reported. Other candidates are reported if their score reaches the model's threshold.
Scanning requires no shuffle.
"""

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    col,
    concat_ws,
    isnotnull,
    sha2,
    size,
    transform,
    when,
)

from halfstar.llm.buffers import (
    to_binary_array,
    as_lists,
    to_struct_array,
    byte_view,
    concat_ranges,
    find_run_indices,
    rebatch_by_text_bytes,
    slice_by_text_bytes,
)
from halfstar.llm.char_network import CONTEXT_BYTES, CandidateOffsets, score
from halfstar.llm.documents import text_bytes, to_valid_utf8
from halfstar.llm.secret_model import SecretModel
from halfstar.runtime import register_pickle_by_value

register_pickle_by_value(__name__)


class SecretRule(NamedTuple):
    """A regex whose last group (or whole match, if it has none) is a secret when at least ``least`` characters long."""

    kind: str
    pattern: str
    least: int
    # Prefilter regex, run on a fast automaton-based engine. Texts that do not match it cannot match the rule.
    sign: str


# The rules match a value assigned to a sensitive name, a cloud access key id, and a long hexadecimal string.
_ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
RULES = (
    SecretRule("assign", _ASSIGNMENT_PATTERN, 8, _ASSIGNMENT_PATTERN),
    SecretRule("access", "AKIA[A-Z0-9]+", 16, "AKIA"),
    SecretRule("hex", "[0-9a-f]{32,}", 32, "[0-9a-f]{32}"),
)
MODEL_KIND = "learnt"
FINDING_KINDS = (*(rule.kind for rule in RULES), MODEL_KIND)

DEFAULT_RECALL = 0.98
MIN_CANDIDATE_LENGTH = 8

# Character classes for keys and passwords, ordered by how unusual they are inside a word.
_SMALL, _PUNCTUATION, _CAPITAL, _TELLING = range(1, 5)
_TOKEN_CHARACTERS = {
    _SMALL: string.ascii_lowercase,
    _PUNCTUATION: ".-!",
    _CAPITAL: string.ascii_uppercase,
    _TELLING: string.digits + "+/_#$%^&*~",
}
_BYTE_TO_CLASS = bytes(
    next(
        (
            char_class
            for char_class, chars in _TOKEN_CHARACTERS.items()
            if chr(byte) in chars
        ),
        0,
    )
    for byte in range(256)
)

_CHUNK_BYTES = 2**20
_FINDINGS_SCHEMA = "doc_id bigint, findings array<struct<kind: string, start: bigint, end: bigint, probability: double>>"
_CANDIDATES_SCHEMA = (
    "doc_id bigint, rule string, before string, candidate string, after string"
)


def _find_rule_matches(texts: pa.Array, offsets: np.ndarray) -> np.ndarray:
    """Return the rule index, match start, secret start and match end of every rule match."""
    matches = []
    for rule_id, rule in enumerate(RULES):
        pattern = re.compile(rule.pattern.encode())
        for row in np.flatnonzero(
            pc.match_substring_regex(texts, rule.sign).fill_null(False)
        ):
            text_start = offsets[row]
            for match in pattern.finditer(texts[row].as_py()):
                if (
                    match.end() - (secret_start := match.start(pattern.groups))
                    >= rule.least
                ):
                    matches.append(
                        (
                            rule_id,
                            text_start + match.start(),
                            text_start + secret_start,
                            text_start + match.end(),
                        )
                    )
    return np.array(matches, np.int64).reshape(-1, 4).T


def _find_token_runs(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of long token runs that do not look like plain words.

    A run qualifies if it has a digit, a symbol or a lowercase-to-uppercase transition. A trailing dot is stripped.
    """
    classes = np.frombuffer(data.tobytes().translate(_BYTE_TO_CLASS), np.uint8)
    is_token = classes > 0
    continues_run = np.zeros(len(data) + 1, bool)
    continues_run[1:-1] = is_token[1:] & is_token[:-1]
    continues_run[offsets] = False
    starts = np.flatnonzero(is_token & ~continues_run[:-1])
    ends = np.flatnonzero(is_token & ~continues_run[1:]) + 1
    is_unusual = classes == _TELLING
    is_unusual[1:] |= (
        (classes[1:] == _CAPITAL) & (classes[:-1] == _SMALL) & continues_run[1:-1]
    )
    unusual_runs = np.unique(find_run_indices(np.flatnonzero(is_unusual), starts))
    starts = starts[unusual_runs]
    ends = ends[unusual_runs] - (data[ends[unusual_runs] - 1] == ord("."))
    meets_min_length = ends - starts >= MIN_CANDIDATE_LENGTH
    return starts[meets_min_length], ends[meets_min_length]


class Candidates:
    """All candidates in an array of texts, sorted by start and then kind. A rule match may start before its secret."""

    def __init__(self, texts: pa.Array):
        texts = texts.cast(pa.binary())
        self.data, self.bounds = byte_view(texts)
        rule_matches = _find_rule_matches(texts, self.bounds)
        rule_matches = rule_matches[:, np.argsort(rule_matches[1])]
        starts, ends = _find_token_runs(self.data, self.bounds)
        max_match_end = np.append(0, np.maximum.accumulate(rule_matches[3]))[
            np.searchsorted(rule_matches[1], starts, "right")
        ]
        unmatched_runs = np.array(
            [np.full(len(starts), len(RULES)), starts, starts, ends]
        )[:, ends > max_match_end]
        candidates = np.hstack([rule_matches, unmatched_runs])
        self.kinds, self.starts, secret_starts, ends = candidates[
            :, np.lexsort(candidates[:2])
        ]
        self.rows = find_run_indices(self.starts, self.bounds)
        self.places = CandidateOffsets(
            self.bounds[self.rows], secret_starts, ends, self.bounds[self.rows + 1]
        )

    def code_point_spans(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each candidate's start and end as code point offsets within its text."""
        continuation_bytes = np.flatnonzero(self.data & 0xC0 == 0x80)
        text_start, start, end = (
            offsets - np.searchsorted(continuation_bytes, offsets)
            for offsets in (self.places.text_starts, self.starts, self.places.ends)
        )
        return start - text_start, end - text_start


def _extract_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in rebatch_by_text_bytes(batches, _CHUNK_BYTES):
        candidates = Candidates(chunk["text"])
        text_start, start, end, text_end = candidates.places
        boundaries = [
            np.maximum(start - CONTEXT_BYTES, text_start),
            start,
            end,
            np.minimum(end + CONTEXT_BYTES, text_end),
        ]
        text_columns = [
            pa.array(
                [
                    candidates.data[a:b].tobytes().decode(errors="ignore")
                    for a, b in zip(*region_bounds)
                ],
                pa.string(),
            )
            for region_bounds in zip(boundaries, boundaries[1:])
        ]
        rule_names = pa.array([*FINDING_KINDS[:-1], None]).take(candidates.kinds)
        column_names = ["doc_id", "rule", "before", "candidate", "after"]
        yield pa.record_batch(
            [chunk["doc_id"].take(candidates.rows), rule_names, *text_columns],
            column_names,
        )


def list_candidates(docs: DataFrame) -> DataFrame:
    """List all candidates for labelling: ``doc_id``, ``rule`` (nullable), ``before``, ``candidate`` and ``after``."""
    return docs.select(
        col("doc_id").cast("long"), text_bytes().alias("text")
    ).mapInArrow(_extract_candidates, _CANDIDATES_SCHEMA)


class _BatchScanner:
    """Executor-side scanner that processes Arrow batches."""

    def __init__(self, model: SecretModel, threshold: float):
        self._model, self._threshold = model, threshold

    def _judge(self, candidates: Candidates) -> tuple[np.ndarray, np.ndarray]:
        """Score the candidates and return the indices and logits of those to report."""
        logits = score(self._model.weights, candidates.data, candidates.places)
        reported = np.flatnonzero(
            (candidates.kinds < len(RULES)) | (logits >= self._threshold)
        )
        return reported, logits[reported]

    def findings(self, docs: pa.RecordBatch) -> pa.RecordBatch:
        candidates = Candidates(docs["text"])
        (reported, logits), (starts, ends) = (
            self._judge(candidates),
            candidates.code_point_spans(),
        )
        findings = to_struct_array(
            kind=pa.array(FINDING_KINDS).take(candidates.kinds[reported]),
            start=starts[reported],
            end=ends[reported],
            probability=self._model.calibration.probability(logits),
        )
        offsets = np.searchsorted(candidates.rows[reported], np.arange(len(docs) + 1))
        return pa.record_batch(
            {"doc_id": docs["doc_id"], "findings": as_lists(findings, offsets)}
        )

    def masked(self, texts: pa.Array) -> pa.Array:
        candidates = Candidates(texts)
        (reported, _), (_, starts, ends, _), data = (
            self._judge(candidates),
            candidates.places,
            candidates.data.copy(),
        )
        data[concat_ranges(starts[reported], (ends - starts)[reported])] = ord("*")
        return to_binary_array(data, candidates.bounds).cast(pa.binary())


class SecretScanner:
    """Scans for secrets with the rules and a model, at a threshold that achieves ``recall`` on labelled secrets.

    Texts and candidates of any length are scanned in full. Null and empty texts have no findings, duplicate
    rows and null ids each produce an output row, and empty input gives empty output. Other columns may have
    any name.
    """

    def __init__(self, model: SecretModel, recall: float = DEFAULT_RECALL):
        self.model = model
        self.threshold = model.calibration.threshold(recall)

    def scan(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id`` and ``findings``, with fields ``kind``, ``start``, ``end`` and ``probability``.

        Offsets are in code points and ``end`` is exclusive. Findings are sorted by start, with ties in
        ``FINDING_KINDS`` order. Matches of the same rule never overlap, but matches of different rules may.
        """
        texts = docs.select(col("doc_id").cast("long"), to_valid_utf8().alias("text"))
        scanner = _BatchScanner(self.model, self.threshold)
        return texts.mapInArrow(
            lambda batches: map(
                scanner.findings, rebatch_by_text_bytes(batches, _CHUNK_BYTES)
            ),
            _FINDINGS_SCHEMA,
        )

    def redact(self, docs: DataFrame) -> DataFrame:
        """Replace each character of every detected secret with ``*``, preserving text lengths and offsets."""
        scanner = _BatchScanner(self.model, self.threshold)

        @arrow_udf("binary")
        def mask_secrets(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in batches:
                yield from (
                    scanner.masked(texts[rows])
                    for rows in slice_by_text_bytes(texts, _CHUNK_BYTES)
                )

        return docs.withColumn(
            "text", when(isnotnull("text"), mask_secrets(text_bytes()).cast("string"))
        )


def summarise_findings(scanned: DataFrame) -> DataFrame:
    """Return each scanned row's finding counts by kind, a digest of its rule match spans, and all ``spans`` as text.

    Spans are formatted as ``kind:start:end`` and separated by commas.
    """

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    def format_spans(findings: Column) -> Column:
        return array_join(
            transform(
                findings,
                lambda finding: concat_ws(
                    ":", finding["kind"], finding["start"], finding["end"]
                ),
            ),
            ",",
        )

    counts = {
        kind: size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
        for kind in FINDING_KINDS
    }
    model_count = counts.pop(MODEL_KIND)
    digest = sha2(format_spans(filter_by_kind(*counts)), 256).alias("base_sha256")
    return scanned.select(
        "doc_id",
        *counts.values(),
        digest,
        format_spans(col("findings")).alias("spans"),
        model_count,
    )
