"""Tests for secret scanning. All credentials in this file are random or synthetic."""

import hashlib
import math
import random
import re
import string

import numpy as np
import pytest

from halfstar.llm.char_network import (
    ForwardPass,
    CandidateOffsets,
    init_weights,
    score,
    sigmoid,
)
from halfstar.llm.secret_model import Calibration, SecretTrainer, load_model, save_model
from halfstar.llm.secret_scan import SecretScanner, list_candidates, summarise_findings
from halfstar.sources.tables import create_small_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    read_table_rows,
    add_conflicting_columns,
)
from tests.support import physical_plan, rows_of

LABELLED_SCHEMA = "before string, candidate string, after string, is_secret boolean"
PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 16),
    "hex": ("[0-9a-f]+", 0, 32),
}


def labelled(seed):
    """Generate a labelled row. Random keys are secrets unless preceded by "build"; numbered names never are."""
    rng = random.Random(seed)
    key = "".join(
        rng.choices(string.ascii_letters + string.digits, k=rng.randint(20, 140))
    )
    name = "_".join(re.findall("[a-z]+", random_text(seed, 3))) + str(
        rng.randint(1000, 9999)
    )
    prefix, candidate = rng.choice(
        [
            (" Bearer ", key),
            (" ", key),
            (" build ", key),
            (" Bearer ", name),
            (" ", name),
        ]
    )
    return (
        random_text(seed + 1, 6) + prefix,
        candidate,
        " " + random_text(seed + 2, 6),
        candidate == key and prefix != " build ",
    )


def expected_rule_spans(text):
    spans = [
        (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
        for rule_index, (kind, (pattern, group, min_length)) in enumerate(
            PATTERNS.items()
        )
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [span for _, _, span in sorted(spans)]


@pytest.fixture(scope="module")
def findings(spark):
    edge_cases = [
        (None, "x9" * 900, None, False),
        ("a", None, "b", True),
        ("a", "", "b", True),
        ("a", "b7b7b7b7", "c", None),
    ]
    df = create_small_table(
        spark, [*map(labelled, range(4000)), *edge_cases, *edge_cases], LABELLED_SCHEMA
    )
    return add_conflicting_columns(df, ["text", "end"])


@pytest.fixture(scope="module")
def scanner(findings):
    return SecretScanner(SecretTrainer().fit(findings))


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = {
        name: values + rng.normal(0, 0.05, values.shape)
        for name, values in init_weights(1).items()
    }
    data = rng.integers(32, 127, 150).astype(np.uint8)
    pieces = CandidateOffsets(
        *np.array([[0, 90], [40, 90], [60, 140], [90, 150]])
    ).pieces()[0]
    logit_gradients = np.array([1.0, -2.0])
    gradients = ForwardPass(weights, data, pieces).gradients(logit_gradients)
    for name, values in weights.items():
        step = rng.normal(0, 1e-7, values.shape)
        logits_plus, logits_minus = (
            ForwardPass(weights | {name: values + sign * step}, data, pieces).logits
            for sign in (1, -1)
        )
        assert (gradients[name] * step).sum() == pytest.approx(
            logit_gradients @ (logits_plus - logits_minus) / 2, rel=1e-4
        ), name


def test_batched_scores_match_individual_scores():
    data = np.random.default_rng(0).integers(1, 127, 2000).astype(np.uint8)
    weights = init_weights(1)
    offsets = CandidateOffsets(
        *np.array([[0, 20, 100], [0, 50, 110], [20, 70, 1990], [20, 100, 2000]])
    )
    individual_scores = [
        score(weights, data, CandidateOffsets(*np.array(offsets)[:, [row]]))[0]
        for row in range(3)
    ]
    assert score(weights, data, offsets) == pytest.approx(individual_scores, abs=1e-5)


def test_calibration_recovers_true_odds_and_thresholds_meet_target_recall():
    logits = np.arange(-8, 8, 1 / 32)
    probabilities = sigmoid(0.5 * (logits + 1 / 64) - 1)
    calibration = Calibration(logits, 1000 * probabilities, 1000 * (1 - probabilities))
    assert calibration.line == pytest.approx((0.5, -1), abs=1e-3)
    assert calibration.threshold(0.1) == pytest.approx(2, abs=0.01)
    for recall in (0.9, 0.99):
        assert (
            recall
            <= calibration.rates(calibration.threshold(recall))[0]
            < recall + 0.005
        )
    small_sample_calibration = Calibration(
        np.array([-3.0, -2.0, 5.0]), np.array([0.0, 1, 3]), np.array([50.0, 20, 0])
    )
    assert small_sample_calibration.threshold(0.99) == -2


def test_detects_unseen_secrets_from_characters_and_context(spark, scanner):
    unseen_rows = [labelled(seed) for seed in range(10_000, 11_500)]
    findings_by_doc = dict(
        rows_of(
            scanner.scan(
                documents(spark, enumerate("".join(row[:3]) for row in unseen_rows))
            )
        )
    )
    detected_by_label = {True: [], False: []}
    for doc_id, (before, candidate, _, is_secret) in enumerate(unseen_rows):
        detected_by_label[is_secret].append(
            ("learnt", len(before), len(before + candidate))
            in [f[:3] for f in findings_by_doc[doc_id]]
        )
    assert (
        np.mean(detected_by_label[True]) >= 0.98
        and np.mean(detected_by_label[False]) <= 0.02
    )
    assert (
        np.mean(
            [
                finding.probability
                for doc_findings in findings_by_doc.values()
                for finding in doc_findings
            ]
        )
        > 0.9
    )


def test_rule_findings_match_reference_regexes(spark, scanner, small_data):
    fragments = ["Token", "API_key", "paſſwd", "toKen", "secret", *" :='\"é🙂\n"]
    fragments += ["AKIA", "ABCDEF123456", "abcdef0123456789"]
    rng = random.Random(5)
    texts = [
        text for (text,) in read_table_rows(small_data, "documents", "text")
    ] + EDGE_CASE_TEXTS
    texts += ["".join(rng.choices(fragments, k=40)) for _ in range(1500)]
    texts += [
        "token=secret: abcdefghij",
        "é" * 2_000_000 + "f" * 32,
        "f" * 16,
        "f" * 16,
    ]
    rows = [*enumerate(texts), (-1, "passwd=12345678"), (-1, "passwd=12345678")]
    scanned_df = scanner.scan(
        add_conflicting_columns(documents(spark, rows), ["findings", "spans"])
    )
    assert "Exchange" not in physical_plan(scanned_df)
    report = rows_of(summarise_findings(scanned_df))
    assert all(sum(row[column] for row in report) > 20 for column in (1, 2, 3))
    for (doc_id, text), row in zip(sorted(rows), report, strict=True):
        spans = expected_rule_spans(text)
        counts = [sum(span.startswith(kind) for span in spans) for kind in PATTERNS]
        assert row[:5] == (
            doc_id,
            *counts,
            hashlib.sha256(",".join(spans).encode()).hexdigest(),
        )
        assert [
            span for span in row[5].split(",") if span and not span.startswith("learnt")
        ] == spans


def test_detects_key_at_end_of_very_long_candidate(spark, scanner):
    benign_text = "some_name_1234_" * 5000
    key = "".join(random.Random(0).choices(string.ascii_letters + string.digits, k=250))
    findings_by_doc = dict(
        rows_of(
            scanner.scan(documents(spark, [(1, benign_text), (2, benign_text + key)]))
        )
    )
    assert findings_by_doc[1] == [] and [
        finding[:3] for finding in findings_by_doc[2]
    ] == [("learnt", 0, len(benign_text + key))]


def test_redaction_masks_only_secrets(spark, scanner):
    key = "Zq8LmP2xW7vKd41RtY6bNc3H"
    docs = documents(
        spark,
        [
            (1, f"é token: 'hunter2hunter2', Bearer {key}. See page_name_2024"),
            (2, None),
            (3, ""),
        ],
    )
    assert rows_of(scanner.redact(docs)) == [
        (1, f"é token: '{'*' * 14}', Bearer {'*' * len(key)}. See page_name_2024"),
        (2, None),
        (3, ""),
    ]


def test_lists_candidates_for_labelling(spark):
    docs = documents(
        spark,
        [
            (None, "Ordinary well-known words, secret=abcdefgh and camelCaseName."),
            (2, None),
        ],
    )
    assert rows_of(list_candidates(docs)) == [
        (None, None, "nown words, secret=abcdefgh and ", "camelCaseName", "."),
        (
            None,
            "assign",
            "dinary well-known words, secret=",
            "abcdefgh",
            " and camelCaseName.",
        ),
    ]


def test_sampled_fit_is_independent_of_partitioning_and_calibrates_on_all_held_out_rows(
    findings, scanner
):
    model, repartitioned_model = (
        SecretTrainer(max_findings=100, steps=5).fit(df)
        for df in (findings, findings.repartition(5))
    )
    assert all(
        np.array_equal(model.weights[name], repartitioned_model.weights[name])
        for name in model.weights
    )
    assert (
        model.calibration.secrets.sum() == scanner.model.calibration.secrets.sum() > 300
    )


def test_saved_model_round_trips_and_cannot_be_overwritten(spark, scanner, tmp_path):
    save_model(spark, scanner.model, path := str(tmp_path / "model.json"))
    loaded_model = load_model(spark, path)
    docs = documents(
        spark, [(seed, "".join(labelled(seed)[:3])) for seed in range(20_000, 20_100)]
    )
    assert rows_of(SecretScanner(loaded_model).scan(docs)) == rows_of(
        scanner.scan(docs)
    )
    assert loaded_model.calibration.threshold(
        0.999
    ) == scanner.model.calibration.threshold(0.999)
    with pytest.raises(FileExistsError):
        save_model(spark, loaded_model, path)


def test_reports_only_rule_findings_without_labels(spark):
    scanner = SecretScanner(
        SecretTrainer().fit(create_small_table(spark, [], LABELLED_SCHEMA))
    )
    assert (
        scanner.threshold == math.inf
        and scanner.scan(documents(spark, [])).count() == 0
    )
    report_df = summarise_findings(
        scanner.scan(documents(spark, [(1, "Zq8LmP2xW7vKd41RtY6bNc3H token=abcdefgh")]))
    )
    assert report_df.first().spans == "assign:25:39"
