"""Tests for license detection against a brute-force sliding-window search."""

import math
import random
from collections import Counter

import pytest

from halfstar.llm import licenses, queries
from halfstar.llm.license_templates import (
    BASE_PHRASES,
    NOTICES,
    TEMPLATES,
    LicenseTemplate,
)
from halfstar.llm.licenses import LicenseIndex
from halfstar.sources.tables import create_small_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    read_table_rows,
    add_conflicting_columns,
    split_words,
)
from tests.support import physical_plan, rows_of

TEMPLATES_SCHEMA = "label string, text string, key_phrases array<string>"


def _base_summary(doc_id: int | None, text: str | None) -> tuple:
    words = split_words(text)
    phrases = [(split_words(phrase.text), phrase.label) for phrase in BASE_PHRASES]
    matches = [
        (pos, label)
        for pos in range(len(words))
        for phrase, label in phrases
        if words[pos : pos + len(phrase)] == phrase
    ]
    starts = [pos for pos, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        doc_id,
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


def _find_matches(spark, texts: list[str], templates=TEMPLATES) -> list[list[tuple]]:
    scanned = rows_of(LicenseIndex(templates).scan(documents(spark, enumerate(texts))))
    return [
        [(match.label, match.start, match.score) for match in matches]
        for _, _, matches in scanned
    ]


def test_query_finds_all_base_phrase_occurrences_without_python_udf_or_shuffle(
    spark, medium_data, tmp_path
):
    texts = [
        text for (text,) in read_table_rows(medium_data, "documents", "text")
    ] + EDGE_CASE_TEXTS
    texts += [
        "cc cc by nc_CC-BY-NC cc by",
        "MIT license",
        "the mit license under the MİT license",
    ]
    texts += ["Apache License, Version 2.0"]
    texts += [
        "under the mit licenseé",
        "cc by nc " * 3000,
        random_text(0, 100_000) + "\nUNDER the\tMIT license",
    ]
    rows = [(None, "cc by nc"), (0, texts[0]), *enumerate(texts)]
    docs = add_conflicting_columns(
        documents(spark, rows), ["words", "votes", "matches", "score"]
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))

    report = queries.license_report(spark, str(tmp_path))
    plan = physical_plan(report)
    actual = rows_of(report)
    assert [row[:6] for row in actual] == [_base_summary(*row) for row in rows]
    for *_, base_labels, labels, score in actual:
        assert set(base_labels.split(",")) - {""} <= set(
            labels.split(",")
        ) and score == (1.0 if labels else 0.0)
    assert any("gpl-3" in row[6] for row in actual)
    assert plan.count("regexp_extract_all") == 1 and not any(
        node in plan for node in ("Python", "Arrow", "Exchange")
    )


def test_every_template_matches_its_own_text_at_correct_offset(spark):
    actual = _find_matches(
        spark,
        [
            f"{random_text(0, 7)} {template.text} {random_text(1, 3)}"
            for template in TEMPLATES
        ],
    )
    assert all(
        (template.label, 7, 1.0) in matches
        for template, matches in zip(TEMPLATES, actual)
    )


def test_reworded_notice_matches_once_and_requires_key_phrases(spark):
    notice = NOTICES[0].text
    reworded, negated, fragment = _find_matches(
        spark,
        [
            notice.replace(
                "a copy of this software", "one or more copies of this program"
            ),
            notice.replace("without restriction", "with restriction"),
            "Permission is hereby granted without restriction",
        ],
    )
    assert [(label, 0.3 < score < 0.9) for label, _, score in reworded] == [
        ("mit", True)
    ]
    assert negated == fragment == []


def test_custom_templates_can_be_single_word_or_self_overlapping(spark):
    actual = _find_matches(
        spark,
        ["La la LA, Libre"],
        [LicenseTemplate("song", "la la"), LicenseTemplate("free", "libre")],
    )
    assert actual == [[("song", 0, 1.0), ("song", 1, 1.0), ("free", 3, 1.0)]]
    with pytest.raises(ValueError, match="needs a word"):
        LicenseIndex([LicenseTemplate("blank", "...")])


def test_common_license_references_get_only_the_expected_label(spark):
    expected = {
        "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License": {
            "cc-by-nc"
        },
        "the Creative Commons Attribution-Share Alike 3.0 Unported license": {
            "cc-by-sa"
        },
        "see https://creativecommons.org/licenses/by-nc-nd/2.5/": {"cc-by-nc-nd"},
        "Photo: CC BY 3.0": {"cc-by"},
        "CC BY-ND 4.0": {"cc-by-nd"},
        "// SPDX-License-Identifier: MPL-2.0": {"mpl-2"},
        "# SPDX-License-Identifier: LGPL-2.1-or-later": {"lgpl"},
        "SPDX-License-Identifier: AGPL-3.0-only": {"agpl"},
        "I was put on cc by a creative colleague, who takes artistic license with attribution": set(),
    }
    assert [
        {label for label, *_ in matches}
        for matches in _find_matches(spark, list(expected))
    ] == list(expected.values())


def _brute_force_matches(text: str) -> list[tuple]:
    """Return the expected matches by comparing every template at every word offset."""
    words, tokenized_templates, matches = (
        split_words(text),
        [split_words(template.text) for template in TEMPLATES],
        [],
    )
    doc_freq = Counter(word for tokens in tokenized_templates for word in set(tokens))
    for template_index, (template, tokens) in enumerate(
        zip(TEMPLATES, tokenized_templates)
    ):
        weights = [math.log(1 + len(TEMPLATES) / doc_freq[word]) for word in tokens]
        by_rarity = sorted(
            (word.isdigit(), doc_freq[word], -len(word), pos)
            for pos, word in enumerate(tokens)
        )
        tolerance, n_anchors = (8, 8) if template.key_phrases else (0, 2)
        anchors, candidates = {pos for *_, pos in by_rarity[:n_anchors]}, []
        phrases = [
            " ".join(["", *split_words(phrase), ""])
            for phrase in template.key_phrases or [template.text]
        ]
        for start in range(1 - len(tokens), len(words)):
            overlap = range(max(0, -start), min(len(tokens), len(words) - start))
            matched_positions = {
                pos for pos in overlap if words[start + pos] == tokens[pos]
            }
            if len(matched_positions & anchors) >= min(3, len(anchors)):
                context = " ".join(
                    [
                        "",
                        *words[
                            max(0, start - tolerance) : start + len(tokens) + tolerance
                        ],
                        "",
                    ]
                )
                if all(phrase in context for phrase in phrases):
                    candidates.append(
                        (
                            -sum(weights[pos] for pos in matched_positions)
                            / sum(weights),
                            max(0, start),
                        )
                    )
        best = [
            match
            for match in candidates
            if match
            == min(
                other for other in candidates if abs(other[1] - match[1]) <= tolerance
            )
        ]
        matches += [
            (start, template_index, template.label, -neg_score)
            for neg_score, start in best
        ]
    return sorted((label, start, round(score, 9)) for start, _, label, score in matches)


def test_labels_offsets_and_scores_match_brute_force(spark):
    # Synthetic data: notices with words inserted, deleted and replaced.
    rng, texts = random.Random(0), []
    for seed in range(40):
        words = f"{rng.choice(NOTICES).text} {random_text(seed, 3)} {rng.choice(TEMPLATES).text}".split()
        for pos in rng.sample(range(len(words)), seed % 4):
            words[pos : pos + rng.randint(0, 2)] = ["other"] * rng.randint(0, 2)
        texts.append(" ".join(words))
    actual = [
        sorted((label, pos, round(score, 9)) for label, pos, score in row)
        for row in _find_matches(spark, texts)
    ]
    assert actual == [_brute_force_matches(text) for text in texts]
    assert sum(score < 1 for row in actual for *_, score in row) > 5


def test_loads_hundreds_of_full_text_templates_from_table(spark, monkeypatch):
    # Synthetic data: random words are used in place of real license texts.
    texts = [random_text(seed, 400) for seed in range(300)]
    rows = [
        (f"own-{n}", text, [" ".join(text.split()[50:54]), None, "?"])
        for n, text in enumerate(texts)
    ]
    rows += [
        rows[7],
        (None, "unnamed", None),
        ("blank", None, None),
        ("blank", "...", []),
        ("short", "Libre!", None),
    ]
    templates_df = add_conflicting_columns(
        create_small_table(spark, rows, TEMPLATES_SCHEMA), ["words"]
    )
    index = LicenseIndex.from_table(templates_df)
    docs = documents(
        spark,
        enumerate(
            [f"libre {texts[7]} CC BY-NC", texts[299].rsplit(" ", 100)[0], "unnamed"]
        ),
    )
    actual = [
        [(m.label, m.start, round(m.score, 2)) for m in matches]
        for *_, matches in rows_of(index.scan(docs))
    ]
    assert actual == [
        [("short", 0, 1), ("own-7", 1, 1), ("cc-by-nc", 401, 1)],
        [("own-299", 0, 0.75)],
        [],
    ]
    assert len(index.templates) == len(TEMPLATES) + 301
    assert LicenseIndex.from_table(templates_df.limit(0)).templates == list(TEMPLATES)
    assert "from_json" not in physical_plan(LicenseIndex().scan(docs))
    monkeypatch.setattr(licenses, "MAX_TEMPLATE_BYTES", 1000)
    with pytest.raises(ValueError, match="a part at a time"):
        LicenseIndex.from_table(templates_df)


def test_empty_input_returns_no_rows(spark):
    assert _find_matches(spark, []) == []
