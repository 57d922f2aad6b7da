"""Tests for the suffix index and repeated-substring removal against brute-force window counting."""

import hashlib
import random
import re
from collections import Counter

import pyarrow as pa
import pytest

from halfstar.llm import queries, repeats, suffix_index
from halfstar.llm.repeats import (
    RepeatThreshold,
    find_repeats,
    remove_repeats,
    find_repeated_spans,
)
from halfstar.llm.suffix_index import (
    SuffixIndex,
    get_level_ranges,
    merge_levels,
    merge_scan,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    read_table_rows,
    add_conflicting_columns,
)
from tests.support import physical_plan, rows_of


def _windows(content: bytes, rule: RepeatThreshold) -> list[tuple[int, int]]:
    """Return the byte ranges of all ``min_bytes`` windows and of any shorter ``min_words`` windows.

    Word windows are included both with and without their leading and trailing punctuation.
    """
    windows = {
        (pos, pos + rule.min_bytes) for pos in range(len(content) - rule.min_bytes + 1)
    }
    words = list(re.finditer(rb"\S+", content))
    token_pattern = re.compile(rb"[0-9A-Za-z\x80-\xff]+")
    for first, last in (
        zip(words, words[rule.min_words - 1 :]) if rule.min_words else ()
    ):
        start_token = [first, *token_pattern.finditer(content, *first.span())][-1]
        end_token = token_pattern.search(content, *last.span()) or last
        spans = (first.start(), last.end()), (start_token.start(), end_token.end())
        windows |= {
            (start, end) for start, end in spans if end - start < rule.min_bytes
        }
    return sorted(windows)


def _brute_force(
    rows: list[tuple], *min_lengths: int, keep_first: bool = False
) -> list[tuple]:
    """Find repeats by counting every window. With ``keep_first``, ``rows`` must be sorted by document ID."""
    contents = [(text or "").encode() for _, text in rows]
    rule = RepeatThreshold(*min_lengths)
    counts = Counter(
        content[start:end]
        for content in contents
        for start, end in _windows(content, rule)
    )
    result, first_occurrences = [], {}
    for (doc_id, _), content in zip(rows, contents):
        repeat_mask = bytearray(len(content))
        for start, end in _windows(content, rule):
            window = content[start:end]
            location = (doc_id, start)
            if counts[window] > 1 and not (
                keep_first
                and first_occurrences.setdefault(window, location) == location
            ):
                repeat_mask[start:end] = b"\1" * (end - start)
        kept_bytes = bytes(
            byte for byte, is_repeat in zip(content, repeat_mask) if not is_repeat
        )
        result.append(
            (
                doc_id,
                len(content),
                [match.span() for match in re.finditer(b"\1+", repeat_mask)],
                kept_bytes,
            )
        )
    return result


def _adversarial_texts(width: int) -> list[str | None]:
    """Return texts that stress repeat detection.

    Covers repeats just under, at and over ``width``, periodic text, one passage in many contexts, and a small alphabet.
    """
    rng = random.Random(width)
    source = "".join(rng.choices("abcdefgh", k=12 * width))
    texts = [
        f"{delimiter}{source[2 * width * n :][: width - 1 + n]}{delimiter}"
        for n in range(3)
        for delimiter in "XY"
    ]
    texts += [
        "z" * width,
        "y" * (width + 1),
        "\0" * 3 * width,
        "xyz" * width + "!",
        source[: width // 2],
    ]
    texts += [
        f"{random_text(n, 3)}{source[7 * width + n % 7 : 9 * width - n % 11]}{random_text(n % 40, 4)}"
        for n in range(120)
    ]
    starts = range(9 * width, 11 * width, width // 3)
    texts += [
        f"<{source[start : start + rng.randint(width, 2 * width)]}>" for start in starts
    ]
    texts += ["".join(rng.choices("\0a", k=rng.randint(0, 60))) for _ in range(30)]
    for n, pattern in enumerate(["q", "pq", "qqqqqqqqqqp", random_text(7, 3)] * 6):
        texts.append(
            random_text(n, n % 3)
            + (pattern * 4 * width)[: rng.randint(width - 2, 3 * width)]
            + random_text(n + 1, n % 5)
        )
    return [*texts, random_text(900, 40_000) + random_text(900, 200), *EDGE_CASE_TEXTS]


@pytest.mark.parametrize(
    ("width", "group_matches"), [(400, (256, 16_384)), (400, (2, 20)), (11, (2, 50))]
)
def test_spans_match_brute_force(
    spark, no_broadcast, monkeypatch, width, group_matches
):
    monkeypatch.setattr(repeats, "GROUP_MATCHES", group_matches)
    duplicate_row = (-2, random_text(901, 80))
    rows = [
        (None, random_text(902, 80) * 2),
        duplicate_row,
        duplicate_row,
        (-1, random_text(903, 70)),
        (-1, random_text(904, 80) * 2),
    ]
    rows += enumerate(_adversarial_texts(width))
    docs = add_conflicting_columns(
        documents(spark, rows), ["spans", "doc", "content", "kept"]
    )
    assert rows_of(find_repeats(docs, width)) == _brute_force(rows, width)


@pytest.mark.parametrize("keep_first", [False, True])
def test_single_index_supports_two_thresholds_and_keep_first(
    spark, monkeypatch, keep_first
):
    monkeypatch.setattr(repeats, "GROUP_MATCHES", (2, 50))
    monkeypatch.setattr(repeats, "_SECTION_BYTES", 64)
    texts = [
        text
        for width in (24, 40)
        for text in _adversarial_texts(width)
        if len(text or "") < 10_000
    ]
    rows = [(-2, random_text(901, 80)), (-2, random_text(901, 80)), *enumerate(texts)]
    result = find_repeats(
        documents(spark, rows[::-1]),
        40,
        also={"short": RepeatThreshold(24, 3)},
        keep_first=keep_first,
    )
    expected_long, expected_short = (
        _brute_force(rows, *rule, keep_first=keep_first) for rule in ((40,), (24, 3))
    )
    assert rows_of(result) == [
        (*long_row, short_row[2])
        for long_row, short_row in zip(expected_long, expected_short)
    ]


def test_large_periodic_text_samples_few_suffixes(spark):
    size = 8 * 2**20
    rows = [(1, f"<{' ' * size}>"), (2, f"({'ab' * (size // 2)})")]
    batch = pa.record_batch({"doc": [0], "text": [rows[1][1][: 2**20]]})
    assert len(suffix_index._sample(batch, 240, 400)) < 400
    docs = documents(spark, rows)
    result = find_repeats(docs, batches=1).select("spans", "kept")
    assert rows_of(result) == [([(1, size + 1)], b"()"), ([(1, size + 1)], b"<>")]
    assert rows_of(remove_repeats(docs, 240, 1, 51, keep_first=True)) == [
        (1, "< >"),
        (2, "(ab)"),
    ]


def test_level_ranges_follow_binary_decomposition_of_batch_count():
    assert [get_level_ranges(n) for n in (0, 1, 4)] == [[], [range(1)], [range(4)]]
    assert get_level_ranges(13) == [range(8), range(8, 12), range(12, 13)]


def test_index_merges_levels_incrementally_and_recovers_from_failed_batch(
    spark, no_broadcast, tmp_path, monkeypatch
):
    rows = [(n, f"{n}{random_text(n % 3, 70)}{n}") for n in range(5)]
    index = SuffixIndex(spark, str(tmp_path / "it's"), buckets=2)
    for row in rows[:3]:
        index.add(documents(spark, [row]))
    assert (
        index.matches().isEmpty() and len(list(tmp_path.glob("*/batch-*/level"))) == 2
    )

    levels = [index._read(index._path(level[-1], "level")) for level in index.levels()]
    assert "Exchange" not in physical_plan(merge_scan(*levels)) + physical_plan(
        merge_levels(*levels)
    )
    assert merge_levels(levels[0], levels[0]).count() == levels[0].count()

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(suffix_index, "merge_levels", lambda *levels: 1 / 0)
        index.add(documents(spark, rows[3:4]))
    reopened_index = SuffixIndex(spark, str(tmp_path / "it's"), buckets=2)
    for row in rows[3:]:
        reopened_index.add(documents(spark, [row]))
    assert reopened_index.levels() == [range(4), range(4, 5)]
    result = find_repeated_spans(reopened_index, documents(spark, rows)).select(
        "doc.id", "spans"
    )
    assert rows_of(result) == [
        (doc_id, spans) for doc_id, _, spans, _ in _brute_force(rows, 400) if spans
    ]


def test_remove_repeats_preserves_utf8_boundaries_and_schema(spark):
    # In UTF-8, é and © share their last byte, and ä and ö share their first byte.
    passage = random_text(0, 70)
    rows = [
        (1, f"é{passage}ä"),
        (2, f"©{passage}ö and more"),
        (3, passage),
        (4, None),
        (5, ""),
        (6, "alone"),
    ]
    docs = documents(spark, rows).selectExpr("*", "CAST(-1 AS BIGINT) AS n_chars")
    docs = add_conflicting_columns(docs, ["spans", "content"])
    result = remove_repeats(docs, batches=1)
    assert result.dtypes == docs.dtypes
    expected = [
        (1, "éä", 2),
        (2, "©ö and more", 11),
        (4, None, -1),
        (5, "", -1),
        (6, "alone", -1),
    ]
    assert [row[:3] for row in rows_of(result)] == expected


def test_empty_input_returns_no_rows(spark):
    assert find_repeats(documents(spark, [])).collect() == []


def test_query_matches_brute_force(spark, small_data):
    rows = read_table_rows(small_data, "documents", "doc_id", "text")
    expected = [
        (
            doc_id,
            size,
            size - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
            size - len(strict_row[3]),
        )
        for (doc_id, size, spans, kept_bytes), strict_row in zip(
            _brute_force(rows, 400), _brute_force(rows, 240, 51)
        )
    ]
    assert rows_of(queries.repeated_passages(spark, small_data)) == sorted(expected)
