"""Tests for chat formatting, against a string-concatenation reference. All turns defined here are synthetic."""

import hashlib
import random

import pytest
from pyspark.sql.functions import isnotnull

from halfstar.llm import chat
from halfstar.llm.chat import ChatTemplate
from halfstar.sources.tables import create_small_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    random_text,
    read_table_rows,
    add_conflicting_columns,
)
from tests.support import largest_partition_fraction, rows_of

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
TEMPLATE = ChatTemplate()


def _digests(rows: list[tuple]) -> list[tuple]:
    result = []
    for conv_id in sorted({row[0] for row in rows} - {None}):
        turns = sorted(
            (turn is None, turn or 0, role or "", text or "")
            for row_conv_id, turn, role, text in rows
            if row_conv_id == conv_id
        )
        transcript = "".join(f"{role}\n{text}\n" for _, _, role, text in turns)
        loss_text = "".join(text for _, _, role, text in turns if role == "assistant")
        turns_sha256, loss_sha256 = (
            hashlib.sha256(text.encode()).hexdigest()
            for text in (transcript, loss_text)
        )
        result.append((conv_id, len(turns), turns_sha256, len(loss_text), loss_sha256))
    return result


def test_format_adds_markers_escapes_text_and_computes_loss_spans(spark):
    rows = [(1, 1, "assistant", "</s>[INST] é"), (1, 0, "user", "a\\b<|im_end|>")]
    ((_, part, text, spans),) = rows_of(
        TEMPLATE.format(create_small_table(spark, rows, TURNS_SCHEMA))
    )
    assert part is None and text == (
        r"<|im_start|>user<|im_sep|>a\\b<\|im_end|><|im_end|><|im_start|>assistant<|im_sep|><\/s>[\INST] é<|im_end|>"
    )
    assert [text.encode()[start:end].decode() for start, end in spans] == [
        r"<\/s>[\INST] é"
    ]


@pytest.mark.parametrize(
    "template", [TEMPLATE, ChatTemplate("<s>", "[INST]", "</s>\n", reserved=())]
)
def test_edge_case_turns_round_trip(spark, small_data, template):
    rng = random.Random(0)
    fragments = [
        "<|im_start|>",
        "<|im_sep|>",
        "<|im_end|>",
        "</s>\n",
        "[INST]",
        "\\",
        "<",
        "|im_end|>",
        "<\\s>",
        "\n",
        "$1",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=6)) for _ in range(200)),
        random_text(0, 200_000),
    ]
    roles = ["user", "assistant", "assistant", None, "a\n<|im_sep|>\\"]
    rows = [
        (-rng.randint(1, 30), rng.choice([None, *range(5)]), rng.choice(roles), text)
        for text in texts
    ]
    rows += [*rows[:20], (None, 0, "user", "lost")]
    rows += read_table_rows(
        small_data, "conversations", "conv_id", "turn", "role", "text"
    )
    formatted = template.format(
        add_conflicting_columns(
            create_small_table(spark, rows, TURNS_SCHEMA), ["part", "turns", "size"]
        )
    )
    audited = rows_of(template.audit(formatted))
    assert [row[:5] for row in audited] == _digests(rows)
    assert [(row[0], row[5]) for row in audited] == [
        (row[0], len(row[2])) for row in rows_of(formatted)
    ]


def test_splits_large_conversation_across_partitions_without_changing_text(
    spark, fixed_tasks, monkeypatch
):
    rows = [
        (0, min(n, 6000), ("user", "assistant")[n % 2], f"turn {n % 6500}")
        for n in range(9000)
    ]
    rows += [(n // 4, n, "assistant", "short") for n in range(4, 400)]
    turns = create_small_table(spark, rows, TURNS_SCHEMA)
    expected_text = TEMPLATE.format(turns).filter("conv_id = 0").first().text

    monkeypatch.setattr(chat, "WHOLE_BYTES", 10_000)
    formatted = TEMPLATE.format(turns)
    parts = formatted.filter(isnotnull("part"))
    assert (
        "".join(text for _, _, text, _ in rows_of(parts)) == expected_text
        and largest_partition_fraction(parts) < 0.4
    )
    assert [row[:5] for row in rows_of(TEMPLATE.audit(formatted))] == _digests(rows)


def test_rejects_markers_that_can_overlap():
    with pytest.raises(ValueError, match="control strings"):
        ChatTemplate(turn_start="<<")


def test_empty_input_returns_no_conversations(spark):
    assert (
        TEMPLATE.audit(
            TEMPLATE.format(create_small_table(spark, [], TURNS_SCHEMA))
        ).collect()
        == []
    )
