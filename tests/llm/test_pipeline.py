"""End-to-end tests for the corpus pipeline, using a small corpus with one synthetic case per stage."""

import string
from pathlib import Path

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from halfstar.llm.tables import get_tokenizer_path
from halfstar.sources.tables import create_small_table
from tests.llm.support import documents, random_text, add_conflicting_columns
from tests.support import rows_of


def _write_folder(
    spark, data_dir: Path, rows: list[tuple], labels: list[tuple], items: list[tuple]
) -> list[str]:
    docs = documents(spark, rows).selectExpr(
        "*", "CAST(NULL AS STRING) AS lang", "CAST(length(text) AS BIGINT) AS n_chars"
    )
    docs = add_conflicting_columns(docs, ["toxic", "kept", "spans", "doc", "encoded"])
    docs.write.parquet(str(data_dir / "documents.parquet"))
    create_small_table(spark, labels, "doc_id bigint, toxic int").write.parquet(
        str(data_dir / "labels.parquet")
    )
    create_small_table(spark, items, "item_id bigint, text string").write.parquet(
        str(data_dir / "benchmark.parquet")
    )
    return docs.columns


def test_applies_every_stage_and_leaves_clean_documents_unchanged(spark, tmp_path):
    question = random_text(500, 15)
    passage = random_text(501, 51)
    clean_rows = [
        (None, "no id"),
        (-3, None),
        (-2, ""),
        (-1, "twice"),
        (-1, "twice"),
        *((n, random_text(n, 60)) for n in range(40)),
    ]
    clean_rows.append((40, random_text(40, 50_000)))
    # Synthetic data: "grawlix" is a placeholder for a toxic word.
    toxic_rows = [
        (n, random_text(n, 60) + " grawlix" * (1 + n % 3)) for n in range(100, 131)
    ]
    dropped_rows = [
        (200, random_text(0, 60)),
        (201, random_text(1, 58)),
        (202, f"{random_text(202, 30)} {question}"),
    ]
    shared_passage_rows = [
        (300, f"{random_text(300, 30)}({passage})"),
        (301, f"two[{passage}]"),
    ]
    labels = [(n, 0) for n in range(30)] + [(n, 1) for n in range(100, 130)]
    columns = _write_folder(
        spark,
        tmp_path,
        clean_rows + toxic_rows + dropped_rows + shared_passage_rows,
        labels,
        [(1, question)],
    )

    result = corpus_pipeline.run(spark, str(tmp_path))
    encode = SentencePieceProcessor(model_file=get_tokenizer_path()).encode
    assert result.columns == [*columns, "token_ids", "n_tokens", "parity"]
    assert rows_of(
        result.select("doc_id", "text", "n_chars", "token_ids", "parity")
    ) == [
        (doc_id, text, None if text is None else len(text), encode(text or ""), True)
        for doc_id, text in [*clean_rows, shared_passage_rows[0], (301, "two[]")]
    ]


def test_deduplicates_passages_over_fifty_words_regardless_of_word_length(
    spark, tmp_path
):
    shortest_passage = " ".join(string.ascii_letters[:51])
    fifty_words = " ".join(map(str, range(50)))
    table = "\n".join(f"| é{n} | - |" for n in range(11))
    cases = [
        (f"one {shortest_passage} two", "one  two"),
        (f"three({shortest_passage})four", "three()four"),
        (f"five {table} six {table} seven", f"five {table} six  seven"),
        *(
            (text, text)
            for text in (
                f"eight {fifty_words} nine",
                f"ten {fifty_words} eleven",
                shortest_passage[::-1],
                "",
                None,
            )
        ),
    ]
    docs = documents(
        spark,
        [
            (99, shortest_passage),
            (-1, shortest_passage),
            *enumerate(text for text, _ in cases),
        ],
    )
    result = corpus_pipeline.cut_repeated_passages(spark, docs, str(tmp_path))
    assert rows_of(result) == [
        (-1, shortest_passage),
        *enumerate(expected for _, expected in cases),
    ]


def test_empty_input_returns_no_rows(spark, tmp_path):
    _write_folder(spark, tmp_path, [], [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_interrupted_run_resumes_from_last_checkpoint(spark, tmp_path, monkeypatch):
    def failing_stage(*_):
        raise RuntimeError("stopped")

    text = random_text(1, 60)
    question = random_text(2, 15)
    _write_folder(
        spark,
        tmp_path,
        [(1, text), (2, text), (3, question), (4, None)],
        [],
        [(1, question)],
    )
    data_dir = str(tmp_path)
    output_dir = str(tmp_path / "out")
    stages = corpus_pipeline.STAGES
    failing_stages = [(name, failing_stage) for name, _ in stages]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages[:2] + failing_stages[2:])
    with pytest.raises(RuntimeError, match="stopped"):
        corpus_pipeline.run_with_checkpoints(spark, data_dir, output_dir)

    monkeypatch.setattr(corpus_pipeline, "STAGES", failing_stages[:2] + stages[2:])
    summary = corpus_pipeline.run_with_checkpoints(
        spark, data_dir, output_dir
    ).collect()
    assert [row.stage for row in summary] == ["input", *dict(stages)]
    assert [row.n_documents for row in summary] == [4, 4, 3, 3, 2, 2] and summary[
        -1
    ].n_bytes == len(text.encode())
    assert rows_of(
        spark.read.parquet(f"{output_dir}/tokens").select("doc_id", "text")
    ) == [(1, text), (4, None)]

    monkeypatch.setattr(corpus_pipeline, "PASSAGE_BYTES", 400)
    with pytest.raises(ValueError, match="other inputs or settings"):
        corpus_pipeline.run_with_checkpoints(spark, data_dir, output_dir)


def test_stages_limit_arrow_batches_to_under_one_megabyte(spark, tmp_path):
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    spark.conf.unset(config_key)
    corpus_pipeline.encode_tokens(spark, documents(spark, [(1, "text")]), str(tmp_path))
    texts = spark.range(4000, numPartitions=1).selectExpr("repeat('x', 1000) AS text")
    batch_sizes = texts.mapInArrow(
        lambda batches: (pa.record_batch({"n": [len(batch)]}) for batch in batches),
        "n bigint",
    )
    assert max(row.n for row in batch_sizes.collect()) < 1000
