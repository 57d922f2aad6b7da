"""Prepare raw documents for training: filter, deduplicate, decontaminate and tokenize.

Each stage takes the session, the previous stage's output and the data directory. Its result is
checkpointed as Parquet under ``spark.checkpoint.dir`` and read back, so losing an executor recomputes
at most part of one stage. When run as a script, the pipeline retains these tables and can be resumed.

Every stage processes texts without truncation and returns empty output for empty input. Duplicate rows are
treated identically, ids may be null, and extra columns are passed through regardless of their names.
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, octet_length, size

from halfstar import get_session
from halfstar.llm.decontamination import Benchmark
from halfstar.llm.documents import unique_column_name
from halfstar.llm.near_duplicates import NearDuplicateDetector
from halfstar.llm.piece_codec import SentencePieceCodec
from halfstar.llm.repeats import PASSAGE, remove_repeats
from halfstar.llm.tables import (
    set_default_arrow_batch_bytes,
    read_corpus_table,
    get_tokenizer_path,
)
from halfstar.llm.toxicity import ToxicityTrainer
from halfstar.operators.joins import stack
from halfstar.sources.outputs import OutputFolder
from halfstar.sources.scratch import scope, store_result
from halfstar.sources.tables import table_path

# A repeated passage is removed once it reaches either length threshold.
PASSAGE_BYTES, PASSAGE_WORDS = PASSAGE

# Keep Arrow batches small: the stages share executors, so their retained off-heap memory accumulates.
_BATCH_SIZE = "900k"


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labelled documents in ``sf_dir``.

    Null and empty texts are kept.
    """
    set_default_arrow_batch_bytes(spark, _BATCH_SIZE)
    training_tables = (
        read_corpus_table(spark, sf_dir, name) for name in ("documents", "labels")
    )
    return ToxicityTrainer().fit_flags(*training_tables).remove(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (similarity threshold 0.8). Texts without words are kept."""
    set_default_arrow_batch_bytes(spark, _BATCH_SIZE)
    return NearDuplicateDetector().remove(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove all but the first occurrence of each repeated passage, ordered by id and position.

    Documents with no remaining content are dropped. Null and empty texts are kept.
    """
    set_default_arrow_batch_bytes(spark, _BATCH_SIZE)
    return remove_repeats(docs, PASSAGE_BYTES, min_words=PASSAGE_WORDS, keep_first=True)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are at least 5% benchmark text. Texts without words are kept."""
    set_default_arrow_batch_bytes(spark, _BATCH_SIZE)
    return Benchmark(read_corpus_table(spark, sf_dir, "benchmark")).remove(docs)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add or overwrite the ``token_ids``, ``n_tokens`` and ``parity`` columns. A null text has no tokens."""
    set_default_arrow_batch_bytes(spark, _BATCH_SIZE)
    temp_col = unique_column_name(docs, "encoded")
    encoded = docs.withColumn(
        temp_col, SentencePieceCodec(spark, get_tokenizer_path()).encode()
    )
    ids = col(temp_col)["token_ids"]
    parity = col(temp_col)["parity"]
    return encoded.withColumns(
        {"token_ids": ids, "n_tokens": size(ids).cast("long"), "parity": parity}
    ).drop(temp_col)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("decontamination", drop_contaminated),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``sf_dir``. Empty input gives an empty result."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = store_result(spark, partial(stage, spark, docs, sf_dir))
    return docs


def _get_stage_size(step: int, stage_name: str, docs: DataFrame) -> DataFrame:
    n_bytes = coalesce(F.sum(octet_length("text")), lit(0))
    sizes = docs.agg(count("*").alias("n_documents"), n_bytes.alias("n_bytes"))
    return sizes.select(lit(step).alias("step"), lit(stage_name).alias("stage"), "*")


def run_with_checkpoints(spark: SparkSession, sf_dir: str, output: str) -> DataFrame:
    """Like ``run``, but checkpoint each stage's result in ``output`` under the stage's name.

    A restarted job resumes after the last completed stage, and rejects the output directory if the inputs
    have changed. Writes and returns a ``summary`` of the document count and text bytes after each stage.
    """
    inputs = [table_path(sf_dir, name) for name in ("documents", "labels", "benchmark")]
    thresholds = {"passage_bytes": PASSAGE_BYTES, "passage_words": PASSAGE_WORDS}
    folder = OutputFolder(
        spark, output, inputs, stages=[name for name, _ in STAGES], **thresholds
    )
    docs = read_corpus_table(spark, sf_dir, "documents")
    sizes = [_get_stage_size(0, "input", docs)]
    for step, (name, stage) in enumerate(STAGES, 1):
        with scope(spark):
            docs = folder.table(name, partial(stage, spark, docs, sf_dir))
        sizes.append(_get_stage_size(step, name, docs))
    return folder.table("summary", partial(stack, *sizes)).orderBy("step")


def main() -> None:
    """Run the pipeline on the given input and output directories and print its summary."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data", help="the folder with the tables documents, labels and benchmark"
    )
    parser.add_argument("output", help="a new folder, or that of a run to resume")
    args = parser.parse_args()
    run_with_checkpoints(get_session("corpus pipeline"), args.data, args.output).show()


if __name__ == "__main__":
    main()
