"""Predefined corpus queries. Each runs one operator over a full table with its production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    length,
    lit,
    sha2,
    size,
    sort_array,
    when,
)

from halfstar.llm.alignment import TokenAligner
from halfstar.llm.decontamination import Benchmark
from halfstar.llm.license_templates import BASE_PHRASES
from halfstar.llm.licenses import LicenseIndex
from halfstar.llm.near_duplicates import NearDuplicateDetector
from halfstar.llm.neighbours import find_nearest_neighbours
from halfstar.llm.piece_codec import SentencePieceCodec
from halfstar.llm.repeats import PASSAGE, find_repeats
from halfstar.llm.tables import (
    BYTE_LEVEL_TOKENIZER_FILE,
    set_default_arrow_batch_bytes,
    read_corpus_table,
    get_tokenizer_path,
)
from halfstar.llm.token_counts import count_tokens
from halfstar.llm.toxicity import ToxicityTrainer
from halfstar.llm.warc import read_records, write_archives
from halfstar.llm.warc_members import normalise_archives, require_complete
from halfstar.sources.scratch import new_scratch_path, scope


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    set_default_arrow_batch_bytes(spark)
    return read_corpus_table(spark, data_dir, "documents")


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token ids, whether they match sentencepiece's, and whether they decode to the text."""
    docs = _read_documents(spark, data_dir)
    encoded = docs.select(
        "doc_id",
        SentencePieceCodec(spark, get_tokenizer_path())
        .encode_and_check()
        .alias("encoded"),
    )
    return encoded.select(
        "doc_id", size("encoded.token_ids").cast("long").alias("n_tokens"), "encoded.*"
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages as WARC files, normalise them to one member per record, and read them back via the index."""
    pages = read_corpus_table(spark, data_dir, "pages")
    seekable_path = new_scratch_path(spark)
    with scope(spark):
        monolithic_path = new_scratch_path(spark)
        write_archives(pages, monolithic_path)
        require_complete(
            normalise_archives(spark, monolithic_path, seekable_path), pages.count()
        )
    return read_records(spark, seekable_path).drop(
        "archive", "offset", "length", "payload"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents at a similarity threshold of 0.85 and flag the one to keep in each group."""
    return NearDuplicateDetector(percent=85).groups(_read_documents(spark, data_dir))


def _join_sorted_distinct(values: Column) -> Column:
    return array_join(sort_array(array_distinct(values)), ",")


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licence labels, best match score, and the positions of its base phrase matches."""
    index = LicenseIndex()
    base_ids = [index.templates.index(phrase) for phrase in BASE_PHRASES]
    scanned = index.scan(_read_documents(spark, data_dir))
    return scanned.withColumn(
        "base", F.filter("matches", lambda match: match["template"].isin(base_ids))
    ).select(
        "doc_id",
        "n_words",
        size("base").cast("long").alias("n_base"),
        array_min("base.start").alias("first_word"),
        array_max("base.start").alias("last_word"),
        _join_sorted_distinct(col("base.label")).alias("base_labels"),
        _join_sorted_distinct(col("matches.label")).alias("labels"),
        coalesce(array_max("matches.score"), lit(0.0)).alias("score"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a toxicity model on the labelled documents and return each document's expected severity, from 0 to 3."""
    docs = _read_documents(spark, data_dir)
    return (
        ToxicityTrainer()
        .fit_flags(docs, read_corpus_table(spark, data_dir, "labels"))
        .score(docs)
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte count in repeated spans of at least 400 bytes, and a hash of the remaining text.

    Most passages of just over 50 words fall below that threshold. ``n_passage_bytes`` includes them too: it
    counts the bytes in repeated spans of at least 240 bytes or 51 words.
    """
    passage_bytes = aggregate(
        "passages",
        lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return find_repeats(
        _read_documents(spark, data_dir), also={"passages": PASSAGE}
    ).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
        passage_bytes.alias("n_passage_bytes"),
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and whether it exceeds a 4,096-token context window."""
    return count_tokens(_read_documents(spark, data_dir), get_tokenizer_path())


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten nearest neighbours, among all embeddings, of each embedding whose id is a multiple of 100."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        embeddings, embeddings.filter(col("vec_id") % 100 == 0)
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's benchmark overlap in words, a hash of the matched item ids, and a contamination flag.

    The result also includes the length and start position of the longest exact match.
    """
    benchmark = Benchmark(read_corpus_table(spark, data_dir, "benchmark"))
    return benchmark.overlaps(_read_documents(spark, data_dir), longest=True).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
        "longest_words",
        "longest_start",
    )


def token_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align two tokenizers on each document and return counts, link frequency statistics and a hash of the groups."""
    aligner = TokenAligner(
        spark, get_tokenizer_path(BYTE_LEVEL_TOKENIZER_FILE), get_tokenizer_path()
    )
    digest = (
        when(col("n_groups") > 0, sha2("groups", 256))
        .otherwise("")
        .alias("groups_sha256")
    )
    return aligner.align(_read_documents(spark, data_dir)).select(
        "doc_id",
        "n_a",
        "n_b",
        "n_groups",
        col("n_groups").alias("n_links"),
        "n_best",
        "count_sum",
        digest,
    )
