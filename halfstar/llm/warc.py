"""Write pages as WARC/1.1 archives and read indexed archives back as rows.

Records are built and parsed with column expressions. Duplicate payloads are detected by shuffling only
their digests; after that, only the pages identified as revisits are shuffled.
"""

from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    decode,
    get,
    instr,
    isnotnull,
    length,
    lit,
    lpad,
    md5,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    sha1,
    sha2,
    substring,
    substring_index,
    translate,
    when,
    xxhash64,
)

from halfstar.llm.documents import row_key, text_bytes, left_join_lookup
from halfstar.llm.warc_members import read_members
from halfstar.operators.joins import lookup_join
from halfstar.sources.outputs import publishing
from halfstar.sources.scratch import store, store_result

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

# The base32 alphabets used by Spark's conv() and by RFC 4648, respectively.
_BASE32HEX_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"

_CRLF = "\r\n"
_HEADER_TERMINATOR = 2 * _CRLF


def sha1_base32(sha1_hex: Column) -> Column:
    """Convert a hexadecimal SHA-1 digest to the base32 encoding used in WARC headers."""
    chunks = [
        lpad(conv(substring(sha1_hex, start, 10), 16, 32), 8, "0")
        for start in range(1, 40, 10)
    ]
    return translate(concat(*chunks), _BASE32HEX_DIGITS, _BASE32_DIGITS)


def _find_revisits(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Return the row key of each page that duplicates the payload of a smaller id, with the smallest such id."""
    eligible = pages.filter(isnotnull("doc_id") & (length("text") >= min_bytes))
    digests = eligible.select(
        row_key().alias("page"), sha2("text", 256).alias("digest")
    )
    digests = store(digests.withColumn("key", xxhash64("digest")))
    id_ranges = digests.groupBy("key", "digest").agg(
        F.min("page.id").alias("refers_to"), F.max("page.id").alias("last")
    )
    originals = store(id_ranges.filter(col("refers_to") < col("last")).drop("last"))
    revisits = lookup_join(digests, originals, "key", "inner", ["digest"]).filter(
        col("page.id") > col("refers_to")
    )
    return revisits.select("page", "refers_to").distinct()


def _record_id(id_column: str) -> Column:
    """Build a name-based UUID, so revisits can reference their response and task retries write identical bytes."""
    name_hash = md5(concat_ws(" ", id_column, "digest"))
    return regexp_replace(
        name_hash, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _build_header(first_line: str, fields: dict[str, Column]) -> Column:
    """Build a header, including its terminating blank line. Null fields are omitted."""
    lines = [
        concat(lit(f"{name}: "), value.cast("string")) for name, value in fields.items()
    ]
    return concat(concat_ws(_CRLF, lit(first_line), *lines), lit(_HEADER_TERMINATOR))


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    date: datetime | None = None,
) -> None:
    """Write one record per row of ``page_id``, ``url`` and ``html`` to a new folder, one gzip stream per file.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the smallest id is written as a response
    and the rest as revisits. Rows with that same id or a null id are also responses. Null html becomes
    an empty payload, a null URL becomes ``about:blank``, and line breaks in URLs are percent-encoded.
    URLs and payloads may be any length. Other columns are not read, and empty input writes no records.
    """
    spark = pages.sparkSession
    pages = pages.select(
        col("page_id").cast("long").alias("doc_id"),
        "url",
        text_bytes("html").alias("text"),
    )
    with_revisits = left_join_lookup(
        pages,
        row_key(),
        store_result(spark, lambda: _find_revisits(pages, min_revisit_bytes)),
    )
    http_fields = {
        "Content-Type": lit("text/html; charset=utf-8"),
        "Content-Length": length("text"),
    }
    record_parts = with_revisits.withColumn("sha1", sha1("text")).withColumns(
        {
            "digest": sha1_base32(col("sha1")),
            "http": _build_header("HTTP/1.1 200 OK", http_fields),
        }
    )

    is_revisit = isnotnull("refers_to")
    body = when(is_revisit, "").otherwise(col("text").cast("string"))
    url = reduce(
        lambda acc, char: replace(acc, lit(char), lit(f"%{ord(char):02X}")),
        _CRLF,
        col("url"),
    )
    fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id("doc_id"),
        "WARC-Date": lit(
            f"{(date or datetime.now()).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
        ),
        "WARC-Target-URI": coalesce(url, lit("about:blank")),
        "WARC-Payload-Digest": concat(lit("sha1:"), "digest"),
        "WARC-Profile": when(is_revisit, REVISIT_PROFILE),
        "WARC-Refers-To": when(is_revisit, _record_id("refers_to")),
        "Page-ID": col("doc_id"),
        "Refers-To-Page-ID": col("refers_to"),
        "Content-Type": lit("application/http; msgtype=response"),
        "Content-Length": octet_length("http") + octet_length(body),
    }
    records = record_parts.select(
        concat(_build_header("WARC/1.1", fields), "http", body)
    )
    with publishing(spark, folder) as staging_path:
        records.write.option("zlib.compress.level", "BEST_SPEED").text(
            staging_path, compression="gzip", lineSep=_HEADER_TERMINATOR
        )


def _get_header_field(header_column: str, name: str) -> Column:
    return get(
        regexp_extract_all(header_column, lit(rf"(?i)\n{name}:[ \t]*([^\r\n]*)")), 0
    )


def read_records(
    spark: SparkSession, folder: str, where: Column | None = None
) -> DataFrame:
    """Read the records in a folder written by ``normalise_archives``, optionally filtering its index by ``where``.

    ``payload_bytes`` and ``payload_digest`` describe the full payload. They are computed from ``payload``,
    or taken from the headers for revisits, which have no payload. Missing headers are null.
    """
    is_http = coalesce(
        _get_header_field("header", "Content-Type").startswith("application/http"),
        lit(False),
    )
    blank_line_pos = instr(decode("block", "ISO-8859-1"), _HEADER_TERMINATOR)
    records = read_members(spark, folder, where).withColumn(
        "blank_line", when(is_http, blank_line_pos)
    )
    http_header_bytes = when(
        col("blank_line") > 0, col("blank_line") + len(_HEADER_TERMINATOR) - 1
    ).otherwise(0)
    parsed = records.withColumns(
        {
            "http": substring("block", 1, http_header_bytes).cast("string"),
            "payload": substring("block", http_header_bytes + 1, length("block")),
        }
    ).withColumn("sha1", sha1("payload"))

    is_revisit = col("record_type") == "revisit"
    declared_bytes = _get_header_field("http", "Content-Length").try_cast("long")
    declared_digest = substring_index(
        _get_header_field("header", "WARC-Payload-Digest"), ":", -1
    )
    return parsed.select(
        _get_header_field("header", "Page-ID").try_cast("long").alias("page_id"),
        when(is_revisit, declared_bytes)
        .otherwise(length("payload"))
        .alias("payload_bytes"),
        when(is_revisit, declared_digest)
        .otherwise(sha1_base32(col("sha1")))
        .alias("payload_digest"),
        "record_type",
        _get_header_field("header", "Refers-To-Page-ID")
        .try_cast("long")
        .alias("refers_to"),
        "url",
        "archive",
        "offset",
        "length",
        "payload",
    )
