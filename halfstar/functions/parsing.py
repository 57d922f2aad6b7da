"""Parsing of '::'-delimited lines. Quoting is not supported, and invalid numeric fields become null."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, get, lit, split, when

SEPARATOR = "::"

_NUMBER_PATTERNS = {
    "bigint": r"\A *-?[0-9]+ *\z",
    "double": r"\A *-?[0-9]+(\.[0-9]+)? *\z",
}


def split_fields(line: Column | str, limit: int = -1) -> Column:
    """Split a line into fields, left to right. With a ``limit``, the last field contains the remainder."""
    return split(line, SEPARATOR, limit)


def parse_field(fields: Column, index: int, sql_type: str) -> Column:
    """Parse one field as 'string', 'bigint' or 'double'. A missing field is treated as empty.

    Strings are returned unchanged. Numbers must be plain ASCII decimals, which is stricter than a cast:
    'NaN', '1e3' and '+1' all become null.
    """
    text = coalesce(get(fields, index), lit(""))
    if sql_type == "string":
        return text
    return when(text.rlike(_NUMBER_PATTERNS[sql_type]), text.try_cast(sql_type))
