"""Strict RFC 4180 parsing of whole CSV files stored in a string column.

Spark's CSV reader tolerates malformed quoting and parses numbers and timestamps leniently, so it cannot determine
whether a file should be rejected. The patterns here use possessive quantifiers and run in linear time on any input.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    octet_length,
    regexp_extract_all,
    replace,
    when,
)

_RECORD_PATTERN = r'(?:[^"\r\n]++|"[^"]*+"|\r(?!\n))++'
_FIELD_PATTERN = r'\G("(?:[^"]++|"")*+"|[^",\r\n]*+),'

# Required text format for each supported data type.
_TYPE_PATTERNS = {
    "int": r"\A[+-]?[0-9]++\z",
    "bigint": r"\A[+-]?[0-9]++\z",
    "timestamp_ntz": r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z",
}


def has_unclosed_quote(text: Column) -> Column:
    """Return whether the text contains an unclosed double quote."""
    return (octet_length(text) - octet_length(replace(text, lit('"')))) % 2 == 1


def split_records(text: Column) -> Column:
    """Split CSV text into records on LF or CRLF, skipping empty lines and preserving quoted line breaks."""
    return regexp_extract_all(text, lit(_RECORD_PATTERN), 0)


def split_fields(record: Column) -> Column:
    """Split a record into fields, preserving quotes and stopping at the first field with malformed quoting."""
    return regexp_extract_all(concat(record, lit(",")), lit(_FIELD_PATTERN), 1)


def unquote(field: Column) -> Column:
    """Strip enclosing quotes and unescape doubled quotes. Empty fields, quoted or not, become null."""
    inner = field.substr(lit(2), length(field) - 2)
    return (
        when(field.isin("", '""'), None)
        .when(field.startswith('"'), replace(inner, lit('""'), lit('"')))
        .otherwise(field)
    )


def try_cast_strict(text: Column, data_type: str) -> Column:
    """Cast text to ``data_type``, returning null if it is malformed or out of range. Whitespace is not trimmed."""
    if data_type == "string":
        return text
    return when(text.rlike(_TYPE_PATTERNS[data_type]), text.try_cast(data_type))
