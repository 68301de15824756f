"""Parse raw access log lines into typed records, with a rejection reason for each invalid line.

A line is valid if it has at least ten tokens separated by ASCII whitespace, the first is a decimal number
whose integer part fits in 64 bits, and the second and fifth are 64-bit integers. Extra tokens are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_remove,
    col,
    get,
    isnull,
    lit,
    regexp_extract_all,
    split,
    when,
)

from tollbook.functions.clock import fits_64_bits
from tollbook.operators.records import with_computed_once

# Log line fields, in the order the proxy writes them.
FIELDS = (
    "ts",
    "header_size",
    "client_ip",
    "response_code",
    "response_size",
    "http_method",
    "url",
    "user_name",
    "destination_ip",
    "response_type",
)

# Fast path for nearly all lines: ten leading space-separated tokens, with numbers too short to overflow.
_REGULAR_LINE_PATTERN = r"\A[0-9]{1,18}\.[0-9]+ +[0-9]{1,18} \S+ \S+ [0-9]{1,18} \S+ \S+ \S+ \S+ \S+(?: |\z)"
_DECIMAL_PATTERN = r"\A[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+\z"
_INTEGER_PATTERN = r"\A[+-]?+[0-9]++\z"
_NUMERIC_FIELDS = {
    "ts": (_DECIMAL_PATTERN, "double"),
    "header_size": (_INTEGER_PATTERN, "bigint"),
    "response_size": (_INTEGER_PATTERN, "bigint"),
}


def parse_lines(lines: DataFrame) -> DataFrame:
    """Return the rows with a valid ``line``, appending the ten typed fields to the input columns."""
    valid = _tokenize(lines).filter(_rejection_reason().isNull())
    return valid.select(*lines.columns, *(_field(name).alias(name) for name in FIELDS))


def reject_lines(lines: DataFrame) -> DataFrame:
    """Return the rows that :func:`parse_lines` drops, with the first failed check as ``reason``."""
    return (
        _tokenize(lines)
        .select(*lines.columns, _rejection_reason().alias("reason"))
        .filter("reason IS NOT NULL")
    )


def classify_lines(lines: DataFrame) -> DataFrame:
    """Return every row with either the ten typed fields or a rejection ``reason``; the other is null."""
    fields = (when(isnull("reason"), _field(name)).alias(name) for name in FIELDS)
    return (
        _tokenize(lines)
        .withColumn("reason", _rejection_reason())
        .select(*lines.columns, *fields, "reason")
    )


def _tokenize(lines: DataFrame) -> DataFrame:
    """Split lines into tokens and cast the numeric fields.

    Regular lines need only one regex match and a plain split; the rest are validated token by token.
    """
    is_regular = col("_regular")
    split_tokens = array_remove(split("line", " "), "")
    df = with_computed_once(lines, "_regular", col("line").rlike(_REGULAR_LINE_PATTERN))
    df = with_computed_once(
        df,
        "_tokens",
        when(is_regular, split_tokens).otherwise(
            regexp_extract_all("line", lit(r"\S+"), 0)
        ),
    )
    for name, (pattern, data_type) in _NUMERIC_FIELDS.items():
        # Validate first: a failed cast throws inside the JVM, which would make files in other formats very slow.
        number = when(
            is_regular | _token(name).rlike(pattern), _token(name).try_cast(data_type)
        )
        df = with_computed_once(df, name, number)
    return df


def _token(name: str) -> Column:
    return get("_tokens", FIELDS.index(name))


def _field(name: str) -> Column:
    return col(name) if name in _NUMERIC_FIELDS else _token(name)


def _rejection_reason() -> Column:
    return (
        when(_token(FIELDS[-1]).isNull(), "too_few_fields")
        .when(isnull("ts") | ~fits_64_bits(col("ts")), "bad_timestamp")
        .when(isnull("header_size"), "bad_header_size")
        .when(isnull("response_size"), "bad_response_size")
    )
