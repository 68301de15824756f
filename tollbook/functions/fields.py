"""Columns derived from the ten fields of an access log record."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    lower,
    nullif,
    regexp_extract,
    substring_index,
    when,
)

# Placeholder that a proxy logs for a missing value.
MISSING_VALUE = "-"

# Matches [scheme://][user@]host[:port], up to the path, query or fragment. The common case (no user
# info and no colon in the host) is tried first, which halves the matching time.
_HOST_PATTERN = (
    r"\A(?:[A-Za-z]+://)?+(?:[^/?#]*@)??([^/?#@:]*|[^/?#@]*?)(?::[0-9]+)?(?:[/?#]|\z)"
)
_STATUS_PATTERN = r"\A[0-9]{3}\z"


def epoch_second() -> Column:
    """Return ``ts`` truncated toward zero, or null if it does not fit in a bigint."""
    return col("ts").try_cast("bigint")


def record_bytes() -> Column:
    """Bytes exchanged: ``header_size + response_size``, or 0 if a size is missing.

    Squid's native format writes the elapsed milliseconds in the second field. This library reads
    that field as the header size, so log formats should put the header size there.
    """
    return coalesce(col("header_size").cast("bigint") + col("response_size"), lit(0))


def status() -> Column:
    """The HTTP status in ``TCP_MISS/200`` or a bare ``200``, as an int; null if there is none."""
    status_code = substring_index("response_code", "/", -1)
    return when(status_code.rlike(_STATUS_PATTERN), status_code.cast("int"))


def cache_result() -> Column:
    """What the proxy did with the request: the ``TCP_MISS`` of ``TCP_MISS/200``, or else ``unknown``."""
    result_code = substring_index("response_code", "/", 1)
    return when(
        col("response_code").contains("/") & (result_code != ""), result_code
    ).otherwise("unknown")


def is_cache_hit() -> Column:
    """Return whether the response was served from the cache, or null if ``response_code`` is null."""
    return col("response_code").contains("HIT")


def is_denied() -> Column:
    """Return whether the proxy denied the request, or null if ``response_code`` is null."""
    return col("response_code").contains("DENIED")


def host() -> Column:
    """Extract the lowercase host from ``url``, without scheme, user or port, or null if absent."""
    hostname = lower(regexp_extract("url", _HOST_PATTERN, 1))
    return nullif(nullif(hostname, lit("")), lit(MISSING_VALUE))


def media_type() -> Column:
    """Return the lowercase ``response_type`` without parameters, or ``unknown`` if absent."""
    mime_type = lower(substring_index("response_type", ";", 1))
    return when(~mime_type.isin("", MISSING_VALUE), mime_type).otherwise("unknown")


def authenticated_user() -> Column:
    """Return ``user_name``, or null for an anonymous request."""
    return nullif(col("user_name"), lit(MISSING_VALUE))
