"""The four metrics: most and least frequent client, events per second, and bytes exchanged.

All four derive from request and byte counts per client and per second. One pass with grouping sets
computes both, and partial aggregation reduces a hot client or second to one row per task. The counts
are additive, so stored, streaming and rollup reports merge them without rescanning the logs.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, try_divide, when

from tollbook.functions import fields
from tollbook.functions.aggregates import (
    least_frequent,
    most_frequent,
    zero_if_null,
    sum_columns,
    traffic_totals,
)
from tollbook.functions.clock import fits_64_bits

# Result fields and their types for each operation, in report order.
METRIC_FIELDS = {
    "mfip": {"value": "string", "count": "bigint"},
    "lfip": {"value": "string", "count": "bigint"},
    "eps": {"max": "bigint", "mean": "double", "min": "bigint"},
    "bytes": {"count": "bigint"},
}
OPERATIONS = tuple(METRIC_FIELDS)
METRIC_COLUMNS = tuple(
    f"{name}_{field}" for name in OPERATIONS for field in METRIC_FIELDS[name]
)
METRIC_SCHEMA = ", ".join(
    f"{name}_{field} {data_type}"
    for name in OPERATIONS
    for field, data_type in METRIC_FIELDS[name].items()
)
COUNTS_SCHEMA = (
    "client_ip string, epoch_second bigint, requests bigint, bytes_count bigint"
)


def validate_operations(names: Iterable[str]) -> tuple[str, ...]:
    """Validate the operation names and return them deduplicated, in report order.

    Raises:
        ValueError: if ``names`` is empty or contains an unknown operation.
    """
    names = [names] if isinstance(names, str) else list(names)
    unknown = [name for name in names if name not in OPERATIONS]
    if unknown or not names:
        message = (
            f"Unknown operation {unknown[0]!r}"
            if unknown
            else "No operation was chosen"
        )
        raise ValueError(f"{message}; choose from {', '.join(OPERATIONS)}.")
    return tuple(name for name in OPERATIONS if name in names)


def analyze(
    records: DataFrame, operations: Iterable[str] = OPERATIONS, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the selected metrics over typed records in one pass, as a single row or one per ``by`` group.

    Only ``ts``, ``client_ip``, ``header_size`` and ``response_size`` are required. Records whose ``ts``
    is NaN or overflows 64 bits are excluded from every metric. Ties go to the lexicographically smallest
    address, and events per second cover only seconds with traffic. For empty input, the addresses and
    their counts are null and the other metrics are 0.
    """
    operations = validate_operations(operations)
    return compute_metrics(
        aggregate_counts(records.filter(fits_64_bits(col("ts"))), by, operations),
        by,
        operations,
    )


def aggregate_counts(
    records: DataFrame, by: Sequence[str] = (), operations: Sequence[str] = OPERATIONS
) -> DataFrame:
    """Aggregate the request and byte counts required by ``operations`` within each ``by`` group.

    Per-client rows have a null ``epoch_second``, and per-second rows have a null ``client_ip``.
    """
    client = (
        col("client_ip") if _needs_clients(operations) else lit(None).cast("string")
    )
    second = fields.epoch_second() if "eps" in operations else lit(None).cast("bigint")
    df = records.withColumns({"client_ip": client, "epoch_second": second})
    keys = [*by, "client_ip", "epoch_second"]
    if _needs_clients(operations) and "eps" in operations:
        grouped = df.groupingSets([[*by, "client_ip"], [*by, "epoch_second"]], *keys)
    else:
        grouped = df.groupBy(*keys)
    return grouped.agg(*traffic_totals())


def merge_counts(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Sum the counts for the same client or second within each ``by`` group."""
    return counts.groupBy(*by, "client_ip", "epoch_second").agg(
        *sum_columns("requests", "bytes_count")
    )


def compute_metrics(
    counts: DataFrame,
    by: Sequence[str] = (),
    operations: Sequence[str] = OPERATIONS,
    totals: Sequence[str] = (),
) -> DataFrame:
    """Compute per-group metrics from merged counts, preceded by any ``totals`` (``requests``, ``client_count``)."""
    is_client_row = col("epoch_second").isNull()
    client_requests = when(is_client_row, col("requests"))
    requests_per_second = when(~is_client_row, col("requests"))
    # Per-client and per-second rows each cover every record, so sum only one kind to avoid double counting.
    include_in_sum = ~is_client_row if "eps" in operations else is_client_row
    columns = {
        "requests": [
            zero_if_null(F.sum(when(include_in_sum, col("requests")))).alias("requests")
        ],
        "client_count": [count(client_requests).alias("client_count")],
        "mfip": most_frequent("mfip", "client_ip", client_requests),
        "lfip": least_frequent("lfip", "client_ip", client_requests),
        "eps": eps_metrics(requests_per_second),
        "bytes": [
            zero_if_null(F.sum(when(include_in_sum, col("bytes_count")))).alias(
                "bytes_count"
            )
        ],
    }
    return counts.groupBy(*by).agg(
        *(column for name in (*totals, *operations) for column in columns[name])
    )


def eps_metrics(requests: Column) -> list[Column]:
    """Return the ``eps_max``, ``eps_mean`` and ``eps_min`` aggregates over per-second request counts."""
    return [
        zero_if_null(F.max(requests)).alias("eps_max"),
        zero_if_null(try_divide(F.sum(requests), count(requests))).alias("eps_mean"),
        zero_if_null(F.min(requests)).alias("eps_min"),
    ]


def count_requests_per_client(records: DataFrame) -> DataFrame:
    """Return ``(client_ip, requests)`` for each address, comparing addresses as exact strings."""
    return records.groupBy("client_ip").agg(count("*").alias("requests"))


def aggregate_traffic_per_second(
    records: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Return ``(epoch_second, requests, bytes_count)`` for each second with traffic, within each ``by`` group."""
    return records.groupBy(*by, fields.epoch_second().alias("epoch_second")).agg(
        *traffic_totals()
    )


def _needs_clients(operations: Sequence[str]) -> bool:
    return "mfip" in operations or "lfip" in operations
