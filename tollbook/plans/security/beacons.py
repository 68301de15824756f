"""Beaconing detection: clients that call a host at regular intervals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    coalesce,
    col,
    count,
    lag,
    lit,
    row_number,
    substring_index,
    when,
    xxhash64,
)

from tollbook.functions import fields
from tollbook.operators.floods import route_skewed_keys
from tollbook.operators.percentiles import nearest_rank
from tollbook.operators.records import filter_dated_records, filter_records_with_host
from tollbook.sources.tables import read_table

_CLIENT_HOST_KEYS = ["client_ip", "host"]


def detect_beacons(
    records: DataFrame, min_gap_count: int = 10, min_median_gap: int = 10
) -> DataFrame:
    """Find client-host pairs where at least 80% of the gaps between calls are within 10% of the median gap.

    The median is exact and is computed from a histogram of gap lengths. Counting the steady gaps reuses the same
    sort order.
    """
    gap = col("gap")
    median = col("median_gap")
    window = Window.partitionBy(*_CLIENT_HOST_KEYS)
    reaches_median_rank = col("position") >= nearest_rank(50, col("gap_count"))
    return (
        _build_gap_histogram(records)
        .withColumn("gap_count", F.sum("count").over(window))
        .filter(col("gap_count") >= min_gap_count)
        .withColumn("position", F.sum("count").over(window.orderBy(gap)))
        .withColumn("median_gap", F.min(when(reaches_median_rank, gap)).over(window))
        .filter((median >= min_median_gap) & (10 * F.abs(gap - median) <= median))
        .withColumn("steady_gaps", F.sum("count").over(window))
        .withColumn("place", row_number().over(window.orderBy(gap)))
        .filter((col("place") == 1) & (5 * col("steady_gaps") >= 4 * col("gap_count")))
        .select(*_CLIENT_HOST_KEYS, "gap_count", median, "steady_gaps")
    )


def _build_gap_histogram(records: DataFrame) -> DataFrame:
    """Count each ``gap`` between distinct call seconds per client and host; a gap length may have several rows.

    Most calls are shuffled once, by client and host, and the median reuses that partitioning. Only skewed clients
    too large for one task are pre-aggregated. A duplicate second produces a gap of 0, which is dropped.
    """
    return (
        route_skewed_keys(
            records, ["client_ip"], usual=_to_call_rows, flooded=_count_daily_gaps
        )
        .select(
            *_CLIENT_HOST_KEYS,
            coalesce("gap", _gap_since_previous(*_CLIENT_HOST_KEYS)).alias("gap"),
            "count",
        )
        .filter(col("gap") > 0)
    )


def _to_call_rows(records: DataFrame) -> DataFrame:
    """Return one row per call, with a null ``gap`` to be computed later."""
    calls = filter_records_with_host(filter_dated_records(records)).select(
        *_CLIENT_HOST_KEYS, "epoch_second"
    )
    # Deduplicating is worth the extra shuffle when a task would otherwise sort mostly duplicates.
    calls = calls.distinct() if _is_mostly_duplicates(records) else calls
    return calls.withColumns({"gap": lit(None).cast("bigint"), "count": lit(1)})


def _is_mostly_duplicates(records: DataFrame) -> bool:
    """Estimate whether over half of the records duplicate a (client, site, second); affects performance only."""
    call_hash = xxhash64(
        "client_ip", substring_index("url", "/", 3), fields.epoch_second()
    )
    total_count, distinct_count = records.agg(
        count("*"), approx_count_distinct(call_hash)
    ).first()
    return total_count > 2 * distinct_count


def _count_daily_gaps(records: DataFrame) -> DataFrame:
    """Return the ``count`` of each ``gap`` within a day, with the last ``epoch_second`` at which such a gap ends.

    Each day is sorted independently. Its distinct gap lengths sum to at most one day, so it yields fewer than 420
    rows per client and host. Only those rows are combined across days to find the gap before each day's first call.
    """
    return (
        filter_records_with_host(filter_dated_records(records))
        .select(*_CLIENT_HOST_KEYS, "log_day", "epoch_second")
        .distinct()
        .withColumn("gap", _gap_since_previous(*_CLIENT_HOST_KEYS, "log_day"))
        .groupBy(*_CLIENT_HOST_KEYS, "log_day", "gap")
        .agg(count("*").alias("count"), F.max("epoch_second").alias("epoch_second"))
        .drop("log_day")
    )


def _gap_since_previous(*keys: str) -> Column:
    second = col("epoch_second")
    return second - lag(second).over(Window.partitionBy(*keys).orderBy(second))


def periodic_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report clients that call a host at regular intervals, as pollers and malware do."""
    return detect_beacons(read_table(spark, data_dir, "log_entries"))
