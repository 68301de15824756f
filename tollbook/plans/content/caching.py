"""Current cache performance and potential savings."""

from __future__ import annotations

from collections.abc import Sequence
from http import HTTPStatus

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    inline,
    isnotnull,
    lag,
    least,
    lit,
    struct,
    try_divide,
    upper,
)

from tollbook.functions import fields
from tollbook.functions.aggregates import zero_if_null, traffic_totals
from tollbook.functions.clock import DAY, HOUR, MINUTE, WEEK
from tollbook.operators.records import filter_dated_records
from tollbook.operators.sessions import to_spans, aggregate_spans_by_slot
from tollbook.sources.tables import read_table

CACHE_TTLS = (5 * MINUTE, 15 * MINUTE, HOUR, 6 * HOUR, DAY, WEEK)


def aggregate_traffic_by_cache_result(records: DataFrame) -> DataFrame:
    """Aggregate requests and bytes by day and ``cache_result`` (e.g. ``TCP_MEM_HIT``), with daily shares."""
    day_window = Window.partitionBy("log_day")
    totals = (
        filter_dated_records(records)
        .groupBy("log_day", fields.cache_result().alias("cache_result"))
        .agg(*traffic_totals())
    )
    return totals.withColumns(
        {
            "request_share": col("requests") / F.sum("requests").over(day_window),
            "byte_share": try_divide(
                "bytes_count", F.sum("bytes_count").over(day_window)
            ),
        }
    )


def cache_result_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much daily traffic was served from memory or disk, fetched, tunnelled or denied."""
    return aggregate_traffic_by_cache_result(read_table(spark, data_dir, "log_entries"))


def find_avoidable_fetches(records: DataFrame, ttl: int = HOUR) -> DataFrame:
    """Find URLs refetched from the origin within ``ttl`` seconds with the same response size."""
    return (
        _aggregate_object_requests(
            records.filter(col("response_code") == "TCP_MISS/200"), ttl
        )
        .groupBy("url")
        .agg(
            F.sum("requests").alias("fetches"),
            F.sum(_cache_hit_count(ttl)).alias("avoidable_fetches"),
            F.sum(_cache_hit_count(ttl) * col("response_size")).alias(
                "avoidable_bytes"
            ),
        )
        .filter(col("avoidable_fetches") > 0)
    )


def cache_saving_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report objects refetched from the origin within an hour, and the bytes that caching would save."""
    return find_avoidable_fetches(read_table(spark, data_dir, "log_entries"))


def compute_savings_by_ttl(
    records: DataFrame, ttls: Sequence[int] = CACHE_TTLS
) -> DataFrame:
    """Simulate an expire-after-access cache and return the hits and storage cost for each TTL.

    Includes every GET with status 200 and a non-empty body, regardless of its logged cache result.
    ``byte_days`` is storage over time; divide it by the number of days in the log for the mean cache size.
    """
    size = col("response_size")
    object_requests = _aggregate_object_requests(
        records.filter((fields.status() == HTTPStatus.OK.value) & (size > 0)), min(ttls)
    )

    def build_ttl_metrics(ttl: int) -> Column:
        # An object's first slot has a null pause and adds a full TTL, covering retention after its last access.
        cached_seconds = (
            col("end_second") - col("start_second") + least("pause", lit(ttl))
        )
        hits = F.sum(_cache_hit_count(ttl))
        hit_bytes = F.sum(_cache_hit_count(ttl) * size)
        return struct(
            lit(ttl).cast("bigint").alias("lifetime_seconds"),
            hits.alias("hits"),
            (hits / F.sum("requests")).alias("hit_share"),
            hit_bytes.alias("hit_bytes"),
            (hit_bytes / F.sum(col("requests") * size)).alias("byte_hit_share"),
            (
                F.sum(size.cast("decimal(20)") * cached_seconds).cast("double") / DAY
            ).alias("byte_days"),
        )

    curve = object_requests.agg(array(*map(build_ttl_metrics, ttls)).alias("curve"))
    return curve.select(inline("curve")).filter(isnotnull("hits"))


def cache_lifetime_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the simulated hit ratio and storage for cache TTLs from five minutes to a week."""
    return compute_savings_by_ttl(read_table(spark, data_dir, "log_entries"))


def _aggregate_object_requests(records: DataFrame, slot_seconds: int) -> DataFrame:
    """Aggregate GETs by URL, size and time slot, adding the gap since the previous access as ``pause``.

    The window sorts slots rather than requests, so the log's time range bounds its size even for hot objects.
    """
    get_requests = filter_dated_records(records).filter(
        (upper("http_method") == "GET") & fields.host().isNotNull()
    )
    object_keys = ["url", "response_size"]
    previous_access = lag("end_second").over(
        Window.partitionBy(*object_keys).orderBy("slot")
    )
    slots = aggregate_spans_by_slot(
        to_spans(get_requests), object_keys, slot_seconds, ["requests"]
    )
    return slots.withColumn("pause", col("start_second") - previous_access)


def _cache_hit_count(ttl: int) -> Column:
    """Count a slot's requests within ``ttl`` seconds of the previous one. The slot width must not exceed ``ttl``."""
    return col("requests") - 1 + zero_if_null((col("pause") <= ttl).cast("int"))
