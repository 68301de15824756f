"""Request and byte rates. Records are pre-aggregated by second or slot, so the time range bounds the row count."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_position,
    col,
    collect_list,
    element_at,
    lit,
    map_from_entries,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    try_element_at,
    unix_date,
    when,
)

from tollbook.functions.aggregates import zero_if_null, sum_columns, traffic_totals
from tollbook.functions.clock import DAY, MINUTE, time_bucket_start
from tollbook.operators.metrics import aggregate_traffic_per_second
from tollbook.operators.ordered import with_sliding_sums
from tollbook.operators.percentiles import nearest_rank
from tollbook.operators.records import filter_dated_records
from tollbook.sources.tables import read_table

BILLING_SLOT = 5 * MINUTE


def compute_daily_eps_percentiles(records: DataFrame) -> DataFrame:
    """Compute each day's exact request rate percentiles over seconds with traffic, idle time and 24-hour mean."""
    histogram = (
        aggregate_traffic_per_second(filter_dated_records(records), ["log_day"])
        .groupBy("log_day", "requests")
        .count()
    )
    day_window = Window.partitionBy("log_day")
    ranked = histogram.withColumns(
        {
            "position": F.sum("count").over(day_window.orderBy("requests")),
            "occupied": F.sum("count").over(day_window),
        }
    )

    def percentile(percent: int) -> Column:
        reaches_rank = col("position") >= nearest_rank(percent, col("occupied"))
        return F.min(when(reaches_rank, col("requests"))).alias(f"eps_p{percent}")

    return ranked.groupBy("log_day").agg(
        F.sum("count").alias("occupied_seconds"),
        (DAY - F.sum("count")).alias("idle_seconds"),
        *map(percentile, (50, 95, 99)),
        F.max("requests").alias("eps_max"),
        (F.sum(col("requests") * col("count")) / DAY).alias("clock_mean"),
    )


def daily_eps_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each day's exact events-per-second percentiles and idle time, for sizing proxies."""
    return compute_daily_eps_percentiles(read_table(spark, data_dir, "log_entries"))


def compute_rolling_rates(records: DataFrame) -> DataFrame:
    """Compute trailing one-minute requests, and five-minute requests and bytes, for each second with traffic."""
    return with_sliding_sums(
        aggregate_traffic_per_second(filter_dated_records(records)),
        [],
        requests_1m=("requests", MINUTE),
        requests_5m=("requests", 5 * MINUTE),
        bytes_5m=("bytes_count", 5 * MINUTE),
    ).drop("bytes_count")


def rolling_request_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the trailing one-minute and five-minute load for each second with traffic."""
    return compute_rolling_rates(read_table(spark, data_dir, "log_entries"))


def compute_daily_bandwidth(records: DataFrame) -> DataFrame:
    """Compute each day's total bytes, and its p95 and peak bits/s over all 288 slots, including idle ones."""
    daily_usage = (
        filter_dated_records(records)
        .groupBy(
            "log_day", time_bucket_start("epoch_second", BILLING_SLOT).alias("slot")
        )
        .agg(*traffic_totals())
        .groupBy("log_day")
        .agg(
            map_from_entries(collect_list(struct("slot", "bytes_count"))).alias("used"),
            *sum_columns("bytes_count"),
        )
    )
    day_start = unix_date("log_day").cast("bigint") * DAY
    slot_starts = sequence(day_start, day_start + DAY - 1, lit(BILLING_SLOT))
    filled = daily_usage.withColumn(
        "slots",
        transform(slot_starts, lambda slot: zero_if_null(try_element_at("used", slot))),
    )

    def to_bits_per_second(slot_bytes: Column) -> Column:
        return slot_bytes.cast("double") * 8 / BILLING_SLOT

    p95 = element_at(sort_array("slots"), nearest_rank(95, size("slots")).cast("int"))
    peak = array_max("slots")
    return filled.select(
        "log_day",
        "bytes_count",
        to_bits_per_second(p95).alias("p95_bps"),
        to_bits_per_second(peak).alias("peak_bps"),
        (day_start + (array_position("slots", peak) - 1) * BILLING_SLOT).alias(
            "peak_start"
        ),
    )


def daily_bandwidth_p95(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily peak and 95th-percentile bandwidth over five-minute slots, as used in burstable billing."""
    return compute_daily_bandwidth(read_table(spark, data_dir, "log_entries"))
