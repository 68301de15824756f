"""Completeness and latency of log delivery from each proxy to the collector."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    lead,
    unix_micros,
    unix_seconds,
    when,
)

from tollbook.functions.aggregates import zero_if_null, sum_columns
from tollbook.functions.clock import DAY, MINUTE, time_bucket_index
from tollbook.operators.joins import join_null_safe
from tollbook.operators.ordered import with_quantile_blocks, with_running_aggregates
from tollbook.operators.parse import parse_lines
from tollbook.operators.percentiles import exact_percentiles
from tollbook.operators.records import filter_dated_records
from tollbook.operators.sessions import aggregate_spans_by_slot
from tollbook.sources.tables import read_table
from tollbook.sources.workspace import materialize


def find_logging_gaps(
    records: DataFrame, max_gap_seconds: int = 10 * MINUTE
) -> DataFrame:
    """Find each proxy's gaps longer than ``max_gap_seconds``, with the fleet-wide request count during each.

    Such a gap cannot fit within a time slot of that length, so only each slot's first and last seconds are
    compared. The fleet count is the difference of a running total at the gap's endpoints, avoiding a range join.
    """
    second = col("epoch_second")
    per_second = materialize(
        filter_dated_records(records)
        .groupBy("proxy", second)
        .agg(count("*").alias("requests"))
    )

    spans = per_second.dropna(subset="proxy").withColumns(
        {"start_second": second, "end_second": second}
    )
    next_second = lead("start_second").over(Window.partitionBy("proxy").orderBy("slot"))
    gaps = (
        aggregate_spans_by_slot(spans, ["proxy"], max_gap_seconds)
        .select(
            "proxy",
            col("end_second").alias("last_second"),
            next_second.alias("next_second"),
        )
        .withColumn("gap_seconds", col("next_second") - col("last_second"))
        .filter(col("gap_seconds") > max_gap_seconds)
    )

    fleet_counts = per_second.groupBy(second).agg(*sum_columns("requests"))
    running_totals = with_running_aggregates(
        fleet_counts,
        [],
        time_bucket_index(second, DAY),
        [second],
        so_far=(F.sum, col("requests")),
    )
    is_gap_end = second == col("next_second")
    signed_total = when(is_gap_end, col("so_far") - col("requests")).otherwise(
        -col("so_far")
    )
    return (
        gaps.withColumn("epoch_second", explode(array("last_second", "next_second")))
        .join(running_totals, "epoch_second")
        .groupBy(*gaps.columns)
        .agg(F.sum(signed_total).alias("fleet_requests"))
    )


def proxy_logging_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each proxy's logging gaps of over ten minutes, with the fleet-wide request count during each."""
    return find_logging_gaps(parse_lines(read_table(spark, data_dir, "log_lines")))


def measure_delivery_lag(
    records: DataFrame, tolerance_seconds: int = MINUTE
) -> DataFrame:
    """Return each proxy's exact percentiles of request-to-arrival lag in seconds, and its out-of-order count.

    A record is out of order (``overtaken``) if a record more than ``tolerance_seconds`` newer arrived before it.
    """
    second = col("epoch_second")
    requests = col("requests")
    counts = (
        filter_dated_records(records)
        .groupBy("proxy", "received_at", second)
        .agg(count("*").alias("requests"))
    )
    arrivals = materialize(counts).withColumn(
        "lag", unix_seconds("received_at") - second
    )

    # Break ties by event time, so records that arrive together are never out of order relative to each other.
    sort_keys = ["received_at", second]
    blocks = with_quantile_blocks(arrivals, unix_micros("received_at"))
    ordered = with_running_aggregates(
        blocks, ["proxy"], col("block"), sort_keys, newest=(F.max, second)
    )
    totals = ordered.groupBy("proxy").agg(
        *sum_columns("requests"),
        F.min("lag").alias("lag_min"),
        F.max("lag").alias("lag_max"),
        zero_if_null(
            F.sum(when(col("newest") - second > tolerance_seconds, requests))
        ).alias("overtaken"),
    )
    percentiles = exact_percentiles(
        arrivals, ["proxy"], "lag", requests, lag_p50=50, lag_p99=99
    )
    report = join_null_safe(totals, percentiles, ["proxy"])
    return report.select(
        "proxy", "requests", "lag_min", "lag_p50", "lag_p99", "lag_max", "overtaken"
    )


def delivery_lag_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report delivery lag and out-of-order arrivals per proxy, to help determine when a report is complete."""
    return measure_delivery_lag(parse_lines(read_table(spark, data_dir, "log_lines")))
