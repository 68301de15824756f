"""Burst detection: runs of consecutive seconds with unusually high request counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lag, when

from tollbook.functions.aggregates import most_frequent, zero_if_null, sum_columns
from tollbook.functions.clock import HOUR
from tollbook.operators.ordered import with_overlapping_blocks, with_running_aggregates
from tollbook.operators.records import filter_dated_records
from tollbook.sources.tables import read_table
from tollbook.sources.workspace import materialize


def find_bursts(records: DataFrame, factor: int = 2) -> DataFrame:
    """Find maximal runs of seconds above ``factor`` times the mean request rate, each with its top client.

    Records are pre-aggregated by second and client, so a spike from one client is one row per second downstream.
    """
    second = col("epoch_second")
    client_counts = materialize(
        filter_dated_records(records)
        .groupBy(second, "client_ip")
        .agg(count("*").alias("requests"))
    )
    load_per_second = materialize(
        client_counts.groupBy(second).agg(F.sum("requests").alias("load"))
    )
    total_requests, active_seconds = load_per_second.agg(
        zero_if_null(F.sum("load")), count("*")
    ).first()
    # Floor division is safe: an integer exceeds a fraction if and only if it exceeds that fraction's floor.
    burst_seconds = load_per_second.filter(
        col("load") > factor * total_requests // max(active_seconds, 1)
    )

    is_consecutive = (
        lag(second)
        .over(Window.partitionBy("block").orderBy(second))
        .eqNullSafe(second - 1)
    )
    flagged = with_overlapping_blocks(burst_seconds, 6 * HOUR, reach=1).withColumn(
        "opening", when(~is_consecutive, second)
    )
    deduplicated = flagged.filter(~col("borrowed"))
    labelled = with_running_aggregates(
        deduplicated, [], col("block"), [second], start_second=(F.max, col("opening"))
    )

    return (
        client_counts.join(
            materialize(labelled.select(second, "load", "start_second")), "epoch_second"
        )
        .groupBy("start_second", "client_ip")
        .agg(
            F.max(second).alias("end_second"),
            *sum_columns("requests"),
            F.max("load").alias("load"),
        )
        .groupBy("start_second")
        .agg(
            F.max("end_second").alias("end_second"),
            *sum_columns("requests"),
            F.max("load").alias("eps_max"),
            *most_frequent("mfip", "client_ip", col("requests")),
        )
    )


def traffic_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the intervals in which events per second stayed above twice the mean, with the top client of each."""
    return find_bursts(read_table(spark, data_dir, "log_entries"))
