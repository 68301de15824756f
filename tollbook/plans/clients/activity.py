"""Client activity over time: daily churn, sessions and peak request rates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    create_map,
    date_add,
    datediff,
    explode,
    lag,
    lead,
    min_by,
    struct,
    when,
)

from tollbook.functions.aggregates import sum_columns
from tollbook.functions.clock import MINUTE
from tollbook.operators.ordered import with_sliding_sums
from tollbook.operators.records import filter_dated_records, with_host
from tollbook.operators.sessions import (
    SESSION_GAP,
    to_spans,
    aggregate_spans_by_slot,
    aggregate_spans,
    number_sessions,
)
from tollbook.sources.tables import read_table
from tollbook.sources.workspace import materialize


def compute_daily_churn(records: DataFrame) -> DataFrame:
    """Count active (new, retained or returning) and churned clients for each day with records."""
    day = col("log_day")
    client_window = Window.partitionBy("client_ip").orderBy(day)
    previous_active_day = lag(day).over(client_window)
    next_day = date_add(day, 1)
    active_status = (
        when(previous_active_day.isNull(), "new")
        .when(datediff(day, previous_active_day) == 1, "kept")
        .otherwise("returned")
    )
    churn_status = when(~lead(day).over(client_window).eqNullSafe(next_day), "lost")
    changes = (
        filter_dated_records(records)
        .select("client_ip", day)
        .distinct()
        .select(create_map(day, active_status, next_day, churn_status).alias("changes"))
        .select(explode("changes").alias("log_day", "change"))
    )
    change = col("change")
    counts = [
        count_if(change == status).alias(f"{status}_clients")
        for status in ("new", "kept", "returned", "lost")
    ]
    daily_counts = changes.groupBy(day).agg(
        count_if(change != "lost").alias("active_clients"), *counts
    )
    return daily_counts.filter(col("active_clients") > 0)


def client_daily_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily counts of new, retained, returning and churned client IPs."""
    return compute_daily_churn(read_table(spark, data_dir, "log_entries"))


def sessionize(records: DataFrame, gap: int = SESSION_GAP) -> DataFrame:
    """Return client sessions, split at gaps of over ``gap`` seconds, with totals and distinct host counts.

    Session numbers are assigned to time slots and then joined back to the hosts in each slot.
    This spreads the aggregation of a gateway's long-running session across many tasks.
    """
    counters = ["requests", "bytes_count"]
    host_slots = materialize(
        aggregate_spans_by_slot(
            to_spans(with_host(filter_dated_records(records))),
            ["client_ip", "host"],
            gap,
            counters,
        )
    )
    session_slots = number_sessions(
        aggregate_spans(host_slots, ["client_ip", "slot"]), ["client_ip"], gap
    )
    sessionized = host_slots.join(
        session_slots.select("client_ip", "slot", "session_no"), ["client_ip", "slot"]
    )
    sessions = sessionized.groupBy("client_ip", "session_no").agg(
        F.min("start_second").alias("start_second"),
        F.max("end_second").alias("end_second"),
        *sum_columns(*counters),
        count_distinct("host").alias("host_count"),
    )
    return sessions.drop("session_no")


def client_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each client's requests with a 30-minute inactivity timeout."""
    return sessionize(read_table(spark, data_dir, "log_entries"))


def compute_peak_rates(records: DataFrame) -> DataFrame:
    """Return each client's peak requests per second and per 60-second sliding window, with that window's start."""
    counts_per_second = (
        filter_dated_records(records)
        .groupBy("client_ip", "epoch_second")
        .agg(count("*").alias("requests"))
    )
    sliding_counts = with_sliding_sums(
        counts_per_second, ["client_ip"], ahead=True, in_minute=("requests", MINUTE)
    )
    return sliding_counts.groupBy("client_ip").agg(
        *sum_columns("requests"),
        F.max("requests").alias("eps_max"),
        F.max("in_minute").alias("peak_minute_requests"),
        min_by("epoch_second", struct(-col("in_minute"), "epoch_second")).alias(
            "peak_minute_start"
        ),
    )


def client_peak_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each client's peak requests per second and per minute, for setting rate limits."""
    return compute_peak_rates(read_table(spark, data_dir, "log_entries"))
