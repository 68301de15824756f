"""Streaming alerts for clients that reach a rate limit and for allowed requests to blocked domains."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, bool_or, col, explode, lit
from pyspark.sql.streaming import DataStreamWriter

from tollbook.functions.aggregates import latest_totals, sum_columns
from tollbook.functions.clock import MINUTE, time_bucket_index, time_bucket_start
from tollbook.functions.fields import record_bytes, is_denied
from tollbook.operators.domain_rules import with_domain_rule
from tollbook.operators.parse import parse_lines
from tollbook.operators.records import filter_dated_records, filter_records_with_host
from tollbook.sources.layered import LayeredTable
from tollbook.sources.tables import read_table, stream_table
from tollbook.sources.workspace import cached, materialize, resolve_output_folder
from tollbook.streaming.batches import (
    HourlyLog,
    batch_writer,
    process_available_data,
    is_in,
    collect_time_buckets,
    deduplicate_lines,
)

WINDOW = MINUTE
SLIDE = 10

_COUNTERS = ("requests", "bytes_count")
_SLOT_SCHEMA = (
    "minute bigint, client_ip string, slot bigint, requests bigint, bytes_count bigint"
)
_BLOCKED_REQUEST_SCHEMA = (
    "line_id bigint, proxy string, client_ip string, user_name string, host string, "
    "response_code string, rule_id bigint"
)


def rate_alerts(spark: SparkSession, output_dir: str) -> LayeredTable:
    """Return the rate alert table, keyed by window and client."""
    schema = (
        "client_ip string, window_start bigint, requests bigint, bytes_count bigint"
    )
    return LayeredTable(
        spark,
        f"{output_dir}/alerts",
        schema,
        ["window_start", "client_ip"],
        latest_totals(*_COUNTERS),
    )


def rate_alert_writer(
    lines: DataFrame, output_dir: str, limit: int = 60
) -> DataStreamWriter:
    """Alert on clients with ``limit`` or more requests in a one-minute window that slides every ten seconds.

    Rows are deduplicated, then added to per-client totals in ten-second slots. The windows affected by a batch
    are recomputed from those slots, so late-arriving lines can raise new alerts and update existing ones.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        keys = ["minute", "client_ip", "slot"]
        dedup_log = HourlyLog(spark, f"{output_dir}/seen", "line_id bigint")
        slot_table = LayeredTable(
            spark, f"{output_dir}/slots", _SLOT_SCHEMA, keys, sum_columns(*_COUNTERS)
        )
        with cached(batch_df):
            deduplicated = materialize(deduplicate_lines(batch_df, batch_id, dedup_log))
        dedup_log.append(deduplicated, batch_id)
        new_requests = deduplicated.select(
            *keys, lit(1).alias("requests"), "bytes_count"
        )
        slot_table.add(new_requests, batch_id)
        rate_alerts(spark, output_dir).add(
            _find_windows_reaching_limit(slot_table.unfolded(), new_requests, limit),
            batch_id,
        )

    requests = filter_dated_records(parse_lines(lines)).select(
        "line_id",
        "received_at",
        "client_ip",
        time_bucket_index("epoch_second", WINDOW).alias("minute"),
        time_bucket_start("epoch_second", SLIDE).alias("slot"),
        record_bytes().alias("bytes_count"),
    )
    return batch_writer(requests, output_dir, process_batch)


def _with_adjacent_minutes(client_minutes: DataFrame) -> DataFrame:
    """Explode each client minute into itself and its two neighbors, covering every window that overlaps it."""
    minute = col("minute")
    return client_minutes.select(
        "client_ip", explode(array(minute - 1, minute, minute + 1)).alias("minute")
    )


def _find_windows_reaching_limit(
    slots: DataFrame, new_requests: DataFrame, limit: int
) -> DataFrame:
    """Return the windows that have ``limit`` or more requests in ``slots`` and contain any of ``new_requests``.

    Such a window must overlap a minute with at least half the limit, so only the slots around those minutes
    are exploded into windows.
    """
    keys = ["client_ip", "minute"]
    affected_minutes = _with_adjacent_minutes(new_requests)
    nearby_slots = slots.filter(
        is_in("minute", collect_time_buckets(affected_minutes, "minute"))
    )
    busy_minutes = (
        nearby_slots.groupBy(keys)
        .agg(*sum_columns("requests"))
        .filter(2 * col("requests") >= limit)
    )
    candidate_minutes = materialize(_with_adjacent_minutes(busy_minutes))
    changed_slots = new_requests.select(*keys, "slot", lit(True).alias("changed"))
    window_starts = array(*(col("slot") - offset for offset in range(0, WINDOW, SLIDE)))
    return (
        nearby_slots.unionByName(changed_slots, allowMissingColumns=True)
        .join(candidate_minutes, keys, "left_semi")
        .withColumn("window_start", explode(window_starts))
        .groupBy("client_ip", "window_start")
        .agg(*sum_columns(*_COUNTERS), bool_or("changed").alias("changed"))
        .filter(col("changed") & (col("requests") >= limit))
        .drop("changed")
    )


def stream_rate_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return an alert for each sliding one-minute window in which a client made 60 or more requests."""
    output_dir = resolve_output_folder(spark, output_dir, "rate_alerts")
    process_available_data(
        spark, rate_alert_writer(stream_table(spark, data_dir, "log_lines"), output_dir)
    )
    return rate_alerts(spark, output_dir).read()


def blocked_request_alerts(spark: SparkSession, output_dir: str) -> HourlyLog:
    """Return the alert log, with one row per line that violates a block rule, partitioned by arrival date."""
    return HourlyLog(spark, f"{output_dir}/alerts", _BLOCKED_REQUEST_SCHEMA)


def blocked_request_writer(
    lines: DataFrame, rules: DataFrame, output_dir: str
) -> DataStreamWriter:
    """Deduplicate and append the requests that were not denied even though their host's rule blocks them."""
    allowed_requests = parse_lines(lines).filter(~is_denied())
    violations = (
        with_domain_rule(filter_records_with_host(allowed_requests), rules)
        .filter("blocked")
        .drop("line")
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        alert_log = blocked_request_alerts(batch_df.sparkSession, output_dir)
        with cached(batch_df):
            alert_log.append(deduplicate_lines(batch_df, batch_id, alert_log), batch_id)

    return batch_writer(violations, output_dir, process_batch)


def stream_blocked_requests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return an alert for each request to a blocked domain that a proxy allowed."""
    output_dir = resolve_output_folder(spark, output_dir, "blocked_requests")
    lines = stream_table(spark, data_dir, "log_lines")
    rules = read_table(spark, data_dir, "domain_rules")
    process_available_data(spark, blocked_request_writer(lines, rules, output_dir))
    return (
        blocked_request_alerts(spark, output_dir)
        .table.read()
        .drop("hour_start", "day", "batch_id")
    )
