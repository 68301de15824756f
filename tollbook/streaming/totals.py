"""Streaming traffic aggregations by second, client and hour."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct
from pyspark.sql.streaming import DataStreamWriter

from tollbook.functions.aggregates import latest_totals, sum_columns, traffic_totals
from tollbook.functions.clock import HOUR, to_utc_month, time_bucket_start
from tollbook.operators.metrics import (
    METRIC_SCHEMA,
    COUNTS_SCHEMA,
    merge_counts,
    compute_metrics,
    aggregate_counts,
    aggregate_traffic_per_second,
)
from tollbook.operators.parse import parse_lines
from tollbook.operators.records import filter_dated_records
from tollbook.sources.layered import LayeredTable
from tollbook.sources.partitioned import PartitionedTable
from tollbook.sources.tables import stream_table
from tollbook.sources.workspace import cached, resolve_output_folder
from tollbook.streaming.batches import (
    batch_writer,
    process_available_data,
    is_in,
    collect_time_buckets,
)


def second_series(spark: SparkSession, output_dir: str) -> PartitionedTable:
    """Return the table of request and byte counts per second, partitioned by day."""
    schema = "epoch_second bigint, requests bigint, bytes_count bigint, log_day date"
    return PartitionedTable(spark, f"{output_dir}/seconds", schema, "log_day")


def second_series_writer(lines: DataFrame, output_dir: str) -> DataStreamWriter:
    """Add each batch to the per-second totals by event time, however late its records arrive."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        totals = aggregate_traffic_per_second(
            filter_dated_records(parse_lines(batch_df)), ["log_day"]
        )
        second_series(batch_df.sparkSession, output_dir).add(
            totals, batch_id, ["requests", "bytes_count"]
        )

    return batch_writer(lines.select("line"), output_dir, process_batch)


def stream_events_per_second(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update and return the time series of requests and bytes per second of event time."""
    output_dir = resolve_output_folder(spark, output_dir, "second_series")
    process_available_data(
        spark,
        second_series_writer(stream_table(spark, data_dir, "log_lines"), output_dir),
    )
    return second_series(spark, output_dir).read().drop("log_day")


def client_totals(spark: SparkSession, output_dir: str) -> LayeredTable:
    """Return the table of each client's request count, byte count and latest request."""
    schema = "client_ip string, requests bigint, bytes_count bigint, last_ts double, last_url string"
    aggregates = latest_totals("requests", "bytes_count", "last_ts", "last_url")
    return LayeredTable(
        spark, f"{output_dir}/clients", schema, ["client_ip"], aggregates
    )


def client_totals_writer(lines: DataFrame, output_dir: str) -> DataStreamWriter:
    """Upsert the client totals changed by each batch; the state store holds one small row per client.

    The latest request is determined by event time (``ts``), not arrival order.
    """
    latest_request = F.min(struct((-col("ts")).alias("age"), "url"))
    totals = (
        parse_lines(lines)
        .groupBy("client_ip")
        .agg(
            *traffic_totals(),
            (-latest_request["age"]).alias("last_ts"),
            latest_request["url"].alias("last_url"),
        )
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            # State is committed only if the batch is fully consumed, even on a replay where the table is up to date.
            if batch_df.count():
                client_totals(batch_df.sparkSession, output_dir).add(batch_df, batch_id)

    return batch_writer(totals, output_dir, process_batch).outputMode("update")


def stream_client_totals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update and return the request and byte totals for each client IP, with its latest request."""
    output_dir = resolve_output_folder(spark, output_dir, "client_totals")
    process_available_data(
        spark,
        client_totals_writer(stream_table(spark, data_dir, "log_lines"), output_dir),
    )
    last_second = col("last_ts").cast("bigint").alias("last_second")
    totals = client_totals(spark, output_dir).read()
    return totals.select(
        "client_ip", "requests", "bytes_count", last_second, "last_url"
    )


def hourly_report(spark: SparkSession, output_dir: str) -> PartitionedTable:
    """Return the table of the four report metrics per clock hour, partitioned by month."""
    schema = f"hour_start bigint, requests bigint, {METRIC_SCHEMA}, month date"
    return PartitionedTable(spark, f"{output_dir}/hours", schema, "month")


def hourly_report_writer(records: DataFrame, output_dir: str) -> DataStreamWriter:
    """Add each batch to the stored counts, then recompute and upsert the metrics for the affected hours."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        group_keys = ["hour_start"]
        schema = f"hour_start bigint, {COUNTS_SCHEMA}"
        table_keys = [*group_keys, "client_ip", "epoch_second"]
        aggregates = sum_columns("requests", "bytes_count")
        counts_table = LayeredTable(
            batch_df.sparkSession,
            f"{output_dir}/tallies",
            schema,
            table_keys,
            aggregates,
        )
        with cached(
            aggregate_counts(
                filter_dated_records(batch_df).withColumn(
                    "hour_start", time_bucket_start("epoch_second", HOUR)
                ),
                group_keys,
            )
        ) as new_counts:
            counts_table.add(new_counts, batch_id)
            is_affected_hour = is_in(
                "hour_start", collect_time_buckets(new_counts, "hour_start")
            )
        metrics = compute_metrics(
            merge_counts(counts_table.unfolded().filter(is_affected_hour), group_keys),
            group_keys,
            totals=["requests"],
        )
        metrics_with_month = metrics.withColumn("month", to_utc_month("hour_start"))
        hourly_report(batch_df.sparkSession, output_dir).upsert(
            metrics_with_month, batch_id, group_keys
        )

    return batch_writer(
        records.select("ts", "client_ip", "header_size", "response_size"),
        output_dir,
        process_batch,
    )


def stream_hourly_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the four report metrics per event-time hour, updated whenever late records arrive."""
    output_dir = resolve_output_folder(spark, output_dir, "hourly_report")
    process_available_data(
        spark,
        hourly_report_writer(stream_table(spark, data_dir, "log_entries"), output_dir),
    )
    return hourly_report(spark, output_dir).read().drop("month")
