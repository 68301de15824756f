"""Feed health metrics per proxy and arrival hour."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit, pmod, unix_seconds
from pyspark.sql.streaming import DataStreamWriter

from tollbook.functions import fields
from tollbook.functions.clock import HOUR, MINUTE, to_utc_month
from tollbook.operators.parse import classify_lines
from tollbook.sources.partitioned import PartitionedTable
from tollbook.sources.tables import stream_table
from tollbook.sources.workspace import resolve_output_folder
from tollbook.streaming.batches import batch_writer, process_available_data


def proxy_health(spark: SparkSession, output_dir: str) -> PartitionedTable:
    """Return the health table, with one row per proxy and arrival hour, partitioned by month."""
    schema = (
        "proxy string, hour_start bigint, line_count bigint, rejected_lines bigint, late_lines bigint, "
        "early_lines bigint, server_errors bigint, month date"
    )
    return PartitionedTable(spark, f"{output_dir}/hours", schema, "month")


def proxy_health_writer(
    lines: DataFrame, output_dir: str, tolerance_seconds: int = MINUTE
) -> DataStreamWriter:
    """Count total, rejected, late and early lines, and 5xx responses, per proxy and arrival hour.

    A line is late or early if it arrives more than ``tolerance_seconds`` after or before its event time.
    Late lines indicate a backlog, and early lines clock skew. Lines with a null proxy are counted under ``-``.
    Counts are additive across batches, so processing order does not affect the result.
    """
    arrival_time = unix_seconds("received_at")
    counters = {
        "line_count": count("*"),
        "rejected_lines": count("reason"),
        "late_lines": count_if(arrival_time - col("ts") > tolerance_seconds),
        "early_lines": count_if(arrival_time - col("ts") < -tolerance_seconds),
        "server_errors": count_if(fields.status().between(500, 599)),
    }

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        hourly_counts = (
            classify_lines(batch_df.fillna(fields.MISSING_VALUE, "proxy"))
            .groupBy(
                "proxy",
                (arrival_time - pmod(arrival_time, lit(HOUR))).alias("hour_start"),
            )
            .agg(*(counter.alias(name) for name, counter in counters.items()))
            .withColumn("month", to_utc_month("hour_start"))
        )
        proxy_health(batch_df.sparkSession, output_dir).add(
            hourly_counts, batch_id, list(counters)
        )

    return batch_writer(lines.drop("line_id"), output_dir, process_batch)


def stream_proxy_health(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update and return each proxy's hourly counts of total, malformed, late and early lines, and server errors."""
    output_dir = resolve_output_folder(spark, output_dir, "proxy_health")
    process_available_data(
        spark,
        proxy_health_writer(stream_table(spark, data_dir, "log_lines"), output_dir),
    )
    return proxy_health(spark, output_dir).read().drop("month")
