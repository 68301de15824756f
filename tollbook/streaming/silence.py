"""Inactivity alerts for proxies that stop sending logs.

Time is measured as stream time, the latest ``received_at`` seen, so the job cannot detect an outage of the whole
feed. It stores each proxy's activity intervals, one or a few rows per day, and derives alerts from the gaps
between them. Rows may arrive out of order: a row that falls within a gap updates or retracts that alert.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lead, lit, unix_seconds, when
from pyspark.sql.streaming import DataStreamWriter

from tollbook.functions.aggregates import sum_columns
from tollbook.functions.clock import (
    MINUTE,
    to_utc_date,
    to_utc_month,
    time_bucket_index,
)
from tollbook.sources.partitioned import PartitionedTable
from tollbook.sources.tables import stream_table
from tollbook.sources.workspace import materialize, resolve_output_folder
from tollbook.streaming.batches import batch_writer, process_available_data


def silence_alerts(spark: SparkSession, output_dir: str) -> PartitionedTable:
    """Return the inactivity alert table, partitioned by month. ``cleared_second`` is set once the proxy resumes."""
    schema = (
        "proxy string, last_heard_second bigint, raised_second bigint, cleared_second bigint, "
        "standing bigint, month date"
    )
    return PartitionedTable(spark, f"{output_dir}/alerts", schema, "month")


def silence_writer(
    lines: DataFrame,
    output_dir: str,
    patience: int = 10 * MINUTE,
    grace_period: int = MINUTE,
) -> DataStreamWriter:
    """Alert on proxies inactive for more than ``patience`` seconds, and rewrite the alerts that a batch changes.

    An alert is raised only after stream time advances another ``grace_period`` seconds, so that slightly
    out-of-order rows do not cause false positives.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        schema = "proxy string, first bigint, last bigint, day date"
        activity_table = PartitionedTable(
            batch_df.sparkSession, f"{output_dir}/activity", schema, "day"
        )
        by_slot = batch_df.groupBy(
            "proxy",
            to_utc_date("second").alias("day"),
            time_bucket_index("second", patience).alias("slot"),
        )
        new_intervals = by_slot.agg(
            F.min("second").alias("first"), F.max("second").alias("last")
        ).drop("slot")
        activity_table.merge(
            new_intervals,
            batch_id,
            partial(_merge_activity_intervals, patience=patience),
        )

        alert_table = silence_alerts(batch_df.sparkSession, output_dir)
        if not alert_table.has_merged(batch_id):
            gaps = _find_activity_gaps(activity_table.read(), patience, grace_period)
            deltas = gaps.withColumn("standing", lit(1)).unionByName(
                alert_table.read().withColumn("standing", lit(-1))
            )
            changes = (
                deltas.groupBy(gaps.columns)
                .agg(*sum_columns("standing"))
                .filter(col("standing") != 0)
            )
            alert_table.add(materialize(changes), batch_id, ["standing"])

    heartbeats = lines.dropna(subset="proxy").select(
        "proxy", unix_seconds("received_at").alias("second")
    )
    return batch_writer(heartbeats, output_dir, process_batch)


def _merge_activity_intervals(
    stored: DataFrame, heard: DataFrame, patience: int
) -> DataFrame:
    """Merge stored and new activity intervals that are at most ``patience`` seconds apart, per proxy and day."""
    window_spec = Window.partitionBy("proxy", "day").orderBy("first", "last")
    previous_max_end = F.max("last").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        stored.unionByName(heard)
        .withColumn("after_silence", col("first") - previous_max_end > patience)
        .withColumn("stretch", count_if("after_silence").over(window_spec))
        .groupBy("proxy", "day", "stretch")
        .agg(F.min("first").alias("first"), F.max("last").alias("last"))
    )


def _find_activity_gaps(
    activity: DataFrame, patience: int, grace_period: int
) -> DataFrame:
    stream_time = lit(activity.agg(F.max("last")).first()[0]).cast("bigint")
    raised_at = col("raised_second")
    cleared_at = col("cleared_second")
    return activity.select(
        "proxy",
        col("last").alias("last_heard_second"),
        (col("last") + patience).alias("raised_second"),
        lead("first")
        .over(Window.partitionBy("proxy").orderBy("first"))
        .alias("cleared_second"),
        to_utc_month("last").alias("month"),
    ).filter(
        (raised_at < stream_time - grace_period)
        & (cleared_at.isNull() | (cleared_at > raised_at))
    )


def stream_silent_proxy_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return a timestamped ``open`` or ``cleared`` alert for each time a proxy was inactive for over ten minutes."""
    output_dir = resolve_output_folder(spark, output_dir, "silent_proxies")
    process_available_data(
        spark, silence_writer(stream_table(spark, data_dir, "log_lines"), output_dir)
    )
    cleared_at = col("cleared_second")
    status_columns = {
        "silent_seconds": cleared_at - col("last_heard_second"),
        "status": when(cleared_at.isNull(), "open").otherwise("cleared"),
    }
    return (
        silence_alerts(spark, output_dir)
        .read()
        .drop("standing", "month")
        .withColumns(status_columns)
    )
