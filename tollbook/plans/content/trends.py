"""Top contributors to week-over-week traffic changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, row_number, trunc

from tollbook.functions import fields
from tollbook.functions.aggregates import sum_columns
from tollbook.operators.records import filter_dated_records, filter_records_with_host
from tollbook.sources.tables import read_table
from tollbook.sources.workspace import materialize


def find_largest_weekly_changes(records: DataFrame, top_n: int) -> DataFrame:
    """Return each week's ``top_n`` hosts by absolute week-over-week change in bytes.

    Weeks start on Monday, and both weeks must have records. A host missing from one of them counts as
    0 bytes for that week. ``all_hosts_change`` is the net change across all hosts.
    """
    week = col("week_start")
    bytes_count = col("bytes_count")
    weekly = materialize(
        filter_records_with_host(filter_dated_records(records))
        .groupBy(trunc("log_day", "week").alias("week_start"), "host")
        .agg(F.sum(fields.record_bytes()).alias("bytes_count"))
    )
    previous_week = weekly.select(
        date_add(week, 7).alias("week_start"),
        "host",
        bytes_count.alias("previous_bytes"),
    )
    combined = weekly.unionByName(previous_week, allowMissingColumns=True)
    totals = sum_columns("bytes_count", "previous_bytes")
    change = bytes_count - col("previous_bytes")

    net_changes = (
        combined.groupBy(week)
        .agg(*totals)
        .dropna()
        .select(week, change.alias("all_hosts_change"))
    )
    host_changes = (
        combined.groupBy(week, "host")
        .agg(*totals)
        .fillna(0)
        .withColumn("bytes_change", change)
    )
    rank = row_number().over(
        Window.partitionBy(week).orderBy(F.abs("bytes_change").desc(), "host")
    )
    return (
        host_changes.withColumn("place", rank)
        .filter(col("place") <= top_n)
        .join(net_changes, "week_start")
    )


def weekly_host_changes(
    spark: SparkSession, data_dir: str, top_n: int = 10
) -> DataFrame:
    """Report the ``top_n`` hosts that contribute most to each week's change in bytes."""
    return find_largest_weekly_changes(
        read_table(spark, data_dir, "log_entries"), top_n
    )
