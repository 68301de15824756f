"""The four metrics by day, by trailing week, and rolled up over the proxy fleet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_add,
    explode,
    grouping,
    unix_date,
    when,
)

from tollbook.functions.aggregates import least_frequent, most_frequent, sum_columns
from tollbook.operators.metrics import (
    METRIC_COLUMNS,
    compute_metrics,
    aggregate_counts,
    aggregate_traffic_per_second,
)
from tollbook.operators.parse import parse_lines
from tollbook.operators.records import filter_dated_records
from tollbook.sources.tables import read_table


def compute_daily_metrics(records: DataFrame) -> DataFrame:
    """Compute requests, distinct clients and the four metrics for each UTC day in a single scan."""
    return compute_metrics(
        aggregate_counts(filter_dated_records(records), ["log_day"]),
        ["log_day"],
        totals=["requests", "client_count"],
    )


def daily_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the four metrics for each day in ``log_entries``."""
    return compute_daily_metrics(read_table(spark, data_dir, "log_entries"))


def compute_trailing_metrics(records: DataFrame, days: int) -> DataFrame:
    """Compute the metrics over a trailing window of ``days`` calendar days for each day that has records.

    Only the daily client counts are exploded into the windows that contain them. Each second belongs to exactly
    one day, so events per second and bytes can be derived from one aggregated row per day.
    """
    records = filter_dated_records(records)
    requests = col("requests")
    client_metrics = (
        records.groupBy("log_day", "client_ip")
        .agg(count("*").alias("requests"))
        .withColumn(
            "log_day",
            explode(array(*(date_add("log_day", offset) for offset in range(days)))),
        )
        .groupBy("log_day", "client_ip")
        .agg(*sum_columns("requests"))
        .groupBy("log_day")
        .agg(
            count("*").alias("client_count"),
            *most_frequent("mfip", "client_ip", requests),
            *least_frequent("lfip", "client_ip", requests),
        )
    )
    daily_traffic = (
        aggregate_traffic_per_second(records, ["log_day"])
        .groupBy("log_day")
        .agg(
            count("*").alias("seconds"),
            F.max(requests).alias("eps_max"),
            F.min(requests).alias("eps_min"),
            *sum_columns("requests", "bytes_count"),
        )
    )
    trailing_window = Window.orderBy(unix_date("log_day")).rangeBetween(1 - days, 0)
    traffic_metrics = daily_traffic.select(
        "log_day",
        F.sum(requests).over(trailing_window).alias("requests"),
        F.max("eps_max").over(trailing_window).alias("eps_max"),
        (
            F.sum(requests).over(trailing_window)
            / F.sum("seconds").over(trailing_window)
        ).alias("eps_mean"),
        F.min("eps_min").over(trailing_window).alias("eps_min"),
        F.sum("bytes_count").over(trailing_window).alias("bytes_count"),
    )
    return traffic_metrics.join(client_metrics, "log_day").select(
        "log_day", "requests", "client_count", *METRIC_COLUMNS
    )


def trailing_week_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the four metrics over the seven-day window ending on each day."""
    return compute_trailing_metrics(read_table(spark, data_dir, "log_entries"), days=7)


def compute_metrics_by_proxy(records: DataFrame) -> DataFrame:
    """Compute the metrics at three levels of ``grain``: ``proxy_day``, ``proxy`` and ``fleet``.

    Records are aggregated once at the finest grain, and only those counts are rolled up.
    """
    base_keys = ["client_ip", "epoch_second"]
    grouping_sets = [["proxy", "log_day", *base_keys], ["proxy", *base_keys], base_keys]
    grain = when(grouping("proxy") == 1, "fleet").when(
        grouping("log_day") == 1, "proxy"
    )
    rolled_up = (
        aggregate_counts(filter_dated_records(records), ["proxy", "log_day"])
        .groupingSets(grouping_sets, *grouping_sets[0])
        .agg(
            grain.otherwise("proxy_day").alias("grain"),
            *sum_columns("requests", "bytes_count"),
        )
    )
    return compute_metrics(
        rolled_up, ["grain", "proxy", "log_day"], totals=["requests"]
    )


def proxy_rollup_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the four metrics for ``log_lines`` per proxy and day, per proxy, and for the whole fleet."""
    return compute_metrics_by_proxy(
        parse_lines(read_table(spark, data_dir, "log_lines"))
    )
