"""Traffic by requested host. Jobs pre-aggregate by host and client to reduce skew from popular hosts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnull,
    lag,
    lead,
    lit,
    row_number,
    struct,
    substr,
    try_divide,
    when,
)

from tollbook.functions import fields
from tollbook.functions.aggregates import most_frequent, sum_columns, traffic_totals
from tollbook.functions.clock import HOUR, time_bucket_start
from tollbook.operators.joins import anti_join
from tollbook.operators.parse import parse_lines
from tollbook.operators.records import filter_dated_records, filter_records_with_host
from tollbook.sources.tables import read_table

_DIRECT_PREFIX = "DIRECT/"


def aggregate_traffic_by_host(records: DataFrame) -> DataFrame:
    """Return each host's traffic totals, cache hit ratio, cache hit bytes and most frequent client."""
    is_hit = fields.is_cache_hit()
    return (
        filter_records_with_host(records)
        .groupBy("host", "client_ip")
        .agg(
            *traffic_totals(),
            count_if(is_hit).alias("hits"),
            F.sum(when(is_hit, fields.record_bytes()).otherwise(0)).alias("hit_bytes"),
        )
        .groupBy("host")
        .agg(
            *sum_columns("requests"),
            count("*").alias("client_count"),
            *sum_columns("bytes_count"),
            (F.sum("hits") / F.sum("requests")).alias("hit_share"),
            *sum_columns("hit_bytes"),
            *most_frequent("mfip", "client_ip", col("requests")),
        )
    )


def host_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report traffic, cache efficiency and the busiest client for every requested host."""
    return aggregate_traffic_by_host(read_table(spark, data_dir, "log_entries"))


def find_error_hours(records: DataFrame, min_errors: int = 5) -> DataFrame:
    """Find hours when a host's 5xx error rate was at least 50%, with its baseline rate over all other hours."""
    requests = col("requests")
    errors = col("errors")
    affected_client = when(fields.status().between(500, 599), col("client_ip")).alias(
        "affected"
    )
    hourly_counts = (
        filter_records_with_host(filter_dated_records(records))
        .groupBy(
            "host",
            time_bucket_start("epoch_second", HOUR).alias("hour_start"),
            affected_client,
        )
        .agg(count("*").alias("requests"))
        .groupBy("host", "hour_start")
        .agg(
            *sum_columns("requests"),
            F.sum(when(isnull("affected"), 0).otherwise(requests)).alias("errors"),
            count("affected").alias("affected_clients"),
        )
    )
    host_window = Window.partitionBy("host")
    baseline_rate = try_divide(
        F.sum(errors).over(host_window) - errors,
        F.sum(requests).over(host_window) - requests,
    )
    return hourly_counts.withColumn("usual_error_share", baseline_rate).filter(
        (errors >= min_errors) & (2 * errors >= requests)
    )


def host_error_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hourly server error spikes per host, alongside the host's baseline error rate."""
    return find_error_hours(read_table(spark, data_dir, "log_entries"))


def build_server_address_history(records: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each host's most frequent daily server address for direct fetches.

    ``valid_to`` is the first day of the next period, or null for the current period.
    """
    address = substr("destination_ip", lit(len(_DIRECT_PREFIX) + 1)).alias("address")
    top_address = col("leading_value")
    daily_top_addresses = (
        filter_records_with_host(
            filter_dated_records(records).filter(
                col("destination_ip").startswith(_DIRECT_PREFIX) & (address != "")
            )
        )
        .groupBy("host", "log_day", address)
        .count()
        .groupBy("host", "log_day")
        .agg(*most_frequent("leading", "address", col("count")))
    )
    host_window = Window.partitionBy("host").orderBy("log_day")
    changes = daily_top_addresses.withColumns(
        {
            "day_no": row_number().over(host_window),
            "day_count": count("*").over(Window.partitionBy("host")),
            "changed": ~lag(top_address).over(host_window).eqNullSafe(top_address),
        }
    ).filter("changed")
    next_day_no = coalesce(lead("day_no").over(host_window), col("day_count") + 1)
    return changes.select(
        "host",
        col("log_day").alias("valid_from"),
        lead("log_day").over(host_window).alias("valid_to"),
        top_address.alias("server_address"),
        (next_day_no - col("day_no")).alias("days_seen"),
    )


def destination_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each host's server address history as validity periods."""
    return build_server_address_history(read_table(spark, data_dir, "log_entries"))


def find_new_hosts(recent: DataFrame, archive: DataFrame) -> DataFrame:
    """Find hosts in the dated ``recent`` records that are absent from ``archive``, with their first client."""
    first_visit = F.min(struct("first_second", "client_ip"))
    recent_hosts = (
        filter_records_with_host(filter_dated_records(recent))
        .groupBy("host", "client_ip")
        .agg(F.min("epoch_second").alias("first_second"), count("*").alias("requests"))
        .groupBy("host")
        .agg(
            first_visit["first_second"].alias("first_second"),
            first_visit["client_ip"].alias("first_client_ip"),
            *sum_columns("requests"),
            count("*").alias("client_count"),
        )
    )
    return anti_join(
        recent_hosts,
        filter_records_with_host(archive).select("host").distinct(),
        ["host"],
    )


def newly_seen_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hosts in the live feed that are absent from the archive, with the first client to request each."""
    feed = parse_lines(read_table(spark, data_dir, "log_lines"))
    return find_new_hosts(feed, read_table(spark, data_dir, "log_entries"))
