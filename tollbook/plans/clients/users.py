"""Identity resolution: attribute traffic to users and group IP addresses linked by shared accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnull,
    last,
    lit,
    struct,
    when,
)

from tollbook.functions.aggregates import sum_columns
from tollbook.functions.clock import HOUR, to_utc_date
from tollbook.functions.fields import MISSING_VALUE, record_bytes, authenticated_user
from tollbook.operators.graphs import connected_components
from tollbook.operators.joins import with_group_totals
from tollbook.operators.ordered import with_overlapping_blocks
from tollbook.operators.records import filter_dated_records
from tollbook.operators.sessions import SESSION_GAP
from tollbook.sources.tables import read_table
from tollbook.sources.workspace import materialize


def attribute_traffic_to_users(
    records: DataFrame, lookback: int = SESSION_GAP
) -> DataFrame:
    """Aggregate requests and bytes by user and day.

    An anonymous request is attributed to the last user authenticated from its IP within ``lookback``
    seconds, or to ``-`` if there is none. Ties within a second go to the smallest user name. This as-of
    lookup runs on one row per IP and second, in overlapping time blocks.
    """
    records = filter_dated_records(records).withColumn(
        "user_name", authenticated_user()
    )
    second = col("epoch_second")
    user = col("user_name")
    is_anonymous = isnull("user_name")
    usage_per_second = records.groupBy("client_ip", second).agg(
        F.min(user).alias("user_name"),
        count_if(is_anonymous).alias("requests"),
        F.sum(when(is_anonymous, record_bytes())).alias("bytes_count"),
    )
    as_of_window = Window.partitionBy("client_ip", "block").orderBy(second)
    last_sign_in = last(
        when(~is_anonymous, struct(second, user)), ignorenulls=True
    ).over(as_of_window)
    inferred_user = when(
        second - col("sign_in.epoch_second") <= lookback, col("sign_in.user_name")
    )
    inferred_usage = (
        with_overlapping_blocks(
            usage_per_second,
            max(12 * HOUR, lookback),
            when(is_anonymous, 0).otherwise(lookback),
        )
        .withColumn("sign_in", last_sign_in)
        .filter(~col("borrowed") & (col("requests") > 0))
        .select(
            coalesce(inferred_user, lit(MISSING_VALUE)).alias("user_name"),
            to_utc_date(second).alias("log_day"),
            "requests",
            when(inferred_user.isNull(), 0)
            .otherwise(col("requests"))
            .alias("inferred_requests"),
            "bytes_count",
        )
    )
    authenticated_usage = records.filter(~is_anonymous).select(
        user, "log_day", lit(1), lit(0), record_bytes()
    )
    return (
        inferred_usage.union(authenticated_usage)
        .groupBy(user, "log_day")
        .agg(*sum_columns("requests", "inferred_requests", "bytes_count"))
    )


def user_daily_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily requests and bytes per user, attributing anonymous requests to the IP's last user."""
    return attribute_traffic_to_users(read_table(spark, data_dir, "log_entries"))


def group_linked_addresses(records: DataFrame) -> DataFrame:
    """Return each IP with its group's smallest IP and totals.

    Groups are the connected components of IPs linked by shared user names. Each of a user's IPs has an
    edge only to that user's smallest IP, so the edge count is bounded by the distinct (IP, user) pairs.
    """
    client_ip = col("client_ip")
    usage = materialize(
        records.filter(client_ip != MISSING_VALUE)
        .groupBy(client_ip, authenticated_user().alias("user_name"))
        .agg(count("*").alias("requests"))
    )
    sign_ins = with_group_totals(
        usage.dropna(subset="user_name"),
        ["user_name"],
        "client_ip",
        home=(F.min, client_ip),
    )
    components = connected_components(
        sign_ins.select(client_ip.alias("source"), col("home").alias("target"))
    )

    min_ip_per_user = (
        usage.dropna(subset="user_name")
        .groupBy("user_name")
        .agg(F.min(client_ip).alias("client_ip"))
    )
    members = materialize(
        usage.drop("user_name")
        .unionByName(min_ip_per_user, allowMissingColumns=True)
        .groupBy(client_ip)
        .agg(count("user_name").alias("users"), *sum_columns("requests"))
        .join(components, client_ip == col("node"), "left")
        .select(
            client_ip,
            coalesce("root", client_ip).alias("group_ip"),
            "users",
            "requests",
        )
    )
    aggregations = {
        "group_clients": (F.sum, lit(1)),
        "group_users": (F.sum, col("users")),
        "group_requests": (F.sum, col("requests")),
    }
    return with_group_totals(members, ["group_ip"], "client_ip", **aggregations).select(
        client_ip, "group_ip", *aggregations
    )


def identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group IPs linked by shared accounts so that traffic can be counted per entity."""
    return group_linked_addresses(read_table(spark, data_dir, "log_entries"))
