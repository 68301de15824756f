"""Traffic matched against domain rules: usage by category and rule effectiveness."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, lower, when

from tollbook.functions import fields
from tollbook.functions.aggregates import sum_columns, traffic_totals
from tollbook.operators.domain_rules import with_domain_rule
from tollbook.operators.records import (
    filter_dated_records,
    filter_records_with_host,
    with_host,
)
from tollbook.sources.tables import read_table


def aggregate_traffic_by_category(records: DataFrame, rules: DataFrame) -> DataFrame:
    """Aggregate requests, distinct clients and bytes by day and the category of the host's matching rule."""
    category = coalesce("category", lit("uncategorized")).alias("category")
    return (
        with_domain_rule(with_host(filter_dated_records(records)), rules)
        .groupBy("log_day", category, "client_ip")
        .agg(*traffic_totals())
        .groupBy("log_day", "category")
        .agg(
            *sum_columns("requests"),
            count("*").alias("client_count"),
            *sum_columns("bytes_count"),
        )
    )


def category_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily traffic by site category, using the most specific matching domain rule."""
    return aggregate_traffic_by_category(
        read_table(spark, data_dir, "log_entries"),
        read_table(spark, data_dir, "domain_rules"),
    )


def audit_rules(records: DataFrame, rules: DataFrame) -> DataFrame:
    """Return each rule with its matched host count, total, denied and served requests, and a ``finding``.

    The finding is ``duplicate`` if an earlier rule for the same domain shadows it, ``unused`` if it applies
    to no requests, ``leaking`` if it is a blocking rule with served requests, and ``sound`` otherwise.
    A request without a response code counts as neither denied nor served.
    """
    is_denied = fields.is_denied()
    outcome_counts = [
        count_if(is_denied).alias("denied_requests"),
        count_if(~is_denied).alias("served_requests"),
    ]
    totals = [lit(1).alias("host_count"), count("*").alias("requests")]
    host_totals = (
        filter_records_with_host(records).groupBy("host").agg(*totals, *outcome_counts)
    )
    counters = ["host_count", "requests", "denied_requests", "served_requests"]
    rule_totals = (
        with_domain_rule(host_totals, rules)
        .groupBy("rule_id")
        .agg(*sum_columns(*counters))
    )
    first_rule_id = F.min("rule_id").over(Window.partitionBy(lower("domain_name")))
    finding = (
        when(col("rule_id") > first_rule_id, "duplicate")
        .when(col("requests") == 0, "unused")
        .when(col("blocked") & (col("served_requests") > 0), "leaking")
        .otherwise("sound")
    )
    return (
        rules.join(rule_totals, "rule_id", "left")
        .fillna(0, counters)
        .withColumn("finding", finding)
    )


def domain_rule_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which domain rules are duplicates, are unused or fail to block traffic."""
    return audit_rules(
        read_table(spark, data_dir, "log_entries"),
        read_table(spark, data_dir, "domain_rules"),
    )
