"""The four metrics over a whole table, combined and individually."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from tollbook.operators.metrics import (
    OPERATIONS,
    analyze,
    count_requests_per_client,
    aggregate_traffic_per_second,
)
from tollbook.operators.parse import FIELDS, parse_lines
from tollbook.sources.tables import read_table


def parse_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the valid lines in ``log_lines`` into ``line_id`` and ten typed fields."""
    return parse_lines(read_table(spark, data_dir, "log_lines")).select(
        "line_id", *FIELDS
    )


def analyze_log_lines(
    spark: SparkSession, data_dir: str, operations: Iterable[str] = OPERATIONS
) -> DataFrame:
    """Compute the requested metrics (all four by default) over the valid ``log_lines`` in a single scan."""
    return analyze(parse_log(spark, data_dir), operations)


def analyze_entries(
    spark: SparkSession, data_dir: str, operations: Iterable[str] = OPERATIONS
) -> DataFrame:
    """Compute the requested metrics (all four by default) over ``log_entries`` in a single scan of four columns."""
    return analyze(read_table(spark, data_dir, "log_entries"), operations)


def ip_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the requests per client IP in ``log_lines``."""
    return count_requests_per_client(parse_log(spark, data_dir))


def most_frequent_ip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the IP with the most requests in ``log_lines``, breaking ties lexicographically."""
    return ip_counts(spark, data_dir).orderBy(desc("requests"), "client_ip").limit(1)


def least_frequent_ip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the IP with the fewest requests in ``log_lines``, breaking ties lexicographically."""
    return ip_counts(spark, data_dir).orderBy("requests", "client_ip").limit(1)


def events_per_second(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the requests per second in ``log_lines``, omitting seconds with no requests."""
    return aggregate_traffic_per_second(parse_log(spark, data_dir)).drop("bytes_count")


def eps_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the max, mean and min events per second in ``log_lines``, ignoring seconds with no events."""
    return analyze_log_lines(spark, data_dir, ["eps"])


def total_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total bytes transferred in ``log_lines``."""
    return analyze_log_lines(spark, data_dir, ["bytes"])
