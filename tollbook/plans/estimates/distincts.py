"""Approximate distinct counts using theta sketches.

A sketch keeps the 16,384 smallest hashes of its values, 128 KiB at most. It is exact up to that
cardinality, has a standard error of 0.8% above it, and is unaffected by row order or duplicates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    explode,
    lit,
    sequence,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
    xxhash64,
)

from tollbook.functions.aggregates import sum_columns, task_group
from tollbook.functions.fields import MISSING_VALUE
from tollbook.operators.records import filter_dated_records
from tollbook.sources.ledger import FileLedger
from tollbook.sources.partitioned import PartitionedTable
from tollbook.sources.tables import read_table
from tollbook.sources.workspace import resolve_output_folder

_LOG2_ENTRIES = 14


def _sketch(column: str, condition: Column) -> Column:
    """Sketch ``column`` where ``condition`` holds. Values are hashed first because sketches ignore empty strings."""
    return theta_sketch_agg(when(condition, xxhash64(column)), _LOG2_ENTRIES)


def _union_sketches(sketches: Column | str) -> Column:
    return theta_union_agg(sketches, _LOG2_ENTRIES)


def _estimate(sketches: Column | str) -> Column:
    return theta_sketch_estimate(_union_sketches(sketches))


def _client_summary() -> list[Column]:
    return [
        count("*").alias("requests"),
        _sketch("client_ip", col("client_ip").isNotNull()).alias("clients"),
    ]


def estimate_distincts(records: DataFrame) -> DataFrame:
    """Estimate distinct clients, users and URLs per day, plus a grand total row with a null ``log_day``."""
    partial_sketches = (
        filter_dated_records(records)
        .groupBy("log_day", task_group())
        .agg(
            *_client_summary(),
            _sketch("user_name", col("user_name") != MISSING_VALUE).alias("users"),
            _sketch("url", col("url") != MISSING_VALUE).alias("urls"),
        )
    )
    estimates = [
        _estimate(name).alias(f"approx_{name}") for name in ("clients", "users", "urls")
    ]
    return partial_sketches.rollup("log_day").agg(*sum_columns("requests"), *estimates)


def approx_daily_distincts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct clients, users and URLs for each day and for the whole log."""
    return estimate_distincts(read_table(spark, data_dir, "log_entries"))


class DailyClientSketches:
    """A table with one request count and client sketch per day, queryable after the raw logs are deleted."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = PartitionedTable(
            spark,
            f"{path}/days",
            "requests bigint, clients binary, log_day date",
            "log_day",
        )

    def store(self, records: DataFrame, batch_id: int) -> None:
        """Merge records into the daily summaries. Idempotent per ``batch_id``."""

        def merge_by_day(existing: DataFrame, updates: DataFrame) -> DataFrame:
            grouped = existing.unionByName(updates).groupBy("log_day")
            return grouped.agg(
                *sum_columns("requests"), _union_sketches("clients").alias("clients")
            )

        partial_sketches = (
            filter_dated_records(records)
            .groupBy("log_day", task_group())
            .agg(*_client_summary())
        )
        self.table.merge(partial_sketches.drop("task_group"), batch_id, merge_by_day)

    def rolling_clients(self) -> DataFrame:
        """Return rolling 7-day requests and estimated 7- and 28-day distinct clients for each stored day."""
        age = col("age")
        return (
            self.table.read()
            .withColumn("age", explode(sequence(lit(0), lit(27))))
            .groupBy(date_add("log_day", age).alias("log_day"))
            .agg(
                F.min(age).alias("age"),
                F.sum(when(age < 7, col("requests"))).alias("requests_7d"),
                _estimate(when(age < 7, col("clients"))).alias("approx_clients_7d"),
                _estimate("clients").alias("approx_clients_28d"),
            )
            .filter(age == 0)
            .drop("age")
        )


def approx_rolling_clients(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate rolling 7- and 28-day active clients using only the stored daily summaries.

    Rerunning with the same ``output_dir`` incrementally merges new files into the stored summaries.
    """
    output_dir = resolve_output_folder(spark, output_dir, "client_sketches")
    sketches = DailyClientSketches(spark, output_dir)
    FileLedger(spark, f"{output_dir}/files").take_new_rows(
        read_table(spark, data_dir, "log_entries"), sketches.store
    )
    return sketches.rolling_clients()
