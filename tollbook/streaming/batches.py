"""Shared streaming utilities: micro-batch writers, query execution, history lookups and deduplication."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, expr, lit, unix_seconds
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tollbook.functions.clock import HOUR, date_of, to_utc_date, time_bucket_start
from tollbook.operators.joins import anti_join
from tollbook.session import (
    SHUFFLE_PARTITIONS,
    get_shuffle_partitions,
    temporary_settings,
)
from tollbook.sources.partitioned import PartitionedTable
from tollbook.sources.workspace import cached, short_lived_results

# Target compressed bytes per task when processing a backlog. Sorting and parsing expand the data 10 to 20 times.
TASK_BYTES = 32 * 2**20
_TASK_SIZE_CONFIG_KEYS = (
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
)
# Rows are about twice as large in a shuffle as in Parquet.
_SHUFFLE_GROWTH = 2


def batch_writer(
    stream: DataFrame, output_dir: str, process_batch: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Return a writer that calls ``process_batch(batch_df, batch_id)``, then deletes its intermediate results.

    The shuffle partition count scales with the batch, so a larger batch creates more tasks rather than larger ones.
    The checkpoint is stored alongside the tables, since their batch IDs are meaningless without it.
    """

    def process_and_clean_up(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        num_partitions = max(
            int(spark.conf.get(SHUFFLE_PARTITIONS)),
            _SHUFFLE_GROWTH * batch_df.rdd.getNumPartitions(),
        )
        with temporary_settings(
            spark, {SHUFFLE_PARTITIONS: num_partitions}
        ), short_lived_results():
            process_batch(batch_df, batch_id)

    return stream.writeStream.foreachBatch(process_and_clean_up).option(
        "checkpointLocation", f"{output_dir}/checkpoint"
    )


def start(spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
    """Start a streaming query with one shuffle partition per core, unless the session configures a count.

    Adaptive query execution cannot coalesce state store partitions, and each one writes files in every batch.
    """
    with temporary_settings(spark, {SHUFFLE_PARTITIONS: get_shuffle_partitions(spark)}):
        return writer.start()


def process_available_data(spark: SparkSession, writer: DataStreamWriter) -> None:
    """Process all data that has arrived since the last run, then stop.

    Each task reads about :data:`TASK_BYTES` of file or shuffle data, unless the session configures other sizes.
    """
    size_settings = {
        key: TASK_BYTES
        for key in _TASK_SIZE_CONFIG_KEYS
        if not spark.conf.get(key, None)
    }
    # A file source splits each batch using its original session's settings, so keep them set for the whole run.
    with temporary_settings(spark, size_settings):
        query = start(spark, writer.trigger(availableNow=True))
        try:
            query.awaitTermination()
        finally:
            query.stop()


class HourlyLog:
    """An append-only table with an ``hour_start`` column, partitioned by day and batch ID.

    Lookups by hour list only the matching day partitions, and use Parquet statistics to skip files for other hours.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.table = PartitionedTable(
            spark,
            path,
            f"{schema}, hour_start bigint, day date, batch_id bigint",
            "day",
        )

    def append(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Append a batch and return its stored rows, which are cheap to reread."""
        return self.table.append(
            df.withColumn("day", to_utc_date("hour_start")), batch_id
        )

    def earlier(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Return the rows written by batches before ``batch_id`` for the hours present in ``df``."""
        if batch_id == 0:
            return self.table.read([])
        hours = collect_time_buckets(df, "hour_start")
        stored_df = self.table.read(map(date_of, hours))
        return stored_df.filter(
            is_in("hour_start", hours) & (col("batch_id") < batch_id)
        )


def collect_time_buckets(df: DataFrame, column: str) -> list[int]:
    """Collect the sorted, distinct time buckets in ``column``, for use in a pushdown filter."""
    return sorted(df.agg(collect_set(column)).first()[0])


def is_in(column: str, values: Iterable[int]) -> Column:
    """Build a SQL ``IN`` predicate; ``isin`` would make a JVM call for each of thousands of values."""
    literals = ", ".join(f"{value:d}L" for value in values)
    return expr(f"{column} IN ({literals})") if literals else lit(False)


def deduplicate_lines(lines: DataFrame, batch_id: int, *logs: HourlyLog) -> DataFrame:
    """Deduplicate by ``line_id``, within the batch and against earlier batches in ``logs``, and add the arrival hour.

    A redelivered row is an exact duplicate, including ``received_at``, so only that hour needs to be checked.
    """
    lines = lines.withColumn(
        "hour_start", time_bucket_start(unix_seconds("received_at"), HOUR)
    )
    new_lines = lines.dropDuplicates(["line_id"])
    with cached(lines.select("hour_start").distinct()) as hours:
        for log in logs:
            new_lines = anti_join(new_lines, log.earlier(hours, batch_id), ["line_id"])
    return new_lines
