"""Exactly-once ingestion of the collector's feed into a typed table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit, when
from pyspark.sql.streaming import DataStreamWriter

from tollbook.functions import fields
from tollbook.functions.clock import to_utc_date
from tollbook.operators.parse import classify_lines
from tollbook.sources.partitioned import overwrite_partitions
from tollbook.sources.tables import RECORD_SCHEMA, stream_table
from tollbook.sources.workspace import resolve_output_folder
from tollbook.streaming.batches import (
    HourlyLog,
    batch_writer,
    process_available_data,
    deduplicate_lines,
)

_LINE_METADATA_SCHEMA = "line_id bigint, proxy string, received_at timestamp"


def feed_tables(spark: SparkSession, output_dir: str) -> tuple[HourlyLog, HourlyLog]:
    """Return the typed record table and the quarantine table, both partitioned by arrival date."""
    return (
        HourlyLog(
            spark,
            f"{output_dir}/lines/table=records",
            f"{_LINE_METADATA_SCHEMA}, {RECORD_SCHEMA}",
        ),
        HourlyLog(
            spark,
            f"{output_dir}/lines/table=quarantine",
            f"{_LINE_METADATA_SCHEMA}, line string, reason string",
        ),
    )


def feed_table_writer(lines: DataFrame, output_dir: str) -> DataStreamWriter:
    """Write each ``line_id`` once: as a typed record if valid, otherwise to quarantine with its rejection reason.

    A single write populates both tables, so each batch is shuffled once, parsed once and never cached.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_lines = deduplicate_lines(
            batch_df, batch_id, *feed_tables(batch_df.sparkSession, output_dir)
        )
        is_valid = isnull("reason")
        classified_lines = classify_lines(new_lines).withColumns(
            {
                "line": when(~is_valid, col("line")),
                "table": when(is_valid, "records").otherwise("quarantine"),
                "day": to_utc_date("hour_start"),
                "batch_id": lit(batch_id),
            }
        )
        overwrite_partitions(
            classified_lines, f"{output_dir}/lines", "table", "day", "batch_id"
        )

    return batch_writer(lines, output_dir, process_batch)


def stream_parse_to_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the deduplicated feed exactly once, and return stored line and byte counts by proxy and outcome."""
    output_dir = resolve_output_folder(spark, output_dir, "feed_table")
    process_available_data(
        spark, feed_table_writer(stream_table(spark, data_dir, "log_lines"), output_dir)
    )
    records, quarantine = (log.table.read() for log in feed_tables(spark, output_dir))
    return (
        records.select(
            "proxy",
            lit("loaded").alias("outcome"),
            fields.record_bytes().alias("bytes"),
        )
        .union(quarantine.select("proxy", "reason", lit(None)))
        .groupBy("proxy", "outcome")
        .agg(count("*").alias("line_count"), F.sum("bytes").alias("bytes_count"))
    )
