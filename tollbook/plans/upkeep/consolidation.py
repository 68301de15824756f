"""Compaction of small rotated files into daily gzip logs, with redelivered lines deduplicated."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    isnotnull,
    isnull,
    least,
    lit,
    regexp_extract,
    sequence,
    when,
)

from tollbook.functions import fields
from tollbook.functions.aggregates import zero_if_null
from tollbook.functions.clock import to_utc_date, is_in_date_range
from tollbook.operators.joins import join_null_safe
from tollbook.operators.parse import classify_lines
from tollbook.sources.exports import export_once, get_table_version
from tollbook.sources.log_files import file_lines
from tollbook.sources.storage import escape_glob
from tollbook.sources.tables import read_table
from tollbook.sources.workspace import materialize, resolve_output_folder

# A line with more copies than this is split into several rows, so the shuffle can spread it across tasks.
_COPIES_PER_ROW = 10_000


def consolidate(files: DataFrame, folder: str) -> dict:
    """Write ``logs``, ``quarantine`` and daily stats (``days``) to a new folder; return the rejected line count.

    ``files`` is a listing or an archive. Within a branch (a file's parent folder), each valid line is kept as many
    times as its maximum count in any one file. This deduplicates copied and overlapping files, but preserves repeats
    within a file and identical lines from different branches. Logs are partitioned by day, e.g. ``day=2024-03-04``
    or ``day=undated``. Each file is sorted by time; a large day is range-partitioned by time into multiple files.
    """
    line_counts = (
        file_lines(files).groupBy("file_path", "line").agg(count("*").alias("copies"))
    )
    day = when(is_in_date_range(col("ts")), to_utc_date(fields.epoch_second()))
    parsed_columns = [
        day.alias("log_day"),
        "ts",
        fields.record_bytes().alias("bytes"),
        "reason",
    ]
    lines = materialize(
        classify_lines(line_counts).select(*line_counts.columns, *parsed_columns)
    )
    valid = lines.filter(isnull("reason"))
    rejected = lines.filter(isnotnull("reason"))
    branch = regexp_extract("file_path", r"(?s)\A(.*)/", 1).alias("branch")
    deduped = materialize(
        valid.groupBy(branch, "line", "log_day", "ts", "bytes").agg(
            F.max("copies").alias("copies")
        )
    )

    chunks = _chunk_copy_counts(deduped).withColumn(
        "day", coalesce(col("log_day").cast("string"), lit("undated"))
    )
    sorted_lines = _explode_copies(
        chunks.repartitionByRange("day", "ts", "line", "piece")
    ).sortWithinPartitions("day", "ts")
    sorted_lines.select("day", "line").write.partitionBy("day").text(
        f"{folder}/logs", compression="gzip"
    )
    _explode_copies(_chunk_copy_counts(rejected)).select(
        "file_path", "line", "reason"
    ).write.parquet(f"{folder}/quarantine")
    _compute_daily_stats(valid, deduped).write.parquet(f"{folder}/days")
    return {"rejected_lines": rejected.agg(zero_if_null(F.sum("copies"))).first()[0]}


def consolidate_log_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compact ``log_files`` into deduplicated daily gzip logs, and return daily stats on lines read and kept."""
    files = read_table(spark, data_dir, "log_files")
    output_dir = resolve_output_folder(spark, output_dir, "daily_logs")
    folder, _ = export_once(
        spark, output_dir, get_table_version(files), partial(consolidate, files)
    )
    return spark.read.parquet(escape_glob(f"{folder}/days"))


def _chunk_copy_counts(lines: DataFrame) -> DataFrame:
    chunks = lines.withColumn(
        "piece", explode(sequence(lit(0), col("copies") - 1, lit(_COPIES_PER_ROW)))
    )
    return chunks.withColumn(
        "copies", least(col("copies") - col("piece"), lit(_COPIES_PER_ROW))
    )


def _explode_copies(chunks: DataFrame) -> DataFrame:
    return chunks.withColumn("copy", explode(sequence(lit(1), "copies")))


def _compute_daily_stats(valid: DataFrame, deduped: DataFrame) -> DataFrame:
    input_stats = valid.groupBy("log_day").agg(
        count_distinct("file_path").alias("source_files"),
        F.sum("copies").alias("lines_read"),
    )
    output_stats = deduped.groupBy("log_day").agg(
        F.sum("copies").alias("lines_kept"),
        F.sum(col("copies") * col("bytes")).alias("bytes_count"),
    )
    return join_null_safe(input_stats, output_stats, ["log_day"])
