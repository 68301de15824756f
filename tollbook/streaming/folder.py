"""Watch a directory for new log files and incrementally update the JSON report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamWriter

from tollbook.plans.reports.file_report import read_report
from tollbook.plans.upkeep.running_report import IncrementalReport
from tollbook.sources.listing import (
    absolute_paths,
    list_files_recursively,
    missing_path_error,
)
from tollbook.sources.storage import StoragePath
from tollbook.sources.workspace import materialize
from tollbook.streaming.batches import batch_writer, process_available_data


def watch_folder(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return a stream that lists ``input_dir`` recursively in each batch. Files must be moved in atomically.

    Spark's built-in file source cannot be used, as it skips names that start with ``_`` or ``.``. Instead, a rate
    source emits one row per trigger, which makes offset tracking trivial, and the listing is distributed across tasks.
    """
    if not StoragePath(spark, input_dir).exists():
        raise missing_path_error(input_dir)
    ticks = (
        spark.readStream.format("rate-micro-batch")
        .options(rowsPerBatch=1, numPartitions=1)
        .load()
    )
    return list_files_recursively(
        ticks.select(lit(absolute_paths(spark, input_dir)[0]).alias("file_path"))
    )


def folder_report_writer(files: DataFrame, output_dir: str) -> DataStreamWriter:
    """Overwrite ``report.json`` after each micro-batch of file listings or archive rows.

    The report's ledger tracks processed files, so each is read once even if it appears in several batches.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Materialize listings to avoid listing the directory again at each step of the update.
        candidate_files = (
            batch_df if "file_bytes" in batch_df.columns else materialize(batch_df)
        )
        IncrementalReport(batch_df.sparkSession, output_dir).update(candidate_files)

    return batch_writer(files, output_dir, process_batch)


def report_on_folder(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Ingest the files added to ``input_dir`` since the last run, and return the report's metrics."""
    process_available_data(
        spark, folder_report_writer(watch_folder(spark, input_dir), output_dir)
    )
    return read_report(spark, IncrementalReport(spark, output_dir).report_path)
