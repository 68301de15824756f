"""Ingestion of raw files into a typed table partitioned by day, so downstream reports need not reparse them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnull, lit, when

from tollbook.functions import fields
from tollbook.functions.clock import to_utc_date, is_in_date_range
from tollbook.operators.parse import FIELDS, classify_lines
from tollbook.sources.ledger import FileLedger
from tollbook.sources.partitioned import PartitionedTable, overwrite_partitions
from tollbook.sources.tables import RECORD_SCHEMA, read_table
from tollbook.sources.workspace import resolve_output_folder


class DailyLogTable:
    """Typed ``records`` partitioned by day, and a ``quarantine`` of undated and rejected lines, under one folder."""

    def __init__(self, spark: SparkSession, path: str):
        self._lines_path = f"{path}/lines"
        self._ledger = FileLedger(spark, f"{path}/files")
        self.records = PartitionedTable(
            spark,
            f"{self._lines_path}/table=records",
            f"{RECORD_SCHEMA}, file_path string, log_day date",
            "log_day",
        )
        self.quarantine = PartitionedTable(
            spark,
            f"{self._lines_path}/table=quarantine",
            "file_path string, line string, reason string, log_day date",
            "log_day",
        )

    def load(self, files: DataFrame) -> int:
        """Load the files in a listing or archive that have not been ingested yet, and return their count."""
        return self._ledger.take_new(files, self._write)

    def contents(self) -> DataFrame:
        """Return stored line and byte counts by ``outcome`` (``loaded``, ``undated`` or ``rejected``) and day."""
        record_bytes = fields.record_bytes()
        loaded = self.records.read().select(
            lit("loaded").alias("outcome"), "log_day", record_bytes.alias("bytes")
        )
        is_valid = isnull("reason")
        quarantined = classify_lines(
            self.quarantine.read().select("line", "log_day")
        ).select(
            when(is_valid, "undated").otherwise("rejected"),
            "log_day",
            when(is_valid, record_bytes),
        )
        return (
            loaded.union(quarantined)
            .groupBy("outcome", "log_day")
            .agg(count("*").alias("line_count"), F.sum("bytes").alias("bytes_count"))
        )

    def _write(self, lines: DataFrame, batch_id: int) -> None:
        """Populate both tables in one write, so each file is decompressed and parsed once without caching."""
        is_dated = coalesce(is_in_date_range(col("ts")), lit(False))
        rows = classify_lines(lines).select(
            *FIELDS,
            "file_path",
            when(~is_dated, col("line")).alias("line"),
            when(~is_dated, coalesce("reason", lit("undated"))).alias("reason"),
            when(is_dated, "records").otherwise("quarantine").alias("table"),
            when(is_dated, to_utc_date(fields.epoch_second())).alias("log_day"),
            lit(batch_id).alias("intake_no"),
        )
        overwrite_partitions(rows, self._lines_path, "table", "log_day", "intake_no")


def load_daily_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load ``log_files`` into a day-partitioned table with a quarantine, and return a summary of the stored data."""
    table = DailyLogTable(
        spark, resolve_output_folder(spark, output_dir, "daily_table")
    )
    table.load(read_table(spark, data_dir, "log_files"))
    return table.contents()
