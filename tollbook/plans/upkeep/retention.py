"""Retention: old records are rolled up into daily counts per client, preserving totals."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, when

from tollbook.functions import fields
from tollbook.functions.aggregates import sum_columns, traffic_totals
from tollbook.functions.clock import to_utc_date, is_in_date_range, midnight
from tollbook.operators.records import filter_dated_records
from tollbook.sources.ledger import FileLedger
from tollbook.sources.partitioned import PartitionedTable
from tollbook.sources.tables import RECORD_SCHEMA, read_table
from tollbook.sources.workspace import resolve_output_folder

KEEP_FROM = dt.date(2024, 2, 26)

_SUMMARY_SCHEMA = "client_ip string, requests bigint, bytes_count bigint, log_day date"


class TieredLog:
    """Daily ``summaries`` per client before ``keep_from``, and all other records ``raw``; both partitioned by day.

    Each cutoff date has its own folder. The input and the tables for other cutoffs are never modified,
    so they can be compared with the new tables before being dropped.
    """

    def __init__(self, spark: SparkSession, path: str, keep_from: dt.date):
        folder = f"{path}/{keep_from}"
        raw_schema = f"{RECORD_SCHEMA}, log_day date, batch_id bigint"
        self._keep_from = keep_from
        self.ledger = FileLedger(spark, f"{folder}/files")
        self.summaries = PartitionedTable(
            spark, f"{folder}/summary", _SUMMARY_SCHEMA, "log_day"
        )
        self.raw = PartitionedTable(spark, f"{folder}/raw", raw_schema, "log_day")

    def compact(self, records: DataFrame, batch_id: int) -> None:
        """Write ``records`` to their tiers, idempotently per ``batch_id``. Undated records stay in the raw tier."""
        ts = col("ts")
        is_expired = (ts >= 0) & (ts < midnight(self._keep_from))
        expired_totals = (
            filter_dated_records(records.filter(is_expired))
            .groupBy("log_day", "client_ip")
            .agg(*traffic_totals())
        )
        records_with_day = records.withColumn(
            "log_day", when(is_in_date_range(ts), to_utc_date(fields.epoch_second()))
        )
        self.summaries.add(expired_totals, batch_id, ["requests", "bytes_count"])
        self.raw.append(records_with_day.filter(~is_expired), batch_id)

    def contents(self) -> DataFrame:
        """Return stored row counts, and the requests and bytes they represent, by ``tier`` and day."""
        summaries = self.summaries.read().select(
            lit("summary").alias("tier"), "log_day", "requests", "bytes_count"
        )
        raw = self.raw.read().select(
            lit("raw"), "log_day", lit(1), fields.record_bytes()
        )
        return (
            summaries.union(raw)
            .groupBy("tier", "log_day")
            .agg(
                count("*").alias("stored_rows"), *sum_columns("requests", "bytes_count")
            )
        )


def compact_old_entries(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    keep_from: dt.date = KEEP_FROM,
) -> DataFrame:
    """Roll up old records into daily counts per client, keep recent ones raw, and return totals by tier and day.

    A rerun with the same ``output_dir`` adds only new files to the stored tiers.
    """
    tiered_log = TieredLog(
        spark, resolve_output_folder(spark, output_dir, "tiered_log"), keep_from
    )
    tiered_log.ledger.take_new_rows(
        read_table(spark, data_dir, "log_entries"), tiered_log.compact
    )
    return tiered_log.contents()
