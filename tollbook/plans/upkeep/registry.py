"""A registry of all clients ever seen, maintained by incremental upserts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from tollbook.functions.aggregates import sum_columns, traffic_totals
from tollbook.operators.parse import parse_lines
from tollbook.operators.records import filter_dated_records
from tollbook.sources.layered import LayeredTable
from tollbook.sources.ledger import FileLedger
from tollbook.sources.tables import read_table
from tollbook.sources.workspace import resolve_output_folder

_BATCH_TYPE = "struct<number: int, name: string>"
_SCHEMA = (
    "client_ip string, first_second bigint, last_second bigint, requests bigint, bytes_count bigint, "
    f"inserted_by {_BATCH_TYPE}, updated_by {_BATCH_TYPE}"
)


class ClientRegistry:
    """Tracks each client's first and last seen times, totals, and the batches that inserted and last updated it."""

    def __init__(self, spark: SparkSession, path: str):
        min_aggs = [F.min(name).alias(name) for name in ("first_second", "inserted_by")]
        max_aggs = [F.max(name).alias(name) for name in ("last_second", "updated_by")]
        merge_aggs = [*min_aggs, *max_aggs, *sum_columns("requests", "bytes_count")]
        self.table = LayeredTable(
            spark, f"{path}/clients", _SCHEMA, ["client_ip"], merge_aggs
        )

    def upsert(self, records: DataFrame, batch_name: str) -> None:
        """Merge dated records into the registry. A ``batch_name`` that was already merged is ignored."""
        batch_info = struct(
            lit(self.table.batch_count()).alias("number"), lit(batch_name).alias("name")
        )
        time_range_aggs = [
            F.min("epoch_second").alias("first_second"),
            F.max("epoch_second").alias("last_second"),
        ]
        clients = (
            filter_dated_records(records)
            .groupBy("client_ip")
            .agg(*time_range_aggs, *traffic_totals())
        )
        self.table.add(
            clients.withColumns({"inserted_by": batch_info, "updated_by": batch_info}),
            batch_name,
        )

    def effect_of(self, batch_name: str) -> DataFrame:
        """Return all clients with the ``merge_action`` of the latest batch: inserted, updated or unchanged."""
        action = (
            when(col("inserted_by.name") == batch_name, "inserted")
            .when(col("updated_by.name") == batch_name, "updated")
            .otherwise("unchanged")
        )
        return (
            self.table.read()
            .withColumn("merge_action", action)
            .drop("inserted_by", "updated_by")
        )


def client_registry_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the registry from ``log_entries``, upsert ``log_lines``, and return each client with its merge action.

    A rerun with the same ``output_dir`` merges only new files and reports on the latest ``log_lines`` batch.
    """
    output_dir = resolve_output_folder(spark, output_dir, "client_registry")
    registry = ClientRegistry(spark, output_dir)
    history_ledger, feed_ledger = (
        FileLedger(spark, f"{output_dir}/{name}")
        for name in ("history_files", "feed_files")
    )
    records, lines = (
        read_table(spark, data_dir, name) for name in ("log_entries", "log_lines")
    )
    history_ledger.take_new_rows(
        records,
        lambda batch_df, batch_id: registry.upsert(batch_df, f"history-{batch_id}"),
    )
    feed_ledger.take_new_rows(
        lines,
        lambda batch_df, batch_id: registry.upsert(
            parse_lines(batch_df), f"feed-{batch_id}"
        ),
    )
    return registry.effect_of(f"feed-{feed_ledger.latest_intake()}")
