"""Daily metrics that are published when a day closes and restated when late data arrives."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit, unix_seconds, when

from tollbook.functions.aggregates import zero_if_null
from tollbook.functions.clock import DAY, HOUR, time_bucket_start
from tollbook.operators.metrics import aggregate_traffic_per_second
from tollbook.operators.parse import parse_lines
from tollbook.operators.records import filter_dated_records
from tollbook.sources.ledger import FileLedger
from tollbook.sources.partitioned import PartitionedTable
from tollbook.sources.tables import read_table
from tollbook.sources.workspace import materialize, resolve_output_folder

_PER_SECOND_SCHEMA = "epoch_second bigint, requests bigint, bytes_count bigint, log_day date, batch_id bigint"
_DAILY_METRICS_SCHEMA = (
    "log_day date, first_requests bigint, first_bytes bigint, first_eps_max bigint, "
    "final_requests bigint, final_bytes bigint, final_eps_max bigint, restated boolean"
)


class DailyMetrics:
    """Stores the originally published and the current metrics for each day.

    A peak cannot be recomputed from the previous peak alone, so every batch's per-second counts are retained.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._seconds = PartitionedTable(
            spark, f"{path}/seconds", _PER_SECOND_SCHEMA, "log_day"
        )
        self.table = PartitionedTable(
            spark, f"{path}/days", _DAILY_METRICS_SCHEMA, "log_day"
        )

    def publish(self, traffic: DataFrame, batch_id: int) -> None:
        """Append traffic by ``log_day`` and second, and overwrite the metrics for the affected days only.

        An even ``batch_id`` holds on-time records and an odd one late records. Republishing a batch is idempotent.
        """
        affected_days = self._seconds.partitions_of(traffic)
        self._seconds.append(traffic, batch_id)
        self.table.replace(_aggregate_daily_metrics(self._seconds.read(affected_days)))


def _aggregate_daily_metrics(traffic: DataFrame) -> DataFrame:
    is_on_time = col("batch_id") % 2 == 0
    per_second_aggs = [bool_or(~is_on_time).alias("restated")]
    per_day_aggs = [bool_or("restated").alias("restated")]
    for stage, condition in {"first": is_on_time, "final": lit(True)}.items():
        requests_col = f"{stage}_requests"
        bytes_col = f"{stage}_bytes"
        per_second_aggs += [
            zero_if_null(F.sum(when(condition, col("requests")))).alias(requests_col),
            zero_if_null(F.sum(when(condition, col("bytes_count")))).alias(bytes_col),
        ]
        per_day_aggs += [
            F.sum(requests_col).alias(requests_col),
            F.sum(bytes_col).alias(bytes_col),
            F.max(requests_col).alias(f"{stage}_eps_max"),
        ]
    return (
        traffic.groupBy("log_day", "epoch_second")
        .agg(*per_second_aggs)
        .groupBy("log_day")
        .agg(*per_day_aggs)
    )


def restate_late_days(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, grace: int = HOUR
) -> DataFrame:
    """Publish daily metrics from on-time lines, restate the days with late lines, and return both versions.

    A line is late if it arrived ``grace`` seconds or more after the end of its day. A rerun with the same
    ``output_dir`` merges only new files into the stored metrics.
    """
    output_dir = resolve_output_folder(spark, output_dir, "daily_figures")
    daily_metrics = DailyMetrics(spark, output_dir)
    is_late = (
        unix_seconds("received_at")
        >= time_bucket_start("epoch_second", DAY) + DAY + grace
    )

    def publish_batch(lines: DataFrame, source_batch_id: int) -> None:
        flagged_records = filter_dated_records(parse_lines(lines)).withColumn(
            "late", is_late
        )
        traffic = materialize(
            aggregate_traffic_per_second(flagged_records, ["late", "log_day"])
        )
        daily_metrics.publish(traffic.filter(~col("late")), 2 * source_batch_id)
        daily_metrics.publish(traffic.filter("late"), 2 * source_batch_id + 1)

    FileLedger(spark, f"{output_dir}/files").take_new_rows(
        read_table(spark, data_dir, "log_lines"), publish_batch
    )
    return daily_metrics.table.read()
