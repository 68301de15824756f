"""Incrementally update the four metrics as files arrive, reading each file only once."""

from __future__ import annotations

import datetime as dt
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tollbook.functions.aggregates import zero_if_null, sum_columns
from tollbook.operators.metrics import (
    METRIC_SCHEMA,
    OPERATIONS,
    COUNTS_SCHEMA,
    compute_metrics,
    aggregate_counts,
)
from tollbook.operators.parse import parse_lines
from tollbook.plans.reports.file_report import Report, read_report
from tollbook.sources.layered import LayeredTable
from tollbook.sources.ledger import FileLedger
from tollbook.sources.partitioned import PartitionedTable
from tollbook.sources.tables import read_table
from tollbook.sources.workspace import resolve_output_folder

FIRST_RUN_AT = dt.datetime(2024, 3, 11, tzinfo=dt.timezone.utc)


class IncrementalReport:
    """A JSON report over all files ingested so far, backed by a file ledger and a table of aggregated counts.

    An update writes counts only for the new files. Rebuilding the report still scans all counts, since any
    client may have become the least frequent.
    """

    def __init__(self, spark: SparkSession, path: str):
        key_columns = ["epoch_second", "client_ip"]
        aggregations = sum_columns("requests", "bytes_count")
        self._spark = spark
        self._tallies = LayeredTable(
            spark, f"{path}/tallies", COUNTS_SCHEMA, key_columns, aggregations
        )
        self.ledger = FileLedger(spark, f"{path}/files")
        self.report_path = f"{path}/report.json"

    def update(self, files: DataFrame) -> int:
        """Ingest new files from a listing or an archive, rewrite the report, and return the new file count."""
        start_time = time.monotonic()
        new_file_count = self.ledger.take_new(files, self._add)
        metrics = (
            compute_metrics(self._tallies.read(), totals=["requests"]).first().asDict()
        )
        report = Report.of_metrics(
            metrics, OPERATIONS, start_time, f"Took {new_file_count} new files."
        )
        report.write(self._spark, self.report_path)
        return new_file_count

    def _add(self, lines: DataFrame, intake_no: int) -> None:
        self._tallies.add(aggregate_counts(parse_lines(lines)), intake_no)


def incremental_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_run_at: dt.datetime = FIRST_RUN_AT,
) -> DataFrame:
    """Update the report three times: as of ``first_run_at``, with all files, and with no new files.

    Each completed run is recorded, so an interrupted job resumes at the first incomplete run. Once all three are
    complete, rerunning with the same ``output_dir`` records another run only if there are new files.
    """
    files = read_table(spark, data_dir, "log_files")
    output_dir = resolve_output_folder(spark, output_dir, "running_report")
    report = IncrementalReport(spark, output_dir)
    runs = PartitionedTable(
        spark,
        f"{output_dir}/runs",
        f"run_no int, new_files bigint, {METRIC_SCHEMA}",
        "run_no",
    )
    planned_inputs = [files.filter(col("delivered_at") < first_run_at), files, files]
    completed_runs = len(runs.partitions())
    for run_no, run_files in enumerate(
        planned_inputs[completed_runs:] or [files], completed_runs + 1
    ):
        report.update(run_files)
        # Count from the ledger, since an interrupted attempt at this run may have already ingested the files.
        new_file_count = (
            report.ledger.taken().count()
            - runs.read().agg(zero_if_null(F.sum("new_files"))).first()[0]
        )
        if new_file_count or run_no <= len(planned_inputs):
            run_columns = {
                "run_no": lit(run_no),
                "new_files": lit(new_file_count).cast("bigint"),
            }
            runs.replace(
                read_report(spark, report.report_path).withColumns(run_columns)
            )
    return runs.read()
