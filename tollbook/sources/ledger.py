"""A persistent ledger of the files a job has ingested, for exactly-once processing."""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    lit,
    timestamp_micros,
    unix_micros,
    when,
)

from tollbook.sources.log_files import file_lines
from tollbook.sources.partitioned import PartitionedTable
from tollbook.sources.storage import StoragePath
from tollbook.sources.tables import source_file
from tollbook.sources.workspace import materialize

BatchProcessor = Callable[[DataFrame, int], None]


class FileLedger:
    """Groups files into ingestion batches, numbered from 1 by ``intake_no``.

    A batch's file list is recorded before processing starts. After an interruption, the same files are
    replayed under the same batch number, which is all that a writer needs to be idempotent.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._files = PartitionedTable(
            spark, path, "file_path string, intake_no bigint", "intake_no"
        )
        self._progress = StoragePath(spark, f"{path}/_progress.json")

    def take_new(self, files: DataFrame, process_batch: BatchProcessor) -> int:
        """Call ``process_batch(lines, intake_no)`` on the unprocessed log ``files`` and return their count.

        Log files are identified by path and must be immutable. An archive is read only from the batch's earliest
        delivery time onward, which avoids loading the contents of older files.
        """
        delivered_at = (
            col("delivered_at")
            if "delivered_at" in files.columns
            else timestamp_micros(lit(0))
        )

        def read_batch(start_micros: int, path_filter: DataFrame | None) -> DataFrame:
            return file_lines(
                files.filter(delivered_at >= timestamp_micros(lit(start_micros))),
                path_filter,
            )

        return self._take(
            files.select("file_path", unix_micros(delivered_at).alias("micros")),
            read_batch,
            process_batch,
        )

    def take_new_rows(self, table: DataFrame, process_batch: BatchProcessor) -> int:
        """Call ``process_batch(rows, intake_no)`` on an input table's unprocessed files and return the file count.

        Table files are identified by path, size and modification time, so new data may arrive as an additional
        file, a table in another directory, or an overwrite of a previously ingested table.
        """
        modified_at = col("_metadata.file_modification_time")

        def read_batch(start_micros: int, path_filter: DataFrame | None) -> DataFrame:
            recent = table.filter(modified_at >= timestamp_micros(lit(start_micros)))
            if path_filter is None:
                return recent
            return (
                recent.withColumn("file_path", source_file())
                .join(path_filter, "file_path", "left_semi")
                .drop("file_path")
            )

        files = table.select(
            source_file().alias("file_path"), unix_micros(modified_at).alias("micros")
        )
        return self._take(materialize(files.distinct()), read_batch, process_batch)

    def latest_intake(self) -> int:
        """Return the latest batch number, or 0 if there are no batches yet."""
        return self._state()["intake_no"]

    def taken(self) -> DataFrame:
        """Return ``(file_path, intake_no)`` for all batches so far."""
        return self._files.read(range(1, self.latest_intake() + 1))

    def _take(
        self,
        input_files: DataFrame,
        read_batch: Callable[[int, DataFrame | None], DataFrame],
        process_batch: BatchProcessor,
    ) -> int:
        def run_batch(intake_no: int) -> int:
            file_count, start_micros, path_filter = self._locate(input_files, intake_no)
            process_batch(read_batch(start_micros, path_filter), intake_no)
            self._note(intake_no, finished=True)
            return file_count

        last_intake_no = self.latest_intake()
        replayed_count = 0 if self._state()["finished"] else run_batch(last_intake_no)
        new_files = input_files.select("file_path").join(
            self.taken(), "file_path", "left_anti"
        )
        if new_files.isEmpty():
            return replayed_count
        self._files.replace(new_files.withColumn("intake_no", lit(last_intake_no + 1)))
        self._note(last_intake_no + 1, finished=False)
        return replayed_count + run_batch(last_intake_no + 1)

    def _locate(
        self, input_files: DataFrame, intake_no: int
    ) -> tuple[int, int, DataFrame | None]:
        """Return a batch's file count, earliest delivery time and, if a time filter cannot isolate it, its paths."""
        paths = self._files.read([intake_no])
        in_batch = col("intake_no").isNotNull()
        delivery_micros = col("micros")
        file_count, missing_path, start_micros, max_other_micros = (
            paths.join(input_files, "file_path", "full")
            .agg(
                count_if(in_batch),
                F.min(when(delivery_micros.isNull(), col("file_path"))),
                F.min(when(in_batch, delivery_micros)),
                F.max(when(~in_batch, delivery_micros)),
            )
            .first()
        )
        if missing_path is not None:
            raise FileNotFoundError(
                f"{missing_path} belongs to an unfinished run but is no longer on offer"
            )
        return (
            file_count,
            start_micros,
            (
                paths
                if max_other_micros is not None and max_other_micros >= start_micros
                else None
            ),
        )

    def _state(self) -> dict:
        return (
            json.loads(self._progress.read_text())
            if self._progress.exists()
            else {"intake_no": 0, "finished": True}
        )

    def _note(self, intake_no: int, finished: bool) -> None:
        self._progress.write_text(
            json.dumps({"intake_no": intake_no, "finished": finished})
        )
