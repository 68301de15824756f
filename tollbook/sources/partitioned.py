"""Plain partitioned Parquet tables that jobs update incrementally.

Every write touches only the partitions it has rows for, and is safe to retry after a failure.
Concurrent writers are not supported. The tables can be read by any Parquet reader.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, collect_set, lit
from pyspark.sql.types import StructType

from tollbook.functions.aggregates import sum_columns
from tollbook.sources.storage import OwnedFolder, StoragePath, escape_glob
from tollbook.sources.workspace import cached

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def empty_dataframe(spark: SparkSession, schema: str) -> DataFrame:
    """Return an empty DataFrame that the optimizer can prune from unions and joins."""
    columns = [
        lit(None).cast(field.dataType).alias(field.name)
        for field in StructType.fromDDL(schema)
    ]
    return spark.range(1).select(*columns).filter(lit(False))


def overwrite_partitions(df: DataFrame, path: str, *partition_by: str) -> None:
    """Overwrite only the partitions present in ``df``, using dynamic partition overwrite."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(*partition_by).parquet(path)


@dataclass(frozen=True)
class PartitionedTable:
    """A table at ``path``, partitioned by one low-cardinality column such as a day, a month or a number.

    Args:
        schema: the full schema as a DDL string. Must include ``batch_id bigint`` to use :meth:`append`.
    """

    spark: SparkSession
    path: str
    schema: str
    partition_by: str

    def partitions(self) -> list[str]:
        """Return the existing partition values as they appear in directory names."""
        return self._partitions_in(self.path)

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Return the distinct partition values in ``df``, formatted as in :meth:`partitions`."""
        value = coalesce(col(self.partition_by).cast("string"), lit(_NULL_PARTITION))
        return sorted(df.agg(collect_set(value)).first()[0])

    def read(self, partitions: Iterable[object] | None = None) -> DataFrame:
        """Read the whole table, or only the given partitions without listing files in the others."""
        existing = set(self.partitions())
        selected = (
            existing
            if partitions is None
            else existing & {str(value) for value in partitions}
        )
        if not selected:
            return empty_dataframe(self.spark, self.schema)
        paths = (
            [self.path]
            if selected == existing
            else [self._folder(value) for value in sorted(selected)]
        )
        return self._scan(*map(escape_glob, paths))

    def append(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Write a batch to its own ``batch_id`` subpartitions, so that retries are idempotent.

        The write does not shuffle. Returns the batch as read back from storage.
        """
        batch = df.withColumn("batch_id", lit(batch_id).cast("bigint")).select(
            *self._columns
        )
        overwrite_partitions(batch, self.path, self.partition_by, "batch_id")
        batch_glob = (
            f"{escape_glob(self.path)}/{self.partition_by}=*/batch_id={batch_id}"
        )
        return (
            self._scan(batch_glob)
            if StoragePath(self.spark, batch_glob).matches_any()
            else self.read([])
        )

    def replace(self, df: DataFrame) -> None:
        """Overwrite the partitions present in ``df``, which must not be derived from this table."""
        overwrite_partitions(self._arranged(df), self.path, self.partition_by)

    def merge(
        self,
        changes: DataFrame,
        batch_id: int | str,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> None:
        """Replace the partitions affected by ``changes`` with ``merge_fn(existing, changes)``, once per batch.

        All new partitions are staged before any existing one is replaced. If the job is interrupted during
        the commit, the next call recovers from the staged copy, so no rows are lost or duplicated.
        """
        if self.has_merged(batch_id):
            return
        staging_dir = OwnedFolder(self.spark, f"{self.path}/_staged")
        if self.partitions():
            with cached(changes):
                affected_partitions = self.partitions_of(changes)
                self._stage(
                    merge_fn(self.read(affected_partitions), changes), staging_dir
                )
        else:
            affected_partitions = []
            self._stage(merge_fn(self.read(), changes), staging_dir)
        emptied_partitions = sorted(
            set(affected_partitions) - set(self._partitions_in(staging_dir.path))
        )
        commit_info = {
            "batch_id": batch_id,
            "folder": staging_dir.name,
            "emptied": emptied_partitions,
        }
        self._file("_latest_merge.json").write_text(json.dumps(commit_info))
        self._publish(**commit_info)
        staging_dir.remove()

    def upsert(self, df: DataFrame, batch_id: int | str, key: Sequence[str]) -> None:
        """Upsert ``df``, replacing existing rows that have the same non-null ``key``."""

        def apply_upsert(existing: DataFrame, changes: DataFrame) -> DataFrame:
            return existing.join(changes, list(key), "left_anti").unionByName(changes)

        self.merge(df, batch_id, apply_upsert)

    def add(self, df: DataFrame, batch_id: int | str, counters: Sequence[str]) -> None:
        """Increment ``counters``, keyed on all other columns, and delete rows whose first counter reaches 0."""
        key_columns = [name for name in self._columns if name not in counters]

        def sum_counters(existing: DataFrame, changes: DataFrame) -> DataFrame:
            totals = (
                existing.unionByName(changes)
                .groupBy(*key_columns)
                .agg(*sum_columns(*counters))
            )
            return totals.filter(col(counters[0]) != 0)

        self.merge(df, batch_id, sum_counters)

    def has_merged(self, batch_id: int | str) -> bool:
        """Complete any interrupted merge, then return whether this batch has been committed."""
        latest_merge_file = self._file("_latest_merge.json")
        if not latest_merge_file.exists():
            return False
        commit_info = json.loads(latest_merge_file.read_text())
        if not self._receipt(commit_info["batch_id"]).exists():
            self._publish(**commit_info)
        return self._receipt(batch_id).exists()

    def _stage(self, df: DataFrame, folder: OwnedFolder) -> None:
        self._arranged(df).write.partitionBy(self.partition_by).parquet(folder.path)

    def _publish(self, batch_id: int | str, folder: str, emptied: list[str]) -> None:
        """Commit staged data by moving new partitions into place and overwriting existing ones. Safe to retry."""
        staging_path = f"{self.path}/_staged/{folder}"
        for value in sorted(
            set(self._partitions_in(staging_path)) - set(self.partitions())
        ):
            StoragePath(
                self.spark, f"{staging_path}/{self.partition_by}={value}"
            ).move_to(self._folder(value))
        if self._partitions_in(staging_path):
            staged_rows = self.spark.read.schema(self.schema).parquet(
                escape_glob(staging_path)
            )
            overwrite_partitions(staged_rows, self.path, self.partition_by)
        for value in emptied:
            self.read([]).drop(self.partition_by).write.mode("overwrite").parquet(
                self._folder(value)
            )
        self._receipt(batch_id).write_text("")

    def _scan(self, *patterns: str) -> DataFrame:
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        return reader.parquet(*patterns).select(*self._columns)

    @property
    def _columns(self) -> list[str]:
        return StructType.fromDDL(self.schema).fieldNames()

    def _arranged(self, df: DataFrame) -> DataFrame:
        """Rebalance so that skewed partitions are split across tasks and small ones each produce a single file."""
        return df.select(*self._columns).hint("rebalance", self.partition_by)

    def _partitions_in(self, folder: str) -> list[str]:
        prefix = f"{self.partition_by}="
        names = StoragePath(self.spark, folder).child_names()
        return [name.removeprefix(prefix) for name in names if name.startswith(prefix)]

    def _folder(self, value: str) -> str:
        return f"{self.path}/{self.partition_by}={value}"

    def _file(self, name: str) -> StoragePath:
        return StoragePath(self.spark, f"{self.path}/{name}")

    def _receipt(self, batch_id: int | str) -> StoragePath:
        return self._file(f"_merged/batch-{quote(str(batch_id), safe='')}")
