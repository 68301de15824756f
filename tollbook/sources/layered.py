"""Keyed merge-on-read tables where each batch appends only its own rows, regardless of table size."""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession

from tollbook.sources.partitioned import empty_dataframe
from tollbook.sources.storage import OwnedFolder, StoragePath, escape_glob

LAYERS_PER_MERGE = 8

_owned_folders: dict[str, OwnedFolder] = {}


@dataclass(frozen=True)
class LayeredTable:
    """A table stored as one Parquet layer per batch, with rows aggregated by ``key`` on read.

    Eight layers that each cover the same number of batches are compacted into one, so write and read
    amplification grow only logarithmically. Layers are sorted by key, which enables data skipping on the first key
    column. The ``layers.json`` manifest lists the active layers. A compacted layer is removed only by the process
    that wrote it; those from earlier runs are orphaned and safe to delete. Concurrent writers are not supported.

    Args:
        schema: the full schema as a DDL string.
        folds: one aggregate expression per non-key column. Each must be safe to reapply to its own output.
    """

    spark: SparkSession
    path: str
    schema: str
    key: Sequence[str]
    folds: Sequence[Column] = ()

    def add(self, df: DataFrame, batch_id: int | str) -> None:
        """Merge ``df`` into the table, unless ``batch_id`` has already been committed."""
        manifest = self._manifest()
        if manifest["batch_id"] == batch_id or self._receipt(batch_id).exists():
            return
        retained_layers, num_batches = manifest["layers"], 1
        while (
            sum(layer_batches == num_batches for _, layer_batches in retained_layers)
            == LAYERS_PER_MERGE - 1
        ):
            retained_layers, num_batches = (
                retained_layers[: 1 - LAYERS_PER_MERGE],
                num_batches * LAYERS_PER_MERGE,
            )
        layers_to_compact = manifest["layers"][len(retained_layers) :]

        layer = OwnedFolder(self.spark, self.path)
        self._fold(self._scan(layers_to_compact).unionByName(df)).sortWithinPartitions(
            *self.key
        ).write.parquet(layer.path)
        if manifest["batch_id"] is not None:
            self._receipt(manifest["batch_id"]).write_text("")
        layers = [*retained_layers, [layer.name, num_batches]]
        self._file("layers.json").write_text(
            json.dumps({"batch_id": batch_id, "layers": layers})
        )
        _owned_folders[layer.name] = layer
        for name, _ in layers_to_compact:
            if name in _owned_folders:
                _owned_folders.pop(name).remove()

    def read(self) -> DataFrame:
        """Return one row per key. Keys that appear only in the oldest layer skip aggregation."""
        layers = self._manifest()["layers"]
        base = self._scan(layers[:1])
        deltas = self._scan(layers[1:])
        if len(layers) <= 1:
            return base
        join_condition = [base[name].eqNullSafe(deltas[name]) for name in self.key]
        merged = self._fold(
            base.join(deltas, join_condition, "left_semi").unionByName(deltas)
        )
        return base.join(deltas, join_condition, "left_anti").unionByName(merged)

    def unfolded(self) -> DataFrame:
        """Return the rows of all layers as stored, for callers that do their own aggregation."""
        return self._scan(self._manifest()["layers"])

    def batch_count(self) -> int:
        """Return the number of committed batches."""
        return sum(num_batches for _, num_batches in self._manifest()["layers"])

    def _fold(self, df: DataFrame) -> DataFrame:
        return df.groupBy(*self.key).agg(*self.folds) if self.folds else df.distinct()

    def _scan(self, layers: list[list]) -> DataFrame:
        if not layers:
            return empty_dataframe(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(
            *(escape_glob(f"{self.path}/{name}") for name, _ in layers)
        )

    def _manifest(self) -> dict:
        file = self._file("layers.json")
        return (
            json.loads(file.read_text())
            if file.exists()
            else {"batch_id": None, "layers": []}
        )

    def _file(self, name: str) -> StoragePath:
        return StoragePath(self.spark, f"{self.path}/{name}")

    def _receipt(self, batch_id: int | str) -> StoragePath:
        return self._file(f"_added/batch-{quote(str(batch_id), safe='')}")
