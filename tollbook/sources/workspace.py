"""Intermediate results, kept in the shared folder that ``spark.checkpoint.dir`` names."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tollbook.sources.storage import OwnedFolder, escape_glob

_temp_folders: ContextVar[list[OwnedFolder] | None] = ContextVar(
    "short_lived", default=None
)


def get_shared_root(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. Only a local session may leave it unset."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not re.fullmatch(r"local(-cluster)?(\[.*\])?", sc.master):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tollbook-"))
    return sc.getCheckpointDir()


def resolve_output_folder(
    spark: SparkSession, output_dir: str | None, job_name: str
) -> str:
    """Return ``output_dir`` if given, otherwise a unique path for the job on shared storage."""
    return (
        str(output_dir)
        if output_dir
        else f"{get_shared_root(spark)}/tollbook/{job_name}-{uuid.uuid4().hex}"
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to shared storage and read them back; the files are deleted on application exit.

    This truncates the lineage in a way that survives executor loss, and lets several branches share one
    scan of the logs. It also gives the planner accurate size statistics, so the table is broadcast
    only if it is below ``spark.sql.autoBroadcastJoinThreshold``.
    """
    return _write_and_reload(rows)[0]


class LoopState:
    """Materialized state of an iterative algorithm. Only the latest version is retained on shared storage."""

    def __init__(self):
        self._folder: OwnedFolder | None = None

    def store(self, rows: DataFrame) -> DataFrame:
        """Like :func:`materialize`, but invalidates the DataFrame returned by the previous call."""
        previous_folder = self._folder
        materialized_df, self._folder = _write_and_reload(rows)
        if previous_folder:
            previous_folder.remove()
        return materialized_df


def _write_and_reload(rows: DataFrame) -> tuple[DataFrame, OwnedFolder]:
    spark = rows.sparkSession
    folder = OwnedFolder(spark, f"{get_shared_root(spark)}/tollbook/intermediate")
    rows.write.parquet(folder.path)
    if (folders := _temp_folders.get()) is None:
        folder.remove_at_exit()
    else:
        folders.append(folder)
    return spark.read.schema(rows.schema).parquet(escape_glob(folder.path)), folder


@contextmanager
def short_lived_results() -> Iterator[None]:
    """Delete results materialized in a ``with`` block on exit, so long-running jobs do not leak storage."""
    folders: list[OwnedFolder] = []
    token = _temp_folders.set(folders)
    try:
        yield
    finally:
        _temp_folders.reset(token)
        for folder in folders:
            folder.remove()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the actions inside a ``with`` block; lost cache blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
