"""Resolve user-supplied paths to a DataFrame of log files, including hidden files.

Directories are listed inside tasks with PyArrow. An initial task descends until it has a directory for every core;
these are then repartitioned and listed recursively. The listing stays a DataFrame throughout.
"""

from __future__ import annotations

import logging
import os
import posixpath
import re
from collections import deque
from collections.abc import Iterable, Iterator
from fnmatch import fnmatchcase
from functools import partial

import pyarrow as pa
from pyarrow.fs import FileSelector, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, count_if
from pyspark.sql.pandas.types import from_arrow_schema

from tollbook.sources.file_access import is_checksum, resolve_file_system, split_uri
from tollbook.sources.storage import StoragePath
from tollbook.sources.workspace import materialize

Paths = str | os.PathLike | Iterable[str | os.PathLike]

_log = logging.getLogger(__name__)

# A null ``file_size`` marks an unvisited entry; ``pattern`` has one glob segment for each level below it.
_ENTRY_SCHEMA = pa.schema(
    {
        "given": pa.int64(),
        "file_path": pa.string(),
        "pattern": pa.list_(pa.string()),
        "file_size": pa.int64(),
        "kind": pa.string(),
    }
)


def absolute_path(path: str | os.PathLike, working_dir: str) -> str:
    """Return an absolute path without a scheme for a local file, or ``scheme://authority/path`` otherwise."""
    path, working_dir = (
        re.sub(r"^file:/+", "file:///", str(raw_path))
        for raw_path in (path, working_dir)
    )
    root, path_part = split_uri(path)
    if not root:
        root, base_path = split_uri(working_dir)
        path_part = posixpath.join(base_path, path_part)
    return root.removeprefix("file://") + posixpath.normpath(
        "/" + path_part.lstrip("/")
    )


def absolute_paths(spark: SparkSession, paths: Paths) -> list[str]:
    """Resolve one or more paths against the session's default file system."""
    paths = [paths] if isinstance(paths, str | os.PathLike) else list(paths)
    if "" in paths:
        raise missing_path_error("''")
    working_dir = StoragePath(spark, ".").qualified()
    return [absolute_path(path, working_dir) for path in paths]


def missing_path_error(path: str) -> FileNotFoundError:
    return FileNotFoundError(f"No such log file or folder: {path}")


def find_files(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Return a materialized ``(file_path, file_size)`` listing for absolute ``paths``, keeping duplicate matches.

    A path that exists is never treated as a glob. Hadoop checksum files are skipped with a logged warning.

    Raises:
        FileNotFoundError: if a path does not exist and matches nothing as a glob.
    """
    root_entries = pa.Table.from_pylist(
        [_make_root_entry(index, path) for index, path in enumerate(paths)],
        _ENTRY_SCHEMA,
    )
    entries = materialize(_walk(spark.createDataFrame(root_entries)))
    matched_indices, checksum_count = entries.agg(
        collect_set("given"), count_if(col("kind") == "checksum")
    ).first()
    if unmatched_indices := set(range(len(paths))) - set(matched_indices):
        raise missing_path_error(paths[min(unmatched_indices)])
    if checksum_count:
        _log.warning("Skipped %d Hadoop checksum files.", checksum_count)
    return _select_log_files(entries)


def list_files_recursively(directories: DataFrame) -> DataFrame:
    """Return ``(file_path, file_size)`` for the log files under each ``file_path`` in a table or a stream."""
    return _select_log_files(_walk(directories.select("file_path")))


def _select_log_files(entries: DataFrame) -> DataFrame:
    return entries.where(col("kind") == "log").select("file_path", "file_size")


def _make_root_entry(path_index: int, path: str) -> dict:
    file_system, fs_path = resolve_file_system(path)
    if file_system.get_file_info(fs_path).type != FileType.NotFound:
        return {"given": path_index, "file_path": path}
    wildcard = re.search(r"[*?\[]", path)
    if not wildcard:
        raise missing_path_error(path)
    prefix_end = path.rindex("/", 0, wildcard.start()) + 1
    return {
        "given": path_index,
        "file_path": path[:prefix_end],
        "pattern": path[prefix_end:].split("/"),
    }


def _walk(root_entries: DataFrame) -> DataFrame:
    num_partitions = root_entries.sparkSession.sparkContext.defaultParallelism
    schema = from_arrow_schema(_ENTRY_SCHEMA)
    partial_listing = root_entries.mapInArrow(
        partial(_traverse_breadth_first, until_waiting=num_partitions), schema
    )
    return partial_listing.repartition(num_partitions, "file_path").mapInArrow(
        _traverse_breadth_first, schema
    )


def _traverse_breadth_first(
    batches: Iterator[pa.RecordBatch], until_waiting: float = float("inf")
) -> Iterator[pa.RecordBatch]:
    """Expand entries breadth-first; once the queue size exceeds ``until_waiting``, yield the rest unexpanded."""
    for batch in batches:
        queue, entries = deque(), batch.to_pylist()
        while True:
            queue += [entry for entry in entries if entry.get("file_size") is None]
            if resolved := [
                entry for entry in entries if entry.get("file_size") is not None
            ]:
                yield pa.RecordBatch.from_pylist(resolved, _ENTRY_SCHEMA)
            if not queue or len(queue) > until_waiting:
                break
            entries = list(_expand_entry(queue.popleft()))
        if queue:
            yield pa.RecordBatch.from_pylist(list(queue), _ENTRY_SCHEMA)


def _expand_entry(entry: dict) -> Iterator[dict]:
    """Yield the entry for a file, or entries for a directory's direct children that match the pattern."""
    path_index = entry.get("given")
    path = entry["file_path"]
    pattern = entry.get("pattern") or []
    file_system, fs_path = resolve_file_system(path)
    entry_info = file_system.get_file_info(fs_path)
    matches = [] if pattern else [(path, entry_info)]
    if entry_info.type == FileType.Directory:
        if not pattern:
            yield {
                "given": path_index,
                "file_path": path,
                "file_size": 0,
                "kind": "folder",
            }
        children = file_system.get_file_info(FileSelector(fs_path))
        matching_children = (
            info
            for info in children
            if not pattern or fnmatchcase(info.base_name, pattern[0])
        )
        matches = [
            (f"{path.rstrip('/')}/{info.base_name}", info) for info in matching_children
        ]
    for matched_path, info in matches:
        if info.type == FileType.Directory:
            yield {
                "given": path_index,
                "file_path": matched_path,
                "pattern": pattern[1:],
            }
        elif info.is_file and not pattern[1:]:
            kind = "checksum" if is_checksum(matched_path) else "log"
            yield {
                "given": path_index,
                "file_path": matched_path,
                "file_size": info.size,
                "kind": kind,
            }
