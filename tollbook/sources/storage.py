"""Utilities for small files, such as reports and progress markers, on any Hadoop-compatible file system."""

from __future__ import annotations

import re
import uuid

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob metacharacters in ``path``, since Spark readers treat every path as a glob pattern."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", str(path))


class StoragePath:
    """A path on a Hadoop file system, resolved with the session's configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._context = spark.sparkContext
        self._hadoop = self._context._jvm.org.apache.hadoop.fs
        self._path = self._hadoop.Path(str(path))
        self._fs = self._path.getFileSystem(self._context._jsc.hadoopConfiguration())

    def qualified(self) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._fs.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def child_names(self) -> list[str]:
        """Return the sorted names of the direct children, or an empty list if this is not a directory."""
        if not self._fs.isDirectory(self._path):
            return []
        return sorted(
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        )

    def matches_any(self) -> bool:
        """Return whether this path, treated as a glob, matches any file or directory."""
        return bool(self._fs.globStatus(self._path))

    def first_filled_match(self, name_pattern: str) -> str | None:
        """Return the first non-empty match of this glob whose name also matches ``name_pattern``, if any."""
        for status in (
            self._fs.globStatus(self._path, self._hadoop.GlobFilter(name_pattern)) or []
        ):
            if self._fs.getContentSummary(status.getPath()).getLength():
                return status.getPath().toString()
        return None

    def move_to(self, target: str) -> None:
        """Rename this file or directory to ``target``, which must not already exist."""
        if not self._fs.rename(self._path, self._hadoop.Path(target)):
            raise OSError(f"Could not move {self.qualified()} to {target}")

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Create or overwrite the file by renaming a temporary file, so readers never see a partial write."""
        if self._fs.isDirectory(self._path):
            raise IsADirectoryError(self.qualified())
        is_local = self._fs.getUri().getScheme() == "file"
        # The raw local file system writes no checksum file, and its rename overwrites atomically.
        fs = self._fs.getRawFileSystem() if is_local else self._fs
        target = fs.makeQualified(self._path)
        temp_path = self._hadoop.Path(target.getParent(), f".draft-{uuid.uuid4().hex}")
        stream = fs.create(temp_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        if not is_local:
            options = self._context._gateway.new_array(self._hadoop.Options.Rename, 1)
            options[0] = self._hadoop.Options.Rename.OVERWRITE
            self._hadoop.FileContext.getFileContext(fs.getUri(), fs.getConf()).rename(
                temp_path, target, options
            )
        elif not fs.rename(temp_path, target):
            raise OSError(f"Could not write {self.qualified()}")


class OwnedFolder(StoragePath):
    """A uniquely named directory under ``parent`` that this process owns and can safely delete."""

    def __init__(self, spark: SparkSession, parent: str):
        self.name = uuid.uuid4().hex
        self.path = f"{parent}/{self.name}"
        super().__init__(spark, self.path)

    def remove(self) -> None:
        self._fs.delete(self._path, True)

    def remove_at_exit(self) -> None:
        self._fs.deleteOnExit(self._path)
