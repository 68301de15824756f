"""List and read log files with Spark's built-in sources, for file systems that only Hadoop can access.

These sources skip hidden files and also decompress extensions other than ``.gz``. Paths containing such files are
rejected so that results cannot silently differ. Their gzip decoder also rejects padding after the last member.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import col, lit, make_valid_utf8, replace, url_decode

from tollbook.sources.listing import missing_path_error
from tollbook.sources.storage import StoragePath, escape_glob

_OTHER_CODECS = r"(?i)\.(bz2|deflate|gzip|lz4|snappy|zstd?)$"


def hadoop_listing(spark: SparkSession, path: str) -> DataFrame:
    """Return ``(file_path, file_size)`` for the non-empty files matched by a file path, directory or glob."""
    return _list_files(spark, _get_validated_glob(spark, path))


def hadoop_lines(spark: SparkSession, path: str) -> DataFrame:
    """Return ``(file_path, line)`` for the files matched by a file path, directory or glob."""
    lines = _create_reader(spark).text(_get_validated_glob(spark, path))
    return lines.select(_file_path(), make_valid_utf8("value").alias("line"))


def _get_validated_glob(spark: SparkSession, path: str) -> str:
    pattern = escape_glob(path) if StoragePath(spark, path).exists() else path
    if not StoragePath(spark, pattern).matches_any():
        raise missing_path_error(path)
    level_pattern = pattern
    while StoragePath(spark, level_pattern).matches_any():
        if hidden_path := StoragePath(spark, level_pattern).first_filled_match(
            "{.*,_*,*._COPYING_}"
        ):
            raise OSError(
                f"Cannot read {hidden_path}: Spark skips such names, and PyArrow does not reach it."
            )
        level_pattern += "/*"
    if (
        unsupported_file := _list_files(spark, pattern)
        .filter(col("file_path").rlike(_OTHER_CODECS))
        .first()
    ):
        raise OSError(
            f"Cannot read {unsupported_file.file_path}: Spark would unpack it, and PyArrow does not reach it."
        )
    return pattern


def _list_files(spark: SparkSession, pattern: str) -> DataFrame:
    return (
        _create_reader(spark)
        .format("binaryFile")
        .load(pattern)
        .select(_file_path(), col("length").alias("file_size"))
    )


def _create_reader(spark: SparkSession) -> DataFrameReader:
    return spark.read.options(
        recursiveFileLookup=True, ignoreCorruptFiles=False, ignoreMissingFiles=False
    )


def _file_path() -> Column:
    return url_decode(replace(col("_metadata.file_path"), lit("+"), lit("%2B"))).alias(
        "file_path"
    )
