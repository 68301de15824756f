"""Read plain-text and gzip log files as DataFrames of ``(file_path, line)``.

Files ending in ``.gz`` (case-insensitive) are decompressed. Text is decoded as UTF-8 with invalid bytes replaced
and a leading byte-order mark dropped. Lines end at LF, CRLF or CR. No file is skipped based on its name alone.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    explode_outer,
    lit,
    sequence,
    split,
    when,
    xxhash64,
)

from tollbook.functions.aggregates import zero_if_null
from tollbook.sources import file_access
from tollbook.sources.hadoop_files import hadoop_lines, hadoop_listing
from tollbook.sources.listing import Paths, absolute_paths, find_files

# Maximum split size for uncompressed files, and the minimum size that justifies a separate task, in bytes.
RANGE_BYTES = 128 * 2**20
SMALLEST_SHARE = 4 * 2**20
# Approximate gzip compression ratio for log text.
_COMPRESSION_RATIO = 8
# Rows are limited to 2 GiB, so no file can exceed a quarter of a table with this many splits.
_EVEN_SPLITS = 64


class _SizeEstimate(NamedTuple):
    """Estimated uncompressed size in bytes of a set of files, and of the largest gzip file among them."""

    total: int
    largest_packed: int

    def per_core(self, spark: SparkSession) -> int:
        """Return the bytes each core parses if the work is evenly distributed, at least ``SMALLEST_SHARE``."""
        return max(self.total // spark.sparkContext.defaultParallelism, SMALLEST_SHARE)

    def is_uneven(self, spark: SparkSession) -> bool:
        """Return whether a non-splittable gzip file is large enough to cause a straggler task."""
        return self.largest_packed > self.per_core(spark)


def read_lines(spark: SparkSession, paths: Paths) -> DataFrame:
    """Read lines from files, directories (recursively) and globs. A path passed twice is read twice.

    All paths are validated before reading. Tasks list and open files with PyArrow, reading uncompressed files in
    byte ranges. Each gzip file is decompressed by one task; its text is repartitioned across all cores before
    parsing only if it exceeds the per-core input size. File systems that PyArrow cannot access fall back
    to :mod:`tollbook.sources.hadoop_files`.

    Raises:
        FileNotFoundError: if a path does not exist and matches nothing as a glob.
    """
    return _dispatch_by_file_system(spark, paths, file_lines, hadoop_lines)


def list_files(spark: SparkSession, paths: Paths) -> DataFrame:
    """Return ``(file_path, file_size)`` for each distinct file matched by ``paths``, as in :func:`read_lines`."""
    return _dispatch_by_file_system(
        spark, paths, lambda files: files, hadoop_listing
    ).distinct()


def file_lines(files: DataFrame, only: DataFrame | None = None) -> DataFrame:
    """Read lines from the files in a :func:`list_files` listing, or in an archive with a ``file_bytes`` column.

    Args:
        only: optional DataFrame of ``file_path`` values to read. Other files are not opened.
    """
    if "file_bytes" in files.columns:
        return read_archive_lines(files, only)
    files = _filter_files(files, only)
    decompressed_size = when(_is_gzipped(), col("file_size") * _COMPRESSION_RATIO)
    sizes = files.agg(
        zero_if_null(F.sum(coalesce(decompressed_size, "file_size"))),
        zero_if_null(F.max(decompressed_size)),
    ).first()
    return _read_listed_files(files, _SizeEstimate(*sizes))


def read_archive_lines(
    files: DataFrame, only: DataFrame | None = None, mark_unreadable: bool = False
) -> DataFrame:
    """Read lines from files stored in a table as ``(file_path, file_bytes)``.

    A file that cannot be decompressed fails the job or, with ``mark_unreadable``, ends in a null line.
    If the table has so few splits that one large file could cause a straggler task, the text is repartitioned
    across all cores before parsing. Tables with many splits skip that shuffle.
    """
    files = files.select("file_path", "file_bytes")
    blocks = _decode(
        _filter_files(files, only), file_access.stored_blocks, mark_unreadable
    )
    num_cores = files.sparkSession.sparkContext.defaultParallelism
    if files.rdd.getNumPartitions() <= max(2 * num_cores, _EVEN_SPLITS):
        blocks = blocks.repartition(num_cores, "file_path", "block_no")
    return _split_blocks(blocks)


def _filter_files(files: DataFrame, only: DataFrame | None) -> DataFrame:
    return files if only is None else files.join(only, "file_path", "left_semi")


def _is_gzipped() -> Column:
    return col("file_path").ilike("%.gz")


def _dispatch_by_file_system(
    spark: SparkSession,
    paths: Paths,
    from_listing: Callable[[DataFrame], DataFrame],
    from_hadoop: Callable[[SparkSession, str], DataFrame],
) -> DataFrame:
    paths_by_root = defaultdict(list)
    for path in absolute_paths(spark, paths):
        paths_by_root[file_access.split_uri(path)[0]].append(path)
    arrow_paths, dfs = [], []
    for path_group in paths_by_root.values():
        if file_access.is_reachable(path_group[0]):
            arrow_paths += path_group
        else:
            dfs += [from_hadoop(spark, path) for path in path_group]
    if arrow_paths or not dfs:
        dfs.append(from_listing(find_files(spark, arrow_paths)))
    return reduce(DataFrame.unionByName, dfs)


def _read_listed_files(files: DataFrame, volume: _SizeEstimate) -> DataFrame:
    """Read uncompressed files in byte ranges. An oversized gzip file is decompressed by one task but parsed by many."""
    spark = files.sparkSession
    num_partitions = max(
        spark.sparkContext.defaultParallelism, volume.total // RANGE_BYTES
    )
    size = col("file_size")
    bytes_per_core = volume.per_core(spark)
    split_size = when(_is_gzipped(), size).otherwise(min(bytes_per_core, RANGE_BYTES))

    def read_blocks(condition: Column) -> DataFrame:
        offsets = files.filter(condition & (size > 0)).withColumn(
            "start", explode(sequence(lit(0), size - 1, split_size))
        )
        ranges = offsets.select(
            "file_path", "start", (col("start") + split_size).alias("end")
        )
        # Unlike round-robin or hash partitioning, this balances byte ranges across tasks even when there are few.
        balanced_ranges = ranges.repartitionByRange(
            num_partitions, xxhash64("file_path", "start")
        )
        return _decode(balanced_ranges, file_access.range_blocks, mark_unreadable=False)

    if not volume.is_uneven(spark):
        return _split_blocks(read_blocks(lit(True)))
    is_oversized = _is_gzipped() & (size * _COMPRESSION_RATIO > bytes_per_core)
    return _split_blocks(
        read_blocks(~is_oversized).unionByName(
            read_blocks(is_oversized).repartition(
                num_partitions, "file_path", "block_no"
            )
        )
    )


def _decode(
    files: DataFrame, blocks_of: Callable[..., Iterator[str]], mark_unreadable: bool
) -> DataFrame:
    decode = partial(
        file_access.decode_batches, blocks_of=blocks_of, mark_unreadable=mark_unreadable
    )
    return files.mapInArrow(decode, file_access.BLOCK_SCHEMA)


def _split_blocks(blocks: DataFrame) -> DataFrame:
    return blocks.select("file_path", explode_outer(split("text", "\n")).alias("line"))
