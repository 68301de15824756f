"""Quality audit and overlap detection for delivered log files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    count,
    count_if,
    lit,
    sha2,
    unhex,
    xxhash64,
)

from tollbook.functions import fields
from tollbook.functions.aggregates import sum_columns
from tollbook.operators.joins import salted_join
from tollbook.operators.parse import classify_lines, parse_lines
from tollbook.sources.log_files import file_lines
from tollbook.sources.tables import read_table
from tollbook.sources.workspace import materialize

_REPLACEMENT_CHARACTER = "�"


def audit_files(files: DataFrame) -> DataFrame:
    """Return line counts, time range and bytes for each file in a listing or archive, including empty files."""
    file_stats = (
        classify_lines(file_lines(files))
        .groupBy("file_path")
        .agg(
            count("*").alias("line_count"),
            count("ts").alias("valid_lines"),
            count("reason").alias("rejected_lines"),
            count_if(col("line").contains(_REPLACEMENT_CHARACTER)).alias(
                "replaced_lines"
            ),
            F.min(fields.epoch_second()).alias("first_second"),
            F.max(fields.epoch_second()).alias("last_second"),
            F.sum(fields.record_bytes()).alias("bytes_count"),
        )
    )
    count_columns = [
        "line_count",
        "valid_lines",
        "rejected_lines",
        "replaced_lines",
        "bytes_count",
    ]
    return (
        files.select("file_path")
        .join(file_stats, "file_path", "left")
        .fillna(0, count_columns)
    )


def file_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report line validity and time coverage for each delivered file, to detect empty or wrong-format files."""
    return audit_files(read_table(spark, data_dir, "log_files"))


def find_overlaps(files: DataFrame) -> DataFrame:
    """Find pairs of files that share valid lines, with the shared and per-file distinct line counts.

    Lines are shuffled as SHA-256 digests. To avoid a self-join on every line, lines that occur in exactly
    the same files are grouped, keyed by the XOR of those files' 128-bit hashes, and only one representative
    line per group is joined. A thousand copies of a file therefore cost one row per reported pair.
    """
    lines = parse_lines(file_lines(files))
    line_digests = materialize(
        lines.select("file_path", unhex(sha2("line", 256)).alias("digest")).distinct()
    )

    hash_halves = [
        bit_xor(xxhash64(lit(half), "file_path")).alias(half)
        for half in ("high", "low")
    ]
    line_groups = (
        line_digests.groupBy("digest")
        .agg(count("*").alias("files"), *hash_halves)
        .filter(col("files") > 1)
        .groupBy("files", "high", "low")
        .agg(F.min("digest").alias("digest"), count("*").alias("shared_lines"))
    )
    group_files = materialize(
        line_digests.join(
            materialize(line_groups.select("digest", "shared_lines")), "digest"
        )
    )

    pairs = (
        salted_join(
            group_files.withColumnRenamed("file_path", "file_a"),
            group_files.select("digest", col("file_path").alias("file_b")),
            ["digest"],
        )
        .filter(col("file_a") < col("file_b"))
        .groupBy("file_a", "file_b")
        .agg(*sum_columns("shared_lines"))
    )
    counts = line_digests.groupBy("file_path").count()
    overlaps = pairs.join(counts.toDF("file_a", "lines_a"), "file_a").join(
        counts.toDF("file_b", "lines_b"), "file_b"
    )
    return overlaps.select("file_a", "file_b", "shared_lines", "lines_a", "lines_b")


def overlapping_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files that share lines, due to copies or faulty log rotation, and would be double-counted in a report."""
    return find_overlaps(read_table(spark, data_dir, "log_files"))
