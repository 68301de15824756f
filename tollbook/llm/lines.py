"""Line deduplication: remove previously seen runs of lines, using only built-in Spark functions.

One aggregation finds the first occurrence of each distinct window of lines. These are joined back by document,
and all other windows in the document are treated as duplicates. The window hash is never a join key, which
avoids skew: even a window that appears in a third of all documents costs only one row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    coalesce,
    col,
    collect_list,
    flatten,
    isnotnull,
    lit,
    posexplode,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tollbook.llm.tables import read_corpus, select_texts

WINDOW_LINES = 3


def remove_repeated_lines(
    documents: DataFrame, window_size: int = WINDOW_LINES, carry: Column | None = None
) -> DataFrame:
    """Remove lines in duplicate windows and return ``(doc_id, text, n_lines, n_removed, removed)`` per row.

    Text is split on line feeds, including blank lines, and compared exactly using a 128-bit hash of each window.
    A window is a duplicate if the same lines start earlier, either at a smaller ``doc_id`` or within the same
    document. ``removed`` lists the maximal zero-based ``[start, end)`` intervals of removed lines.

    Null or empty text has no lines and is unchanged, as are texts with fewer than ``window_size`` lines and rows
    with a null ``doc_id``. If every line is removed, the text becomes empty. Duplicate rows count as one document
    and get the same result; different texts with the same ``doc_id`` are ordered by hash.

    Args:
        carry: Expression over ``documents`` to pass through as ``carried``, avoiding a join back to the input.
    """
    passthrough_cols = [] if carry is None else [carry.alias("carried")]
    texts = documents.select(
        col("doc_id").cast("bigint"), "text", _text_fingerprint(), *passthrough_cols
    )
    joined = texts.join(
        _first_occurrence_windows(documents, window_size), ["doc_id", "edition"], "left"
    ).withColumn("lines", _split_lines())

    lines = col("lines")
    removed_indices = col("covered")
    window_starts = _range(when(isnotnull("doc_id"), size(lines) - window_size + 1))
    duplicate_starts = array_except(window_starts, coalesce("firsts", array()))
    duplicate_spans = transform(
        duplicate_starts, lambda start: sequence(start, start + window_size - 1)
    )
    retained_lines = transform(
        array_except(_range(size(lines)), removed_indices), lambda i: lines[i]
    )
    return joined.withColumn(
        "covered", array_distinct(flatten(duplicate_spans))
    ).select(
        "doc_id",
        when(size(removed_indices) > 0, array_join(retained_lines, "\n"))
        .otherwise(col("text"))
        .alias("text"),
        size(lines).cast("bigint").alias("n_lines"),
        size(removed_indices).cast("bigint").alias("n_removed"),
        _runs_to_intervals(removed_indices).alias("removed"),
        *(["carried"] if passthrough_cols else []),
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document any run of three or more lines that occurs earlier in the corpus."""
    return remove_repeated_lines(read_corpus(spark, data_dir, "documents"))


def _first_occurrence_windows(documents: DataFrame, window_size: int) -> DataFrame:
    """Return ``(doc_id, edition, firsts)``, where ``firsts`` lists the start indices of first-occurrence windows."""
    doc_lines = (
        select_texts(documents)
        .dropna()
        .select("doc_id", _text_fingerprint(), _split_lines().alias("lines"))
    )

    def hash_window(start: Column) -> Column:
        lines = F.slice("lines", start + 1, window_size)
        return struct(
            xxhash64(lit(1), lines).alias("high"), xxhash64(lit(2), lines).alias("low")
        )

    window_hashes = transform(_range(size("lines") - window_size + 1), hash_window)
    windows = doc_lines.select(
        "doc_id", "edition", posexplode(window_hashes).alias("start", "hash")
    )
    first_occurrences = windows.groupBy("hash.high", "hash.low").agg(
        F.min(struct("doc_id", "edition", "start")).alias("first")
    )
    return first_occurrences.groupBy("first.doc_id", "first.edition").agg(
        collect_list("first.start").alias("firsts")
    )


def _text_fingerprint() -> Column:
    """Hash the text to distinguish different texts with the same ``doc_id``."""
    return xxhash64("text").alias("edition")


def _split_lines() -> Column:
    return when(col("text") != "", split("text", "\n")).otherwise(array())


def _range(count: Column) -> Column:
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(array())


def _runs_to_intervals(indices: Column) -> Column:
    """Collapse consecutive values in an ascending array into half-open ``[start, end)`` intervals."""
    next_indices = transform(indices, lambda i: i + 1)
    starts = array_except(indices, next_indices)
    ends = array_except(next_indices, indices)
    return zip_with(
        starts, ends, lambda start, end: struct(start.alias("start"), end.alias("end"))
    )
