"""Substring deduplication: remove every passage that has already occurred anywhere in the corpus.

Each window of consecutive words gets two Rabin-Karp hashes: one selects its bucket, and the other is its
fingerprint within that bucket. The bucket count grows with the corpus, so the per-window collision probability
stays near 1e-13 at any scale. Duplicates within a batch are resolved map-side, so even a passage that appears
in a third of all documents sends only one record per batch to its bucket.

The window records are larger than the corpus, and each shuffle keeps a copy of them on disk. Buckets are therefore
processed in several passes over the corpus, and each pass releases its shuffle files before the next begins.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    collect_list,
    flatten,
    get,
    lit,
    octet_length,
    regexp_replace,
    sha2,
    size,
    sort_array,
    trim,
)

from tollbook.llm.arrays import (
    SLICE_BYTES,
    nest,
    parent_indices,
    run_offsets,
    splitmix64,
    slice_batches_by_bytes,
)
from tollbook.llm.parcels import PARCEL_SCHEMA, Route
from tollbook.llm.tables import read_corpus, store, select_texts
from tollbook.llm.words import RollingHash, TokenizedTexts

WINDOW_WORDS = 20

_INTERVALS_TYPE = "array<struct<start: bigint, end: bigint>>"
_WORD_WITH_WHITESPACE = re.compile(rb"\s*\S+\s*")
# Sentinel fingerprint for a window that is already known to be a duplicate.
_KNOWN_DUPLICATE = 0


@dataclass(frozen=True)
class _PassPartition:
    """The windows that pass ``number`` of ``passes`` hashes into its ``buckets``. Identical windows share a pass."""

    number: int
    passes: int
    buckets: int


def repeated_intervals(
    documents: DataFrame, window: int = WINDOW_WORDS, bucket_bytes: int = SLICE_BYTES
) -> DataFrame:
    """Return ``(doc_id, removed)`` for each document in which a window duplicates an earlier one.

    Earlier means a smaller ``doc_id``, or a smaller start in the same document. ``removed`` is the sorted list
    of maximal word intervals ``[start, end)`` covered by duplicate windows. ``documents`` is scanned several
    times, so it should be cheap to read.

    Args:
        window: the number of words in a window; shorter passages are never removed.
        bucket_bytes: the approximate size of the text whose windows go into one shuffle bucket.
    """
    texts = select_texts(documents).dropna()
    buckets = (
        1 + (texts.agg(F.sum(octet_length("text"))).first()[0] or 0) // bucket_bytes
    )
    # Using more passes than shuffles keeps disk usage below one full copy of the records at any scale.
    num_passes = Route(buckets, fields=4).shuffles + 1
    partitions = (
        _PassPartition(i, num_passes, math.ceil(buckets / num_passes))
        for i in range(num_passes)
    )
    pass_intervals = [
        store(_intervals_for_pass(texts, window, bucket_bytes, partition))
        for partition in partitions
    ]
    return _merge_intervals(reduce(DataFrame.union, pass_intervals))


def remove_repeated_passages(
    documents: DataFrame, window: int = WINDOW_WORDS, bucket_bytes: int = SLICE_BYTES
) -> DataFrame:
    """Return ``(doc_id, text, n_words, n_removed, removed)`` per row, with :func:`repeated_intervals` removed.

    Words are split on ASCII whitespace and compared exactly. Retained words keep their trailing whitespace.
    Null text stays null and has no words. Rows with a null ``doc_id`` are not compared and pass through unchanged.
    Rows that share a ``doc_id`` count as one document: all are returned, with the same intervals removed.
    """
    intervals = store(repeated_intervals(documents, window, bucket_bytes))
    # Force a sort-merge join: Spark would broadcast based on the on-disk size, but intervals are far larger in memory.
    joined = select_texts(documents).join(intervals.hint("merge"), "doc_id", "left")
    joined = joined.withColumn(
        "removed", coalesce("removed", array().cast(_INTERVALS_TYPE))
    )
    schema = f"doc_id bigint, text string, n_words bigint, n_removed bigint, removed {_INTERVALS_TYPE}"
    return joined.mapInArrow(
        lambda batches: map(_cut_intervals, slice_batches_by_bytes(batches)), schema
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's duplicate passages of 20 or more words, with a digest of the remaining words."""
    normalized_text = trim(regexp_replace("text", r"[ \t-\r]{2,}|[\t-\r]", " "))
    digest = sha2(coalesce(normalized_text, lit("")), 256)
    deduplicated = remove_repeated_passages(read_corpus(spark, data_dir, "documents"))
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", digest.alias("kept_sha256"), "removed"
    )


def _intervals_for_pass(
    texts: DataFrame, window: int, bucket_bytes: int, share: _PassPartition
) -> DataFrame:
    """Compute :func:`repeated_intervals` for the windows of a single pass."""
    window_route = Route(share.buckets, fields=4)
    document_route = Route(share.buckets, fields=3)

    def hash_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches_by_bytes(batches, size=bucket_bytes):
            yield from window_route.pack(
                _window_records(batch, window, share)
            ).to_batches()

    def find_duplicates(records: np.ndarray) -> pa.Table:
        doc_id, start = records[2:, _is_duplicate(*records[1:])]
        return document_route.pack(
            np.stack([_hash_bucket(doc_id, share.buckets), doc_id, start])
        )

    duplicates = window_route.deliver(
        texts.mapInArrow(hash_windows, PARCEL_SCHEMA), find_duplicates, PARCEL_SCHEMA
    )
    schema = f"doc_id bigint, removed {_INTERVALS_TYPE}"
    return document_route.deliver(
        duplicates, lambda records: _merge_windows(*records[1:], window), schema
    )


def _merge_intervals(intervals: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent intervals, returning one row per document.

    With starts and ends sorted independently, a gap occurs wherever a start exceeds the previous end.
    """
    starts, ends = (
        sort_array(flatten(collect_list(f"removed.{field}")))
        for field in ("start", "end")
    )
    endpoints = intervals.groupBy("doc_id").agg(
        starts.alias("starts"), ends.alias("ends")
    )
    merged_starts = F.filter(
        "starts", lambda start, i: (i == 0) | (start > get("ends", i - 1))
    )
    merged_ends = F.filter(
        "ends", lambda end, i: (i == size("ends") - 1) | (get("starts", i + 1) > end)
    )
    return endpoints.select(
        "doc_id",
        arrays_zip(merged_starts, merged_ends).cast(_INTERVALS_TYPE).alias("removed"),
    )


def _window_records(
    batch: pa.RecordBatch, window: int, share: _PassPartition
) -> np.ndarray:
    """Return the bucket, fingerprint, document ID and start of every window in the partition ``share``."""
    words = TokenizedTexts.between_spaces(batch["text"])
    hashes = words.hashes()
    text_index, start = words.windows(window)
    routing_hash = RollingHash(splitmix64(hashes)).of(
        words.offsets[text_index] + start, window
    )
    bucket = (
        _hash_bucket(routing_hash, share.passes * share.buckets)
        - share.number * share.buckets
    )
    selected = np.flatnonzero((bucket >= 0) & (bucket < share.buckets))
    bucket = bucket[selected]
    text_index = text_index[selected]
    start = start[selected]
    word_offset = words.offsets[text_index] + start
    doc_id = batch["doc_id"].to_numpy()[text_index]
    fingerprint = np.maximum(
        RollingHash(hashes).of(word_offset, window), _KNOWN_DUPLICATE + 1
    ).view(np.int64)
    is_duplicate = _is_duplicate(fingerprint, doc_id, start)
    fingerprint[is_duplicate], bucket[is_duplicate] = _KNOWN_DUPLICATE, _hash_bucket(
        doc_id[is_duplicate], share.buckets
    )
    return np.stack([bucket, fingerprint, doc_id, start])


def _hash_bucket(keys: np.ndarray, buckets: int) -> np.ndarray:
    return (splitmix64(np.ascontiguousarray(keys)) % np.uint64(buckets)).view(np.int64)


def _is_duplicate(
    fingerprint: np.ndarray, doc_id: np.ndarray, start: np.ndarray
) -> np.ndarray:
    """Return a mask of the windows that are known duplicates or share a fingerprint with an earlier window."""
    order = np.argsort(fingerprint)
    counts = np.diff(run_offsets(fingerprint[order]))
    candidates = order[np.repeat(counts > 1, counts)]
    offsets = run_offsets(fingerprint[candidates])
    group = parent_indices(offsets)
    doc_id = doc_id[candidates]
    start = start[candidates]
    is_later_doc = doc_id > np.minimum.reduceat(doc_id, offsets[:-1])[group]
    first_start = np.minimum.reduceat(
        np.where(is_later_doc, np.iinfo(np.int64).max, start), offsets[:-1]
    )
    is_duplicate = fingerprint == _KNOWN_DUPLICATE
    is_duplicate[candidates[is_later_doc | (start > first_start[group])]] = True
    return is_duplicate


def _merge_windows(doc_id: np.ndarray, start: np.ndarray, window: int) -> pa.Table:
    """Merge each document's overlapping or adjacent windows into intervals."""
    order = np.lexsort((start, doc_id))
    doc_id, start = doc_id[order], start[order]
    is_boundary = (doc_id[1:] != doc_id[:-1]) | (start[1:] > start[:-1] + window)
    is_first = np.append(True, is_boundary)
    is_last = np.append(is_boundary, True)
    intervals = pa.StructArray.from_arrays(
        [start[is_first], start[is_last] + window], ["start", "end"]
    )
    offsets = run_offsets(doc_id[is_first])
    return pa.table(
        {"doc_id": doc_id[is_first][offsets[:-1]], "removed": nest(intervals, offsets)}
    )


def _cut_intervals(batch: pa.RecordBatch) -> pa.RecordBatch:
    texts = batch["text"].cast(pa.binary()).to_pylist()
    n_words = TokenizedTexts.between_spaces(batch["text"]).counts
    n_removed = np.zeros_like(n_words)
    for row, intervals in enumerate(batch["removed"].to_pylist()):
        if intervals and n_words[row]:
            words = _WORD_WITH_WHITESPACE.findall(texts[row])
            retained_words = []
            position = 0
            for interval in intervals:
                retained_words += words[position : interval["start"]]
                position = interval["end"]
            retained_words += words[position:]
            texts[row], n_removed[row] = b"".join(retained_words), len(words) - len(
                retained_words
            )
    columns = [
        batch["doc_id"],
        pa.array(texts, pa.binary()).view(pa.string()),
        n_words,
        n_removed,
        batch["removed"],
    ]
    return pa.record_batch(
        columns, ["doc_id", "text", "n_words", "n_removed", "removed"]
    )
