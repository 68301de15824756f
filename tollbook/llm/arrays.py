"""NumPy and Arrow helpers used inside tasks, mostly for ragged arrays stored as flat values and offsets."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text that a task processes at a time. This bounds memory usage regardless of partition size.
SLICE_BYTES = 4 * 2**20


def slice_batches_by_bytes(
    batches: Iterable[pa.RecordBatch], column: str = "text", size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices holding about ``size`` bytes of ``column``. Rows are never split."""
    for batch in batches:
        lengths = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        for start, end in pairwise(
            run_offsets(lengths_to_offsets(lengths)[:-1] // size)
        ):
            yield batch.slice(start, end - start)


def lengths_to_offsets(lengths) -> np.ndarray:
    """Return the start offset of each list, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of each element's parent list."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def segment_sums(
    values: np.ndarray, offsets: np.ndarray, dtype=np.float64
) -> np.ndarray:
    """Return the sum of each list, or 0 for an empty list."""
    non_empty = np.diff(offsets) > 0
    totals = np.zeros(len(non_empty), dtype)
    totals[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=dtype)
    return totals


def find_matching_indices(
    sorted_values: np.ndarray, queries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return indices into ``queries`` and ``sorted_values`` for every pair of equal values."""
    starts, ends = (
        np.searchsorted(sorted_values, queries, side) for side in ("left", "right")
    )
    offsets = lengths_to_offsets(ends - starts)
    query_indices = parent_indices(offsets)
    return (
        query_indices,
        np.arange(offsets[-1]) + (starts - offsets[:-1])[query_indices],
    )


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive equal values."""
    if not len(values):
        return np.zeros(1, np.int64)
    return np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1], [True]]))


def unnest(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Flatten a numeric list column into values and offsets, treating null lists as empty."""
    lengths = pc.list_value_length(lists).fill_null(0).to_numpy()
    return pc.list_flatten(lists).to_numpy(), lengths_to_offsets(lengths)


def nest(values, offsets: np.ndarray) -> pa.ListArray:
    """Build a list array from flat values and offsets; the inverse of :func:`unnest`."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers to well-mixed 64-bit values with the SplitMix64 output function."""
    mixed = values.view(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    mixed = (mixed ^ (mixed >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return mixed ^ (mixed >> np.uint64(31))
