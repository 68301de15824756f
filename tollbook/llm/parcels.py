"""Group large numbers of small integer records by shuffling them as compressed blocks (parcels).

A corpus has about as many word n-grams as words. Shuffled as individual rows, their hashes would take several
times the size of the corpus; compressed by destination, they take little more than their entropy.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame

from tollbook.llm.arrays import run_offsets

PARCEL_SCHEMA = "address bigint, parcel binary"


@dataclass(frozen=True)
class Route:
    """A plan for shuffling records into buckets. Records are the columns of an int64 matrix; row 0 is the bucket id.

    Attributes:
        buckets: number of buckets; the caller must choose enough that each one fits in memory.
        fields: number of fields per record (rows of the matrix).
        fan_out: maximum number of blocks a matrix is split into. Larger bucket counts use several shuffle
            stages, each narrowing the bucket range, to avoid tiny blocks at any scale.
    """

    buckets: int
    fields: int
    fan_out: int = 4096

    @property
    def shuffles(self) -> int:
        """Number of times :meth:`deliver` shuffles each record."""
        return len(self._spans())

    def pack(self, records: np.ndarray) -> pa.Table:
        """Compress records into :data:`PARCEL_SCHEMA` rows for :meth:`deliver`."""
        return _pack_records(records, self._spans()[0])

    def deliver(
        self,
        blocks: DataFrame,
        bucket_fn: Callable[[np.ndarray], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Shuffle packed records to their buckets and apply ``bucket_fn`` to each bucket's records."""

        def with_unpacking(
            func: Callable[[np.ndarray], pa.Table],
        ) -> Callable[[pa.Table], pa.Table]:
            return lambda group: func(_unpack_records(group, self.fields))

        for span in self._spans()[1:]:
            repack = with_unpacking(
                lambda records, span=span: _pack_records(records, span)
            )
            blocks = blocks.groupBy("address").applyInArrow(repack, PARCEL_SCHEMA)
        return blocks.groupBy("address").applyInArrow(with_unpacking(bucket_fn), schema)

    def _spans(self) -> list[int]:
        """Return the number of buckets per block for each shuffle stage."""
        spans = [1]
        while spans[0] * self.fan_out < self.buckets:
            spans.insert(0, spans[0] * self.fan_out)
        return spans


def _pack_records(records: np.ndarray, span: int) -> pa.Table:
    range_ids = records[0] // span
    order = np.argsort(range_ids, kind="stable")
    offsets = run_offsets(range_ids[order])
    # Salt the shuffle key with one value per bucket in the range, so each key gets about one bucket's worth of data.
    salt = xxhash.xxh3_64_intdigest(records[:, :16].tobytes()) % span
    compressor = zstandard.ZstdCompressor(level=1)
    blocks = []
    for start, end in pairwise(offsets):
        # Group bytes by significance so that the unused high-order bytes compress to almost nothing.
        byte_planes = (
            records.take(order[start:end], axis=1)
            .view(np.uint8)
            .reshape(len(records), -1, 8)
        )
        blocks.append(compressor.compress(byte_planes.transpose(0, 2, 1).tobytes()))
    return pa.table(
        {
            "address": range_ids[order[offsets[:-1]]] * span + salt,
            "parcel": pa.array(blocks, pa.binary()),
        }
    )


def _unpack_records(group: pa.Table, n_fields: int) -> np.ndarray:
    decompressor = zstandard.ZstdDecompressor()
    # Shuffle order is nondeterministic. Sort the blocks so that a retried task produces identical output.
    buffers = (
        decompressor.decompress(block) for block in sorted(group["parcel"].to_pylist())
    )
    byte_planes = np.concatenate(
        [np.frombuffer(data, np.uint8).reshape(n_fields, 8, -1) for data in buffers],
        axis=2,
    )
    return (
        np.ascontiguousarray(byte_planes.transpose(0, 2, 1))
        .view(np.int64)
        .reshape(n_fields, -1)
    )
