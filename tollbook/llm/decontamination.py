"""Benchmark decontamination: find documents that contain an exact or approximate copy of a benchmark item.

An item allowed k edits is split into k + 1 segments, so any match contains at least one segment unchanged. Tasks
look up each sliding window of their documents in the segment index and verify candidates with Myers's bit-parallel
edit distance. The benchmark is broadcast in shards of bounded size to avoid shuffling the documents.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    isnotnull,
    lit,
    octet_length,
    pmod,
    size,
    sort_array,
    struct,
    xxhash64,
)

from tollbook.llm.arrays import (
    find_matching_indices,
    lengths_to_offsets,
    parent_indices,
    slice_batches_by_bytes,
)
from tollbook.llm.tables import read_corpus, store, select_texts
from tollbook.llm.words import RollingHash, TokenizedTexts

_MATCH_COLUMNS = ("doc_id", "item_id", "distance", "end_word")
_MATCH_SCHEMA = ", ".join(f"{name} bigint" for name in _MATCH_COLUMNS)
_PREFILTER_BITS = 22


def find_benchmark_items(
    documents: DataFrame,
    benchmark: DataFrame,
    error_rate: float = 0.2,
    min_words: int = 8,
    shard_bytes: int = 32 * 2**20,
) -> DataFrame:
    """Return ``(doc_id, item_id, distance, end_word)`` for each benchmark item found in each document.

    Texts are compared word by word, ignoring case, punctuation and Unicode normalization form in any script. In
    scripts without spaces, such as Chinese, each character is a word. ``distance`` is the minimum word-level edit
    distance, and ``end_word`` is the exclusive end offset, in words, of the first passage with that distance.
    Texts that are null or have no words never match. Null ids are preserved, and rows are deduplicated.

    Args:
        benchmark: DataFrame with ``item_id`` and ``text`` columns.
        error_rate: maximum number of edits as a fraction of an item's word count, rounded down.
        min_words: shorter items must match a whole document, since they occur in ordinary prose by chance.
        shard_bytes: approximate size of each broadcast benchmark shard; each shard scans the documents once.
    """
    if not 0 <= error_rate < 1:
        raise ValueError("The error rate must be at least 0 and below 1.")
    items_df = (
        benchmark.select(col("item_id").cast("bigint"), "text")
        .filter(isnotnull("text"))
        .distinct()
    )
    n_shards = (
        1
        + (items_df.agg(F.sum(octet_length("text") + 8)).first()[0] or 0) // shard_bytes
    )
    match_dfs = []
    for shard in range(n_shards):
        shard_items = items_df.filter(
            pmod(xxhash64("item_id", "text"), lit(n_shards)) == shard
        ).toArrow()
        index = documents.sparkSession.sparkContext.broadcast(
            _build_segment_index(shard_items, error_rate, min_words)
        )
        match_dfs.append(
            store(
                select_texts(documents).mapInArrow(
                    partial(_search_shard, index), _MATCH_SCHEMA
                )
            )
        )
        index.destroy()
    return reduce(DataFrame.union, match_dfs).distinct()


def flag_contaminated(
    documents: DataFrame, benchmark: DataFrame, **options
) -> DataFrame:
    """Return ``(doc_id, contaminated, n_items, min_distance, item_ids)`` per row; see :func:`find_benchmark_items`.

    Matches are aggregated by ``doc_id``, with null ids in one group. ``min_distance`` is null for clean documents.
    """
    matches_df = find_benchmark_items(documents, benchmark, **options)
    contaminated_df = matches_df.groupBy(col("doc_id").alias("leaking")).agg(
        F.min("distance").alias("min_distance"),
        sort_array(collect_set(struct("item_id"))).alias("items"),
    )
    item_ids = coalesce("items.item_id", array())
    joined_df = select_texts(documents).join(
        contaminated_df, col("doc_id").eqNullSafe(col("leaking")), "left"
    )
    return joined_df.select(
        "doc_id",
        isnotnull("min_distance").alias("contaminated"),
        size(item_ids).alias("n_items"),
        "min_distance",
        item_ids.alias("item_ids"),
    )


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item with at most 20% of its words edited."""
    return flag_contaminated(
        read_corpus(spark, data_dir, "documents"),
        read_corpus(spark, data_dir, "benchmark"),
    )


def find_closest_passage(
    pattern: Sequence[int], text: Sequence[int]
) -> tuple[int, int]:
    """Return the edit distance and end offset of the first best match for ``pattern`` in ``text``.

    Implements Myers, "A Fast Bit-Vector Algorithm for Approximate String Matching" (1999). The bit vectors ``vp``
    and ``vn`` mark the positive and negative vertical deltas in a column of the distance matrix, and ``hp`` and
    ``hn`` mark the horizontal deltas.
    """
    symbol_masks: dict[int, int] = {}
    for row, symbol in enumerate(pattern):
        symbol_masks[symbol] = symbol_masks.get(symbol, 0) | 1 << row
    full_mask = (1 << len(pattern)) - 1
    last_row_bit = 1 << (len(pattern) - 1)
    vp, vn, distance = full_mask, 0, len(pattern)
    best = (distance, 0)
    for end, symbol in enumerate(text, 1):
        match_mask = symbol_masks.get(symbol, 0)
        diagonal = (((match_mask & vp) + vp) ^ vp) | match_mask | vn
        hp, hn = vn | ~(diagonal | vp), vp & diagonal
        if hp & last_row_bit:
            distance += 1
        elif hn & last_row_bit:
            distance -= 1
            best = min(best, (distance, end))
        vp = (hn << 1 | ~(diagonal | hp << 1)) & full_mask
        vn = hp << 1 & diagonal & full_mask
    return best


def _build_segment_index(items: pa.Table, error_rate: float, min_words: int) -> dict:
    """Build an index of the items' word hashes, edit budgets and segments, with segments sorted by hash."""
    words = TokenizedTexts.folded(items["text"].combine_chunks())
    hashes, lengths = words.hashes(), words.counts
    max_edits = np.where(
        lengths < min_words, 0, np.floor(lengths * error_rate + 1e-9)
    ).astype(np.int64)
    offsets = lengths_to_offsets(np.minimum(max_edits + 1, lengths))
    item = parent_indices(offsets)
    segment_idx = np.arange(offsets[-1]) - offsets[item]
    start, end = (
        (segment_idx + shift) * lengths[item] // (max_edits[item] + 1)
        for shift in (0, 1)
    )
    segment_hashes = RollingHash(hashes).of(words.offsets[item] + start, end - start)
    order = np.argsort(segment_hashes)
    prefilter = np.zeros(2**_PREFILTER_BITS, bool)
    prefilter[segment_hashes >> np.uint64(64 - _PREFILTER_BITS)] = True
    return {
        "item_id": items["item_id"].to_pylist(),
        "words": hashes,
        "offsets": words.offsets,
        "length": lengths,
        "budget": max_edits,
        "stands_alone": lengths < min_words,
        "widths": np.unique(end - start),
        "sieve": prefilter,
        "piece": segment_hashes[order],
        "piece_item": item[order],
        "piece_start": start[order],
    }


def _search_shard(
    shard: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    index = shard.value
    for batch in slice_batches_by_bytes(batches):
        words = TokenizedTexts.folded(batch["text"])
        hashes, best_matches = words.hashes(), {}
        for doc, item, start, end in _candidate_regions(index, words, hashes):
            pattern = index["words"][
                index["offsets"][item] : index["offsets"][item + 1]
            ]
            distance, match_end = find_closest_passage(
                pattern.tolist(), hashes[start:end].tolist()
            )
            if distance <= index["budget"][item]:
                match = (distance, start + match_end - words.offsets[doc])
                best_matches[doc, item] = min(
                    match, best_matches.get((doc, item), match)
                )
        if best_matches:
            doc_ids = batch["doc_id"].to_pylist()
            rows = [
                (doc_ids[doc], index["item_id"][item], *match)
                for (doc, item), match in best_matches.items()
            ]
            yield pa.record_batch(
                [pa.array(column, pa.int64()) for column in zip(*rows)],
                list(_MATCH_COLUMNS),
            )


def _candidate_regions(
    index: dict, words: TokenizedTexts, hashes: np.ndarray
) -> Iterator[tuple[int, int, int, int]]:
    """Yield ``(doc, item, start, end)`` word ranges around segment hits, merging overlaps per document and item."""
    rolling_hash = RollingHash(hashes)
    hits = [np.zeros((2, 0), np.int64)]
    for width in index["widths"]:
        window_hashes = rolling_hash.everywhere(width)
        candidates = np.flatnonzero(
            index["sieve"][
                (window_hashes >> np.uint64(64 - _PREFILTER_BITS)).view(np.int64)
            ]
        )
        hit, segment = find_matching_indices(index["piece"], window_hashes[candidates])
        hits.append(np.stack([candidates[hit], segment]))
    position, segment = np.concatenate(hits, axis=1)
    doc = np.searchsorted(words.offsets, position, "right") - 1
    item = index["piece_item"][segment]
    item_start = position - index["piece_start"][segment]
    max_edits = index["budget"][item]
    lengths = index["length"][item]
    start = np.maximum(item_start - max_edits, words.offsets[doc])
    end = np.minimum(item_start + lengths + max_edits, words.offsets[doc + 1])
    eligible = np.flatnonzero(
        ~index["stands_alone"][item] | (words.counts[doc] == lengths)
    )
    if len(eligible):
        order = eligible[
            np.lexsort((item_start[eligible], item[eligible], doc[eligible]))
        ]
        doc = doc[order]
        item = item[order]
        start = start[order]
        end = end[order]
        is_boundary = (
            (doc[1:] != doc[:-1]) | (item[1:] != item[:-1]) | (start[1:] > end[:-1])
        )
        is_first = np.append(True, is_boundary)
        is_last = np.append(is_boundary, True)
        yield from zip(
            doc[is_first].tolist(),
            item[is_first].tolist(),
            start[is_first].tolist(),
            end[is_last].tolist(),
        )
