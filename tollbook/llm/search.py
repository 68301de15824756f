"""Exact top-k inner product search using a sharded pivot-distance index.

Each vector is keyed by its nearest pivot and its distance to that pivot. Pivots are packed into shards of bounded
size, and a skewed pivot is split across several, even if its vectors are identical. A query first searches one
shard of its nearest pivot. The k-th score found there prunes entire pivots by the triangle inequality; the query
probes only the shards of the remaining pivots, and scans only the annuli that could reach that score. Vectors
and queries are cogrouped in blocks. Only the pivots and one row of bounds per pivot are broadcast.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_except,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    flatten,
    floor,
    isnotnull,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    transform,
    when,
    xxhash64,
)

from tollbook.llm.annuli import NO_SCORE, Annuli, Rings, choose_pivots, nearest_pivots
from tollbook.llm.arrays import nest, lengths_to_offsets, unnest
from tollbook.llm.tables import bounded_sample, read_corpus, store

QUERY_STRIDE = 100

_HIT_SCHEMA = "query_id bigint, vec_id bigint, score bigint"
_QUERY_BATCH_SIZE = 512


def quantize(embeddings: DataFrame, scale: int = 1024) -> DataFrame:
    """Return ``(vec_id, vector)``, quantizing each component x of ``embedding`` to the integer floor(scale * x).

    Rows are dropped if their id or vector is null, if a component is null or not finite, or if the norm is
    so large (3e9 after scaling) that a score might overflow 64 bits.
    """
    scaled = transform("embedding", lambda x: x.cast("double") * scale)
    squared_norm = aggregate(scaled, lit(0.0), lambda acc, x: acc + x * x)
    valid = embeddings.filter(isnotnull("vec_id") & (squared_norm < 9e18))
    return valid.select(
        col("vec_id").cast("bigint"),
        transform(scaled, lambda x: floor(x)).alias("vector"),
    )


def top_k_search(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    block_numbers: int = 2**20,
    max_pivots: int = 1024,
    pivot_sample_size: int = 16_384,
) -> DataFrame:
    """Return ``(query_id, rank, vec_id, score)`` for up to ``k`` highest inner products per query.

    Both inputs must be in the format returned by :func:`quantize`. A query never matches its own id, and ties go to
    the smaller ``vec_id``. Shorter vectors are zero-padded. Rows are deduplicated by id, keeping the greatest vector.

    Args:
        block_numbers: approximate number of vector components per index shard and per query block.
        max_pivots: upper limit on the pivot count, which is otherwise about the square root of the vector count.
        pivot_sample_size: maximum number of vectors used to fit pivots. Pivots affect runtime, never the result.
    """
    vectors, queries = (
        store(df.groupBy("vec_id").agg(F.max("vector").alias("vector")))
        for df in (vectors, queries)
    )
    n_vectors = vectors.count()
    if not n_vectors:
        return _rank_top_k(vectors.sparkSession.createDataFrame([], _HIT_SCHEMA), k)
    dim = max(vectors.union(queries).agg(F.max(size("vector"))).first()[0], 1)
    sample = _to_matrix(
        bounded_sample(vectors, pivot_sample_size, "vec_id").toArrow()["vector"], dim
    )
    pivots = choose_pivots(sample, min(math.isqrt(n_vectors), max_pivots))
    index = _PivotIndex(vectors, pivots, block_rows=max(block_numbers // dim, 1))

    probes = store(
        index.key(queries).select(
            col("vec_id").alias("query_id"), "vector", index.shard()
        )
    )
    initial_hits = store(index.search(probes.withColumn("floor", lit(NO_SCORE)), k))
    kth_scores = initial_hits.groupBy("query_id").agg(
        when(count("*") == k, F.min("score")).alias("kth")
    )
    with_floor = probes.join(kth_scores, "query_id", "left").withColumn(
        "floor", coalesce("kth", lit(NO_SCORE))
    )
    return _rank_top_k(
        initial_hits.union(index.search(index.further_visits(with_floor), k)), k
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 matches among all embeddings for each embedding whose id is divisible by 100."""
    vectors = quantize(read_corpus(spark, data_dir, "embeddings"))
    return top_k_search(vectors, vectors.filter(col("vec_id") % QUERY_STRIDE == 0))


class _PivotIndex:
    """Vectors keyed by pivot and materialized to shared storage, with summary statistics per pivot.

    Each pivot is assigned a contiguous range of row offsets, and the full range is split into shards of ``block_rows``.
    """

    def __init__(self, vectors: DataFrame, pivots: np.ndarray, block_rows: int):
        self._pivots = pivots
        self._block_rows = block_rows
        self._keyed = store(self.key(vectors))
        pivot_stats = np.zeros((len(pivots), 4))
        summary = self._keyed.groupBy("pivot").agg(
            count("*"), F.min("distance"), F.max("distance"), F.max("norm")
        )
        for pivot, *stats in summary.collect():
            pivot_stats[pivot] = stats
        self._line = lengths_to_offsets(
            np.maximum(pivot_stats[:, 0], 1).astype(np.int64)
        )
        self._rings = Rings(pivots, *pivot_stats[:, 1:].T)

    def key(self, vectors: DataFrame) -> DataFrame:
        """Add each vector's nearest ``pivot``, its ``distance`` to that pivot, and its ``norm``."""
        schema = "vec_id bigint, vector array<bigint>, pivot bigint, distance double, norm double"
        return vectors.mapInArrow(partial(_assign_pivots, self._pivots), schema)

    def shard(self) -> Column:
        """Compute a keyed vector's shard by hashing its id into its pivot's offset range."""
        start, end = self._stretch()
        return floor(
            (start + pmod(xxhash64("vec_id"), end - start)) / self._block_rows
        ).alias("shard")

    def further_visits(self, queries: DataFrame) -> DataFrame:
        """Return a row for each query and each additional shard that may contain a score of at least ``floor``."""
        schema = "query_id bigint, vector array<bigint>, floor bigint, shard bigint, pivots array<bigint>"
        probes = queries.select("query_id", "vector", "floor", "shard")
        routed = probes.mapInArrow(partial(_candidate_pivots, self._rings), schema)

        def get_pivot_shards(pivot: Column) -> Column:
            start, end = self._stretch(pivot)
            return sequence(
                floor(start / self._block_rows), floor((end - 1) / self._block_rows)
            )

        shards = array_except(
            flatten(transform("pivots", get_pivot_shards)), array("shard")
        )
        return routed.select(
            "query_id", "vector", "floor", explode(shards).alias("shard")
        )

    def search(self, probes: DataFrame, k: int) -> DataFrame:
        """Return the top ``k`` hits for each (query, shard) probe. Each shard is replicated once per query block."""
        block_counts = store(
            probes.groupBy("shard").agg(
                ceil(count("*") / self._block_rows).alias("blocks")
            )
        )
        queries = probes.join(block_counts, "shard").withColumn(
            "block", pmod(xxhash64(lit(1), "query_id"), "blocks")
        )
        vectors = self._keyed.select("*", self.shard()).join(
            block_counts.toDF("shard", "copies"), "shard"
        )
        replicas = vectors.withColumn(
            "block", explode(sequence(lit(0), col("copies") - 1))
        )
        cogrouped = replicas.groupBy("shard", "block").cogroup(
            queries.groupBy("shard", "block")
        )
        return cogrouped.applyInArrow(
            _make_shard_searcher(self._pivots, k), _HIT_SCHEMA
        )

    def _stretch(self, pivot: Column | None = None) -> tuple[Column, Column]:
        offsets = expr(f"array({', '.join(f'{offset}L' for offset in self._line)})")
        pivot_idx = (col("pivot") if pivot is None else pivot).cast("int")
        return offsets[pivot_idx], offsets[pivot_idx + 1]


def _rank_top_k(hits: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    components, offsets = unnest(vectors)
    matrix = np.zeros((len(vectors), dim), np.int64)
    matrix[np.arange(dim) < np.diff(offsets)[:, None]] = components
    return matrix


def _assign_pivots(
    pivots: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        vectors = _to_matrix(batch["vector"], pivots.shape[1])
        key_cols = [
            *nearest_pivots(vectors, pivots),
            np.linalg.norm(vectors.astype(float), axis=1),
        ]
        yield pa.record_batch(
            [*batch.columns, *key_cols],
            [*batch.schema.names, "pivot", "distance", "norm"],
        )


def _candidate_pivots(
    rings: Rings, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), _QUERY_BATCH_SIZE):
            queries = batch.slice(start, _QUERY_BATCH_SIZE)
            upper_bounds = rings.bounds(
                _to_matrix(queries["vector"], rings.pivots.shape[1])
            )
            is_candidate = upper_bounds >= queries["floor"].to_numpy()[:, None]
            yield queries.append_column(
                "pivots",
                nest(
                    np.nonzero(is_candidate)[1],
                    lengths_to_offsets(is_candidate.sum(axis=1)),
                ),
            )


def _make_shard_searcher(pivots: np.ndarray, k: int):
    def search_shard(shard: pa.Table, query_block: pa.Table) -> pa.Table:
        hits = [np.zeros((3, 0), np.int64)]
        if len(shard):
            shard, dim = shard.sort_by("vec_id"), pivots.shape[1]
            vec_id, pivot, distance = (
                shard[name].to_numpy() for name in ("vec_id", "pivot", "distance")
            )
            annuli = Annuli(_to_matrix(shard["vector"], dim), pivot, distance, pivots)
            for queries in query_block.to_batches(_QUERY_BATCH_SIZE):
                excluded_rows = (
                    pc.index_in(queries["query_id"], pa.array(vec_id))
                    .fill_null(-1)
                    .to_numpy()
                )
                rows, scores = annuli.top(
                    _to_matrix(queries["vector"], dim),
                    k,
                    queries["floor"].to_numpy(),
                    excluded_rows,
                )
                query_idx, hit_idx = np.nonzero(rows < len(shard))
                hits.append(
                    [
                        queries["query_id"].to_numpy()[query_idx],
                        vec_id[rows[query_idx, hit_idx]],
                        scores[query_idx, hit_idx],
                    ]
                )
        return pa.table(
            list(np.concatenate(hits, axis=1)), ["query_id", "vec_id", "score"]
        )

    return search_shard
