"""A pivot-distance vector index: pivot selection, rings around each pivot, and per-ring upper bounds on scores.

Based on Jagadish et al., "iDistance" (2005), with the bounds adapted from distances to inner products.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from tollbook.llm.arrays import parent_indices, run_offsets

NO_SCORE = np.iinfo(np.int64).min

_ANNULUS_ROWS = 256
_LLOYD_STEPS = 4


@dataclass(frozen=True)
class Rings:
    """Groups of vectors at a distance of ``inner`` to ``outer`` from a pivot, with L2 norms of at most ``norm``."""

    pivots: np.ndarray
    inner: np.ndarray
    outer: np.ndarray
    norm: np.ndarray

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """For each query and ring, return an upper bound on the query's inner product with any vector in the ring."""
        queries = queries.astype(float)
        query_norms = np.linalg.norm(queries, axis=1)[:, None]
        pivot_distances = pairwise_distances(queries, self.pivots)
        # Lower bound on the distance from the query to any vector in the ring, by the triangle inequality.
        min_distance = np.maximum(
            np.maximum(pivot_distances - self.outer, self.inner - pivot_distances), 0
        )
        distance_bound = (query_norms**2 + self.norm**2 - min_distance**2) / 2
        pivot_bound = queries @ self.pivots.T + query_norms * self.outer
        tolerance = (
            1e-6 * (query_norms + self.norm + np.linalg.norm(self.pivots, axis=1)) ** 2
        )
        return (
            np.minimum(np.minimum(distance_bound, pivot_bound), query_norms * self.norm)
            + tolerance
        )


class Annuli:
    """An exact search index of integer vectors, sorted by pivot and distance and partitioned into thin rings."""

    def __init__(
        self,
        vectors: np.ndarray,
        pivot_ids: np.ndarray,
        distances: np.ndarray,
        pivots: np.ndarray,
    ):
        order = np.lexsort((distances, pivot_ids))
        pivot_offsets = run_offsets(pivot_ids[order])
        ring_starts = np.flatnonzero(
            (np.arange(len(order)) - pivot_offsets[parent_indices(pivot_offsets)])
            % _ANNULUS_ROWS
            == 0
        )
        norms = np.linalg.norm(vectors.astype(float), axis=1)
        outer_radii, max_norms = (
            np.maximum.reduceat(values[order], ring_starts)
            for values in (distances, norms)
        )
        self._rings = Rings(
            pivots[pivot_ids[order[ring_starts]]],
            distances[order[ring_starts]],
            outer_radii,
            max_norms,
        )
        self._members = np.split(order, ring_starts[1:])
        self._vectors = vectors
        self.comparisons = 0

    def top(
        self, queries: np.ndarray, k: int, min_scores: np.ndarray, self_rows: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the row indices and scores of each query's top ``k`` vectors, breaking ties by lowest row index.

        Scores below ``min_scores`` and self-matches (``self_rows``) are excluded. Missing results are padded with
        the number of vectors as the row index. Each query scans rings by descending upper bound, doubling the
        number scanned in each round, and stops at the first ring whose bound is below its k-th score.
        """
        rows = np.full((len(queries), k), len(self._vectors))
        scores = np.repeat(min_scores[:, None], k, axis=1)
        bounds = self._rings.bounds(queries)
        ranked_rings = np.argsort(-bounds, axis=1)
        for round_index in range(len(self._members).bit_length()):
            candidate_rings = ranked_rings[
                :, 2**round_index - 1 : 2 ** (round_index + 1) - 1
            ]
            query_ids, positions = np.nonzero(
                np.take_along_axis(bounds, candidate_rings, axis=1) >= scores[:, -1:]
            )
            order = np.argsort(candidate_rings[query_ids, positions])
            query_ids, ring_ids = (
                query_ids[order],
                candidate_rings[query_ids, positions][order],
            )
            for start, end in pairwise(run_offsets(ring_ids)):
                active_queries = query_ids[start:end]
                members = self._members[ring_ids[start]]
                products = _inner_products(
                    queries[active_queries], self._vectors[members]
                )
                self.comparisons += products.size
                is_self_match = members == self_rows[active_queries, None]
                products[is_self_match] = NO_SCORE
                has_candidate = (products >= scores[active_queries, -1:]).any(axis=1)
                active_queries = active_queries[has_candidate]
                all_scores = np.hstack(
                    [scores[active_queries], products[has_candidate]]
                )
                all_rows = np.hstack(
                    [
                        rows[active_queries],
                        np.where(
                            is_self_match[has_candidate], len(self._vectors), members
                        ),
                    ]
                )
                top_indices = np.lexsort((all_rows, ~all_scores))[:, :k]
                scores[active_queries], rows[active_queries] = (
                    np.take_along_axis(values, top_indices, 1)
                    for values in (all_scores, all_rows)
                )
        return rows, scores


def choose_pivots(sample: np.ndarray, max_pivots: int) -> np.ndarray:
    """Compute up to ``max_pivots`` distinct centroids with a few k-means iterations. The sample must be shuffled."""
    sample = sample.astype(float)
    pivots = sample[:max_pivots]
    for _ in range(_LLOYD_STEPS):
        pivot_ids = nearest_pivots(sample, pivots)[0]
        order = np.argsort(pivot_ids, kind="stable")
        offsets = run_offsets(pivot_ids[order])
        pivots = (
            np.add.reduceat(sample[order], offsets[:-1]) / np.diff(offsets)[:, None]
        )
    return pivots


def nearest_pivots(
    vectors: np.ndarray, pivots: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each vector's nearest pivot and the distance to it."""
    blocks = np.array_split(
        vectors.astype(float), 1 + len(vectors) * len(pivots) // 2**20
    )
    pivot_ids = np.concatenate(
        [pairwise_distances(block, pivots).argmin(axis=1) for block in blocks]
    )
    return pivot_ids, np.linalg.norm(vectors - pivots[pivot_ids], axis=1)


def pairwise_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    squared_distances = (
        (left**2).sum(axis=1)[:, None] - 2 * left @ right.T + (right**2).sum(axis=1)
    )
    return np.sqrt(np.maximum(squared_distances, 0))


def _inner_products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Compute exact inner products, using the much faster float64 matmul when no partial sum can lose precision."""
    max_partial_sum = (
        float(np.abs(queries).max(initial=0))
        * float(np.abs(vectors).max(initial=0))
        * queries.shape[1]
    )
    if max_partial_sum < 2**53:
        return (queries.astype(float) @ vectors.astype(float).T).astype(np.int64)
    return queries @ vectors.T
