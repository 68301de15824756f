"""Shingling, MinHash signatures, and a sequential Bayesian test for pruning candidate pairs.

The test follows Satuluri and Parthasarathy, "Bayesian Locality Sensitive Hashing for Fast Similarity Search"
(2012), using the pruning-only variant in which the remaining pairs are verified by an exact comparison.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate, pairwise
from math import comb

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tollbook.llm.arrays import (
    lengths_to_offsets,
    parent_indices,
    run_offsets,
    splitmix64,
)
from tollbook.llm.words import RollingHash, TokenizedTexts

# Use four 16-bit hashes per band so that each band packs into one 64-bit integer.
HASHES_PER_BAND = 4
_HASHES_PER_STEP = 32
_SHINGLES_PER_BLOCK = 512


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity and recall settings for near-duplicate detection.

    Attributes:
        threshold: Minimum Jaccard similarity between the shingle sets of two near-duplicate texts.
        shingle_words: Number of words per shingle.
        miss_probability: Maximum false negative probability for a pair exactly at the threshold, split evenly
            between banding and pruning. More similar pairs are much less likely to be missed.
        bands: Number of LSH bands per signature.
    """

    threshold: float = 0.75
    shingle_words: int = 5
    miss_probability: float = 1e-6
    bands: int = 64

    def __post_init__(self):
        if not 0 < self.threshold < 1:
            raise ValueError("The threshold must lie between 0 and 1.")
        if self.least_shared_bands() < 1:
            raise ValueError(
                f"{self.bands} bands cannot keep the miss probability at this threshold; use more."
            )

    def least_shared_bands(self) -> int:
        """Return the minimum number of bands a candidate pair must share, given the allowed miss probability."""
        return _binomial_quantile(
            self.bands, self.threshold**HASHES_PER_BAND, self.miss_probability / 2
        )

    def pruning_schedule(self) -> list[tuple[int, int]]:
        """Return the cumulative number of hashes compared and the minimum matches required at each test step.

        After m matches in n hashes, a uniform prior on the similarity gives the posterior Beta(m + 1, n - m + 1),
        whose mass above the threshold t is P(Binomial(n + 1, t) <= m). A pair is pruned when that mass falls below
        a bound. The probability of pruning a true pair at a step is at most 1 / (1 - t) times the bound, which
        determines how the bound is set.
        """
        total_hashes = self.bands * HASHES_PER_BAND
        steps = [*range(_HASHES_PER_STEP, total_hashes, _HASHES_PER_STEP), total_hashes]
        bound = self.miss_probability / 2 / len(steps) * (1 - self.threshold)
        return [
            (n_hashes, _binomial_quantile(n_hashes + 1, self.threshold, bound))
            for n_hashes in steps
        ]

    def ratio(self) -> tuple[int, int]:
        """Return the threshold as ``(numerator, denominator)`` to avoid rounding errors in comparisons."""
        return Fraction(self.threshold).limit_denominator(10**6).as_integer_ratio()


def shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes.

    A text with fewer than ``shingle_words`` words produces one shingle; an empty text produces none.
    """
    words = TokenizedTexts.between_spaces(pc.ascii_lower(texts))
    widths = np.clip(words.counts, 1, shingle_words)
    offsets = lengths_to_offsets(words.counts - widths + 1)
    text_idx = parent_indices(offsets)
    starts = np.arange(offsets[-1]) + (words.offsets - offsets)[text_idx]
    shingles = splitmix64(RollingHash(words.hashes()).of(starts, widths[text_idx]))
    sorted_shingles = (np.sort(shingles[start:end]) for start, end in pairwise(offsets))
    return [hashes[run_offsets(hashes)[:-1]] for hashes in sorted_shingles]


def compute_signatures(sets: list[np.ndarray], bands: int) -> np.ndarray:
    """Compute each shingle set's MinHash signature as a row of ``bands`` 64-bit integers."""
    multipliers = splitmix64(np.arange(bands * HASHES_PER_BAND)).astype(np.uint32)[
        :, None
    ] | np.uint32(1)
    min_hashes = np.full(
        (len(sets), len(multipliers)), np.iinfo(np.uint32).max, np.uint32
    )
    for row, shingles in zip(min_hashes, sets):
        # Multiplying by an odd number permutes the odd 32-bit integers.
        values = shingles.astype(np.uint32) | np.uint32(1)
        for start in range(0, len(values), _SHINGLES_PER_BLOCK):
            np.minimum(
                row,
                (multipliers * values[start : start + _SHINGLES_PER_BLOCK]).min(axis=1),
                out=row,
            )
    return (min_hashes >> 1).astype(np.uint16).view(np.int64)


def prune_candidate_pairs(
    signatures: np.ndarray, pairs: np.ndarray, schedule: list[tuple[int, int]]
) -> np.ndarray:
    """Return the columns of ``pairs`` (two row indices into ``signatures`` each) that pass every pruning step."""
    hashes = signatures.view(np.uint16)
    match_counts = np.zeros(pairs.shape[1], np.int64)
    n_compared = 0
    for n_hashes, min_matches in schedule:
        step_hashes = hashes[:, n_compared:n_hashes]
        match_counts += np.count_nonzero(
            step_hashes[pairs[0]] == step_hashes[pairs[1]], axis=1
        )
        keep_mask = match_counts >= min_matches
        pairs = pairs[:, keep_mask]
        match_counts = match_counts[keep_mask]
        n_compared = n_hashes
        if not len(match_counts):
            break
    return pairs


def _binomial_quantile(trials: int, success_prob: float, tail_prob: float) -> int:
    """Return the largest k such that the probability of fewer than k successes is below ``tail_prob``."""
    pmf = (
        comb(trials, k) * success_prob**k * (1 - success_prob) ** (trials - k)
        for k in range(trials + 1)
    )
    return sum(cdf < tail_prob for cdf in accumulate(pmf))
