"""Hashed feature extraction for the quality classifier's content and metadata views."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, floor, lit, log2, pmod, xxhash64
from pyspark.sql.types import NumericType

from tollbook.llm.arrays import parent_indices, run_offsets, segment_sums
from tollbook.llm.logistic import NUM_FEATURES
from tollbook.llm.words import TokenizedTexts

# Uppercase letters, digits, punctuation, symbols and newlines.
_CHARACTER_CLASSES = (
    bytes(range(65, 91)),
    b"0123456789",
    b".,?;:",
    b"!#$%&*+/<=>@[\\]^_`{|}~",
    b"\n",
)
# A style ratio activates one feature for each bin edge it reaches. The first is always active and acts as a bias.
_STYLE_BIN_EDGES = np.array(
    [0, 0.005, 0.01, 0.02, 0.04, 0.06, 0.08, 0.1, 0.15, 0.2, 0.3, 0.4, 0.5, 0.6, 0.8]
)
_STYLE_FEATURES = 256


def content_view(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct word and style feature indices as a flat array with per-text offsets."""
    words = TokenizedTexts.alphanumeric(texts)
    hashes = words.hashes()
    buckets = (hashes % np.uint64(NUM_FEATURES - _STYLE_FEATURES)).view(
        np.int64
    ) + _STYLE_FEATURES
    # Each key packs the text index into the high 32 bits and the feature index into the low 32 bits.
    keys = np.sort(parent_indices(words.offsets) << 32 | buckets)
    key_offsets = run_offsets(keys)
    unique_keys = keys[key_offsets[:-1]]

    ratios = _style_ratios(
        texts, words, hashes, unique_keys >> 32, np.diff(key_offsets)
    )
    text_idx, bin_idx = np.nonzero(
        (ratios[:, :, None] >= _STYLE_BIN_EDGES).reshape(len(texts), -1)
    )
    keys = np.sort(
        np.concatenate([unique_keys, text_idx << 32 | bin_idx]), kind="stable"
    )
    return keys.astype(np.int32), np.searchsorted(keys, np.arange(len(texts) + 1) << 32)


def metadata_view(documents: DataFrame, columns: Sequence[str]) -> Column:
    """Build hashed features for each column and each pairwise feature cross. Numeric values are binned by log2."""

    def hash_column(name: str) -> Column:
        is_numeric = isinstance(documents.schema[name].dataType, NumericType)
        value = (
            floor(log2(F.abs(col(name).cast("double")) + 1))
            if is_numeric
            else col(name)
        )
        return xxhash64(lit(name), value)

    hashes = [hash_column(name) for name in columns]
    keys = [lit(0), *hashes, *(xxhash64(*pair) for pair in combinations(hashes, 2))]
    return array(*(pmod(key, lit(NUM_FEATURES)).cast("int") for key in keys))


def _style_ratios(
    texts: pa.Array,
    words: TokenizedTexts,
    hashes: np.ndarray,
    text_idx: np.ndarray,
    term_counts: np.ndarray,
) -> np.ndarray:
    """Return a row of style ratios per text.

    ``text_idx`` and ``term_counts`` have one entry per distinct word in each text.
    """
    text_bytes = texts.fill_null("").cast(pa.binary()).to_pylist()
    n_bytes = np.maximum([len(data) for data in text_bytes], 1)
    stripped = [
        data.translate(None, b" abcdefghijklmnopqrstuvwxyz") for data in text_bytes
    ]
    class_counts = [
        [len(data) - len(data.translate(None, chars)) for data in stripped]
        for chars in _CHARACTER_CLASSES
    ]

    n_words = np.maximum(words.counts, 1)
    repeats_previous = np.append(np.append(False, hashes[1:] == hashes[:-1]), False)
    repeats_previous[words.offsets] = False
    max_term_count = np.ones(len(text_bytes), np.int64)
    np.maximum.at(max_term_count, text_idx, term_counts)
    return np.column_stack(
        [
            *(np.array(counts) / n_bytes for counts in class_counts),
            words.counts / n_bytes,
            segment_sums(repeats_previous, words.offsets) / n_words,
            (max_term_count - 1) / n_words,
            1
            - np.log1p(np.bincount(text_idx, minlength=len(text_bytes)))
            / np.log1p(n_words),
        ]
    )
