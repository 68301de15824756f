"""License detection using a positional index of the rarest words in each license template.

The first pass computes the document frequency of each template word. The second looks up each document's rare
license words in the index. Each posting gives a candidate start position for a template, which is verified by
checking the remaining words at their relative positions and matching the key phrases exactly. Neither pass
shuffles the documents; the only shuffled data is one count per word per task.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    lit,
    size,
    sort_array,
)

from tollbook.llm.arrays import (
    find_matching_indices,
    nest,
    lengths_to_offsets,
    run_offsets,
    slice_batches_by_bytes,
)
from tollbook.llm.license_templates import TEMPLATES, Template
from tollbook.llm.tables import read_corpus, select_texts
from tollbook.llm.words import TokenizedTexts

# Allow one position of tolerance in word alignment per this many template words.
_WORDS_PER_SLACK = 8
_MATCH_FIELDS = {
    "label": "string",
    "base": "boolean",
    "start": "bigint",
    "score": "double",
}


def match_licenses(
    documents: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    min_score: float = 0.75,
) -> DataFrame:
    """Return ``(doc_id, n_words, matches)`` per row, with ``(label, base, start, score)`` matches sorted by start.

    Words are runs of letters, digits and non-ASCII characters, ASCII-lowercased and indexed from 0. ``score`` is
    the fraction of template words found at their expected positions, weighted by inverse document frequency. Null
    text is treated as empty. Each row is scanned separately, even if its ``doc_id`` is duplicated or null.
    """
    texts = select_texts(documents)
    vocabulary = pc.unique(
        TokenizedTexts.alphanumeric(
            pa.array([template.text for template in templates], pa.string())
        ).flat
    )
    idf = _idf_weights(texts, vocabulary)
    patterns = [_Pattern.of(template, vocabulary, idf) for template in templates]
    match_schema = ", ".join(
        f"{name}: {data_type}" for name, data_type in _MATCH_FIELDS.items()
    )
    schema = f"doc_id bigint, n_words bigint, matches array<struct<{match_schema}>>"
    return texts.mapInArrow(partial(_scan, vocabulary, patterns, min_score), schema)


def summarize_licenses(matches_df: DataFrame) -> DataFrame:
    """Return one summary row for each row of :func:`match_licenses`.

    ``n_base`` counts occurrences of license family base names; ``first_word`` and ``last_word`` are their minimum
    and maximum start positions, or null. ``base_labels`` lists those families and ``labels`` lists all matched
    licenses, both comma-separated and empty if there are none. ``score`` is the highest match score, or 0.
    """
    matches = col("matches")
    base_matches = F.filter(matches, lambda match: match["base"])
    return matches_df.select(
        "doc_id",
        "n_words",
        size(base_matches).cast("bigint").alias("n_base"),
        array_min(base_matches["start"]).alias("first_word"),
        array_max(base_matches["start"]).alias("last_word"),
        array_join(sort_array(array_distinct(base_matches["label"])), ",").alias(
            "base_labels"
        ),
        array_join(sort_array(array_distinct(matches["label"])), ",").alias("labels"),
        coalesce(array_max(matches["score"]), lit(0.0)).alias("score"),
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses named or quoted in each document."""
    return summarize_licenses(match_licenses(read_corpus(spark, data_dir, "documents")))


class _Postings:
    """Positional index of the template words in a batch of texts."""

    def __init__(self, texts: pa.Array, vocabulary: pa.Array):
        self.words = TokenizedTexts.alphanumeric(texts)
        word_ids = pc.index_in(self.words.flat, vocabulary).fill_null(-1).to_numpy()
        self.place = np.flatnonzero(word_ids >= 0)
        self.word = word_ids[self.place].astype(np.int64)
        self.text = np.searchsorted(self.words.offsets, self.place, "right") - 1
        self._stride = len(word_ids) + 1
        self._keys = np.sort(self.word * self._stride + self.place)

    def has(
        self, word_id: int, text_idx: np.ndarray, positions: np.ndarray, slack: int = 0
    ) -> np.ndarray:
        """Return whether each text contains ``word_id`` within ``slack`` words of the corresponding position."""
        start = self.words.offsets[text_idx]
        end = self.words.offsets[text_idx + 1]
        low, high = (
            word_id * self._stride + np.clip(bound, start, end)
            for bound in (positions - slack, positions + slack + 1)
        )
        return np.searchsorted(self._keys, low) < np.searchsorted(self._keys, high)


@dataclass(frozen=True)
class _Pattern:
    """A template compiled to word IDs, their IDF weights, and the position ranges of its key phrases."""

    template: Template
    words: list[int]
    weights: np.ndarray
    phrases: list[range]
    slack: int

    @classmethod
    def of(cls, template: Template, vocabulary: pa.Array, idf: np.ndarray) -> _Pattern:
        def encode(text: str) -> list[int]:
            return pc.index_in(
                TokenizedTexts.alphanumeric(pa.array([text])).flat, vocabulary
            ).to_pylist()

        word_ids, phrases = encode(template.text), []
        for phrase in map(encode, template.key_phrases or [template.text]):
            start = next(
                (
                    i
                    for i in range(len(word_ids))
                    if phrase and word_ids[i : i + len(phrase)] == phrase
                ),
                None,
            )
            if start is None:
                raise ValueError(
                    f"A key phrase of {template.label} is empty or not in its text."
                )
            phrases.append(range(start, start + len(phrase)))
        slack = len(word_ids) // _WORDS_PER_SLACK if template.key_phrases else 0
        return cls(template, word_ids, idf[word_ids], phrases, slack)

    def anchors(self, min_score: float) -> np.ndarray:
        """Return the positions of the rarest words, taking enough that every match must contain at least one."""
        order = np.argsort(-self.weights, kind="stable")
        max_missing_weight = (
            (1 - min_score) * self.weights.sum() + 1e-9
            if self.template.key_phrases
            else 0
        )
        return order[
            : np.searchsorted(
                np.cumsum(self.weights[order]), max_missing_weight, "right"
            )
            + 1
        ]

    def scores(
        self, postings: _Postings, text_idx: np.ndarray, starts: np.ndarray
    ) -> np.ndarray:
        """Score this pattern at each candidate start position, returning -1 where a key phrase is missing."""
        missing_weight = np.zeros(len(text_idx))
        for i, (word_id, weight) in enumerate(zip(self.words, self.weights)):
            missing_weight += weight * ~postings.has(
                word_id, text_idx, starts + i, self.slack
            )

        def matches_phrase(phrase: range, shift: int) -> np.ndarray:
            return np.all(
                [
                    postings.has(self.words[i], text_idx, starts + i + shift)
                    for i in phrase
                ],
                axis=0,
            )

        shifts = range(-self.slack, self.slack + 1)
        has_key_phrases = np.all(
            [
                np.any([matches_phrase(phrase, shift) for shift in shifts], axis=0)
                for phrase in self.phrases
            ],
            axis=0,
        )
        return np.where(has_key_phrases, 1 - missing_weight / self.weights.sum(), -1)


def _idf_weights(texts: DataFrame, vocabulary: pa.Array) -> np.ndarray:
    vocab_size = len(vocabulary)

    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        """Yield each word's document frequency, with the total document count as the last entry."""
        doc_freqs = np.zeros(vocab_size + 1, np.int64)
        for batch in slice_batches_by_bytes(batches):
            postings = _Postings(batch["text"], vocabulary)
            np.add.at(
                doc_freqs,
                np.unique(postings.word * len(batch) + postings.text) // len(batch),
                1,
            )
            doc_freqs[vocab_size] += len(batch)
        yield pa.record_batch({"word": np.arange(vocab_size + 1), "holders": doc_freqs})

    counts = (
        texts.mapInArrow(count_doc_frequencies, "word bigint, holders bigint")
        .groupBy("word")
        .sum("holders")
    )
    doc_freqs = np.zeros(vocab_size + 1)
    for word_id, count in counts.collect():
        doc_freqs[word_id] = count
    return 1 + np.log((doc_freqs[vocab_size] + 1) / (doc_freqs[:vocab_size] + 1))


def _scan(
    vocabulary: pa.Array,
    patterns: list[_Pattern],
    min_score: float,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    entries = [
        (pattern.words[pos], i, pos)
        for i, pattern in enumerate(patterns)
        for pos in pattern.anchors(min_score)
    ]
    anchor_index = np.array(sorted(entries), np.int64).reshape(-1, 3).T
    labels = pa.array([pattern.template.label for pattern in patterns], pa.string())
    is_base = pa.array([pattern.template.base for pattern in patterns], pa.bool_())
    for batch in slice_batches_by_bytes(batches):
        postings = _Postings(batch["text"], vocabulary)
        pattern_idx, text_idx, batch_starts, scores = _find_matches(
            postings, anchor_index, patterns, min_score
        )
        starts = np.maximum(batch_starts - postings.words.offsets[text_idx], 0)
        matches = pa.StructArray.from_arrays(
            [labels.take(pattern_idx), is_base.take(pattern_idx), starts, scores],
            list(_MATCH_FIELDS),
        )
        matches_by_text = nest(
            matches.take(np.lexsort((starts, text_idx))),
            lengths_to_offsets(np.bincount(text_idx, minlength=len(batch))),
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_words": postings.words.counts,
                "matches": matches_by_text,
            }
        )


def _find_matches(
    postings: _Postings,
    anchor_index: np.ndarray,
    patterns: list[_Pattern],
    min_score: float,
) -> tuple[np.ndarray, ...]:
    """Return the pattern index, text index, start position within the batch and score of each match.

    The rows of ``anchor_index`` hold the anchors' word IDs, pattern indices and positions within the pattern.
    """
    posting_idx, entry_idx = find_matching_indices(anchor_index[0], postings.word)
    candidates = np.stack(
        [
            anchor_index[1, entry_idx],
            postings.text[posting_idx],
            postings.place[posting_idx] - anchor_index[2, entry_idx],
        ]
    )
    pattern_idx, text_idx, starts = np.unique(candidates, axis=1)
    scores, slack = np.zeros(len(pattern_idx)), np.zeros(len(pattern_idx), np.int64)
    for run_start, run_end in pairwise(run_offsets(pattern_idx)):
        pattern = patterns[pattern_idx[run_start]]
        run = slice(run_start, run_end)
        scores[run], slack[run] = (
            pattern.scores(postings, text_idx[run], starts[run]),
            pattern.slack,
        )
    pattern_idx, text_idx, starts, slack, scores = (
        column[scores >= min_score]
        for column in (pattern_idx, text_idx, starts, slack, scores)
    )
    # Anchors in an edited passage give slightly different start positions; keep only the highest-scoring one.
    is_group_start = np.ones(len(pattern_idx), bool)
    is_group_start[1:] = (
        (np.diff(pattern_idx) != 0)
        | (np.diff(text_idx) != 0)
        | (np.diff(starts) > slack[1:])
    )
    best_idx = np.lexsort((-scores, np.cumsum(is_group_start)))[is_group_start]
    return pattern_idx[best_idx], text_idx[best_idx], starts[best_idx], scores[best_idx]
