import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import make_corpus, apply_random_edits, random_words, split_words
from tests.support import assert_rows_equal, read_table_rows
from tollbook.llm.minhash import (
    SimilarityConfig,
    shingle_sets,
    compute_signatures,
    prune_candidate_pairs,
)
from tollbook.llm.near_duplicates import find_near_duplicates, minhash_dedup
from tollbook.operators import joins


def brute_force_near_duplicates(rows):
    shingles_by_doc = {}
    inverted_index = defaultdict(list)
    for doc_id, text in sorted(dict(rows).items()):
        words = [word.encode().lower() for word in split_words(text)]
        shingles_by_doc[doc_id] = {
            tuple(words[start : start + 5])
            for start in range(max(len(words) - 4, 1))
            if words
        }
        for shingle in shingles_by_doc[doc_id]:
            inverted_index[shingle].append(doc_id)
    clusters = {doc_id: {doc_id} for doc_id in shingles_by_doc}
    for (a, b), overlap in Counter(
        pair for ids in inverted_index.values() for pair in combinations(ids, 2)
    ).items():
        if (
            100 * overlap
            >= 75 * (len(shingles_by_doc[a]) + len(shingles_by_doc[b]) - overlap)
            and clusters[a] is not clusters[b]
        ):
            merged = clusters[a] | clusters[b]
            clusters.update(dict.fromkeys(merged, merged))
    return [
        (
            doc_id,
            len(shingles_by_doc[doc_id]),
            min(clusters[doc_id]),
            doc_id == min(clusters[doc_id]),
        )
        for doc_id, _ in rows
    ]


@pytest.mark.parametrize("hot_keys", [4096, 8])
def test_large_clusters_chains_and_edge_cases_match_brute_force(
    spark, monkeypatch, hot_keys
):
    monkeypatch.setattr(joins, "_HOT_KEYS", hot_keys)
    rng = random.Random(3)
    base = random_words(rng, 150)
    passage = random_words(rng, 90)
    chain_words = random_words(rng, 500)
    long_doc = random_words(rng, 40_000)
    texts = [apply_random_edits(rng, base, rng.randint(1, 6)) for _ in range(150)] + [
        base
    ] * 40
    texts += [passage + random_words(rng, rng.randint(5, 60)) for _ in range(80)]
    texts += [chain_words[start : start + 100] for start in range(0, 400, 10)]
    texts += [
        long_doc,
        apply_random_edits(rng, long_doc, 500),
        apply_random_edits(rng, long_doc, 3000),
    ]
    rows = list(zip(rng.sample(range(-1000, 1000), len(texts)), map(" ".join, texts)))
    # A Jaccard similarity of 3/4 is exactly at the threshold; 2/3 is below it.
    rows += enumerate(
        ["a b c d e f g", "a b c d e f g h", "k l m n o p", "k l m n o p q"], 2000
    )
    rows += enumerate(
        [None, None, "", " \n", "Two Words", "two\twords ", "two", "É", "é"], 3000
    )
    rows += rows[:3]

    result_df = find_near_duplicates(
        make_corpus(spark, [*rows, (None, "two")]), tile_side=16
    )
    assert_rows_equal(
        result_df, [*brute_force_near_duplicates(rows), (None, 1, None, True)]
    )


def test_duplicate_ids_are_clustered_by_longest_text(spark):
    rows = [(1, "a b c d e f g"), (2, "a b c d e f g h"), (2, "short"), (3, "short")]
    assert_rows_equal(
        find_near_duplicates(make_corpus(spark, rows)).drop("kept"),
        [(1, 3, 1), (2, 4, 1), (2, 1, 1), (3, 1, 3)],
    )


def test_handles_empty_corpus(spark):
    assert find_near_duplicates(make_corpus(spark, [])).isEmpty()


def test_minhash_dedup_matches_brute_force(spark, realistic):
    rows = [
        (row["doc_id"], row["text"]) for row in read_table_rows(realistic, "documents")
    ]
    assert_rows_equal(
        minhash_dedup(spark, realistic), brute_force_near_duplicates(rows)
    )


@pytest.mark.parametrize("own_words, least, most", [(15, 0.95, 1), (90, 0, 0)])
def test_pruning_keeps_pairs_at_threshold_and_drops_dissimilar_pairs(
    own_words, least, most
):
    rng = random.Random(4)
    config = SimilarityConfig(miss_probability=0.1)
    shared_prefixes = [random_words(rng, 94) for _ in range(400)]
    texts = [
        " ".join(words + random_words(rng, own_words)) for words in shared_prefixes * 2
    ]
    signatures = compute_signatures(shingle_sets(pa.array(texts), 5), config.bands)
    retained_pairs = prune_candidate_pairs(
        signatures, np.arange(800).reshape(2, 400), config.pruning_schedule()
    )
    assert least <= retained_pairs.shape[1] / 400 <= most


def test_rejects_threshold_too_low_for_band_count():
    with pytest.raises(ValueError, match="bands"):
        SimilarityConfig(threshold=0.3)
