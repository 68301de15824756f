import math

import numpy as np
import pytest

from tests.llm.support import assert_matches_query, make_corpus
from tests.support import assert_rows_equal
from tollbook.llm.annuli import NO_SCORE, Annuli, choose_pivots, nearest_pivots
from tollbook.llm.search import nearest_embeddings, quantize, top_k_search
from tollbook.plain_sql import load_sql

EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<double>"


def make_clustered_vectors(rng, count, width=6):
    return rng.normal(size=(20, width))[rng.integers(20, size=count)] + rng.normal(
        scale=0.05, size=(count, width)
    )


def brute_force_top_k(rows, query_ids, k):
    vectors = {
        vec_id: [math.floor(1024 * x) for x in embedding] for vec_id, embedding in rows
    }
    for query_id in query_ids:
        costs = [
            (-sum(a * b for a, b in zip(vectors[query_id], vector)), vec_id)
            for vec_id, vector in vectors.items()
        ]
        top_k = sorted(cost for cost in costs if cost[1] != query_id)[:k]
        yield from (
            (query_id, rank, vec_id, -cost)
            for rank, (cost, vec_id) in enumerate(top_k, 1)
        )


@pytest.mark.parametrize("block_numbers", [2**20, 300])
def test_top_k_matches_brute_force_with_many_duplicate_vectors(spark, block_numbers):
    rng = np.random.default_rng(8)
    points = make_clustered_vectors(rng, 900) * rng.choice(
        [0.1, 1, 1, 3], size=(900, 1)
    )
    points[rng.random(900) < 1 / 3] = points[0]
    rows = list(enumerate(points.tolist()))
    vectors_df = quantize(make_corpus(spark, rows, EMBEDDINGS_SCHEMA))
    result_df = top_k_search(
        vectors_df, vectors_df.filter("vec_id % 5 = 0"), block_numbers=block_numbers
    )
    assert_rows_equal(result_df, brute_force_top_k(rows, range(0, 900, 5), 10))


def test_bounds_prune_most_comparisons_on_clustered_vectors():
    vectors = (
        1024 * make_clustered_vectors(np.random.default_rng(9), 20_000, width=32)
    ).astype(np.int64)
    pivots = choose_pivots(vectors, 100)
    index = Annuli(vectors, *nearest_pivots(vectors, pivots), pivots)
    row_indices, _ = index.top(vectors[:50], 10, np.full(50, NO_SCORE), np.full(50, -1))
    assert (
        row_indices == np.argsort(-vectors[:50] @ vectors.T, kind="stable")[:, :10]
    ).all()
    assert index.comparisons < 0.15 * 50 * len(vectors)


def test_handles_edge_case_rows(spark):
    valid_rows = [
        (0, [1.0, -0.0001]),
        (1, [0.0, 0.0]),
        (2, []),
        (3, [0.5]),
        (4, [1.0, 1.0, 1.0]),
        (-5, [1.0, -0.0001]),
    ]
    valid_rows += [(6, [2_000_000.001, 7.0]), (7, [2_000_000.003, -7.001])]
    invalid_rows = [
        (10, None),
        (11, [None, 1.0]),
        (12, [math.nan, 1.0]),
        (13, [-math.inf]),
        (14, [1e30]),
        (None, [1.0]),
    ]
    vectors_df = quantize(
        make_corpus(
            spark, valid_rows + invalid_rows + valid_rows[:1], EMBEDDINGS_SCHEMA
        )
    )
    assert_rows_equal(
        top_k_search(vectors_df, vectors_df),
        brute_force_top_k(valid_rows, dict(valid_rows), 10),
    )


@pytest.mark.parametrize("rows", [[], [(100, [1.0])], [(1, [1.0]), (2, [1.0])]])
def test_returns_no_rows_without_vectors_candidates_or_queries(spark, rows):
    vectors_df = quantize(make_corpus(spark, rows, EMBEDDINGS_SCHEMA))
    assert top_k_search(vectors_df, vectors_df.filter("vec_id % 100 = 0")).isEmpty()


def test_nearest_embeddings_matches_reference_sql(spark, large):
    assert_matches_query(
        nearest_embeddings(spark, large), large, load_sql("nearest_embeddings")
    )
