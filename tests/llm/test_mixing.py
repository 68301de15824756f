import random
import re
from collections import Counter

import numpy as np
import pytest

from tests.llm.support import make_corpus, random_words
from tests.support import assert_rows_equal, explain_plan
from tollbook.llm.mixing import (
    resample_documents,
    fit_rates,
    language_labels,
    mix_documents,
)
from tollbook.llm.tables import read_corpus

LABELLED_SCHEMA = "text string, domain string"


@pytest.fixture(scope="module")
def labelled(spark):
    rng = random.Random(13)
    examples = [
        (" ".join(random_words(rng, 200, 50, domain)), domain)
        for domain in ["code", "law", "news"] * 5
    ]
    return make_corpus(
        spark, [*examples, (None, "law"), ("unlabelled", None)], LABELLED_SCHEMA
    )


def domain_tokens(rows, weight_col):
    return {
        domain: sum(
            row[weight_col] * row.n_tokens * row.posteriors[domain] for row in rows
        )
        for domain in rows[0].posteriors
    }


def test_expected_and_sampled_token_counts_match_targets(spark, labelled):
    rng = random.Random(14)
    domain_pairs = (
        [("news", "news")] * 1500
        + [("law", "law")] * 400
        + [("code", "code")] * 300
        + [("code", "law")] * 200
    )
    texts = [
        " ".join(random_words(rng, 10, 50, first) + random_words(rng, 10, 50, second))
        for first, second in domain_pairs
    ]
    weights = {"code": 2, "law": 1, "news": 1}
    mix_df = mix_documents(
        make_corpus(spark, enumerate(texts)), labelled, weights, total_tokens=40_000
    )
    rows = mix_df.sort("doc_id").collect()
    targets = {"code": 20_000, "law": 10_000, "news": 10_000}
    assert domain_tokens(rows, "rate") == pytest.approx(targets, rel=0.002)
    assert domain_tokens(rows, "copies") == pytest.approx(targets, rel=0.1)
    assert all(row.rate >= 0 and abs(row.copies - row.rate) < 1 for row in rows)
    assert [row.domain for row in rows[:2200]] == [
        first for first, _ in domain_pairs[:2200]
    ]
    assert all(0.3 < row.posteriors["code"] < 0.7 for row in rows[2200:])


@pytest.mark.parametrize("targets", [[700.0, 300.0], [1000.0, 0.0]])
def test_rates_reach_bounded_least_squares_optimum(spark, targets):
    tokens = np.array([200, 300, 500])
    posteriors = np.array([[0.9, 0.1], [0.5, 0.5], [0.1, 0.9]])
    memberships_df = make_corpus(
        spark,
        zip(tokens.tolist(), posteriors.tolist()),
        "n_tokens bigint, posterior array<double>",
    )
    rates = np.array(
        [
            row.rate
            for row in fit_rates(memberships_df, targets, 3, tolerance=1e-3)
            .sort("n_tokens")
            .collect()
        ]
    )

    def loss(rates):
        return (
            (rates * tokens @ posteriors - targets) ** 2 / (tokens @ posteriors)
        ).sum(axis=-1)

    grid = np.stack(np.meshgrid(*[np.linspace(0, 3, 61)] * 3), axis=-1)
    assert (
        0 <= rates.min()
        and rates.max() <= 3
        and loss(rates) <= 1.001 * loss(grid).min() + 0.1
    )


def test_predicts_language_of_held_out_documents_without_python_udfs(spark, realistic):
    documents_df = read_corpus(spark, realistic, "documents")
    mix_df = mix_documents(
        documents_df,
        language_labels(documents_df.where("doc_id % 2 = 0")),
        max_labelled=300,
    )
    held_out_df = mix_df.join(documents_df.where("doc_id % 2 = 1"), "doc_id")
    assert held_out_df.selectExpr("avg(int(domain = lang))").first()[0] > 0.93
    assert not re.search("Python|Arrow|Pandas", explain_plan(mix_df))
    rows = mix_df.selectExpr("*", "1 AS once").collect()
    before = domain_tokens(rows, "once")
    after = domain_tokens(rows, "rate")
    assert after["en"] / after["es"] == pytest.approx(
        (before["en"] / before["es"]) ** 0.5, rel=0.01
    )


def test_handles_edge_case_rows(spark, labelled):
    rows = [
        (1, "law1 law2"),
        (1, "law1 law2"),
        (2, None),
        (3, " "),
        (None, "law3"),
        (4, "news1 " * 200_000),
    ]
    documents_df = make_corpus(spark, rows)
    mix_df = mix_documents(documents_df, labelled, {"law": 1}, max_rate=2)
    expected = [(1, 4, 2), (2, 0, 0), (3, 0, 0), (None, 1, 2), (4, 200_000, 0)]
    assert_rows_equal(mix_df.select("doc_id", "n_tokens", "copies"), expected)
    sampled_df = resample_documents(documents_df, mix_df).select(
        "doc_id", "domain", "copy", "copies"
    )
    assert Counter(sampled_df.collect()) == Counter(
        (doc_id, "law", n, "in the way") for doc_id in (1, 1, None) for n in (1, 2)
    )


def test_handles_empty_tables(spark, labelled):
    assert mix_documents(make_corpus(spark, []), labelled).isEmpty()
    assert mix_documents(
        make_corpus(spark, [(1, "a b")]), labelled.limit(0)
    ).collect() == [(1, 2, None, {}, 1.0, 1)]


def test_rejects_target_for_unknown_domain(spark, labelled):
    with pytest.raises(ValueError, match="poetry"):
        mix_documents(make_corpus(spark, [(1, "a b")]), labelled, {"poetry": 1})
