import random

import pytest

from tests.llm.support import make_corpus, random_words
from tollbook.llm.quality import CoTrainingConfig, co_train
from tollbook.llm.tables import read_corpus

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
LABELS_SCHEMA = "doc_id bigint, quality int, toxic int"


def test_accuracy_on_held_out_labels(spark, large):
    documents_df, labels_df = (
        read_corpus(spark, large, name) for name in ("documents", "labels")
    )
    scores_df = co_train(documents_df, labels_df.filter("doc_id % 2 = 0")).score(
        documents_df
    )
    metrics_df = scores_df.join(
        labels_df.filter("doc_id % 2 = 1"), "doc_id"
    ).selectExpr(
        "avg(int((quality_score >= 0.5) = (quality = 1)))",
        "avg(int((toxic_score > 0.5) = (toxic = 1)))",
        "avg(int(keep)) FILTER (WHERE quality = 1 AND toxic = 0)",
        "1 - avg(pow(quality_score - quality, 2))",
        "avg(int(NOT keep)) FILTER (WHERE quality = 0 OR toxic = 1)",
    )
    *accuracies, rejection_rate = metrics_df.first()
    assert min(accuracies) > 0.97
    # Two thousand labels do not cover every rare toxic word, so some toxic documents still pass the filter.
    assert rejection_rate > 0.9


def test_co_training_uses_metadata_to_learn_words_missing_from_labelled_data(spark):
    rng, rows, labels = random.Random(5), [], []

    def add_documents(count, prefix, source, quality=None):
        for _ in range(count):
            labels.append((len(rows), quality, None))
            rows.append(
                (
                    len(rows),
                    " ".join(random_words(rng, 30, 40, prefix)),
                    "en",
                    source,
                    100,
                )
            )

    add_documents(300, "good", "library", quality=1)
    add_documents(300, "spam", "farm", quality=0)
    add_documents(200, "fine", "library")
    add_documents(200, "scam", "farm")
    add_documents(20, "fine", "unheard of")
    add_documents(20, "scam", "unheard of")
    documents_df = make_corpus(spark, rows, DOCUMENTS_SCHEMA)

    def score_unseen_source(rounds):
        classifier = co_train(
            documents_df,
            make_corpus(spark, labels, LABELS_SCHEMA),
            plan=CoTrainingConfig(rounds=rounds),
        )
        assert len(classifier.exchanged) == rounds and all(classifier.exchanged)
        return [
            row.quality_score
            for row in classifier.score(documents_df)
            .filter("doc_id >= 1000")
            .sort("doc_id")
            .collect()
        ]

    baseline_scores = score_unseen_source(0)
    co_trained_scores = score_unseen_source(1)
    assert abs(sum(baseline_scores[:20]) - sum(baseline_scores[20:])) / 20 < 0.3
    assert min(co_trained_scores[:20]) > 0.8 and max(co_trained_scores[20:]) < 0.2


@pytest.mark.parametrize(
    "labels",
    [[], [(1, 1, 0), (1, 1, 0), (4, 1, None), (5, None, 0), (99, 0, 1), (None, 0, 1)]],
)
def test_handles_edge_case_rows_with_few_or_no_labels(spark, labels):
    rows = [(1, "plain words", "en", "a", 11)] * 2 + [
        (2, None, None, None, None),
        (3, " \n", "en", "a", -2),
    ]
    rows += [
        (4, "long " * 200_000, "en", None, 10**6),
        (5, "?", "", "", 0),
        (None, "no id", "en", "a", 5),
    ]
    documents_df = make_corpus(spark, rows, DOCUMENTS_SCHEMA)
    scores = (
        co_train(
            documents_df,
            make_corpus(spark, labels, LABELS_SCHEMA),
            plan=CoTrainingConfig(rounds=1),
        )
        .score(documents_df)
        .collect()
    )
    assert [(row.doc_id, row.keep) for row in scores] == [
        (row[0], row[0] not in (2, 3)) for row in rows
    ]
    assert all(
        0 <= row.quality_score <= 1 and 0 <= row.toxic_score <= 1 for row in scores
    )


def test_handles_empty_corpus(spark):
    documents_df = make_corpus(spark, [], DOCUMENTS_SCHEMA)
    assert (
        co_train(documents_df, make_corpus(spark, [(1, 1, 0)], LABELS_SCHEMA))
        .score(documents_df)
        .isEmpty()
    )
