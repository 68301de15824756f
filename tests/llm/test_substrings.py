import random
from functools import partial

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.support import (
    assert_matches_query,
    make_corpus,
    random_words,
    split_words,
)
from tests.support import assert_rows_equal, explain_plan
from tollbook.llm import substrings
from tollbook.llm.parcels import PARCEL_SCHEMA, Route
from tollbook.llm.substrings import (
    remove_repeated_passages,
    repeated_intervals,
    substring_dedup,
)
from tollbook.llm.tables import store
from tollbook.llm.words import RollingHash, TokenizedTexts
from tollbook.plain_sql import load_sql


def brute_force_coverage(rows, window):
    seen, covered = set(), {}
    for doc_id, text in sorted(rows):
        words, covered[doc_id] = split_words(text), set()
        for start in range(len(words) - window + 1):
            if (passage := tuple(words[start : start + window])) in seen:
                covered[doc_id].update(range(start, start + window))
            seen.add(passage)
    return covered


@given(st.lists(st.none() | st.text(" \t\n\v\f\r\x1c\xa0aé"), min_size=1))
def test_tokenizer_splits_on_ascii_whitespace(texts):
    tokenized = TokenizedTexts.between_spaces(
        pa.array(["skipped", *texts], pa.string()).slice(1)
    )
    assert tokenized.flat.to_pylist() == [
        word for text in texts for word in split_words(text)
    ]
    assert tokenized.counts.tolist() == [len(split_words(text)) for text in texts]


def test_rolling_hash_is_position_independent():
    rolling_hash = RollingHash(
        TokenizedTexts.between_spaces(pa.array(["a b c b a c a b c"])).hashes()
    )
    hashes = rolling_hash.everywhere(3)
    assert hashes[0] == hashes[6] and len(set(hashes)) == 6
    assert rolling_hash.of(np.arange(7), 3).tolist() == hashes.tolist()


def test_multi_stage_shuffle_routes_records_to_correct_buckets(spark):
    route = Route(buckets=20, fields=2, fan_out=3)

    def pack_batches(batches):
        for batch in batches:
            ids = batch["id"].to_numpy()
            yield from route.pack(np.stack([ids % 20, -ids])).to_batches()

    def aggregate_bucket(records):
        return pa.table(
            {
                "low": [records[0].min()],
                "high": [records[0].max()],
                "total": [records[1].sum()],
            }
        )

    packed_df = spark.range(1000, numPartitions=4).mapInArrow(
        pack_batches, PARCEL_SCHEMA
    )
    totals_df = route.deliver(
        packed_df, aggregate_bucket, "low bigint, high bigint, total bigint"
    )
    assert_rows_equal(
        totals_df,
        [(bucket, bucket, -sum(range(bucket, 1000, 20))) for bucket in range(20)],
    )


@pytest.mark.parametrize("window, bucket_bytes", [(20, 2**22), (4, 4000)])
def test_passage_removal_matches_brute_force(spark, window, bucket_bytes):
    rng = random.Random(1)
    shared_words = random_words(rng, 60)
    texts = [
        random_words(rng, rng.randrange(80), 6)
        + shared_words[rng.randrange(60) :]
        + random_words(rng, 5)
        for _ in range(150)
    ]
    texts += [
        ["again"] * 3000,
        random_words(rng, 50_000) * 2,
        shared_words,
        shared_words,
    ]
    rows = [
        (doc_id, " ".join(words))
        for doc_id, words in zip(rng.sample(range(-(2**61), 2**61), 154), texts)
    ]
    covered = brute_force_coverage(rows, window)

    result = remove_repeated_passages(
        make_corpus(spark, rows), window, bucket_bytes
    ).collect()
    assert len(result) == len(rows)
    for row in result:
        words, removed_positions = (
            split_words(dict(rows)[row.doc_id]),
            covered[row.doc_id],
        )
        assert split_words(row.text) == [
            word for pos, word in enumerate(words) if pos not in removed_positions
        ]
        assert (row.n_words, row.n_removed) == (len(words), len(removed_positions))
        assert [
            pos for start, end in row.removed for pos in range(start, end)
        ] == sorted(removed_positions)
        assert all(
            previous.end < current.start
            for previous, current in zip(row.removed, row.removed[1:])
        )


@pytest.mark.parametrize("fan_out", [4096, 5])
def test_shuffled_records_per_materialization_stay_below_window_count(
    spark, monkeypatch, fan_out
):
    rng = random.Random(2)
    shared_words = random_words(rng, 30)
    rows = [
        (doc_id, " ".join(random_words(rng, 200) + shared_words[doc_id % 12 :]))
        for doc_id in range(60)
    ]
    window_count = sum(len(split_words(text)) - 19 for _, text in rows)
    shuffle_counter = spark.sparkContext.accumulator(0)
    shuffled_per_store = []

    class CountingRoute(Route):
        def pack(self, records):
            shuffle_counter.add(records.shape[1] * len(self._spans()))
            return super().pack(records)

    def store_and_count(df):
        count_before = shuffle_counter.value
        stored_df = store(df)
        shuffled_per_store.append(shuffle_counter.value - count_before)
        return stored_df

    monkeypatch.setattr(substrings, "Route", partial(CountingRoute, fan_out=fan_out))
    monkeypatch.setattr(substrings, "store", store_and_count)
    interval_rows = store_and_count(
        repeated_intervals(make_corpus(spark, rows), bucket_bytes=4000)
    ).collect()

    assert (
        max(shuffled_per_store) < 0.8 * window_count
        and sum(shuffled_per_store) >= window_count
    )
    covered = {
        doc_id: [pos for start, end in removed for pos in range(start, end)]
        for doc_id, removed in interval_rows
    }
    assert covered == {
        doc_id: sorted(positions)
        for doc_id, positions in brute_force_coverage(rows, 20).items()
        if positions
    }


def test_intervals_are_not_broadcast_even_when_files_are_small(spark):
    plan = explain_plan(
        remove_repeated_passages(
            make_corpus(spark, [(1, "a b c"), (2, "a b c")]), window=3
        )
    )
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_handles_edge_case_rows(spark):
    rows = [
        (1, "a b c"),
        (1, "a b c"),
        (2, "x\n a\tb c  y\n"),
        (3, None),
        (4, ""),
        (5, " "),
        (None, "a b c"),
        (6, "A b c"),
    ]
    result_df = remove_repeated_passages(make_corpus(spark, rows), window=3).select(
        "doc_id", "text", "n_words", "n_removed"
    )
    unchanged = [
        (doc_id, text, len(split_words(text)), 0)
        for doc_id, text in rows
        if doc_id != 2
    ]
    assert_rows_equal(result_df, [*unchanged, (2, "x\n y\n", 5, 3)])


def test_handles_empty_corpus(spark):
    assert remove_repeated_passages(make_corpus(spark, [])).isEmpty()


def test_substring_dedup_matches_reference_sql(spark, realistic):
    assert_matches_query(
        substring_dedup(spark, realistic), realistic, load_sql("substring_dedup")
    )
