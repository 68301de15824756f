import random
from unicodedata import normalize

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.support import make_corpus, apply_random_edits, random_words
from tests.support import assert_rows_equal, read_table_rows
from tollbook.llm.decontamination import (
    benchmark_decontamination,
    find_closest_passage,
    find_benchmark_items,
    flag_contaminated,
)

BENCHMARK_SCHEMA = "item_id bigint, text string"
QUESTION = "Which of the seven made-up rivers flows through the northern valley?"


def reference_closest_passage(pattern, text):
    column = list(range(len(pattern) + 1))
    best = (column[-1], 0)
    for end, symbol in enumerate(text, 1):
        prev_column, column = column, [0]
        for row, pattern_symbol in enumerate(pattern):
            column.append(
                min(
                    prev_column[row] + (pattern_symbol != symbol),
                    prev_column[row + 1] + 1,
                    column[row] + 1,
                )
            )
        best = min(best, (column[-1], end))
    return best


@given(
    st.lists(st.integers(0, 3), min_size=1, max_size=80),
    st.lists(st.integers(0, 3), max_size=100),
)
def test_bit_parallel_edit_distance_matches_dynamic_programming(pattern, text):
    assert find_closest_passage(pattern, text) == reference_closest_passage(
        pattern, text
    )


@pytest.mark.parametrize("shard_bytes", [2**20, 500])
def test_matches_brute_force(spark, shard_bytes):
    rng = random.Random(6)
    items = [
        random_words(rng, length, 5) for length in (8, 9, 10, 14, 15, 25, 40, 70, 130)
    ]
    texts = [
        random_words(rng, rng.randrange(15), 5)
        + apply_random_edits(rng, item, rng.randrange(len(item) // 2))
        + random_words(rng, rng.randrange(3))
        for item in rng.choices(items, k=90)
    ]
    # An item split across two consecutive documents must not match either one.
    texts += [items[6][:20], items[6][20:]]
    expected = [
        (doc_id, item_id, *best_match)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        if (best_match := reference_closest_passage(item, text))[0] <= len(item) // 5
    ]
    documents = make_corpus(spark, enumerate(map(" ".join, texts)))
    benchmark = make_corpus(spark, enumerate(map(" ".join, items)), BENCHMARK_SCHEMA)
    assert 30 < len(expected) < 90
    assert_rows_equal(
        find_benchmark_items(documents, benchmark, shard_bytes=shard_bytes), expected
    )


def test_handles_edge_case_rows(spark):
    items = [
        (1, QUESTION),
        (1, QUESTION),
        (2, QUESTION),
        (3, None),
        (4, "?!"),
        (None, "Yes, indeed"),
    ]
    rows = [(1, QUESTION.upper().replace(" ", ",\n"))] * 2 + [
        (2, None),
        (3, ""),
        (None, QUESTION),
    ]
    rows += [
        (4, "yes indeed"),
        (5, "He said yes, indeed."),
        (6, "filler " * 300_000 + QUESTION.replace("seven", "7")),
    ]
    assert_rows_equal(
        flag_contaminated(
            make_corpus(spark, rows), make_corpus(spark, items, BENCHMARK_SCHEMA)
        ),
        [
            (doc_id, True, 2, distance, [1, 2])
            for doc_id, distance in [(1, 0), (1, 0), (None, 0), (6, 1)]
        ]
        + [(doc_id, False, 0, None, []) for doc_id in (2, 3, 5)]
        + [(4, True, 1, 0, [None])],
    )


def test_matching_handles_case_unicode_variants_and_cjk(spark):
    # These questions are synthetic test data.
    german = "Wie heißt's größte Café über der Brücke für müde Gäste?"
    chinese = "北方山谷里最长的河流叫什么名字？"
    variants = [
        german.upper(),
        normalize("NFD", german),
        f"„{german}“".replace("'", "’").replace(" ", "\N{NO-BREAK SPACE}"),
        german.replace("ü", "ü\N{SOFT HYPHEN}").replace(
            "e", "\N{FULLWIDTH LATIN SMALL LETTER E}"
        ),
    ]
    rows = [
        *enumerate(variants),
        (8, f"请回答{chinese.replace('长', '宽')}谢谢"),
        (9, "北方山谷里没有人住，也没有河流。"),
    ]
    matches = find_benchmark_items(
        make_corpus(spark, rows),
        make_corpus(spark, [(1, german), (2, chinese)], BENCHMARK_SCHEMA),
    )
    assert_rows_equal(
        matches.drop("end_word"),
        [*((doc_id, 1, 0) for doc_id in range(len(variants))), (8, 2, 1)],
    )


def test_treats_invalid_utf8_as_word_separator(spark):
    # The text is intentionally corrupted.
    corrupted_docs = make_corpus(
        spark,
        [(1, QUESTION.encode().replace(b" ", b"\xff"))],
        "doc_id bigint, text binary",
    )
    assert_rows_equal(
        find_benchmark_items(
            corrupted_docs, make_corpus(spark, [(1, QUESTION)], BENCHMARK_SCHEMA)
        ),
        [(1, 1, 0, 12)],
    )


def test_handles_empty_tables(spark):
    assert flag_contaminated(
        make_corpus(spark, []), make_corpus(spark, [(1, QUESTION)], BENCHMARK_SCHEMA)
    ).isEmpty()
    assert_rows_equal(
        flag_contaminated(
            make_corpus(spark, [(1, QUESTION)]),
            make_corpus(spark, [], BENCHMARK_SCHEMA),
        ),
        [(1, False, 0, None, [])],
    )


def test_job_flags_all_exact_matches_and_few_other_documents(spark, realistic):
    items = [row["text"] for row in read_table_rows(realistic, "benchmark")]
    exact_match_ids = {
        row["doc_id"]
        for row in read_table_rows(realistic, "documents")
        if any(item in row["text"] for item in items)
    }
    flagged_ids = {
        row.doc_id
        for row in benchmark_decontamination(spark, realistic)
        .filter("contaminated")
        .collect()
    }
    assert (
        exact_match_ids
        and exact_match_ids <= flagged_ids
        and len(flagged_ids) <= 1.2 * len(exact_match_ids)
    )
