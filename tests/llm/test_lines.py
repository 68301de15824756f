import random
import re

from tests.llm.support import assert_matches_query, make_corpus
from tests.support import assert_rows_equal, explain_plan
from tollbook.llm.lines import line_dedup, remove_repeated_lines
from tollbook.plain_sql import load_sql


def test_matches_brute_force(spark):
    rng = random.Random(2)
    texts = [
        rng.choices(["", "a", "b", "c", "a b", "é\r"], k=rng.randint(2, 14))
        for _ in range(80)
    ]
    texts.append([f"line {rng.randrange(30)}" for _ in range(30_000)])
    seen, expected = set(), []
    for doc_id, lines in enumerate(texts):
        removed_indices = set()
        for start in range(len(lines) - 2):
            if (window := tuple(lines[start : start + 3])) in seen:
                removed_indices.update(range(start, start + 3))
            seen.add(window)
        deduplicated_text = "\n".join(
            line for index, line in enumerate(lines) if index not in removed_indices
        )
        expected.append((doc_id, deduplicated_text, len(lines), len(removed_indices)))
    rows = rng.sample(
        [(doc_id, "\n".join(lines)) for doc_id, lines in enumerate(texts)], len(texts)
    )
    assert_rows_equal(
        remove_repeated_lines(make_corpus(spark, rows)).drop("removed"), expected
    )


def test_overlapping_windows_merge_into_intervals(spark):
    rows = [(1, "a\nb\nc\nd"), (2, "x\na\nb\nc\nd\ny\nb\nc\nd")]
    (row,) = (
        remove_repeated_lines(make_corpus(spark, rows)).where("doc_id = 2").collect()
    )
    assert (row.text, row.removed) == ("x\ny", [(1, 5), (6, 9)])


def test_handles_edge_case_rows(spark):
    block = "a\nb\nc"
    rows = [
        (1, block),
        (1, block),
        (2, block),
        (2, "other"),
        (3, None),
        (4, ""),
        (5, "a\nb"),
        (None, block),
    ]
    assert_rows_equal(
        remove_repeated_lines(make_corpus(spark, rows)).drop("removed"),
        [(1, block, 3, 0)] * 2
        + [
            (2, "", 3, 3),
            (2, "other", 1, 0),
            (3, None, 0, 0),
            (4, "", 0, 0),
            (5, "a\nb", 2, 0),
            (None, block, 3, 0),
        ],
    )


def test_handles_empty_corpus(spark):
    assert remove_repeated_lines(make_corpus(spark, [])).isEmpty()


def test_job_matches_reference_sql_without_python_udfs(spark, realistic):
    result = line_dedup(spark, realistic)
    assert_matches_query(result, realistic, load_sql("line_dedup"))
    assert not re.search("Python|Arrow|Pandas", explain_plan(result))
