"""Helpers for building corpora and comparing results. All texts in these tests are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import assert_rows_equal

CORPUS_TABLES = (
    "documents",
    "labels",
    "benchmark",
    "embeddings",
    "pages",
    "conversations",
)

# Column names used internally by the operators.
CONFLICTING_COLUMNS = (
    "removed n_words n_removed lines covered firsts edition carried component bucket band tile count kept keep "
    "rate copy copies domain word score matches vector pivot shard turns layout formatted loss_mask metadata quality "
    "row rows.doc_id"
).split()


def make_corpus(
    spark: SparkSession,
    rows: Iterable[tuple],
    schema: str = "doc_id bigint, text string",
) -> DataFrame:
    """Create a multi-partition DataFrame with extra columns whose names collide with the operators' own."""
    df = spark.createDataFrame(
        [dict(zip(re.findall(r"(?:^|, )(\w+) ", schema), row)) for row in rows], schema
    )
    local_df = spark.createDataFrame(df.toArrow(), schema).coalesce(3)
    return local_df.withColumns(
        {
            name: lit("in the way")
            for name in CONFLICTING_COLUMNS
            if name not in df.columns
        }
    )


def random_words(
    rng: random.Random, count: int, vocab_size: int = 5000, prefix: str = "w"
) -> list[str]:
    return [f"{prefix}{rng.randrange(vocab_size)}" for _ in range(count)]


def apply_random_edits(rng: random.Random, words: list[str], n_edits: int) -> list[str]:
    """Return a copy of ``words`` with ``n_edits`` random insertions, deletions or substitutions."""
    words = list(words)
    for _ in range(n_edits):
        position, (n_deleted, n_inserted) = rng.randrange(len(words)), rng.choice(
            [(0, 1), (1, 0), (1, 1)]
        )
        words[position : position + n_deleted] = random_words(
            rng, n_inserted, prefix="new"
        )
    return words


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^ \t-\r]+", text or "")


def assert_matches_query(result: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that ``result`` matches the DuckDB query's output on the columns that the query returns."""
    with duckdb.connect() as connection:
        for table in CORPUS_TABLES:
            connection.execute(
                f"CREATE VIEW {table} AS SELECT * FROM '{Path(data_dir, table)}.parquet'"
            )
        expected = connection.sql(sql)
        assert_rows_equal(result.select(*expected.columns), expected.fetchall())
