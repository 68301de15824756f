"""Build a training mix from raw documents in five stages, each consuming the full output of the previous one.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the auxiliary tables. All but the
last preserve their input columns, including any extra ones. Empty input produces empty output. Documents are keyed
by ``doc_id``: a filtering decision for one row applies to all rows with the same id.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    isnotnull,
    isnull,
    length,
    row_number,
    struct,
    when,
    xxhash64,
)

from tollbook.llm.decontamination import find_benchmark_items
from tollbook.llm.lines import remove_repeated_lines
from tollbook.llm.mixing import resample_documents, language_labels, mix_documents
from tollbook.llm.near_duplicates import find_near_duplicates
from tollbook.llm.quality import co_train
from tollbook.llm.tables import read_corpus, store
from tollbook.session import get_session


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the co-trained classifier: those with low-quality, toxic, null or blank text.

    Rows with a null ``doc_id`` are also dropped, since later stages could not identify them.
    """
    scores = co_train(docs, read_corpus(spark, sf_dir, "labels")).score(docs)
    return _exclude_rejected(
        docs.filter(isnotnull("doc_id")), scores.filter(~col("keep"))
    )


def remove_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate line sequences and update ``n_chars``. Drop documents whose lines were all removed."""
    cleaned = remove_repeated_lines(
        docs, carry=struct(*(f"`{name}`" for name in docs.drop("text").columns))
    )
    is_modified = col("n_removed") > 0
    retained = cleaned.filter(~is_modified | (col("n_removed") < col("n_lines")))
    n_chars = when(is_modified, length("text")).otherwise(col("carried.n_chars"))
    updated_columns = {"text": col("text"), "n_chars": n_chars}
    return retained.select(
        *(
            updated_columns.get(name, col("carried")[name]).alias(name)
            for name in docs.columns
        )
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate cluster, then deduplicate by ``doc_id``.

    Texts with no words are never treated as near duplicates. Rows with a null id pass through unchanged.
    """
    canonical_docs = _exclude_rejected(
        docs, find_near_duplicates(docs).filter(~col("kept"))
    )
    rank = row_number().over(
        Window.partitionBy("doc_id").orderBy(
            xxhash64("text", "lang", "source", "n_chars")
        )
    )
    # A simple filter on the row number lets each task deduplicate locally before the shuffle.
    ranked = canonical_docs.filter(isnotnull("doc_id")).select(
        struct("*").alias("row"), rank.alias("copy")
    )
    return (
        ranked.filter(col("copy") == 1)
        .select("row.*")
        .unionByName(docs.filter(isnull("doc_id")))
    )


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Rows with a null ``doc_id`` are kept or dropped as one group."""
    contaminated_ids = store(
        find_benchmark_items(docs, read_corpus(spark, sf_dir, "benchmark")).select(
            "doc_id"
        )
    )
    return docs.join(
        contaminated_ids,
        docs["doc_id"].eqNullSafe(contaminated_ids["doc_id"]),
        "left_anti",
    )


def mix_domains(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample so that each language's token count is proportional to the square root of its original share.

    Return one row per sampled copy of a document, with its ``domain``, sampling ``rate`` and ``copy`` index.
    """
    return resample_documents(docs, mix_documents(docs, language_labels(docs)))


STAGES = [
    ("quality classifier", filter_quality),
    ("line dedup", remove_lines),
    ("minhash near-dedup", remove_near_duplicates),
    ("benchmark decontamination", remove_contaminated),
    ("mixing to target weights", mix_domains),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, materializing each stage's output as Parquet for the next to read."""
    docs = read_corpus(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir))
    return docs


def _exclude_rejected(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Anti-join on the rejected ids, materialized first so that Spark knows their size and broadcasts them if small."""
    rejected_ids = store(rejected.select("doc_id"))
    return docs.join(
        rejected_ids, docs["doc_id"] == rejected_ids["doc_id"], "left_anti"
    )


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data", help="the folder of the tables documents, labels and benchmark"
    )
    parser.add_argument("result", help="a new folder for the mix, as Parquet")
    arguments = parser.parse_args()
    run(get_session(), arguments.data).write.parquet(arguments.result)
