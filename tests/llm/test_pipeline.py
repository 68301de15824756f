import random
from collections import Counter

from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.support import make_corpus, apply_random_edits
from tests.support import assert_rows_equal, explain_plan, read_table_rows
from tollbook.llm.tables import read_corpus, store

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


def iter_stage_outputs(spark, documents_df, data_dir):
    for _, stage in corpus_pipeline.STAGES:
        documents_df = store(stage(spark, documents_df, data_dir))
        yield documents_df


def test_each_stage_removes_expected_injected_documents(spark, realistic):
    rng = random.Random(15)
    docs_by_id = {row["doc_id"]: row for row in read_table_rows(realistic, "documents")}
    labels_by_id = {
        row["doc_id"]: (row["quality"], row["toxic"])
        for row in read_table_rows(realistic, "labels")
    }
    english_texts = [
        docs_by_id[doc_id]["text"]
        for doc_id, labels in labels_by_id.items()
        if labels == (1, 0) and docs_by_id[doc_id]["lang"] == "en"
    ]
    words = " ".join(english_texts).split()
    lines = [" ".join(rng.choices(words, k=150)) for _ in range(8)]
    injected_texts = {
        -9: "\n".join(lines[:4]),
        -8: "\n".join(lines[:4]),
        -7: "\n".join(lines[1:5]),
        -6: lines[5],
        -5: " ".join(apply_random_edits(rng, lines[5].split(), 1)),
        -4: f"{lines[6]} {read_table_rows(realistic, 'benchmark')[0]['text']} {lines[7]}",
        -3: next(
            docs_by_id[doc_id]["text"]
            for doc_id, labels in labels_by_id.items()
            if labels == (0, 0)
        ),
        -2: None,
        -1: "",
        None: lines[6],
    }
    rows = [
        (doc_id, text, None, None, len(text or ""))
        for doc_id, text in [*injected_texts.items(), (-6, injected_texts[-6])]
    ]
    documents_df = make_corpus(
        spark,
        rows + [tuple(row.values()) for row in docs_by_id.values()],
        DOCUMENTS_SCHEMA,
    )

    *filtered_dfs, mixed_df = iter_stage_outputs(spark, documents_df, realistic)
    assert all(df.dtypes == documents_df.dtypes for df in filtered_dfs)
    remaining_ids = [
        sorted(
            row.doc_id for row in df.filter("doc_id < 0 OR doc_id IS NULL").collect()
        )
        for df in filtered_dfs
    ]
    assert remaining_ids == [
        [-9, -8, -7, -6, -6, -5, -4],
        [-9, -7, -6, -6, -5, -4],
        [-9, -7, -6, -4],
        [-9, -7, -6],
    ]
    assert filtered_dfs[-1].filter("doc_id = -7").select("text", "n_chars").first() == (
        lines[4],
        len(lines[4]),
    )
    assert mixed_df.join(filtered_dfs[-1], ["doc_id", "text"], "left_anti").isEmpty()


def test_deduplicates_rows_before_shuffle_and_keeps_null_ids(spark, realistic):
    row = (1, "the same row", "en", "a", 12)
    null_id_row = (None, "the same row", None, None, None)
    documents_df = make_corpus(
        spark, [row] * 50 + [null_id_row] * 2, DOCUMENTS_SCHEMA
    ).repartition(3)
    deduplicated_df = corpus_pipeline.remove_near_duplicates(
        spark, documents_df, realistic
    )
    assert "row_number(), 1, Partial" in explain_plan(deduplicated_df)
    assert_rows_equal(
        deduplicated_df.select(documents_df.columns[:5]),
        [row, null_id_row, null_id_row],
    )


def test_full_pipeline_rebalances_languages(spark, realistic):
    def compute_english_share(df):
        chars_by_lang = Counter(
            dict(df.groupBy("lang").agg(F.sum("n_chars")).collect())
        )
        return chars_by_lang["en"] / chars_by_lang.total()

    documents_df = read_corpus(spark, realistic, "documents")
    mixed_df = corpus_pipeline.run(spark, realistic)
    assert mixed_df.columns == [*documents_df.columns, "domain", "rate", "copy"]
    assert (
        0.25
        < compute_english_share(mixed_df)
        < compute_english_share(documents_df) - 0.1
    )


def test_handles_empty_corpus(spark, realistic):
    assert all(
        df.isEmpty()
        for df in iter_stage_outputs(
            spark, make_corpus(spark, [], DOCUMENTS_SCHEMA), realistic
        )
    )
