"""Extract the main text of web pages with a tree-structured model trained on labelled pages."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, length, make_valid_utf8, octet_length

from tollbook.llm.arrays import lengths_to_offsets, slice_batches_by_bytes
from tollbook.llm.dom import Forest
from tollbook.llm.starter_pages import generate_synthetic_pages
from tollbook.llm.tables import bounded_sample, read_corpus
from tollbook.llm.tree_model import CONTENT, ContentModel

# Keep slices small: a parsed tree uses many times the memory of its HTML.
_SLICE_BYTES = 2**20


def train_content_model(
    labelled_df: DataFrame, max_pages: int = 2000, max_bytes: int = 64 * 2**20
) -> ContentModel:
    """Train a model on ``html`` pages labelled with their main ``text``, one block per line.

    Rows with a null in either column are dropped. Training uses a sample of at most ``max_pages`` pages,
    reduced if needed to stay within roughly ``max_bytes``.
    """
    pages_df = labelled_df.select("html", "text").dropna()
    mean_bytes = pages_df.agg(avg(octet_length("html") + octet_length("text"))).first()[
        0
    ]
    if mean_bytes is None:
        raise ValueError("There is no labelled page to learn from.")
    limit = max(min(max_pages, int(max_bytes / max(mean_bytes, 1))), 1)
    sample = bounded_sample(pages_df, limit, "html", "text").toArrow()
    return ContentModel.fit(sample["html"].to_pylist(), sample["text"].to_pylist())


def extract_main_text(
    pages: DataFrame, model: ContentModel, threshold: float = 0.5
) -> DataFrame:
    """Return ``(page_id, url, text, n_chars)`` per row, keeping blocks with content probability above ``threshold``.

    Block elements and line breaks delimit blocks. Character references are decoded, whitespace within a block is
    collapsed, and blocks are joined with newlines in document order. Pages that are null, empty or have no content
    produce an empty string. Rows are processed independently, regardless of id and URL, without a shuffle.
    """
    input_df = pages.select(
        col("page_id").cast("bigint"), "url", make_valid_utf8("html").alias("html")
    )
    text_df = input_df.mapInArrow(
        partial(_extract_batches, model, threshold),
        "page_id bigint, url string, text string",
    )
    return text_df.withColumn("n_chars", length("text").cast("bigint"))


def main_texts(
    model: ContentModel, pages: list[str | None], threshold: float = 0.5
) -> list[str]:
    """Extract the main text of each page in a non-empty list."""
    forest = Forest.parse(pages)
    content_nodes = np.flatnonzero(
        forest.is_text & (model.marginals(forest)[:, CONTENT] > threshold)
    )
    blocks = [forest.text[node] for node in content_nodes]
    offsets = lengths_to_offsets(
        np.bincount(forest.page[content_nodes], minlength=len(pages))
    )
    return ["\n".join(blocks[start:end]) for start, end in pairwise(offsets)]


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's article text, removing menus, notices, ads, forms, comments and markup."""
    return extract_main_text(
        read_corpus(spark, data_dir, "pages"),
        train_content_model(generate_synthetic_pages(spark)),
    )


def _extract_batches(
    model: ContentModel, threshold: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches_by_bytes(batches, "html", _SLICE_BYTES):
        texts = pa.array(
            main_texts(model, batch["html"].to_pylist(), threshold), pa.string()
        )
        yield batch.select(["page_id", "url"]).append_column("text", texts)
