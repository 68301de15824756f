import random
import re

import pytest

from tests.llm.support import assert_matches_query, make_corpus
from tests.support import assert_rows_equal
from tollbook.llm.license_templates import TEMPLATES, Template
from tollbook.llm.licenses import license_scan, match_licenses, summarize_licenses
from tollbook.plain_sql import load_sql

NAMES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
MIT_NOTICE = next(
    template.text
    for template in TEMPLATES
    if template.label == "mit" and template.key_phrases
)


def scan_licenses(spark, texts):
    return (
        summarize_licenses(match_licenses(make_corpus(spark, enumerate(texts))))
        .sort("doc_id")
        .collect()
    )


def test_license_name_detection_matches_brute_force(spark):
    rng = random.Random(7)
    fragments = [
        "GNU General",
        "public",
        "Public License",
        "license",
        "MIT",
        "Apache",
        "cc",
        "BY",
        "mité",
        "cc0",
        "2",
    ]
    separators = [" ", " ", "-", "\n", "_", "\xa0", "", ", "]
    texts = [
        "".join(
            rng.choice(fragments) + rng.choice(separators)
            for _ in range(rng.randrange(40))
        )
        for _ in range(300)
    ]
    for text, row in zip(texts, scan_licenses(spark, texts), strict=True):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.lower())
        ngrams = [
            " ".join(words[start : start + 4]) + " " for start in range(len(words))
        ]
        matches = [
            (start, label)
            for start, ngram in enumerate(ngrams)
            for name, label in NAMES.items()
            if ngram.startswith(f"{name} ")
        ]
        starts = [start for start, _ in matches]
        labels = sorted({label for _, label in matches})
        assert row[1:6] == (
            len(words),
            len(matches),
            min(starts, default=None),
            max(starts, default=None),
            ",".join(labels),
        )
        assert set(labels) <= set(row.labels.split(","))


def test_each_template_matches_its_own_text(spark):
    for template, row in zip(
        TEMPLATES,
        scan_licenses(
            spark, [f"# Before.\n# {template.text}" for template in TEMPLATES]
        ),
    ):
        assert template.label in row.labels.split(",") and row.score == 1


def test_fuzzy_match_allows_edits_but_requires_word_order_and_key_phrases(spark):
    reworded = MIT_NOTICE.replace("this software", "our own little library").replace(
        "merge, ", ""
    )
    restricted = MIT_NOTICE.replace("without restriction", "with one restriction")
    reordered = "is hereby granted free of charge without restriction " + " ".join(
        sorted(MIT_NOTICE.split())
    )
    rows = scan_licenses(
        spark, [reworded, restricted, reordered, MIT_NOTICE[:150], MIT_NOTICE[150:]]
    )
    assert [row.labels for row in rows] == ["mit", "", "", "", ""]
    assert 0.75 <= rows[0].score < 1 and rows[0].base_labels == ""


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, "CC BY-NC"),
        (3, "CC BY-NC"),
        (None, "mit license " * 100_000),
    ]
    assert_rows_equal(
        summarize_licenses(match_licenses(make_corpus(spark, rows))),
        [(doc_id, 0, 0, None, None, "", "", 0.0) for doc_id in (1, 2)]
        + [(3, 3, 1, 0, 0, "cc-by", "cc-by,cc-by-nc", 1.0)] * 2
        + [(None, 200_000, 100_000, 0, 199_998, "mit", "mit", 1.0)],
    )


def test_handles_empty_corpus(spark):
    assert scan_licenses(spark, []) == []


def test_rejects_key_phrase_missing_from_template(spark):
    with pytest.raises(ValueError, match="key phrase"):
        match_licenses(
            make_corpus(spark, []), [Template("own", "some words", ("other words",))]
        )


def test_job_matches_reference_sql(spark, realistic):
    assert_matches_query(
        license_scan(spark, realistic), realistic, load_sql("license_scan")
    )
