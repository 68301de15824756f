"""Tests for main-text extraction. The pages are synthetic, and some are intentionally malformed."""

import html
import re
from itertools import product

import numpy as np
import pytest

from tests.llm.support import make_corpus
from tests.support import assert_rows_equal, read_table_rows
from tollbook.llm.dom import Forest
from tollbook.llm.extraction import extract_main_text, main_texts, train_content_model
from tollbook.llm.starter_pages import generate_synthetic_page, generate_synthetic_pages
from tollbook.llm.tables import read_corpus
from tollbook.llm.tree_model import BOILERPLATE, FRAME, sum_product

PAGES_SCHEMA = "page_id bigint, url string, html string"
FIRST_PARAGRAPH = "The ferry left the harbour at dawn, and by noon the passengers could see the cliffs of the outer islands."
SECOND_PARAGRAPH = "Nobody on board had made the crossing before, so the captain named each rock as they passed it."
READER_COMMENT = "I took this very ferry last spring and must say that the article leaves out how cold it gets on deck."
MENU = '<ul><li><a href="/">Home</a><li><a href="/news">News</a><li><a href="/about">About us</a></ul>'
ARTICLE = f"<h1>A crossing</h1><p>{FIRST_PARAGRAPH}</p><h2>Later</h2><p>{SECOND_PARAGRAPH}</p><ul><li>Rope</li></ul><p>Fine.</p>"

LAYOUTS = {
    "semantic": f"""<header><h1><a href="/">Gazette</a></h1><nav>{MENU}</nav></header><main><article>{ARTICLE}
        <section id="comments"><h3>Comments</h3>{f'<article><p>{READER_COMMENT}</p></article>' * 40}</section></article>
        <aside><p>{READER_COMMENT}</p></aside></main><footer><p>{READER_COMMENT}</p></footer>""",
    "named": f"""<div id="cookieBar">We use cookies. {READER_COMMENT} <button>OK</button></div>
        <div class="top-menu">{MENU}</div>
        <div class="wrap has-sidebar"><div class="col-8 post-text">{ARTICLE}<div class="ad-box">{READER_COMMENT}</div></div>
        <div class="userComments"><div class="c"><p>{READER_COMMENT}</p><p>{READER_COMMENT}</p></div></div></div>
        <div id="foot">{READER_COMMENT}</div>""",
    "meaningless": f"""<div class="x1">{MENU}</div><div class="x2"><div class="x3">{ARTICLE}</div>
        <div class="x4"><h3>More</h3>{MENU}</div></div><form><p>{READER_COMMENT}</p><input></form><div>&copy; Gazette</div>""",
    "table": f"<table><tr><td>{MENU}<td>{ARTICLE}<tr><td colspan=2>&copy; Gazette</table>",
    "bare": f"<nav>{MENU}</nav>{ARTICLE}<div style='display: none'>{READER_COMMENT}</div><footer>{READER_COMMENT}</footer>",
    "glued names": f"""<div id="topnav">{MENU}</div><div id="maincontent">{ARTICLE}<div class="adbox">{READER_COMMENT}</div>
        <div id="commentlist"><p>{READER_COMMENT}</p><p>{READER_COMMENT}</p></div></div><div id="pagefooter">{READER_COMMENT}</div>""",
    "comments known by their heading": f"""<nav>{MENU}</nav><article>{ARTICLE}
        <section><h2>3 comments</h2>{f'<div><p>{READER_COMMENT}</p></div>' * 3}</section></article>""",
    "much prose beside the article": f"<article>{ARTICLE}</article><div>{f'<p>{READER_COMMENT}</p>' * 6}</div>",
    "custom elements": f"<app-story>{ARTICLE}</app-story><app-comments>{f'<p>{READER_COMMENT}</p>' * 6}</app-comments>",
    "two titles": f"<header><h1>Gazette</h1><p>News of the isles.</p></header><div>{ARTICLE}</div><nav>{MENU}</nav>",
    "flat": f'<p><a href="/">Home</a> | <a href="/news">News</a></p>{ARTICLE}<hr><p>&copy; Gazette</p>',
    "deep": f"{'<div>' * 12}<nav>{MENU}</nav><article>{ARTICLE}</article><div>&copy; Gazette</div>{'</div>' * 12}",
}


@pytest.fixture(scope="module")
def model(spark):
    return train_content_model(generate_synthetic_pages(spark))


@pytest.mark.parametrize(
    "markup, blocks",
    [
        (
            "<p> a\n\t<b>b</b>c &amp;amp; &#x41;&nbsp;&lt;i&gt; </p>",
            ["a bc &amp; A <i>"],
        ),
        (
            "<title>t</title><style>p{}</style><script>x='</p><p>no'</script><!-- no --><p>yes",
            ["yes"],
        ),
        (
            "<p><b>one<br>two<p>three</b></i></p>four</p>five",
            ["one", "two", "three", "four", "five"],
        ),
        (
            "<div>a<div>b</div>c<svg><text>no</text></svg><noscript><div>no</div></noscript></div>",
            ["a", "b", "c"],
        ),
        (
            "<p>a<span hidden>no<b>no</b></span> b<i style='display:none'>no<p><i class=hidden-xs>c",
            ["a b", "c"],
        ),
        ("<![if x]>1 < 2 &#99999999999;<![nonsense]>", ["1 < 2 \ufffd"]),
        pytest.param(
            f"<p title='&#{'9' * 5000};'>a&#{'9' * 5000};",
            ["a\ufffd"],
            id="endless reference",
        ),
    ],
)
def test_parses_html_into_text_blocks(markup, blocks):
    assert [text for text in Forest.parse([markup]).text if text] == blocks


def test_sum_product_matches_brute_force_marginals():
    forest = Forest.parse(["<div><p>a</p>b</div><p>c</p>"])
    rng = np.random.default_rng(12)
    n_nodes = len(forest.parent)
    unary = rng.normal(size=(n_nodes, 3))
    pairwise = rng.normal(size=(n_nodes, 3, 3))
    mass = np.zeros((n_nodes, 3))
    for states in map(np.array, product(range(3), repeat=n_nodes)):
        n_non_boilerplate_children = np.bincount(
            forest.parent[1:], states[1:] != BOILERPLATE, n_nodes
        )
        if (n_non_boilerplate_children[states == FRAME] != 1).any():
            continue
        edge_scores = pairwise[range(1, n_nodes), states[forest.parent[1:]], states[1:]]
        mass[range(n_nodes), states] += np.exp(
            unary[range(n_nodes), states].sum() + edge_scores.sum()
        )
    assert sum_product(forest, unary, pairwise)[0] == pytest.approx(
        mass / mass[0].sum()
    )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_handwritten_layouts(model, layout):
    assert main_texts(model, [LAYOUTS[layout]]) == [
        f"A crossing\n{FIRST_PARAGRAPH}\nLater\n{SECOND_PARAGRAPH}\nRope\nFine."
    ]


def test_keeps_siblings_of_very_long_paragraph(model):
    long_paragraph = " ".join([FIRST_PARAGRAPH] * 500)
    page = f"<nav>{MENU}</nav><article><h1>A crossing</h1><p>{long_paragraph}<p>Fine.</article>"
    assert main_texts(model, [page]) == [f"A crossing\n{long_paragraph}\nFine."]


def test_commentary_article_is_not_classified_as_comments(model):
    section = f"<section><h2>Comments on the timetable</h2><p>{SECOND_PARAGRAPH}</p></section>"
    page = f'<nav>{MENU}</nav><div class="commentary"><h1>A crossing</h1><p>{FIRST_PARAGRAPH}</p>{section}</div>'
    assert main_texts(model, [page]) == [
        f"A crossing\n{FIRST_PARAGRAPH}\nComments on the timetable\n{SECOND_PARAGRAPH}"
    ]


def test_precision_and_recall_on_held_out_pages(model):
    pages, expected = zip(
        *(generate_synthetic_page(f"held out {i}") for i in range(300))
    )
    actual, expected = (
        {line for text in texts for line in text.split("\n")}
        for texts in (main_texts(model, pages), expected)
    )
    assert len(actual & expected) > 0.95 * max(len(actual), len(expected))


def test_extracts_articles_from_sample_pages(spark, model, realistic):
    def extract_article(markup):
        blocks = re.split(
            "</?(?:p|h1|br)>",
            re.search("<article>(.*)</article>", markup, re.DOTALL)[1],
        )
        return "\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(re.sub("</?b>", "", block)).split())
                    for block in blocks
                ),
            )
        )

    expected = [
        (row["page_id"], row["url"], extract_article(row["html"]))
        for row in read_table_rows(realistic, "pages")
    ]
    result = extract_main_text(read_corpus(spark, realistic, "pages"), model)
    assert_rows_equal(result, [(*row, len(row[2])) for row in expected])


def test_training_labels_determine_extracted_content(spark):
    page = f"<div class='lyrics'><p>{FIRST_PARAGRAPH}</p></div><article><p>{SECOND_PARAGRAPH}</p></article>"
    labelled_pages = make_corpus(
        spark,
        [(page, FIRST_PARAGRAPH)] * 20 + [(None, "x"), (page, None)],
        "html string, text string",
    )
    assert main_texts(train_content_model(labelled_pages), [page]) == [FIRST_PARAGRAPH]


def test_handles_edge_case_rows(spark, model):
    page = f"<article><p>😀 {FIRST_PARAGRAPH}"
    long_text = "\n".join([FIRST_PARAGRAPH] * 5000)
    rows = [
        (1, None, None),
        (2, "u", ""),
        (3, "u", page),
        (3, "u", page),
        (None, None, f"<nav>{MENU}"),
    ]
    rows += [
        (4, "u", "<article>" + f"<p>{FIRST_PARAGRAPH}" * 5000),
        (5, "u", "<div><span>" * 3000),
    ]
    expected = [
        (1, None, ""),
        (2, "u", ""),
        *[(3, "u", f"😀 {FIRST_PARAGRAPH}")] * 2,
        (None, None, ""),
        (4, "u", long_text),
        (5, "u", ""),
    ]
    assert_rows_equal(
        extract_main_text(make_corpus(spark, rows, PAGES_SCHEMA), model),
        [(*row, len(row[2])) for row in expected],
    )


def test_handles_empty_tables(spark, model):
    assert extract_main_text(make_corpus(spark, [], PAGES_SCHEMA), model).isEmpty()
    with pytest.raises(ValueError, match="no labelled page"):
        train_content_model(make_corpus(spark, [], "html string, text string"))
