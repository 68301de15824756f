"""Synthetic labelled pages for training an initial content model, generated from common web layouts.

The words are random because the model uses structure rather than language. Each site uses semantic tags,
divs with descriptive class names, or obfuscated class names with at most a few semantic tags. Hand-labelled
pages can supplement or replace this data.
"""

from __future__ import annotations

import random
import string
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

# Maps each page component to its semantic tag and common class names.
_PAGE_COMPONENTS = {
    "frame": (
        "div",
        "page wrapper container site layout row content app with-sidebar site-content sidebar-layout",
    ),
    "main": ("main", "main content main-content primary page-body"),
    "article": (
        "article",
        "post article entry story content blog-post main-content article-body",
    ),
    "headline": ("header", "entry-header post-head article-header title headline"),
    "byline": ("div", "byline meta entry-meta post-meta author"),
    "body": ("div", "entry-content post-body article-text story-body prose text"),
    "section": ("section", "section chapter block part"),
    "header": ("header", "header site-header masthead top topbar banner"),
    "menu": (
        "nav",
        "nav menu navbar main-menu navigation breadcrumb breadcrumbs pagination",
    ),
    "sidebar": ("aside", "sidebar side rail widget-area secondary"),
    "related": (
        "aside",
        "related related-posts recommended popular trending more-stories",
    ),
    "share": ("div", "share social share-buttons tags post-tags"),
    "advert": (
        "div",
        "ad ads advert advertisement ad-slot sponsored promo banner sponsored-content",
    ),
    "notice": (
        "div",
        "cookie-banner cookie-notice consent notice alert popup modal paywall disclaimer hidden",
    ),
    "form": ("form", "newsletter subscribe search login signup comment-form"),
    "comments": (
        "section",
        "comments comment-list post-comments discussion responses replies",
    ),
    "comment": ("article", "comment comment-body comment-content reply item"),
    "footer": ("footer", "footer site-footer bottom legal copyright"),
}
_PARAGRAPH_TEMPLATES = {
    "p": "<p>{}</p>",
    "div": "<div>{}</div>",
    "br": "{}<br>",
    "boxed": "<div><div><p>{}</p></div></div>",
}


def generate_synthetic_pages(
    spark: SparkSession, num_pages: int = 1500, seed: int = 0
) -> DataFrame:
    """Generate ``num_pages`` synthetic ``(html, text)`` rows, deterministically for a given ``seed``."""

    def generate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pages = [
                generate_synthetic_page(f"{seed} {page_id}")
                for page_id in batch["id"].to_pylist()
            ]
            yield pa.record_batch(list(zip(*pages)), ["html", "text"])

    return spark.range(num_pages).mapInArrow(
        generate_batches, "html string, text string"
    )


def generate_synthetic_page(seed: str) -> tuple[str, str]:
    """Return the HTML and main text of one synthetic page."""
    generator = _SiteGenerator(seed)
    return generator.page(), "\n".join(generator.main_text)


class _SiteGenerator(random.Random):
    def __init__(self, seed: str):
        super().__init__(seed)
        self.style = self.choice(
            ["semantic", "semantic", "named", "named", "obscure", "obscure"]
        )
        self.landmarks = self.choice(
            [(), (), ("article",), ("main",), ("article", "main", "menu", "footer")]
        )
        self.main_text: list[str] = []
        self.vocabulary = [
            "".join(self.choices(string.ascii_lowercase, k=self.randint(2, 9)))
            for _ in range(60)
        ]
        self.full_stops = self.choice([0.1, 0.9, 1, 1])
        self.wordiness = self.choice([6, 20, 40, 70])

    def page(self) -> str:
        if self.odds(0.04):
            return self.flat_page()
        main = self.some(0.15, self.menu, self.advert) + (
            self.article() if self.odds(0.97) else self.related()
        )
        main += self.some(
            0.25, self.share, self.related, self.advert, self.comments, self.form
        )
        if self.odds(0.06):
            row = f"<td>{self.links(2)}<td>{main}" + self.some(
                0.5, lambda: f"<td>{self.blurb()}"
            )
            return f"<table><tr><td>{self.header()}<tr>{row}<tr><td>{self.imprint()}</table>"
        main = self.part("main", main) if self.odds(0.5) else main
        middle = (
            self.some(0.15, self.sidebar)
            + main
            + self.some(0.3, self.sidebar, self.comments)
        )
        middle = self.part("frame", middle) if self.odds(0.4) else middle
        page = (
            self.some(0.55, self.notice, self.header, self.menu, self.advert) + middle
        )
        page += (
            self.some(0.15, self.form, self.advert)
            + self.some(0.9, self.footer)
            + self.some(0.15, self.notice)
        )
        for _ in range(self.choice([0, 0, 0, 1, 1, 2, 6])):
            page = (
                f"<form>{page}</form>" if self.odds(0.04) else self.part("frame", page)
            )
        return f"<html><body>{page}</body></html>"

    def flat_page(self) -> str:
        menu = self.many(7, lambda: f'<a href="/">{self.line(2, 0)}</a> | ')
        article = self.content("h1", self.line(12, 0.2)) + self.passages(12)
        return f"<p>{menu}</p>{article}<hr>{self.imprint()}"

    def article(self) -> str:
        title = (
            self.content(self.choice(["h1"] * 6 + ["h2"]), self.line(12, 0.2))
            if self.odds(0.85)
            else ""
        )
        if title and self.style != "obscure" and self.odds(0.25):
            title += self.part("byline", self.line(8, 0.2))
        title = self.part("headline", title) if title and self.odds(0.3) else title
        byline = self.some(0.15, self.share, self.advert)
        if self.odds(0.15):
            body = "".join(
                self.part("section", self.passages(4))
                for _ in range(self.randint(2, 4))
            )
        else:
            body = self.passages(self.choice([1, 2, 4, 8, 8, 16, 60]))
        body = self.part("body", body) if self.odds(0.3) else body
        extras = self.some(
            0.12, self.share, self.related, self.footer, self.form, self.comments
        )
        article = title + byline + body + extras
        return (
            self.part("article", article)
            if self.style == "obscure" or self.odds(0.9)
            else article
        )

    def passages(self, max_blocks: int) -> str:
        inset_prob = self.choice([0, 0.2, 0.4])
        tag = self.choice(["p"] * 7 + ["div", "br", "boxed"])
        rest = (
            self.inset() if self.odds(inset_prob) else self.paragraph(tag)
            for _ in range(self.randint(1, max_blocks) - 1)
        )
        return self.paragraph(tag) + "".join(rest)

    def paragraph(self, tag: str) -> str:
        text = "Copyright " * (tag == "p" and self.odds(0.02)) + self.line(
            self.wordiness, self.full_stops
        )
        self.main_text.append(text)
        first_word, _, rest = text.partition(" ")
        markup = (
            f'<a href="/">{first_word}</a> {rest}' if rest and self.odds(0.2) else text
        )
        return _PARAGRAPH_TEMPLATES[tag].format(markup)

    def inset(self) -> str:
        kind = self.choice(
            [
                "h2",
                "h2",
                "h3",
                "pre",
                "list",
                "quote",
                "table",
                "figure",
                "aside",
                "aside",
                "aside",
            ]
        )
        if kind == "list":
            tag = self.choice(["ul", "ol"])
            return f"<{tag}>{self.many(6, lambda: self.content('li', self.line(12, 0.4)))}</{tag}>"
        if kind == "quote":
            return (
                f"<blockquote>{self.paragraph(self.choice(['p', 'br']))}</blockquote>"
            )
        if kind == "table":
            rows = self.many(4, lambda: f"<tr>{self.many(3, self.cell)}</tr>")
            return (
                f"<table><tbody>{rows}</tbody></table>"
                if self.odds(0.5)
                else f"<table>{rows}</table>"
            )
        if kind == "figure":
            return f"<figure><img>{self.content('figcaption', self.line(12, 0.5))}</figure>"
        if kind == "aside":
            builders = [self.related, self.form, self.share]
            return self.choice(
                builders
                if self.style == "obscure"
                else [*builders, self.advert, self.advert, self.notice]
            )()
        return self.content(kind, self.line(30 if kind == "pre" else 8, 0.1))

    def cell(self) -> str:
        return self.content(self.choice(["td", "td", "th"]), self.line(4, 0.1))

    def header(self) -> str:
        template = self.choice(
            [
                '<h1><a href="/">{}</a></h1>',
                '<a href="/">{}</a>',
                "<div>{}</div>",
                *["<h1>{}</h1>"] * 2,
            ]
        )
        brand = template.format(self.line(3, 0)) + self.some(
            0.5, lambda: f"<p>{self.line(12, 0.5)}</p>"
        )
        return self.part(
            "header", brand + self.some(0.3, self.blurb, self.menu, self.form)
        )

    def menu(self) -> str:
        return self.part("menu", self.links(2))

    def share(self) -> str:
        return self.part("share", self.links(2))

    def related(self) -> str:
        return self.part("related", self.some(0.6, self.heading) + self.links(10))

    def sidebar(self) -> str:
        widgets = self.some(
            0.5,
            self.heading,
            self.blurb,
            self.related,
            self.blurb,
            self.advert,
            self.form,
        )
        return self.part("sidebar", widgets or self.blurb())

    def advert(self) -> str:
        if self.odds(0.1):
            return f'<ins class="{self.choice(_PAGE_COMPONENTS["advert"][1].split())}">{self.line(30, 0.8)}</ins><br>'
        template = self.choice(["{}", "{}", "<p>{}</p>", '<a href="/">{}</a>'])
        return self.part("advert", template.format(self.line(30, 0.8)))

    def notice(self) -> str:
        return self.part("notice", self.blurb() + self.some(0.5, self.button))

    def form(self) -> str:
        fields = f"{self.some(0.4, self.heading, self.blurb)}<label>{self.line(4, 0)}</label><input>{self.button()}"
        return self.part(
            "form", fields if self.style == "semantic" else f"<form>{fields}</form>"
        )

    def comments(self) -> str:
        author_template = self.choice(
            ['<a href="/">{}</a>', "<div>{}</div>", "<h4>{}</h4>", "<b>{}</b>"]
        )
        author_template = (
            "" if self.style != "obscure" and self.odds(0.3) else author_template
        )
        use_wrapper = self.style == "obscure" or self.odds(0.75)

        def generate_comment() -> str:
            markup = author_template.format(self.line(3, 0)) + self.many(
                2, lambda: f"<p>{self.line(70, 0.9)}</p>"
            )
            return self.part("comment", markup) if use_wrapper else markup

        heading = (
            "<h3>Comments</h3>" if self.odds(0.4) else self.some(0.5, self.heading)
        )
        max_comments = self.choice([2, 5, 5, 25])
        if self.odds(0.25):
            list_html = f"<ul>{self.many(max_comments, lambda: f'<li>{self.line(70, 0.7)}</li>')}</ul>"
            return self.part("comments", heading + list_html)
        return self.part(
            "comments", heading + self.many(max_comments, generate_comment)
        )

    def footer(self) -> str:
        if self.odds(0.15):
            return f"<div>{self.imprint()}</div>"
        generate_closing = self.choice([self.blurb, self.imprint])
        return self.part(
            "footer",
            self.some(0.4, lambda: self.links(2), self.blurb) + generate_closing(),
        )

    def imprint(self) -> str:
        return self.choice(["<p>© {}</p>", "© {}"]).format(self.line(12, 0.5))

    def links(self, max_words: int) -> str:
        wrapper, item = self.choice(
            [("<ul>{}</ul>", "<li>{}</li>")] * 2
            + [("{}", "{} | "), ("{}", "<p>{}</p>")]
        )
        return wrapper.format(
            self.many(
                7, lambda: item.format(f'<a href="/">{self.line(max_words, 0.1)}</a>')
            )
        )

    def heading(self) -> str:
        return self.choice(["<h2>{}</h2>", "<h3>{}</h3>", "<h4>{}</h4>"]).format(
            self.line(4, 0)
        )

    def blurb(self) -> str:
        return self.choice(["<p>{}</p>", "<p>{}</p>", "{}<br>"]).format(
            self.line(45, 0.8)
        )

    def button(self) -> str:
        return f"<button>{self.line(2, 0)}</button>"

    def part(self, kind: str, inner_html: str) -> str:
        tag, class_names = _PAGE_COMPONENTS[kind]
        class_name = self.choice(
            self.vocabulary if self.style == "obscure" else class_names.split()
        )
        if self.style != "semantic" and kind not in self.landmarks:
            tag = "div"
        is_class_optional = (
            self.style == "obscure" or kind == "frame" or tag not in ("div", "section")
        )
        attributes = (
            "" if is_class_optional and self.odds(0.5) else f' class="{class_name}"'
        )
        return f"<{tag}{attributes}>{inner_html}</{tag}>"

    def content(self, tag: str, text: str) -> str:
        self.main_text.append(text)
        return f"<{tag}>{text}</{tag}>"

    def line(self, max_words: int, period_prob: float) -> str:
        return " ".join(
            self.choices(self.vocabulary, k=self.randint(1, max_words))
        ) + "." * self.odds(period_prob)

    def some(self, probability: float, *builders: Callable[[], str]) -> str:
        return "".join(builder() for builder in builders if self.odds(probability))

    def many(self, max_count: int, builder: Callable[[], str]) -> str:
        return "".join(builder() for _ in range(self.randint(1, max_count)))

    def odds(self, probability: float) -> bool:
        return self.random() < probability
