"""Parse HTML pages into trees of block elements with text blocks as leaves."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass
from functools import cached_property
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np

from tollbook.llm.arrays import run_offsets

TEXT, PAGE = "#text", "#page"

# Elements that start a new text block.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote button caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hgroup legend li main menu nav ol p pre section summary table tbody td "
    "tfoot th thead tr ul".split()
)
# Elements without an end tag.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements whose content is not rendered as page text.
_NON_TEXT_TAGS = frozenset(
    "audio canvas datalist iframe noscript object script select style svg template textarea title video".split()
)
# Elements present in every page, even when their tags are omitted.
_IMPLIED_TAGS = frozenset(("html", "head", "body"))
# Maps each start tag to the open elements it implicitly closes.
_IMPLIED_END_TAGS = {
    **dict.fromkeys(_BLOCK_TAGS - {"button"}, {"p"}),
    **dict.fromkeys(("dt", "dd"), {"p", "dt", "dd"}),
    **dict.fromkeys(("td", "th"), {"p", "td", "th"}),
    "tr": {"p", "td", "th", "tr"},
    "li": {"p", "li"},
}

_NAME_ATTRIBUTES = frozenset(("class", "id", "role", "itemprop", "aria-label"))
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# References this long are outside the Unicode range, and the longest exceed Python's int conversion limit.
_OVERLONG_REFERENCE = re.compile(r"&#[0-9]{100,};?")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


class Node(NamedTuple):
    """A block element, text block or page root. Roots have a ``parent`` of -1."""

    page: int
    parent: int
    depth: int
    tag: str
    names: tuple[str, ...]
    text: str = ""
    link_chars: int = 0


@dataclass(frozen=True)
class Forest:
    """Columnar storage for the nodes of multiple pages, in document order so parents precede their children."""

    page: np.ndarray
    parent: np.ndarray
    depth: np.ndarray
    tag: np.ndarray
    names: tuple[tuple[str, ...], ...]
    text: tuple[str, ...]
    link_chars: np.ndarray

    @classmethod
    def parse(cls, pages: Iterable[str | None]) -> Forest:
        """Parse one or more pages, tolerating malformed HTML. Null pages are treated as empty."""
        nodes: list[Node] = []
        for page_idx, html in enumerate(pages):
            _TreeBuilder(nodes, page_idx).read(html or "")
        page, parent, depth, tag, names, text, link_chars = zip(*nodes)
        return cls(
            np.array(page),
            np.array(parent),
            np.array(depth),
            np.array(tag, object),
            names,
            text,
            np.array(link_chars),
        )

    @cached_property
    def is_text(self) -> np.ndarray:
        return self.tag == TEXT

    @cached_property
    def levels(self) -> list[np.ndarray]:
        """Node indices grouped by depth, starting with the roots."""
        order = np.argsort(self.depth, kind="stable")
        return np.split(order, run_offsets(self.depth[order])[1:-1])

    def subtree_sums(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node and its descendants."""
        totals = values.astype(float)
        for level in self.levels[:0:-1]:
            np.add.at(totals, self.parent[level], totals[level])
        return totals


class _OpenElement(NamedTuple):
    """An unclosed element on the parser stack, with the state inherited by its text."""

    tag: str
    node: int
    block_place: int
    linked: bool = False
    unseen: bool = False
    inline_names: tuple[str, ...] = ()
    inline_hidden: bool = False


class _TreeBuilder(HTMLParser):
    def __init__(self, nodes: list[Node], page: int):
        super().__init__()
        self._nodes, self._page = nodes, page
        self._stack = [_OpenElement(PAGE, len(nodes), 0)]
        self._n_open: Counter[str] = Counter()
        self._runs: list[tuple[str, _OpenElement]] = []
        nodes.append(Node(page, -1, 0, PAGE, ()))

    def read(self, html: str) -> None:
        # Treat marked sections as comments, as browsers do; some HTMLParser versions raise an error on them.
        self.feed(_OVERLONG_REFERENCE.sub("\ufffd", html.replace("<![", "<!")))
        self.close()
        self._end_block()

    def updatepos(self, start: int, end: int) -> int:
        """Skip line number tracking, which is unused and takes about 10% of parse time."""
        return end

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _VOID_TAGS or tag in _IMPLIED_TAGS:
            if tag in ("br", "hr") and not self._stack[-1].unseen:
                self._end_block()
            return
        names = (
            tuple(
                token
                for name, value in attrs
                for token in _tokenize_attribute(name, value)
            )
            if attrs
            else ()
        )
        if "-" in tag:
            # Custom elements such as <user-comments> also get name tokens from their tag.
            names += tuple(tag.split("-"))
        parent = self._stack[-1]
        if (tag in _BLOCK_TAGS or "-" in tag) and not parent.unseen:
            self._end_block()
            while self._stack[parent.block_place].tag in _IMPLIED_END_TAGS.get(tag, ()):
                self._pop_to(parent.block_place)
                parent = self._stack[-1]
            self._stack.append(
                _OpenElement(tag, len(self._nodes), len(self._stack), parent.linked)
            )
            self._add(parent.node, tag, names + parent.inline_names)
        else:
            in_link = (
                parent.linked or tag == "a" and any(name == "href" for name, _ in attrs)
            )
            is_non_text = parent.unseen or tag in _NON_TEXT_TAGS
            is_hidden = (
                parent.inline_hidden
                or "hidden" in names
                and any(_hides_element(*attr) for attr in attrs)
            )
            names = names or parent.inline_names
            self._stack.append(
                _OpenElement(
                    tag,
                    parent.node,
                    parent.block_place,
                    in_link,
                    is_non_text,
                    names,
                    is_hidden,
                )
            )
        self._n_open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if self._n_open[tag]:
            # An inline end tag never closes block elements opened inside it.
            lower_bound = (
                0 if tag in _BLOCK_TAGS or "-" in tag else self._stack[-1].block_place
            )
            for stack_idx in range(len(self._stack) - 1, lower_bound, -1):
                if self._stack[stack_idx].tag == tag:
                    self._pop_to(stack_idx)
                    break
        elif tag == "p" and not self._stack[-1].unseen:
            self._end_block()

    def handle_data(self, data: str) -> None:
        element = self._stack[-1]
        if not element.unseen and not element.inline_hidden:
            self._runs.append((data, element))

    def _pop_to(self, stack_idx: int) -> None:
        if stack_idx <= self._stack[-1].block_place:
            self._end_block()
        while len(self._stack) > stack_idx:
            self._n_open[self._stack.pop().tag] -= 1

    def _end_block(self) -> None:
        runs, self._runs = self._runs, []
        if runs and (text := " ".join("".join(data for data, _ in runs).split())):
            dominant_element = max(runs, key=lambda run: len(run[0].strip()))[1]
            link_chars = sum(
                len(data.strip()) for data, element in runs if element.linked
            )
            self._add(
                dominant_element.node,
                TEXT,
                dominant_element.inline_names,
                text,
                min(link_chars, len(text)),
            )

    def _add(self, parent: int, *fields) -> None:
        self._nodes.append(
            Node(self._page, parent, self._nodes[parent].depth + 1, *fields)
        )


def _tokenize_attribute(attribute: str, value: str | None) -> list[str]:
    """Return an attribute's lowercase name tokens, or ``["hidden"]`` if it hides the element."""
    if attribute in _NAME_ATTRIBUTES:
        return [token.lower() for token in _NAME_WORD.findall(value or "")]
    return (
        ["hidden"]
        if _hides_element(attribute, value)
        or (attribute, value) == ("aria-hidden", "true")
        else []
    )


def _hides_element(attribute: str, value: str | None) -> bool:
    return (
        attribute == "hidden"
        or attribute == "style"
        and _HIDDEN_STYLE.search(value or "") is not None
    )
