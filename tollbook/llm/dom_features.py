"""DOM node features for the content model: tags, name tokens and subtree text statistics."""

from __future__ import annotations

import re
import zlib
from functools import cache
from typing import NamedTuple

import numpy as np

from tollbook.llm.dom import Forest

NUM_FEATURES = 2**15
# A node's kind determines how strongly its label depends on its parent's label.
BOX, PROSE, WORDS, SUSPECT = KINDS = range(4)

# Common keywords in class, id and role attributes, grouped by layout hint.
_KEYWORDS_BY_HINT = {
    "content": "article blog body content entry main post prose story text",
    "frame": "app container grid inner layout outer page row site wrap wrapper",
    "edge": "bottom brand head header logo top",
    "aside": """
        ad ads adsbygoogle advert advertisement advertising alert announcement author banner breadcrumb breadcrumbs
        byline comment comments complementary consent contentinfo cookie cookies copyright cta dialog disclaimer
        discussion disqus feedback foot footer gdpr hidden legal login masthead menu meta modal nav navbar
        navigation newsletter notice overlay pager pagination paywall popular popup promo promotion rail reactions
        recommended related replies reply respond responses search share sharing side sidebar signup skip social
        sponsor sponsored subscribe tags teaser toolbar topbar trending widget
    """,
}
_HINT_BY_KEYWORD = {
    keyword: hint
    for hint, keywords in _KEYWORDS_BY_HINT.items()
    for keyword in keywords.split()
}
# Words that carry no hint alone but form compounds with keywords, as in "adbox" or "commentlist".
_GENERIC_NAME_WORDS = "area bar block box form item left links list panel right section slot unit user".split()
_NAME_PART = "|".join([*_HINT_BY_KEYWORD, *_GENERIC_NAME_WORDS])
_COMPOUND_NAME = re.compile(f"({_NAME_PART})({_NAME_PART})")
_SUBHEADINGS = frozenset(("h2", "h3", "h4", "h5", "h6"))
_PROSE_TAGS = frozenset(
    "blockquote dd dt figcaption h1 h2 h3 h4 h5 h6 li p pre".split()
)
_ASIDE_TAGS = frozenset(("aside", "button", "dialog", "footer", "form", "menu", "nav"))
# State modifiers: in names like "has-sidebar" or "comments-open", the adjacent token does not identify a page section.
_STATE_BEFORE = frozenset(("has", "no", "with", "category", "tag"))
_STATE_AFTER = frozenset(("open", "enabled"))

_NOTICE_PATTERN = re.compile(
    r"©|[Cc]opyright|[Cc]ookies|Advertisement|Sponsored|Subscribe|Privacy"
)
_NOTICE_CHARS = 200
# Full headings that introduce boilerplate sections, in English, French, German and Spanish.
_SECTION_HEADING_PATTERN = re.compile(
    r"(\d+ |reader |user )?(comments?|commentaires?|kommentare?|comentarios?)[ :()\d]*|\d+ (replies|responses)"
    r"|leave a (comment|reply)|related (articles|posts|stories)|advertisement|sponsored",
    re.IGNORECASE,
)

_RATIO_BIN_EDGES = (0.01, 0.1, 0.3, 0.5, 0.7, 0.9, 0.99)
_BINS_PER_MEASURE = 8
_MEASURE_FEATURES = 512


class NodeFeatures(NamedTuple):
    """Sparse features as ``(node, feature)`` index pairs, plus the ``kind`` of each node."""

    node: np.ndarray
    feature: np.ndarray
    kind: np.ndarray


def extract_node_features(forest: Forest) -> NodeFeatures:
    """Extract the content model's features for every node in the forest."""
    name_features, is_suspect = zip(
        *map(cache(_tag_and_name_features), forest.tag, forest.names)
    )
    is_suspect = np.array(is_suspect) | _section_heading_mask(forest)
    measures = np.column_stack(_binned_measures(forest, is_suspect))
    is_prose = np.array([tag in _PROSE_TAGS for tag in forest.tag])
    slots = 2 * np.arange(measures.shape[1]) + forest.is_text[:, None]
    nodes = np.arange(len(name_features))
    return NodeFeatures(
        np.concatenate(
            [
                nodes.repeat(measures.shape[1]),
                nodes.repeat([len(indices) for indices in name_features]),
            ]
        ),
        np.concatenate(
            [
                (slots * _BINS_PER_MEASURE + measures).ravel(),
                [i for indices in name_features for i in indices],
            ]
        ),
        np.select([is_suspect, forest.is_text, is_prose], [SUSPECT, WORDS, PROSE], BOX),
    )


def _tag_and_name_features(tag: str, names: tuple[str, ...]) -> tuple[list[int], bool]:
    """Return hashed feature indices for a tag and its name tokens, and whether they suggest boilerplate."""
    padded = ("", *names, "")
    tokens = [
        token
        for prev_name, name, next_name in zip(padded, names, padded[2:])
        if prev_name not in _STATE_BEFORE and next_name not in _STATE_AFTER
        for token in _split_compound_name(name)
    ]
    hints = {_HINT_BY_KEYWORD[token] for token in tokens if token in _HINT_BY_KEYWORD}
    # The "aside" hint takes precedence, so "comment-body" counts as a comment rather than content.
    hints = {"aside"} if "aside" in hints or tag in _ASIDE_TAGS else hints
    keys = {
        f"tag {tag}",
        *(f"suggests {hint}" for hint in hints),
        *(f"name {token}" for token in tokens),
    }
    indices = sorted(
        _MEASURE_FEATURES
        + zlib.crc32(key.encode()) % (NUM_FEATURES - _MEASURE_FEATURES)
        for key in keys
    )
    return indices, "aside" in hints


def _split_compound_name(name: str) -> tuple[str, ...]:
    match = _COMPOUND_NAME.fullmatch(name)
    return match.groups() if match and name not in _HINT_BY_KEYWORD else (name,)


def _section_heading_mask(forest: Forest) -> np.ndarray:
    """Flag containers that start with a heading like "3 comments", or the heading itself if it starts no container."""
    mask = np.zeros(len(forest.page), bool)
    n_blocks = forest.subtree_sums(forest.is_text)
    for node, parent_tag in enumerate(forest.tag[forest.parent]):
        if parent_tag in _SUBHEADINGS and _SECTION_HEADING_PATTERN.fullmatch(
            forest.text[node]
        ):
            container = node
            while (
                n_blocks[container] == 1
                and forest.depth[container] > 1
                and forest.parent[container] == container - 1
            ):
                container -= 1
            mask[container] = True
    return mask


def _landmark_relation(forest: Forest, is_landmark: np.ndarray) -> np.ndarray:
    """Encode each node as 3 (landmark or descendant), 2 (ancestor), 1 (other) or 0 (page has no landmark)."""
    has_landmark = forest.subtree_sums(is_landmark) > 0
    in_landmark = is_landmark.copy()
    for level in forest.levels[1:]:
        in_landmark[level] |= in_landmark[forest.parent[level]]
    return np.select(
        [in_landmark, has_landmark, has_landmark[forest.levels[0]][forest.page]],
        [3, 2, 1],
        0,
    )


def _binned_measures(forest: Forest, is_suspect: np.ndarray) -> list[np.ndarray]:
    """Return one array per measure with each node's bin index, in ``[0, _BINS_PER_MEASURE)``."""
    nodes = np.arange(len(forest.page))
    roots = forest.levels[0]
    parent = np.where(forest.parent < 0, nodes, forest.parent)
    text_lengths = np.array([len(text) for text in forest.text])
    ends_sentence = np.array(
        [text.endswith((".", "!", "?", "。")) for text in forest.text]
    )
    node_counts = np.column_stack(
        [text_lengths, forest.link_chars, forest.is_text, ends_sentence]
    )
    total_chars, link_chars, n_blocks, n_sentences = forest.subtree_sums(node_counts).T
    prose_chars = total_chars - link_chars

    is_title = (forest.tag == "h1") & (2 * link_chars < total_chars)
    has_title, has_article = (
        forest.subtree_sums(np.column_stack([is_title, forest.tag == "article"])).T > 0
    )
    first_title = np.full(len(roots), len(nodes))
    np.minimum.at(first_title, forest.page[is_title], nodes[is_title])
    root = roots[forest.page]
    title = first_title[forest.page]

    # Count non-link characters in each node's direct child paragraphs, excluding more deeply nested ones.
    is_paragraph = (forest.tag == "p") | forest.is_text & (forest.tag[parent] != "p")
    direct_chars = np.bincount(parent, prose_chars * is_paragraph, len(nodes))
    max_direct_chars = np.maximum.reduceat(direct_chars, roots)[forest.page]

    # Propagate boilerplate scores to descendants; otherwise many comments would outweigh their container's name.
    boilerplate_score = is_suspect * np.where(
        has_title | (prose_chars > 0.95 * prose_chars[root]) & ~has_title[root], 1, 2
    )
    for level in forest.levels[1:]:
        boilerplate_score[level] = np.maximum(
            boilerplate_score[level], boilerplate_score[parent[level]]
        )

    # If no tag identifies the article, use the title with the most sibling prose; a site name usually has little.
    title_prose = direct_chars * (
        np.isin(nodes, parent[is_title]) & ~is_suspect & (forest.tag != "header")
    )
    is_inferred_article = (title_prose > 0) & (
        title_prose == np.maximum.reduceat(title_prose, roots)[forest.page]
    )

    def bin_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
        return np.digitize(numerator / np.maximum(denominator, 1), _RATIO_BIN_EDGES)

    return [
        np.digitize(total_chars / np.maximum(n_blocks, 1), (1, 12, 30, 70, 150)),
        np.digitize(n_blocks, (1, 2, 3, 6)),
        bin_ratio(link_chars, total_chars),
        bin_ratio(n_sentences, n_blocks),
        # Put nonzero ratios in at least bin 1, since even the title is a tiny fraction of a long article.
        np.maximum(bin_ratio(prose_chars, prose_chars[root]), prose_chars > 0),
        np.maximum(bin_ratio(direct_chars, max_direct_chars), direct_chars > 0),
        has_title + 2 * has_title[parent] + 4 * has_title[root],
        has_article + 2 * has_article[parent] + 4 * has_article[root],
        np.where(has_title | ~has_title[root], 0, 1 + (nodes > title)),
        *(
            _landmark_relation(forest, (forest.tag == tag) & has_title)
            for tag in ("article", "main", "td")
        ),
        _landmark_relation(forest, is_inferred_article),
        boilerplate_score,
        np.array(
            [
                len(text) < _NOTICE_CHARS and _NOTICE_PATTERN.search(text) is not None
                for text in forest.text
            ]
        ),
        np.array([text.startswith("©") for text in forest.text]),
    ]
