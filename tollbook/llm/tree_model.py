"""A conditional random field over a page's DOM tree, with exact inference by sum-product message passing.

Each node has one of three states: *frame* for the ancestors of the article, *content* for the article and the
nodes that belong to it, and *boilerplate* for the rest. Parent-child potentials add context, so a short line
among paragraphs can be classified as content, and a long paragraph among comments as boilerplate.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from difflib import SequenceMatcher

import numpy as np

from tollbook.llm.arrays import parent_indices, run_offsets
from tollbook.llm.dom import Forest
from tollbook.llm.dom_features import (
    NUM_FEATURES,
    KINDS,
    PROSE,
    WORDS,
    NodeFeatures,
    extract_node_features,
)

FRAME, CONTENT, BOILERPLATE = STATES = range(3)

# Allowed child states (columns) for each parent state (rows).
_ALLOWED_TRANSITIONS = np.array([[1, 1, 1], [0, 1, 1], [0, 0, 1]], bool)
_LOW_LOG_POTENTIAL = -20.0
_PAGES_PER_STEP = 25
_LEARNING_RATE = 0.1
_DECAY_RATE = 0.1


@dataclass(frozen=True)
class ContentModel:
    """CRF log-potentials, indexed as ``unary[feature, state]`` and ``pairwise[child kind, parent state, child state]``."""

    unary: np.ndarray
    pairwise: np.ndarray

    @classmethod
    def fit(
        cls, pages: Sequence[str], main_texts: Sequence[str], epochs: int = 6
    ) -> ContentModel:
        """Fit by maximum likelihood with RMSProp, using the lines of each page's main text as its content labels.

        A single misclassified page can cause a large weight update, so the learning rate decays linearly to zero.
        """
        batches = []
        for start in range(0, len(pages), _PAGES_PER_STEP):
            forest = Forest.parse(pages[start : start + _PAGES_PER_STEP])
            features = extract_node_features(forest)
            states = _get_target_states(
                forest, features.kind, main_texts[start : start + _PAGES_PER_STEP]
            )
            batches.append((forest, features, np.eye(len(STATES))[states]))
        model = cls(
            np.zeros((NUM_FEATURES, len(STATES))),
            np.zeros((len(KINDS), *_ALLOWED_TRANSITIONS.shape)),
        )
        # Penalize a single paragraph as the article root, however long it is. Short examples would never teach this.
        model.pairwise[[PROSE, WORDS], FRAME, CONTENT] = _LOW_LOG_POTENTIAL
        mean_squares = [np.zeros_like(model.unary), np.zeros_like(model.pairwise)]
        learning_rates = np.linspace(
            _LEARNING_RATE, 0, len(batches) * epochs, endpoint=False
        )
        for learning_rate, (forest, features, targets) in zip(
            learning_rates, batches * epochs
        ):
            marginals, conditionals = model._infer(forest, features)
            # The gradient for each potential is its observed count minus its expected count under the model.
            unary_grad = _sum_by_key(
                features.feature, (targets - marginals)[features.node], NUM_FEATURES
            )
            edge_grad = (
                targets[forest.parent, :, None] * targets[:, None, :]
                - marginals[forest.parent, :, None] * conditionals
            )
            pairwise_grad = np.stack(
                [
                    edge_grad[(forest.parent >= 0) & (features.kind == kind)].sum(
                        axis=0
                    )
                    for kind in KINDS
                ]
            )
            for weights, grad, mean_square in zip(
                (model.unary, model.pairwise), (unary_grad, pairwise_grad), mean_squares
            ):
                mean_square += _DECAY_RATE * (grad**2 - mean_square)
                weights += learning_rate * grad / np.sqrt(mean_square + 1)
        return model

    def marginals(self, forest: Forest) -> np.ndarray:
        """Return each node's marginal state probabilities given its whole page."""
        return self._infer(forest, extract_node_features(forest))[0]

    def _infer(
        self, forest: Forest, features: NodeFeatures
    ) -> tuple[np.ndarray, np.ndarray]:
        unary = _sum_by_key(
            features.node, self.unary[features.feature], len(forest.parent)
        )
        return sum_product(
            forest,
            unary,
            np.where(_ALLOWED_TRANSITIONS, self.pairwise, -np.inf)[features.kind],
        )


def sum_product(
    forest: Forest, unary: np.ndarray, pairwise: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute each node's marginals and its state probabilities conditioned on each parent state.

    ``unary`` and ``pairwise`` hold the log-potentials of each node and of the edge to its parent.
    Messages pass upward one level at a time across all pages, then beliefs propagate down from the roots.
    """
    inside_scores = unary.copy()
    inside_scores[~np.isin(np.arange(len(unary)), forest.parent), FRAME] = -np.inf
    conditionals = np.zeros((len(unary), len(STATES), len(STATES)))
    for level in forest.levels[:0:-1]:
        sibling_offsets = run_offsets(forest.parent[level])
        logits = inside_scores[level, None, :] + pairwise[level]
        conditionals[level], messages = _softmax_with_logsumexp(logits)

        # Exactly one child of a frame node is on the path to the article.
        probs_given_on_path, on_path_score = _softmax_with_logsumexp(
            logits[:, FRAME, :BOILERPLATE]
        )
        messages[:, FRAME] = logits[:, FRAME, BOILERPLATE]
        log_odds = on_path_score - messages[:, FRAME]
        log_normalizer = np.logaddexp.reduceat(log_odds, sibling_offsets[:-1])
        on_path_prob = np.exp(
            log_odds - log_normalizer[parent_indices(sibling_offsets)]
        )[:, None]
        conditionals[level, FRAME] = np.hstack(
            [on_path_prob * probs_given_on_path, 1 - on_path_prob]
        )
        messages[sibling_offsets[:-1], FRAME] += log_normalizer

        inside_scores[forest.parent[level[sibling_offsets[:-1]]]] += np.add.reduceat(
            messages, sibling_offsets[:-1]
        )
    marginals = np.zeros_like(inside_scores)
    marginals[forest.levels[0]] = _softmax_with_logsumexp(
        inside_scores[forest.levels[0]]
    )[0]
    for level in forest.levels[1:]:
        marginals[level] = np.einsum(
            "np,npc->nc", marginals[forest.parent[level]], conditionals[level]
        )
    return marginals, conditionals


def _softmax_with_logsumexp(logits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the softmax and log-sum-exp of ``logits`` along the last axis."""
    max_logit = logits.max(axis=-1, keepdims=True)
    exp_logits = np.exp(logits - max_logit)
    total = exp_logits.sum(axis=-1, keepdims=True)
    return exp_logits / total, (np.log(total) + max_logit)[..., 0]


def _sum_by_key(keys: np.ndarray, values: np.ndarray, num_keys: int) -> np.ndarray:
    return np.column_stack(
        [np.bincount(keys, values[:, state], num_keys) for state in STATES]
    )


def _get_target_states(
    forest: Forest, node_kinds: np.ndarray, main_texts: Sequence[str]
) -> np.ndarray:
    """Derive node labels from each page's main text. The article is the deepest container of all its lines."""
    is_main_text = np.zeros(len(forest.parent), bool)
    for page, main_text in enumerate(main_texts):
        blocks = np.flatnonzero(forest.is_text & (forest.page == page))
        lines = [" ".join(line.split()) for line in main_text.split("\n")]
        alignment = SequenceMatcher(
            None, [forest.text[block] for block in blocks], lines, autojunk=False
        )
        for start, _, length in alignment.get_matching_blocks():
            is_main_text[blocks[start : start + length]] = True
    n_matches = forest.subtree_sums(is_main_text)
    states = np.where(n_matches > 0, CONTENT, BOILERPLATE)
    has_all_matches = (
        (n_matches > 0)
        & (n_matches == n_matches[forest.levels[0]][forest.page])
        & (forest.parent >= 0)
    )
    states[forest.parent[has_all_matches & ~np.isin(node_kinds, [PROSE, WORDS])]] = (
        FRAME
    )
    return states
