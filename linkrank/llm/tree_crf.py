"""A conditional random field over a batch of DOM trees, with exact sum-product inference.

Each node has one of three states: *frame* (the layout enclosing the article), *content*, or
*clutter* (boilerplate). Its features determine the pairwise potentials between its state and its
parent's. Messages are passed level by level for all pages at once, bottom-up and then top-down.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import chain

import numpy as np

from linkrank.llm import dom
from linkrank.llm.adam import Adam
from linkrank.llm.arrays import lengths_to_offsets, runs

FRAME, CONTENT, CLUTTER = range(3)

_CHAR_COUNT_BINS = (1, 12, 30, 70, 150, 400, 1200)
_SHARE_BINS = (0.02, 0.1, 0.3, 0.5, 0.7, 0.9, 0.999)
_BLOCK_COUNT_BINS = (2, 3, 5, 10)

# Size of the index range reserved for each feature's values.
_VALUES_PER_FEATURE = 300

_WEIGHT_DECAY = 0.3


class TreeBatch:
    """The DOM nodes of a batch of pages and their features, in columnar form."""

    def __init__(self, pages: Sequence[dom.Page]) -> None:
        sizes = [len(page.nodes) for page in pages]
        values = chain.from_iterable(chain.from_iterable(page.nodes for page in pages))
        columns = np.fromiter(values, np.int64).reshape(-1, len(dom.Node._fields)).T
        parent, depth, self.kind, self.hint, self._chars, self._link_chars = columns
        self.root = np.repeat(lengths_to_offsets(sizes)[:-1], sizes)
        self.parent = self.root + np.maximum(parent, 0)
        self.is_text = self.is_a(dom.TEXT)
        order = np.argsort(depth, kind="stable")
        self._levels = [
            order[level_slice] for level, level_slice in runs(depth[order]) if level
        ]
        self.features = np.stack(self._describe())
        self.features += _VALUES_PER_FEATURE * np.arange(len(self.features))[:, None]

    def is_a(self, *tags: str) -> np.ndarray:
        """Return a mask of the nodes whose kind matches that of any given tag."""
        return np.isin(self.kind, [dom.KIND_BY_TAG[tag] for tag in tags])

    def summed(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node's subtree."""
        totals = values.astype(np.int64)
        for level in reversed(self._levels):
            np.add.at(totals, self.parent[level], totals[level])
        return totals

    def within(self, values: np.ndarray) -> np.ndarray:
        """Fill each zero value from the node's nearest ancestor with a nonzero value."""
        values = values.copy()
        for level in self._levels:
            values[level] = np.where(
                values[level], values[level], values[self.parent[level]]
            )
        return values

    def states(self, is_main_content: np.ndarray) -> np.ndarray:
        """Derive the state of every node from the text block labels."""
        content_mask = np.zeros(len(self.kind), bool)
        content_mask[self.is_text] = is_main_content
        n_content = self.summed(content_mask)
        states = np.where(n_content > 0, CONTENT, CLUTTER)
        has_all_content = (
            (n_content > 0) & (n_content == n_content[self.root]) & ~self.is_text
        )
        states[self.parent[has_all_content & ~self.is_a(dom.ROOT)]] = FRAME
        return states

    def marginals(self, weights: np.ndarray) -> np.ndarray:
        """Return the joint probabilities of (parent state, node state) for each node.

        Roots are treated as having a parent in the ``FRAME`` state.
        """
        potentials = sum(weights.take(feature, axis=0) for feature in self.features)
        beliefs = np.zeros((len(potentials), 3), potentials.dtype)
        roots = np.flatnonzero(self.is_a(dom.ROOT))
        for level in [*reversed(self._levels), roots]:
            scores = potentials[level] + beliefs[level, None, :]
            messages = np.logaddexp(
                np.logaddexp(scores[..., 0], scores[..., 1]), scores[..., 2]
            )
            potentials[level] = np.exp(scores - messages[..., None])
            for state in range(3):
                np.add.at(
                    beliefs[:, state],
                    self.parent[level],
                    messages[:, state] - messages[:, 0],
                )

        # After the upward pass, `potentials` holds P(node state | parent state).
        potentials[roots] *= np.eye(3)[FRAME][:, None]
        for level in self._levels:
            potentials[level] *= potentials[self.parent[level]].sum(axis=1)[..., None]
        return potentials

    def _describe(self) -> list[np.ndarray]:
        """Extract language-independent features: markup, text length, link density and position."""
        kind = self.kind
        hint = self.hint
        parent = self.parent
        root = self.root
        chars = self.summed(self._chars)
        link_chars = self.summed(self._link_chars)
        prose_chars = chars - link_chars
        n_blocks = self.summed(self.is_text)
        has_title = self.summed(self.is_a("h1")) > 0
        is_paragraph = self.is_a("p", "blockquote", dom.TEXT)
        paragraph_chars = (
            np.bincount(parent, prose_chars * is_paragraph, len(kind)) * ~is_paragraph
        )
        max_paragraph_chars = np.zeros(len(kind))
        np.maximum.at(max_paragraph_chars, root, paragraph_chars)
        cumulative_titles = np.cumsum(self.is_a("h1"))
        cumulative_prose = np.cumsum(self._chars - self._link_chars)
        is_landmark = self.is_a("main", "article")
        has_landmark = self.summed(is_landmark) > 0

        def bin_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
            return np.digitize(numerator / np.maximum(denominator, 1), _SHARE_BINS)

        size_bin = np.digitize(n_blocks, _BLOCK_COUNT_BINS)
        page_share_bin = bin_ratio(prose_chars, prose_chars[root])
        size_bin = np.where(
            self.is_a("div", "main", "article", "td", "form", dom.ROOT), size_bin + 1, 0
        )
        return [
            kind,
            hint,
            self.within(hint * ~has_title) * 2 + self.within(self.is_a("nav")),
            kind * len(dom.NODE_KINDS) + kind[parent],
            (kind * 2 + has_title) * 2 + has_title[parent],
            (hint * 2 + has_title) * 8 + page_share_bin,
            kind * 8 + bin_ratio(link_chars, chars),
            size_bin * 8
            + np.digitize(chars // np.maximum(n_blocks, 1), _CHAR_COUNT_BINS),
            size_bin * 8 + bin_ratio(prose_chars, prose_chars[parent]),
            (size_bin * 2 + has_title) * 8
            + bin_ratio(paragraph_chars, max_paragraph_chars[root]),
            size_bin * 8 + bin_ratio(self.summed(self._link_chars > 0), n_blocks),
            (size_bin * 2 + (cumulative_titles > cumulative_titles[root])) * 8
            + bin_ratio(cumulative_prose - cumulative_prose[root], prose_chars[root]),
            ((size_bin * 2 + self.within(is_landmark)) * 2 + has_landmark) * 2
            + has_landmark[root],
            (size_bin * 2 + (self.summed(self.is_a("form", "button")) > 0)) * 2
            + has_title,
        ]


def fit_weights(
    trees: TreeBatch, is_main_content: np.ndarray, steps: int = 80
) -> np.ndarray:
    """Maximise the likelihood of labelled trees; return a 3x3 log-potential per feature value."""
    states = trees.states(is_main_content)
    parent_states = np.where(trees.is_a(dom.ROOT), FRAME, states[trees.parent])
    observed = np.zeros((len(states), 3, 3))
    observed[np.arange(len(states)), parent_states, states] = 1

    # Unary weights are shared across all parent states.
    size = _VALUES_PER_FEATURE * len(trees.features)
    unary = np.zeros((size, 1, 3), np.float32)
    pairwise = np.zeros((size, 3, 3), np.float32)
    optimiser = Adam([unary, pairwise], 0.15)
    for _ in range(steps):
        errors = (trees.marginals(unary + pairwise) - observed).reshape(-1, 9).T.copy()
        sums = [
            sum(np.bincount(row, error, size) for row in trees.features)
            for error in errors
        ]
        pairwise_grad = np.stack(sums, axis=1).reshape(-1, 3, 3)
        unary_grad = pairwise_grad.sum(axis=1, keepdims=True)
        optimiser.step(
            [
                unary_grad + _WEIGHT_DECAY * unary,
                pairwise_grad + _WEIGHT_DECAY * pairwise,
            ]
        )
    return unary + pairwise
