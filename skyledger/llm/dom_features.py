"""Features for main-text extraction, derived from each DOM node's markup, subtree, siblings and ancestors."""

from __future__ import annotations

import numpy as np

from skyledger.llm.dom import HINT_BITS, Node
from skyledger.llm.ragged import lengths_to_offsets

_CONTENT_MASK = HINT_BITS["article"] | HINT_BITS["content"]
_TITLE_MASK = HINT_BITS["title"]
_BOILERPLATE_MASK = sum(HINT_BITS.values()) & ~_CONTENT_MASK & ~_TITLE_MASK

_TAG_GROUPS = (
    "p",
    "h1 h2 h3 h4 h5 h6",
    "ul ol li dl dt dd",
    "table tbody thead tr td th",
    "blockquote pre figure figcaption",
)
_TAG_TO_GROUP = {
    tag: group for group, tags in enumerate(_TAG_GROUPS) for tag in tags.split()
}
_ANCESTOR_LEVELS = 3


class NodeTable:
    """The nodes of multiple pages, concatenated into columnar arrays."""

    def __init__(self, pages: list[list[Node]]) -> None:
        self.nodes = [node for page in pages for node in page]
        self.offsets = lengths_to_offsets([len(page) for page in pages])
        self._numbers = np.arange(len(self.nodes))
        self._pages = np.repeat(np.arange(len(pages)), np.diff(self.offsets))
        self._roots = self.offsets[self._pages]
        self.parents = self._roots + [node.parent for node in self.nodes]
        self._ends = self._roots + [node.end for node in self.nodes]
        self._hints = np.array([node.hints for node in self.nodes])
        self._chars = np.array([len(node.text) for node in self.nodes])

    def features(self) -> np.ndarray:
        """Return the feature matrix, with one row per node."""
        is_text = self._chars > 0
        chars = np.maximum(self._below(self._chars), 1)
        node_non_link_chars = self._chars - [node.link_chars for node in self.nodes]
        non_link_chars = self._below(node_non_link_chars)
        page_fraction = non_link_chars / np.maximum(non_link_chars[self._roots], 1)
        has_title, has_content = (
            self._below(self._hints & mask > 0) > 0
            for mask in (_TITLE_MASK, _CONTENT_MASK)
        )
        subtree_features = [
            page_fraction,
            non_link_chars / chars,
            chars / np.maximum(self._below(is_text), 1),
            has_title,
        ]
        depth = self._above(np.ones(len(self.nodes), int))
        tag_groups = np.array([_TAG_TO_GROUP.get(node.tag, -1) for node in self.nodes])
        punct_counts = self._below(
            np.array(
                [node.text.count(".") + node.text.count(",") for node in self.nodes]
            )
        )

        columns = [
            is_text,
            depth,
            chars,
            chars / (self._ends - self._numbers),
            punct_counts / chars,
            has_content,
            *subtree_features,
        ]
        columns += [tag_groups == group for group in range(len(_TAG_GROUPS))]
        columns += [
            self._above(self._hints & bit > 0) > 0 for bit in HINT_BITS.values()
        ]

        sibling_counts = np.bincount(self.parents, minlength=len(self.nodes))[
            self.parents
        ]
        columns += [
            sibling_counts,
            sibling_counts[self.parents],
            chars / chars[self.parents],
            chars[self.parents] / sibling_counts,
        ]
        ancestors = self._numbers
        for _ in range(_ANCESTOR_LEVELS):
            ancestors = self.parents[ancestors]
            columns += [column[ancestors] for column in subtree_features]

        # A hint on a wrapper around the article is a weaker signal than one on an element next to it.
        nearest_boilerplate = self._nearest(self._hints & _BOILERPLATE_MASK > 0)
        nearest_content = self._nearest(self._hints & _CONTENT_MASK > 0)
        columns.append(nearest_boilerplate >= np.maximum(nearest_content, 0))
        columns.append(
            self._above(
                (self._hints & _BOILERPLATE_MASK > 0) & ~(has_title & has_content)
            )
            > 0
        )
        for nearest in (nearest_boilerplate, nearest_content):
            columns += [
                np.where(nearest >= 0, column[nearest], -1)
                for column in (page_fraction, has_title)
            ]

        container = self._densest_container(node_non_link_chars)
        columns.append(
            (self._numbers >= self._ends[container]).astype(int)
            - (self._ends <= container)
        )
        columns.append(depth - is_text - depth[container])
        columns.append(self._before(self._chars) / chars[self._roots])
        columns.append(self._before(self._hints & _TITLE_MASK > 0))
        return np.column_stack(columns).astype(np.float32)

    def labels(self) -> np.ndarray:
        """Return a label per node: 1 if it contains main text, 0 if not, and -1 if its page cannot be labelled.

        Explicit labels take precedence. Otherwise labels are inferred from a page's single ``<article>``, unless it
        contains or is nested in boilerplate such as a header or an advert, which makes its extent ambiguous.
        """
        is_labelled = np.array([node.labelled for node in self.nodes])
        is_article = np.array([node.tag == "article" for node in self.nodes]) & (
            self._chars == 0
        )
        in_article = self._above(is_article) > 0
        is_ambiguous = in_article & (
            self._above(self._hints & _BOILERPLATE_MASK > 0) > 0
        )
        has_explicit_labels = self._below(is_labelled)[self._roots] > 0
        can_infer_labels = (
            (self._below(is_article) == 1) & (self._below(is_ambiguous) == 0)
        )[self._roots]
        is_main_text = np.where(
            has_explicit_labels, self._above(is_labelled) > 0, in_article
        )
        return np.where(
            has_explicit_labels | can_infer_labels, self._below(is_main_text) > 0, -1
        )

    def _below(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node and its descendants."""
        prefix_sums = lengths_to_offsets(values)
        return prefix_sums[self._ends] - prefix_sums[:-1]

    def _above(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node and its ancestors."""
        return np.cumsum(values - np.bincount(self._ends, values, len(values) + 1)[:-1])

    def _before(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over the preceding nodes of the same page."""
        prefix_sums = lengths_to_offsets(values)
        return prefix_sums[:-1] - prefix_sums[self._roots]

    def _nearest(self, mask: np.ndarray) -> np.ndarray:
        """Return the index of each node's nearest ancestor-or-self where ``mask`` is true, or -1 if there is none."""
        target = np.where(mask, self._numbers, self.parents)
        while not np.array_equal(next_target := target[target], target):
            target = next_target
        return np.where(mask[target], target, -1)

    def _densest_container(self, non_link_chars: np.ndarray) -> np.ndarray:
        """For each node, return the element on its page whose direct child paragraphs have the most text."""
        container_chars = np.bincount(
            self.parents[self.parents], non_link_chars, len(non_link_chars)
        )
        return np.lexsort((-container_chars, self._pages))[self._roots]
