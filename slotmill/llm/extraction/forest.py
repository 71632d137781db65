"""The DOM trees of a batch of pages as flat arrays, with categorical features for each node.

The features describe structure, size, links and punctuation. Only a few cue words are language-specific.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from itertools import chain

import numpy as np

from slotmill.functions.shipping import pickle_module_by_value
from slotmill.llm.extraction.dom import (
    BLOCK_TAGS,
    HEADING_TAGS,
    HIDDEN,
    HINT_WORDS,
    ROOT,
    TEXT,
    Node,
)

pickle_module_by_value(__name__)

# Similar tags share weights, so rare tags need no training examples of their own.
_TAG_GROUPS = {
    "h2": HEADING_TAGS[2:],
    "div": ("center", "details", "hgroup", "fieldset"),
    "p": ("address", "summary"),
    "ul": ("ol", "dl"),
    "li": ("dd", "dt"),
    "td": ("th",),
    "figcaption": ("caption",),
    "nav": ("menu",),
    "aside": ("dialog",),
    "button": ("label", "legend"),
}
_TAG_ALIASES = {
    tag: canonical_tag for canonical_tag, tags in _TAG_GROUPS.items() for tag in tags
}
_NODE_TYPES = [ROOT, TEXT, "input", *sorted(BLOCK_TAGS - _TAG_ALIASES.keys())]
_TAG_TO_TYPE_ID = {
    tag: _NODE_TYPES.index(_TAG_ALIASES.get(tag, tag))
    for tag in (*_NODE_TYPES, *BLOCK_TAGS)
}
_HINT_TO_ID = {hint: hint_id for hint_id, hint in enumerate(("", HIDDEN, *HINT_WORDS))}
_ASIDE_TYPE_IDS = [_TAG_TO_TYPE_ID[tag] for tag in ("aside", "footer", "nav")]
_ASIDE_HINT_IDS = [
    hint_id
    for hint, hint_id in _HINT_TO_ID.items()
    if hint not in ("", "article", "content", "either")
]
_ASIDE_CHARS = 40

# Boilerplate cues: phrases found in notices and footers, and the full captions of non-article sections.
_NOTICE = re.compile(
    r"©|\b(?:uses? cookies|privacy policy|terms of (?:use|service)|our newsletter|powered by)\b"
)
_CAPTION = re.compile(
    r"\W*\d*\s*(?:(?:readers?\W* )?comments?|responses|replies|leave a \w+|advertisement|sponsored.*|related(?: \w+)?"
    r"|share(?: this.*)?|most \w+|about us|subscribe|sign (?:up|in)|log ?in|reply|accept(?: all)?|read more)[\W\d]*"
)
_NOTICE_CHARS, _CAPTION_CHARS = 300, 40


class Forest:
    """The nodes of all pages under one index. ``levels[d]`` lists the nodes at depth ``d``, so the roots come first."""

    def __init__(self, pages: Sequence[list[Node]]):
        parents, depths, tags, hints, self.texts, link_chars = zip(
            *chain.from_iterable(pages)
        )
        sizes = np.array([*map(len, pages)])
        self.page = np.repeat(np.arange(len(pages)), sizes)
        self.root = (sizes.cumsum() - sizes)[self.page]
        self.parent = np.array(parents) + self.root
        self.levels = np.split(
            np.argsort(depths, kind="stable"), np.bincount(depths).cumsum()[:-1]
        )
        self.is_root = self.parent == np.arange(len(self.page))
        self.kind = np.array([*map(_TAG_TO_TYPE_ID.get, tags)])
        self.is_text = self.kind == _TAG_TO_TYPE_ID[TEXT]
        self.hint = np.array([*map(_HINT_TO_ID.get, hints)])
        self.is_aside = np.isin(self.kind, _ASIDE_TYPE_IDS) | np.isin(
            self.hint, _ASIDE_HINT_IDS
        )
        self.linked = np.array(link_chars)

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node's subtree, including the node itself."""
        sums = values.astype(np.int64)
        for level in reversed(self.levels[1:]):
            np.add.at(sums, self.parent[level], sums[level])
        return sums

    def has_headline(self) -> np.ndarray:
        """Return a mask of the nodes whose page has an ``h1`` outside any header, menu or other aside."""
        return (
            np.bincount(
                self.page,
                (self.kind == _TAG_TO_TYPE_ID["h1"]) & ~self._inside(self.is_aside),
            )[self.page]
            > 0
        )

    def features(self) -> tuple[np.ndarray, int]:
        """Return the feature indices (a row per categorical feature, a column per node) and the feature space size."""
        features = self._described()
        offsets = np.cumsum([0, *(cardinality for _, cardinality in features)])
        return np.stack(
            [values + offset for (values, _), offset in zip(features, offsets)]
        ), int(offsets[-1])

    def _inside(self, mask: np.ndarray) -> np.ndarray:
        """Return a mask of the nodes selected by ``mask`` and all their descendants."""
        in_subtree = mask.copy()
        for level in self.levels[1:]:
            in_subtree[level] |= in_subtree[self.parent[level]]
        return in_subtree

    def _weighed_text(
        self, non_link_chars: np.ndarray, title_counts: np.ndarray
    ) -> np.ndarray:
        """Sum the non-link characters in each subtree, capping asides that contain no title at ``_ASIDE_CHARS``."""
        is_aside = self.is_aside & (title_counts == 0)
        sums = non_link_chars.astype(np.int64)
        for level in reversed(self.levels[1:]):
            sums[level] = np.where(
                is_aside[level], np.minimum(sums[level], _ASIDE_CHARS), sums[level]
            )
            np.add.at(sums, self.parent[level], sums[level])
        return sums

    def _titles(self, is_article: np.ndarray, first_text: np.ndarray) -> np.ndarray:
        """Return a mask of ``h1`` titles. Skip a page header's (the site name) if the article opens with a heading."""
        opens_with_heading = np.isin(
            self.kind[self.parent[first_text]],
            (_TAG_TO_TYPE_ID["h1"], _TAG_TO_TYPE_ID["h2"]),
        )
        is_titled = is_article & opens_with_heading & ~self._inside(self.is_aside)
        in_header = self._inside(
            (self.kind == _TAG_TO_TYPE_ID["header"])
            | (self.hint == _HINT_TO_ID["header"])
        )
        is_site_name = (
            in_header
            & ~self._inside(is_article)
            & (np.bincount(self.page, is_titled) > 0)[self.page]
        )
        return (self.kind == _TAG_TO_TYPE_ID["h1"]) & ~is_site_name

    def _described(self) -> list[tuple[np.ndarray, int]]:
        parent = self.parent
        root = self.root
        nodes = np.arange(len(self.parent))
        cues = np.array([*map(_classify_boilerplate_cue, self.texts)])
        is_control = np.isin(
            self.kind, (_TAG_TO_TYPE_ID["input"], _TAG_TO_TYPE_ID["button"])
        )
        is_article = np.isin(
            self.kind, (_TAG_TO_TYPE_ID["article"], _TAG_TO_TYPE_ID["main"])
        ) | (self.hint == _HINT_TO_ID["article"])
        # An element takes the cue of its first text block, because that is where captions appear.
        first_text = np.minimum.accumulate(
            np.where(self.is_text, nodes, nodes[-1])[::-1]
        )[::-1]
        is_title = self._titles(is_article, first_text)
        node_stats = [
            [*map(len, self.texts)],
            self.linked,
            self.is_text,
            is_title,
            is_control,
            is_article,
            cues > 0,
        ]
        chars, link_chars, blocks, titles, controls, articles, cue_blocks = self.totals(
            np.stack(node_stats, axis=1)
        ).T
        text_weight = self._weighed_text(np.array(node_stats[0]) - self.linked, titles)
        max_child_weight = np.zeros_like(text_weight)
        np.maximum.at(max_child_weight, parent, text_weight * ~self.is_root)

        # The innermost element that contains both a title and other text is usually the article.
        has_titled_text = (titles > 0) & (blocks > titles)
        is_candidate = has_titled_text & (self.totals(has_titled_text) == 1)

        # Ignore an aside hint, other than "header", on an element that contains the title and most of the page's text.
        is_misnamed = (
            np.isin(self.hint, _ASIDE_HINT_IDS)
            & has_titled_text
            & (3 * text_weight > 2 * text_weight[root])
        )
        hints = np.where(
            is_misnamed & (self.hint != _HINT_TO_ID["header"]),
            _HINT_TO_ID[""],
            self.hint,
        )

        def bucketize(values: np.ndarray, *edges: float) -> tuple[np.ndarray, int]:
            return np.digitize(values, edges), len(edges) + 1

        def bucketize_ratio(
            numerator: np.ndarray, denominator: np.ndarray, *edges: float
        ) -> tuple[np.ndarray, int]:
            return bucketize(numerator / np.maximum(denominator, 1), *edges)

        def encode_position(
            is_landmark: np.ndarray, counts: np.ndarray
        ) -> tuple[np.ndarray, int]:
            """Encode position relative to landmarks: 0 none on the page, 1 contains one, 2 before the first, 3 after."""
            cumulative = is_landmark.cumsum()
            return (
                np.select(
                    [counts[root] == 0, counts > 0, cumulative == cumulative[root]],
                    [0, 1, 2],
                    3,
                ),
                4,
            )

        def cross(
            left: tuple[np.ndarray, int], right: tuple[np.ndarray, int]
        ) -> tuple[np.ndarray, int]:
            return left[0] * right[1] + right[0], left[1] * right[1]

        node_type = (self.kind, len(_NODE_TYPES))
        hint = (hints, len(_HINT_TO_ID))
        is_text = bucketize(self.is_text, 1)
        title_position = encode_position(is_title, titles)
        article_position = encode_position(is_article, articles)
        link_density = bucketize_ratio(link_chars, chars, 0.01, 0.3, 0.7)
        parent_text_ratio = bucketize_ratio(
            text_weight, text_weight[parent], 0.1, 0.5, 0.9, 1
        )
        return [
            node_type,
            hint,
            (self.kind[parent], len(_NODE_TYPES)),
            (hints[parent], len(_HINT_TO_ID)),
            link_density,
            cross(node_type, link_density),
            cross(is_text, title_position),
            cross(is_text, article_position),
            cross(
                bucketize(self._inside(is_candidate) + 2 * has_titled_text, 1, 2, 3),
                link_density,
            ),
            cross(is_text, parent_text_ratio),
            cross(
                is_text,
                bucketize_ratio(text_weight, text_weight[root], 0.02, 0.2, 0.5, 0.8, 1),
            ),
            cross(is_text, bucketize(chars, 1, 15, 60, 250)),
            cross(
                bucketize(titles[parent] - titles, 1),
                bucketize(articles[parent] - is_article[parent] - articles, 1),
            ),
            cross(
                bucketize(blocks, 2, 4),
                bucketize(text_weight == max_child_weight[parent], 1),
            ),
            cross(bucketize(controls, 1), parent_text_ratio),
            cross(
                (cues[first_text] * (blocks > 0), 3),
                bucketize_ratio(cue_blocks, blocks, 0.01, 0.25),
            ),
        ]


def _classify_boilerplate_cue(text: str) -> int:
    if not text or len(text) > _NOTICE_CHARS:
        return 0
    text = text.lower()
    return (
        2
        if len(text) <= _CAPTION_CHARS and _CAPTION.fullmatch(text)
        else int(bool(_NOTICE.search(text)))
    )
