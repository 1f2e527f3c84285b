"""Content model features, derived from each DOM node's subtree, attributes, depth and siblings."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import chain

import numpy as np

from comanda.llm.batches import lengths_to_offsets
from comanda.llm.web.dom import TEXT, Page

# Tags, and keywords in class, id and role attributes, grouped by the kind of content they indicate.
TAG_GROUPS = (
    TEXT,
    "p",
    "h1",
    "h2 h3 h4 h5 h6",
    "ul ol dl li dt dd",
    "blockquote pre figure figcaption",
    "table tbody thead tfoot tr td th caption",
    "article",
    "main",
    "header",
    "nav menu aside footer dialog address",
    "form fieldset",
    "label legend",
)
NAME_GROUPS = (
    "article blog body content entry main post primary prose story text",
    "comment comments commentlist discussion disqus feedback replies reply respond response "
    "responses review reviews thread",
    "ad ads adsense advert advertisement advertising adverts promo promoted promotion sponsor "
    "sponsored alert consent cookie cookies disclaimer gdpr modal notice notification overlay "
    "paywall popup breadcrumb breadcrumbs crumbs menu nav navbar navigation pager pagination "
    "toolbar login newsletter search share sharing signup social subscribe subscription more "
    "popular recommended related tags trending",
    "aside complementary rail secondary side sidebar widget widgets",
    "bottom colophon contentinfo copyright foot footer legal",
    "banner brand head header logo masthead top topbar",
    "layout",
)
NEUTRAL_NAMES = (
    "area bar block box col container left links list page panel reader right section site slot "
    "user wrap wrapper"
)

_TAG_BIT = {tag: 1 << n for n, group in enumerate(TAG_GROUPS) for tag in group.split()}
_NAME_BIT = {
    word: 1 << n
    for n, group in enumerate(NAME_GROUPS, len(TAG_GROUPS))
    for word in group.split()
}
_KNOWN_WORDS = {*_NAME_BIT, *NEUTRAL_NAMES.split()}
_BITS = 1 << np.arange(len(TAG_GROUPS) + len(NAME_GROUPS))
_BOILERPLATE_MASK = (
    _TAG_BIT["form"] | _NAME_BIT["comment"] | _NAME_BIT["ad"] | _NAME_BIT["side"]
)
_BOILERPLATE_MASK |= _NAME_BIT["footer"]
_LANDMARKS = np.array(
    [_TAG_BIT[tag] for tag in ("p", "h1", "h2", "article", "main", "form")]
)
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_MODIFIER_CLASS = re.compile(r"\b(?:has|no|with|without)[-_]\S+")


@dataclass(frozen=True)
class Forest:
    """The nodes of multiple pages in one shared index space. Each root is its own parent."""

    offsets: np.ndarray
    parents: np.ndarray
    depths: np.ndarray
    levels: list[np.ndarray]
    marks: np.ndarray
    texts: list[str]
    chars: np.ndarray
    link_chars: np.ndarray

    @classmethod
    def of(cls, pages: Sequence[Page]) -> Forest:
        """Concatenate pages into a forest. ``levels`` groups the non-root nodes by depth."""

        def concat_field(field_name: str) -> list:
            return list(
                chain.from_iterable(getattr(page, field_name) for page in pages)
            )

        offsets = lengths_to_offsets([len(page.parents) for page in pages])
        parents = np.array(concat_field("parents")) + np.repeat(
            offsets[:-1], np.diff(offsets)
        )
        depths = [0] * len(parents)
        for node, parent in enumerate(parents.tolist()):
            depths[node] = depths[parent] + (parent != node)
        depths = np.array(depths)
        nodes_by_depth = np.split(
            np.argsort(depths, kind="stable"), np.cumsum(np.bincount(depths))[:-1]
        )

        tags = concat_field("tags")
        names = concat_field("names")
        texts = concat_field("texts")
        name_bitmasks = {name: _name_bitmask(name) for name in set(names)}
        bitmasks = [
            _TAG_BIT.get(tag, 0) | name_bitmasks[name] for tag, name in zip(tags, names)
        ]
        chars = np.array([len(text) for text in texts])
        link_chars = np.array(concat_field("link_chars"))
        return cls(
            offsets,
            parents,
            depths,
            nodes_by_depth[1:],
            np.array(bitmasks),
            texts,
            chars,
            link_chars,
        )

    @property
    def roots(self) -> np.ndarray:
        """The root index of each node's page."""
        return np.repeat(self.offsets[:-1], np.diff(self.offsets))

    def has_tag(self, tag: str) -> np.ndarray:
        """Return a mask of the nodes whose tag is in the same group as ``tag``."""
        return self.marks & _TAG_BIT[tag] > 0

    def earlier(self, values: np.ndarray) -> np.ndarray:
        """Return the exclusive prefix sum of ``values`` within each page, in document order."""
        prefix_sums = lengths_to_offsets(values)
        return prefix_sums[:-1] - prefix_sums[self.roots]

    def upward(self, values: np.ndarray, agg_func: np.ufunc = np.add) -> np.ndarray:
        """Aggregate ``values`` bottom-up over each node's subtree."""
        values = values.copy()
        for nodes in reversed(self.levels):
            agg_func.at(values, self.parents[nodes], values[nodes])
        return values

    def downward(self, values: np.ndarray, agg_func: np.ufunc) -> np.ndarray:
        """Aggregate ``values`` top-down along the path from the root to each node."""
        values = values.copy()
        for nodes in self.levels:
            values[nodes] = agg_func(values[nodes], values[self.parents[nodes]])
        return values

    def over_children(
        self, values: np.ndarray, agg_func: np.ufunc = np.add
    ) -> np.ndarray:
        """Aggregate non-negative ``values`` over each node's direct children."""
        aggregated = np.zeros_like(values)
        has_parent = self.depths > 0
        agg_func.at(aggregated, self.parents[has_parent], values[has_parent])
        return aggregated


def node_features(forest: Forest) -> np.ndarray:
    """Return a matrix of language-independent features with shape ``(n_features, n_nodes)``."""
    parent = forest.parents
    root = forest.roots
    node_bits = forest.marks
    ancestor_bits = forest.downward(node_bits, np.bitwise_or)[parent]
    subtree_bits = forest.upward(node_bits, np.bitwise_or)
    contains_title = subtree_bits & _TAG_BIT["h1"] > 0
    chars = forest.upward(forest.chars)

    # Prose is non-link text outside likely boilerplate. Wrappers around the article are exempt.
    is_wrapper = (
        contains_title | (subtree_bits & _TAG_BIT["main"] > 0) | (chars == chars[root])
    )
    is_wrapper |= node_bits & _NAME_BIT["layout"] > 0
    is_boilerplate = (
        forest.has_tag("nav") | (node_bits & _BOILERPLATE_MASK > 0) & ~is_wrapper
    )
    in_boilerplate = forest.downward(is_boilerplate, np.logical_or)
    prose_chars = forest.upward(
        np.where(in_boilerplate, 0, forest.chars - forest.link_chars)
    )

    # The top content candidate is the element with the most prose in its single-block children.
    block_counts = forest.upward((forest.chars > 0).astype(int))
    child_prose_chars = forest.over_children(
        np.where(block_counts == 1, prose_chars, 0)
    )
    child_prose_chars *= (block_counts > 1) | (root == parent)
    candidate_score = _safe_ratio(
        child_prose_chars, forest.upward(child_prose_chars, np.maximum)[root]
    )
    is_title = forest.has_tag("h1")
    num_later_titles = (
        forest.upward(is_title.astype(int))[root] - forest.earlier(is_title) - is_title
    )

    subtree_features = _text_density_features(forest, chars, block_counts)
    subtree_features += [
        _safe_ratio(prose_chars, prose_chars[root]),
        forest.upward(candidate_score, np.maximum),
        contains_title,
    ]
    char_offset = forest.earlier(forest.chars)
    is_article = forest.has_tag("article")
    sibling_features = [
        _safe_ratio(chars, chars[parent]),
        _safe_ratio(prose_chars, prose_chars[parent]),
        _safe_ratio(prose_chars, forest.over_children(prose_chars, np.maximum)[parent]),
        _safe_ratio(char_offset - char_offset[parent], chars[parent]),
    ]
    largest_article_ratio = _safe_ratio(
        forest.upward(prose_chars * is_article, np.maximum), prose_chars
    )[root]
    page_features = [
        forest.depths,
        forest.downward(candidate_score, np.maximum),
        forest.downward(is_article.astype(int), np.add),
        np.where(
            (subtree_bits | ancestor_bits) & _TAG_BIT["article"] > 0,
            0,
            largest_article_ratio,
        ),
        _safe_ratio(
            forest.earlier(prose_chars * (forest.chars > 0)), prose_chars[root]
        ),
        forest.earlier(is_title),
        num_later_titles,
        is_boilerplate,
        in_boilerplate,
        *_landmark_features(candidate_score == 1, forest, subtree_features),
        *_landmark_features(is_title & (num_later_titles == 0), forest, []),
    ]
    flag_specs = [
        (_BITS, node_bits),
        (_BITS, ancestor_bits),
        (_LANDMARKS, subtree_bits),
        (_LANDMARKS, subtree_bits[root]),
    ]
    numeric_features = [
        *subtree_features,
        *(feature[parent] for feature in subtree_features),
        *sibling_features,
        *page_features,
    ]
    return np.vstack(
        [
            *numeric_features,
            *(bits[:, None] & bitmasks > 0 for bits, bitmasks in flag_specs),
        ],
        dtype="f4",
    )


def _text_density_features(
    forest: Forest, chars: np.ndarray, block_counts: np.ndarray
) -> list[np.ndarray]:
    """Return text length, block structure, link density and first-block features per subtree."""
    child_counts = forest.over_children((chars > 0).astype(int))
    nodes = np.arange(len(chars))
    first_text_node = forest.upward(
        np.where(forest.chars > 0, nodes, nodes[-1]), np.minimum
    )
    return [
        chars,
        block_counts,
        child_counts,
        _safe_ratio(forest.upward(forest.link_chars), chars),
        _safe_ratio(chars, block_counts),
        _safe_ratio(chars, forest.upward(np.ones_like(chars))),
        _safe_ratio(
            forest.over_children(forest.has_tag("p").astype(int)), child_counts
        ),
        _safe_ratio(block_counts, child_counts),
        forest.chars[first_text_node],
        forest.has_tag("h2")[forest.parents[first_text_node]],
    ]


def _landmark_features(
    is_landmark: np.ndarray, forest: Forest, subtree_features: list
) -> list[np.ndarray]:
    """Return the up and down tree distances from a landmark to each node, plus branch features.

    Both distances are measured to the lowest common ancestor (LCA) of the landmark and the node.
    The branch is the child of the LCA that contains the node, or the node itself if it is the LCA.
    """
    landmark_depth = forest.upward(np.where(is_landmark, forest.depths, -1), np.maximum)
    lca_depth = forest.downward(forest.depths * (landmark_depth >= 0), np.maximum)
    branch_root = forest.downward(
        np.arange(len(lca_depth)) * (forest.depths <= lca_depth + 1), np.maximum
    )
    distances = [landmark_depth[forest.roots] - lca_depth, forest.depths - lca_depth]
    return distances + [feature[branch_root] for feature in subtree_features]


def _name_bitmask(names: str) -> int:
    words = _NAME_WORD.findall(_MODIFIER_CLASS.sub(" ", names))
    return sum(
        {
            _NAME_BIT.get(part, 0)
            for word in words
            for part in _split_compound_word(word.lower())
        }
    )


def _split_compound_word(word: str) -> tuple[str, ...]:
    """Split a compound like "topnav" into two known words, or else return the word unsplit."""
    if word not in _NAME_BIT:
        for split_pos in range(2, min(len(word) - 1, 16)):
            if word[:split_pos] in _KNOWN_WORDS and word[split_pos:] in _KNOWN_WORDS:
                return word[:split_pos], word[split_pos:]
    return (word,)


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)
