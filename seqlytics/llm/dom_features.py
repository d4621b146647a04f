"""Language-independent structural features for every node in a forest of DOM trees."""

from __future__ import annotations

import numpy as np

from seqlytics.llm.dom import TAG_GROUP_IDS, HINT_BITS, NAME_BUCKETS, DomForest
from seqlytics.llm.texts import counts_to_offsets, parent_indices

_MISSING_SENTINEL = 99
_CONTENT = HINT_BITS["content"]
_EDGE = HINT_BITS["edge"]


class ForestArrays:
    """Array representation of a DOM forest with vectorized aggregations and tree traversals."""

    def __init__(self, forest: DomForest):
        self.parent, self.end, self.depth = np.array(
            [forest.parent, forest.end, forest.depth]
        )
        self.group, self.hints, self.style = np.array(
            [forest.group, forest.hints, forest.style]
        )
        self.loose_hints, self.words = np.array([forest.loose_hints, forest.words])
        self.nodes = np.arange(len(self.parent))
        self.page = parent_indices(np.append(forest.roots, len(self.nodes)))
        self.root = np.array(forest.roots)[self.page]
        self.own_chars = np.array([len(text) for text in forest.text])
        self.own_links = np.minimum(forest.link_chars, self.own_chars)
        self.chars, self.leaves = self.below(self.own_chars), self.below(
            self.own_chars > 0
        )
        self.link_density = self.below(self.own_links) / (self.chars + 1)
        self.page_share = self.chars / (self.chars[self.root] + 1)

    def is_a(self, group: str) -> np.ndarray:
        return self.group == TAG_GROUP_IDS[group]

    def below(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node's subtree."""
        prefix_sums = counts_to_offsets(values)
        return prefix_sums[self.end] - prefix_sums[:-1]

    def before(self, values: np.ndarray, start: np.ndarray) -> np.ndarray:
        """Sum ``values`` in document order from ``start`` up to, but excluding, each node."""
        prefix_sums = counts_to_offsets(values)
        return prefix_sums[:-1] - prefix_sums[start]

    def of_children(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self.parent, values * (self.depth > 0), len(self.nodes))

    def nearest(self, mask: np.ndarray) -> np.ndarray:
        """Return each node's nearest ancestor-or-self in ``mask``, falling back to the root."""
        ancestor = np.where(mask, self.nodes, self.parent)
        while not np.array_equal(next_ancestor := ancestor[ancestor], ancestor):
            ancestor = next_ancestor
        return ancestor

    def steps_up_to(self, mask: np.ndarray) -> np.ndarray:
        """Return the distance to each node's nearest ancestor-or-self in ``mask``, or a sentinel if there is none."""
        ancestor = self.nearest(mask)
        return np.where(
            mask[ancestor], self.depth - self.depth[ancestor], _MISSING_SENTINEL
        )

    def best_of_page(self, scores: np.ndarray) -> np.ndarray:
        """For each node, return the highest-scoring node on its page. Ties go to the earliest node."""
        return np.lexsort((-scores, self.page))[self.root]

    def holds(self, targets: np.ndarray) -> np.ndarray:
        return (self.nodes <= targets) & (targets < self.end)

    def relation_to(self, anchor: np.ndarray) -> list[np.ndarray]:
        """Return the anchor's and node's distances to their lowest common ancestor, and their relative order."""
        lca_depth = self.depth[self.nearest(self.holds(anchor))]
        return [
            self.depth[anchor] - lca_depth,
            self.depth - lca_depth,
            np.sign(self.nodes - anchor),
        ]

    def siblings(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each node's previous and next sibling, falling back to the node itself."""
        has_next = self.end < self.end[self.parent]
        previous = self.nodes.copy()
        previous[self.end[has_next]] = self.nodes[has_next]
        return previous, np.where(has_next, self.end, self.nodes)


def _find_headlines(dom: ForestArrays) -> np.ndarray:
    """For each node, return its page's first h1 outside links and boilerplate, or the best fallback."""
    content_distance = dom.steps_up_to(dom.hints == _CONTENT)
    in_boilerplate = dom.steps_up_to((dom.hints & ~_CONTENT) > 0) <= 2
    in_aside = dom.steps_up_to((dom.hints & ~(_CONTENT | _EDGE)) > 0) < content_distance
    bonus = 4 * dom.is_a("headline") + 2 * (content_distance < _MISSING_SENTINEL)
    penalty = 2 * in_boilerplate + 5 * in_aside + 5 * (dom.link_density > 0.5)
    return dom.best_of_page(
        (dom.is_a("headline") | dom.is_a("heading")) * (13 + bonus - penalty)
    )


def _attribute_features(
    dom: ForestArrays, is_boilerplate: np.ndarray
) -> list[np.ndarray]:
    boilerplate_ancestor = dom.nearest(is_boilerplate)
    masks = (
        dom.hints == _CONTENT,
        (dom.hints & ~_CONTENT) > 0,
        is_boilerplate,
        dom.loose_hints > 0,
    )
    return [
        *map(dom.is_a, TAG_GROUP_IDS),
        *((dom.hints & bit) > 0 for bit in HINT_BITS.values()),
        *(dom.words >> bucket & 1 for bucket in range(NAME_BUCKETS)),
        *map(dom.steps_up_to, masks),
        *(
            dom.steps_up_to(dom.is_a(group))
            for group in ("article", "section", "landmark", "inset", "list", "table")
        ),
        dom.page_share[boilerplate_ancestor],
        *(dom.words[node] == 0 for node in (dom.nodes, dom.parent)),
        dom.hints[boilerplate_ancestor] == _EDGE,
    ]


def _sibling_features(
    dom: ForestArrays, headline: np.ndarray, lead: np.ndarray
) -> list[np.ndarray]:
    parent = dom.parent
    chars = dom.chars
    leaves = dom.leaves
    signatures = (parent << 16 | dom.hints << 4 | dom.group) * 2 + (leaves > 1)
    _, inverse, counts = np.unique(signatures, return_inverse=True, return_counts=True)
    n_similar = counts[inverse]
    children = dom.of_children(1)
    paragraphs = dom.of_children(dom.is_a("paragraph"))
    # Comments and teasers are repeated records: siblings with the same signature and several text blocks each.
    record = dom.nearest(
        (n_similar > 1) & (leaves > 1) & ~dom.holds(headline) & ~dom.holds(lead)
    )
    # A node's branch is its highest ancestor that does not contain the anchor (lead paragraph or headline).
    branches = [dom.nearest(dom.holds(anchor)[parent]) for anchor in (lead, headline)]
    short_line_ratio = dom.below(
        (dom.own_chars > 0) & (dom.own_chars < 40)
    ) / np.maximum(leaves, 1)
    paragraph_ratio = dom.below(dom.own_chars * dom.is_a("paragraph")) / (chars + 1)
    branch_stats = (
        dom.group,
        leaves,
        dom.link_density,
        n_similar,
        dom.page_share,
        short_line_ratio,
        paragraph_ratio,
    )
    return [
        *(
            n_similar,
            children,
            paragraphs,
            children[parent],
            paragraphs[parent],
            chars / (chars[parent] + 1),
        ),
        *(
            values[node]
            for node in (parent, *dom.siblings())
            for values in (dom.group, chars, dom.link_density)
        ),
        *((dom.depth[record] > 0) * leaves[record], n_similar[record]),
        *(values[branch] for branch in branches for values in branch_stats),
        *(
            values[node]
            for node in (dom.nodes, parent)
            for values in (short_line_ratio, paragraph_ratio)
        ),
    ]


def _similarity_features(dom: ForestArrays, lead: np.ndarray) -> list[np.ndarray]:
    """Measure the structural similarity of each node and its branch to the subtree containing the lead paragraph."""
    contains_lead = dom.holds(lead)
    branch = dom.nearest(contains_lead[dom.parent])
    child_on_path = dom.nodes.copy()
    path_nodes = np.flatnonzero(contains_lead & (dom.depth > 0))
    child_on_path[dom.parent[path_nodes]] = path_nodes
    lead_branch = child_on_path[dom.parent[branch]]
    next_leaf = np.minimum.accumulate(
        np.where(dom.own_chars > 0, dom.nodes, dom.nodes[-1])[::-1]
    )[::-1]

    same_style = dom.style[branch] == dom.style[lead_branch]
    same_start = dom.style[next_leaf[branch]] == dom.style[next_leaf[lead_branch]]
    return [
        *(
            same_style,
            same_start,
            same_style & same_start,
            dom.group[lead_branch],
            dom.group[next_leaf[branch]],
        ),
        dom.style == dom.style[lead],
        dom.style[dom.parent] == dom.style[dom.parent[lead]],
        dom.below(dom.own_chars * (dom.style == dom.style[lead]))[branch]
        / (dom.chars[branch] + 1),
    ]


def node_features(forest: DomForest) -> np.ndarray:
    """Return one feature row per node: tag, attribute hints, subtree densities, siblings and relative position."""
    dom = ForestArrays(forest)
    sentences = dom.below(
        np.array([text.endswith((".", "!", "?", "。")) for text in forest.text])
    )
    densities = [dom.chars, dom.leaves, dom.link_density, dom.page_share]
    densities += [
        dom.chars / (dom.end - dom.nodes),
        sentences / np.maximum(dom.leaves, 1),
    ]

    headline = _find_headlines(dom)
    # A node with boilerplate hints that contains the headline is more likely a misleadingly named wrapper.
    is_boilerplate = ((dom.hints & ~_CONTENT) > 0) & ~dom.holds(headline)
    prose_chars = (dom.own_chars - dom.own_links) * ~is_boilerplate[
        dom.nearest(is_boilerplate)
    ]
    # The main container has the most prose in its direct children; the lead is the first long paragraph.
    main_container = dom.best_of_page(dom.of_children(prose_chars))
    lead = dom.best_of_page((prose_chars >= 80) * (1 + (dom.nodes > headline)))
    positions = [
        dom.depth,
        dom.before(dom.own_chars, dom.root) / (dom.chars[dom.root] + 1),
    ]
    positions += [
        *dom.relation_to(headline),
        *dom.relation_to(main_container),
        *dom.relation_to(lead),
    ]
    positions += [
        dom.before(prose_chars, headline),
        dom.below(prose_chars) / (dom.below(prose_chars)[dom.root] + 1),
    ]
    # Nodes in the same article element as the headline are less likely to be boilerplate.
    positions += [
        dom.is_a("article")[article := dom.nearest(dom.is_a("article"))]
        & dom.holds(headline)[article]
    ]
    positions += [dom.group[lead], dom.group[headline], dom.link_density[headline]]
    positions += [
        dom.depth - dom.depth[lead],
        dom.group == dom.group[lead],
        dom.leaves[dom.root],
    ]
    # Link lists and boilerplate between the lead paragraph and a node suggest that the article has ended.
    positions += [
        dom.before(dom.own_links > 0.5 * dom.own_chars, lead),
        dom.before(is_boilerplate, lead),
    ]

    features = (
        _attribute_features(dom, is_boilerplate)
        + densities
        + positions
        + _sibling_features(dom, headline, lead)
    )
    return np.stack(
        features + _similarity_features(dom, lead), axis=1, dtype=np.float32
    )
