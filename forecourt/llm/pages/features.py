"""Vectorised feature extraction for the DOM nodes of a batch of pages."""

from collections.abc import Iterator, Sequence

import numpy as np

from forecourt.llm.pages.dom import CUES, Node

_TAG_KINDS = (
    "p",
    "h1",
    "h2 h3 h4 h5 h6",
    "li dt dd",
    "ul ol dl menu",
    "td th tr",
    "blockquote pre figure figcaption",
    "div section",
    "article",
    "main",
)
_KIND_OF_TAG = {
    tag: kind for kind, tags in enumerate(_TAG_KINDS) for tag in tags.split()
} | {"": len(_TAG_KINDS)}
_CUE = {name: 1 << bit for bit, name in enumerate(CUES)}
_ABSENT = -1


class Forest:
    """The DOM trees of several pages in columnar form. Nodes are in document order, so each subtree is contiguous."""

    def __init__(self, pages: Sequence[Sequence[Node]]) -> None:
        sizes = np.array([len(page) for page in pages])
        self.nodes = Node(*zip(*(node for page in pages for node in page), strict=True))
        self.roots = np.cumsum(sizes) - sizes
        self.root = np.repeat(self.roots, sizes)
        self.parent = np.array(self.nodes.parent) + self.root
        self.place = np.arange(len(self.root))
        self.depth, self.cues = np.array(self.nodes.depth), np.array(self.nodes.cues)
        self.kind = np.array([_KIND_OF_TAG.get(tag, _ABSENT) for tag in self.nodes.tag])
        self.own_chars = np.array([len(text) for text in self.nodes.text])
        last_child = self.place.copy()
        np.maximum.at(last_child, self.parent, self.place)
        self.end = _resolve_pointers(last_child) + 1

    def subtree(self, values: Sequence) -> np.ndarray:
        prefix_sums = np.concatenate([[0], np.cumsum(values)])
        return prefix_sums[self.end] - prefix_sums[self.place]

    def nearest(self, mask: np.ndarray) -> np.ndarray:
        """Return each node's nearest ancestor-or-self where `mask` is true, falling back to the root."""
        return _resolve_pointers(np.where(mask, self.place, self.parent))

    def best_of_page(self, scores: np.ndarray) -> np.ndarray:
        """For each node, return the index of the highest-scoring node on its page. Ties go to the first."""
        return np.lexsort((-scores, self.root))[self.root]

    def holds(self, ancestor: np.ndarray, descendant: np.ndarray) -> np.ndarray:
        return (ancestor <= descendant) & (descendant < self.end[ancestor])


def _resolve_pointers(pointers: np.ndarray) -> np.ndarray:
    """Resolve each pointer chain to its end by pointer jumping, in a logarithmic number of steps."""
    while (pointers != (next_pointers := pointers[pointers])).any():
        pointers = next_pointers
    return pointers


def _find_siblings(forest: Forest) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each node's previous sibling, next sibling, and group id, grouping by parent, tag and classes."""
    after_subtree = np.minimum(forest.end, len(forest.place) - 1)
    next_sibling = np.where(
        (forest.end < forest.end[forest.parent]), after_subtree, _ABSENT
    )
    prev_sibling = np.full(len(next_sibling), _ABSENT)
    prev_sibling[next_sibling[next_sibling != _ABSENT]] = forest.place[
        next_sibling != _ABSENT
    ]
    group_ids: dict[tuple, int] = {}
    group_keys = zip(
        forest.parent.tolist(), forest.nodes.tag, forest.nodes.classes, strict=True
    )
    return (
        prev_sibling,
        next_sibling,
        np.array([group_ids.setdefault(key, len(group_ids)) for key in group_keys]),
    )


def _iter_feature_columns(forest: Forest) -> Iterator[np.ndarray]:
    nodes = forest.nodes
    parent = forest.parent
    root = forest.root
    index = forest.place
    depth = forest.depth
    own_nonlink_chars = forest.own_chars - np.array(nodes.link_chars)
    chars, nonlink_chars, blocks = (
        forest.subtree(x)
        for x in (forest.own_chars, own_nonlink_chars, forest.own_chars > 0)
    )
    link_density = 1 - nonlink_chars / np.maximum(chars, 1)
    avg_chars = chars / np.maximum(blocks, 1)
    page_share = nonlink_chars / np.maximum(nonlink_chars[root], 1)
    paragraph_share = forest.subtree(
        own_nonlink_chars * (forest.kind == _KIND_OF_TAG["p"])
    ) / np.maximum(chars, 1)

    # Node attributes and subtree density features.
    yield from (forest.kind == kind for kind in range(len(_TAG_KINDS) + 1))
    yield from (forest.cues & bit > 0 for bit in _CUE.values())
    yield from (
        depth,
        chars,
        blocks,
        link_density,
        avg_chars,
        page_share,
        paragraph_share,
    )
    yield chars / (forest.subtree(nodes.inline_tags) + forest.end - index)
    yield forest.subtree(
        [text.count(".") + text.count(",") for text in nodes.text]
    ) / np.maximum(chars, 1)
    yield forest.subtree(["©" in text for text in nodes.text]) / np.maximum(blocks, 1)
    yield forest.subtree(nodes.controls) / np.maximum(blocks, 1)

    # Position relative to the title (the longest `h1`), its enclosing elements, and the densest container.
    is_title = forest.kind == _KIND_OF_TAG["h1"]
    is_boilerplate = forest.cues & ~(_CUE["content"] | _CUE["header"]) > 0
    title = forest.best_of_page(is_title * (nonlink_chars + 1))
    title_container = forest.nearest(nonlink_chars > nonlink_chars[title] + 40)[title]
    is_candidate = ~is_boilerplate[forest.nearest(is_boilerplate)] | forest.holds(
        forest.nearest(is_boilerplate), title
    )
    # Wrappers around a single block do not count as its container.
    container = forest.nearest((blocks > 1) | (forest.cues > 0))[parent]
    densest = forest.best_of_page(
        np.bincount(
            container, own_nonlink_chars * np.where(is_candidate, 1, 0.05), len(index)
        )
    )
    yield is_title[title]
    for ref_node in (title, parent[title], title_container, densest):
        yield from (
            forest.holds(ref_node, index),
            forest.holds(index, ref_node),
            np.sign(index - ref_node),
        )
        yield from (depth - depth[ref_node], link_density[ref_node])
        yield depth[ref_node] - depth[forest.nearest(forest.holds(index, ref_node))]

    # Features of the nearest ancestor matching each cue category or semantic tag.
    tag_masks = [
        forest.kind == _KIND_OF_TAG["article"],
        forest.kind == _KIND_OF_TAG["main"],
    ]
    for mask in (
        is_boilerplate,
        *(forest.cues & _CUE[cue] > 0 for cue in ("content", "header", "comment")),
        *tag_masks,
    ):
        match = forest.nearest(mask)
        for col in (
            depth - depth[match],
            page_share[match],
            forest.holds(match, title),
            forest.holds(match, densest),
        ):
            yield np.where(mask[match], col, _ABSENT)

    # Features of the siblings, the parent, and the parent's container.
    prev_sibling, next_sibling, group_id = _find_siblings(forest)
    group_size = np.bincount(group_id)[group_id]
    n_siblings = np.bincount(parent)[parent]
    group_share = np.bincount(group_id, chars)[group_id] / np.maximum(chars[parent], 1)
    yield from (
        n_siblings,
        group_size,
        group_share,
        chars / np.maximum(chars[parent], 1),
    )
    outermost = forest.nearest(n_siblings > 1)
    yield from (
        container == densest,
        container == container[title],
        group_size[outermost],
        group_share[outermost],
    )
    for neighbour in (prev_sibling, next_sibling, parent, container[parent]):
        for col in (
            forest.kind,
            link_density,
            avg_chars,
            blocks,
            page_share,
            group_size,
            forest.holds(index, title),
        ):
            yield np.where(neighbour == _ABSENT, _ABSENT, col[neighbour])


def node_features(forest: Forest) -> np.ndarray:
    """Return the feature matrix, with shape (n_features, n_nodes)."""
    return np.array(list(_iter_feature_columns(forest)), np.float32)
