"""Wrapper induction: align the DOM trees of a host's pages and collect statistics for each node.

Trees are aligned by simple tree matching (Yang, 1991). A wrapper records which leaves have the same text on most pages,
how much text the others usually hold, which nodes are optional, and how often the markup flags a node as boilerplate.
"""

from __future__ import annotations

import heapq
import json
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import xxhash

from strataline.llm.dom import HEADING_TAGS, PROSE_TAGS, Node

# A wrapper keeps only the most frequent nodes. Template text outside them is detected through the host's `constants`.
MAX_WRAPPER_NODES = 1_000
MAX_WRAPPER_CHILDREN = 64
N_TEXT_COUNTERS = 8
# A text is template if it fills its node on these fractions of the pages with that node and of all pages, respectively.
CONSTANT_NODE_RATIO = 0.6
CONSTANT_HOST_RATIO = 0.2
# Within an article body, a block must reach this higher fraction and minimum page count to be treated as template.
CONSTANT_STORY_RATIO = 0.9
MIN_STORIES_FOR_CONSTANT = 5

# The matched children of two matched nodes, as (left index, right index, alignment of their own children).
Alignment = list[tuple[int, int, "Alignment"]]


def hash_texts(*texts: str) -> str:
    return xxhash.xxh64_hexdigest("\n".join(texts).encode())


def leaf_signature(leaf: Node) -> str:
    return hash_texts(*(block.text for block in leaf.blocks))


def story_signature(page: Node) -> str:
    """Return an article fingerprint that is stable across crawls even if counters, teasers or comments change."""
    blocks = list(page.unmarked_blocks())
    headings = [block.text for block in blocks if block.tag == "h1"]
    return hash_texts(
        page.title,
        *headings,
        max(blocks, key=lambda block: block.plain_chars).text if blocks else "",
    )


def get_field_label(leaf: Node) -> str | None:
    """Return the first word of a leaf that may be a labelled field, such as a date, or None otherwise.

    A leaf qualifies if it has a single block that is neither prose nor a heading.
    """
    first, *rest = leaf.blocks
    return (
        None
        if rest or first.tag in PROSE_TAGS or first.tag in HEADING_TAGS
        else first.text.partition(" ")[0]
    )


def iter_leaves_with_paths(
    node: Node, parent_path: str = ""
) -> Iterator[tuple[str, Node]]:
    """Yield (path, leaf) for every leaf, where the path is a hash of the labels from the root to the leaf."""
    path = hash_texts(parent_path, node.label)
    if node.blocks:
        yield path, node
    for child in node.children:
        yield from iter_leaves_with_paths(child, path)


@dataclass
class Wrapper:
    """A template node that appears on `n_pages` pages and is marked as boilerplate on `n_marked` of them.

    `weight` is its total count of plain-text characters, and `texts` counts its most frequent text signatures.
    """

    label: str
    n_pages: int
    n_marked: int
    weight: int
    texts: dict[str, int]
    children: list[Wrapper]

    @classmethod
    def of_page(cls, node: Node) -> Wrapper:
        weight = sum(block.plain_chars for block in node.blocks)
        texts = {leaf_signature(node): 1} if node.blocks else {}
        return cls(
            node.label,
            1,
            int(node.evidence > 0),
            weight,
            texts,
            list(map(cls.of_page, node.children)),
        )

    @classmethod
    def from_json(cls, text: str) -> Wrapper:
        def build_node(fields: list) -> Wrapper:
            return cls(*fields[:-1], [build_node(child) for child in fields[-1]])

        return build_node(json.loads(text))

    def to_json(self) -> str:
        return json.dumps(
            self, default=lambda node: list(vars(node).values()), separators=(",", ":")
        )

    def prune(self) -> Wrapper:
        """Prune the tree in place to its size limits, working top-down and keeping the nodes with the most pages."""
        tiebreaker = count()
        queue = [(0, next(tiebreaker), self)]
        retained_nodes = {}
        while queue and len(retained_nodes) < MAX_WRAPPER_NODES:
            node = heapq.heappop(queue)[-1]
            retained_nodes[id(node)] = node
            for child in sorted(node.children, key=lambda child: -child.n_pages)[
                :MAX_WRAPPER_CHILDREN
            ]:
                heapq.heappush(queue, (-child.n_pages, next(tiebreaker), child))
        for node in retained_nodes.values():
            node.children = [
                child for child in node.children if id(child) in retained_nodes
            ]
        return self


def match_trees(left: Node | Wrapper, right: Wrapper) -> tuple[int, Alignment]:
    """Return the size and alignment of the maximum matching of two trees that preserves labels, order and parents.

    `row[j]` is the best matching of the left children so far with the first `j` right children, stored as its size
    and a linked list of pairs.
    """
    row = [(0, None)] * (len(right.children) + 1)
    for left_idx, left_child in enumerate(left.children):
        prev_row, row = row, row[:1]
        for right_idx, right_child in enumerate(right.children):
            best = (
                row[-1]
                if row[-1][0] > prev_row[right_idx + 1][0]
                else prev_row[right_idx + 1]
            )
            if left_child.label == right_child.label:
                (size, child_pairs), (prev_size, prev_link) = (
                    match_trees(left_child, right_child),
                    prev_row[right_idx],
                )
                if prev_size + size > best[0]:
                    best = (
                        prev_size + size,
                        ((left_idx, right_idx, child_pairs), prev_link),
                    )
            row.append(best)
    (size, link), pairs = row[-1], []
    while link:
        pair, link = link
        pairs.append(pair)
    return size + 1, pairs[::-1]


def _merge_frequent_texts(
    left: dict[str, int], right: dict[str, int]
) -> dict[str, int]:
    """Merge two Misra-Gries summaries."""
    ranked = (Counter(left) + Counter(right)).most_common() if left or right else []
    cutoff = ranked[N_TEXT_COUNTERS][1] if len(ranked) > N_TEXT_COUNTERS else 0
    return {text: n_pages - cutoff for text, n_pages in ranked if n_pages > cutoff}


def merge_wrappers(left: Wrapper, right: Wrapper) -> Wrapper:
    """Merge two wrappers, combining matched nodes and keeping unmatched nodes as optional."""

    def merge_nodes(first: Wrapper, second: Wrapper, pairs: Alignment) -> Wrapper:
        children, first_start, second_start = [], 0, 0
        for first_idx, second_idx, child_pairs in pairs:
            children += (
                first.children[first_start:first_idx]
                + second.children[second_start:second_idx]
            )
            children.append(
                merge_nodes(
                    first.children[first_idx], second.children[second_idx], child_pairs
                )
            )
            first_start = first_idx + 1
            second_start = second_idx + 1
        children += first.children[first_start:] + second.children[second_start:]
        totals = (
            first.n_pages + second.n_pages,
            first.n_marked + second.n_marked,
            first.weight + second.weight,
        )
        return Wrapper(
            first.label,
            *totals,
            _merge_frequent_texts(first.texts, second.texts),
            children,
        )

    return merge_nodes(left, right, match_trees(left, right)[1]).prune()
