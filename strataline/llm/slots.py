"""Template-based main content extraction: remove a host's constant text from a page and keep the variable slots.

The article is the subtree that contains the headline and most of the variable text, plus any sibling slots that
continue it. A sibling is dropped only when a specific rule excludes it, never just because it is short.
"""

from __future__ import annotations

import heapq
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count
from typing import NamedTuple

from strataline.llm.dom import (
    HEADING_TAGS,
    PROSE_TAGS,
    TEXT_NODE_LABEL,
    BoilerplateEvidence,
    Node,
    TextBlock,
)
from strataline.llm.wrappers import (
    CONSTANT_HOST_RATIO,
    CONSTANT_NODE_RATIO,
    Alignment,
    Wrapper,
    leaf_signature,
    match_trees,
    get_field_label,
    hash_texts,
)

# Without a headline, the minimum fraction of its parent's variable text that a child needs to be the article container.
MIN_ARTICLE_RATIO = 0.6
# A node is optional if it appears on less than this fraction of the pages that contain its parent.
FREQUENT_NODE_RATIO = 0.8
# A run of paragraphs with at least this fraction of constant text is a duplicated article, not one with a boilerplate notice.
DUPLICATE_RATIO = 0.8
# Minimum length for text to count as prose, rather than a name or a date, even without sentence-ending punctuation.
MIN_PROSE_CHARS = 80
SENTENCE_END_PATTERN = re.compile(r"[.!?…。！？؟।][\"'”“’»«)」]*$")


class Template(NamedTuple):
    """A host's `wrapper` and its frequent texts, each keyed by a path hash followed by a text hash.

    `constants` occur in most of the host's articles and `refrains` in nearly all. `labels` prefix its metadata fields.
    """

    wrapper: Wrapper | None = None
    constants: frozenset[str] = frozenset()
    refrains: frozenset[str] = frozenset()
    labels: frozenset[str] = frozenset()

    @classmethod
    def from_stored(cls, wrapper_json: str | None, *key_lists: str | None) -> Template:
        return cls(
            wrapper_json and Wrapper.from_json(wrapper_json),
            *(frozenset((keys or "").split()) for keys in key_lists),
        )


@dataclass(slots=True)
class _AlignedNode:
    """A page node annotated with statistics from the `n_pages` pages of the host that contain it.

    A leaf stores its variable `blocks`, and its `weight` is its average amount of non-link text across the host.
    `is_framed` is set if it starts with template text. Boilerplate `evidence` hides the node until it is cleared.
    `repeats` is set if it has siblings with the same label, on this page or any other page of the host.
    """

    label: str
    evidence: int
    n_pages: int
    children: list[_AlignedNode]
    blocks: list[TextBlock]
    weight: float = 0
    is_framed: bool = False
    repeats: bool = False

    def parts(self) -> list[_AlignedNode]:
        return [child for child in self.children if not child.evidence]

    def leaves(self) -> list[_AlignedNode]:
        return (
            [self]
            if self.label == TEXT_NODE_LABEL
            else [leaf for part in self.parts() for leaf in part.leaves()]
        )

    def all_blocks(self) -> list[TextBlock]:
        return [block for leaf in self.leaves() for block in leaf.blocks]

    def body(self) -> float:
        """Return the total weight of the subtree, excluding headlines."""
        return (
            0
            if self.label == "h1"
            else self.weight + sum(part.body() for part in self.parts())
        )

    def find(self, label: str) -> _AlignedNode | None:
        """Return the first element with this label that contains variable text."""
        if self.label == label and self.all_blocks():
            return self
        return next(filter(None, (part.find(label) for part in self.parts())), None)


def _size(blocks: list[TextBlock]) -> int:
    return sum(len(block.text) for block in blocks)


def _is_prose(block: TextBlock) -> bool:
    return block.tag not in HEADING_TAGS and bool(
        block.plain_chars >= MIN_PROSE_CHARS or SENTENCE_END_PATTERN.search(block.text)
    )


def _is_link_heavy(blocks: list[TextBlock]) -> bool:
    return 3 * sum(block.plain_chars for block in blocks) < _size(blocks)


def _align_page(page: Node, template: Template) -> _AlignedNode:
    """Align a page with its host's wrapper and remove the template text block by block."""
    wrapper = template.wrapper or Wrapper(page.label, 0, 0, 0, {}, [])
    template_leaves = []

    def is_constant(leaf: Node, keys: list[str], matched: Wrapper | None) -> bool:
        min_pages = (
            max(
                2,
                CONSTANT_NODE_RATIO * matched.n_pages,
                CONSTANT_HOST_RATIO * wrapper.n_pages,
            )
            if matched
            else 0
        )
        return template.constants.issuperset(keys) or bool(
            matched and matched.texts.get(leaf_signature(leaf), 0) >= min_pages
        )

    def fill_slot(
        slot: _AlignedNode,
        leaf: Node,
        path: str,
        matched: Wrapper | None,
        in_article: bool,
    ) -> None:
        keys = [path + hash_texts(block.text) for block in leaf.blocks]
        variable_blocks = [
            block
            for block, key in zip(leaf.blocks, keys)
            if key not in template.refrains
        ]
        if not variable_blocks or (not in_article and is_constant(leaf, keys, matched)):
            template_leaves.append((slot, leaf))
            slot.is_framed = True
            return
        is_duplicate = len(leaf.blocks) > len(variable_blocks) + 1 and _size(
            variable_blocks
        ) <= (1 - DUPLICATE_RATIO) * _size(leaf.blocks)
        slot.blocks = leaf.blocks if is_duplicate else variable_blocks
        avg_weight = (
            matched.weight / matched.n_pages
            if matched
            else sum(block.plain_chars for block in leaf.blocks)
        )
        slot.weight = max(avg_weight * _size(slot.blocks) / _size(leaf.blocks), 1e-3)
        slot.is_framed = (
            bool(field_label := get_field_label(leaf))
            and path + hash_texts(field_label) in template.labels
        )

    def visit(
        node: Node,
        matched: Wrapper | None,
        alignment: Alignment,
        parent_path: str,
        in_article: bool,
    ) -> _AlignedNode:
        path = hash_texts(parent_path, node.label)
        matches = {
            page_idx: (matched.children[wrapper_idx], nested)
            for page_idx, wrapper_idx, nested in alignment
        }
        children_in_article = node.label == "article" or (
            in_article and node.label in ("h1", "header")
        )
        # Ignore a boilerplate class that the node has on only a minority of pages: it describes those pages, not the node.
        is_outlier = (
            matched
            and 2 * matched.n_marked < matched.n_pages
            and node.evidence < BoilerplateEvidence.FIRM
        )
        slot = _AlignedNode(
            node.label,
            BoilerplateEvidence.NONE if is_outlier else node.evidence,
            matched.n_pages if matched else 0,
            [],
            [],
        )
        for idx, child in enumerate(node.children):
            slot.children.append(
                visit(child, *matches.get(idx, (None, [])), path, children_in_article)
            )
        for siblings in (node.children, matched.children if matched else []):
            if len(siblings) > 1:
                label_counts = Counter(sibling.label for sibling in siblings)
                for child in slot.children:
                    child.repeats |= label_counts[child.label] > 1
        if node.blocks:
            fill_slot(slot, node, path, matched, in_article)
        return slot

    root = visit(page, wrapper, match_trees(page, wrapper)[1], "", False)
    if template_leaves and not any(
        leaf.weight >= 1 and not leaf.is_framed for leaf in _iter_body_leaves(root)
    ):
        # At most a headline or a counter varies, so the host duplicates one article. Restore the longest constant leaf.
        slot, leaf = max(
            template_leaves,
            key=lambda pair: sum(block.plain_chars for block in pair[1].blocks),
        )
        if sum(map(_is_prose, leaf.blocks)) > 1:
            slot.blocks, slot.weight, slot.is_framed = (
                leaf.blocks,
                _size(leaf.blocks),
                False,
            )
    return root


def _iter_body_leaves(node: _AlignedNode) -> Iterator[_AlignedNode]:
    """Yield the leaves of a subtree, skipping headlines and elements with firm boilerplate evidence."""
    if node.label == TEXT_NODE_LABEL:
        yield node
    for child in node.children:
        if child.label != "h1" and child.evidence < BoilerplateEvidence.FIRM:
            yield from _iter_body_leaves(child)


def _contains_article_tag(node: _AlignedNode) -> bool:
    return node.label == "article" or any(map(_contains_article_tag, node.parts()))


def _clear_false_boilerplate(root: _AlignedNode) -> None:
    """Clear the boilerplate evidence on flagged elements that actually contain the article, highest weight first."""
    queue, tiebreaker, visible_weight = [], count(), root.body()

    def enqueue(node: _AlignedNode, allow_fallback: bool) -> None:
        allow_fallback = allow_fallback or node.label == "article"
        for child in node.children:
            if child.evidence:
                hidden_weight = sum(leaf.weight for leaf in _iter_body_leaves(child))
                heapq.heappush(
                    queue, (-hidden_weight, next(tiebreaker), child, allow_fallback)
                )
            else:
                enqueue(child, allow_fallback)

    def contains_article(
        node: _AlignedNode, hidden_weight: float, allow_fallback: bool
    ) -> bool:
        headline = node.find("h1")
        if node.find("main") or (
            headline and node.find("article") and not root.find("article")
        ):
            return True
        if hidden_weight > visible_weight and (
            headline or node.evidence == BoilerplateEvidence.MIXED
        ):
            return not (node.evidence == BoilerplateEvidence.FIRM and root.find("h1"))
        if (
            headline
            and (headline.n_pages > 1 or node.evidence == BoilerplateEvidence.MIXED)
            and not root.find("h1")
        ):
            return node.evidence < BoilerplateEvidence.FIRM
        return (
            node.evidence < BoilerplateEvidence.FIRM
            and allow_fallback
            and visible_weight < 1 <= hidden_weight
        )

    # A page with no other text falls back to weakly flagged boilerplate, unless it has an `article` element elsewhere.
    enqueue(root, not _contains_article_tag(root))
    while queue:
        neg_weight, _, node, allow_fallback = heapq.heappop(queue)
        if contains_article(node, -neg_weight, allow_fallback):
            node.evidence, visible_weight = (
                BoilerplateEvidence.NONE,
                visible_weight + node.body(),
            )
            enqueue(node, allow_fallback)


def _find_article_container(
    node: _AlignedNode, parts: list[_AlignedNode]
) -> _AlignedNode | None:
    """Return the child that contains the core of the article, or None if the article spans the children."""
    if node.label == "article" or not parts:
        return None
    largest = max(parts, key=_AlignedNode.body)
    headline_parts = [part for part in parts if part.find("h1")]
    if article_parts := [
        part for part in headline_parts or [largest] if part.find("article")
    ]:
        return max(article_parts, key=_AlignedNode.body)
    if headline_parts:
        best = max(headline_parts, key=_AlignedNode.body)
        return best if len(parts) == 1 or best.body() >= MIN_PROSE_CHARS else None
    has_peers = any(
        part.label in (TEXT_NODE_LABEL, largest.label)
        for part in parts
        if part is not largest
    )
    is_dominant = (
        largest.label != TEXT_NODE_LABEL
        and not has_peers
        and largest.body() >= MIN_ARTICLE_RATIO * node.body()
    )
    return largest if is_dominant else None


def _is_record(node: _AlignedNode) -> bool:
    """Check whether a node looks like a comment or teaser: template text, a name, a date or a link, followed by prose."""
    first, *rest = node.all_blocks()
    if not node.leaves()[0].blocks:
        return _is_prose(first)
    is_list_item = first.tag == "li" and not node.label.startswith("li")
    is_label = (
        first.tag not in HEADING_TAGS and not is_list_item and not _is_prose(first)
    )
    return (is_label or _is_link_heavy([first])) and any(map(_is_prose, rest))


def _find_repeated_runs(node: _AlignedNode) -> list[list[_AlignedNode]]:
    """Group repeated children by label. Tables and sections are excluded because they are part of an article's structure."""
    by_label = defaultdict(list)
    for part in node.parts():
        if (
            part.repeats
            and part.label.partition(".")[0] in ("article", "div", "li")
            and part.all_blocks()
        ):
            by_label[part.label].append(part)
    # A single `div` without a class is too generic to treat as a record.
    return [
        parts for label, parts in by_label.items() if len(parts) > 1 or label != "div"
    ]


def _is_list_of_records(node: _AlignedNode, is_suspect: bool) -> bool:
    """Check whether a node consists mostly of repeated nodes, which must also look like records unless `is_suspect`."""
    min_weight = MIN_ARTICLE_RATIO * node.body()
    for parts in _find_repeated_runs(node):
        if sum(map(_AlignedNode.body, parts)) >= min_weight:
            return is_suspect or all(map(_is_record, parts))
    return any(
        part.body() >= min_weight and _is_list_of_records(part, is_suspect)
        for part in node.parts()
    )


def _is_aside(
    part: _AlignedNode, is_suspect: bool = False, is_smaller: bool = False
) -> bool:
    blocks = part.all_blocks()
    is_teaser = is_smaller and len(blocks) <= 3 and _is_link_heavy(blocks[:1])
    return is_teaser or _is_link_heavy(blocks) or _is_list_of_records(part, is_suspect)


def _is_metadata_field(part: _AlignedNode, crossed_template: bool) -> bool:
    """Check whether a node is a single generic block that starts with a field label or is a phrase set off by template text."""
    first, *rest = part.all_blocks()
    if rest or first.tag in PROSE_TAGS or first.tag in ("td", "th"):
        return False
    return any(leaf.is_framed for leaf in part.leaves() if leaf.blocks) or (
        crossed_template and not _is_prose(first)
    )


def _iter_continuation_siblings(
    node: _AlignedNode, container: _AlignedNode, step: int
) -> Iterator[_AlignedNode]:
    """Yield the siblings after (`step` 1) or before (-1) the container that continue the article, nearest first."""
    parts = node.parts()[::step]
    has_headline = container.find("h1")
    has_article_tag = container.find("article")
    container_weight = container.body()
    record_ids = {
        id(part)
        for run in _find_repeated_runs(node)
        if all(map(_is_record, run))
        for part in run
    }
    crossed_template = not container.leaves()[::step][-1].blocks
    for part in parts[[sibling is container for sibling in parts].index(True) + 1 :]:
        crossed_template = crossed_template or any(
            leaf.is_framed for leaf in part.leaves()[::step][:1]
        )
        is_optional = 0 < part.n_pages < FREQUENT_NODE_RATIO * container.n_pages
        is_smaller = part.body() < container_weight
        is_article_complete = (
            has_article_tag
            and (has_headline or step > 0)
            and (is_smaller or container_weight >= MIN_PROSE_CHARS)
        )
        if not part.all_blocks() or _is_aside(
            part, is_optional or is_article_complete, is_smaller
        ):
            continue
        if part.label == container.label or part.find("article"):
            is_continuation = True
        elif id(part) in record_ids or (has_headline and step < 0 and is_smaller):
            is_continuation = False
        elif is_article_complete:
            is_continuation = part.label.startswith("section") and not is_optional
        else:
            is_continuation = not (
                is_smaller and _is_metadata_field(part, crossed_template)
            )
        if is_continuation:
            yield part


def _merge_headline_and_body(node: _AlignedNode) -> _AlignedNode | None:
    """If the headline and body are sibling elements, wrap them and everything between them in a new container node."""
    parts = node.parts()
    headline_idx = next(
        (idx for idx, part in enumerate(parts) if part.find("h1")), len(parts)
    )
    body_indices = [
        idx
        for idx in range(headline_idx + 1, len(parts))
        if parts[idx].all_blocks() and not _is_aside(parts[idx])
    ]
    if (
        node.label == "article"
        or not body_indices
        or any(parts[idx].label == TEXT_NODE_LABEL for idx in body_indices)
    ):
        return None
    body_idx = max(body_indices, key=lambda idx: parts[idx].body())
    if parts[body_idx].body() < MIN_PROSE_CHARS:
        return None
    container = _AlignedNode(
        parts[body_idx].label,
        BoilerplateEvidence.NONE,
        parts[body_idx].n_pages,
        parts[headline_idx : body_idx + 1],
        [],
    )
    node.children = [*parts[:headline_idx], container, *parts[body_idx + 1 :]]
    return container


def _extract_article_blocks(node: _AlignedNode) -> list[TextBlock]:
    parts = [part for part in node.parts() if part.all_blocks()]
    article_child = _find_article_container(node, parts)
    if container := article_child or _merge_headline_and_body(node):
        before, after = (
            list(_iter_continuation_siblings(node, container, step))[::step]
            for step in (-1, 1)
        )
        return [
            *_flatten_blocks(before),
            *(
                _extract_article_blocks(article_child)
                if article_child
                else container.all_blocks()
            ),
            *_flatten_blocks(after),
        ]
    if node.label == "body":
        # An article directly under `body` has the navigation menus as siblings, so trim them from both ends.
        content_indices = [
            idx
            for idx, part in enumerate(parts)
            if part.label in (TEXT_NODE_LABEL, "h1")
            or not _is_link_heavy(part.all_blocks())
        ]
        return _flatten_blocks(
            parts[content_indices[0] : content_indices[-1] + 1]
            if content_indices
            else []
        )
    return node.all_blocks()


def _flatten_blocks(parts: list[_AlignedNode]) -> list[TextBlock]:
    return [block for part in parts for block in part.all_blocks()]


def extract_main_blocks(page: Node, template: Template) -> list[str]:
    """Return the text blocks of a page's article in document order. With an empty template, every node counts as variable."""
    _clear_false_boilerplate(root := _align_page(page, template))
    is_navigation_only = not (
        any(block.plain_chars for block in root.all_blocks()) or root.find("article")
    )
    return (
        []
        if is_navigation_only
        else [block.text for block in _extract_article_blocks(root)]
    )
