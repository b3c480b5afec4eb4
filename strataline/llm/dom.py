"""Parse a web page into a tree of layout elements whose leaves are sequences of text blocks.

Inline markup is merged into the surrounding text, and plain paragraphs, lists and subheadings only delimit blocks, so
articles with the same layout produce the same tree regardless of length. All visible text is retained. Tags or classes
that suggest boilerplate, such as menus or ads, are only recorded as evidence to weigh against the host's other pages.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from enum import IntEnum
from html.parser import HTMLParser
from typing import NamedTuple

TEXT_NODE_LABEL = "#text"
# Elements nested deeper than this are flattened without losing text. Browsers apply a similar limit.
MAX_DEPTH = 100

# HTML tags grouped by layout behaviour.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
NON_CONTENT_TAGS = frozenset(
    "button iframe noscript object script select style svg template textarea title".split()
)
BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())
LAYOUT_TAGS = BOILERPLATE_TAGS | frozenset(
    "article center div h1 header main section table td th tr".split()
)
PROSE_TAGS = frozenset(
    "address blockquote caption dd details dl dt figcaption figure h2 h3 h4 h5 h6 hr li ol p pre summary ul".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCK_TAGS = LAYOUT_TAGS | PROSE_TAGS
# Maps a start tag to the open elements it implicitly closes, in addition to `p`.
IMPLIED_END_TAGS = {
    "li": "li",
    "dd": "dd dt",
    "dt": "dd dt",
    "td": "td th",
    "th": "td th",
    "tr": "td th tr",
}

# Keywords in a class, id or role that commonly indicate boilerplate.
AD_KEYWORDS = frozenset(
    "ad ads advert adverts advertisement promo sponsor sponsored".split()
)
COMMENT_KEYWORDS = frozenset("comment comments replies reply".split())
BOILERPLATE_KEYWORDS = (AD_KEYWORDS | COMMENT_KEYWORDS) | frozenset(
    "banner breadcrumb breadcrumbs complementary consent contentinfo cookie cookies footer masthead menu nav navbar "
    "navigation newsletter notice pagination popup related share sidebar social subscribe".split()
)
# Keywords that indicate the article, and prefixes and suffixes of names that describe state rather than purpose.
ARTICLE_KEYWORDS = frozenset("article content entry main post story".split())
MODIFIER_PREFIXES = frozenset("category has is no tag topic with without".split())
MODIFIER_SUFFIXES = frozenset("allowed closed disabled enabled free open".split())


class BoilerplateEvidence(IntEnum):
    """How strongly an element's markup indicates that it is boilerplate."""

    NONE = 0
    MIXED = 1
    LIKELY = 2
    FIRM = 3


class TextBlock(NamedTuple):
    """A block of text with its non-link character count and enclosing tag."""

    text: str
    plain_chars: int
    tag: str


@dataclass(slots=True)
class Node:
    """An element labelled by its tag and first class, or a `TEXT_NODE_LABEL` leaf. The root holds the page `title`."""

    label: str
    evidence: int = BoilerplateEvidence.NONE
    children: list[Node] = field(default_factory=list)
    blocks: list[TextBlock] = field(default_factory=list)
    title: str = ""

    def unmarked_blocks(self) -> Iterator[TextBlock]:
        yield from self.blocks
        for child in self.children:
            if child.evidence <= BoilerplateEvidence.MIXED:
                yield from child.unmarked_blocks()


class _OpenElement(NamedTuple):
    """Parser state inside an open element. `block` is the stack index of the nearest block element."""

    tag: str
    node: Node
    depth: int = 0
    block: int = 0
    is_muted: bool = False
    is_link: bool = False


def _build_label(tag: str, attributes: dict[str, str | None]) -> str:
    """Build a node label from the tag and first class or id, stripping digits because they are often page-specific."""
    names = (attributes.get("class") or attributes.get("id") or "").split()
    return (
        f"{tag}.{re.sub('[0-9]+', '', names[0])[:40]}"
        if names and tag not in ("article", "main", "h1")
        else tag
    )


def _get_boilerplate_evidence(
    tag: str, attributes: dict[str, str | None], in_article: bool
) -> BoilerplateEvidence:
    names = (
        " ".join(attributes.get(name) or "" for name in ("class", "id", "role"))
        .lower()
        .split()
    )
    names = filter(None, (re.findall("[a-z]+", name) for name in names))
    names = [
        set(name)
        for name in names
        if name[0] not in MODIFIER_PREFIXES and name[-1] not in MODIFIER_SUFFIXES
    ]
    words = set().union(*names)
    if tag in ("article", "main"):
        words &= {"comment"}
    elif tag not in BLOCK_TAGS or tag in HEADING_TAGS:
        words &= AD_KEYWORDS
    if tag in BOILERPLATE_TAGS:
        return BoilerplateEvidence.LIKELY if tag == "form" else BoilerplateEvidence.FIRM
    if not (
        words & BOILERPLATE_KEYWORDS or ("header" in (tag, *words) and not in_article)
    ):
        return BoilerplateEvidence.NONE
    if (
        any(
            name & ARTICLE_KEYWORDS and not name & BOILERPLATE_KEYWORDS
            for name in names
        )
        and not words & COMMENT_KEYWORDS
    ):
        return BoilerplateEvidence.MIXED
    return (
        BoilerplateEvidence.FIRM
        if words & (AD_KEYWORDS | COMMENT_KEYWORDS)
        else BoilerplateEvidence.LIKELY
    )


def _classify_element(
    tag: str, attributes: dict[str, str | None], in_article: bool
) -> tuple[str | None, bool, BoilerplateEvidence]:
    """Return the label (None for non-layout elements), whether the text is excluded, and the boilerplate evidence."""
    evidence = _get_boilerplate_evidence(tag, attributes, in_article)
    is_block = tag in BLOCK_TAGS
    is_layout = tag in LAYOUT_TAGS or (is_block and ("class" in attributes or evidence))
    is_hidden = "hidden" in attributes or "display:none" in (
        attributes.get("style") or ""
    ).replace(" ", "")
    is_inline_ad = bool(evidence) and not is_block
    return (
        _build_label(tag, attributes) if is_layout else None,
        is_hidden or is_inline_ad or tag in NON_CONTENT_TAGS,
        evidence,
    )


class _TreeBuilder(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.stack = [_OpenElement("body", Node("body"))]
        self.n_open: defaultdict[str, int] = defaultdict(int)
        self.kinds: dict[tuple, tuple[str | None, bool, BoilerplateEvidence]] = {}
        self.pending: list[str] = []
        self.link_chars = 0

    def end_block(self) -> None:
        if self.pending and (text := " ".join("".join(self.pending).split())):
            siblings = self.stack[-1].node.children
            if not siblings or siblings[-1].label != TEXT_NODE_LABEL:
                siblings.append(Node(TEXT_NODE_LABEL))
            tag = self.stack[self.stack[-1].block].tag
            siblings[-1].blocks.append(
                TextBlock(text, max(len(text) - self.link_chars, 0), tag)
            )
        self.pending, self.link_chars = [], 0

    def _close_from(self, index: int) -> None:
        if self.stack[-1].block >= index:
            self.end_block()
        while len(self.stack) > index:
            self.n_open[self.stack.pop().tag] -= 1

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if is_block := tag in BLOCK_TAGS:
            self.end_block()
            while self.stack[self.stack[-1].block].tag in (
                "p",
                *IMPLIED_END_TAGS.get(tag, "").split(),
            ):
                self._close_from(self.stack[-1].block)
        if tag == "br":
            self.pending.append(" ")
        if tag in VOID_TAGS or tag in ("html", "head", "body"):
            return
        _, node, depth, block_index, is_muted, is_link = self.stack[-1]
        cache_key = (
            tag,
            self.n_open["article"] > 0,
            *(attr for attr in attrs if attr[0] != "href"),
        )
        if cache_key not in self.kinds:
            self.kinds[cache_key] = _classify_element(
                tag, dict(attrs), in_article=cache_key[1]
            )
        label, is_excluded, evidence = self.kinds[cache_key]
        if not (is_muted := is_muted or is_excluded) and label and depth < MAX_DEPTH:
            node.children.append(Node(label, evidence))
            node, depth = node.children[-1], depth + 1
        block_index = len(self.stack) if is_block else block_index
        self.stack.append(
            _OpenElement(tag, node, depth, block_index, is_muted, is_link or tag == "a")
        )
        self.n_open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if not self.n_open[tag]:
            if tag in BLOCK_TAGS:
                self.end_block()
            return
        stop_index = (
            0 if tag in BLOCK_TAGS or tag in NON_CONTENT_TAGS else self.stack[-1].block
        )
        for index in range(len(self.stack) - 1, stop_index, -1):
            if self.stack[index].tag == tag:
                self._close_from(index)
                break

    def handle_data(self, data: str) -> None:
        if not self.stack[-1].is_muted:
            self.pending.append(data)
            self.link_chars += len(data) * self.stack[-1].is_link
        elif self.stack[-1].tag == "title" and not self.stack[0].node.title:
            self.stack[0].node.title = data

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        """Parse `<![...>` as a comment, as browsers do. Some versions of `HTMLParser` raise an error instead."""
        return self.parse_bogus_comment(start, report)


def parse_page(html: str) -> Node:
    """Parse HTML into a layout tree, tolerating malformed markup. Block text is unescaped and whitespace-normalized."""
    builder = _TreeBuilder()
    # Truncate long numeric character references. Out-of-range values decode to U+FFFD, but integer conversion fails
    # on one with thousands of digits.
    builder.feed(
        re.sub(
            r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*", r"&#\1", html.removeprefix("\ufeff")
        )
    )
    builder.close()
    builder.end_block()
    return builder.stack[0].node
