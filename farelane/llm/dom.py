"""A lenient HTML parser that builds a tree of block elements and extracts their text blocks.

Inline elements don't create nodes: they vary between pages and carry no layout information.
"""

from __future__ import annotations

import functools
import html
import re
from collections import Counter
from dataclasses import dataclass, field
from typing import NamedTuple

# Elements grouped by their role in a page, as defined by the HTML standard.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
CONTAINER_TAGS = frozenset("article center div main section table tbody td tr".split())
REPEATING_TAGS = frozenset("blockquote dd dt h2 h3 h4 h5 h6 li p pre".split())
_BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())
_BLOCK_TAGS = HEADING_TAGS | CONTAINER_TAGS | REPEATING_TAGS | _BOILERPLATE_TAGS
_BLOCK_TAGS |= set(
    "address caption details dl fieldset figcaption figure header".split()
)
_BLOCK_TAGS |= set("hgroup ol summary tfoot th thead ul".split())
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_TEXT_TAGS = frozenset(
    "audio button canvas object select svg template video".split()
)
_RAW_TEXT = "iframe|noembed|noframes|noscript|script|style|textarea|title"
# Open elements that each start tag implicitly closes. Any block tag also closes an open paragraph.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# Keywords in a class, id or role attribute that indicate boilerplate around an article.
_BOILERPLATE_KEYWORDS = frozenset(
    """ad ads advert advertisement advertising alert banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies copyright footer masthead menu modal nav navbar
    navigation newsletter notice pagination popup promo related replies share sidebar social sponsor
    sponsored subscribe toolbar widget""".split()
)

# Deeper elements don't create nodes; their text is assigned to the ancestor at this depth.
MAX_DEPTH = 48

_MARKUP = re.compile(
    rf"""<(?: !--.*?(?:-->|\Z)
          | (?P<raw>{_RAW_TEXT})(?=[\s/>]).*?(?:</(?P=raw)\s*>|\Z)
          | (?P<tag>/?[a-z][^\s/>]*) (?P<rest>(?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*) (?:>|\Z)
          | [!?/][^>]*(?:>|\Z) )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
# A class such as "has-sidebar" describes the surrounding layout, not the element's own role.
_STATE_CLASS = re.compile(r"\b(?:has|is|no|with|without|tag|category)[-_]\S*")
# A decimal reference this long is outside the Unicode range, and Python won't parse huge integers.
_OVERLONG_REFERENCE = re.compile(r"&#\d{20,};?")


@dataclass(eq=False)
class Node:
    """A block element. Its ``label`` is the tag and the first class or id, without digits."""

    label: str
    parent: Node | None = None
    depth: int = 0
    children: list[Node] = field(default_factory=list)


class Block(NamedTuple):
    """A run of text in ``node``, with its enclosing ``article`` if there is one."""

    text: str
    node: Node
    article: Node | None
    linked_chars: int


class _OpenElement(NamedTuple):
    """An unclosed element and the state its text inherits. ``is_furniture`` flags boilerplate."""

    tag: str
    node: Node
    article: Node | None
    is_furniture: bool
    is_link: bool


def get_tag(label: str) -> str:
    """Return the tag name from a node label."""
    return label.partition(".")[0]


@functools.lru_cache(maxsize=4096)
def _classify_start_tag(tag: str, rest: str) -> tuple[str, bool, bool]:
    """Return ``(label, is_boilerplate, is_article)`` for a start tag."""
    attributes = {
        name: "".join(value) for name, *value in _ATTRIBUTE.findall(rest.lower())
    }
    identifiers = " ".join(attributes.get(name, "") for name in ("class", "id", "role"))
    is_article = tag in ("article", "main") or attributes.get("role") in (
        "article",
        "main",
    )
    words = set(re.findall("[a-z]+", _STATE_CLASS.sub("", identifiers)))
    is_hidden = "hidden" in attributes or _HIDDEN_STYLE.search(
        attributes.get("style", "")
    )
    is_boilerplate = (
        tag in _BOILERPLATE_TAGS
        or tag in _NON_TEXT_TAGS
        or is_hidden
        or words & _BOILERPLATE_KEYWORDS
    )
    label = ".".join([tag, *re.sub(r"\d+", "", identifiers).split()[:1]])[:64]
    return label, bool(is_boilerplate), is_article


class _TreeBuilder:
    def __init__(self) -> None:
        self.root = Node("body")
        self.blocks: list[Block] = []
        self._open = [_OpenElement("", self.root, None, False, False)]
        self._open_tags: Counter[str] = Counter()
        self._parts: list[str] = []
        self._linked_chars = 0

    def add_text(self, markup: str) -> None:
        if not self._open[-1].is_furniture:
            if "&" in markup:
                markup = html.unescape(_OVERLONG_REFERENCE.sub("�", markup))
            self._parts.append(markup)
            self._linked_chars += len(markup.strip()) if self._open[-1].is_link else 0

    def end_block(self) -> None:
        if self._parts and (text := " ".join("".join(self._parts).split())):
            element = self._open[-1]
            self.blocks.append(
                Block(text, element.node, element.article, self._linked_chars)
            )
        self._parts, self._linked_chars = [], 0

    def start(self, tag: str, rest: str) -> None:
        if tag in ("br", "hr"):
            self.end_block()
        if tag in _VOID_TAGS or tag in ("html", "head", "body"):
            return
        if tag in _BLOCK_TAGS:
            self.end_block()
            self.end("p")
            while (
                parent_tag := get_tag(self._open[-1].node.label)
            ) in _IMPLIED_END_TAGS.get(tag, ()):
                self.end(parent_tag)
        elif tag != "a" and rest.endswith("/"):
            return
        label, is_boilerplate, is_article = _classify_start_tag(tag, rest)
        _, node, article, in_boilerplate, in_link = self._open[-1]
        if tag in _BLOCK_TAGS and node.depth < MAX_DEPTH:
            node.children.append(node := Node(label, node, node.depth + 1))
        if is_article and (article is None or get_tag(article.label) != "article"):
            article = node
        is_boilerplate = (
            in_boilerplate or is_boilerplate or (tag == "header" and article is None)
        )
        self._open.append(
            _OpenElement(tag, node, article, is_boilerplate, in_link or tag == "a")
        )
        self._open_tags[tag] += 1

    def end(self, tag: str) -> None:
        if self._open_tags.get(tag):
            if tag in _BLOCK_TAGS or self._open[-1].tag in _BLOCK_TAGS:
                self.end_block()
            closed_tag = None
            while closed_tag != tag:
                closed_tag = self._open.pop().tag
                self._open_tags[closed_tag] -= 1


def _collapse_textless(root: Node, blocks: list[Block]) -> None:
    nodes_with_text = {root}
    for block in blocks:
        node = block.node
        while node not in nodes_with_text:
            nodes_with_text.add(node)
            node = node.parent
    for node in nodes_with_text:
        for child in node.children:
            if child not in nodes_with_text:
                child.children.clear()


def parse(markup: str) -> tuple[Node, list[Block]]:
    """Parse a page into its tree and ordered text blocks, skipping text marked as boilerplate.

    Character references are decoded and whitespace is collapsed. A line break ends a block. An
    element with no text blocks, such as a menu, becomes a leaf because it can't hold main content.
    """
    builder, position = _TreeBuilder(), 0
    for match in _MARKUP.finditer(markup):
        if match.start() > position:
            builder.add_text(markup[position : match.start()])
        position = match.end()
        if tag := match["tag"]:
            if tag[0] == "/":
                builder.end(tag[1:].lower())
            else:
                builder.start(tag.lower(), match["rest"])
    builder.add_text(markup[position:])
    builder.end_block()
    _collapse_textless(builder.root, builder.blocks)
    return builder.root, builder.blocks
