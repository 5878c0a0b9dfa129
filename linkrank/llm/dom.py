"""Parse an HTML page into a tree of block-level elements with text blocks as leaves."""

from __future__ import annotations

import re
from collections import Counter
from functools import lru_cache
from html.parser import HTMLParser
from typing import NamedTuple

TEXT, ROOT = "#text", "#root"

# Elements that start a new block, grouped by their role in the page.
NODE_KINDS = (
    (TEXT,),
    (ROOT,),
    ("div", "section", "center", "details", "hgroup"),
    ("main",),
    ("article",),
    ("header",),
    ("nav", "menu", "aside", "footer", "dialog", "button"),
    ("form", "fieldset", "legend", "label"),
    ("h1",),
    ("h2", "h3", "h4", "h5", "h6", "summary"),
    ("p",),
    ("blockquote", "pre", "address"),
    ("ul", "ol", "dl"),
    ("li", "dt", "dd"),
    ("table", "thead", "tbody", "tfoot", "tr", "caption"),
    ("td", "th"),
    ("figure", "figcaption"),
)
KIND_BY_TAG = {tag: kind for kind, tags in enumerate(NODE_KINDS) for tag in tags}

# Hints about an element's purpose, inferred from keywords in its class, id or role.
NO_HINT, MAIN_HINT, HEAD_HINT, CLUTTER_HINT, COMMENT_HINT, HIDDEN = range(6)
_HINT_WORDS = {
    MAIN_HINT: "article articlebody body content entry main post story text",
    HEAD_HINT: "head header masthead top",
    CLUTTER_HINT: (
        "ad ads adsbygoogle advert advertisement alert aside banner breadcrumb breadcrumbs"
        " complementary consent contentinfo cookie cookies copyright dialog foot footer gdpr legal"
        " login menu modal nav navbar navigation newsletter notice pager pagination popup promo"
        " rail recommended related search share sharing side sidebar signup social sponsor"
        " sponsored subscribe tags teaser toolbar topbar widget"
    ),
    COMMENT_HINT: "comment commentlist comments discussion disqus replies reply respond responses",
}
_HINT_BY_WORD = {
    word: hint for hint, words in _HINT_WORDS.items() for word in words.split()
}

_HIDDEN_TAGS = {
    "script",
    "style",
    "template",
    "noscript",
    "title",
    "textarea",
    "select",
    "svg",
    "iframe",
}

# Media elements contain only fallback text. If unclosed, they end with the enclosing block.
_MEDIA_TAGS = {"audio", "video", "canvas", "object"}

# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


class Node(NamedTuple):
    """An element or text block. Nodes are in document order, so parents precede children."""

    parent: int
    depth: int
    kind: int
    hint: int = NO_HINT
    chars: int = 0
    link_chars: int = 0


class Page(NamedTuple):
    """A parsed page: all of its nodes and the contents of its text blocks."""

    nodes: list[Node]
    blocks: list[str]


def parse_page(html: str | None) -> Page:
    """Parse HTML, tolerating malformed markup. Null input returns an empty page."""
    parser = _BlockParser()
    # HTMLParser fails on unknown marked sections, which browsers treat as comments.
    parser.feed((html or "").replace("<![", "<!"))
    parser.close()
    parser.end_block()
    return parser.page


@lru_cache(maxsize=10_000)
def _get_hint_from_names(names: str) -> int:
    words = re.findall(r"[a-z]+", re.sub(r"(?<=[a-z])(?=[A-Z])", " ", names).lower())
    return max((_HINT_BY_WORD.get(word, NO_HINT) for word in words), default=NO_HINT)


def _get_hint_from_attributes(attributes: list[tuple[str, str | None]]) -> int:
    hint = NO_HINT
    for name, value in attributes:
        if name in ("class", "id", "role", "itemprop") and value:
            hint = max(hint, _get_hint_from_names(value))
        elif name == "hidden" or (
            name == "style" and _HIDDEN_STYLE_PATTERN.search(value or "")
        ):
            return HIDDEN
    return hint


class _BlockParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.page = Page([Node(-1, 0, KIND_BY_TAG[ROOT])], [])
        self._open = [(ROOT, 0)]
        self._open_tags: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._link_chars = 0
        self._link_depth = 0
        self._unshown: list[str] = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self._unshown:
            if tag == self._unshown[0]:
                self._unshown.append(tag)
        elif tag in KIND_BY_TAG:
            self.end_block()
            while self._open[-1][0] == "p" or self._open[-1][
                0
            ] in _IMPLIED_END_TAGS.get(tag, ()):
                self._close_element()
            self._open_element(tag, _get_hint_from_attributes(attrs))
        elif tag == "br":
            self._pieces.append(" ")
        elif tag == "hr":
            self.end_block()
        elif tag == "a":
            self._link_depth = len(self._open)
        elif (
            tag in _HIDDEN_TAGS
            or tag in _MEDIA_TAGS
            or (tag == "span" and _get_hint_from_attributes(attrs) == HIDDEN)
        ):
            self._unshown.append(tag)

    def handle_endtag(self, tag: str) -> None:
        if self._unshown and tag == self._unshown[0]:
            self._unshown.pop()
        elif self._unshown and self._unshown[0] in _HIDDEN_TAGS:
            return
        elif tag == "a":
            self._link_depth = 0
        elif self._open_tags[tag]:
            self._unshown.clear()
            self.end_block()
            while self._close_element() != tag:
                pass

    def handle_data(self, data: str) -> None:
        if not self._unshown:
            self._pieces.append(data)
            if self._link_depth:
                self._link_chars += len(data.strip())

    def end_block(self) -> None:
        """Flush the text buffered since the last block boundary into a text node."""
        if text := " ".join("".join(self._pieces).split()):
            self._add_node(
                KIND_BY_TAG[TEXT], NO_HINT, len(text), min(self._link_chars, len(text))
            )
            self.page.blocks.append(text)
        self._pieces.clear()
        self._link_chars = 0

    def _add_node(self, *fields: int) -> int:
        nodes, parent = self.page.nodes, self._open[-1][1]
        nodes.append(Node(parent, nodes[parent].depth + 1, *fields))
        return len(nodes) - 1

    def _open_element(self, tag: str, hint: int) -> None:
        self._open.append((tag, self._add_node(KIND_BY_TAG[tag], hint)))
        self._open_tags[tag] += 1

    def _close_element(self) -> str:
        tag, _ = self._open.pop()
        self._open_tags[tag] -= 1
        if len(self._open) < self._link_depth:
            self._link_depth = 0
        return tag
