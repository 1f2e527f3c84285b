"""Parse HTML into a simplified DOM tree of block elements with text runs as leaves."""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass, field
from html import unescape

TEXT = "#text"

# HTML element categories, following browser behaviour. Unlisted elements are treated as blocks.
_INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr picture q "
    "rb ruby s samp small source span strike strong sub sup time tt u var wbr".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title".split()
)
_NON_PROSE_TAGS = frozenset(
    "audio button canvas datalist object rp rt select svg template video".split()
)
_DOCUMENT_TAGS = frozenset("html head body".split())
_NON_BREAKING_TAGS = _INLINE_TAGS | _NON_PROSE_TAGS | _VOID_TAGS - {"hr"}

# Start tag -> (open elements it implicitly closes, scope boundaries that stop the search).
_IMPLIED_END_TAGS = {
    "li": (("li",), ("ul", "ol", "menu")),
    "dt": (("dt", "dd"), ("dl",)),
    "dd": (("dt", "dd"), ("dl",)),
    "td": (("td", "th"), ("tr", "table")),
    "th": (("td", "th"), ("tr", "table")),
    "tr": (("tr",), ("table",)),
}

_MARKUP = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)"""
    r"""|!--(?:-?>|.*?(?:--!?>|\Z))|[!?/][^>]*+(?:>|\Z))""",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_RAW_TEXT_END = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*+>?|\Z", re.I) for tag in _RAW_TEXT_TAGS
}
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)
_NAMING_ATTRIBUTES = ("class", "id", "role", "itemprop", "aria-label")

# Truncate references to eight significant digits (beyond any code point); int() rejects thousands.
_LONG_CHAR_REFERENCE = re.compile("&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


@dataclass
class Page:
    """The nodes of a page in document order, stored as parallel lists. Node 0 is the root."""

    parents: list[int] = field(default_factory=lambda: [0])
    tags: list[str] = field(default_factory=lambda: ["body"])
    names: list[str] = field(default_factory=lambda: [""])
    texts: list[str] = field(default_factory=lambda: [""])
    link_chars: list[int] = field(default_factory=lambda: [0])

    def add(
        self,
        parent: int,
        tag: str,
        names: str = "",
        text: str = "",
        link_chars: int = 0,
    ) -> int:
        """Append a node and return its index."""
        self.parents.append(parent)
        self.tags.append(tag)
        self.names.append(names)
        self.texts.append(text)
        self.link_chars.append(link_chars)
        return len(self.parents) - 1


def parse_page(html: str) -> Page:
    """Parse any string as HTML, in linear time and with no limit on nesting depth.

    Unclosed elements are closed where a browser would close them, and unmatched end tags are
    ignored. Scripts, styles, comments, controls and hidden elements produce no text. Character
    references are decoded, and whitespace is collapsed to single spaces. A single ``<br>`` counts
    as whitespace, and two in a row end a block.
    """
    builder = _PageBuilder()
    pos = int(html.startswith("\ufeff"))
    while match := _MARKUP.search(html, pos):
        if match.start() > pos:
            builder.text(html[pos : match.start()])
        pos = match.end()
        closing_slash, tag, attributes = match.groups()
        if not tag or (tag := tag.lower()) in _DOCUMENT_TAGS:
            continue
        if tag == "br":
            builder.line_break()
        elif closing_slash:
            builder.end(tag)
        elif tag not in _RAW_TEXT_TAGS:
            builder.start(tag, attributes)
        elif not attributes.endswith("/"):
            pos = _RAW_TEXT_END[tag].search(html, pos).end()
    builder.text(html[pos:])
    builder.end_run()
    return builder.page


class _PageBuilder:
    """Build a page using a stack of open elements, each ``(tag, containing block, is hidden)``."""

    def __init__(self) -> None:
        self.page = Page()
        self._open = [("body", 0, False)]
        self._depths: dict[str, list[int]] = {}
        self._run: list[str] = []
        self._linked = self._line_start = 0

    def text(self, raw_text: str) -> None:
        if not self._open[-1][2]:
            self._run.append(
                unescape(_LONG_CHAR_REFERENCE.sub(r"&#\1", raw_text))
                if "&" in raw_text
                else raw_text
            )
            if self._depths.get("a"):
                self._linked += len(self._run[-1].strip())

    def line_break(self) -> None:
        if not self._open[-1][2]:
            line = self._run[self._line_start :]
            if self._line_start and not "".join(line).strip():
                self.end_run()
            self._run.append(" ")
            self._line_start = len(self._run)

    def start(self, tag: str, attributes: str) -> None:
        is_block = self._is_block(tag)
        if is_block:
            self.end_run()
            self._end_implied(tag)
        elif tag == "a":
            self.end("a")
        if tag in _VOID_TAGS or tag in _NON_PROSE_TAGS and attributes.endswith("/"):
            return
        _, node, is_hidden = self._open[-1]
        names = ""
        if attributes and (is_block or "hidden" in attributes or "none" in attributes):
            attrs = {
                name.lower(): double_quoted or single_quoted or unquoted
                for name, double_quoted, single_quoted, unquoted in _ATTRIBUTE.findall(
                    attributes
                )
            }
            is_hidden |= "hidden" in attrs or bool(
                _HIDDEN_STYLE.search(attrs.get("style", ""))
            )
            names = " ".join(
                [attrs[name] for name in _NAMING_ATTRIBUTES if name in attrs]
            )
        if is_block and not is_hidden:
            node = self.page.add(node, tag, names)
        self._depths.setdefault(tag, []).append(len(self._open))
        self._open.append((tag, node, is_hidden or tag in _NON_PROSE_TAGS))

    def end(self, tag: str) -> None:
        if not (depths := self._depths.get(tag)):
            if tag == "p":
                self.end_run()
        elif tag in _INLINE_TAGS and self._open[depths[-1]][1] != self._open[-1][1]:
            # Misnested tags: closing an inline element inside a later block leaves that block open.
            depth = depths.pop()
            self._open[depth] = ("", *self._open[depth - 1][1:])
        else:
            if self._open[depths[-1] - 1][1] != self._open[-1][1]:
                self.end_run()
            self._close_from(depths[-1])

    def end_run(self) -> None:
        if self._run:
            if text := " ".join("".join(self._run).split()):
                self.page.add(
                    self._open[-1][1], TEXT, "", text, min(self._linked, len(text))
                )
            self._run, self._linked, self._line_start = [], 0, 0

    def _is_block(self, tag: str) -> bool:
        """Return whether ``tag`` starts a block. Tags inside SVG or controls never split text."""
        return tag not in _NON_BREAKING_TAGS and not (
            self._open[-1][2] and self._innermost(_NON_PROSE_TAGS)
        )

    def _end_implied(self, tag: str) -> None:
        if paragraph_depths := self._depths.get("p"):
            self._close_from(paragraph_depths[-1])
        if tag in _IMPLIED_END_TAGS:
            sibling_depth, scope_depth = (
                self._innermost(tags) for tags in _IMPLIED_END_TAGS[tag]
            )
            if sibling_depth > scope_depth:
                self._close_from(sibling_depth)

    def _innermost(self, tags: Iterable[str]) -> int:
        return max(
            [depths[-1] for tag in tags if (depths := self._depths.get(tag))], default=0
        )

    def _close_from(self, depth: int) -> None:
        while len(self._open) > depth:
            if tag := self._open.pop()[0]:
                self._depths[tag].pop()
