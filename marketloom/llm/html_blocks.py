"""Parse an HTML page into text blocks, each linked to its node in the tree of block-level elements.

Malformed markup is handled mostly as browsers handle it, and parsing takes linear time for any input.
"""

import html
import re
from collections import Counter
from dataclasses import dataclass

# Elements nested deeper than this are attached at this depth, as in browsers.
MAX_DEPTH = 256

# Block-level elements, void elements (no end tag), and elements whose content is not body text.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 header hgroup legend li main menu nav ol p pre section summary table tbody td tfoot th "
    "thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base body br col embed head hr html img input link meta param source track wbr".split()
)
_SKIPPED_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
# Maps a start tag to the open elements it implicitly closes, in addition to <p>.
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLICITLY_CLOSED_BY |= {
    "tr": {"td", "th", "tr"},
    "tbody": {"td", "th", "tr", "thead"},
}

_MARKUP = re.compile(
    r"""<(?: !--(?:-?>|.*?(?:--!?>|\Z))
           | (?P<raw>script|style|title|textarea|iframe|noscript|noframes)(?=[\s/>]).*?(?:</(?P=raw)\b[^>]*+>?|\Z)
           | (?P<closing>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+)>?
           | [!?/][^>]*+>?
    )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_OVERLONG_REFERENCE = re.compile(r"&#\d{100,};?")


@dataclass(eq=False, slots=True)
class Element:
    """A block-level element. ``names`` holds its class, id, role and itemprop attribute values."""

    tag: str
    names: str
    parent: "Element | None"
    depth: int


@dataclass(slots=True)
class Block:
    """A run of text uninterrupted by block-level tags, with the number of characters inside links."""

    text: str
    link_chars: int
    element: Element


def read_blocks(page: str) -> tuple[list[Block], list[Element]]:
    """Return the visible text blocks and the elements, both in document order. The first element is the root."""
    parser, offset = _BlockParser(), 0
    for match in _MARKUP.finditer(page):
        parser.add_text(page[offset : match.start()])
        offset = match.end()
        if match["closing"]:
            parser.close(match["tag"].lower())
        elif match["tag"]:
            parser.open(match["tag"].lower(), match["attributes"])
    parser.add_text(page[offset:])
    parser.end_block()
    return parser.blocks, parser.elements


def tree_distance(left: Element, right: Element, limit: int) -> int:
    """Return the path length between two elements in the tree, capped at ``limit``."""
    distance = 0
    while left is not right and distance < limit:
        left, right = (
            (left.parent, right) if left.depth >= right.depth else (left, right.parent)
        )
        distance += 1
    return distance


class _BlockParser:
    """Parser that tracks a stack of open tags, each with its enclosing block-level element and a hidden flag."""

    def __init__(self):
        self.blocks = []
        self.elements = [Element("body", "", None, 0)]
        self._open = [("", self.elements[0], False)]
        self._n_open = Counter()
        self._pieces = []
        self._link_chars = 0
        self._after_break = False
        self._link_depth = None

    def add_text(self, raw_text: str) -> None:
        if raw_text and not self._open[-1][2]:
            text = html.unescape(
                _OVERLONG_REFERENCE.sub("\N{REPLACEMENT CHARACTER}", raw_text)
            )
            self._pieces.append(text)
            self._after_break &= text.isspace()
            self._link_chars += (
                0 if self._link_depth is None else len(" ".join(text.split()))
            )

    def end_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            self.blocks.append(
                Block(text, min(self._link_chars, len(text)), self._open[-1][1])
            )
        self._pieces, self._link_chars = [], 0

    def open(self, tag: str, raw_attributes: str) -> None:
        if tag in _VOID_TAGS:
            return self._add_break(tag)
        if tag in _BLOCK_TAGS and not self._n_open["template"]:
            while (
                innermost := self._open[-1][1].tag
            ) == "p" or innermost in _IMPLICITLY_CLOSED_BY.get(tag, ()):
                self.close(innermost)
        elif raw_attributes.endswith("/") and tag != "a":
            return
        attributes = {
            name.lower(): value.strip("\"'")
            for name, value in _ATTRIBUTE.findall(raw_attributes)
        }
        _, element, is_hidden = self._open[-1]
        is_hidden |= tag in _SKIPPED_TAGS or "hidden" in attributes
        is_hidden |= _INVISIBLE.search(attributes.get("style", "")) is not None
        if tag in _BLOCK_TAGS:
            self.end_block()
            names = " ".join(
                filter(None, map(attributes.get, ("class", "id", "role", "itemprop")))
            )
            parent = element if element.depth < MAX_DEPTH else element.parent
            self.elements.append(
                element := Element(tag, names, parent, parent.depth + 1)
            )
        elif tag == "a" and "href" in attributes:
            self._link_depth = len(self._open)
        self._open.append((tag, element, is_hidden))
        self._n_open[tag] += 1

    def close(self, tag: str) -> None:
        """Close ``tag`` and any unclosed elements inside it. An inline end tag never closes a block."""
        closes_blocks = tag in _BLOCK_TAGS or tag in _SKIPPED_TAGS
        while self._n_open[tag] and (
            closes_blocks or self._open[-1][0] not in _BLOCK_TAGS
        ):
            if self._open[-1][0] in _BLOCK_TAGS:
                self.end_block()
            closed_tag = self._open.pop()[0]
            self._n_open[closed_tag] -= 1
            if closed_tag == tag:
                break
        if tag == "a" or len(self._open) <= (self._link_depth or 0):
            self._link_depth = None

    def _add_break(self, tag: str) -> None:
        """Treat a single <br> as whitespace, and end the block on <hr> or two consecutive <br> tags."""
        if tag == "hr" or (tag == "br" and self._after_break):
            self.end_block()
        elif tag == "br":
            self._pieces.append(" ")
            self._after_break = True
