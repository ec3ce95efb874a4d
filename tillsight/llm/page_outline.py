"""Parses an HTML page into text blocks and the hashed element subtrees that enclose them.

Like a browser, the parser tolerates malformed input: end tags may be missing or unmatched, and an unclosed tag,
comment or script extends to the end of the page.
"""

import re
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass, field
from html import unescape
from itertools import accumulate

from xxhash import xxh3_64_intdigest

# HTML element categories.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body br caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre search section summary "
    "table tbody td tfoot th thead tr ul".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
# Open elements that each start tag implicitly closes. Any block tag also closes an open paragraph.
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

_TOKEN = re.compile(
    r"""(?P<text>(?:[^<]++|<(?![a-z/!?]))++)
      | <!--(?:-?>|.*?(?:--!?>|\Z))
      | <(?P<raw>script|style|title|textarea|noscript|iframe|noframes)(?=[\s/>]).*?(?:</(?P=raw)\b[^>]*+>?|\Z)
      | <(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
      | <[^>]*+>?""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_RELEVANT_ATTRIBUTE = re.compile("class|id|role|hidden|style", re.IGNORECASE)
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_NAME_PART = re.compile("[A-Z]?[a-z]+|[A-Z]+")


@dataclass(slots=True)
class Element:
    """An HTML element spanning the blocks ``[first, stop)``. ``names`` holds the words in its class, id and role."""

    tag: str
    names: frozenset[str]
    is_hidden: bool
    first: int
    stop: int = 0
    digest: int = 0
    contents: list[str] = field(default_factory=list)

    def holds(self, block_index: int) -> bool:
        """Return whether the element contains the block at ``block_index``."""
        return self.first <= block_index < self.stop


class Outline:
    """A page's visible text ``blocks``, their link text lengths (``linked``) and its non-empty block ``elements``.

    Elements are listed in post-order, children before parents.
    An element's digest covers its tag, its text and its children's digests. It excludes attributes, which often differ
    between pages that share a template. Inline elements matching any of ``excluded_names`` are treated as hidden.
    """

    def __init__(self, html: str, excluded_names: frozenset[str] = frozenset()) -> None:
        self.blocks: list[str] = []
        self.linked: list[int] = []
        self.elements: list[Element] = []
        self._unwanted_names = excluded_names
        self._open = [Element("", frozenset(), False, 0)]
        self._open_tags = Counter()
        self._text = []
        self._linked_chars = 0
        self._in_link = False

        for text, _, is_end_tag, tag, attributes in _TOKEN.findall(html):
            if text and not self._open[-1].is_hidden:
                self._text.append(unescape(text))
                self._linked_chars += len(text.strip()) * self._in_link
            elif is_end_tag:
                self._end(tag.lower())
            elif tag:
                self._start(tag.lower(), attributes)
        while len(self._open) > 1:
            self._close()
        self._end_block()

    def covered(self, elements: Iterable[Element]) -> list[bool]:
        """Return a mask of the blocks contained in any of the given elements."""
        depth_deltas = [0] * (len(self.blocks) + 1)
        for element in elements:
            depth_deltas[element.first] += 1
            depth_deltas[element.stop] -= 1
        return [depth > 0 for depth in accumulate(depth_deltas[:-1])]

    def _start(self, tag: str, attributes: str) -> None:
        names, is_hidden = _parse_attributes(attributes)
        is_block = tag in BLOCK_TAGS
        is_hidden = (
            is_hidden
            or tag in NON_TEXT_TAGS
            or (not is_block and not names.isdisjoint(self._unwanted_names))
        )
        self._in_link = self._in_link or tag == "a"
        if is_block:
            self._end_block()
            self._close_through("p")
            while self._open[-1].tag in _IMPLICITLY_CLOSED_BY.get(tag, ()):
                self._close()
        if tag in VOID_TAGS or (not is_block and attributes.endswith("/")):
            return
        is_hidden = (is_hidden and tag not in ("html", "body")) or self._open[
            -1
        ].is_hidden
        if is_block or is_hidden:
            self._open.append(Element(tag, names, is_hidden, len(self.blocks)))
            self._open_tags[tag] += 1

    def _end(self, tag: str) -> None:
        self._in_link = self._in_link and tag != "a"
        if tag in BLOCK_TAGS:
            self._end_block()
        self._close_through(tag)

    def _close_through(self, tag: str) -> None:
        open_count = self._open_tags[tag]
        while open_count and self._open_tags[tag] == open_count:
            self._close()

    def _close(self) -> None:
        if self._open[-1].tag in BLOCK_TAGS:
            self._end_block()
            self._in_link = False
        element = self._open.pop()
        self._open_tags[element.tag] -= 1
        if element.contents:
            element.stop = len(self.blocks)
            element.digest = hash_lines([element.tag, *element.contents])
            self._open[-1].contents.append(str(element.digest))
            self.elements.append(element)

    def _end_block(self) -> None:
        if self._text:
            if block := " ".join("".join(self._text).split()):
                self.blocks.append(block)
                self.linked.append(self._linked_chars)
                self._open[-1].contents.append(block)
            self._text, self._linked_chars = [], 0


def hash_lines(lines: list[str]) -> int:
    """Return a signed 64-bit hash of the lines."""
    return xxh3_64_intdigest("\n".join(lines)) - 2**63


def _parse_attributes(attributes: str) -> tuple[frozenset[str], bool]:
    """Return the words in an element's class, id and role, and whether its attributes hide it."""
    if not attributes or not _RELEVANT_ATTRIBUTE.search(attributes):
        return frozenset(), False
    values = {name.lower(): value for name, value in _ATTRIBUTE.findall(attributes)}
    names = _NAME_PART.findall(
        " ".join(values.get(name, "") for name in ("class", "id", "role"))
    )
    return frozenset(map(str.lower, names)), "hidden" in values or bool(
        _HIDDEN_STYLE.search(values.get("style", ""))
    )
