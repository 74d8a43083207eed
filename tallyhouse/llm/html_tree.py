"""Parse HTML, including malformed markup, into elements and text in linear time."""

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape

# Groups of element names from the HTML standard.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PARAGRAPH_TAGS = HEADING_TAGS | set(
    "address caption dd dt figcaption legend li p pre summary th".split()
)
BLOCK_TAGS = PARAGRAPH_TAGS | set(
    "article aside blockquote center details dialog div dl fieldset figure footer form header "
    "hgroup hr main menu nav ol section table tbody td tfoot thead tr ul".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
IMPLIED_TAGS = frozenset("html head body".split())
CODE_TAGS = frozenset("code pre".split())

# Open blocks that each start tag implicitly closes, in addition to <p>.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "p": HEADING_TAGS,
}

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
MARKUP_PATTERN = re.compile(
    rf"""<!--(?:-?>|.*?(?:--!?>|\Z))
    | <(?P<raw>script|style|title|textarea|iframe|noscript|noembed|noframes)(?=[\s/>])
      {_ATTRIBUTES}(?:(?<=/)>|.*?(?:</(?P=raw)(?=[\s/>])[^>]*+>?|\Z))
    | <(?P<closing>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>{_ATTRIBUTES})>?
    | <[!?/][^>]*+>?""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
OVERLONG_CHARREF_PATTERN = re.compile(r"&#[0-9]{100,};?")
REPLACEMENT_CHARACTER = "\N{REPLACEMENT CHARACTER}"


@dataclass(eq=False, repr=False)
class Element:
    """An HTML element. ``block`` is its nearest enclosing block-level element, possibly itself."""

    tag: str
    attributes: dict[str, str]
    parent: "Element | None"

    def __post_init__(self) -> None:
        self.block = (
            self if self.tag in BLOCK_TAGS or self.parent is None else self.parent.block
        )
        is_link = self.tag == "a" and "href" in self.attributes
        self.in_link = is_link or (self.parent is not None and self.parent.in_link)
        self.in_code = self.tag in CODE_TAGS or (
            self.parent is not None and self.parent.in_code
        )


class Page:
    """A parsed page: ``elements`` in document order (root first) and their text ``runs``.

    Each run is an (element, decoded text) pair, or None at a block boundary. Comments and the
    content of raw text elements such as scripts and styles are skipped.
    """

    def __init__(self, html: str) -> None:
        self._current = Element("body", {}, None)
        self._open: Counter[str] = Counter()
        self.elements = [self._current]
        self.runs: list[tuple[Element, str] | None] = []
        position = 1 if html.startswith("\N{BYTE ORDER MARK}") else 0
        for markup in MARKUP_PATTERN.finditer(html):
            self._add_text(html[position : markup.start()])
            position = markup.end()
            tag = (markup["tag"] or "").lower()
            if tag in BLOCK_TAGS:
                self.runs.append(None)
            if tag == "br":
                self._add_text(" ")
            elif markup["closing"]:
                self._close(tag)
            elif tag and tag not in IMPLIED_TAGS:
                self._start(tag, markup["attributes"])
        self._add_text(html[position:])

    def _add_text(self, raw: str) -> None:
        if raw:
            text = (
                unescape(OVERLONG_CHARREF_PATTERN.sub(REPLACEMENT_CHARACTER, raw))
                if "&" in raw
                else raw
            )
            self.runs.append((self._current, text))

    def _start(self, tag: str, raw_attrs: str) -> None:
        if tag == "a":
            self._close(tag)
        while tag in BLOCK_TAGS and self._current.block.tag in {
            "p",
            *IMPLIED_END_TAGS.get(tag, ()),
        }:
            self._close(self._current.block.tag)
        if tag in VOID_TAGS or (raw_attrs.endswith("/") and tag != "a"):
            return
        attributes = {
            name.lower(): "".join(value)
            for name, *value in ATTRIBUTE_PATTERN.findall(raw_attrs)
        }
        self._current = Element(tag, attributes, self._current)
        self.elements.append(self._current)
        self._open[tag] += 1

    def _close(self, tag: str) -> None:
        """Close the innermost open ``tag`` and its descendants. Unmatched end tags are ignored."""
        if tag in HEADING_TAGS and self._current.block.tag in HEADING_TAGS:
            tag = self._current.block.tag
        remaining = self._open[tag] - 1
        while self._open[tag] > max(remaining, 0):
            self._open[self._current.tag] -= 1
            self._current = self._current.parent
