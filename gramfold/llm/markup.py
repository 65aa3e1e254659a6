"""Parse real-world HTML into text runs and the elements that span them."""

import html
import re
from collections import defaultdict

import xxhash

# Separates blocks in a page's text runs. This character is stripped from the page source.
BREAK = "\0"

# Tag names grouped by HTML parsing behavior.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote body br caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav "
    "ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_UNRENDERED_TAGS = (
    "iframe|noembed|noframes|noscript|script|style|template|textarea|title"
)
_IMPLICITLY_CLOSED_BY = {
    "p": _BLOCK_TAGS - {"br"},
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
}

_TOKEN = re.compile(
    r"(?P<text>(?:[^<]++|<(?![a-z!?/]))++)"
    r"|<!--.*?(?:-->|\Z)"
    rf"|<(?P<raw>{_UNRENDERED_TAGS})(?=[\s/>])(?:[^>]*+(?<=/)>|.*?(?:</(?P=raw)\b[^>]*+>?|\Z))"
    r"""|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<rest>(?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+)>?"""
    r"|<[^>]*+>?",
    re.ASCII | re.DOTALL | re.IGNORECASE,
)


class Element:
    """An HTML element that spans ``runs[start:stop]`` of its page.

    ``subtree`` is a hash of the tags and text it contains and the tags of its ancestor blocks.
    Attributes are excluded because they often contain page-specific URLs or highlighting.
    """

    __slots__ = (
        "tag",
        "attributes",
        "start",
        "stop",
        "depth",
        "block",
        "path",
        "state",
        "subtree",
    )

    def __init__(self, tag: str, attributes: str, start: int, parent: "Element | None"):
        self.tag = tag
        self.attributes = attributes
        self.start = start
        self.depth = parent.depth + 1 if parent else 0
        self.block = self.depth if tag in _BLOCK_TAGS or not parent else parent.block
        self.path = parent.path if parent else 0
        if tag in _BLOCK_TAGS:
            self.path = xxhash.xxh64_intdigest(tag.encode(), self.path)
        self.state = xxhash.xxh64(tag.encode(), self.path)

    @property
    def is_block(self) -> bool:
        return self.block == self.depth


class Page:
    """A parsed page with its decoded text ``runs`` and its ``elements`` in document order.

    Like a browser, the parser closes unclosed elements and ignores unmatched end tags.
    """

    def __init__(self, source: str):
        self.runs: list[str] = []
        self.elements = [Element("", "", 0, None)]
        self._open = self.elements[:]
        self._depths = defaultdict(list)
        for text, _, closing_slash, tag, attributes in _TOKEN.findall(
            source.replace(BREAK, "")
        ):
            if text:
                self.runs.append(html.unescape(text))
                self._open[-1].state.update(text.strip().encode())
            elif closing_slash:
                self._end(tag.lower())
            elif tag:
                self._begin(tag.lower(), attributes)
        self._close_from(0)

    def _begin(self, tag: str, attributes: str) -> None:
        while tag in _IMPLICITLY_CLOSED_BY.get(
            self._open[self._open[-1].block].tag, ()
        ):
            self._close_from(self._open[-1].block)
        if tag in _BLOCK_TAGS:
            self.runs.append(BREAK)
        if tag not in _VOID_TAGS and (
            tag in _BLOCK_TAGS or not attributes.endswith("/")
        ):
            element = Element(tag, attributes, len(self.runs), self._open[-1])
            self._depths[tag].append(element.depth)
            self._open.append(element)
            self.elements.append(element)

    def _end(self, tag: str) -> None:
        depths = self._depths[tag]
        if depths and (tag in _BLOCK_TAGS or depths[-1] > self._open[-1].block):
            self._close_from(depths[-1])
        elif tag in ("p", "br"):
            self.runs.append(BREAK)

    def _close_from(self, depth: int) -> None:
        while len(self._open) > depth:
            element = self._open.pop()
            digest = element.state.digest()
            element.stop, element.subtree = len(self.runs), int.from_bytes(
                digest, signed=True
            )
            if element.is_block:
                self.runs.append(BREAK)
            if self._open:
                self._depths[element.tag].pop()
                self._open[-1].state.update(digest)
