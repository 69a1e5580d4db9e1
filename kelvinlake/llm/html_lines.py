"""Split an HTML page into lines at block-level tags, using the standard library's parser."""

import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from html.parser import HTMLParser

from kelvinlake.llm.html_names import AD_KEYWORDS, find_boilerplate_markers

# Tags of the synthetic root element and of the elements that wrap the whole page.
ROOT_TAGS = ("", "html", "body")
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements that form a single text block, followed by elements that group such blocks.
TEXT_BLOCK_TAGS = HEADING_TAGS | set(
    "address caption dd dt figcaption legend li p pre summary th".split()
)
LIST_TAGS = frozenset("blockquote dl ol ul".split())
_CONTAINER_TAGS = frozenset(
    "article aside body center details dialog div fieldset figure footer form header hgroup html "
    "main menu nav section table tbody td tfoot thead tr".split()
)
_BLOCK_TAGS = TEXT_BLOCK_TAGS | LIST_TAGS | _CONTAINER_TAGS
_BREAK_TAGS = frozenset({"br", "hr"})
_VOID_TAGS = _BREAK_TAGS | set(
    "area base col embed img input link meta param source track wbr".split()
)
# Elements whose content is not rendered as body text.
_HIDDEN_TAGS = frozenset(
    "audio button canvas datalist iframe noembed noframes noscript object script select style svg "
    "template textarea title video".split()
)
# Maps a start tag to the open elements it implicitly closes, as their end tags are optional.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_MARKUP_START_PATTERN = re.compile(r"<[a-zA-Z/!?]")
# Python rejects integers with thousands of digits. Truncating a character reference is safe
# because eight significant digits are already outside the Unicode range.
_LONG_CHARREF_PATTERN = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


@dataclass(slots=True)
class Line:
    """The text between two block tags, the tag count since the previous line, and its block tag."""

    text: str
    tags: int
    unlinked_chars: int
    block: str


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element. A block element spans the lines from ``first`` to ``stop`` (exclusive).

    ``declared`` holds the element's boilerplate markers, if any.
    """

    tag: str
    attributes: dict[str, str | None] = field(default_factory=dict)
    parent: "Element | None" = None
    first: int = 0
    stop: int = 0
    unshown: bool = False
    declared: frozenset[str] = frozenset()

    @property
    def n_lines(self) -> int:
        return self.stop - self.first

    @property
    def is_main(self) -> bool:
        return self.tag == "main" or self.attributes.get("role") == "main"

    def total(self, prefix_sums: Sequence[float]) -> float:
        """Sum a per-line metric over this element's lines, given the metric's prefix sums."""
        return prefix_sums[self.stop] - prefix_sums[self.first]

    def lineage(self) -> Iterator["Element"]:
        """Yield this element and its ancestor blocks, innermost first."""
        element = self
        while element:
            yield element
            element = element.parent


def split_lines(html: str) -> tuple[list[Line], list[Element]]:
    """Return a page's lines and its block elements in document order, starting with the root."""
    parser = _LineParser()
    parser.feed(_LONG_CHARREF_PATTERN.sub(r"&#\1", html))
    parser.close()
    return parser.lines, parser.blocks


class _LineParser(HTMLParser):
    """A parser that tracks open elements on a stack and tolerates missing or unmatched end tags."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.lines: list[Line] = []
        self.blocks = [Element("")]
        self._stack, self._block = [self.blocks[0]], self.blocks[0]
        self._open: Counter[str] = Counter()
        self._texts: list[str] = []
        self._tags = self._linked_chars = 0

    def handle_starttag(self, tag, attrs):
        if tag in _BLOCK_TAGS and self._block.tag == "p":
            self._close("p")
        while self._block.tag in _IMPLIED_END_TAGS.get(tag, ()):
            self._close(self._block.tag)
        if tag == "a" and self._open["a"]:
            self._close("a")
        if (tag in _BLOCK_TAGS or tag in _BREAK_TAGS) and not self._stack[-1].unshown:
            self._end_line()
        self._tags += 1
        if tag not in _VOID_TAGS:
            self._push(tag, dict(attrs))

    def handle_endtag(self, tag):
        if self._open[tag] and tag not in ("body", "html"):
            self._close(tag)
        elif tag == "p" and not self._stack[-1].unshown:
            self._end_line()

    def handle_data(self, data):
        if not self._stack[-1].unshown and (self._texts or not data.isspace()):
            self._texts.append(data)
            if self._open["a"]:
                self._linked_chars += len(" ".join(data.split()))

    def parse_marked_section(self, i, report=1):
        """Skip ``<![...>`` as a comment, as browsers do. The base class would raise an error."""
        return self.parse_bogus_comment(i, report)

    def close(self):
        # Drop an unterminated tag or comment, as browsers do. The base class may treat it as text
        # and rescan for a terminator from every later "<", which takes quadratic time.
        if _MARKUP_START_PATTERN.match(self.rawdata):
            self.rawdata = ""
        super().close()
        self._end_line()
        for element in self._stack:
            element.stop = len(self.lines)

    def _push(self, tag: str, attributes: dict) -> None:
        hidden_by_attr = "hidden" in attributes or _HIDDEN_STYLE_PATTERN.search(
            attributes.get("style") or ""
        )
        is_hidden = (
            self._stack[-1].unshown
            or tag in _HIDDEN_TAGS
            or bool(hidden_by_attr and tag != "body")
        )
        element = Element(
            tag, attributes, self._block, len(self.lines), unshown=is_hidden
        )
        # Ignore ids in headings: they are anchors generated from the heading text.
        in_heading = tag in HEADING_TAGS or self._block.tag in HEADING_TAGS
        element.declared = find_boilerplate_markers(
            tag, attributes | {"id": ""} if in_heading else attributes
        )
        self._stack.append(element)
        self._open[tag] += 1
        if tag in _BLOCK_TAGS or element.declared and self._is_between_blocks():
            self.blocks.append(element)
            self._block = element
        elif element.declared & AD_KEYWORDS:
            element.unshown = True

    def _is_between_blocks(self) -> bool:
        return self._block.tag not in TEXT_BLOCK_TAGS and not self._texts

    def _close(self, tag: str) -> None:
        """Close the innermost open element with this tag, along with its open descendants."""
        while True:
            element = self._stack.pop()
            self._open[element.tag] -= 1
            if element is self._block:
                if not element.unshown:
                    self._end_line()
                element.stop, self._block = len(self.lines), element.parent
            if element.tag == tag:
                return

    def _end_line(self) -> None:
        if text := " ".join("".join(self._texts).split()):
            unlinked_chars = max(0, len(text) - self._linked_chars)
            self.lines.append(Line(text, self._tags, unlinked_chars, self._block.tag))
            self._tags = 0
        self._texts.clear()
        self._linked_chars = 0
