"""Parse HTML, including malformed markup, into an element tree and a list of text blocks."""

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

# Groups of element names from the HTML standard.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PARAGRAPH_TAGS = HEADING_TAGS | frozenset(
    "address caption dd dt figcaption li p pre summary".split()
)
CONTAINER_TAGS = frozenset(
    "article aside blockquote center details dialog div dl fieldset figure footer form header "
    "hgroup main menu nav ol section table tbody td tfoot th thead tr ul".split()
)
BLOCK_TAGS = PARAGRAPH_TAGS | CONTAINER_TAGS
LINE_BREAK_TAGS = frozenset(["br", "hr"])
DOCUMENT_TAGS = frozenset(["html", "head", "body"])
# Open elements that each start tag implicitly closes, in addition to `<p>`.
IMPLIED_END_TAGS = {
    "li": {"li"},
    **dict.fromkeys(["dd", "dt"], {"dd", "dt"}),
    **dict.fromkeys(["td", "th"], {"td", "th"}),
    "tr": {"td", "th", "tr"},
    **dict.fromkeys(HEADING_TAGS, HEADING_TAGS),
}

MARKUP_PATTERN = re.compile(
    r"""<!(?=--).*?(?:--!?>|\Z)
      | <(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*)
        (?P<attributes>(?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)(?:>|\Z)
      | <[!?/][^>]*(?:>|\Z)""",
    re.DOTALL | re.VERBOSE,
)
RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"(?i)</{tag}(?=[\s/>])[^>]*>?|\Z") for tag in RAW_TEXT_TAGS
}
ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
# Truncate numeric character references to eight digits. That already exceeds the Unicode range,
# and Python raises an error when parsing an integer with thousands of digits.
LONG_CHARREF_PATTERN = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element. `block` is itself if block-level, else its nearest block-level ancestor."""

    tag: str
    attributes: dict[str, str]
    parent: "Element | None" = None
    block: "Element | None" = None


@dataclass(slots=True)
class TextBlock:
    """Decoded text runs between two block boundaries, each paired with its enclosing element."""

    element: Element
    runs: list[tuple[Element, str]]


class PageTree:
    """A parsed page, with `elements` (parents before children) and text `blocks` in document order.

    Missing end tags are inferred, unmatched end tags are ignored, and a tag truncated by the end
    of the input is dropped.
    """

    def __init__(self, page: str) -> None:
        self._current = root = Element("body", {})
        root.block = root
        self.elements, self.blocks = [root], []
        self._open, self._in_block = Counter(), False
        for token_type, value, raw_attributes in _tokenize_html(page):
            if token_type == "text":
                self._add_text(value)
            elif value in LINE_BREAK_TAGS:
                self._in_block = False
            elif token_type == "start":
                self._start(value, raw_attributes)
            else:
                self._end(value)

    def _add_text(self, text: str) -> None:
        if not self._in_block:
            self.blocks.append(TextBlock(self._current.block, []))
            self._in_block = True
        if "&" in text:
            text = html.unescape(LONG_CHARREF_PATTERN.sub(r"&#\1", text))
        self.blocks[-1].runs.append((self._current, text))

    def _start(self, tag: str, raw_attributes: str) -> None:
        if tag in VOID_TAGS or tag in DOCUMENT_TAGS:
            return
        if tag in BLOCK_TAGS:
            self._in_block = False
            while (
                open_tag := self._current.block.tag
            ) == "p" or open_tag in IMPLIED_END_TAGS.get(tag, ()):
                self._end(open_tag)
        elif tag == "a":
            self._end(tag)
        elif raw_attributes.endswith("/"):
            return
        attributes = {
            name.lower(): value.strip("\"'")
            for name, value in ATTRIBUTE_PATTERN.findall(raw_attributes)
        }
        element = Element(tag, attributes, self._current)
        element.block = element if tag in BLOCK_TAGS else self._current.block
        self.elements.append(element)
        self._open[self._scope(element.tag, element.block)] += 1
        self._current = element

    def _end(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self._in_block = False
        if not self._open[self._scope(tag, self._current.block)]:
            return
        while True:
            closed, self._current = self._current, self._current.parent
            self._open[self._scope(closed.tag, closed.block)] -= 1
            if closed.tag == tag:
                return

    @staticmethod
    def _scope(tag: str, block: Element) -> tuple:
        """Return the open-tag counter key. Inline elements can only be closed in their own block."""
        return tag, None if tag in BLOCK_TAGS else block


def _tokenize_html(page: str) -> Iterator[tuple[str, str, str]]:
    """Yield text, start tags and end tags, skipping comments, declarations, scripts and styles."""
    pos = 0
    while match := MARKUP_PATTERN.search(page, pos):
        if match.start() > pos:
            yield "text", page[pos : match.start()], ""
        pos = match.end()
        tag = (match["tag"] or "").lower()
        if tag in RAW_TEXT_TAGS and not (
            match["end"] or match["attributes"].endswith("/")
        ):
            pos = RAW_TEXT_END_PATTERNS[tag].search(page, pos).end()
        elif tag:
            yield "end" if match["end"] else "start", tag, match["attributes"]
    if pos < len(page):
        yield "text", page[pos:], ""
