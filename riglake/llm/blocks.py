"""Split an HTML page into leaf blocks: runs of visible text between block-level element boundaries."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

# Element categories, based on the HTML standard.
INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr q rp rt ruby s samp small span "
    "strike strong sub sup time tt u var wbr".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
HIDDEN_TAGS = frozenset(
    "canvas iframe noscript object script select style svg template textarea title".split()
)
# Maps a start tag to the open elements it implicitly closes, since their end tags are optional.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

_TAG_START = re.compile(r"<[A-Za-z/!?]")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# HTMLParser fails on unknown marked sections, which browsers treat as comments, and on character references with
# thousands of digits.
_MARKED_SECTION = re.compile(r"<!\[")
_OVERLONG_CHAR_REFERENCE = re.compile(r"&#[0-9]{100,};?")


@dataclass(slots=True, eq=False)
class Element:
    tag: str
    attributes: dict[str, str | None]
    parent: "Element | None"
    hidden: bool


@dataclass(slots=True)
class Block:
    """Whitespace-normalized text, its nearest block-level element, and the number of characters inside links."""

    text: str
    element: Element
    linked: int


def page_blocks(html: str) -> tuple[list[Block], list[Element]]:
    """Return blocks and block-level elements in document order, repairing malformed HTML much as a browser does."""
    parser = _BlockParser()
    truncated_tag = _TAG_START.search(html, html.rfind(">") + 1)
    html = html[: truncated_tag.start()] if truncated_tag else html
    parser.feed(_OVERLONG_CHAR_REFERENCE.sub("�", _MARKED_SECTION.sub("<!?", html)))
    parser.close()
    parser.end_block()
    return parser.blocks, parser.elements


class _BlockParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.elements = [Element("", {}, None, False)]
        self._current = self.elements[0]
        self._open = Counter()
        self._parts: list[str] = []
        self._linked, self._in_link = 0, False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in INLINE_TAGS:
            self._in_link |= tag == "a" and any(name == "href" for name, _ in attrs)
        elif tag in VOID_TAGS:
            self.handle_data(" " if tag in ("br", "hr") else "")
        else:
            if tag not in HIDDEN_TAGS and self._current.tag not in HIDDEN_TAGS:
                while self._current.tag in (
                    "p",
                    "head",
                ) or self._current.tag in IMPLIED_END_TAGS.get(tag, ()):
                    self._leave()
                self.end_block()
            attributes = dict(attrs)
            hidden = (
                tag in HIDDEN_TAGS
                or "hidden" in attributes
                or _HIDDEN_STYLE.search(attributes.get("style") or "")
            )
            self._current = Element(
                tag, attributes, self._current, self._current.hidden or bool(hidden)
            )
            self._open[tag] += 1
            self.elements.append(self._current)

    def handle_endtag(self, tag: str) -> None:
        self._in_link &= tag != "a"
        if self._open[tag]:
            while self._leave() != tag:
                pass
        elif tag == "p":
            self.end_block()

    def handle_data(self, data: str) -> None:
        if not self._current.hidden:
            self._parts.append(data)
            self._linked += len(data.strip()) if self._in_link else 0

    def close(self) -> None:
        super().close()
        while self._current.parent:
            self._leave()

    def end_block(self) -> None:
        if self._parts and not self._current.hidden:
            if text := " ".join("".join(self._parts).split()):
                self.blocks.append(
                    Block(text, self._current, min(self._linked, len(text)))
                )
                self._in_link = False
            self._parts, self._linked = [], 0

    def _leave(self) -> str:
        self.end_block()
        closed_element, self._current = self._current, self._current.parent
        self._open[closed_element.tag] -= 1
        return closed_element.tag
