"""Lenient HTML parsing into a DOM tree of visible elements, using the standard library parser."""

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser


def _tag_set(names: str) -> frozenset[str]:
    return frozenset(names.split())


HEADINGS = _tag_set("h1 h2 h3 h4 h5 h6")
# Block-level tags, divided into body text and the containers that hold it.
TEXT_BLOCKS = HEADINGS | _tag_set(
    "address blockquote caption dd details dl dt figcaption figure hgroup hr li ol p pre summary "
    "table tbody tfoot th thead tr ul"
)
CONTAINERS = _tag_set(
    "article aside body center dialog div fieldset footer form header main menu nav section td"
)
BLOCKS = TEXT_BLOCKS | CONTAINERS

_VOID_TAGS = _tag_set(
    "area base br col embed hr img input link meta param source track wbr"
)
_SKIPPED_TAGS = _tag_set(
    "audio button canvas iframe noscript object script select style svg template textarea title "
    "video"
)
_SINGLETON_TAGS = _tag_set("html head body")
# Open blocks that each start tag implicitly closes, in addition to ``p``.
_IMPLICIT_CLOSE_RULES = {
    "li": _tag_set("li"),
    "dd": _tag_set("dd dt"),
    "dt": _tag_set("dd dt"),
    "td": _tag_set("td th"),
    "th": _tag_set("td th"),
    "tr": _tag_set("td th tr"),
}
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(eq=False, slots=True)
class Element:
    """A DOM element whose ``children`` are elements and text nodes with HTML entities decoded."""

    tag: str
    attributes: dict[str, str | None]
    parent: "Element | None" = field(repr=False)
    visible: bool = True
    children: list["Element | str"] = field(default_factory=list, repr=False)

    def attribute(self, name: str) -> str:
        return self.attributes.get(name) or ""

    def elements(self) -> list["Element"]:
        return [child for child in self.children if isinstance(child, Element)]

    def path(self) -> Iterator["Element"]:
        """Yield this element and its ancestors, up to the body."""
        element = self
        while element:
            yield element
            element = element.parent


def with_ancestors(elements: Iterable[Element]) -> set[Element]:
    """Return ``elements`` and all their ancestors, visiting each once regardless of tree depth."""
    visited = set()
    for element in elements:
        while element and element not in visited:
            visited.add(element)
            element = element.parent
    return visited


class _TreeBuilder(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.elements = [Element("body", {}, None)]
        self._current = self.elements[0]
        self._open_blocks = ["body"]
        self._open_tags = Counter()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _SINGLETON_TAGS:
            return
        if tag in BLOCKS:
            while (
                block := self._open_blocks[-1]
            ) == "p" or block in _IMPLICIT_CLOSE_RULES.get(tag, ()):
                self.handle_endtag(block)
        element = Element(tag, dict(attrs), self._current)
        element.visible = self._current.visible and not (
            tag in _SKIPPED_TAGS
            or "hidden" in element.attributes
            or _HIDDEN_STYLE_PATTERN.search(element.attribute("style"))
        )
        if element.visible:
            self._current.children.append(element)
            self.elements.append(element)
        if tag not in _VOID_TAGS:
            self._current = element
            self._open_tags[tag] += 1
            if tag in BLOCKS:
                self._open_blocks.append(tag)

    def handle_endtag(self, tag: str) -> None:
        closed_tag = None
        while closed_tag != tag and self._open_tags[tag]:
            closed_tag, self._current = self._current.tag, self._current.parent
            self._open_tags[closed_tag] -= 1
            if closed_tag in BLOCKS:
                self._open_blocks.pop()

    def handle_data(self, data: str) -> None:
        self._current.children.append(data)

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse ``<![...>`` as a comment, as browsers do. The base class may raise on it."""
        return self.parse_bogus_comment(i, report)


def parse_page(html: str) -> list[Element]:
    """Return the visible elements in document order, body first, repairing unbalanced tags."""
    builder = _TreeBuilder()
    builder.feed(html)
    builder.close()
    return builder.elements
