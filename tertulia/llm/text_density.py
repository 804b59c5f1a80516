"""Composite text density of a page's elements (Sun, Song and Liao, 2011).

Articles have many characters per tag and few links; menus and teasers are the opposite.
Text that the page's markup identifies as boilerplate, such as a footer or an ad, is counted as link
text, which reduces its density to zero.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from tertulia.llm.dom import Element
from tertulia.llm.furniture import find_content_wrappers, find_boilerplate


@dataclass(slots=True)
class Density:
    """An element's subtree counts, its density, and the sum of its children's densities."""

    chars: int = 0
    link_chars: int = 0
    tags: int = 0
    link_tags: int = 0
    is_furniture: bool = False
    value: float = 0.0
    child_sum: float = 0.0

    def composite(self, page_link_ratio: float) -> float:
        """Return characters per tag, scaled by the ratio of all text and tags to link text and tags."""
        if self.chars == self.link_chars:
            return 0.0
        tags = max(self.tags, 1)
        inverse_link_ratio = (
            self.chars / max(self.link_chars, 1) * tags / max(self.link_tags, 1)
        )
        link_weight = self.chars / (self.chars - self.link_chars) * self.link_chars
        base = math.log(link_weight + page_link_ratio * self.chars + math.e)
        # On pages with very few links the log base approaches 1, which would inflate short texts' scores.
        return (
            self.chars
            / tags
            * math.log(1 + inverse_link_ratio)
            / math.log(max(base, 2))
        )


def _text_length(text: str) -> int:
    return len(" ".join(text.split()))


def measure_densities(elements: Sequence[Element]) -> dict[Element, Density]:
    """Compute the density of each of a page's ``elements``, which must be in document order."""
    densities = {element: Density() for element in elements}
    text_lengths = {
        element: [
            _text_length(child) for child in element.children if isinstance(child, str)
        ]
        for element in elements
    }
    body, *descendants = elements
    for element in reversed(elements):
        densities[element].chars += sum(text_lengths[element])
        if element.parent:
            densities[element.parent].chars += densities[element].chars
            densities[element.parent].tags += densities[element].tags + 1

    wrappers = find_content_wrappers(
        elements, {element: densities[element].chars for element in elements}
    )
    boilerplate = find_boilerplate(elements) - wrappers
    link_elements = set()
    for element in descendants:
        densities[element].is_furniture = element in boilerplate
        is_link = "href" in element.attributes and element not in wrappers
        if is_link or element in boilerplate or element.parent in link_elements:
            link_elements.add(element)
    for element in reversed(descendants):
        density = densities[element]
        if element in link_elements:
            density.link_chars, density.link_tags = density.chars, density.tags
        densities[element.parent].link_chars += density.link_chars
        densities[element.parent].link_tags += density.link_tags + (
            element in link_elements
        )

    link_ratio = densities[body].link_chars / max(densities[body].chars, 1)
    for element in elements:
        density = densities[element]
        density.value = density.composite(link_ratio)
        if element.parent:
            densities[element.parent].child_sum += density.value
        if element not in link_elements:
            density.child_sum += sum(
                Density(chars).composite(link_ratio) for chars in text_lengths[element]
            )
    return densities
