"""Main text extraction from web pages using composite text density."""

from collections.abc import Iterator, Mapping, Sequence
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame

from tertulia.llm.dom import (
    BLOCKS,
    CONTAINERS,
    HEADINGS,
    TEXT_BLOCKS,
    Element,
    parse_page,
    with_ancestors,
)
from tertulia.llm.furniture import is_main
from tertulia.llm.text_density import Density, measure_densities
from tertulia.llm.workers import as_bytes, make_text_udf

# Minimum fraction of the core's density sum required to include another region with no class.
_CONTINUATION_RATIO = 0.25
_GROUPING_TAGS = ("div", "section", "ul", "ol")
_MIN_MENU_LINKS = 3

Densities = Mapping[Element, Density]


def _find_candidates(
    elements: Sequence[Element], densities: Densities
) -> list[Element]:
    """Return the elements in titled articles, falling back to ``main``, then the whole page."""
    dense_elements = [element for element in elements if densities[element].value]

    def find_containing(tag: str) -> set[Element]:
        return with_ancestors(
            element for element in dense_elements if element.tag == tag
        )

    articles = {
        element
        for element in find_containing("h1") & find_containing("p")
        if element.tag == "article"
    }
    candidates = articles or set(filter(is_main, dense_elements)) or {elements[0]}
    for element in elements:
        if element.parent in candidates:
            candidates.add(element)
    return [element for element in elements if element in candidates]


def _find_core_element(elements: Sequence[Element], densities: Densities) -> Element:
    """Return the container or article nearest to the subtree with the highest density sum.

    The subtree is not used directly because a long paragraph can outscore its container, and the
    parent of a very short article can outscore the article.
    """
    best = max(elements, key=lambda element: densities[element].child_sum)
    containers = [element for element in best.path() if element.tag in CONTAINERS]
    enclosing_articles = [element for element in containers if element.tag == "article"]
    child_articles = [
        child
        for child in best.elements()
        if child.tag == "article" and densities[child].value
    ]
    if enclosing_articles or len(child_articles) == 1:
        return (enclosing_articles or child_articles)[0]
    return containers[0]


def _is_continuation(element: Element, core: Element, densities: Densities) -> bool:
    """Check if ``element`` is a sibling text block of the core or a region with matching markup."""
    if element.tag in TEXT_BLOCKS:
        return element.parent is core.parent and core.tag not in ("article", "main")
    if (element.tag, element.attribute("class")) != (core.tag, core.attribute("class")):
        return False
    if core.attribute("class") or core.tag == "section":
        return True
    meets_threshold = (
        densities[element].child_sum >= _CONTINUATION_RATIO * densities[core].child_sum
    )
    return meets_threshold and element.attribute("id") == core.attribute("id")


def _is_menu(density: Density) -> bool:
    return (
        density.link_tags >= _MIN_MENU_LINKS and 2 * density.link_chars > density.chars
    )


def _find_lead_in(
    preceding: Sequence[Element], densities: Densities
) -> Sequence[Element]:
    """Return the ``preceding`` siblings from the last h1 on, ignoring site titles above a menu."""
    for start, element in reversed(list(enumerate(preceding))):
        if _is_menu(densities[element]):
            break
        if any(
            el.tag == "h1" and densities[el].value
            for el in (element, *element.elements())
        ):
            return preceding[start:]
    return []


def _find_intro_elements(core: Element, densities: Densities) -> set[Element]:
    """Return the siblings to include, regardless of length, when the core has no title.

    These are the preceding headings and the lead-in. If the title and the core share a container
    other than the body, its trailing paragraphs are included too.
    """
    if not core.parent or core.tag == "article":
        return set()
    if any(child.tag == "h1" for child in core.elements()):
        return set()
    siblings = core.parent.elements()
    preceding = siblings[: siblings.index(core)]
    following = siblings[siblings.index(core) + 1 :]
    lead_in = _find_lead_in(preceding, densities)
    selected = [
        *lead_in,
        *(element for element in preceding if element.tag in HEADINGS),
    ]
    if lead_in and core.parent.tag != "body":
        selected += [
            element
            for element in following
            if element.tag == "p" and not densities[element].link_chars
        ]
    return {element for element in selected if densities[element].value}


def _iter_content_regions(
    core: Element, candidates: set[Element], threshold: float, densities: Densities
) -> Iterator[Element]:
    """Yield the core, intro and continuations in document order, pruning below ``threshold``."""
    *_, body = path = list(core.path())
    other_candidates = candidates.difference(path)
    intro_elements = _find_intro_elements(core, densities)
    stack = [body]
    while stack:
        element = stack.pop()
        if element is core or element in intro_elements:
            yield element
        elif densities[element].value >= threshold:
            if element in other_candidates and _is_continuation(
                element, core, densities
            ):
                yield element
            else:
                stack.extend(reversed(element.elements()))


def _fill_region_gaps(
    regions: Sequence[Element], core: Element, densities: Densities
) -> Iterator[Element]:
    """Yield ``regions``, plus the text blocks between regions that share the core's parent."""
    siblings = core.parent.elements() if core.parent else []
    positions = {element: idx for idx, element in enumerate(siblings)}
    yield regions[0]
    for previous, current in pairwise(regions):
        if previous in positions and current in positions:
            gap = siblings[positions[previous] + 1 : positions[current]]
            yield from (
                el for el in gap if el.tag in TEXT_BLOCKS and densities[el].value
            )
        yield current


def _is_boilerplate(element: Element, density: Density, threshold: float) -> bool:
    """Check for flagged boilerplate or a low-density, link-heavy container such as a share bar."""
    is_sparse_container = element.tag in _GROUPING_TAGS and density.value < threshold
    return density.is_furniture or (
        is_sparse_container and 2 * density.link_chars > density.chars
    )


def _iter_text_blocks(
    region: Element, threshold: float, densities: Densities
) -> Iterator[str]:
    """Yield the region's text, split at block boundaries and line breaks. Blocks may be empty."""
    boundary = None
    stack, fragments = [boundary, region], []
    while stack:
        node = stack.pop()
        if node is boundary:
            yield " ".join("".join(fragments).split())
            fragments.clear()
        elif isinstance(node, str):
            fragments.append(node)
        else:
            separator = [boundary] if node.tag in BLOCKS or node.tag == "br" else []
            children = (
                []
                if _is_boilerplate(node, densities[node], threshold)
                else node.children
            )
            stack += [*separator, *reversed(children), *separator]


def html_to_main_text(html: str) -> str:
    """Extract the page's article text, one block per line, with whitespace collapsed.

    The article is the subtree with the highest sum of child densities, taking the first on ties.
    The search is limited to the content area declared in the markup, if any. The minimum density
    on the path from the article to the body is the threshold for all other regions.
    """
    elements = parse_page(html)
    densities = measure_densities(elements)
    candidates = _find_candidates(elements, densities)
    core = _find_core_element(candidates, densities)
    threshold = min(densities[element].value for element in core.path())
    if not threshold:
        return ""
    regions = _fill_region_gaps(
        list(_iter_content_regions(core, set(candidates), threshold, densities)),
        core,
        densities,
    )
    return "\n".join(
        text
        for region in regions
        for text in _iter_text_blocks(region, threshold, densities)
        if text
    )


def _extract_text_batch(pages: pa.Array) -> pa.Array:
    texts = [
        html_to_main_text(html.decode(errors="replace")) for html in as_bytes(pages)
    ]
    return pa.array(texts, pa.string())


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Replace the ``html`` column with a ``text`` column extracted by ``html_to_main_text``.

    Runs in a single pass with no shuffle. All rows and other columns are preserved, but an existing
    ``text`` column is overwritten. Null or empty pages, and pages with only links and boilerplate,
    produce an empty string. Pages may be truncated, malformed, and of any length or nesting depth.
    """
    extract_udf = make_text_udf(pages.sparkSession, _extract_text_batch, "string")
    return pages.withColumn("text", extract_udf("html")).drop("html")
