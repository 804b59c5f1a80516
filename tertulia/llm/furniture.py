"""Markup heuristics for classifying page elements as content or boilerplate."""

import re
from collections.abc import Mapping, Sequence

from tertulia.llm.dom import BLOCKS, HEADINGS, Element, with_ancestors

# Tags, ARIA roles, and class, id or itemprop keywords that indicate boilerplate.
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu navigation search".split()
)
BOILERPLATE_KEYWORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts banner breadcrumb breadcrumbs "
    "comment commentlist comments consent cookie cookies copyright disqus footer gdpr header "
    "masthead menu modal nav navbar navigation newsletter notice pagination popup promo "
    "recommended related replies reply respond share sidebar social sponsor sponsored "
    "subscribe".split()
)
# Keywords that identify a header as part of the article, e.g. ``entry-header``.
ARTICLE_KEYWORDS = frozenset("article entry post story".split())
# Comment section headings in English, Spanish, German and French.
COMMENT_HEADING = re.compile(
    r"(\d+ )?(reader )?(comments?|replies|comentarios?|kommentare?|commentaires?)( \(\d+\))?:?"
    r"|\d+ responses?|leave a (comment|reply)",
    re.IGNORECASE,
)

_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Modifier classes such as ``has-sidebar`` and ``tag-menu`` do not describe the element's own role.
_MODIFIER_CLASS_PATTERN = re.compile(
    r"(?<![a-z])(?:has|no|with|without|category|tag)[-_]\S*"
)
# Excludes headings, whose ids mirror their text, and spans, whose class may mark a code comment.
_KEYWORD_CHECKED_TAGS = BLOCKS - HEADINGS | {"ins"}


def is_main(element: Element) -> bool:
    return element.tag == "main" or element.attribute("role") == "main"


def _is_content(element: Element) -> bool:
    return element.tag == "article" or is_main(element)


def _find_elements_with_h1(elements: Sequence[Element]) -> set[Element]:
    return with_ancestors(element for element in elements if element.tag == "h1")


def _get_markers(element: Element) -> set[str]:
    markers = set(BOILERPLATE_TAGS & {element.tag})
    if not element.attributes:
        return markers
    markers |= BOILERPLATE_ROLES.intersection(element.attribute("role").split())
    if element.tag in _KEYWORD_CHECKED_TAGS:
        names = " ".join(map(element.attribute, ("class", "id", "itemprop")))
        tokens = set(
            map(
                str.lower,
                _NAME_TOKEN_PATTERN.findall(_MODIFIER_CLASS_PATTERN.sub("", names)),
            )
        )
        markers |= BOILERPLATE_KEYWORDS & tokens
        if tokens & ARTICLE_KEYWORDS:
            markers.discard("header")
        if element.attribute("aria-hidden") == "true":
            markers.add("hidden")
    return markers


def _is_comments_heading(element: Element) -> bool:
    """Check if ``element`` is a comments subheading and the first element in a div or section."""
    if element.tag not in HEADINGS or element.tag == "h1":
        return False
    heading_text = "".join(
        child for child in element.children if isinstance(child, str)
    )
    if not COMMENT_HEADING.fullmatch(" ".join(heading_text.split())):
        return False
    siblings = (
        child for child in element.parent.children if isinstance(child, Element)
    )
    return next(siblings) is element and element.parent.tag in ("div", "section")


def find_boilerplate(elements: Sequence[Element]) -> set[Element]:
    """Return the ``elements`` whose markup identifies them as boilerplate."""
    with_h1 = _find_elements_with_h1(elements)
    in_content = set()
    in_titled_article = set()
    boilerplate = set()
    for element in elements[1:]:
        markers = _get_markers(element)
        if element.parent in in_content or _is_content(element):
            in_content.add(element)
            markers.discard(
                "header"
            )  # This is the article header, not the site header.
        if element.parent in in_titled_article or (
            element.tag == "article" and element in with_h1
        ):
            in_titled_article.add(element)
            # Per the HTML standard, a nested article is a comment or similar related content.
            if element.tag == "article" and element not in with_h1:
                markers.add("comment")
        if markers:
            boilerplate.add(element)
        if _is_comments_heading(element):
            boilerplate.add(element.parent)
    return boilerplate


def find_content_wrappers(
    elements: Sequence[Element], char_counts: Mapping[Element, int]
) -> set[Element]:
    """Return the elements that wrap the main content, regardless of boilerplate markers.

    A wrapper encloses the first ``main``, ``article`` or ``h1``, and contains a titled article or
    most of the text, based on the per-subtree ``char_counts``. A form also counts if it wraps the
    whole page and has a ``div`` or ``table`` child.
    """
    total_chars = char_counts[elements[0]]
    with_h1 = _find_elements_with_h1(elements)
    first_by_tag = {element.tag: element for element in reversed(elements)}
    candidates = with_ancestors(
        first_by_tag[tag] for tag in ("main", "article", "h1") if tag in first_by_tag
    )
    article_ancestors = with_ancestors(filter(_is_content, with_h1))
    wrappers = {
        el
        for el in candidates
        if el in article_ancestors or 2 * char_counts[el] > total_chars
    }
    form = first_by_tag.get("form")
    if (
        form
        and char_counts[form] == total_chars
        and {"div", "table"} & {child.tag for child in form.elements()}
    ):
        wrappers.add(form)
    return wrappers
