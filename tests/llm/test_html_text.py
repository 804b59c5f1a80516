import html
import math
import re

import pytest

from tertulia.llm.dom import parse_page
from tertulia.llm.html_text import html_to_main_text
from tertulia.llm.queries import page_texts
from tertulia.llm.text_density import measure_densities

LINKS = "".join(f'<li><a href="/{n}">Section {n}</a>' for n in range(12))


def render_paragraphs(lines: list[str]) -> str:
    return "".join(f"<p>{line}</p>" for line in lines)


def test_text_densities_match_formula():
    elements = parse_page(
        f"<div><p>{'x' * 90}</p><p><a href='/'>{'y' * 10}</a></p></div>"
    )
    _, div, plain, linked, _ = map(measure_densities(elements).get, elements)
    assert (div.chars, div.link_chars, div.tags, div.link_tags) == (100, 10, 3, 1)
    base = math.log(100 / 90 * 10 + 0.1 * 100 + math.e)
    assert div.value == pytest.approx(100 / 3 * math.log(1 + 100 / 10 * 3, base))
    assert (linked.value, div.child_sum) == (0, plain.value)


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("", ""),
        (" just\ttext ", "just text"),
        (f"<ul>{LINKS}</ul><footer>Only furniture</footer>", ""),
        (
            "<p>a&amp;b &lt;i&gt; &#x1F44D;&nbsp;\n c&eacute; &amp;amp;",
            "a&b <i> 👍 cé &amp;",
        ),
        ("<p>un<b>bro</b>ken <a href='/'>link</a></p>", "unbroken link"),
        ("<p><i>left open<p>next</b></div>", "left open\nnext"),
        (
            "<ul><li>one<li>two<ul><li>three</ul></ul><![bad]><p>end",
            "one\ntwo\nthree\nend",
        ),
        ("<pre><span class='comment'># kept</span>\ncode</pre>", "# kept code"),
        ("<article><p>same</p><p>same</p></article>", "same\nsame"),
    ],
)
def test_extracts_main_text_from_small_pages(page, text):
    assert html_to_main_text(page) == text
