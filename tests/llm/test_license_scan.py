import random
import re

import pytest
from tertulia.llm.license_templates import TEMPLATES, TEXTS
from tertulia.llm.queries import license_labels
from tertulia.llm.token_automaton import TokenAutomaton, split_words

PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}
WILDCARD_VARIABLE = '<<var;name="any";match=".+">>'


def spans(template: str, text: str) -> list[tuple[int, int]]:
    return list(TokenAutomaton(template).matches(split_words(text.encode())))


def labels(text: str, kind: str) -> set[str]:
    return {
        template.label
        for template in TEMPLATES
        if template.kind == kind and spans(template.markup, text)
    }


def render_template(markup: str) -> str:
    """Render a template with all optional regions, a dummy holder and each first alternative."""
    with_holder = markup.replace(
        '<<var;name="holder";match=".+">>', "2020 Ada Example and friends"
    )
    return re.sub(
        "<<.*?>>", " ", re.sub(r'<<var;[^>]*match="([^|"]*)[^>]*>>', r"\1", with_holder)
    )


def test_optional_regions_nest_and_reject_partial_matches():
    template = (
        "a <<beginOptional>>b <<beginOptional>>c<<endOptional>> d<<endOptional>> e"
    )
    assert [spans(template, text) for text in ("a e", "x A, b-d\ne", "a b c d e")] == [
        [(0, 2)],
        [(1, 5)],
        [(0, 5)],
    ]
    assert not any(
        spans(template, text) for text in ("a b e", "a c e", "a b c d", "a x e")
    )


def test_replaceable_regions_match_alternatives_or_wildcards():
    template = 'it <<var;name="verb";match="is|has been">> free'
    assert spans(template, "it is free, it has been free, it was free") == [
        (0, 3),
        (3, 7),
    ]
    for n_words in (1, 24, 25, 5000):
        assert spans(f"by {WILDCARD_VARIABLE} end", "by " + "x " * n_words + "end") == [
            (0, n_words + 2)
        ]
    assert not spans(f"by {WILDCARD_VARIABLE} end", "by end")
    assert spans(f"{WILDCARD_VARIABLE} end", "the end") == [(1, 2)]


def test_bounded_wildcard_enforces_word_count_limits():
    template = 'by <<var;name="few";match=".{2,30}">> end'
    assert [n for n in range(40) if spans(template, "by " + "x " * n + "end")] == [
        *range(2, 31)
    ]


def test_repeated_prefix_before_unbounded_wildcard_matches_in_one_pass():
    assert spans(f"by {WILDCARD_VARIABLE} end", "by " * 100_000 + "end") == [
        (0, 100_001)
    ]


def test_automaton_agrees_with_equivalent_regex():
    regex_by_markup = {
        "a": "a ",
        "b": "b ",
        "<<beginOptional>>a b<<endOptional>>": "(a b )?",
        '<<var;name="x";match="c|a c">>': "(c |a c )",
        WILDCARD_VARIABLE: r"(\w )+",
    }
    rng = random.Random(0)
    for _ in range(1500):
        parts = ["a", *rng.choices(list(regex_by_markup), k=3)]
        text = "".join(rng.choices(["a ", "b ", "c "], k=rng.randint(1, 7)))
        is_full_match = (0, len(text) // 2) in spans(" ".join(parts), text)
        assert is_full_match == bool(
            re.fullmatch("".join(map(regex_by_markup.get, parts)), text)
        )


@pytest.mark.parametrize(
    "template",
    ["a <<beginOptional>> b", "a <<endOptional>>", "a <<what>>", WILDCARD_VARIABLE, ""],
)
def test_rejects_invalid_templates(template):
    with pytest.raises(ValueError):
        TokenAutomaton(template)


@pytest.mark.parametrize("template", TEXTS, ids=lambda template: template.label)
def test_license_texts_match_unless_a_mandatory_word_differs(template):
    text = render_template(template.markup)
    assert labels("# " + text.replace("\n", "\n# "), "text") == {template.label}
    assert not labels(re.sub("granted|permitted", "denied", text), "text")


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("Released under the MIT License.", {"mit"}),
        ("Licensed under the Apache License, Version 2.0.", {"apache-2.0"}),
        ("licensed under the GNU General Public License, version 3.", {"gpl-3.0"}),
        ("GNU Lesser General Public License v2.1", {"lgpl-2.1"}),
        ("Licensed under CC BY-NC 4.0.", {"cc-by-nc"}),
        ("Creative Commons Attribution-NonCommercial-ShareAlike 3.0", {"cc-by-nc-sa"}),
        ("She studied at MIT, license in hand, under Apache skies.", set()),
    ],
)
def test_detects_license_notices(text, expected):
    assert labels(text, "notice") == expected
