import os

import pytest

EDGE_CASE_URLS = [
    None,
    "",
    "example.com/en/1",
    "://",
    "HTTP://WWW.Example.COM/en/1",
    "http://example.com/EN/2",
    "http://example.com",
    "http://example.com?x=/en/",
    "http://example.com#/en/",
    "http://notexample.com/en/3.html",
    "http://a.www.example.com/en/?q=://x.net/es/",
    "http://user@example.net:80/es/4/",
    "http://É.net/fr/99999999999999999999999",
    "http://net/fr/\nx",
    "http://internet/fr/",
]


@pytest.fixture(params=["sample_folder", "odd_corpus"])
def corpus(request: pytest.FixtureRequest) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def tokenizer_folder() -> str:
    return os.environ["TOKENIZER_DIR"]
