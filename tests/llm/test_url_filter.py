import re

import numpy as np
import pytest

from tertulia.llm.queries import url_verdicts
from tertulia.llm.shrinkage import (
    DEFAULT_PRIOR_STRENGTH,
    MAX_STRENGTH,
    posterior_quantile,
    estimate_prior_strength,
    with_posterior,
)
from tertulia.llm.url_filter import classify_urls
from tests.helpers import frame, collect_rows

PAGES_SCHEMA = "page_id bigint, url string, is_bad boolean"
COUNTS_SCHEMA = "name bigint, trials bigint, failures bigint"
RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}


def make_page_rows(
    host: str, n_bad: int, n_good: int, n_unlabelled: int = 0
) -> list[tuple]:
    labels = [True] * n_bad + [False] * n_good + [None] * n_unlabelled
    return [(None, f"https://{host}/", label) for label in labels]


def test_recovers_prior_and_shrinkage_outperforms_raw_rates(spark):
    rng = np.random.default_rng(0)
    true_rates = rng.beta(4, 16, 3000)
    trials = rng.integers(1, 30, 3000)
    failures = rng.binomial(trials, true_rates)
    counts_df = frame(
        spark, COUNTS_SCHEMA, zip(range(3000), trials, failures, strict=True)
    )
    assert estimate_prior_strength(counts_df, []) == pytest.approx(20, rel=0.2)
    _, alpha, beta = np.array(
        collect_rows(with_posterior(counts_df, ["name"]), "name", "alpha", "beta")
    ).T
    posterior_means = alpha / (alpha + beta)
    assert posterior_means == pytest.approx((4 + failures) / (20 + trials), abs=0.03)
    assert (
        np.mean((posterior_means - true_rates) ** 2)
        < np.mean((failures / trials - true_rates) ** 2) / 3
    )


@pytest.mark.parametrize(
    ("tallies", "strength"),
    [
        ([], DEFAULT_PRIOR_STRENGTH),
        ([(1, 50, 5)], DEFAULT_PRIOR_STRENGTH),
        ([(1, 1, 1), (2, 1, 0)], DEFAULT_PRIOR_STRENGTH),
        ([(1, 50, 0), (2, 9, 0)], MAX_STRENGTH),
        ([(1, 50, 5), (2, 100, 10)], MAX_STRENGTH),
    ],
)
def test_prior_strength_with_insufficient_data_or_identical_rates(
    spark, tallies, strength
):
    assert estimate_prior_strength(frame(spark, COUNTS_SCHEMA, tallies), []) == strength


@pytest.mark.parametrize("share", [0.05, 0.95])
def test_posterior_quantile_approximates_beta_quantile(spark, share):
    shape_params = [(0.3, 22.0), (1.0, 9.0), (4.0, 16.0), (30.0, 2.0), (150.0, 850.0)]
    posteriors_df = frame(spark, "alpha double, beta double", shape_params)
    for alpha, beta, bound in collect_rows(
        posteriors_df.withColumn("bound", posterior_quantile(share))
    ):
        samples = np.random.default_rng(0).beta(alpha, beta, 200_000)
        assert abs(bound - np.quantile(samples, share)) < samples.std() / 4


def test_ip_addresses_with_same_suffix_do_not_share_a_domain(spark):
    pages = [
        *(row for n in range(10) for row in make_page_rows(f"10.{n}.0.1", 20, 0)),
        *(row for n in range(30) for row in make_page_rows(f"10.0.{n}.2", 0, 20)),
        *make_page_rows("10.99.0.1:80", 0, 0, 1),
        *make_page_rows("[2001:db8::1]:80", 0, 0, 1),
    ]
    unlabelled_df = classify_urls(frame(spark, PAGES_SCHEMA, pages)).where(
        "host LIKE '%:80'"
    )
    assert collect_rows(unlabelled_df, "domain", "verdict") == [
        ("10.99.0.1", "allow"),
        ("[2001:db8::1]", "allow"),
    ]
