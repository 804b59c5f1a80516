"""URL filtering by rules, with host reputation as the fallback. Uses DataFrame operations only."""

import re
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    concat,
    count,
    count_if,
    lit,
    regexp_extract,
    regexp_replace,
    size,
    split,
    struct,
    when,
)

from tertulia.functions.logic import ColumnOrName, case_when
from tertulia.llm.columns import ascii_lower, null_to_empty
from tertulia.llm.shrinkage import posterior_mean, posterior_quantile, with_posterior
from tertulia.operators.joins import skew_aware_join
from tertulia.runtime import written

# Common multi-label public suffixes. For any other host, the suffix is its last label.
PUBLIC_SUFFIXES = tuple(
    "ac.uk co.uk gov.uk org.uk com.au net.au org.au co.jp co.kr co.in co.nz co.za com.ar com.br "
    "com.cn com.mx com.tr blogspot.com github.io herokuapp.com netlify.app".split()
)
# Placeholder suffix for IP address hosts. Each IP address is treated as its own domain.
IP_ADDRESS_SUFFIX = "[address]"

_IP_ADDRESS_PATTERN = r"^(\d{1,3}(\.\d{1,3}){3}|\[[0-9a-f:.]+\])\z"


class UrlRule(NamedTuple):
    """An ``allow`` or ``block`` rule for a path prefix on a host and its subdomains."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


def url_host(url: ColumnOrName) -> Column:
    """Extract the ASCII-lowercased host, or an empty string if there is none.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``.
    """
    return ascii_lower(regexp_extract(url, r"://([^/?#]*)", 1))


def url_path(url: ColumnOrName) -> Column:
    """Extract the path, without query or fragment. Returns an empty string if there is no host."""
    return null_to_empty(regexp_extract(url, r"://[^/?#]*([^?#]*)", 1))


def _longest_matching_rule(rules: Sequence[UrlRule]) -> Column:
    dotted_host = concat(lit("."), "host")
    path = col("path")
    cases = [
        (
            dotted_host.endswith(f".{rule.host}") & path.startswith(rule.path),
            struct(lit(rule.name), lit(rule.verdict)),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.name))
    ]
    return case_when(cases).cast("struct<name string, verdict string>")


def _normalize_host() -> Column:
    """Strip the user info, port and trailing dot from the host, as they do not identify a site."""
    return regexp_replace("host", r"(?s)^.*@|\.?(:\d*)?$", "").alias("site")


def compute_host_reputation(
    outcomes: DataFrame,
    confidence: float = 0.95,
    suffixes: Sequence[str] = PUBLIC_SUFFIXES,
) -> DataFrame:
    """Estimate the bad-page rate of each ``site`` from rows of ``host`` and ``is_bad``.

    Host rates are shrunk toward the registered ``domain``, and domain rates toward the ``suffix``.
    Null outcomes do not count as trials, so an unlabelled host inherits its domain's reputation.
    Returns these three levels with ``trials``, ``failures``, the posterior mean ``bad_rate`` and
    its lower bound ``bad_rate_bound``.
    """
    suffix_pattern = "|".join([*map(re.escape, suffixes), "[^.]*"])
    sites = (
        outcomes.groupBy(_normalize_host())
        .agg(count("is_bad").alias("trials"), count_if("is_bad").alias("failures"))
        .withColumn(
            "suffix", regexp_extract("site", rf"(?:^|\.)({suffix_pattern})\z", 1)
        )
    )
    suffix_label_count = size(split("suffix", r"\."))
    domain = call_function("substring_index", "site", lit("."), -suffix_label_count - 1)
    is_ip_address = col("site").rlike(_IP_ADDRESS_PATTERN)
    parent_columns = {
        "domain": when(is_ip_address, col("site")).otherwise(domain),
        "suffix": when(is_ip_address, IP_ADDRESS_SUFFIX).otherwise(col("suffix")),
    }
    posterior = with_posterior(
        sites.withColumns(parent_columns), ["suffix", "domain", "site"]
    )
    return posterior.withColumns(
        {
            "bad_rate": posterior_mean(),
            "bad_rate_bound": posterior_quantile(1 - confidence),
        }
    ).drop("alpha", "beta")


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule] = (),
    *,
    max_bad_rate: float = 0.25,
    confidence: float = 0.95,
    suffixes: Sequence[str] = PUBLIC_SUFFIXES,
) -> DataFrame:
    """Assign a ``verdict`` to each row of ``page_id``, ``url`` and ``is_bad`` (null if unlabelled).

    The longest matching ``rule`` applies, with ties broken by rule order. If none matches, a page
    is blocked when its host's bad-page rate exceeds ``max_bad_rate`` at the given ``confidence``.
    The result also includes ``host``, ``path``, ``domain``, ``bad_rate`` and ``bad_rate_bound``.

    Each input row yields one output row and, if labelled, counts as one trial. This includes
    duplicates and rows with a null id. URLs that are null or lack ``://`` are grouped under the
    empty host. Empty input returns no rows.
    """
    parsed_urls = pages.select(
        "page_id",
        url_host("url").alias("host"),
        url_path("url").alias("path"),
        "is_bad",
    )
    parsed_urls = written(parsed_urls)
    reputation = written(compute_host_reputation(parsed_urls, confidence, suffixes))
    tagged = parsed_urls.select(
        "*", _normalize_host(), _longest_matching_rule(rules).alias("rule")
    )
    fallback_verdict = when(col("bad_rate_bound") > max_bad_rate, "block").otherwise(
        "allow"
    )
    return skew_aware_join(tagged, reputation, "site").select(
        "page_id",
        "host",
        "path",
        col("rule.name").alias("rule"),
        coalesce("rule.verdict", fallback_verdict).alias("verdict"),
        "domain",
        "bad_rate",
        "bad_rate_bound",
    )
