"""Check documents against quality rules and classify their domains by failure rate."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_if,
    expr,
    size,
    when,
)

from tertulia.functions.logic import ColumnOrName, any_of, as_column
from tertulia.llm.arrays import SplitTexts
from tertulia.llm.columns import null_to_empty
from tertulia.llm.shrinkage import posterior_mean, posterior_quantile, with_posterior
from tertulia.llm.workers import make_text_udf
from tertulia.operators.joins import skew_aware_join
from tertulia.runtime import written

SYMBOL_PATTERN = "[#*$%&|<>]"
PHRASE_WORDS = 3
METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

TRUSTED = "trusted"
ORDINARY = "ordinary"
BLOCKED = "blocked"


class QualityRule(NamedTuple):
    """A rule that fails a document when ``condition``, a SQL predicate on ``METRIC_COLUMNS``, is true.

    Every failure counts toward the domain's failure rate. A ``fatal`` failure rejects the document
    even if its domain is trusted.
    """

    name: str
    condition: str
    fatal: bool = False


RULES = (
    QualityRule("too_short", "n_words < 50", fatal=True),
    QualityRule("repetitive", "100 * n_repeat_words > 50 * n_words", fatal=True),
    QualityRule("symbols", "10 * n_symbols > n_words"),
    QualityRule("word_length", "word_chars NOT BETWEEN 3 * n_words AND 10 * n_words"),
    QualityRule("repeated_lines", "20 * n_dup_lines > n_words"),
)


def _compute_metrics(texts: pa.Array) -> pa.Array:
    split = SplitTexts.of(texts)
    word_counts = split.per_line()
    symbol_counts = pc.count_substring_regex(
        split.vocabulary, SYMBOL_PATTERN
    ).to_numpy()[split.words]
    line_metrics = (
        word_counts,
        split.per_line(split.word_lengths()),
        split.per_line(symbol_counts),
        split.repeated_lines() & (word_counts > 0),
        split.per_line(split.repeated_words(PHRASE_WORDS)),
    )
    totals = [split.per_text(values).astype(np.int64) for values in line_metrics]
    return pa.StructArray.from_arrays(totals, METRIC_COLUMNS)


def check_documents(
    docs: DataFrame, domain: ColumnOrName, rules: Sequence[QualityRule] = RULES
) -> DataFrame:
    """Return each row's ``doc_id``, ``domain``, metrics, ``failed_rules`` and ``fatal`` flag.

    Words are delimited by ASCII whitespace. ``word_chars`` counts their code points, ``n_symbols``
    counts characters matching ``SYMBOL_PATTERN``, ``n_dup_lines`` counts non-blank lines that
    duplicate an earlier line, and ``n_repeat_words`` counts words in any trigram that occurs more
    than once in the text.
    """
    metrics_schema = ", ".join(f"{name} bigint" for name in METRIC_COLUMNS)
    metrics_udf = make_text_udf(docs.sparkSession, _compute_metrics, metrics_schema)
    failed_rules = array(*(when(expr(rule.condition), rule.name) for rule in rules))
    domain = null_to_empty(as_column(domain).cast("string")).alias("domain")
    return (
        docs.select("doc_id", domain, metrics_udf("text").alias("measures"))
        .select("doc_id", "domain", "measures.*")
        .withColumn("failed_rules", array_compact(failed_rules.cast("array<string>")))
        .withColumn(
            "fatal", any_of(expr(rule.condition) for rule in rules if rule.fatal)
        )
    )


def classify_domains(
    checked_docs: DataFrame,
    trusted_below: float,
    blocked_above: float,
    confidence: float,
) -> DataFrame:
    """Return a shrinkage estimate of each domain's failure rate, and its ``domain_verdict``.

    A domain is trusted or blocked if its rate is beyond the corresponding threshold at the given
    ``confidence``. The prior is fitted on all domains, so one or two documents are not enough for
    either verdict.
    """
    domain_counts = checked_docs.groupBy("domain").agg(
        count("*").alias("trials"), count_if(size("failed_rules") > 0).alias("failures")
    )
    verdict = (
        when(posterior_quantile(1 - confidence) > blocked_above, BLOCKED)
        .when(posterior_quantile(confidence) < trusted_below, TRUSTED)
        .otherwise(ORDINARY)
    )
    return with_posterior(domain_counts, ["domain"]).select(
        "domain",
        posterior_mean().alias("domain_failure_rate"),
        verdict.alias("domain_verdict"),
    )


def apply_quality_rules(
    docs: DataFrame,
    domain: ColumnOrName,
    rules: Sequence[QualityRule] = RULES,
    *,
    trusted_below: float = 0.05,
    blocked_above: float = 0.5,
    confidence: float = 0.95,
) -> DataFrame:
    """Join the results of ``check_documents`` and ``classify_domains`` and add a ``kept`` flag.

    All documents in a blocked domain are rejected. In an ordinary domain, a document must pass
    every rule. In a trusted domain, an outlier is more likely a table or code than junk, so only
    fatal failures reject it. Full texts are read once and never shuffled.

    Every input row, including duplicates and rows with a null id, produces one output row and
    counts toward its domain. All metrics are 0 for null or empty text. A null domain is treated as
    the empty string. Empty input produces empty output.
    """
    checked_docs = written(check_documents(docs, domain, rules))
    domain_verdicts = written(
        classify_domains(checked_docs, trusted_below, blocked_above, confidence)
    )
    verdict = col("domain_verdict")
    should_keep = (
        when(verdict == TRUSTED, ~col("fatal"))
        .when(verdict == ORDINARY, size("failed_rules") == 0)
        .otherwise(False)
    )
    return skew_aware_join(checked_docs, domain_verdicts, "domain").withColumn(
        "kept", should_keep
    )
