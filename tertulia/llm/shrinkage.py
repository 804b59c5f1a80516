"""Empirical-Bayes failure rates of nested groups, under beta-binomial priors.

Each input row holds a group's keys and its ``trials`` and ``failures`` counts. A group's true rate is
modeled as a draw from a beta distribution centered on its parent's rate. The concentration of that
prior, its *strength* in pseudo-trials, is estimated per level from the variance between siblings.
"""

from collections.abc import Sequence
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, least, lit, sqrt

from tertulia.operators.joins import skew_aware_join
from tertulia.runtime import written

MIN_STRENGTH, MAX_STRENGTH = 2.0, 1000.0
# Fallback when the strength cannot be estimated: no group has a sibling, or none has two trials.
DEFAULT_PRIOR_STRENGTH = 10.0


def estimate_prior_strength(counts: DataFrame, parent_keys: Sequence[str]) -> float:
    """Return the method-of-moments prior strength, from between-group and within-group variance."""
    trials = col("trials").cast("double")
    failures = col("failures").cast("double")
    parent_stats = (
        counts.where(trials > 0)
        .groupBy(*parent_keys)
        .agg(
            count("*").alias("groups"),
            F.sum(trials).alias("trials"),
            F.sum(failures).alias("failures"),
            F.sum(trials * trials).alias("squared_trials"),
            F.sum(failures * failures / trials).alias("explained"),
        )
    )
    groups = col("groups")
    explained = col("explained")
    ss_between, dof_between, ss_within, dof_within, adjusted_trials = parent_stats.agg(
        F.sum(explained - failures * failures / trials),
        F.sum(groups - 1),
        F.sum(failures - explained),
        F.sum(trials - groups),
        F.sum(trials - col("squared_trials") / trials),
    ).first()
    if ss_between is None or min(dof_between, dof_within) < 1:
        return DEFAULT_PRIOR_STRENGTH
    within_variance = ss_within / dof_within
    ss_excess = ss_between - dof_between * within_variance
    if ss_excess <= 1e-9:
        return MAX_STRENGTH
    return min(
        max(adjusted_trials * within_variance / ss_excess, MIN_STRENGTH), MAX_STRENGTH
    )


def with_posterior(counts: DataFrame, levels: Sequence[str]) -> DataFrame:
    """Add the posterior parameters ``alpha`` and ``beta`` of each group's failure rate.

    ``levels`` are the key columns, from the coarsest grouping to the grain of ``counts``; none may be
    null. Counts are pooled up the hierarchy, and priors are propagated down. A group without trials
    inherits its parent's rate, with uncertainty that reflects the variance between siblings.
    """
    *parent_keys, _ = levels
    counts = written(counts)
    strength = estimate_prior_strength(counts, parent_keys)
    trials = col("trials")
    failures = col("failures")
    # A group is a single draw from its parent, so cap its effective sample size at ``strength + 1``.
    weight = least(lit(1.0), (strength + 1) / (strength + trials))
    pooled = counts.groupBy(*parent_keys).agg(
        F.sum(trials * weight).alias("trials"),
        F.sum(failures * weight).alias("failures"),
    )
    if parent_keys:
        parent_posterior = with_posterior(pooled, parent_keys).select(
            *parent_keys, "alpha", "beta"
        )
        counts = skew_aware_join(counts, parent_posterior, parent_keys)
    else:
        total_trials, total_failures = pooled.fillna(0).first()
        root_posterior = {
            "alpha": 1 + total_failures,
            "beta": 1 + total_trials - total_failures,
        }
        counts = counts.withColumns(
            {name: lit(value) for name, value in root_posterior.items()}
        )

    # The prior is the parent's leave-one-out posterior, widened by the variance between siblings.
    alpha = col("alpha") - failures * weight
    beta = col("beta") - (trials - failures) * weight
    prior_scale = strength / (strength + alpha + beta + 1)
    return counts.withColumns(
        {
            "alpha": alpha * prior_scale + failures,
            "beta": beta * prior_scale + trials - failures,
        }
    )


def posterior_mean() -> Column:
    return col("alpha") / (col("alpha") + col("beta"))


def posterior_quantile(probability: float) -> Column:
    """Approximate the posterior quantile of the failure rate at ``probability``.

    Spark has no beta quantile function, so this uses the normal quantile with a Cornish-Fisher
    skewness correction. Skewness is clipped to the range where that correction is reliable.
    """
    alpha = col("alpha")
    beta = col("beta")
    mean = posterior_mean()
    stddev = sqrt(mean * (1 - mean) / (alpha + beta + 1))
    skewness = _clip(2 * (1 - 2 * mean) / (stddev * (alpha + beta + 2)), -2.0, 2.0)
    z_score = NormalDist().inv_cdf(probability)
    return _clip(mean + stddev * (z_score + skewness * (z_score**2 - 1) / 6), 0.0, 1.0)


def _clip(value: Column, lower: float, upper: float) -> Column:
    return least(greatest(value, lit(lower)), lit(upper))
