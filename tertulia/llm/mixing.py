"""Mix sources to target weights using systematic sampling."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    call_function,
    col,
    get,
    greatest,
    least,
    lit,
    pmod,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from tertulia.functions.logic import case_when
from tertulia.llm.columns import repeat_documents, row_key, word_count
from tertulia.operators.joins import skew_aware_join
from tertulia.operators.ordered import with_position, with_running_sums
from tertulia.runtime import written

# Fixed-point scale for expected copy counts, so that their sums are exact.
_WEIGHT_SCALE = 10**12
# Weights are summed as decimals so that targets do not depend on task order.
_WEIGHT_DECIMAL_TYPE = "decimal(36, 18)"


def weights_by_name(
    weights: Mapping[str | None, float], default_weight: float = 0
) -> Column:
    cases = [
        (col("source").eqNullSafe(source), weight) for source, weight in weights.items()
    ]
    return case_when(cases, otherwise=default_weight)


def round_robin_weights(*weights: float) -> Column:
    """Assign ``weights`` round-robin to the sources, sorted by code point with nulls last."""
    weight_idx = col("source_number") % len(weights)
    return get(array(*map(lit, weights)), weight_idx.cast("int"))


@dataclass(frozen=True)
class MixtureConfig:
    """Configuration of the target mixture, with sizes measured in words.

    Attributes:
        weight: Expression for a source's weight, over ``source`` and ``source_number`` (its index
            in sorted order).
        total_ratio: Ratio of output size to input size.
        max_repeats: Maximum upsampling factor per source. A capped source's shortfall is
            redistributed to the others by weight. If all are capped, the output stays below the
            requested size.
        seed: Seed for each source's sampling offset.
    """

    weight: Column
    total_ratio: float = 1.0
    max_repeats: float = 4.0
    seed: int = 0


def _max_source_words(config: MixtureConfig) -> Column:
    return col("source_size") * float(config.max_repeats)


def _solve_words_per_weight(sources: DataFrame, config: MixtureConfig) -> float:
    """Solve for the words per unit of weight after redistributing capped sources' shortfall.

    Each iteration runs one aggregation and caps all sources that the previous one put over the limit.
    """
    size = col("source_size")
    weight = col("weight")
    words_per_weight = 0.0
    while True:
        is_capped = _max_source_words(config) <= weight * words_per_weight
        total_words, capped_words, remaining_weight = sources.agg(
            F.sum(size),
            F.sum(when(is_capped, size).otherwise(0)),
            F.sum(when(~is_capped, weight.cast(_WEIGHT_DECIMAL_TYPE))).cast("double"),
        ).first()
        if not remaining_weight:
            return words_per_weight
        remaining_words = (
            total_words * config.total_ratio - capped_words * config.max_repeats
        )
        if remaining_words / remaining_weight <= words_per_weight:
            return words_per_weight
        words_per_weight = remaining_words / remaining_weight


def compute_source_targets(doc_sizes: DataFrame, config: MixtureConfig) -> DataFrame:
    """Return each ``source`` with its ``source_number``, ``source_size`` and ``target`` word count.

    No single task processes all sources, so this scales to one source per host of a web crawl.
    """
    source_sizes = doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = written(
        with_position(source_sizes, [], [asc_nulls_last("source")])
        .select("source", (col("position") - 1).alias("source_number"), "source_size")
        .withColumn("weight", greatest(config.weight.cast("double"), lit(0.0)))
    )
    target = least(
        _max_source_words(config),
        col("weight") * _solve_words_per_weight(sources, config),
    )
    return sources.withColumn("target", target).drop("weight")


def _document_key() -> Column:
    return row_key("source", "text")


def plan_mix(docs: DataFrame, config: MixtureConfig) -> DataFrame:
    """Compute how many ``copies`` to sample of each (``doc_id``, ``source``, ``text``) row.

    A document's expected copy count is its source's ``target`` divided by ``source_size``. The
    running sum of these counts within a source is shifted by a single random offset, and a document
    is sampled once per integer that its interval crosses. This rounds its expected count down or
    up. Documents are ordered by ``size``, so a source deviates from its target by less than its
    longest document. The running sum is computed in slices, so no task processes an entire source.
    The result is deterministic for a given seed.

    Returns one row per input row, including duplicates and rows with a null id. Null is treated as
    a separate source. Null or blank text has size 0, and nothing is sampled from a source of size
    0. Empty input produces empty output.
    """
    doc_sizes = written(
        docs.select(_document_key(), "source", word_count("text").alias("size"))
    )
    # Wrap the source in a struct to make the join key null-safe.
    source_key = struct("source").alias("name")
    targets = (
        compute_source_targets(doc_sizes, config).select("*", source_key).drop("source")
    )
    sampling_rate = zeroifnull(try_divide("target", "source_size"))
    weighted_docs = (
        skew_aware_join(doc_sizes.select("*", source_key), targets, "name")
        .withColumn(
            "expected", F.round(sampling_rate * _WEIGHT_SCALE).cast("decimal(18, 0)")
        )
        .withColumns({"reach": col("expected"), "draw": xxhash64("row_key")})
    )
    cumulative = with_running_sums(
        weighted_docs, ["source_number"], ["size", "draw", "row_key"], ["reach"]
    )

    end = col("reach") + pmod(xxhash64(lit(config.seed), "source"), lit(_WEIGHT_SCALE))
    start = end - col("expected")
    floored_bounds = [
        call_function("div", bound, lit(_WEIGHT_SCALE)) for bound in (start, end)
    ]
    return cumulative.withColumn(
        "copies", floored_bounds[1] - floored_bounds[0]
    ).select(
        "row_key.doc_id", "source", "size", "source_size", "target", "copies", "row_key"
    )


def mix_sources(docs: DataFrame, config: MixtureConfig) -> DataFrame:
    """Resample rows using the copy counts from ``plan_mix``, leaving ids and other values unchanged."""
    copy_counts = (
        plan_mix(docs, config).groupBy("row_key").agg(F.sum("copies").alias("copies"))
    )
    return repeat_documents(docs, _document_key(), copy_counts)
