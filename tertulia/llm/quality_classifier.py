"""Score document quality with a conditional random field (CRF) that labels lines good or bad."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    posexplode_outer,
    transform,
    when,
    xxhash64,
)

from tertulia.llm.arrays import SplitTexts, as_list_array, expand_ranges
from tertulia.llm.chain_crf import ChainCrf
from tertulia.llm.line_features import (
    FEATURES,
    extract_line_features,
    add_neighbour_features,
)
from tertulia.llm.workers import make_text_udf

_TRAINING_CHAIN_LINES = 32


def _build_line_chains(split: SplitTexts) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the non-blank lines that form each text's chain, and the chain lengths."""
    in_chain = split.per_line() > 0
    return in_chain, split.per_text(in_chain).astype(np.int64)


def _features_by_line(texts: pa.Array) -> pa.Array:
    split = SplitTexts.of(texts)
    in_chain, lengths = _build_line_chains(split)
    features = extract_line_features(split)[in_chain]
    return as_list_array(
        as_list_array(features.ravel(), np.full(len(features), len(FEATURES))), lengths
    )


@dataclass(frozen=True)
class QualityModel:
    """A fitted CRF and the fraction of good lines in its training data."""

    field: ChainCrf
    base_rate: float

    def rating(self, spark: SparkSession) -> Column:
        """Return a struct of ``score`` and ``line_scores`` computed from the ``text`` column."""
        return make_text_udf(
            spark, self._rate, "score double, line_scores array<double>"
        )("text")

    def _rate(self, texts: pa.Array) -> pa.Array:
        split = SplitTexts.of(texts)
        in_chain, lengths = _build_line_chains(split)
        _, position = expand_ranges(np.zeros_like(lengths), lengths)
        features = add_neighbour_features(
            extract_line_features(split)[in_chain], position
        )
        prob_good = np.zeros(len(in_chain))
        prob_good[in_chain] = self.field.marginals(features, position)

        weights = pc.utf8_length(split.lines).to_numpy() * in_chain
        weighted_mean = split.per_text(weights * prob_good) / np.maximum(
            split.per_text(weights), 1
        )
        score = np.where(lengths > 0, np.minimum(weighted_mean, 1), self.base_rate)
        line_scores = as_list_array(
            pa.array(prob_good, mask=~in_chain), split.per_text()
        )
        return pa.StructArray.from_arrays(
            [score, line_scores], ["score", "line_scores"]
        )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 4000,
    max_lines: int = 100_000,
) -> QualityModel:
    """Fit the CRF on the ``text`` of ``docs`` whose ``doc_id`` has a ``quality`` in ``labels``.

    Labels are per document, 1 (good) or 0 (bad), and each line inherits its document's label.
    Training chains span concatenated documents, so they contain label transitions and the CRF
    learns to distinguish good and bad lines within a single text.

    Null labels and labels with no matching document are ignored. If a document has conflicting
    labels, the lower one is used. With no labels, every score is 0.5.

    Args:
        max_documents: Maximum size of the training sample, which is selected by a hash of the id.
        max_lines: Maximum number of sampled lines whose features are collected for training.
    """
    sampled_labels = (
        labels.where(col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("quality").cast("int").alias("label"))
        .join(docs.select("doc_id"), "doc_id", "semi")
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_documents)
    )
    features_udf = make_text_udf(
        docs.sparkSession, _features_by_line, "array<array<double>>"
    )
    training_lines = (
        docs.select("doc_id", "text")
        .join(broadcast(sampled_labels), "doc_id")
        .select(
            xxhash64("doc_id", "text").alias("draw"),
            "label",
            features_udf("text").alias("all"),
        )
        .select("draw", "label", posexplode_outer("all").alias("line", "features"))
        .where(col("line").isNotNull())
        .orderBy("draw", "line")
        .limit(max_lines)
        .toArrow()
    )
    features = (
        pc.list_flatten(training_lines["features"])
        .to_numpy()
        .reshape(-1, len(FEATURES))
    )
    line_labels = training_lines["label"].to_numpy()
    position = np.arange(len(line_labels)) % _TRAINING_CHAIN_LINES
    crf = ChainCrf.fit(
        add_neighbour_features(features, position), position, line_labels
    )
    return QualityModel(crf, base_rate=(line_labels.sum() + 1) / (len(line_labels) + 2))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Score the full ``text`` of each row, in one pass without a shuffle.

    Returns one row per input row, including duplicates and rows with a null id. Empty input
    produces empty output. The columns are:

    - ``doc_id``;
    - ``line_scores``: each line's probability of being good, given the full text. It is null for
      blank lines, which are excluded from the chain;
    - ``line_labels``: ``good`` if the probability is at least 0.5, or ``bad`` if it is lower;
    - ``score``: the length-weighted mean of the line scores. Null or blank text provides no
      evidence, so it falls back to the model's base rate.
    """
    scored_docs = docs.select("doc_id", model.rating(docs.sparkSession).alias("rating"))
    line_labels = transform(
        "line_scores", lambda score: when(score >= 0.5, "good").when(score < 0.5, "bad")
    )
    return scored_docs.select("doc_id", "rating.*").withColumn(
        "line_labels", line_labels
    )


def drop_low_quality(
    docs: DataFrame, model: QualityModel, threshold: float
) -> DataFrame:
    """Return the unmodified rows whose ``score_quality`` score is at least ``threshold``."""
    return docs.where(model.rating(docs.sparkSession)["score"] >= threshold)
