"""Booking intent classifier: logistic regression on message tokens, as an alternative to keywords.

Tokens are hashed into a fixed number of features, so the model's size doesn't depend on the data.
"""

from datetime import datetime

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, RegexTokenizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tertulia.model.star import FACT_BOOKINGS
from tertulia.runtime import persisted
from tertulia.sources.star import Star

NUM_FEATURES = 1 << 16
THRESHOLD = 0.5

_REGULARIZATION = 0.01
_ELASTIC_NET_PARAM = 0.2
_NO_ITERATION_LIMIT = 2**31 - 1


def label_messages(messages: DataFrame, bookings: DataFrame) -> DataFrame:
    """Return each message's id and body, labeled with whether any booking references it."""
    booked = bookings.select("message_id", lit(True).alias("booked")).distinct()
    joined = messages.select("message_id", "body").join(booked, "message_id", "left")
    return joined.fillna({"booked": False})


def train(examples: DataFrame, tolerance: float = 1e-4) -> PipelineModel:
    """Fit a model to predict ``booked`` from ``body``. If a class is missing, all scores are 0.5.

    Training runs until the relative loss improvement is below ``tolerance``, with no iteration limit.
    """
    tokenizer = RegexTokenizer(
        inputCol="body", outputCol="words", pattern=r"\p{L}+", gaps=False
    )
    hasher = HashingTF(
        inputCol="words", outputCol="features", numFeatures=NUM_FEATURES, binary=True
    )
    classifier = LogisticRegression(
        regParam=_REGULARIZATION,
        elasticNetParam=_ELASTIC_NET_PARAM,
        tol=tolerance,
        maxIter=_NO_ITERATION_LIMIT,
    )

    def featurize(df: DataFrame) -> DataFrame:
        label = col("booked").cast("double").alias("label")
        return hasher.transform(tokenizer.transform(df)).select("features", label)

    with persisted(featurize(examples)) as train_df:
        if train_df.select("label").distinct().count() < 2:
            placeholder_df = examples.sparkSession.range(2).select(
                lit(""), col("id") == 1
            )
            train_df = featurize(placeholder_df.toDF("body", "booked"))
        return PipelineModel([tokenizer, hasher, classifier.fit(train_df)])


def score(messages: DataFrame, model: PipelineModel) -> DataFrame:
    """Add ``score``, the probability that ``body`` leads to a booking, and the ``predicted`` label."""
    probability = vector_to_array(col("probability"))[1]
    return (
        model.transform(messages)
        .select(*messages.columns, probability.alias("score"))
        .withColumn("predicted", col("score") >= THRESHOLD)
    )


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)


def train_and_score(star: Star, cutoff: datetime, model_path: str) -> DataFrame:
    """Train on the messages before ``cutoff``, save the model to a new path, and score the rest."""
    bookings = star.rows(FACT_BOOKINGS)
    model = train(label_messages(star.messages(col("created_at") < cutoff), bookings))
    model.save(model_path)
    holdout_df = label_messages(star.messages(col("created_at") >= cutoff), bookings)
    return score(holdout_df, model).drop("body")
