"""Helpers shared across reports."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, element_at, lit, substring

from tertulia.functions.logic import case_when
from tertulia.functions.numbers import percent
from tertulia.functions.times import created_since
from tertulia.operators.joins import with_details
from tertulia.sources.star import Star, summary


def in_last_days(as_of: date, days: int) -> Column:
    return created_since(as_of - timedelta(days=days))


def row_count(df: DataFrame) -> Column:
    """Return the row count of ``df`` as a scalar subquery."""
    return df.agg(count("*")).scalar()


def sum_or_zero(column: Column | str) -> Column:
    return coalesce(F.sum(column), lit(0))


def with_percent_of_total(counts: DataFrame, column: str) -> DataFrame:
    """Add ``pct``, each row's percentage of the ``column`` total. Intended for small results."""
    return counts.withColumn(
        "pct", percent(column, F.sum(column).over(Window.partitionBy()))
    )


@summary
def reaction_counts(star: Star) -> DataFrame:
    return (
        star.reactions().groupBy("message_id").agg(count("*").alias("reaction_count"))
    )


def with_reaction_count(messages: DataFrame, star: Star) -> DataFrame:
    """Add each message's ``reaction_count``, which is null if it has no reactions."""
    return messages.join(reaction_counts(star), "message_id", "left")


def user_handles(star: Star, id_col: str, handle_col: str) -> DataFrame:
    return star.users().select("user_id", "handle").toDF(id_col, handle_col)


def with_message_details(
    ranked_messages: DataFrame, star: Star, preview_length: int
) -> DataFrame:
    """Add ``chat_title``, ``sender_handle`` and ``preview`` columns to ranked messages."""
    preview = substring("body", 1, preview_length).alias("preview")
    lookups = {
        "message_id": star.bodies().select("message_id", preview),
        "chat_id": star.chats().select("chat_id", col("title").alias("chat_title")),
        "sender_id": user_handles(star, "sender_id", "sender_handle"),
    }
    return with_details(ranked_messages, lookups)


def histogram(
    df: DataFrame, value: Column, upper_bounds: Sequence[int], unit: str, count_col: str
) -> DataFrame:
    """Count rows per bucket: zero, one bucket per inclusive upper bound, and an overflow bucket."""
    bounds = [0, *upper_bounds]
    ranges = [
        f"{low + 1}-{high}" for low, high in zip(bounds, upper_bounds, strict=False)
    ]
    labels = [f"{text} {unit}" for text in ["0", *ranges, f"{bounds[-1]}+"]]
    bucket_no = case_when(
        ((value <= bound, index) for index, bound in enumerate(bounds, 1)), len(labels)
    )
    return (
        df.groupBy(bucket_no.alias("bucket_no"))
        .agg(count("*").alias(count_col))
        .select(element_at(lit(labels), col("bucket_no")).alias("bucket"), "*")
        .orderBy("bucket_no")
    )
