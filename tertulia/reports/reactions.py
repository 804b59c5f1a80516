"""Reaction reports. Emoji are matched exactly, so visually similar ones are counted separately."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    lit,
    row_number,
    when,
)

from tertulia.reports.shared import (
    with_message_details,
    in_last_days,
    with_percent_of_total,
)
from tertulia.sources.star import Star

OTHER_SLICE = "Otros"


def top_emojis(star: Star, limit: int = 20) -> DataFrame:
    """Return the most used emoji with their distinct message and user counts."""
    return (
        star.reactions()
        .groupBy("emoji")
        .agg(
            count("*").alias("uses"),
            count_distinct("message_id").alias("distinct_messages"),
            count_distinct("user_id").alias("distinct_users"),
        )
        .orderBy(desc("uses"), "emoji")
        .limit(limit)
    )


def top_categories_with_other(
    df: DataFrame, category_col: str, slices: int = 8
) -> DataFrame:
    """Count the top values of non-null ``category_col``, grouping the rest into one extra slice."""
    counts = df.groupBy(col(category_col).alias("label")).agg(count("*").alias("uses"))
    sort_cols = [desc("uses"), "label"]
    rank = row_number().over(Window.orderBy(*sort_cols))
    top_labels = (
        counts.orderBy(*sort_cols).limit(slices).select("label", rank.alias("slice_no"))
    )
    label = when(col("slice_no").isNull(), OTHER_SLICE).otherwise(col("label"))
    slice_counts = (
        counts.join(top_labels, "label", "left")
        .groupBy(
            coalesce("slice_no", lit(slices + 1)).alias("slice_no"),
            label.alias("label"),
        )
        .agg(F.sum("uses").alias("uses"))
    )
    return with_percent_of_total(slice_counts, "uses").orderBy("slice_no")


def emoji_share_with_other(star: Star, slices: int = 8) -> DataFrame:
    """Return emoji usage shares for a pie chart."""
    return top_categories_with_other(star.reactions(), "emoji", slices)


def most_reacted_messages(star: Star, limit: int = 20) -> DataFrame:
    """Return the existing messages with the most reactions, with chat, sender and preview."""
    metrics = {
        "reactors": count_distinct("user_id"),
        "reaction_count": count("*"),
        "distinct_emojis": count_distinct("emoji"),
    }
    message_stats = (
        star.reactions()
        .groupBy("message_id")
        .agg(*(metric.alias(name) for name, metric in metrics.items()))
    )
    sort_cols = [desc("reaction_count"), "message_id"]
    messages = star.messages().select("message_id", "chat_id", "sender_id")
    return (
        with_message_details(
            message_stats.join(messages, "message_id").orderBy(*sort_cols).limit(limit),
            star,
            80,
        )
        .select(
            "message_id", "chat_id", "chat_title", "sender_handle", "preview", *metrics
        )
        .orderBy(*sort_cols)
    )


def reactions_per_day(star: Star, as_of: date, days: int = 30) -> DataFrame:
    """Count reactions by the day they were created."""
    return (
        star.reactions(in_last_days(as_of, days))
        .groupBy("created_day")
        .agg(
            count("*").alias("reaction_count"),
            count_distinct("message_id").alias("distinct_messages"),
            count_distinct("user_id").alias("distinct_users"),
        )
        .orderBy("created_day")
    )
