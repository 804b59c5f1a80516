"""Reports on messages: length, replies, edits and reactions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc

from tertulia.functions.numbers import percent, ratio
from tertulia.reports.shared import (
    with_message_details,
    histogram,
    sum_or_zero,
    with_reaction_count,
    with_percent_of_total,
)
from tertulia.sources.star import Star

_LENGTH_BUCKETS = (50, 100, 200, 500)


def message_stats(star: Star) -> DataFrame:
    """Return one row of message length statistics and reply, edit and reaction rates."""
    total = count("*")
    reply_count = count("reply_to_id")
    edited_count = count("edited_at")
    reacted_count = count("reaction_count")
    return with_reaction_count(star.messages(), star).agg(
        total.alias("message_count"),
        ratio(F.sum("message_length"), total).alias("avg_length"),
        F.min("message_length").alias("min_length"),
        F.max("message_length").alias("max_length"),
        reply_count.alias("replies"),
        (total - reply_count).alias("non_replies"),
        percent(reply_count, total).alias("reply_pct"),
        edited_count.alias("edited"),
        percent(edited_count, total).alias("edited_pct"),
        reacted_count.alias("reacted_messages"),
        percent(reacted_count, total).alias("reacted_pct"),
        ratio(sum_or_zero("reaction_count"), total).alias("reactions_per_message"),
    )


def message_length_buckets(star: Star) -> DataFrame:
    """Return a histogram of message lengths in code points, with each bucket's percentage."""
    length = col("message_length")
    counts = histogram(
        star.messages(), length, _LENGTH_BUCKETS, "caracteres", "message_count"
    )
    return with_percent_of_total(counts, "message_count").orderBy("bucket_no")


def longest_messages(star: Star, limit: int = 20) -> DataFrame:
    """Return the longest messages with their chat, sender and a preview."""
    sort_keys = [desc("message_length"), "message_id"]
    lengths = star.messages().select(
        "message_id", "chat_id", "sender_id", "message_length"
    )
    return (
        with_message_details(lengths.orderBy(*sort_keys).limit(limit), star, 100)
        .select(
            "message_id",
            "chat_id",
            "chat_title",
            "sender_handle",
            "message_length",
            "preview",
        )
        .orderBy(*sort_keys)
    )
