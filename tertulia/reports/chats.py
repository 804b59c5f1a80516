"""Reports on chats: size, activity and participation."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, desc

from tertulia.functions.numbers import percent, ratio
from tertulia.operators.joins import skew_aware_join
from tertulia.reports.shared import (
    histogram,
    in_last_days,
    row_count,
    sum_or_zero,
    with_reaction_count,
)
from tertulia.sources.star import Star, summary

_SIZE_BUCKETS = (50, 200, 500, 1000)


def _aggregate_chat_activity(messages: DataFrame, **extra_aggs: Column) -> DataFrame:
    return messages.groupBy("chat_id").agg(
        count("*").alias("message_count"),
        count_distinct("sender_id").alias("senders"),
        *(agg_expr.alias(name) for name, agg_expr in extra_aggs.items()),
        F.max("created_at").alias("last_message_at"),
    )


@summary
def chat_traffic(star: Star) -> DataFrame:
    """Count all-time messages, distinct senders and messages with reactions per non-empty chat."""
    messages = with_reaction_count(star.messages(), star)
    return _aggregate_chat_activity(messages, reacted_messages=count("reaction_count"))


def top_chats(star: Star, limit: int = 10) -> DataFrame:
    """Return the chats with the most messages."""
    return (
        star.chats()
        .select("chat_id", "type", "title")
        .join(chat_traffic(star), "chat_id", "left")
        .fillna(0)
        .orderBy(desc("message_count"), "chat_id")
        .limit(limit)
    )


def recently_active_chats(
    star: Star, as_of: date, days: int = 7, limit: int = 20
) -> DataFrame:
    """Return the chats with the most messages in the lookback window."""
    return (
        star.chats()
        .join(
            _aggregate_chat_activity(star.messages(in_last_days(as_of, days))),
            "chat_id",
        )
        .select(
            "chat_id", "title", "type", "message_count", "last_message_at", "senders"
        )
        .orderBy(desc("message_count"), "chat_id")
        .limit(limit)
    )


def chat_size_buckets(star: Star) -> DataFrame:
    """Return a histogram of chats by message count."""
    chats = star.chats().join(chat_traffic(star), "chat_id", "left").fillna(0)
    return histogram(
        chats, col("message_count"), _SIZE_BUCKETS, "mensajes", "chat_count"
    )


def chat_participation(star: Star, limit: int = 20) -> DataFrame:
    """Rank chats by senders per member. The rate can exceed 100% because non-members can post."""
    member_counts = (
        star.members().groupBy("chat_id").agg(count("*").alias("member_count"))
    )
    return (
        star.chats()
        .join(member_counts, "chat_id")
        .join(chat_traffic(star), "chat_id", "left")
        .select("chat_id", "title", "type", "member_count", "senders", "message_count")
        .fillna(0)
        .withColumn("participation_pct", percent("senders", "member_count"))
        .withColumn("messages_per_member", ratio("message_count", "member_count"))
        .orderBy(desc("participation_pct"), "chat_id")
        .limit(limit)
    )


def chat_type_comparison(star: Star) -> DataFrame:
    """Compare direct and group chats.

    ``avg_messages``, ``min_messages`` and ``max_messages`` exclude empty chats, while
    ``messages_per_chat`` includes them.
    """
    chat_types = star.chats().select("chat_id", "type")
    member_counts = (
        skew_aware_join(star.members(), chat_types, "chat_id", "inner")
        .groupBy("type")
        .agg(count_distinct("user_id").alias("member_count"))
    )
    stats_by_type = (
        chat_types.join(chat_traffic(star), "chat_id", "left")
        .groupBy("type")
        .agg(
            count("*").alias("chat_count"),
            count("message_count").alias("chats_with_messages"),
            sum_or_zero("message_count").alias("message_count"),
            F.min("message_count").alias("min_messages"),
            F.max("message_count").alias("max_messages"),
        )
    )
    return (
        stats_by_type.join(member_counts, "type", "left")
        .fillna({"member_count": 0})
        .withColumn("all_chats", row_count(chat_types))
        .select(
            "type",
            "chat_count",
            percent("chat_count", "all_chats").alias("chat_pct"),
            "message_count",
            "member_count",
            ratio("message_count", "chats_with_messages").alias("avg_messages"),
            "min_messages",
            "max_messages",
            ratio("message_count", "chat_count").alias("messages_per_chat"),
            ratio("message_count", "member_count").alias("messages_per_member"),
        )
    )
