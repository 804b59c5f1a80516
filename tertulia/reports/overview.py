"""Single-row reports for dashboard cards: overall totals and data quality metrics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, lit, struct, when

from tertulia.functions.numbers import percent, ratio
from tertulia.model.star import FACT_MESSAGES
from tertulia.operators.joins import union_all
from tertulia.reports.shared import row_count, sum_or_zero
from tertulia.runtime import checkpoint
from tertulia.sources.star import Star


def overview_totals(star: Star) -> DataFrame:
    """Return row counts for five tables and the average message count per non-empty chat."""
    per_chat = star.messages().groupBy("chat_id").count()
    return per_chat.agg(
        sum_or_zero("count").alias("messages"), count("*").alias("chats")
    ).select(
        row_count(star.users()).alias("total_users"),
        row_count(star.chats()).alias("total_chats"),
        col("messages").alias("total_messages"),
        row_count(star.reactions()).alias("total_reactions"),
        row_count(star.bookings()).alias("total_bookings"),
        ratio("messages", "chats").alias("avg_messages_per_chat"),
    )


def _unused_and_orphan_counts(
    parents: DataFrame, counts: DataFrame, key: str
) -> Column:
    """Return a struct counting childless parents (``unused``) and unmatched children (``orphans``).

    ``counts`` holds the number of child rows per ``key``.
    """
    is_parent = col("is_parent")
    child_count = col("children")
    per_key = (
        union_all(
            [
                parents.select(key, lit(True).alias("is_parent")),
                counts.dropna(subset=key),
            ]
        )
        .groupBy(key)
        .agg(bool_or(is_parent).alias("is_parent"), F.sum("count").alias("children"))
    )
    return per_key.agg(
        struct(
            count_if(child_count.isNull()).alias("unused"),
            sum_or_zero(when(is_parent.isNull(), child_count)).alias("orphans"),
        )
    ).scalar()


def quality_cards(star: Star) -> DataFrame:
    """Count messages with a null sender, empty chats, inactive users and orphaned rows."""
    messages = star.messages()
    reactions = star.reactions()
    counts = checkpoint(
        messages.groupBy("chat_id", col("sender_id").alias("user_id")).count()
    )
    # Reactions mark a user as active but must not add to the orphaned message count.
    activity = union_all(
        [counts, reactions.select("user_id", lit(0).alias("count")).distinct()]
    )
    integrity_metrics = {
        "chats": _unused_and_orphan_counts(star.chats(), counts, "chat_id"),
        "users": _unused_and_orphan_counts(star.users(), activity, "user_id"),
        "messages": _unused_and_orphan_counts(
            star.scan(FACT_MESSAGES),
            reactions.groupBy("message_id").count(),
            "message_id",
        ),
    }
    null_sender_count = sum_or_zero(when(col("user_id").isNull(), col("count")))
    return (
        counts.agg(null_sender_count.alias("no_sender"), F.sum("count").alias("total"))
        .withColumns(integrity_metrics)
        .select(
            "no_sender",
            percent("no_sender", "total").alias("no_sender_pct"),
            col("chats.unused").alias("empty_chats"),
            col("users.unused").alias("inactive_users"),
            col("chats.orphans").alias("orphan_chat_messages"),
            col("users.orphans").alias("orphan_sender_messages"),
            col("messages.orphans").alias("orphan_reactions"),
        )
    )
