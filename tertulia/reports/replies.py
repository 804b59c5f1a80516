"""Reply time reports."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, percentile_approx

from tertulia.functions.numbers import WIDE_INTEGER, ratio
from tertulia.functions.times import (
    HOUR_MICROS,
    MINUTE_MICROS,
    to_micros,
    micros_between,
)
from tertulia.operators.joins import skew_aware_join, with_details
from tertulia.reports.shared import user_handles
from tertulia.sources.star import Star, summary

MAX_REPLY_DELAY = timedelta(days=7)

_PERCENTILES = {"p50_minutes": 0.5, "p95_minutes": 0.95, "p99_minutes": 0.99}
# The relative rank error of percentile_approx is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 10_000


@summary
def reply_pairs(star: Star) -> DataFrame:
    """Join replies to their parents, keeping pairs whose ``delay`` (microseconds) is under a week.

    Clock skew and late-arriving rows can produce zero or negative delays; these are kept.
    """
    replies = star.messages(col("reply_to_id").isNotNull()).select(
        col("message_id").alias("reply_id"),
        col("reply_to_id").alias("parent_id"),
        col("sender_id").alias("reply_sender_id"),
        col("created_at").alias("replied_at"),
    )
    parents = star.messages().select(
        col("message_id").alias("parent_id"), "chat_id", "sender_id", "created_at"
    )
    return (
        skew_aware_join(replies, parents, "parent_id", "inner")
        .withColumn("delay", micros_between("created_at", "replied_at"))
        .where(col("delay") < to_micros(MAX_REPLY_DELAY))
    )


def fastest_replies(star: Star, limit: int = 50) -> DataFrame:
    """Return the replies with the shortest delay, with the handles of both senders."""
    fastest = reply_pairs(star).orderBy("delay", "reply_id").limit(limit)
    handle_lookups = {
        "sender_id": user_handles(star, "sender_id", "parent_handle"),
        "reply_sender_id": user_handles(star, "reply_sender_id", "reply_handle"),
    }
    delay_minutes = (col("delay") / MINUTE_MICROS).alias("delay_minutes")
    return (
        with_details(fastest, handle_lookups)
        .orderBy("delay", "reply_id")
        .select(
            "reply_id",
            "parent_id",
            "chat_id",
            "parent_handle",
            "reply_handle",
            delay_minutes,
        )
    )


def avg_reply_time(star: Star) -> DataFrame:
    """Return one row with the reply count and the mean delay in minutes and hours."""
    # A few billion delays in microseconds would overflow a 64-bit sum.
    total_delay = F.sum(col("delay").cast(WIDE_INTEGER))
    pair_count = count("*")
    return reply_pairs(star).agg(
        pair_count.alias("pair_count"),
        ratio(total_delay, pair_count.cast(WIDE_INTEGER) * MINUTE_MICROS).alias(
            "avg_minutes"
        ),
        ratio(total_delay, pair_count.cast(WIDE_INTEGER) * HOUR_MICROS).alias(
            "avg_hours"
        ),
    )


def approx_reply_percentiles(star: Star) -> DataFrame:
    """Estimate p50, p95 and p99 delays by the parent's chat type, using mergeable sketches."""
    percentiles = percentile_approx(
        "delay", list(_PERCENTILES.values()), _PERCENTILE_ACCURACY
    )
    minute_cols = {
        name: col("delays")[i] / MINUTE_MICROS for i, name in enumerate(_PERCENTILES)
    }
    return (
        skew_aware_join(
            reply_pairs(star),
            star.chats().select("chat_id", "type"),
            "chat_id",
            "inner",
        )
        .groupBy(col("type").alias("chat_type"))
        .agg(count("*").alias("pair_count"), percentiles.alias("delays"))
        .withColumns(minute_cols)
        .drop("delays")
    )
