"""Booking conversion funnel: message counts at the intent, booked and confirmed stages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_if

from tertulia.bookings.rules import has_booking_intent
from tertulia.functions.numbers import percent
from tertulia.functions.times import week_start
from tertulia.model.service import BOT_USER_ID, CONFIRMED
from tertulia.model.star import FACT_MESSAGES
from tertulia.sources.star import Star


def booking_funnel(star: Star) -> DataFrame:
    """Count messages per stage, week and chat type. Each stage is a subset of the previous one."""
    has_user_intent = (col("sender_id") != BOT_USER_ID) & has_booking_intent()
    messages = (
        star.scan(FACT_MESSAGES)
        .select("message_id", "chat_id", "created_day", has_user_intent.alias("intent"))
        .dropDuplicates(["message_id"])
    )
    outcomes = (
        star.bookings()
        .groupBy("message_id")
        .agg(bool_or(col("status") == CONFIRMED).alias("is_confirmed"))
    )
    chat_types = star.chats().select("chat_id", col("type").alias("chat_type"))
    has_intent = col("intent")
    is_confirmed = col("is_confirmed")
    stage_counts = {
        "message_count": F.count("*"),
        "with_intent": count_if(has_intent),
        "booked": count_if(has_intent & is_confirmed.isNotNull()),
        "confirmed": count_if(has_intent & is_confirmed),
    }
    return (
        messages.join(outcomes, "message_id", "left")
        .groupBy("chat_id", week_start("created_day").alias("week_start"))
        .agg(*(count.alias(name) for name, count in stage_counts.items()))
        .join(chat_types, "chat_id")
        .groupBy("week_start", "chat_type")
        .agg(*(F.sum(name).alias(name) for name in stage_counts))
        .withColumn("booked_pct", percent("booked", "with_intent"))
        .orderBy("week_start", "chat_type")
    )
