"""User reports: growth, activity and engagement."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    count_distinct,
    date_format,
    date_sub,
    datediff,
    desc,
    lit,
)

from tertulia.functions.numbers import percent
from tertulia.functions.times import utc_day, utc_midnight, week_start
from tertulia.model.star import FACT_MESSAGES, FACT_REACTIONS
from tertulia.reports.shared import histogram
from tertulia.sources.star import Star, summary

# Points per message sent, message reacted to, chat posted in and booking made.
ENGAGEMENT_WEIGHTS = {
    "message_count": 1.0,
    "reacted_messages": 0.5,
    "chats_posted": 2.0,
    "booking_count": 3.0,
}

_MESSAGE_BUCKETS = (10, 50, 100, 500)


def _signup_days(star: Star, first_day: Column) -> DataFrame:
    recent_users = star.users().where(col("created_at") >= utc_midnight(first_day))
    return recent_users.select(utc_day("created_at").alias("created_day"))


def user_growth(star: Star, as_of: date, days: int = 90) -> DataFrame:
    """Count new users per day, with a running total that starts from zero at the cutoff."""
    return (
        _signup_days(star, date_sub(lit(as_of), days))
        .groupBy("created_day")
        .agg(count("*").alias("new_users"))
        .withColumn(
            "running_total", F.sum("new_users").over(Window.orderBy("created_day"))
        )
    )


def new_users_per_month(star: Star, as_of: date, months: int = 12) -> DataFrame:
    """Count new users per calendar month; the first month starts at the cutoff date."""
    return (
        _signup_days(star, add_months(lit(as_of), -months))
        .groupBy(date_format("created_day", "yyyy-MM").alias("signup_month"))
        .agg(count("*").alias("new_users"))
        .orderBy("signup_month")
    )


def signup_retention(star: Star) -> DataFrame:
    """Compute weekly retention per signup cohort, counting messages and reactions as activity.

    Activity is reduced to one row per user and week before any join, which also drops duplicates.
    """
    week = week_start("created_day").alias("week")
    sender_weeks = star.scan(FACT_MESSAGES).select(
        col("sender_id").alias("user_id"), week
    )
    active_weeks = sender_weeks.unionByName(
        star.scan(FACT_REACTIONS).select("user_id", week)
    ).distinct()
    cohorts = star.users().select(
        "user_id", week_start(utc_day("created_at")).alias("cohort_week")
    )
    cohort_sizes = cohorts.groupBy("cohort_week").agg(count("*").alias("cohort_size"))
    return (
        active_weeks.join(cohorts, "user_id")
        .withColumn("week_no", (datediff("week", "cohort_week") / 7).cast("int"))
        .where(col("week_no") >= 0)
        .groupBy("cohort_week", "week_no")
        .agg(count("*").alias("active_users"))
        .join(cohort_sizes, "cohort_week")
        .select("cohort_week", "week_no", "cohort_size", "active_users")
        .withColumn("retained_pct", percent("active_users", "cohort_size"))
    )


@summary
def user_activity(star: Star) -> DataFrame:
    """Count messages sent, chats posted in and messages reacted to for every user."""
    message_stats = (
        star.messages()
        .groupBy(col("sender_id").alias("user_id"))
        .agg(
            count("*").alias("message_count"),
            count_distinct("chat_id").alias("chats_posted"),
        )
    )
    reaction_stats = (
        star.reactions()
        .groupBy("user_id")
        .agg(count_distinct("message_id").alias("reacted_messages"))
    )
    users = star.users().select("user_id", "handle", "display_name")
    return (
        users.join(message_stats, "user_id", "left")
        .join(reaction_stats, "user_id", "left")
        .fillna(0)
    )


def top_users(star: Star, limit: int = 10) -> DataFrame:
    """Return the users who sent the most messages."""
    return user_activity(star).orderBy(desc("message_count"), "user_id").limit(limit)


def user_message_buckets(star: Star) -> DataFrame:
    """Return a histogram of users by number of messages sent."""
    message_count = col("message_count")
    return histogram(
        user_activity(star), message_count, _MESSAGE_BUCKETS, "mensajes", "user_count"
    )


def engagement_score(star: Star, limit: int = 20) -> DataFrame:
    """Return the top users by engagement score, among those with a message or reaction."""
    booking_counts = (
        star.bookings().groupBy("user_id").agg(count("*").alias("booking_count"))
    )
    score = sum(col(name) * weight for name, weight in ENGAGEMENT_WEIGHTS.items())
    return (
        user_activity(star)
        .where((col("message_count") > 0) | (col("reacted_messages") > 0))
        .join(booking_counts, "user_id", "left")
        .fillna({"booking_count": 0})
        .withColumn("score", score)
        .orderBy(desc("score"), "user_id")
        .limit(limit)
    )
