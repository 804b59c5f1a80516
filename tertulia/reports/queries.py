"""Named queries that run the dashboard reports against a snapshot folder."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tertulia.clock import REPORT_DAY
from tertulia.reports import (
    activity,
    bookings,
    chats,
    dashboards,
    messages,
    overview,
    reactions,
    replies,
    users,
)
from tertulia.reports.scope import Scope
from tertulia.sources.snapshot import Snapshot
from tertulia.sources.warehouse import Warehouse


def overview_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Return overall totals and the average message count per non-empty chat."""
    return overview.overview_totals(Snapshot(spark, folder).star())


def quality_cards(spark: SparkSession, folder: str) -> DataFrame:
    """Count messages with a null sender, empty chats, inactive users and orphaned rows."""
    return overview.quality_cards(Snapshot(spark, folder).star())


def daily_messages_and_reactions(spark: SparkSession, folder: str) -> DataFrame:
    """Count messages and their reactions by message date over the last 30 days."""
    return activity.daily_messages_and_reactions(
        Snapshot(spark, folder).star(), REPORT_DAY
    )


def messages_per_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Count messages by hour of day over the last 7 days."""
    return activity.messages_per_hour(Snapshot(spark, folder).star(), REPORT_DAY)


def weekday_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Count messages by weekday over the last 30 days, with the mean for comparison."""
    return activity.weekday_activity(Snapshot(spark, folder).star(), REPORT_DAY)


def weekly_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Count messages, messages reacted to and bookings per week over the last 12 weeks."""
    return activity.weekly_comparison(Snapshot(spark, folder).star(), REPORT_DAY)


def period_change(spark: SparkSession, folder: str) -> DataFrame:
    """Compute weekly counts and week-over-week change per measure."""
    return activity.period_change(Snapshot(spark, folder).star())


def approx_active_users(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate daily, weekly and monthly active users for each day with activity."""
    return activity.approx_active_users(Snapshot(spark, folder).star())


def user_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Count new users per day over the last 90 days, with a running total."""
    return users.user_growth(Snapshot(spark, folder).star(), REPORT_DAY)


def new_users_per_month(spark: SparkSession, folder: str) -> DataFrame:
    """Count new users per month over the last 12 months."""
    return users.new_users_per_month(Snapshot(spark, folder).star(), REPORT_DAY)


def signup_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Compute weekly retention for each signup-week cohort."""
    return users.signup_retention(Snapshot(spark, folder).star())


def top_users(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 10 users by messages sent."""
    return users.top_users(Snapshot(spark, folder).star())


def user_message_buckets(spark: SparkSession, folder: str) -> DataFrame:
    """Return a histogram of users by messages sent."""
    return users.user_message_buckets(Snapshot(spark, folder).star())


def engagement_score(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 20 users by engagement, scored on messages, reactions, chats and bookings."""
    return users.engagement_score(Snapshot(spark, folder).star())


def top_chats(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 10 chats by message count."""
    return chats.top_chats(Snapshot(spark, folder).star())


def recently_active_chats(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 20 chats by message count over the last 7 days."""
    return chats.recently_active_chats(Snapshot(spark, folder).star(), REPORT_DAY)


def chat_size_buckets(spark: SparkSession, folder: str) -> DataFrame:
    """Return a histogram of chats by message count."""
    return chats.chat_size_buckets(Snapshot(spark, folder).star())


def chat_participation(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 20 chats by participation rate (senders per member)."""
    return chats.chat_participation(Snapshot(spark, folder).star())


def chat_type_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Compare direct and group chats by percentage of chats, message count and member count."""
    return chats.chat_type_comparison(Snapshot(spark, folder).star())


def message_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Return message length statistics and reply, edit and reaction rates."""
    return messages.message_stats(Snapshot(spark, folder).star())


def message_length_buckets(spark: SparkSession, folder: str) -> DataFrame:
    """Return a histogram of message lengths."""
    return messages.message_length_buckets(Snapshot(spark, folder).star())


def longest_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 20 longest messages."""
    return messages.longest_messages(Snapshot(spark, folder).star())


def fastest_replies(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 50 replies with the lowest delay after their parent message."""
    return replies.fastest_replies(Snapshot(spark, folder).star())


def avg_reply_time(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the average delay between a message and its replies."""
    return replies.avg_reply_time(Snapshot(spark, folder).star())


def approx_reply_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the median and tail percentiles of reply delay per chat type."""
    return replies.approx_reply_percentiles(Snapshot(spark, folder).star())


def top_emojis(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 20 most used emojis."""
    return reactions.top_emojis(Snapshot(spark, folder).star())


def emoji_share_with_other(spark: SparkSession, folder: str) -> DataFrame:
    """Return usage percentages for the top 8 emojis, grouping the rest into one bucket."""
    return reactions.emoji_share_with_other(Snapshot(spark, folder).star())


def most_reacted_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 20 messages by reaction count."""
    return reactions.most_reacted_messages(Snapshot(spark, folder).star())


def reactions_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """Count reactions per day over the last 30 days."""
    return reactions.reactions_per_day(Snapshot(spark, folder).star(), REPORT_DAY)


def bookings_by_status(spark: SparkSession, folder: str) -> DataFrame:
    """Count bookings per status, with the percentage of the total."""
    return bookings.bookings_by_status(Snapshot(spark, folder).star())


def bookings_by_type(spark: SparkSession, folder: str) -> DataFrame:
    """Count bookings per type, broken down by status."""
    return bookings.bookings_by_type(Snapshot(spark, folder).star())


def bookings_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """Count bookings by creation date over the last 30 days, broken down by status."""
    return bookings.bookings_per_day(Snapshot(spark, folder).star(), REPORT_DAY)


def top_booking_users(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 10 users by booking count."""
    return bookings.top_booking_users(Snapshot(spark, folder).star())


def booking_events_by_type(spark: SparkSession, folder: str) -> DataFrame:
    """Count events and distinct bookings per event type."""
    return bookings.booking_events_by_type(Snapshot(spark, folder).star())


def scoped_daily_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily activity of chat admins in group chats from 2023-12-01 to 2024-01-15."""
    star = Snapshot(spark, folder).star()
    scope = Scope(
        first_day=date(2023, 12, 1),
        last_day=date(2024, 1, 15),
        chats=star.chats().where(col("type") == "group"),
        users=star.members().where(col("role") == "admin"),
    )
    return activity.daily_activity(scope.apply(star))


def message_activity_export(spark: SparkSession, folder: str) -> DataFrame:
    """Write the all-time message counts by sender and by hour of day; return their union."""
    star = Snapshot(spark, folder).star()
    return activity.export_message_activity(star, Warehouse.scratch(spark))


def refresh_dashboards(spark: SparkSession, folder: str) -> DataFrame:
    """Write all reports for the eleven dashboards and return a manifest with their row counts."""
    star = Snapshot(spark, folder).star()
    return dashboards.refresh_dashboards(star, Warehouse.scratch(spark), REPORT_DAY)
