"""Definitions of the eleven dashboards and the job that refreshes all their reports."""

import inspect
from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from tertulia.model.table import Table
from tertulia.reports import (
    activity,
    bookings,
    chats,
    messages,
    overview,
    reactions,
    replies,
    users,
)
from tertulia.runtime import run_in_parallel
from tertulia.sources.star import Star
from tertulia.sources.warehouse import Warehouse

Report = Callable[..., DataFrame]

MANIFEST = Table(
    "manifest",
    {"dashboard": "string", "report": "string", "as_of": "date", "row_count": "bigint"},
    key=("dashboard", "report"),
)

# Reports per dashboard. A report shared by multiple dashboards is computed only once.
DASHBOARDS = {
    "overview": (overview.overview_totals,),
    "activity": (
        activity.daily_messages_and_reactions,
        activity.messages_per_hour,
        users.user_growth,
    ),
    "users": (users.top_users, users.user_message_buckets, users.new_users_per_month),
    "chats": (chats.top_chats, chats.chat_type_comparison, chats.chat_size_buckets),
    "messages": (
        messages.message_stats,
        messages.message_length_buckets,
        messages.longest_messages,
    ),
    "reactions": (
        reactions.top_emojis,
        reactions.emoji_share_with_other,
        reactions.most_reacted_messages,
        messages.message_stats,
        reactions.reactions_per_day,
    ),
    "bookings": (
        bookings.bookings_by_status,
        bookings.bookings_by_type,
        bookings.bookings_per_day,
        bookings.top_booking_users,
        bookings.booking_events_by_type,
    ),
    "engagement": (chats.chat_participation, users.engagement_score),
    "trends": (
        activity.weekly_comparison,
        activity.weekday_activity,
        chats.chat_type_comparison,
        activity.period_change,
    ),
    "quality": (overview.quality_cards,),
    "advanced": (
        replies.fastest_replies,
        replies.avg_reply_time,
        chats.recently_active_chats,
    ),
}

REPORTS = tuple(
    dict.fromkeys(report for reports in DASHBOARDS.values() for report in reports)
)


def _write_report(star: Star, output: Warehouse, report: Report, as_of: date) -> int:
    """Overwrite the report's Parquet directory and return its row count."""
    accepts_as_of = "as_of" in inspect.signature(report).parameters
    df = report(star, as_of) if accepts_as_of else report(star)
    path = f"{output.location}/{report.__name__}"
    df.write.mode("overwrite").parquet(path)
    return output.spark.read.schema(df.schema).parquet(path).count()


def refresh_dashboards(star: Star, output: Warehouse, as_of: date) -> DataFrame:
    """Write each report to its own Parquet directory in ``output`` and return the manifest.

    All reports read the same files, so their results are consistent. The manifest is truncated
    first and written last: if it is non-empty, all directories come from one completed refresh.
    """
    output.overwrite(MANIFEST, MANIFEST.empty(output.spark))
    with star.shared() as shared_star:
        tasks = [
            partial(_write_report, shared_star, output, report, as_of)
            for report in REPORTS
        ]
        row_counts = dict(
            zip(REPORTS, run_in_parallel(output.spark, *tasks), strict=True)
        )
    manifest_rows = [
        (dashboard, report.__name__, as_of, row_counts[report])
        for dashboard, reports in DASHBOARDS.items()
        for report in reports
    ]
    output.overwrite(MANIFEST, MANIFEST.literal(output.spark, manifest_rows))
    return output.read(MANIFEST)
