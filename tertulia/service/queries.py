"""The service's read and write operations as named queries over a snapshot folder.

Write operations apply the snapshot's ``user_actions`` to a copy of its tables in the cluster's
shared folder, and return the outcome of each request.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from tertulia.model.service import SOCKET_EVENTS, USER_ACTIONS
from tertulia.model.star import (
    DIM_CHATS,
    DIM_USERS,
    FACT_MESSAGES,
    FACT_REACTIONS,
    STAR_TABLES,
)
from tertulia.operators.ordered import most_frequent
from tertulia.runtime import scratch_folder
from tertulia.service import (
    accounts,
    chats,
    deletes,
    exports,
    listings,
    lookups,
    messages,
    reactions,
    search,
    threads,
)
from tertulia.sources.snapshot import Snapshot

_BATCH = "snapshot"


def register_users(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve logins by exact handle, creating the users that don't exist yet."""
    snapshot = Snapshot(spark, folder)
    warehouse = snapshot.scratch_warehouse(DIM_USERS)
    decisions = accounts.register_users(snapshot.read(USER_ACTIONS), warehouse, _BATCH)
    return decisions.drop("kind", "ts")


def create_chats(spark: SparkSession, folder: str) -> DataFrame:
    """Create the requested chats; return one row per new member, or per request that adds none."""
    snapshot = Snapshot(spark, folder)
    warehouse = snapshot.scratch_warehouse(DIM_USERS)
    decisions = chats.create_chats(snapshot.read(USER_ACTIONS), warehouse, _BATCH)
    return chats.explode_members(decisions).select(
        "action_id", "member_id", "outcome", "type", "title", "role"
    )


def append_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Validate each send request and append the accepted messages."""
    snapshot = Snapshot(spark, folder)
    warehouse = snapshot.scratch_warehouse(DIM_USERS, DIM_CHATS, FACT_MESSAGES)
    return messages.append_messages(
        snapshot.read(USER_ACTIONS), warehouse, _BATCH
    ).select(
        "action_id",
        "outcome",
        "chat_id",
        "sender_id",
        "reply_to_id",
        col("ts").alias("created_at"),
        length("body").alias("message_length"),
    )


def apply_reaction_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Apply add and remove requests in time order and return each request's outcome."""
    snapshot = Snapshot(spark, folder)
    warehouse = snapshot.scratch_warehouse(DIM_USERS, FACT_MESSAGES, FACT_REACTIONS)
    decisions = reactions.apply_reaction_requests(
        snapshot.read(USER_ACTIONS), warehouse, _BATCH
    )
    return decisions.drop("ts", "chat_id")


def toggle_reactions(spark: SparkSession, folder: str) -> DataFrame:
    """Apply reaction toggles and return each toggled reaction's state before and after."""
    snapshot = Snapshot(spark, folder)
    warehouse = snapshot.scratch_warehouse(FACT_MESSAGES, FACT_REACTIONS)
    decisions = reactions.toggle_reactions(
        snapshot.read(USER_ACTIONS), warehouse, _BATCH
    )
    return decisions.drop("chat_id")


def delete_cascade(spark: SparkSession, folder: str) -> DataFrame:
    """Delete the requested users, chats and messages, and count the affected rows per table."""
    snapshot = Snapshot(spark, folder)
    warehouse = snapshot.scratch_warehouse(*STAR_TABLES)
    return deletes.delete_cascade(snapshot.read(USER_ACTIONS), warehouse, _BATCH)


def lookup_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Look up the chat and user of each open-chat request, flagging those not found."""
    snapshot = Snapshot(spark, folder)
    return lookups.lookup_requests(snapshot.read(USER_ACTIONS), snapshot.star())


def lookup_handles(spark: SparkSession, folder: str) -> DataFrame:
    """Look up each login request's user by exact handle, flagging those not found."""
    snapshot = Snapshot(spark, folder)
    return lookups.lookup_handles(snapshot.read(USER_ACTIONS), snapshot.star().users())


def classify_subscriptions(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each socket connection as rejected, member, non-member or anonymous."""
    snapshot = Snapshot(spark, folder)
    return lookups.classify_subscriptions(snapshot.read(SOCKET_EVENTS), snapshot.star())


def chat_display_names(spark: SparkSession, folder: str) -> DataFrame:
    """Return each chat's display name for each of its members."""
    return lookups.chat_display_names(Snapshot(spark, folder).star())


def reaction_tally(spark: SparkSession, folder: str) -> DataFrame:
    """Count reactions per message and emoji, with the user who reacts most as the viewer."""
    star = Snapshot(spark, folder).star()
    return lookups.reaction_tally(star, most_frequent(star.reactions(), "user_id"))


def search_users(spark: SparkSession, folder: str) -> DataFrame:
    """Run every user search request against all users."""
    snapshot = Snapshot(spark, folder)
    results = search.search_users(snapshot.read(USER_ACTIONS), snapshot.star().users())
    return results.select("action_id", "query", "results_count", "first_user_id")


def list_user_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Return each user's page and position in the user list, newest first."""
    return listings.paged_items(
        Snapshot(spark, folder).star(), listings.USER_LIST, "handle"
    )


def list_chat_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Return each chat's page and position in the chat list, newest first."""
    return listings.paged_items(
        Snapshot(spark, folder).star(), listings.CHAT_LIST, "type", "title"
    )


def list_member_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Return each member's page and position in their chat's member list, last joined first."""
    return listings.paged_items(
        Snapshot(spark, folder).star(), listings.MEMBER_LIST, "role"
    )


def list_reaction_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Return each reaction's page and position in its message's list, newest first."""
    return listings.paged_items(Snapshot(spark, folder).star(), listings.REACTION_LIST)


def list_message_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Return the bounds and totals of each page of every chat's messages, newest first."""
    return listings.page_envelopes(
        Snapshot(spark, folder).star(), listings.MESSAGE_LIST
    )


def list_booking_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Return the bounds and totals of each page of the booking list, by ascending id."""
    return listings.page_envelopes(
        Snapshot(spark, folder).star(), listings.BOOKING_LIST
    )


def list_booking_event_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Return the bounds and totals of each page of the booking event list, by ascending id."""
    return listings.page_envelopes(
        Snapshot(spark, folder).star(), listings.BOOKING_EVENT_LIST
    )


def recent_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Return each chat's latest 100 messages, numbered in chronological order."""
    return listings.recent_messages(Snapshot(spark, folder).star())


def messages_after_cursor(spark: SparkSession, folder: str) -> DataFrame:
    """Return each opened chat's next 5000 messages after the last seen id."""
    snapshot = Snapshot(spark, folder)
    cursors = listings.chat_cursors(snapshot.read(USER_ACTIONS))
    return listings.messages_after_cursor(snapshot.star(), cursors)


def reply_threads(spark: SparkSession, folder: str) -> DataFrame:
    """Return each message's thread root, depth and thread size."""
    return threads.reply_threads(Snapshot(spark, folder).star())


def export_bookings_json(spark: SparkSession, folder: str) -> DataFrame:
    """Export every booking with its events as JSON Lines, and return the records."""
    star = Snapshot(spark, folder).star()
    return exports.export_bookings_json(star, scratch_folder(spark, "export"))
