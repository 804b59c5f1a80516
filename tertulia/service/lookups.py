"""Bulk key lookups over a table of requests or viewers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, desc, lit, struct, when

from tertulia.functions.text import default_if_empty
from tertulia.operators.joins import skew_aware_join, with_match_flag
from tertulia.operators.ordered import first_per_group
from tertulia.operators.versions import keep_first_versions
from tertulia.service.actions import extract_requests
from tertulia.sources.star import Star

# The client's fallback names for a direct chat without a named partner and a group without a title.
UNKNOWN_USER = "Usuario desconocido"
UNTITLED_GROUP = "Grupo sin título"


def is_anonymous() -> Column:
    """Return whether a connection is anonymous. Such clients send a null or 0 ``user_id``."""
    return coalesce("user_id", lit(0)) == 0


def users_by_handle(users: DataFrame) -> DataFrame:
    """Deduplicate users by exact handle, keeping the lowest id."""
    return keep_first_versions(users, ["handle"], col("user_id"))


def lookup_handles(actions: DataFrame, users: DataFrame) -> DataFrame:
    """Look up each login request's user by exact handle and add a ``found`` flag."""
    logins = extract_requests(actions, "login", props=("handle",)).select(
        "action_id", "handle"
    )
    return skew_aware_join(logins, users_by_handle(users), "handle").select(
        "action_id",
        "handle",
        col("user_id").isNotNull().alias("found"),
        "user_id",
        "display_name",
        "created_at",
    )


def lookup_requests(actions: DataFrame, star: Star) -> DataFrame:
    """Look up the chat and user of each open-chat request, flagging whether each was found."""
    chats = star.chats().select("chat_id", struct("type", "title").alias("chat"))
    users = star.users().select(
        "user_id", struct("handle", "display_name").alias("user")
    )
    requests = extract_requests(actions, "open_chat")
    return skew_aware_join(
        skew_aware_join(requests, chats, "chat_id"), users, "user_id"
    ).select(
        "action_id",
        "chat_id",
        "user_id",
        col("chat").isNotNull().alias("chat_found"),
        col("chat.type").alias("chat_type"),
        "chat.title",
        col("user").isNotNull().alias("user_found"),
        "user.handle",
        "user.display_name",
    )


def classify_subscriptions(socket_events: DataFrame, star: Star) -> DataFrame:
    """Classify each connection. Only unknown chats cause rejection; non-members may subscribe."""
    connections = (
        socket_events.where(col("kind") == "connected")
        .select("event_id", "connection_id", "chat_id", "user_id")
        .distinct()
    )
    flagged = with_match_flag(connections, "admitted", star.chats(), "chat_id")
    flagged = with_match_flag(
        flagged, "is_member", star.members(), ["chat_id", "user_id"]
    )
    outcome = (
        when(~col("admitted"), "rejected")
        .when(is_anonymous(), "anonymous")
        .when(col("is_member"), "member")
        .otherwise("non_member")
    )
    return flagged.select(*connections.columns, outcome.alias("outcome"), "admitted")


def chat_display_names(star: Star) -> DataFrame:
    """Return each chat's display name for each of its members.

    A direct chat is named after its newest member other than the viewer. That is always one of the
    two newest members, which avoids a pairwise self-join of the members.
    """
    chats, members = star.chats(), star.members()
    direct_chats = chats.where(col("type") == "dm").select("chat_id")
    direct_members = skew_aware_join(members, direct_chats, "chat_id", "semi")
    newest_first = [desc("joined_at"), desc("user_id")]
    newest_two = first_per_group(direct_members, ["chat_id"], newest_first, 2)

    def get_member_value(position: int, column: str) -> Column:
        return F.max(when(col("position") == position, col(column)))

    partners = (
        skew_aware_join(
            newest_two, star.users().select("user_id", "display_name"), "user_id"
        )
        .groupBy("chat_id")
        .agg(
            get_member_value(1, "user_id").alias("newest_id"),
            get_member_value(1, "display_name").alias("newest_name"),
            get_member_value(2, "display_name").alias("second_name"),
        )
    )
    is_newest = col("user_id") == col("newest_id")
    partner_name = when(is_newest, col("second_name")).otherwise(col("newest_name"))
    display_name = when(
        col("type") == "dm", default_if_empty(partner_name, UNKNOWN_USER)
    ).otherwise(default_if_empty("title", UNTITLED_GROUP))
    return skew_aware_join(
        members, chats.join(partners, "chat_id", "left"), "chat_id", "inner"
    ).select(
        "chat_id", col("user_id").alias("viewer_id"), display_name.alias("display_name")
    )


def reaction_tally(star: Star, viewer_id: int | None) -> DataFrame:
    """Count reactions per message and emoji, flagging those the viewer reacted with."""
    return (
        star.reactions()
        .groupBy("message_id", "emoji")
        .agg(
            count("*").alias("reaction_count"),
            bool_or(col("user_id").eqNullSafe(viewer_id)).alias("viewer_reacted"),
        )
    )
