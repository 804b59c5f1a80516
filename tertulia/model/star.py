"""The warehouse's star schema: two dimensions, a bridge, four facts and their foreign keys."""

from dataclasses import dataclass

from tertulia.model.table import ARRIVAL_COLUMNS, Table

_CREATED_COLUMNS = {
    "created_at": "timestamp",
    "created_day": "date",
    "created_hour": "smallint",
}

DIM_USERS = Table(
    "dim_users",
    {
        "user_id": "bigint",
        "handle": "string",
        "display_name": "string",
        "created_at": "timestamp",
    },
    key=("user_id",),
    bucket_by="user_id",
    provenance=ARRIVAL_COLUMNS,
)

DIM_CHATS = Table(
    "dim_chats",
    {
        "chat_id": "bigint",
        "type": "string",
        "title": "string",
        "created_at": "timestamp",
    },
    key=("chat_id",),
    bucket_by="chat_id",
    provenance=ARRIVAL_COLUMNS,
)

BRIDGE_CHAT_MEMBERS = Table(
    "bridge_chat_members",
    {
        "chat_id": "bigint",
        "user_id": "bigint",
        "role": "string",
        "joined_at": "timestamp",
    },
    key=("chat_id", "user_id"),
    bucket_by="user_id",
    provenance=ARRIVAL_COLUMNS,
)

FACT_MESSAGES = Table(
    "fact_messages",
    {
        "message_id": "bigint",
        "chat_id": "bigint",
        "sender_id": "bigint",
        "body": "string",
        "message_length": "int",
        **_CREATED_COLUMNS,
        "edited_at": "timestamp",
        "reply_to_id": "bigint",
    },
    key=("message_id",),
    day="created_day",
    fixed=("chat_id", "sender_id"),
    bucket_by="message_id",
    # A message can also arrive in a socket frame, which is identified by its event id.
    provenance={**ARRIVAL_COLUMNS, "event_id": "bigint"},
)

FACT_REACTIONS = Table(
    "fact_reactions",
    {
        "message_id": "bigint",
        "user_id": "bigint",
        "emoji": "string",
        "chat_id": "bigint",
        **_CREATED_COLUMNS,
    },
    key=("message_id", "user_id", "emoji"),
    day="created_day",
    bucket_by="message_id",
    provenance=ARRIVAL_COLUMNS,
)

FACT_BOOKINGS = Table(
    "fact_bookings",
    {
        "booking_id": "bigint",
        "chat_id": "bigint",
        "user_id": "bigint",
        "message_id": "bigint",
        "booking_type": "string",
        "booking_date": "timestamp",
        "status": "string",
        **_CREATED_COLUMNS,
    },
    key=("booking_id",),
    day="created_day",
    fixed=("chat_id", "user_id", "message_id"),
    bucket_by="booking_id",
    provenance=ARRIVAL_COLUMNS,
)

FACT_BOOKING_EVENTS = Table(
    "fact_booking_events",
    {
        "event_id": "bigint",
        "booking_id": "bigint",
        "event_type": "string",
        **_CREATED_COLUMNS,
    },
    key=("event_id",),
    day="created_day",
    bucket_by="event_id",
    provenance=ARRIVAL_COLUMNS,
)

# In dependency order: parent tables come before their children.
STAR_TABLES = (
    DIM_USERS,
    DIM_CHATS,
    BRIDGE_CHAT_MEMBERS,
    FACT_MESSAGES,
    FACT_REACTIONS,
    FACT_BOOKINGS,
    FACT_BOOKING_EVENTS,
)


@dataclass(frozen=True)
class ForeignKey:
    """A foreign key from ``child.column`` to ``parent``.

    Behaves as ``ON DELETE CASCADE`` if ``cascades`` is true, and ``ON DELETE SET NULL`` otherwise.
    """

    child: Table
    column: str
    parent: Table
    cascades: bool = True


FOREIGN_KEYS = (
    ForeignKey(BRIDGE_CHAT_MEMBERS, "chat_id", DIM_CHATS),
    ForeignKey(BRIDGE_CHAT_MEMBERS, "user_id", DIM_USERS),
    ForeignKey(FACT_MESSAGES, "chat_id", DIM_CHATS),
    ForeignKey(FACT_MESSAGES, "sender_id", DIM_USERS, cascades=False),
    ForeignKey(FACT_REACTIONS, "message_id", FACT_MESSAGES),
    ForeignKey(FACT_REACTIONS, "user_id", DIM_USERS),
    ForeignKey(FACT_REACTIONS, "chat_id", DIM_CHATS),
    ForeignKey(FACT_BOOKINGS, "chat_id", DIM_CHATS),
    ForeignKey(FACT_BOOKINGS, "user_id", DIM_USERS),
    ForeignKey(FACT_BOOKINGS, "message_id", FACT_MESSAGES, cascades=False),
    ForeignKey(FACT_BOOKING_EVENTS, "booking_id", FACT_BOOKINGS),
)

# Loads accept orphaned replies, so this foreign key only applies to deletes.
REPLY_FOREIGN_KEY = ForeignKey(
    FACT_MESSAGES, "reply_to_id", FACT_MESSAGES, cascades=False
)
