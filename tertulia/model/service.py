"""Source schemas for the chat service's seven database tables and five feeds."""

from tertulia.model.table import Table

BOT_USER_ID = 1
CHAT_TYPES = ("dm", "group")
DEFAULT_ROLE = "member"
PENDING = "PENDING"
CONFIRMED = "CONFIRMED"
CANCELLED = "CANCELLED"
MAX_PAGE_SIZE = 250
MAX_BOOKING_PAGE_SIZE = 1000

# Maximum length of each column in the service's database, in code points.
MAX_LENGTHS = {
    "handle": 40,
    "display_name": 120,
    "title": 200,
    "role": 20,
    "emoji": 16,
    "booking_type": 50,
    "status": 20,
    "event_type": 30,
}

APP_USERS = Table(
    "app_users",
    {
        "id": "bigint",
        "handle": "string",
        "display_name": "string",
        "created_at": "timestamp",
    },
    key=("id",),
)

CHATS = Table(
    "chats",
    {"id": "bigint", "type": "string", "title": "string", "created_at": "timestamp"},
    key=("id",),
)

CHAT_MEMBERS = Table(
    "chat_members",
    {
        "chat_id": "bigint",
        "user_id": "bigint",
        "role": "string",
        "joined_at": "timestamp",
    },
    key=("chat_id", "user_id"),
)

MESSAGES = Table(
    "messages",
    {
        "id": "bigint",
        "chat_id": "bigint",
        "sender_id": "bigint",
        "body": "string",
        "created_at": "timestamp",
        "edited_at": "timestamp",
        "reply_to_id": "bigint",
    },
    key=("id",),
)

REACTIONS = Table(
    "reactions",
    {
        "message_id": "bigint",
        "user_id": "bigint",
        "emoji": "string",
        "created_at": "timestamp",
    },
    key=("message_id", "user_id", "emoji"),
)

BOOKINGS = Table(
    "bookings",
    {
        "id": "bigint",
        "chat_id": "bigint",
        "user_id": "bigint",
        "message_id": "bigint",
        "booking_type": "string",
        "booking_date": "timestamp",
        "status": "string",
        "created_at": "timestamp",
    },
    key=("id",),
)

BOOKING_EVENTS = Table(
    "booking_events",
    {
        "id": "bigint",
        "booking_id": "bigint",
        "event_type": "string",
        "created_at": "timestamp",
    },
    key=("id",),
)

API_PAGES = Table(
    "api_pages",
    {
        "fetch_id": "bigint",
        "listing_id": "bigint",
        "entity": "string",
        "chat_id": "bigint",
        "message_id": "bigint",
        "page": "int",
        "fetched_at": "timestamp",
        "status": "int",
        "body": "string",
    },
    key=("fetch_id",),
)

USER_ACTIONS = Table(
    "user_actions",
    {
        "action_id": "bigint",
        "user_id": "bigint",
        "kind": "string",
        "ts": "timestamp",
        "chat_id": "bigint",
        "message_id": "bigint",
        "members": "array<bigint>",
        "props": "map<string, string>",
    },
    key=("action_id",),
)

SOCKET_EVENTS = Table(
    "socket_events",
    {
        "event_id": "bigint",
        "connection_id": "bigint",
        "chat_id": "bigint",
        "user_id": "bigint",
        "kind": "string",
        "ts": "timestamp",
        "frame": "string",
    },
    key=("event_id",),
)

METRIC_SAMPLES = Table(
    "metric_samples",
    {
        "metric": "string",
        "job": "string",
        "instance": "string",
        "labels": "map<string, string>",
        "ts": "timestamp",
        "value": "double",
    },
)

CONTAINER_LOGS = Table(
    "container_logs",
    {
        "log_id": "bigint",
        "container": "string",
        "service": "string",
        "ts": "timestamp",
        "arrived_at": "timestamp",
        "line": "string",
    },
    key=("log_id",),
)
