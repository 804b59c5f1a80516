"""Source-to-target mappings, validation rules and cleaning rules for the seven entities."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.functions import length

from tertulia.functions.times import utc_day, utc_hour
from tertulia.model import service, star
from tertulia.model.table import Table


@dataclass(frozen=True, eq=False)
class Entity:
    """A record type produced by the service.

    Attributes:
        name: Entity name used in the API page feed and in run summaries.
        source: Source table in the service's database. API page items have the same fields.
        table: Target table in the warehouse.
        required: Required fields, in validation order. Loads reject records missing any of them.
        not_null: Fields that are never null in the service's database.
        trimmed: Fields that are trimmed of whitespace on load.
        defaults: Default values that replace null or empty fields on load.
        time: Field that holds the record's creation timestamp.
    """

    name: str
    source: Table
    table: Table
    required: tuple[str, ...]
    not_null: tuple[str, ...]
    trimmed: tuple[str, ...] = ()
    defaults: Mapping[str, str] = field(default_factory=dict)
    time: str = "created_at"

    @property
    def item_fields(self) -> dict[str, str]:
        """The schema of an API page item, with timestamps as unparsed strings."""
        return {
            name: "string" if dtype == "timestamp" else dtype
            for name, dtype in self.source.columns.items()
        }

    @property
    def time_fields(self) -> list[str]:
        return [
            name for name, dtype in self.source.columns.items() if dtype == "timestamp"
        ]

    def to_star(self, df: DataFrame) -> DataFrame:
        """Rename the key of typed source rows to match the warehouse and add derived columns."""
        derived = {}
        if "message_length" in self.table.columns:
            derived["message_length"] = length("body")
        if "created_day" in self.table.columns:
            derived["created_day"] = utc_day("created_at")
            derived["created_hour"] = utc_hour("created_at")
        renamed = df.withColumnsRenamed(
            dict(zip(self.source.key, self.table.key, strict=True))
        )
        return renamed.withColumns(derived) if derived else renamed


USERS = Entity(
    "users",
    service.APP_USERS,
    star.DIM_USERS,
    required=("id",),
    not_null=("id", "handle", "display_name", "created_at"),
    trimmed=("handle", "display_name"),
    defaults={"handle": "", "display_name": ""},
)

CHATS = Entity(
    "chats",
    service.CHATS,
    star.DIM_CHATS,
    required=("id",),
    not_null=("id", "type", "created_at"),
    defaults={"type": ""},
)

MEMBERS = Entity(
    "members",
    service.CHAT_MEMBERS,
    star.BRIDGE_CHAT_MEMBERS,
    required=("chat_id", "user_id"),
    not_null=("chat_id", "user_id", "role", "joined_at"),
    defaults={"role": service.DEFAULT_ROLE},
    time="joined_at",
)

MESSAGES = Entity(
    "messages",
    service.MESSAGES,
    star.FACT_MESSAGES,
    required=("id", "chat_id", "created_at"),
    not_null=("id", "chat_id", "body", "created_at"),
    defaults={"body": ""},
)

REACTIONS = Entity(
    "reactions",
    service.REACTIONS,
    star.FACT_REACTIONS,
    required=("message_id", "user_id", "emoji"),
    not_null=("message_id", "user_id", "emoji", "created_at"),
    trimmed=("emoji",),
)

BOOKINGS = Entity(
    "bookings",
    service.BOOKINGS,
    star.FACT_BOOKINGS,
    required=("id", "status", "created_at", "chat_id", "user_id"),
    not_null=("id", "chat_id", "user_id", "message_id"),
)

BOOKING_EVENTS = Entity(
    "booking_events",
    service.BOOKING_EVENTS,
    star.FACT_BOOKING_EVENTS,
    required=("id", "booking_id", "event_type"),
    not_null=("id", "booking_id"),
)

ENTITIES = (USERS, CHATS, MEMBERS, MESSAGES, REACTIONS, BOOKINGS, BOOKING_EVENTS)
ENTITY_BY_TABLE = {entity.table: entity for entity in ENTITIES}
