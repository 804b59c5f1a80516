"""The product event feed, built from database tables, client actions and WebSocket events."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, create_map, length, lit, map_filter, struct, when

from tertulia.bookings.rules import DEFAULT_TYPE
from tertulia.functions.logic import ColumnOrName, as_column, case_when
from tertulia.functions.text import default_if_empty
from tertulia.functions.times import utc_day
from tertulia.model.star import FACT_BOOKINGS
from tertulia.model.table import Table
from tertulia.operators.joins import union_all, with_match_flag
from tertulia.service.actions import extract_requests
from tertulia.service.search import search_users
from tertulia.sources.star import Star

PRODUCT_EVENTS = Table(
    "product_events",
    {
        "event": "string",
        "user_id": "bigint",
        "ts": "timestamp",
        "properties": "map<string, string>",
        "day": "date",
    },
    day="day",
)
SEARCH_EVENTS = replace(
    PRODUCT_EVENTS,
    name="search_events",
    columns={"action_id": "bigint", **PRODUCT_EVENTS.columns},
)


def _event_struct(name: str, **properties: ColumnOrName) -> Column:
    map_args = [
        arg
        for key, value in properties.items()
        for arg in (lit(key), as_column(value).cast("string"))
    ]
    properties_map = create_map(*map_args).cast("map<string, string>")
    return struct(lit(name).alias("event"), properties_map.alias("properties"))


def _to_event_feed(
    rows: DataFrame, event: Column, user_id: ColumnOrName, ts: str
) -> DataFrame:
    return rows.select(
        event.alias("what"), as_column(user_id).alias("user_id"), col(ts).alias("ts")
    ).select("what.*", "user_id", "ts")


def _event_by_kind(events: dict[str, Column]) -> Column:
    return case_when((col("kind") == kind, event) for kind, event in events.items())


def _table_events(star: Star) -> list[DataFrame]:
    chat_event = _event_struct("Chat Created", chat_id="chat_id", chat_type="type")
    message_event = _event_struct(
        "Message Sent",
        chat_id="chat_id",
        has_reply=col("reply_to_id").isNotNull(),
        message_length="message_length",
    )
    reaction_event = _event_struct(
        "Reaction Added", emoji="emoji", message_id="message_id"
    )
    booking_event = _event_struct(
        "Booking Created",
        booking_id="booking_id",
        booking_type=default_if_empty("booking_type", DEFAULT_TYPE),
    )
    return [
        _to_event_feed(star.chats(), chat_event, lit(None), "created_at"),
        _to_event_feed(star.messages(), message_event, "sender_id", "created_at"),
        _to_event_feed(star.reactions(), reaction_event, "user_id", "created_at"),
        _to_event_feed(
            star.rows(FACT_BOOKINGS), booking_event, "user_id", "created_at"
        ),
    ]


def _action_events(actions: DataFrame, users: DataFrame) -> DataFrame:
    login_method = when(col("is_known"), "existing").otherwise("new")
    events = {
        "remove_reaction": _event_struct(
            "Reaction Removed", emoji="emoji", message_id="message_id"
        ),
        "search": _event_struct("User Search", query_length=length("query")),
        "page_view": _event_struct("Page View", page_name="page_name"),
        "open_chat": _event_struct("Chat Selected", chat_id="chat_id"),
        "login": _event_struct("User Logged In", login_method=login_method),
        "logout": _event_struct("User Logged Out"),
    }
    tracked = extract_requests(
        actions, *events, props=("emoji", "query", "page_name", "handle")
    )
    is_login = col("kind") == "login"
    handles = users.select("handle").distinct()
    logins = with_match_flag(tracked.where(is_login), "is_known", handles, "handle")
    feed = _to_event_feed(
        union_all([logins, tracked.where(~is_login)]),
        _event_by_kind(events),
        "user_id",
        "ts",
    )
    return feed.withColumn(
        "properties", map_filter("properties", lambda _, v: v.isNotNull())
    )


def _socket_events(socket_events: DataFrame) -> DataFrame:
    events = {
        "connected": _event_struct("WebSocket Connected", chat_id="chat_id"),
        "disconnected": _event_struct("WebSocket Disconnected", chat_id="chat_id"),
    }
    tracked = socket_events.where(col("kind").isin(*events)).dropDuplicates(
        ["event_id"]
    )
    return _to_event_feed(tracked, _event_by_kind(events), "user_id", "ts")


def product_events(
    star: Star, actions: DataFrame, socket_events: DataFrame
) -> DataFrame:
    """Return one ``PRODUCT_EVENTS`` row per distinct source row, with no null property values."""
    feeds = [
        *_table_events(star),
        _action_events(actions, star.users()),
        _socket_events(socket_events),
    ]
    return PRODUCT_EVENTS.project(union_all(feeds).withColumn("day", utc_day("ts")))


def search_events(actions: DataFrame, users: DataFrame) -> DataFrame:
    """Return an event per non-blank search with its result count, omitting the query text."""
    event = _event_struct(
        "User Search", query_length=length("query"), results_count="results_count"
    )
    searches = (
        search_users(actions, users).where(~col("is_blank")).withColumn("what", event)
    )
    return SEARCH_EVENTS.project(
        searches.select("*", "what.*", utc_day("ts").alias("day"))
    )
