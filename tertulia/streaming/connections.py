"""Track socket connection sessions and their running counts.

A connection opens at its earliest ``connected`` event and closes, once, at its earliest disconnect
or failed send. Both are minimums, so merging events is order-independent and idempotent.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
    when,
    zeroifnull,
)
from pyspark.sql.streaming import StreamingQuery

from tertulia.functions.times import SECOND_MICROS, micros_between, utc_day
from tertulia.model.table import Table
from tertulia.operators.intervals import covering_weights
from tertulia.operators.joins import skew_aware_join, union_all
from tertulia.service.actions import extract_requests
from tertulia.service.lookups import is_anonymous
from tertulia.sources.warehouse import Warehouse
from tertulia.streaming.runner import start_stream
from tertulia.streaming.tallies import (
    IncrementalAggregate,
    merge_and_update_totals,
    define_totals_table,
)

CONNECTED = "connected"
DISCONNECTED = "disconnected"
SEND_FAILED = "send_failed"

# If the close event arrives first, the connection is stored with null opening columns. Partitioning
# by close date colocates the open connections and avoids rewriting old partitions.
CONNECTIONS = Table(
    "connections",
    {
        "connection_id": "bigint",
        "chat_id": "bigint",
        "user_id": "bigint",
        "opened_at": "timestamp",
        "opening_event_id": "bigint",
        "closed_at": "timestamp",
        "closing_kind": "string",
        "closed_day": "date",
    },
    key=("connection_id",),
    day="closed_day",
    bucket_by="connection_id",
)

OPEN_CONNECTIONS = define_totals_table(
    "open_connections",
    {"scope": "string", "scope_id": "bigint"},
    ["opened", "open_connections"],
)

_OPENING_COLUMNS = ("opened_at", "opening_event_id", "chat_id", "user_id")


def to_partial_connections(socket_events: DataFrame) -> DataFrame:
    """Map each open or close event to a connection record with only that endpoint populated."""
    is_open_event = col("kind") == CONNECTED
    return socket_events.where(
        col("kind").isin(CONNECTED, DISCONNECTED, SEND_FAILED)
    ).select(
        "connection_id",
        "chat_id",
        "user_id",
        when(is_open_event, col("ts")).alias("opened_at"),
        when(is_open_event, col("event_id")).alias("opening_event_id"),
        when(~is_open_event, col("ts")).alias("closed_at"),
        when(~is_open_event, col("kind")).alias("closing_kind"),
    )


def earliest_ends(sightings: DataFrame) -> DataFrame:
    """Return one ``CONNECTIONS`` row per connection, with its earliest open and close events."""
    # Break timestamp ties in favor of the failed send, since it causes the disconnect.
    close_event = struct(
        "closed_at", col("closing_kind") != SEND_FAILED, "closing_kind"
    )
    return (
        sightings.groupBy("connection_id")
        .agg(
            F.min(when(col("opened_at").isNotNull(), struct(*_OPENING_COLUMNS))).alias(
                "opening"
            ),
            F.min(when(col("closed_at").isNotNull(), close_event)).alias("closing"),
        )
        .select(
            "connection_id", "opening.*", "closing.closed_at", "closing.closing_kind"
        )
        .withColumn("closed_day", utc_day("closed_at"))
    )


def _filter_opened(connections: DataFrame) -> DataFrame:
    return connections.where(col("opened_at").isNotNull())


def _to_sessions(connections: DataFrame) -> DataFrame:
    return _filter_opened(connections).select(
        "connection_id",
        "chat_id",
        "user_id",
        "opened_at",
        "closed_at",
        coalesce("closing_kind", lit("open")).alias("end_reason"),
        (micros_between("opened_at", "closed_at") / SECOND_MICROS).alias(
            "duration_seconds"
        ),
    )


def open_intervals(connections: DataFrame) -> DataFrame:
    """Convert connections with a known open time to intervals from ``start`` to ``end``."""
    return _filter_opened(connections).withColumnsRenamed(
        {"opened_at": "start", "closed_at": "end"}
    )


def filter_overlapping_connections(
    messages: DataFrame, connections: DataFrame
) -> DataFrame:
    """Return the ``connections`` in the chats of ``messages`` that overlap their time range."""
    created_micros = unix_micros("created_at")
    min_ts, max_ts = (
        timestamp_micros(lit(bound).cast("bigint"))
        for bound in messages.agg(F.min(created_micros), F.max(created_micros)).first()
    )
    still_open = col("closed_day").isNull() | (col("closed_day") >= utc_day(min_ts))
    overlapping_df = connections.where(still_open & (col("opened_at") <= max_ts))
    return skew_aware_join(
        overlapping_df, messages.select("chat_id").distinct(), "chat_id", "semi"
    )


def requested_chat_connections(
    actions: DataFrame, socket_events: DataFrame
) -> DataFrame:
    """Count the chat's open connections at the time of each open-chat request, defaulting to 0."""
    requests_df = extract_requests(actions, "open_chat").withColumnRenamed("ts", "at")
    requests_df = requests_df.select("action_id", "chat_id", "at")
    sessions_df = open_intervals(earliest_ends(to_partial_connections(socket_events)))
    counts_df = covering_weights(
        requests_df.where(col("chat_id").isNotNull()),
        sessions_df.withColumn("open_connections", lit(1)),
        "chat_id",
        "action_id",
        ["open_connections"],
    )
    return union_all([counts_df, requests_df.where(col("chat_id").isNull())]).select(
        "action_id",
        "chat_id",
        col("at").alias("ts"),
        zeroifnull("open_connections").alias("open_connections"),
    )


def _open_connection_terms(changes: DataFrame) -> DataFrame:
    open_delta = when(col("closed_at").isNull(), col("weight")).otherwise(0)
    opened_df = _filter_opened(changes)
    return union_all(
        df.select(
            lit(scope).alias("scope"),
            col(f"{scope}_id").alias("scope_id"),
            col("weight").alias("opened"),
            open_delta.alias("open_connections"),
        )
        for scope, df in (
            ("chat", opened_df),
            ("user", opened_df.where(~is_anonymous())),
        )
    )


def open_connection_tally() -> IncrementalAggregate:
    """Build the open-connection aggregate per chat and user; anonymous ones count per chat only."""
    return IncrementalAggregate(OPEN_CONNECTIONS, _open_connection_terms)


def track_connections(
    socket_events: DataFrame,
    warehouse: Warehouse,
    *aggregates: IncrementalAggregate,
    every: str | None = None,
) -> StreamingQuery:
    """Incrementally update the connection table and its ``aggregates`` as events arrive."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        merge_and_update_totals(
            warehouse, CONNECTIONS, batch_df, earliest_ends, aggregates, batch_id
        )

    partial_connections_df = to_partial_connections(socket_events)
    return start_stream(
        partial_connections_df, warehouse, "track_connections", write_batch, every
    )


def stored_sessions(warehouse: Warehouse) -> DataFrame:
    """Return the sessions tracked so far, including those still open."""
    return _to_sessions(warehouse.read(CONNECTIONS))


def open_connections(warehouse: Warehouse) -> DataFrame:
    """Return the open connection count for each chat and user that has ever had a connection."""
    counts_df = warehouse.read(OPEN_CONNECTIONS).where(col("opened") > 0)
    return counts_df.select("scope", "scope_id", "open_connections")
