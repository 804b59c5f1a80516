"""Named queries that run the streaming jobs over a snapshot folder.

Each query streams its input into a new warehouse in the cluster's shared folder, waits until all
available data has been processed, and returns the stored result.
"""

from pyspark.sql import DataFrame, SparkSession

from tertulia.bookings.opening import BOOKING_COLUMNS
from tertulia.clock import LOAD_TIME, SNAPSHOT_TIME
from tertulia.model.service import (
    API_PAGES,
    CONTAINER_LOGS,
    MESSAGES,
    METRIC_SAMPLES,
    SOCKET_EVENTS,
    USER_ACTIONS,
)
from tertulia.model.star import FACT_BOOKINGS, FACT_MESSAGES
from tertulia.sources.snapshot import Snapshot
from tertulia.sources.warehouse import Warehouse
from tertulia.streaming import (
    bookings,
    connections,
    counters,
    deliveries,
    errors,
    logs,
    visits,
)


def stream_keyword_bookings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the pending bookings created for unbooked messages with a booking keyword."""
    snapshot = Snapshot(spark, folder)
    warehouse = Warehouse.scratch(spark)
    bookings.book_on_keywords(
        snapshot.stream(MESSAGES), warehouse, snapshot.star, run_time=SNAPSHOT_TIME
    ).awaitTermination()
    return warehouse.read(FACT_BOOKINGS).select(*BOOKING_COLUMNS)


def connection_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Return each socket connection's session, from connect to disconnect or failed send."""
    snapshot = Snapshot(spark, folder)
    warehouse = Warehouse.scratch(spark)
    connections.track_connections(
        snapshot.stream(SOCKET_EVENTS), warehouse
    ).awaitTermination()
    return connections.stored_sessions(warehouse)


def active_connections(spark: SparkSession, folder: str) -> DataFrame:
    """Count the open connections per chat and per user."""
    snapshot = Snapshot(spark, folder)
    warehouse = Warehouse.scratch(spark)
    events = snapshot.stream(SOCKET_EVENTS)
    aggregate = connections.open_connection_tally()
    connections.track_connections(events, warehouse, aggregate).awaitTermination()
    return connections.open_connections(warehouse)


def requested_chat_connections(spark: SparkSession, folder: str) -> DataFrame:
    """Count the connections open on the requested chat at the time of each open-chat request."""
    read = Snapshot(spark, folder).read
    return connections.requested_chat_connections(
        read(USER_ACTIONS), read(SOCKET_EVENTS)
    )


def _run_connection_counts(spark: SparkSession, folder: str) -> Warehouse:
    streams = map(Snapshot(spark, folder).stream, (MESSAGES, SOCKET_EVENTS))
    warehouse = Warehouse.scratch(spark)
    counters.count_deliveries(*streams, warehouse).awaitTermination()
    return warehouse


def connection_counters(spark: SparkSession, folder: str) -> DataFrame:
    """Return connection totals by status and message delivery totals by chat."""
    return counters.connection_counters(_run_connection_counts(spark, folder))


def live_delivery_counters(spark: SparkSession, folder: str) -> DataFrame:
    """Count messages and deliveries per chat from the message and socket event streams."""
    return counters.get_delivery_counters(_run_connection_counts(spark, folder))


def _run_fan_out(
    spark: SparkSession, folder: str, *, list_deliveries: bool
) -> Warehouse:
    streams = map(Snapshot(spark, folder).stream, (MESSAGES, SOCKET_EVENTS))
    warehouse = Warehouse.scratch(spark)
    deliveries.fan_out(
        *streams, warehouse, list_deliveries=list_deliveries
    ).awaitTermination()
    return warehouse


def message_fan_out(spark: SparkSession, folder: str) -> DataFrame:
    """Count the open connections each message is delivered to."""
    warehouse = _run_fan_out(spark, folder, list_deliveries=False)
    return warehouse.read(deliveries.DELIVERY_COUNTS).drop("created_day")


def single_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per message and connection open on its chat when the message was sent."""
    warehouse = _run_fan_out(spark, folder, list_deliveries=True)
    return warehouse.read(deliveries.DELIVERIES).drop("created_day")


def log_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Return the routed and parsed container log lines, excluding those rejected as too old."""
    snapshot = Snapshot(spark, folder)
    warehouse = Warehouse.scratch(spark)
    logs.ingest_logs(snapshot.stream(CONTAINER_LOGS), warehouse).awaitTermination()
    return warehouse.read(logs.LOG_LINES).drop("day")


def stream_error_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Return each minute's server errors per second and its status colour."""
    snapshot = Snapshot(spark, folder)
    warehouse = Warehouse.scratch(spark)
    errors.watch_error_rate(
        snapshot.stream(METRIC_SAMPLES), warehouse
    ).awaitTermination()
    return warehouse.read(errors.ERROR_RATES)


def stream_visit_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Return each user's visits, split on inactivity gaps of more than 30 minutes."""
    snapshot = Snapshot(spark, folder)
    warehouse = Warehouse.scratch(spark)
    visits.track_visits(snapshot.stream(USER_ACTIONS), warehouse).awaitTermination()
    return warehouse.read(visits.VISITS).drop("ended_day")
