"""Registry of streaming jobs that read new files as they arrive in a snapshot directory."""

from collections.abc import Callable

from pyspark.sql.streaming import StreamingQuery

from tertulia.model.service import (
    API_PAGES,
    CONTAINER_LOGS,
    MESSAGES,
    METRIC_SAMPLES,
    SOCKET_EVENTS,
    USER_ACTIONS,
)
from tertulia.model.table import Table
from tertulia.sources.snapshot import Snapshot
from tertulia.sources.warehouse import Warehouse
from tertulia.streaming import (
    bookings,
    connections,
    counters,
    deliveries,
    errors,
    logs,
    messages,
    visits,
)

StreamStarter = Callable[[Snapshot, Warehouse, str | None], StreamingQuery]


def _make_starter(
    source_table: Table, job: Callable[..., StreamingQuery]
) -> StreamStarter:
    return lambda snapshot, warehouse, every: job(
        snapshot.stream(source_table), warehouse, every=every
    )


def _make_message_socket_starter(job: Callable[..., StreamingQuery]) -> StreamStarter:
    return lambda snapshot, warehouse, every: job(
        snapshot.stream(MESSAGES),
        snapshot.stream(SOCKET_EVENTS),
        warehouse,
        every=every,
    )


def _start_keyword_bookings(
    snapshot: Snapshot, warehouse: Warehouse, every: str | None
) -> StreamingQuery:
    messages_df = snapshot.stream(MESSAGES)
    return bookings.book_on_keywords(messages_df, warehouse, snapshot.star, every=every)


def _start_connection_tracking(
    snapshot: Snapshot, warehouse: Warehouse, every: str | None
) -> StreamingQuery:
    events_df = snapshot.stream(SOCKET_EVENTS)
    aggregate = connections.open_connection_tally()
    return connections.track_connections(events_df, warehouse, aggregate, every=every)


STREAMS: dict[str, StreamStarter] = {
    "publish-messages": _make_starter(MESSAGES, messages.publish_messages),
    "ingest-frames": _make_starter(SOCKET_EVENTS, messages.ingest_frames),
    "load-message-pages": _make_starter(API_PAGES, messages.load_message_pages),
    "book-on-keywords": _start_keyword_bookings,
    "track-connections": _start_connection_tracking,
    "fan-out": _make_message_socket_starter(deliveries.fan_out),
    "count-deliveries": _make_message_socket_starter(counters.count_deliveries),
    "ingest-logs": _make_starter(CONTAINER_LOGS, logs.ingest_logs),
    "watch-error-rate": _make_starter(METRIC_SAMPLES, errors.watch_error_rate),
    "track-visits": _make_starter(USER_ACTIONS, visits.track_visits),
}
