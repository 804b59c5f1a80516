"""Test that streaming results are independent of micro-batch boundaries and restarts."""

import json
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tertulia.clock import LOAD_TIME
from tertulia.model import service
from tertulia.model.entities import MESSAGES
from tertulia.model.star import FACT_BOOKING_EVENTS, FACT_BOOKINGS, FACT_MESSAGES
from tertulia.sources.snapshot import Snapshot
from tertulia.sources.warehouse import Warehouse
from tertulia.streaming import queries
from tertulia.streaming.connections import (
    OPEN_CONNECTIONS,
    stored_sessions,
    track_connections,
)
from tertulia.streaming.counters import COUNTED_MESSAGES
from tertulia.streaming.deliveries import DELIVERIES, DELIVERY_COUNTS
from tertulia.streaming.errors import ERROR_RATES
from tertulia.streaming.expected_sql import ACTIVE_CONNECTIONS, CONNECTION_SESSIONS
from tertulia.streaming.logs import LOG_LINES, count_rejected_lines
from tertulia.streaming.visits import VISITS
from tests.awkward import generate_edge_case_tables
from tests.helpers import (
    make_arrow_table,
    assert_matches_sql,
    at,
    collect_rows,
    stopping_before,
)

TABLES = generate_edge_case_tables()


class IncrementalSnapshot:
    """A snapshot folder to which files are added one at a time."""

    def __init__(self, folder: Path):
        self.folder = str(folder)

    def add(self, table, rows):
        folder = Path(self.folder) / f"{table.name}.parquet"
        folder.mkdir(parents=True, exist_ok=True)
        filename = f"{len(list(folder.iterdir()))}.parquet"
        # Spark ignores underscore-prefixed files, so a running stream never reads a partial write.
        pq.write_table(make_arrow_table(table.columns, rows), folder / f"_{filename}")
        (folder / f"_{filename}").rename(folder / filename)


@pytest.fixture
def inbox(tmp_path, warehouse, monkeypatch):
    """Return an incremental snapshot and make every query run resume from the same warehouse."""
    monkeypatch.setattr(Warehouse, "scratch", lambda _: warehouse)
    return IncrementalSnapshot(tmp_path / "inbox")


def delete_last_commit(warehouse):
    """Make Spark replay the last micro-batch, simulating a crash between its writes and commit."""
    last_commit = max(Path(warehouse.location).glob("_streams/*/commits/[0-9]*"))
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)


def test_running_stream_processes_new_files_in_micro_batches(
    spark, awkward_folder, inbox, warehouse
):
    events = TABLES[service.SOCKET_EVENTS]
    inbox.add(service.SOCKET_EVENTS, events[0::3])
    inbox.add(service.SOCKET_EVENTS, events[1::3])
    throttled_source = Snapshot(spark, inbox.folder, max_bytes_per_batch=1)
    streaming_query = track_connections(
        throttled_source.stream(service.SOCKET_EVENTS), warehouse, every="1 second"
    )
    try:
        streaming_query.processAllAvailable()
        inbox.add(service.SOCKET_EVENTS, events[2::3])
        streaming_query.processAllAvailable()
    finally:
        streaming_query.stop()
    assert (
        sum(progress.numInputRows > 0 for progress in streaming_query.recentProgress)
        == 3
    )
    assert_matches_sql(stored_sessions(warehouse), CONNECTION_SESSIONS, awkward_folder)


def test_newly_added_aggregate_includes_previously_processed_rows(
    spark, awkward_folder, inbox, warehouse
):
    events = TABLES[service.SOCKET_EVENTS]
    inbox.add(service.SOCKET_EVENTS, events[:400])
    queries.connection_sessions(spark, inbox.folder)
    assert not warehouse.exists(OPEN_CONNECTIONS)
    inbox.add(service.SOCKET_EVENTS, events[400:])
    counts_df = queries.active_connections(spark, inbox.folder)
    assert_matches_sql(counts_df, ACTIVE_CONNECTIONS, awkward_folder)


def test_late_action_merges_visit_sessions_across_midnight(spark, inbox):
    def make_action(action_id, ts):
        return {"action_id": action_id, "user_id": 2, "kind": "page_view", "ts": at(ts)}

    inbox.add(
        service.USER_ACTIONS,
        [make_action(1, "2024-01-31T23:40"), make_action(2, "2024-02-01T00:40")],
    )
    assert queries.stream_visit_sessions(spark, inbox.folder).count() == 2
    inbox.add(service.USER_ACTIONS, [make_action(3, "2024-02-01T00:10")])
    assert collect_rows(queries.stream_visit_sessions(spark, inbox.folder)) == [
        (2, at("2024-01-31T23:40"), at("2024-02-01T00:40"), 3, 3, 0)
    ]


def test_every_streamed_booking_has_one_created_event(spark, inbox, warehouse):
    inbox.add(service.BOOKINGS, [])
    for _ in range(2):
        inbox.add(service.MESSAGES, TABLES[service.MESSAGES])
        bookings = collect_rows(
            queries.stream_keyword_bookings(spark, inbox.folder), "booking_id"
        )
    events = collect_rows(
        warehouse.read(FACT_BOOKING_EVENTS), "booking_id", "event_type"
    )
    assert bookings
    assert events == [(booking_id, "created") for (booking_id,) in bookings]


def test_rejected_log_lines_are_counted_once(spark, inbox, warehouse):
    logged_at = at("2024-01-01")
    # These log lines are synthetic test data.
    lines = [
        (1, "/db", "db", logged_at, at("2024-01-08"), "on time"),
        (2, "/db", "db", logged_at, at("2024-01-08T00:00:01"), "too old"),
        (3, "/web", "web", logged_at, at("2024-01-30"), "not collected"),
    ]
    for _ in range(2):
        inbox.add(service.CONTAINER_LOGS, lines)
        assert collect_rows(queries.log_ingest(spark, inbox.folder), "log_id") == [(1,)]
    assert collect_rows(count_rejected_lines(warehouse)) == [("postgres", "db", 1)]


def test_json_log_with_trailing_data_falls_back_to_raw_line(spark, inbox):
    # The log line is intentionally malformed.
    line = json.dumps({"log": '{"attrs":{"level":"INFO","message":"hola"}},"x":1'})
    inbox.add(service.CONTAINER_LOGS, [(1, "/api", "api", LOAD_TIME, LOAD_TIME, line)])
    assert collect_rows(
        queries.log_ingest(spark, inbox.folder), "level", "message"
    ) == [(None, line)]


def sent(message_id, ts, chat_id=1):
    return {
        "id": message_id,
        "chat_id": chat_id,
        "body": "made up",
        "created_at": at(ts),
    }


def make_socket_event(event_id, connection_id, kind, ts):
    return (event_id, connection_id, 1, connection_id, kind, at(ts), None)


def test_delivery_counters_track_both_sources_across_restart(spark, inbox, warehouse):
    def refresh_counters():
        return collect_rows(queries.live_delivery_counters(spark, inbox.folder))

    inbox.add(
        service.MESSAGES,
        [sent(1, "2024-02-01T10:00"), sent(2, "2024-02-01", chat_id=2)],
    )
    inbox.add(service.SOCKET_EVENTS, [])
    assert refresh_counters() == [(1, 1, 0), (2, 1, 0)]

    connect_events = [
        make_socket_event(n, n, "connected", "2024-02-01T10:00") for n in (1, 2)
    ]
    inbox.add(service.SOCKET_EVENTS, connect_events)
    inbox.add(service.MESSAGES, [sent(1, "2024-02-01T10:00"), sent(3, "2024-02-02")])
    with stopping_before(COUNTED_MESSAGES):
        refresh_counters()
    assert refresh_counters() == [(1, 2, 4), (2, 1, 0)]

    corrupt_files(
        Path(warehouse.location).glob(
            "counted_messages/created_day=2024-02-01/*.parquet"
        )
    )
    inbox.add(
        service.SOCKET_EVENTS, [make_socket_event(3, 2, "send_failed", "2024-02-02")]
    )
    assert refresh_counters() == [(1, 2, 3), (2, 1, 0)]


def corrupt_files(files):
    """Overwrite files with invalid Parquet to verify that later batches do not read them."""
    assert [file.write_bytes(b"no longer Parquet") for file in files]


def test_incremental_fan_out_skips_old_events_and_closed_connections(
    spark, inbox, warehouse
):
    events = [
        make_socket_event(1, 1, "connected", "2024-02-01T09:00"),
        make_socket_event(2, 1, "disconnected", "2024-02-01T11:00"),
        make_socket_event(3, 2, "connected", "2024-02-01T10:30"),
    ]
    inbox.add(service.SOCKET_EVENTS, events)
    inbox.add(service.MESSAGES, [sent(1, "2024-02-01T10:00")])
    queries.single_deliveries(spark, inbox.folder)

    corrupt_files(Path(inbox.folder).glob("*/*.parquet"))
    corrupt_files(Path(warehouse.location).glob("**/closed_day=2024-02-01/*/*.parquet"))
    inbox.add(
        service.SOCKET_EVENTS,
        [make_socket_event(4, 2**30 - 1, "connected", "2024-02-03")],
    )
    inbox.add(service.MESSAGES, [sent(2, "2024-02-03")])
    deliveries_df = queries.single_deliveries(spark, inbox.folder)
    assert collect_rows(deliveries_df, "message_id", "user_id") == [
        (1, 1),
        (2, 2),
        (2, 2**30 - 1),
    ]
