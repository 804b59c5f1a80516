"""Test reports, lookups, lists and panels against hand-computed results on a small synthetic snapshot.

The reference date is Wednesday, 31 January 2024. Rows cover boundary values for date cutoffs and
bucket edges.
"""

from concurrent.futures import ThreadPoolExecutor
from datetime import date, timedelta

import pytest
from pyspark.sql.functions import col

from tertulia.catalog import discover_queries
from tertulia.model import service
from tertulia.monitoring.signals import service_traffic
from tertulia.product.events import PRODUCT_EVENTS, SEARCH_EVENTS
from tertulia.product.profiles import USER_PROFILES
from tertulia.reports import bookings, chats, messages, reactions, users
from tertulia.service import listings
from tertulia.sources.snapshot import Snapshot
from tertulia.sources.warehouse import Warehouse
from tests.helpers import at, collect_rows, write_snapshot

QUERIES = discover_queries()
day = date.fromisoformat

JAN_1, JAN_2, JAN_15, JAN_24, JAN_31 = (
    at(f"2024-01-{n:02}") for n in (1, 2, 15, 24, 31)
)
LATE_JAN_23 = at("2024-01-23T23:00")
FEB_1 = at("2024-02-01T10:00")
FIVE_PAST = at("2024-01-31T00:05")
LEO, UP, HEART = "Leo Santana", "👍", "❤️"


def action(action_id, user_id, kind, ts=JAN_31, **columns):
    return {
        "action_id": action_id,
        "user_id": user_id,
        "kind": kind,
        "ts": ts,
        **columns,
    }


def counter(job, rate_per_minute, metric="http_requests_total", **labels):
    return [
        (
            metric,
            job,
            job,
            labels,
            JAN_31 + timedelta(minutes=n),
            1000.0 + n * rate_per_minute,
        )
        for n in range(6)
    ]


TABLES = {
    service.APP_USERS: [
        (1, "bot", "Bot", at("2023-01-30T23:59:59")),
        (2, "ana", "Ana", at("2023-01-31")),
        (3, "leo", LEO, at("2023-11-01T23:59:59")),
        (4, "eva", "", at("2023-11-02")),
        (5, "ana", "Idle", at("2024-01-29")),
    ],
    service.CHATS: [
        (1, "group", "Sala", JAN_1),
        (2, "dm", None, JAN_1),
        (3, "group", None, JAN_15),
    ],
    service.CHAT_MEMBERS: [
        (1, 2, "admin", JAN_1),
        (1, 3, "member", JAN_2),
        (1, 4, "member", JAN_2),
        (2, 2, "member", JAN_1),
        (2, 4, "member", JAN_1),
        (3, 5, "member", JAN_15),
    ],
    service.MESSAGES: [
        (1, 1, 2, "a" * 50, at("2023-12-31T23:59"), None, None),
        *[(2, 1, 3, "b" * 51, JAN_1, None, 1)] * 2,
        (3, 1, None, "", LATE_JAN_23, JAN_24, None),
        (4, 2, 2, HEART, JAN_24, None, 3),
        (5, 2, 3, "c" * 51, JAN_31, None, 4),
        (6, 9, 9, "d" * 501, FEB_1, None, 99),
        (7, 2, 2, "hola", JAN_31, None, None),
    ],
    service.REACTIONS: [
        (1, 4, UP, at("2023-12-31T23:59:30")),
        *[(2, 2, UP, JAN_1)] * 2,
        (2, 4, UP, JAN_24),
        (2, 4, HEART, JAN_24),
        (99, 3, f"{UP} ", JAN_24),
    ],
    service.BOOKINGS: [
        (1, 1, 3, 2, "room", None, "CONFIRMED", JAN_1),
        (2, 1, 2, 1, None, None, "PENDING", at("2023-12-31T23:59:59")),
        (3, 2, 9, 4, "room", None, "pending", JAN_24),
        (4, 2, 2, 4, "tour", None, "", JAN_24),
    ],
    service.BOOKING_EVENTS: [
        (1, 1, "created", JAN_1),
        (2, 1, "created", None),
        (3, 2, "confirmed", JAN_2),
        (4, 2, "", JAN_2),
    ],
    service.USER_ACTIONS: [
        *[action(1, 2, "open_chat", chat_id=2, message_id=4)] * 2,
        action(2, 9, "open_chat"),
        action(3, 3, "open_chat", FEB_1, chat_id=2, message_id=5),
        action(4, None, "login", props={"handle": "ana"}),
        action(5, None, "login", props={"handle": "Ana"}),
        action(6, 2, "search", props={"query": "ANA"}),
        action(7, 5, "search", props={"query": "ana"}),
        action(8, 2, "search", props={"query": " "}),
        action(9, 2, "identify", FEB_1, props={"plan": "pro", "theme": None}),
        action(10, 2, "identify", props={"plan": "free", "theme": "dark"}),
    ],
    service.SOCKET_EVENTS: [
        (1, 1, 2, 2, "connected", JAN_24, None),
        (2, 1, 2, 2, "disconnected", JAN_31, None),
        (3, 2, 2, 0, "connected", JAN_31, None),
        (4, 3, 2, 3, "connected", at("2024-01-31T00:00:01"), None),
        (5, 4, 9, 2, "connected", JAN_31, None),
    ],
    service.METRIC_SAMPLES: [
        *counter("api", 60, method="GET", handler="/chats", status="2xx"),
        *counter("api", 30, method="GET", endpoint="/chats", status_code="500"),
        *counter("metabase", 120, path="/", code="503"),
        *counter("api", 60, "http_request_duration_seconds_bucket", le="1"),
        *counter("api", 120, "http_request_duration_seconds_bucket", le="3"),
        *counter("api", 120, "http_request_duration_seconds_bucket", le="+Inf"),
    ],
}

EXPECTED = {
    "overview_totals": [(5, 3, 7, 5, 3, 2.33)],
    "quality_cards": [(1, 14.29, 1, 2, 1, 1, 1)],
    "daily_messages_and_reactions": [
        (day("2024-01-01"), 1, 1, 3),
        (day("2024-01-23"), 1, 0, 0),
        (day("2024-01-24"), 1, 0, 0),
        (day("2024-01-31"), 2, 0, 0),
        (day("2024-02-01"), 1, 0, 0),
    ],
    "messages_per_hour": [(0, 3), (10, 1)],
    "weekday_activity": [
        (1, "Monday   ", 1, 1.5),
        (2, "Tuesday  ", 1, 1.5),
        (3, "Wednesday", 3, 1.5),
        (4, "Thursday ", 1, 1.5),
    ],
    "weekly_comparison": [
        (day("2023-12-25"), 1, 1, 1),
        (day("2024-01-01"), 1, 1, 1),
        (day("2024-01-22"), 2, 2, 1),
        (day("2024-01-29"), 3, 0, 0),
    ],
    "period_change": [
        ("chats", day("2024-01-01"), 2, None, None, None),
        ("chats", day("2024-01-08"), 0, 2, -2, -100.0),
        ("chats", day("2024-01-15"), 1, 0, 1, None),
    ],
    "user_growth": [(day("2023-11-02"), 1, 1), (day("2024-01-29"), 1, 2)],
    "new_users_per_month": [("2023-01", 1), ("2023-11", 2), ("2024-01", 1)],
    "signup_retention": [
        *((day("2023-01-30"), week, 2, 1, 50.0) for week in (47, 48, 51, 52)),
        (day("2023-10-30"), 8, 2, 1, 50.0),
        (day("2023-10-30"), 9, 2, 1, 50.0),
        (day("2023-10-30"), 12, 2, 2, 100.0),
        (day("2023-10-30"), 13, 2, 1, 50.0),
    ],
    "top_users": [
        (1, "bot", "Bot", 0, 0, 0),
        (2, "ana", "Ana", 3, 2, 1),
        (3, "leo", LEO, 2, 2, 1),
        (4, "eva", "", 0, 0, 2),
        (5, "ana", "Idle", 0, 0, 0),
    ],
    "user_message_buckets": [("0 mensajes", 1, 3), ("1-10 mensajes", 2, 2)],
    "engagement_score": [
        (2, "ana", "Ana", 3, 2, 1, 1, 10.5),
        (3, "leo", LEO, 2, 2, 1, 1, 9.5),
        (4, "eva", "", 0, 0, 2, 0, 1.0),
    ],
    "top_chats": [
        (1, "group", "Sala", 3, 2, 2, LATE_JAN_23),
        (2, "dm", None, 3, 2, 0, JAN_31),
        (3, "group", None, 0, 0, 0, None),
    ],
    "recently_active_chats": [(2, None, "dm", 3, JAN_31, 2)],
    "chat_size_buckets": [("0 mensajes", 1, 1), ("1-50 mensajes", 2, 2)],
    "chat_participation": [
        (1, "Sala", "group", 3, 2, 3, 66.67, 1.0),
        (2, None, "dm", 2, 2, 3, 100.0, 1.5),
        (3, None, "group", 1, 0, 0, 0.0, 0.0),
    ],
    "chat_type_comparison": [
        ("dm", 1, 33.33, 3, 2, 3.0, 3, 3, 3.0, 1.5),
        ("group", 2, 66.67, 3, 4, 3.0, 3, 3, 1.5, 0.75),
    ],
    "message_stats": [(7, 94.14, 0, 501, 4, 3, 57.14, 1, 14.29, 2, 28.57, 0.57)],
    "message_length_buckets": [
        ("0 caracteres", 1, 1, 14.29),
        ("1-50 caracteres", 2, 3, 42.86),
        ("500+ caracteres", 6, 1, 14.29),
        ("51-100 caracteres", 3, 2, 28.57),
    ],
    "longest_messages": [
        (1, 1, "Sala", "ana", 50, "a" * 50),
        (2, 1, "Sala", "leo", 51, "b" * 51),
        (3, 1, "Sala", None, 0, ""),
        (4, 2, None, "ana", 2, HEART),
        (5, 2, None, "leo", 51, "c" * 51),
        (6, 9, None, None, 501, "d" * 100),
        (7, 2, None, "ana", 4, "hola"),
    ],
    "fastest_replies": [(2, 1, 1, "ana", "leo", 1.0), (4, 3, 1, None, "ana", 60.0)],
    "avg_reply_time": [(2, 30.5, 0.51)],
    "top_emojis": [(HEART, 1, 1, 1), (UP, 3, 2, 2), (f"{UP} ", 1, 1, 1)],
    "emoji_share_with_other": [
        (1, UP, 3, 60.0),
        (2, HEART, 1, 20.0),
        (3, f"{UP} ", 1, 20.0),
    ],
    "most_reacted_messages": [
        (1, 1, "Sala", "ana", "a" * 50, 1, 1, 1),
        (2, 1, "Sala", "leo", "b" * 51, 2, 3, 2),
    ],
    "reactions_per_day": [(day("2024-01-01"), 1, 1, 1), (day("2024-01-24"), 3, 2, 2)],
    "bookings_by_status": [
        ("CONFIRMED", 1, 33.33),
        ("PENDING", 1, 33.33),
        ("pending", 1, 33.33),
    ],
    "bookings_by_type": [(None, "Sin tipo", 1, 0, 1, 0), ("room", "room", 2, 1, 0, 0)],
    "bookings_per_day": [(day("2024-01-01"), 1, 1, 0), (day("2024-01-24"), 1, 0, 0)],
    "top_booking_users": [(2, "ana", "Ana", 1, 0, 1), (3, "leo", LEO, 1, 1, 0)],
    "booking_events_by_type": [("confirmed", 1, 1), ("created", 2, 1)],
    "message_activity_export": [
        *(("messages_by_hour", *group) for group in [(0, 4), (10, 1), (23, 2)]),
        *(
            ("messages_by_user", *group)
            for group in [(None, 1), (2, 3), (3, 2), (9, 1)]
        ),
    ],
    "lookup_requests": [
        (1, 2, 2, True, "dm", None, True, "ana", "Ana"),
        (2, None, 9, False, None, None, False, None, None),
        (3, 2, 3, True, "dm", None, True, "leo", LEO),
    ],
    "lookup_handles": [
        (4, "ana", True, 2, "Ana", at("2023-01-31")),
        (5, "Ana", False, None, None, None),
    ],
    "classify_subscriptions": [
        (1, 1, 2, 2, "member", True),
        (3, 2, 2, 0, "anonymous", True),
        (4, 3, 2, 3, "non_member", True),
        (5, 4, 9, 2, "rejected", False),
    ],
    "chat_display_names": [
        *((1, viewer_id, "Sala") for viewer_id in (2, 3, 4)),
        (2, 2, "Usuario desconocido"),
        (2, 4, "Ana"),
        (3, 5, "Grupo sin título"),
    ],
    "reaction_tally": [
        (1, UP, 1, True),
        (2, HEART, 1, True),
        (2, UP, 2, True),
        (99, f"{UP} ", 1, False),
    ],
    "search_users": [(6, "ANA", 2, 5), (7, "ana", 2, 3), (8, " ", 0, None)],
    "search_events": [
        (6, "User Search", 2, JAN_31, 3, 2),
        (7, "User Search", 5, JAN_31, 3, 2),
    ],
    "list_user_pages": [
        (user_id, handle, 1, 6 - user_id, 5, 1)
        for user_id, handle, *_ in TABLES[service.APP_USERS]
    ],
    "list_chat_pages": [
        (1, "group", "Sala", 1, 3, 3, 1),
        (2, "dm", None, 1, 2, 3, 1),
        (3, "group", None, 1, 1, 3, 1),
    ],
    "list_member_pages": [
        (1, 2, "admin", 1, 3, 3, 1),
        (1, 3, "member", 1, 2, 3, 1),
        (1, 4, "member", 1, 1, 3, 1),
        (2, 2, "member", 1, 2, 2, 1),
        (2, 4, "member", 1, 1, 2, 1),
        (3, 5, "member", 1, 1, 1, 1),
    ],
    "list_reaction_pages": [
        (1, 4, UP, 1, 1, 1, 1),
        (2, 2, UP, 1, 3, 3, 1),
        (2, 4, HEART, 1, 2, 3, 1),
        (2, 4, UP, 1, 1, 3, 1),
    ],
    "list_message_pages": [
        (1, 1, 3, 3, 1, 3, 1),
        (2, 1, 3, 7, 4, 3, 1),
        (3, 1, 0, None, None, 0, 0),
    ],
    "list_booking_pages": [(1, 4, 1, 4, 4, 1)],
    "list_booking_event_pages": [(1, 4, 1, 4, 4, 1)],
    "recent_messages": [
        (4, 2, 1, 2, HEART, JAN_24),
        (5, 2, 2, 3, "c" * 51, JAN_31),
        (7, 2, 3, 2, "hola", JAN_31),
    ],
    "messages_after_cursor": [(5, 2, 4, 1, 3, JAN_31), (7, 2, 4, 2, 2, JAN_31)],
    "requested_chat_connections": [
        (1, 2, JAN_31, 1),
        (2, None, JAN_31, 0),
        (3, 2, FEB_1, 2),
    ],
    "single_deliveries": [
        (4, 1, 2, 2, JAN_24),
        (5, 2, 2, 0, JAN_31),
        (6, 4, 9, 2, FEB_1),
        (7, 2, 2, 0, JAN_31),
    ],
    "live_delivery_counters": [(1, 3, 0), (2, 3, 3), (9, 1, 1)],
    "service_traffic": [
        ("errors", "", "", FIVE_PAST, 0.5),
        ("requests", "", "", FIVE_PAST, 1.5),
        ("routes", "GET", "/chats", FIVE_PAST, 1.5),
    ],
    "rate_panels": [
        ("chat_requests", "", FIVE_PAST, 1.5),
        ("chat_requests_by_route", "/chats", FIVE_PAST, 1.5),
        ("requests", "", FIVE_PAST, 3.5),
        ("requests_by_status", "", FIVE_PAST, 2.0),
        ("requests_by_status", "2xx", FIVE_PAST, 1.0),
        ("requests_by_status", "500", FIVE_PAST, 0.5),
        ("server_errors", "", FIVE_PAST, 0.5),
    ],
    "gauge_panels": [("requests_served", "", FIVE_PAST, 4050.0)],
    "latency_panels": [("request_latency", "", FIVE_PAST, 1.0, 2.8, 2.96)],
}

# For these queries, EXPECTED only covers the rows that match the filter.
RESULT_FILTERS = {
    "period_change": "measure = 'chats'",
    "recent_messages": "chat_id = 2",
    **dict.fromkeys(
        ("service_traffic", "rate_panels", "gauge_panels", "latency_panels"),
        f"t = timestamp '{FIVE_PAST}'",
    ),
}


@pytest.fixture(scope="module")
def snapshot(spark, tmp_path_factory):
    return Snapshot(spark, write_snapshot(tmp_path_factory.mktemp("by-hand"), TABLES))


@pytest.fixture(scope="module")
def results(snapshot):
    def run_query(name):
        result_df = QUERIES[name](snapshot.spark, snapshot.folder)
        return collect_rows(result_df.where(RESULT_FILTERS.get(name, "true")))

    with ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(run_query, name) for name in EXPECTED}


@pytest.mark.parametrize("name", EXPECTED)
def test_query_returns_expected_rows(results, name):
    assert results[name].result() == EXPECTED[name]


@pytest.mark.parametrize(
    ("ranking", "limit", "key", "expected"),
    [
        (users.top_users, 3, "user_id", [1, 2, 3]),
        (chats.top_chats, 1, "chat_id", [1]),
        (messages.longest_messages, 2, "message_id", [2, 6]),
        (reactions.top_emojis, 2, "emoji", [HEART, UP]),
        (bookings.top_booking_users, 1, "user_id", [2]),
        (listings.recent_messages, 1, "message_id", [3, 6, 7]),
    ],
)
def test_rankings_break_ties_at_limit(snapshot, ranking, limit, key, expected):
    assert collect_rows(ranking(snapshot.star(), limit=limit), key) == [
        (value,) for value in expected
    ]


def test_page_size_is_configurable_and_validated(snapshot):
    pages_df = listings.page_envelopes(
        snapshot.star(), listings.MESSAGE_LIST, page_size=2
    )
    assert collect_rows(pages_df.where("chat_id = 2")) == [
        (2, 1, 2, 7, 5, 3, 2),
        (2, 2, 1, 4, 4, 3, 2),
    ]
    for size in (0, 251):
        with pytest.raises(ValueError, match="between 1 and 250"):
            listings.paged_items(snapshot.star(), listings.USER_LIST, page_size=size)


def test_service_traffic_supports_custom_service_and_label_names(snapshot):
    samples_df = snapshot.read(service.METRIC_SAMPLES)
    traffic_df = service_traffic(
        samples_df, service="metabase", route_label="path", status_label="code"
    )
    assert collect_rows(
        traffic_df.where(col("t") == FIVE_PAST), "panel", "route", "rate"
    ) == [
        ("errors", "", 2.0),
        ("requests", "", 2.0),
        ("routes", "/", 2.0),
    ]


def test_properties_are_written_as_maps_and_rerun_overwrites_outputs(
    snapshot, warehouse, empty_folder, monkeypatch
):
    def run_jobs(folder):
        jobs = (
            "product_event_feed",
            "search_events",
            "user_properties",
            "message_activity_export",
        )
        for name in jobs:
            QUERIES[name](snapshot.spark, folder)

    def read_properties(table, condition="true"):
        return [
            row.properties for row in warehouse.read(table).where(condition).collect()
        ]

    def count_report_rows():
        folders = (
            f"{warehouse.location}/messages_by_{dimension}"
            for dimension in ("hour", "user")
        )
        return [snapshot.spark.read.parquet(folder).count() for folder in folders]

    monkeypatch.setattr(Warehouse, "scratch", lambda _: warehouse)
    run_jobs(snapshot.folder)
    assert read_properties(
        PRODUCT_EVENTS, "event = 'Message Sent' AND user_id = 9"
    ) == [{"chat_id": "9", "has_reply": "true", "message_length": "501"}]
    assert (
        read_properties(SEARCH_EVENTS)
        == [{"query_length": "3", "results_count": "2"}] * 2
    )
    assert read_properties(USER_PROFILES) == [{"plan": "pro", "theme": "dark"}]
    assert count_report_rows() == [3, 4]

    run_jobs(empty_folder)
    assert not any(map(read_properties, (PRODUCT_EVENTS, SEARCH_EVENTS, USER_PROFILES)))
    assert count_report_rows() == [0, 0]
