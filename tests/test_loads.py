"""Tests for load outputs, including interrupted and repeated runs. Chat content is synthetic."""

import json
from datetime import date

import pytest

from tertulia.clock import EPOCH, LOAD_TIME
from tertulia.model import service
from tertulia.model.entities import MESSAGES, REACTIONS
from tertulia.model.service import API_PAGES
from tertulia.model.star import (
    DIM_USERS,
    FACT_MESSAGES,
    FACT_REACTIONS,
    STAR_TABLES,
)
from tertulia.plans.audits import FLAGGED_ITEMS, validation_report
from tertulia.plans.cleaning import REJECTED_ITEMS, read_rejected_items
from tertulia.plans.full import FAILED_FETCHES, full_load, quarantine_rejected_items
from tertulia.plans.integrity import FOREIGN_KEY_VIOLATIONS, check_foreign_keys
from tertulia.plans.listings import (
    listed_table,
    reached_table,
    read_child_listings,
    read_paged_listings,
)
from tertulia.plans.plain import REJECTED_LISTINGS, basic_load, replace_messages_strict
from tertulia.plans.reconcile import MISMATCHES, reconcile
from tertulia.plans.reloads import backfill_chat_pages, reload_chats
from tertulia.plans.watermarks import WATERMARKS, resolve_cutoffs
from tertulia.sources.snapshot import Snapshot
from tertulia.sources.star import Star
from tertulia.sources.warehouse import Warehouse
from tests.helpers import at, frame, page, collect_rows, stopping_before, write_snapshot

JAN_1 = "2024-01-01"
FEB_1 = "2024-02-01"
FEB_2 = "2024-02-02"


def message(message_id, **fields):
    defaults = {"chat_id": 1, "sender_id": 2, "body": "hola", "created_at": FEB_1}
    return {"id": message_id, **defaults, **fields}


def stored_message(message_id, **fields):
    return message(message_id, **{"body": "old", "created_at": at(JAN_1), **fields})


def store_messages(warehouse, *rows):
    source_df = frame(warehouse.spark, service.MESSAGES, rows)
    warehouse.overwrite(FACT_MESSAGES, MESSAGES.to_star(source_df))


@pytest.fixture
def pages(spark):
    booking = {"chat_id": 1, "user_id": 2, "status": "PENDING", "created_at": FEB_1}
    reaction = {"user_id": 2, "emoji": " 👍", "created_at": FEB_2}
    rows = [
        page(
            1, "users", [{"id": 2, "handle": "\tana ", "created_at": FEB_1}, {"id": 0}]
        ),
        page(2, "chats", [{"id": 1, "created_at": JAN_1}]),
        page(
            3,
            "members",
            [{"chat_id": 1, "user_id": 2}, {"chat_id": 1, "user_id": 9}],
            chat_id=1,
        ),
        page(4, "messages", None, status=502, chat_id=1),
        page(5, "messages", [message(10), message(11, chat_id=9)], chat_id=1),
        page(
            6,
            "reactions",
            [{"message_id": n, **reaction} for n in (10, 11)],
            message_id=10,
        ),
        page(7, "bookings", [{"id": 20, "message_id": 10, **booking}]),
        page(
            8, "booking_events", [{"id": 30, "booking_id": 20, "event_type": "created"}]
        ),
    ]
    return frame(spark, API_PAGES, rows)


def test_full_load_is_idempotent_after_interruption(pages, warehouse):
    with stopping_before(REJECTED_ITEMS):
        full_load(pages, warehouse, LOAD_TIME)
    first_run_rows = [collect_rows(warehouse.read(table)) for table in STAR_TABLES]
    summary_df = full_load(pages, warehouse, LOAD_TIME)

    assert [
        collect_rows(warehouse.read(table)) for table in STAR_TABLES
    ] == first_run_rows
    assert {stored_count for (stored_count,) in collect_rows(summary_df, "stored")} == {
        1
    }
    assert warehouse.exists(WATERMARKS)
    assert collect_rows(warehouse.read(DIM_USERS)) == [(2, "ana", "", at(FEB_1))]
    assert collect_rows(warehouse.read(FACT_REACTIONS), "emoji", "chat_id") == [
        ("👍", 1)
    ]
    assert collect_rows(warehouse.read(FAILED_FETCHES), "fetch_id", "http_status") == [
        (4, 502)
    ]
    assert collect_rows(
        warehouse.read(REJECTED_ITEMS), "fetch_id", "item_no", "reason"
    ) == [
        (1, 2, "missing_id"),
        (3, 2, "unknown_user_id"),
        (5, 2, "unknown_chat_id"),
        (6, 2, "unknown_message_id"),
    ]


@pytest.mark.parametrize(
    ("since", "cutoff"),
    [
        (None, EPOCH),
        ("last week", EPOCH),
        ("watermark:auto", EPOCH),
        ("2024-01-31T02:00:00+02:00", at("2024-01-31")),
    ],
)
def test_resolve_cutoffs(warehouse, since, cutoff):
    assert resolve_cutoffs(warehouse, ["users"], since) == {"users": cutoff}


def test_strict_load_rejects_entire_listing_and_overwrites_sender(spark, warehouse):
    store_messages(warehouse, stored_message(1))
    rows = [
        page(1, "messages", [message(1, sender_id=3)]),
        page(2, "messages", [message(2)], listing_id=7),
        page(
            3,
            "messages",
            [message(3, edited_at=""), message(4, body=None)],
            listing_id=7,
        ),
    ]
    replace_messages_strict(frame(spark, API_PAGES, rows), warehouse)
    assert collect_rows(warehouse.read(FACT_MESSAGES), "message_id", "sender_id") == [
        (1, 3)
    ]
    assert collect_rows(warehouse.read(REJECTED_LISTINGS).drop("item")) == [
        (7, 3, 1, "unreadable_edited_at")
    ]


def test_backfill_and_reload_preserve_unrelated_rows(spark, warehouse):
    chat_ids = {1: 1, 2: 1, 3: 1, 4: 2, 5: 3}
    store_messages(
        warehouse, *(stored_message(n, chat_id=chat) for n, chat in chat_ids.items())
    )
    updates = [
        stored_message(n, chat_id=chat, body="new") for n, chat in chat_ids.items()
    ]
    reactions = [(n, 2, emoji, at(FEB_1)) for n in chat_ids for emoji in ("👍", "👍 ")]
    sources = frame(spark, service.MESSAGES, updates * 2), frame(
        spark, service.REACTIONS, reactions
    )

    backfill_chat_pages(
        *sources, warehouse, chat_id=1, first_page=2, last_page=9, page_size=2
    )
    reload_chats(*sources, warehouse, frame(spark, "chat_id bigint", [(2,)]))

    bodies = dict(collect_rows(warehouse.read(FACT_MESSAGES), "message_id", "body"))
    assert bodies == {1: "new", 2: "old", 3: "old", 4: "new", 5: "old"}
    assert collect_rows(warehouse.read(FACT_REACTIONS), "message_id", "chat_id") == [
        (1, 1),
        (4, 2),
    ]
    with pytest.raises(ValueError, match="no range"):
        backfill_chat_pages(*sources, warehouse, chat_id=1, first_page=3, last_page=2)


def test_basic_load_overwrites_all_columns_and_foreign_key_check_reports_orphan(
    spark, tmp_path, warehouse
):
    store_messages(warehouse, stored_message(1, chat_id=5, sender_id=None))
    tables = {
        service.CHATS: [(1, "dm", None, EPOCH)],
        service.MESSAGES: [stored_message(1)] * 2,
    }
    star = Snapshot(spark, write_snapshot(tmp_path / "source", tables)).star()
    basic_load(star, warehouse)
    assert collect_rows(warehouse.read(FACT_MESSAGES), "chat_id", "sender_id") == [
        (1, 2)
    ]

    check_foreign_keys(star, warehouse)
    assert collect_rows(warehouse.read(FOREIGN_KEY_VIOLATIONS)) == [
        ("messages.sender_id", '{"message_id":1}', 2)
    ]


def test_items_from_listing_with_missing_page_are_flagged(spark, warehouse):
    rows = [
        page(1, "messages", [message(1)], listing_id=1, total_pages=3),
        page(2, "messages", [message(3)], listing_id=1, total_pages=3, page=3),
        page(3, "messages", None, listing_id=2),
        page(4, "messages", [message(4)], listing_id=2),
        page(5, "messages", [message(5)], listing_id=2),
    ]
    read_paged_listings(frame(spark, API_PAGES, rows), warehouse)
    messages_df = warehouse.read(listed_table(MESSAGES))
    assert collect_rows(messages_df, "id", "created_at", "listing_complete") == [
        (1, at(FEB_1), False),
        (4, at(FEB_1), True),
    ]


def test_json_body_with_trailing_data_counts_as_failed_fetch(spark, warehouse):
    # The JSON body is intentionally malformed.
    malformed_page = page(1, "users", None, body='{"items":[{"id":5}]},"total_pages":3')
    listings_df = read_paged_listings(
        frame(spark, API_PAGES, [malformed_page]), warehouse
    )
    assert collect_rows(listings_df) == [(1, "users", 0, 0, False, 1)]


def test_child_listing_messages_include_parent_chat_id(pages, warehouse):
    read_child_listings(pages, warehouse)
    messages_df = warehouse.read(reached_table(MESSAGES))
    assert collect_rows(messages_df, "id", "chat_id", "listed_chat_id") == [
        (10, 1, 1),
        (11, 9, 1),
    ]


def test_validation_report_writes_flagged_items(pages, warehouse):
    validation_report(pages, warehouse)
    assert collect_rows(warehouse.read(FLAGGED_ITEMS)) == [
        (1, 2, "users", "rejected", "id"),
        (2, 1, "chats", "warned", "type"),
    ]


def test_quarantine_matches_full_load_rejections_without_loading_tables(
    pages, warehouse
):
    quarantine_rejected_items(pages, warehouse)
    assert collect_rows(read_rejected_items(warehouse)) == [
        (1, 2, "users", "invalid", "id", None),
        (3, 2, "members", "orphan", "user_id", 9),
        (5, 2, "messages", "orphan", "chat_id", 9),
        (6, 2, "reactions", "orphan", "message_id", 11),
    ]
    assert not any(map(warehouse.exists, STAR_TABLES))


def test_reconcile_reports_each_mismatched_key(spark, warehouse, tmp_path):
    store_messages(warehouse, *map(stored_message, (1, 2, 3)))
    unchanged = {"body": "old", "created_at": "2024-01-01T02:00:00+02:00"}
    items = [
        message(1),
        message(1, **unchanged),
        message(2, sender_id=None, **unchanged),
        message(4),
    ]
    pages_df = frame(spark, API_PAGES, [page(1, "messages", [*items, message(0)])])
    stored_star = Star(Warehouse(spark, warehouse.location, read_only=True).read)
    output_warehouse = Warehouse(spark, str(tmp_path / "findings"))

    counts = collect_rows(reconcile(pages_df, stored_star, output_warehouse))
    assert len(counts) == 7
    assert [row for row in counts if any(row[1:])] == [("messages", 1, 1, 1, 1)]
    assert collect_rows(output_warehouse.read(MISMATCHES).drop("entity")) == [
        ('{"message_id":2}', "differing", ["sender_id"]),
        ('{"message_id":3}', "only_stored", None),
        ('{"message_id":4}', "only_source", None),
    ]
