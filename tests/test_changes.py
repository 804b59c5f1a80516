"""Tests for table state after bulk changes. All users and messages are synthetic."""

import json
from pathlib import Path

import pytest

from tertulia.clock import EPOCH
from tertulia.model import service
from tertulia.model.star import (
    BRIDGE_CHAT_MEMBERS,
    DIM_CHATS,
    DIM_USERS,
    FACT_BOOKING_EVENTS,
    FACT_BOOKINGS,
    FACT_MESSAGES,
    FACT_REACTIONS,
    STAR_TABLES,
)
from tertulia.operators.ids import Origin
from tertulia.service.accounts import register_users
from tertulia.service.actions import REJECTED_REQUESTS
from tertulia.service.chats import create_chats
from tertulia.service.deletes import delete_cascade
from tertulia.service.exports import export_bookings_json
from tertulia.service.listings import BOOKING_LIST, USER_LIST, paged_items
from tertulia.service.messages import append_messages
from tertulia.service.reactions import apply_reaction_requests, toggle_reactions
from tertulia.sources.snapshot import Snapshot
from tests.helpers import at, frame, collect_rows, stopping_before, write_snapshot

TABLES = {
    service.APP_USERS: [(2, "ana", "Ana", EPOCH), (3, "leo", "Leo", EPOCH)],
    service.CHATS: [(1, "dm", None, EPOCH), (2, "group", "Equipo", EPOCH)],
    service.CHAT_MEMBERS: [
        (1, 2, "member", EPOCH),
        (1, 3, "member", EPOCH),
        (2, 2, "admin", EPOCH),
    ],
    service.MESSAGES: [
        (10, 1, 3, "hola", EPOCH, None, None),
        (11, 2, 2, "sala", EPOCH, None, None),
        (12, 1, 2, "vale", EPOCH, None, 11),
    ],
    service.REACTIONS: [
        (10, 2, "👍", EPOCH),
        (10, 3, "👍", EPOCH),
        (11, 2, "👍", EPOCH),
    ],
    service.BOOKINGS: [
        (20, 1, 2, 11, "room", None, None, None),
        (21, 1, 3, 10, 'a "b"', at("2024-02-01T09:15:00.5"), "PENDING", EPOCH),
    ],
    service.BOOKING_EVENTS: [(31, 21, None, None), (30, 21, "created", EPOCH)],
}


def at_minute(minute):
    return at(f"2024-02-01T00:{minute:02}")


@pytest.fixture(scope="module")
def snapshot(spark, tmp_path_factory):
    return Snapshot(spark, write_snapshot(tmp_path_factory.mktemp("service"), TABLES))


@pytest.fixture
def tables(snapshot):
    return snapshot.scratch_warehouse(*STAR_TABLES)


@pytest.fixture
def actions(spark):
    def make_actions_df(*requests):
        rows = [
            {"action_id": n, "ts": at_minute(n), **row}
            for n, row in enumerate(requests, 1)
        ]
        return frame(spark, service.USER_ACTIONS, rows)

    return make_actions_df


def refused(tables):
    return collect_rows(tables.read(REJECTED_REQUESTS), "action_id", "reason")


def make_reaction_action(kind, message_id, user_id=2):
    return {
        "kind": kind,
        "message_id": message_id,
        "user_id": user_id,
        "props": {"emoji": "👍"},
    }


def reactions(tables):
    return collect_rows(
        tables.read(FACT_REACTIONS), "message_id", "user_id", "chat_id", "created_at"
    )


def test_register_users_deduplicates_handles_and_preserves_existing_users(
    actions, tables
):
    names = [("ana", "Other"), ("eva", None), ("eva", "Eva"), ("eva", "Later")]
    payloads = [{"handle": handle, "display_name": name} for handle, name in names]
    logins_df = actions(*({"kind": "login", "props": payload} for payload in payloads))
    for batch_id in ("first", "first", "again"):
        register_users(logins_df, tables, batch_id)
    users_df = tables.read(DIM_USERS)
    assert collect_rows(users_df, "display_name", "created_at") == [
        ("Ana", EPOCH),
        ("Eva", at_minute(3)),
        ("Leo", EPOCH),
    ]
    assert len(set(collect_rows(users_df, "user_id"))) == 3
    assert refused(tables) == [(2, "rejected")]


def test_inserts_resolve_id_collisions_and_are_idempotent(spark, actions, tables):
    requests_df = actions(
        {"kind": "login", "props": {"handle": "eva", "display_name": "Eva"}},
        {"kind": "create_chat", "members": [2], "props": {"type": "group"}},
        {"kind": "send_message", "user_id": 2, "chat_id": 1, "props": {"body": "hola"}},
    )
    jobs = {
        DIM_USERS: register_users,
        DIM_CHATS: create_chats,
        FACT_MESSAGES: append_messages,
    }
    for action_id, (table, job) in enumerate(jobs.items(), 1):
        colliding_row = {table.key[0]: action_id ^ Origin.REQUEST, "created_at": EPOCH}
        tables.insert_new(table, frame(spark, table, [colliding_row]))
        before = dict(collect_rows(tables.read(table), *table.key, "created_at"))
        for _ in range(2):
            job(requests_df, tables, "first")
        after = collect_rows(tables.read(table), *table.key, "created_at")
        assert len(after) == len(before) + 1
        assert [created_at for key, created_at in after if key not in before] == [
            at_minute(action_id)
        ]


def test_create_chats_recovers_from_partial_failure(actions, tables):
    requests_df = actions(
        {
            "kind": "create_chat",
            "members": [2, 3],
            "props": {"type": "group", "title": "Nuevo"},
        },
        {"kind": "create_chat", "members": [2, 2], "props": {"type": "dm"}},
    )
    with stopping_before(BRIDGE_CHAT_MEMBERS):
        create_chats(requests_df, tables, "first")
    create_chats(requests_df, tables, "first")
    chat_members_df = tables.read(DIM_CHATS).join(
        tables.read(BRIDGE_CHAT_MEMBERS), "chat_id"
    )
    assert collect_rows(
        chat_members_df.where("chat_id > 2"), "title", "user_id", "role", "joined_at"
    ) == [
        ("Nuevo", 2, "member", at_minute(1)),
        ("Nuevo", 3, "member", at_minute(1)),
    ]
    assert refused(tables) == [(2, "repeated_member")]


def test_accepted_messages_are_appended_once(actions, tables):
    send_action = {"kind": "send_message", "user_id": 3, "props": {"body": "adiós"}}
    requests_df = actions(
        {**send_action, "chat_id": 2, "message_id": 10}, {**send_action, "chat_id": 99}
    )
    for _ in range(2):
        append_messages(requests_df, tables, "first")
    messages_df = tables.read(FACT_MESSAGES)
    columns = ("chat_id", "sender_id", "message_length", "created_at", "reply_to_id")
    assert messages_df.count() == 4
    assert collect_rows(messages_df.where("body = 'adiós'"), *columns) == [
        (2, 3, 5, at_minute(1), 10)
    ]
    assert refused(tables) == [(2, "unknown_chat")]


def test_reactions_reflect_latest_effective_request(actions, tables):
    add, remove = "add_reaction", "remove_reaction"
    requests_df = actions(
        make_reaction_action(remove, 10),
        make_reaction_action(add, 10),
        make_reaction_action(add, 10),
        make_reaction_action(remove, 11),
        make_reaction_action(add, 12, 99),
    )
    for _ in range(2):
        apply_reaction_requests(requests_df, tables, "first")
        assert reactions(tables) == [(10, 2, 1, at_minute(2)), (10, 3, 1, EPOCH)]
    assert refused(tables) == [(3, "duplicate"), (5, "unknown_user")]


def test_toggle_reactions_is_idempotent_per_batch(actions, tables):
    requests_df = actions(
        *(
            make_reaction_action("toggle_reaction", message_id)
            for message_id in (10, 10, 11, 12)
        )
    )
    for _ in range(2):
        toggle_reactions(requests_df, tables, "first")
        assert reactions(tables) == [
            (10, 2, 1, at_minute(2)),
            (10, 3, 1, EPOCH),
            (12, 2, 1, at_minute(4)),
        ]


def test_delete_cascade_recovers_from_partial_failure_and_is_idempotent(
    actions, tables
):
    requests_df = actions(
        {"kind": "delete_user", "user_id": 3},
        {"kind": "delete_chat", "chat_id": 2},
        {"kind": "delete_message", "message_id": 99},
    )
    with stopping_before(FACT_BOOKING_EVENTS):
        delete_cascade(requests_df, tables, "first")
    delete_cascade(requests_df, tables, "first")

    assert collect_rows(tables.read(BRIDGE_CHAT_MEMBERS), "chat_id", "user_id") == [
        (1, 2)
    ]
    assert collect_rows(
        tables.read(FACT_MESSAGES), "message_id", "sender_id", "reply_to_id"
    ) == [
        (10, None, None),
        (12, 2, None),
    ]
    assert reactions(tables) == [(10, 2, 1, EPOCH)]
    assert collect_rows(tables.read(FACT_BOOKINGS), "booking_id", "message_id") == [
        (20, None)
    ]
    assert collect_rows(tables.read(FACT_BOOKING_EVENTS)) == []
    assert refused(tables) == [(3, "not_found")]
    assert set(
        collect_rows(delete_cascade(requests_df, tables, "again"), "deleted", "nulled")
    ) == {(0, 0)}


def test_bookings_json_export_round_trips(snapshot, tmp_path):
    export_bookings_json(snapshot.star(), str(tmp_path))
    file_contents = [
        file.read_text() for file in Path(tmp_path, "bookings").glob("part-*")
    ]
    records = {
        record["id"]: record
        for record in map(json.loads, "".join(file_contents).splitlines())
    }
    assert (records[20]["status"], records[20]["events"]) == (None, [])
    assert records[21]["booking_type"] == 'a "b"'
    assert records[21]["booking_date"] == "2024-02-01T09:15:00.500000"
    assert records[21]["events"] == [
        {"id": 30, "event_type": "created", "created_at": "1970-01-01T00:00:00"},
        {"id": 31, "event_type": None, "created_at": None},
    ]


@pytest.mark.parametrize(
    ("listing", "size"), [(USER_LIST, 0), (USER_LIST, 251), (BOOKING_LIST, 1001)]
)
def test_rejects_out_of_range_page_size(snapshot, listing, size):
    with pytest.raises(ValueError, match="page size"):
        paged_items(snapshot.star(), listing, page_size=size)


def test_page_size_is_configurable(snapshot):
    paged_df = paged_items(snapshot.star(), USER_LIST, page_size=1)
    assert collect_rows(paged_df) == [(2, 2, 1, 2, 2), (3, 1, 1, 2, 2)]
