"""Tests for physical query plans: column pruning, predicate pushdown and shuffles."""

import re
from datetime import timedelta
from unittest import mock

import pytest
from pyspark.sql import DataFrameWriter

from tertulia.catalog import discover_queries
from tertulia.clock import SNAPSHOT_TIME
from tertulia.model import service
from tertulia.plans import reloads
from tertulia.service import listings
from tertulia.sources.snapshot import Snapshot
from tests.helpers import frame, get_query_plan, collect_rows, write_snapshot

QUERIES = discover_queries()


@pytest.fixture
def plan(spark, sample_folder, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    return lambda name: get_query_plan(QUERIES[name](spark, sample_folder))


def lines(plan_text, prefix_pattern):
    return re.findall(rf"^{prefix_pattern}.*", plan_text, re.MULTILINE)


@pytest.mark.parametrize(
    "name",
    [
        "engagement_score",
        "top_chats",
        "overview_totals",
        "avg_reply_time",
        "period_change",
    ],
)
def test_aggregations_prune_body_column_and_do_not_force_broadcast(plan, name):
    plan_text = plan(name)
    assert "body" not in "".join(lines(plan_text, "ReadSchema"))
    assert "Broadcast" not in plan_text


@pytest.mark.parametrize(
    ("name", "pushed"),
    [
        ("messages_per_hour", "GreaterThanOrEqual(created_at"),
        ("user_growth", "GreaterThanOrEqual(created_at"),
        ("database_gauges", "In(metric"),
        ("rate_panels", "In(metric"),
        ("lookup_requests", "EqualTo(kind"),
        ("longest_messages", "In(id"),
    ],
)
def test_filters_are_pushed_down(plan, name, pushed):
    assert pushed in "".join(lines(plan(name), "PushedFilters"))


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [("normalize_timestamps", 0), ("extract_booking_details", 1), ("counter_rates", 2)],
)
def test_number_of_shuffles(plan, name, shuffles):
    assert len(lines(plan(name), r"\(\d+\) Exchange")) == shuffles


def test_recent_messages_applies_partial_limit_before_single_shuffle(plan):
    plan_text = plan("recent_messages")
    assert ", 100, Partial" in plan_text
    assert len(lines(plan_text, r"\(\d+\) Exchange")) == 1


@pytest.fixture
def plans_of_writes(spark, sample_folder, monkeypatch):
    """Return a function that runs a query and captures the plans of its intermediate writes."""
    plans = []

    def capture_plan(write_method):
        def wrapper(writer, *args):
            plans.append(get_query_plan(writer._df))
            write_method(writer, *args)

        return wrapper

    for name in ("parquet", "save"):
        monkeypatch.setattr(
            DataFrameWriter, name, capture_plan(getattr(DataFrameWriter, name))
        )
    return lambda name: QUERIES[name](spark, sample_folder) and plans


def test_search_partially_aggregates_matches_before_shuffle(plans_of_writes):
    (search_plan,) = [
        plan for plan in plans_of_writes("search_users") if "arrays_zip" in plan
    ]
    shuffle_keys = re.findall(
        r"hashpartitioning\((.*), \d+\)", re.sub(r"#\w+", "", search_plan)
    )
    assert [keys.split(",")[0] for keys in shuffle_keys] == [
        "user_id",
        "user",
        "needle",
    ]
    assert "partial_count(1), partial_max(" in search_plan


def test_listing_bodies_are_parsed_once_and_never_shuffled(plans_of_writes):
    (parse_plan,) = [
        plan for plan in plans_of_writes("read_paged_listings") if "api_pages" in plan
    ]
    assert "Exchange" not in parse_plan


@pytest.fixture(scope="module")
def long_chat(spark, tmp_path_factory):
    """Return a snapshot of one synthetic chat with 20,000 messages, each appearing twice."""
    timestamps = {n: SNAPSHOT_TIME + timedelta(minutes=n) for n in range(1, 20_001)}
    messages = [(n, 1, 2, "hola", ts, None, None) for n, ts in timestamps.items()]
    folder = write_snapshot(
        tmp_path_factory.mktemp("long-chat"), {service.MESSAGES: messages * 2}
    )
    return Snapshot(spark, folder)


def test_cursor_pagination_sorts_only_start_of_backlog(spark, long_chat):
    cursors_df = frame(spark, "chat_id bigint, last_id bigint", [(1, 100)])
    with mock.patch.object(
        listings, "first_per_group", wraps=listings.first_per_group
    ) as sort_spy:
        batch_df = listings.messages_after_cursor(
            long_chat.star(), cursors_df, limit=1500
        )
    assert collect_rows(batch_df, "message_id", "item_no") == [
        (100 + n, n) for n in range(1, 1501)
    ]
    assert sort_spy.call_args.args[0].count() < 1700


def test_backfill_sorts_only_latest_messages(long_chat, warehouse):
    sources = long_chat.read(service.MESSAGES), long_chat.read(service.REACTIONS)
    with mock.patch.object(reloads, "with_page", wraps=reloads.with_page) as sort_spy:
        loaded_df = reloads.backfill_chat_pages(
            *sources, warehouse, chat_id=1, first_page=2, last_page=4, page_size=50
        )
    assert collect_rows(loaded_df, "message_id") == [
        (n,) for n in range(19_801, 19_951)
    ]
    assert sort_spy.call_args.args[0].count() < 300
