import math
from datetime import date
from unittest import mock

import pytest

from tertulia.clock import REPORT_DAY
from tertulia.model.star import FACT_MESSAGES, FACT_REACTIONS, STAR_TABLES
from tertulia.reports import expected_sql, queries
from tertulia.reports.activity import messages_per_hour
from tertulia.reports.dashboards import DASHBOARDS, REPORTS, refresh_dashboards
from tertulia.reports.scope import Scope
from tertulia.runtime import written
from tertulia.sources.snapshot import Snapshot
from tertulia.sources.star import Star
from tests.helpers import (
    assert_matches_sql,
    frame,
    get_query_plan,
    collect_rows,
    run_sql,
)

parametrize_snapshots = pytest.mark.parametrize(
    "snapshot", ["sample", "awkward", "empty"]
)


@pytest.fixture(scope="module")
def stored_star(spark, awkward_folder):
    warehouse = Snapshot(spark, awkward_folder).scratch_warehouse(*STAR_TABLES)
    warehouse.create(*STAR_TABLES)
    return Star(warehouse.read)


@parametrize_snapshots
def test_active_user_estimates_are_within_tolerance(spark, request, snapshot):
    folder = request.getfixturevalue(f"{snapshot}_folder")
    exact_rows = run_sql(
        f"{expected_sql.EXACT_ACTIVE_USERS} ORDER BY 1", folder
    ).to_pylist()
    approx_rows = collect_rows(queries.approx_active_users(spark, folder))
    for (day, *estimates), expected in zip(approx_rows, exact_rows, strict=True):
        assert day == expected.pop("activity_day")
        assert estimates == pytest.approx(list(expected.values()), rel=0.05, abs=2)


@parametrize_snapshots
def test_reply_percentiles_are_within_rank_tolerance(spark, request, snapshot):
    folder = request.getfixturevalue(f"{snapshot}_folder")
    exact_rows = run_sql(
        f"{expected_sql.SORTED_REPLY_DELAYS} ORDER BY 1", folder
    ).to_pylist()
    approx_rows = collect_rows(queries.approx_reply_percentiles(spark, folder))
    for (chat_type, count, *estimates), expected in zip(
        approx_rows, exact_rows, strict=True
    ):
        delays = expected["minutes"]
        assert (chat_type, count) == (expected["chat_type"], len(delays))
        for quantile, estimate in zip((0.5, 0.95, 0.99), estimates, strict=True):
            min_rank = max(math.floor((quantile - 0.002) * count), 1)
            max_rank = min(math.ceil((quantile + 0.002) * count + 1), count)
            assert delays[min_rank - 1] <= estimate <= delays[max_rank - 1]


def test_refresh_writes_all_reports_matching_reference_sql(
    spark, awkward_folder, stored_star, warehouse
):
    manifest_df = refresh_dashboards(stored_star, warehouse, REPORT_DAY)
    expected = [
        (dashboard, report.__name__)
        for dashboard, reports in DASHBOARDS.items()
        for report in reports
    ]
    assert len(DASHBOARDS) == 11
    assert collect_rows(manifest_df, "dashboard", "report") == sorted(expected)
    row_counts = dict(collect_rows(manifest_df, "report", "row_count"))
    for name in (report.__name__ for report in REPORTS):
        report_df = spark.read.parquet(f"{warehouse.location}/{name}")
        assert_matches_sql(
            report_df, getattr(expected_sql, name.upper()), awkward_folder
        )
        assert row_counts[name] == report_df.count()


def test_refresh_computes_each_summary_once(stored_star, warehouse):
    with mock.patch("tertulia.sources.star.written", wraps=written) as write_spy:
        refresh_dashboards(stored_star, warehouse, REPORT_DAY)
    names = [
        call.args[1].rpartition("/")[2].partition("-")[0]
        for call in write_spy.call_args_list
    ]
    assert sorted(names) == [
        "chat_traffic",
        "reaction_counts",
        "reply_pairs",
        "user_activity",
    ]


@pytest.mark.parametrize(
    "name",
    [
        "chat_size_buckets",
        "chat_participation",
        "chat_type_comparison",
        "user_message_buckets",
    ],
)
def test_standalone_report_prunes_unused_summary_columns(spark, awkward_folder, name):
    assert "emoji" not in get_query_plan(getattr(queries, name)(spark, awkward_folder))


def test_lookback_window_prunes_date_partitions(stored_star):
    plan = get_query_plan(messages_per_hour(stored_star, REPORT_DAY))
    assert ">= 2024-01-24" in plan.split("PartitionFilters:")[1].splitlines()[0]


def test_scope_selects_same_rows_from_snapshot_and_warehouse(
    spark, awkward_folder, stored_star
):
    scope = Scope(
        first_day=date(2023, 12, 31),
        chats=frame(spark, "chat_id bigint", [(1,), (1,), (3,)]),
        users=frame(spark, "user_id bigint", [(2,)]),
    )
    snapshot_star = scope.apply(Snapshot(spark, awkward_folder).star())
    warehouse_star = scope.apply(stored_star)
    for table in STAR_TABLES:
        keys = collect_rows(snapshot_star.rows(table), *table.key)
        assert keys == collect_rows(warehouse_star.rows(table), *table.key)
        assert 0 < len(keys) < stored_star.rows(table).count()


def test_empty_scope_keeps_all_rows(stored_star):
    for table in (FACT_MESSAGES, FACT_REACTIONS):
        assert (
            Scope().apply(stored_star).rows(table).count()
            == stored_star.rows(table).count()
        )
