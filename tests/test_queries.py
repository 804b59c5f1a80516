"""Test each named query against its reference SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tertulia.catalog import discover_queries
from tertulia.sources.warehouse import Warehouse
from tests.helpers import assert_matches_sql, expected_sql

QUERIES = discover_queries()
QUERIES_WITH_SQL = [name for name, query in QUERIES.items() if expected_sql(query)]


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def comparisons(spark, request):
    """Run the selected queries on a snapshot concurrently, as one query leaves most cores idle."""
    folder = request.getfixturevalue(f"{request.param}_folder")
    selected_tests = {item.name for item in request.session.items}

    def compare(query):
        assert_matches_sql(query(spark, folder), expected_sql(query), folder)

    pool = ThreadPoolExecutor(4)
    yield {
        name: pool.submit(compare, QUERIES[name])
        for name in QUERIES_WITH_SQL
        if f"test_query_matches_its_sql[{request.param}-{name}]" in selected_tests
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_its_sql(comparisons, name):
    comparisons[name].result()


@pytest.mark.parametrize("name", ["delete_cascade"])
def test_query_matches_sql_when_modifying_materialized_tables(
    spark, awkward_folder, monkeypatch, name
):
    original_scratch = Warehouse.scratch

    def create_materialized_warehouse(session, starts_as):
        warehouse = original_scratch(session, starts_as)
        warehouse.create(*starts_as)
        return warehouse

    monkeypatch.setattr(Warehouse, "scratch", create_materialized_warehouse)
    query = QUERIES[name]
    assert_matches_sql(
        query(spark, awkward_folder), expected_sql(query), awkward_folder
    )


def test_only_queries_with_dedicated_tests_lack_reference_sql():
    assert set(QUERIES) - set(QUERIES_WITH_SQL) == {
        "approx_active_users",
        "approx_reply_percentiles",
        "booking_intent_model",
        "refresh_dashboards",
    }
