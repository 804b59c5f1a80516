"""Helpers for building small test inputs and comparing results."""

import importlib
import io
import json
import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager, redirect_stdout
from datetime import UTC, datetime
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession

from tertulia.catalog import Query
from tertulia.clock import LOAD_TIME, parse_utc
from tertulia.model import service
from tertulia.model.table import Table
from tertulia.sources.warehouse import Warehouse

SNAPSHOT_TABLES = [
    table for table in vars(service).values() if isinstance(table, Table)
]

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "smallint": pa.int16(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<bigint>": pa.list_(pa.int64()),
    "map<string, string>": pa.map_(pa.string(), pa.string()),
}

at = parse_utc


class Stopped(Exception):
    """Raised to simulate the process being killed."""


@contextmanager
def stopping_before(table: Table) -> Iterator[None]:
    """Inject a crash just before ``table`` is written and assert that the block fails with it."""
    original_writable = Warehouse._writable

    def crash_or_delegate(warehouse: Warehouse, target: Table) -> object:
        if target.name == table.name:
            raise Stopped("stopped for the test")
        return original_writable(warehouse, target)

    with (
        mock.patch.object(Warehouse, "_writable", crash_or_delegate),
        pytest.raises((Stopped, StreamingQueryException), match="stopped for the test"),
    ):
        yield


def make_arrow_table(
    columns: Mapping[str, str], rows: Iterable[dict | tuple]
) -> pa.Table:
    """Build an Arrow table from tuples in column order, or dicts whose missing keys become null."""
    schema = pa.schema({name: _ARROW_TYPES[dtype] for name, dtype in columns.items()})
    records = [
        row if isinstance(row, dict) else dict(zip(columns, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def frame(
    spark: SparkSession, schema: Table | str, rows: Iterable[dict | tuple]
) -> DataFrame:
    """Create a DataFrame with a table's schema or a simple DDL schema such as ``"id bigint"``."""
    columns = (
        schema.columns
        if isinstance(schema, Table)
        else dict(map(str.split, schema.split(",")))
    )
    return spark.createDataFrame(make_arrow_table(columns, rows))


def write_snapshot(folder: Path, tables: Mapping[Table, Iterable[dict | tuple]]) -> str:
    """Write ``tables`` as a Parquet snapshot, leaving all other snapshot tables empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for table in SNAPSHOT_TABLES:
        arrow_table = make_arrow_table(table.columns, tables.get(table, []))
        pq.write_table(arrow_table, folder / f"{table.name}.parquet")
    return str(folder)


def page(
    fetch_id: int, entity: str, items: Sequence | None, **overrides: object
) -> dict:
    """Build an ``api_pages`` row, by default the only page of its own listing."""
    envelope = {"items": items, "total_pages": overrides.pop("total_pages", 1)}
    return {
        "fetch_id": fetch_id,
        "listing_id": fetch_id,
        "entity": entity,
        "page": 1,
        "fetched_at": LOAD_TIME,
        "status": 200,
        "body": None if items is None else json.dumps(envelope),
        **overrides,
    }


def _plain(value: object) -> object:
    if isinstance(value, datetime):
        return value.astimezone(UTC) if value.tzinfo else value.replace(tzinfo=UTC)
    return value


def _sorted_rows(table: pa.Table) -> list[tuple]:
    def sort_key(row: tuple) -> list:
        floats_last = sorted(row, key=lambda value: isinstance(value, float))
        return [
            (value is not None, type(value).__name__, value) for value in floats_last
        ]

    columns = [map(_plain, column.to_pylist()) for column in table.columns]
    return sorted(zip(*columns, strict=True), key=sort_key)


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, nulls first, with timestamps in UTC."""
    return _sorted_rows((df.select(*columns) if columns else df).toArrow())


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def run_sql(sql: str, folder: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in SNAPSHOT_TABLES:
            connection.sql(
                f"CREATE VIEW {table.name} AS FROM '{folder}/{table.name}.parquet'"
            )
        return connection.sql(sql).to_arrow_table()


def expected_sql(query: Query) -> str | None:
    """Return a named query's reference SQL from the sibling ``expected_sql`` module, if any."""
    sql_module = importlib.import_module(
        query.__module__.replace(".queries", ".expected_sql")
    )
    return getattr(sql_module, query.__name__.upper(), None)


def _same(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return type(left) is type(right) and left == right


def assert_matches_sql(df: DataFrame, sql: str, folder: str) -> None:
    expected_table = run_sql(sql, folder)
    assert df.columns == expected_table.column_names
    actual_rows = collect_rows(df)
    expected_rows = _sorted_rows(expected_table)
    for actual, expected in zip(actual_rows, expected_rows, strict=False):
        assert all(map(_same, actual, expected)), f"got {actual}, expected {expected}"
    assert len(actual_rows) == len(expected_rows)
