import shutil
from dataclasses import replace
from datetime import date
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from tertulia.model.table import IDS_PER_RUN, Table
from tertulia.sources.files import Files
from tertulia.sources.table_folder import TableFolder
from tertulia.sources.warehouse import IncompleteWriteError, Warehouse
from tests.helpers import Stopped, make_arrow_table, frame, collect_rows

COLUMNS = {"id": "bigint", "owner": "string", "text": "string", "day": "date"}
NOTES = Table("notes", COLUMNS, key=("id",), day="day", fixed=("owner",))
FLAT_NOTES = Table("flat_notes", COLUMNS, key=("id",), fixed=("owner",))
BUCKETED_NOTES = replace(NOTES, name="bucketed_notes", bucket_by="id")

MON = date(2024, 1, 1)
TUE = date(2024, 1, 2)
WED = date(2024, 1, 3)
STORED = [
    (1, "ana", "a", MON),
    (2, None, "b", TUE),
    (3, "eva", "c", TUE),
    (4, "eva", "d", None),
]
BATCH = [(1, "leo", None, WED), (2, "leo", "B", TUE), (5, "leo", "e", WED)]
MERGED = [(1, "ana", None, WED), (2, None, "B", TUE), *STORED[2:], (5, "leo", "e", WED)]

parametrize_layouts = pytest.mark.parametrize(
    "table", [NOTES, FLAT_NOTES], ids=lambda table: table.name
)


def list_parquet_files(warehouse, pattern):
    return set(Path(warehouse.location).glob(f"{pattern}/*.parquet"))


@parametrize_layouts
def test_upsert_preserves_immutable_columns_and_is_idempotent(spark, warehouse, table):
    warehouse.overwrite(table, frame(spark, table, STORED))
    for _ in range(2):
        warehouse.upsert(table, frame(spark, table, BATCH))
        assert collect_rows(warehouse.read(table)) == MERGED
    assert not list_parquet_files(warehouse, "_staging/**")


@parametrize_layouts
def test_first_write_also_persists_seed_rows(spark, tmp_path, table):
    seeded_warehouse = Warehouse(
        spark, str(tmp_path), {table: frame(spark, table, STORED)}
    )
    seeded_warehouse.upsert(table, frame(spark, table, BATCH))
    assert collect_rows(Warehouse(spark, str(tmp_path)).read(table)) == MERGED


@parametrize_layouts
def test_noop_upsert_leaves_files_unchanged(spark, warehouse, table):
    warehouse.overwrite(table, frame(spark, table, STORED))
    files_before = list_parquet_files(warehouse, "**")
    warehouse.upsert(table, table.empty(spark))
    warehouse.upsert(table, frame(spark, table, STORED))
    assert list_parquet_files(warehouse, "**") == files_before


@parametrize_layouts
def test_upsert_of_new_keys_only_appends_files(spark, warehouse, table):
    warehouse.overwrite(table, frame(spark, table, STORED))
    files_before = list_parquet_files(warehouse, "**")
    new_rows = [(5, "leo", "e", TUE), (6, "leo", "f", None)]
    warehouse.upsert(table, frame(spark, table, [STORED[1], *new_rows]))
    assert list_parquet_files(warehouse, "**") > files_before
    assert collect_rows(warehouse.read(table)) == STORED + new_rows


def test_upsert_inserts_new_keys_while_updating_another_partition(spark, warehouse):
    warehouse.overwrite(NOTES, frame(spark, NOTES, STORED))
    updated_row = (1, "ana", "A", MON)
    new_rows = [(5, "leo", "e", TUE), (6, "leo", "f", None)]
    warehouse.upsert(NOTES, frame(spark, NOTES, [updated_row, *new_rows]))
    assert collect_rows(warehouse.read(NOTES)) == [updated_row, *STORED[1:], *new_rows]


@pytest.mark.parametrize("table", [BUCKETED_NOTES, replace(BUCKETED_NOTES, day=None)])
def test_single_row_update_rewrites_only_affected_bucket(spark, warehouse, table):
    rows = [
        (block * IDS_PER_RUN + n, "ana", "a", MON)
        for block in (-1, 0, 1, 2)
        for n in (0, 1)
    ]
    warehouse.overwrite(table, frame(spark, table, rows))
    files_before = list_parquet_files(warehouse, "**")
    rows[4] = (IDS_PER_RUN, "ana", "edited", MON)
    warehouse.upsert(table, frame(spark, table, rows[4:5]))
    assert {
        file.parent.name for file in files_before ^ list_parquet_files(warehouse, "**")
    } == {"key_bucket=1"}
    assert collect_rows(warehouse.read(table)) == rows

    warehouse.delete_where(table, col("id") < 0)
    assert collect_rows(warehouse.read(table)) == rows[2:]


def test_upsert_moves_rows_between_partitions_without_rewriting_others(
    spark, warehouse
):
    warehouse.overwrite(NOTES, frame(spark, NOTES, STORED))
    tuesday_files = list_parquet_files(warehouse, f"notes/day={TUE}")
    warehouse.upsert(
        NOTES, frame(spark, NOTES, [(1, "ana", "a", WED), (4, "eva", "d", WED)])
    )
    assert list_parquet_files(warehouse, f"notes/day={TUE}") == tuesday_files
    duckdb_result = duckdb.sql(
        f"SELECT id, day FROM '{warehouse.location}/notes/*/*.parquet'"
    )
    assert sorted(duckdb_result.fetchall()) == [(1, WED), (2, TUE), (3, TUE), (4, WED)]


@parametrize_layouts
def test_write_interrupted_after_deleting_files_is_recovered(
    spark, warehouse, monkeypatch, table
):
    warehouse.overwrite(table, frame(spark, table, STORED))

    def delete_files_and_crash(*_):
        for file in list_parquet_files(
            warehouse, f"{table.name}/day={TUE}" if table.day else table.name
        ):
            file.unlink()
        raise Stopped

    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(TableFolder, "_apply", delete_files_and_crash)
        warehouse.upsert(table, frame(spark, table, BATCH))

    reader = Warehouse(spark, warehouse.location, read_only=True)
    with pytest.raises(IncompleteWriteError):
        reader.read(table)
    assert collect_rows(Warehouse(spark, warehouse.location).read(table)) == MERGED

    warehouse.delete_where(table, col("id") > 1)
    assert collect_rows(reader.read(table)) == MERGED[:1]


def test_failed_first_write_preserves_seed_rows(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path), {NOTES: frame(spark, NOTES, STORED)})
    with mock.patch.object(Files, "remove", side_effect=Stopped), pytest.raises(
        Stopped
    ):
        warehouse.upsert(NOTES, frame(spark, NOTES, BATCH))
    assert collect_rows(warehouse.read(NOTES)) == STORED
    with pytest.raises(IncompleteWriteError):
        Warehouse(spark, str(tmp_path), read_only=True).read(NOTES)
    warehouse.upsert(NOTES, frame(spark, NOTES, BATCH))
    assert collect_rows(warehouse.read(NOTES)) == MERGED


def test_upsert_merges_into_externally_written_table(spark, tmp_path):
    pq.write_to_dataset(
        make_arrow_table(COLUMNS, STORED), tmp_path / "notes", partition_cols=["day"]
    )
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.upsert(NOTES, frame(spark, NOTES, BATCH))
    assert collect_rows(warehouse.read(NOTES)) == MERGED


def test_insert_new_ignores_existing_keys_and_orphaned_temp_files(spark, warehouse):
    warehouse.overwrite(NOTES, frame(spark, NOTES, STORED))
    table_dir = Path(warehouse.location) / "notes"
    shutil.copytree(
        table_dir / f"day={MON}",
        table_dir / f"_temporary/0/task_1_0000_m_000000/day={WED}",
    )
    warehouse.insert_new(NOTES, frame(spark, NOTES, BATCH))
    assert collect_rows(warehouse.read(NOTES)) == [*STORED, BATCH[2]]


def test_create_preserves_existing_tables(spark, warehouse):
    warehouse.overwrite(NOTES, frame(spark, NOTES, STORED))
    warehouse.create(NOTES, FLAT_NOTES)
    assert collect_rows(warehouse.read(NOTES)) == STORED
    assert spark.read.parquet(f"{warehouse.location}/flat_notes").columns == list(
        COLUMNS
    )


def test_record_once_returns_rows_from_first_write(spark, warehouse):
    warehouse.record_once("decisions/one", frame(spark, NOTES, STORED))
    assert (
        collect_rows(warehouse.record_once("decisions/one", frame(spark, NOTES, BATCH)))
        == STORED
    )


def test_read_only_warehouse_rejects_writes(spark, tmp_path):
    with pytest.raises(PermissionError):
        Warehouse(spark, str(tmp_path), read_only=True).upsert(
            NOTES, frame(spark, NOTES, STORED)
        )
