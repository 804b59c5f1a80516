"""A directory of Parquet tables with idempotent keyed writes that can be retried after a failure.

Tables are plain Parquet, partitioned by day and by ID bucket, so any engine can read them. A write
joins the incoming rows with the stored ones and rewrites only the partitions in which a stored
row changes. Each table supports one writer at a time.
"""

from collections.abc import Callable, Mapping
from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit

from tertulia.model.table import BUCKET_COLUMN, Table
from tertulia.operators.versions import merge_with_stored
from tertulia.runtime import run_in_parallel, persisted, scratch_folder, written
from tertulia.sources.files import Files
from tertulia.sources.table_folder import TableFolder, in_partitions, partitions_of

Reducer = Callable[[DataFrame], DataFrame]


class IncompleteWriteError(RuntimeError):
    """Raised when a table has an incomplete write, so a read could return partial results."""


def _replace_rows_by_key(
    table: Table, stored_df: DataFrame, keys_df: DataFrame, new_df: DataFrame
) -> DataFrame:
    unchanged_df = stored_df.join(keys_df.select(*table.key), list(table.key), "anti")
    return table.with_bucket(table.project(new_df)).unionByName(unchanged_df)


class Warehouse:
    """Reads and writes the tables under ``location``.

    Args:
        initial_data: Rows that a table returns until it is first written. The first write stores
            them along with its own changes, which avoids a separate initial load.
        read_only: For readers that run concurrently with a writer. They raise an error on an
            incomplete write instead of recovering it as a writer would.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        initial_data: Mapping[Table, DataFrame] | None = None,
        *,
        read_only: bool = False,
    ):
        self.spark = spark
        self.location = location.rstrip("/")
        self._starts_as = {table.name: df for table, df in (initial_data or {}).items()}
        self._read_only = read_only
        self._files = Files(spark, self.location)

    @classmethod
    def scratch(
        cls, spark: SparkSession, initial_data: Mapping[Table, DataFrame] | None = None
    ) -> "Warehouse":
        """Create a warehouse in the cluster's shared scratch directory."""
        return cls(spark, scratch_folder(spark, "warehouse"), initial_data)

    def exists(self, table: Table) -> bool:
        """Return whether the table has been written."""
        return self._folder(table).is_written()

    def is_blank(self, table: Table) -> bool:
        """Return whether the table has neither written rows nor initial data."""
        return self._is_blank(table, self.read(table))

    def read(self, table: Table) -> DataFrame:
        """Read the table's current rows. Consume the result before the table is rewritten."""
        return self._scan(table).select(*table.columns)

    def matching(self, table: Table, keys_df: DataFrame) -> DataFrame:
        """Return the stored rows that match the distinct keys in ``keys_df``.

        Only the partitions containing them are read. If the day column is immutable, those are
        derived from ``keys_df``. Otherwise they are found by scanning the keys in its buckets.
        """
        return self._matching(table, self._scan(table), keys_df)

    def create(self, *tables: Table) -> None:
        """Create any of ``tables`` that don't exist yet, either with initial data or empty."""
        missing_tables = [table for table in tables if not self.exists(table)]
        writes = [
            partial(self.overwrite, table, self.read(table)) for table in missing_tables
        ]
        run_in_parallel(self.spark, *writes)

    def overwrite(self, table: Table, df: DataFrame) -> None:
        """Overwrite the table with ``df``, which must not read from the table's own files."""
        self._writable(table).overwrite(df)

    def insert_new(self, table: Table, df: DataFrame) -> None:
        """Insert the rows whose key is not stored yet. ``df`` must be unique by key."""
        table, stored_df = table.traced, self._scan(table)
        if self._is_blank(table, stored_df):
            self._append(table, df)
            return
        with persisted(table.project(df)) as batch_df:
            matched_df = self._matching(table, stored_df, batch_df)
            self._append(table, batch_df.join(matched_df, list(table.key), "anti"))

    def upsert(self, table: Table, df: DataFrame) -> None:
        """Upsert ``df``, which must be unique by key. Existing rows keep their fixed columns.

        A row from an earlier page never overwrites one from a later page.
        """
        table = table.traced
        self._merge(
            table,
            df,
            lambda stored_df, batch_df: merge_with_stored(batch_df, stored_df, table),
        )

    def fold(self, table: Table, df: DataFrame, reducer: Reducer) -> None:
        """Merge ``df`` into the table, combining new and stored rows per key with ``reducer``.

        ``reducer`` collapses any number of versions into one row per key. If it is insensitive to
        ordering and duplicates, like a minimum, then so is a sequence of folds.
        """
        table = table.traced
        self._merge(
            table,
            reducer(df),
            lambda stored_df, batch_df: reducer(stored_df.unionByName(batch_df)),
        )

    def replace(self, table: Table, keys_df: DataFrame, df: DataFrame) -> None:
        """Delete the stored rows matching ``keys_df`` and insert ``df`` in a single operation."""
        table, stored_df = table.traced, self._scan(table)
        if self._is_blank(table, stored_df):
            self._append(table, df)
            return
        matched_df = self._matching(table, stored_df, keys_df)
        new_df = table.project(df)
        if self.exists(table):
            new_df = merge_with_stored(new_df, matched_df, replace(table, fixed=()))
        self._rewrite(
            table,
            _replace_rows_by_key(table, stored_df, keys_df, new_df),
            matched_df.unionByName(new_df),
        )

    def delete_where(self, table: Table, condition: Column) -> None:
        """Delete the rows that match ``condition``."""
        stored_df = self._scan(table)
        if not self._is_blank(table, stored_df):
            self._rewrite(
                table,
                stored_df.where(~condition.eqNullSafe(True)),
                stored_df.where(condition),
            )

    def record_once(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` to the table ``name`` unless it already exists, and return the stored rows.

        A job whose decisions depend on the tables it modifies persists those decisions first. A
        retry then replays them instead of recomputing them from partially updated tables.
        """
        table = Table(name, dict(df.dtypes))
        if not self.exists(table):
            self.overwrite(table, df)
        return self.read(table)

    def _folder(self, table: Table) -> TableFolder:
        folder = TableFolder(self.spark, self._files, self.location, table)
        if not self._read_only:
            folder.finish()
        elif folder.is_being_written():
            raise IncompleteWriteError(
                f"{table.name} in {self.location} is being written"
            )
        return folder

    def _writable(self, table: Table) -> TableFolder:
        if self._read_only:
            raise PermissionError(f"{self.location} was opened read-only")
        return self._folder(table)

    def _scan(self, table: Table) -> DataFrame:
        """Read the table with its physical schema, including provenance and bucket columns."""
        folder, table = self._folder(table), table.traced
        if folder.is_written():
            return folder.scan()
        if table.name in self._starts_as:
            return table.with_bucket(table.project(self._starts_as[table.name]))
        return table.with_bucket(table.empty(self.spark))

    def _is_blank(self, table: Table, stored_df: DataFrame) -> bool:
        if not self.exists(table):
            return table.name not in self._starts_as
        return (
            not self._files.has_partitions(f"{self.location}/{table.name}")
            and stored_df.isEmpty()
        )

    def _matching(
        self, table: Table, stored_df: DataFrame, keys_df: DataFrame
    ) -> DataFrame:
        def filter_by_keys(df: DataFrame) -> DataFrame:
            return table.project(
                df.join(keys_df.select(*table.key), list(table.key), "semi")
            )

        if not table.partition_columns or not self.exists(table):
            return filter_by_keys(stored_df)
        leading_key = col(table.key[0])
        bucket = col(BUCKET_COLUMN) if table.bucket_by else lit(0)
        key_stats_df = table.with_bucket(keys_df).agg(
            F.min(leading_key), F.max(leading_key), collect_set(bucket)
        )
        min_key, max_key, buckets = key_stats_df.first()
        candidates_df = stored_df.where(
            leading_key.between(min_key, max_key) & bucket.isin(buckets)
        )
        if table.day is None:
            return filter_by_keys(candidates_df)
        partitions = partitions_of(
            table, filter_by_keys(candidates_df) if table.day_can_change else keys_df
        )
        return filter_by_keys(candidates_df.where(in_partitions(table, partitions)))

    def _append(self, table: Table, df: DataFrame) -> None:
        if self.exists(table):
            self._writable(table).append(df)
        else:
            self.overwrite(table, table.project(df).unionByName(self.read(table)))

    def _merge(
        self,
        table: Table,
        df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> None:
        stored_df = self._scan(table)
        if self._is_blank(table, stored_df):
            self._append(table, df)
            return
        with persisted(table.project(df)) as batch_df:
            matched_df = self._matching(table, stored_df, batch_df)
            if self.exists(table):
                with persisted(matched_df):
                    changed_df = table.project(merge_fn(matched_df, batch_df)).subtract(
                        matched_df
                    )
                    self._store_changes(
                        table, stored_df, matched_df, written(changed_df)
                    )
            else:
                self.overwrite(
                    table,
                    _replace_rows_by_key(
                        table, stored_df, batch_df, merge_fn(matched_df, batch_df)
                    ),
                )

    def _store_changes(
        self,
        table: Table,
        stored_df: DataFrame,
        matched_df: DataFrame,
        changed_df: DataFrame,
    ) -> None:
        """Rewrite the old and new partitions of updated rows, and append the remaining inserts."""
        join_keys = list(table.key)
        folder = self._writable(table)
        updates_df = matched_df.join(changed_df, join_keys, "semi").unionByName(
            changed_df.join(matched_df, join_keys, "semi")
        )
        if partitions := partitions_of(table, updates_df):
            partition_filter = in_partitions(table, partitions)
            folder.replace(
                _replace_rows_by_key(table, stored_df, changed_df, changed_df).where(
                    partition_filter
                ),
                partitions,
            )
            changed_df = table.with_bucket(changed_df).where(~partition_filter)
        if not changed_df.isEmpty():
            folder.append(changed_df)

    def _rewrite(
        self, table: Table, result_df: DataFrame, affected_df: DataFrame
    ) -> None:
        """Update the table to ``result_df``, which differs only in ``affected_df``'s partitions."""
        if not self.exists(table):
            self.overwrite(table, result_df)
        elif partitions := partitions_of(table, affected_df):
            partition_filter = in_partitions(table, partitions)
            self._writable(table).replace(result_df.where(partition_filter), partitions)
