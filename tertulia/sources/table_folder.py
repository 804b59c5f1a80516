"""Overwrite, append and partition replacement for a single table's Parquet directory.

Overwrite and append use Spark's native save modes. Partition replacement needs an extra step: the
new rows are derived from the existing ones, so an interrupted overwrite would lose both. They are
first written to a staging directory, from which the overwrite can be safely retried.
"""

import json
import secrets
from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import coalesce, col, concat, concat_ws, lit

from tertulia.model.table import BUCKET_COLUMN, Table, to_ddl
from tertulia.sources.files import Files

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Staging directory layout: the data, the list of partitions to replace, and progress markers.
_ROWS = "rows"
_PARTITIONS = "partitions.json"
_READY = "ready"
_APPLIED = "applied"


def _partition_path(table: Table) -> Column:
    """Return each row's partition path relative to the table root; empty if unpartitioned."""
    segments = [
        concat(
            lit(f"{name}="), coalesce(col(name).cast("string"), lit(_NULL_PARTITION))
        )
        for name in table.partition_columns
    ]
    return concat_ws("/", *segments)


def partitions_of(table: Table, df: DataFrame) -> list[str]:
    """Collect the distinct partition paths of ``df``. The result is bounded by days x buckets."""
    paths_df = table.with_bucket(df).select(_partition_path(table))
    return [partition for (partition,) in paths_df.distinct().collect()]


def in_partitions(table: Table, partitions: Sequence[str]) -> Column:
    """Build a partition filter that prunes a ``scan``. Bucketed rows need their bucket column."""
    return _partition_path(table).isin(list(partitions))


class TableFolder:
    """Reads and writes the Parquet directory of ``table`` under ``location``."""

    def __init__(self, spark: SparkSession, fs: Files, location: str, table: Table):
        self._spark = spark
        self._files = fs
        self._table = table.traced
        self._path = f"{location}/{table.name}"
        self._staging = f"{location}/_staging/{table.name}"
        self._overwrite_mark = f"{self._staging}.overwriting"

    def is_written(self) -> bool:
        return self._files.exists(self._path) and not self._files.exists(
            self._overwrite_mark
        )

    def is_being_written(self) -> bool:
        """Return whether an overwrite or partition replacement has started but not completed."""
        return self._files.exists(self._overwrite_mark) or bool(self._unfinished())

    def scan(self) -> DataFrame:
        """Read the table, including the bucket column if it is bucketed."""
        columns = {
            **self._table.columns,
            **({BUCKET_COLUMN: "int"} if self._table.bucket_by else {}),
        }
        return (
            self._spark.read.schema(to_ddl(columns))
            .parquet(self._path)
            .select(*columns)
        )

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the whole table. If interrupted, the table is treated as never written."""
        self._files.write_text(self._overwrite_mark)
        self._writer(df, "overwrite").option("partitionOverwriteMode", "static").save(
            self._path
        )
        self._files.remove(self._overwrite_mark)

    def append(self, df: DataFrame) -> None:
        # With the default attempt ID, the commit would also pick up task files from a killed run.
        attempt_options = {"mapreduce.job.application.attempt.id": secrets.randbits(31)}
        self._writer(df, "append").options(**attempt_options).save(self._path)

    def replace(self, df: DataFrame, partitions: Sequence[str]) -> None:
        """Overwrite ``partitions`` with ``df``, which may itself read from this table."""
        staging_dir = f"{self._staging}/{uuid4().hex}"
        self._table.project(df).write.parquet(f"{staging_dir}/{_ROWS}")
        self._files.write_text(
            f"{staging_dir}/{_PARTITIONS}", json.dumps(list(partitions))
        )
        self._files.write_text(f"{staging_dir}/{_READY}")
        self._apply(staging_dir, partitions)
        # Remove the marker first so a partly deleted directory is not mistaken for a pending write.
        self._files.remove(f"{staging_dir}/{_READY}")
        self._files.remove(staging_dir)

    def finish(self) -> None:
        """Apply an interrupted run's staged writes, keeping their directories marked as applied."""
        for staging_dir in self._unfinished():
            self._apply(
                staging_dir,
                json.loads(self._files.read_text(f"{staging_dir}/{_PARTITIONS}")),
            )
            self._files.write_text(f"{staging_dir}/{_APPLIED}")

    def _unfinished(self) -> list[str]:
        """List the staging directories that are fully written but not fully applied."""
        exists = self._files.exists
        return [
            staging_dir
            for staging_dir in self._files.children(self._staging)
            if exists(f"{staging_dir}/{_READY}")
            and not exists(f"{staging_dir}/{_APPLIED}")
        ]

    def _writer(self, df: DataFrame, mode: str) -> DataFrameWriter:
        table = self._table
        partition_cols = self._table.partition_columns
        # Rebalance for well-sized files: skewed days are split and small ones are coalesced.
        output_df = table.with_bucket(table.project(df)).hint(
            "rebalance", *partition_cols
        )
        if table.key:
            output_df = output_df.sortWithinPartitions(*partition_cols, *table.key)
        return output_df.write.format("parquet").partitionBy(*partition_cols).mode(mode)

    def _apply(self, staging_dir: str, partitions: Sequence[str]) -> None:
        table = self._table
        staged_df = self._spark.read.schema(table.schema).parquet(
            f"{staging_dir}/{_ROWS}"
        )
        self._writer(staged_df, "overwrite").option(
            "partitionOverwriteMode", "dynamic"
        ).save(self._path)
        if not table.partition_columns:
            return
        # Dynamic overwrite skips partitions with no incoming rows, so clear those explicitly.
        empty_df = table.empty(self._spark).drop(*table.partition_columns)
        for partition in set(partitions) - set(partitions_of(table, staged_df)):
            empty_df.write.mode("overwrite").parquet(f"{self._path}/{partition}")
