"""A snapshot: one folder with the service's tables and feeds, each as ``<name>.parquet``."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tertulia.model.star import FACT_MESSAGES, FACT_REACTIONS
from tertulia.model.table import Table
from tertulia.sources.files import Files
from tertulia.sources.star import Star
from tertulia.sources.warehouse import Warehouse


@dataclass(frozen=True)
class Snapshot:
    """A snapshot stored in ``folder``. Each table is a single file or a folder of files.

    Attributes:
        max_bytes_per_batch: Maximum input size of a streaming micro-batch. Progress is committed
            per micro-batch, so this also bounds the work lost when a stream stops.
    """

    spark: SparkSession
    folder: str
    max_bytes_per_batch: int = 1 << 40

    def has(self, table: Table) -> bool:
        return Files(self.spark, self.folder).exists(self._path(table))

    def read(self, table: Table) -> DataFrame:
        """Read a raw service table or feed, including duplicate rows."""
        return self.spark.read.schema(table.schema).parquet(self._path(table))

    def stream(self, table: Table) -> DataFrame:
        """Read a table or feed as a stream, which also picks up files that are added later."""
        reader = self.spark.readStream.option(
            "maxBytesPerTrigger", self.max_bytes_per_batch
        )
        # The streaming file source requires a directory unless the path is a glob pattern.
        return reader.schema(table.schema).parquet(
            f"{self.folder}/{{{table.name}.parquet}}"
        )

    def append(self, table: Table, df: DataFrame, *sort_cols: str) -> None:
        """Append files range-partitioned by ``sort_cols`` to enable data skipping on them."""
        sorted_df = table.project(df).orderBy(*sort_cols, *table.key)
        sorted_df.write.mode("append").parquet(self._path(table))

    def star(self) -> Star:
        """Return a star schema view of the database tables.

        Messages and reactions are extracted in overlapping ranges, so they may contain duplicates.
        """
        return Star.of_service(self.read, repeated=(FACT_MESSAGES, FACT_REACTIONS))

    def scratch_warehouse(self, *tables: Table) -> Warehouse:
        """Create a scratch warehouse seeded with ``tables`` from this snapshot."""
        star = self.star()
        return Warehouse.scratch(
            self.spark, {table: star.full_rows(table) for table in tables}
        )

    def _path(self, table: Table) -> str:
        return f"{self.folder}/{table.name}.parquet"
