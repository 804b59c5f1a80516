"""Explicit table definitions. Jobs never rely on schema inference."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, lit, pmod, struct, zeroifnull

from tertulia.functions.numbers import floor_div

# Ranges of consecutive ids are assigned to buckets round-robin. Ids are sequential, so a small date
# partition or table fits in one bucket, while a large one spans many.
BUCKET_COLUMN = "key_bucket"
IDS_PER_RUN = 1 << 20
MAX_BUCKETS = 1024

# The fetch id and position of the earliest and latest API page items merged into a row.
FIRST_ITEM, LAST_ITEM = "first_item", "last_item"
ARRIVAL_COLUMNS = dict.fromkeys(
    (FIRST_ITEM, LAST_ITEM), "struct<fetch_id: bigint, item_no: int>"
)


def to_ddl(columns: Mapping[str, str]) -> str:
    """Format columns as a DDL string, valid both as a schema and inside ``struct<...>``."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in columns.items())


@dataclass(frozen=True, eq=False)
class Table:
    """A table's schema, primary key and storage layout.

    Attributes:
        name: Table name, also used as its directory name.
        columns: Ordered mapping of column name to Spark type.
        key: Primary key columns, also used as the sort order within files.
        day: Date partition column, if any.
        day_can_change: Whether two versions of a row can be in different date partitions.
        fixed: Columns that an upsert sets on insert and never updates.
        bucket_by: Id column of the key, used to bucket each date partition or the whole table.
            An update rewrites only the affected bucket.
        provenance: Additional lineage columns, including ``ARRIVAL_COLUMNS``. All writers preserve
            them, but they are only visible when reading through ``traced``.
    """

    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...] = ()
    day: str | None = None
    day_can_change: bool = True
    fixed: tuple[str, ...] = ()
    bucket_by: str | None = None
    provenance: Mapping[str, str] = field(default_factory=dict)

    @property
    def schema(self) -> str:
        return to_ddl(self.columns)

    @property
    def traced(self) -> "Table":
        """A copy of this table that includes the provenance columns, matching the stored schema."""
        return replace(self, columns={**self.columns, **self.provenance})

    @property
    def set_once(self) -> list[str]:
        """The insert-only columns, which keep their values from a row's first version."""
        names = {*self.fixed, *self.provenance} - {LAST_ITEM}
        return [name for name in self.columns if name in names]

    @property
    def partition_columns(self) -> list[str]:
        return [name for name in (self.day, self.bucket_by and BUCKET_COLUMN) if name]

    def project(self, df: DataFrame) -> DataFrame:
        """Select and cast columns to match the schema, filling missing provenance with null."""
        missing = self.provenance.keys() - set(df.columns) if self.provenance else ()
        exprs = {
            name: "NULL" if name in missing else f"`{name}`" for name in self.columns
        }
        return df.selectExpr(
            *(
                f"CAST({exprs[name]} AS {dtype}) AS `{name}`"
                for name, dtype in self.columns.items()
            )
        )

    def with_bucket(self, df: DataFrame) -> DataFrame:
        if not self.bucket_by:
            return df
        range_index = floor_div(
            zeroifnull(col(self.bucket_by).try_cast("bigint")), IDS_PER_RUN
        )
        return df.withColumn(BUCKET_COLUMN, pmod(range_index, MAX_BUCKETS).cast("int"))

    def empty(self, spark: SparkSession) -> DataFrame:
        """Return an empty DataFrame that the optimizer can prune from joins and unions."""
        nulls = [
            f"CAST(NULL AS {dtype}) AS `{name}`" for name, dtype in self.columns.items()
        ]
        return spark.range(1).selectExpr(*nulls).limit(0)

    def literal(self, spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
        """Build a small DataFrame with ``rows`` as plan literals, so no Python worker is needed."""
        structs = array(*(struct(*map(lit, row)) for row in rows))
        return self.project(spark.range(1).select(inline(structs)).toDF(*self.columns))
