"""Incremental aggregates over a table, updated from each batch's changes without a recompute."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tertulia.model.table import Table
from tertulia.runtime import checkpoint
from tertulia.sources.warehouse import Reducer, Warehouse

_LAST_BATCH_COLUMN = "last_batch_id"


def define_totals_table(
    name: str, key: Mapping[str, str], measures: Sequence[str]
) -> Table:
    """Define a counts table bucketed by its last key column. Each row stores its last batch id."""
    columns = {**key, **dict.fromkeys([*measures, _LAST_BATCH_COLUMN], "bigint")}
    return Table(name, columns, key=tuple(key), bucket_by=list(key)[-1])


@dataclass(frozen=True)
class IncrementalAggregate:
    """A table from ``define_totals_table`` and the function that computes its deltas.

    ``terms`` takes rows with a ``weight``: 1 for an inserted row version and -1 for a retracted
    one. It returns the table's key columns and weighted measures, in any number of rows.
    """

    table: Table
    terms: Callable[[DataFrame], DataFrame]

    def add(self, warehouse: Warehouse, changes: DataFrame, batch_id: int) -> None:
        """Apply a batch's ``changes`` to the totals, skipping keys this batch already updated."""
        key = list(self.table.key)
        measures = [
            name
            for name in self.table.columns
            if name not in (*key, _LAST_BATCH_COLUMN)
        ]

        def sum_by_key(df: DataFrame) -> DataFrame:
            sums = df.groupBy(*key).agg(*(F.sum(name).alias(name) for name in measures))
            return sums.withColumn(_LAST_BATCH_COLUMN, lit(batch_id))

        already_applied = warehouse.read(self.table).where(
            col(_LAST_BATCH_COLUMN) == batch_id
        )
        warehouse.fold(
            self.table,
            sum_by_key(self.terms(changes)).join(already_applied, key, "anti"),
            sum_by_key,
        )


def _with_weight(df: DataFrame, weight: int) -> DataFrame:
    return df.withColumn("weight", lit(weight))


def _compute_changes(
    warehouse: Warehouse, table: Table, updates: DataFrame, reducer: Reducer
) -> DataFrame:
    """Return the row versions that merging ``updates`` (unique by key) would insert or retract."""
    if warehouse.is_blank(table):
        return _with_weight(updates, 1)
    before = warehouse.matching(table, updates)
    after = table.project(reducer(before.unionByName(updates)))
    versions = (
        _with_weight(after, 1)
        .unionByName(_with_weight(before, -1))
        .groupBy(*table.columns)
    )
    return checkpoint(
        versions.agg(F.sum("weight").alias("weight")).where("weight != 0")
    )


def merge_and_update_totals(
    warehouse: Warehouse,
    table: Table,
    updates: DataFrame,
    reducer: Reducer,
    aggregates: Sequence[IncrementalAggregate],
    batch_id: int,
) -> None:
    """Merge a batch into ``table`` with ``Warehouse.fold`` and update ``aggregates`` to match.

    The totals are written first. A replay computes only the changes still missing from the table,
    and the batch id keeps them from being applied to the totals twice. A new aggregate is
    backfilled from the existing rows. From then on, this stream must be the table's only writer.
    """
    if aggregates:
        updates = checkpoint(table.project(reducer(updates)))
        changes = _compute_changes(warehouse, table, updates, reducer)
        for aggregate in aggregates:
            is_new = not warehouse.exists(aggregate.table)
            backfill = warehouse.read(table) if is_new else table.empty(warehouse.spark)
            aggregate.add(
                warehouse, changes.unionByName(_with_weight(backfill, 1)), batch_id
            )
    warehouse.fold(table, updates, reducer)
