"""Deduplicate row versions using upsert semantics."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, max_by, min_by, struct, when

from tertulia.model.table import FIRST_ITEM, LAST_ITEM, Table


def _merge_first_and_last(
    df: DataFrame, table: Table, first_order: Column, last_order: Column
) -> DataFrame:
    update_columns = [
        name for name in table.columns if name not in (*table.key, *table.set_once)
    ]
    aggregates = {"_last": max_by(struct(*update_columns), last_order)}
    if table.set_once:
        aggregates["_first"] = min_by(struct(*table.set_once), first_order)
    merged_df = df.groupBy(*table.key).agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )
    return table.project(
        merged_df.select(*table.key, *(f"{name}.*" for name in aggregates))
    )


def merge_versions(df: DataFrame, table: Table, order: Column) -> DataFrame:
    """Return one row per key, as if the rows were upserted sequentially by ascending ``order``.

    ``set_once`` columns come from the first version and all others from the last, including nulls.
    Partial aggregation reduces hot keys before the shuffle.
    """
    return _merge_first_and_last(df, table, order, order)


def merge_versions_by_arrival(df: DataFrame, table: Table) -> DataFrame:
    """Merge rows like ``merge_versions``, in arrival order, keeping the provenance columns.

    Batching and duplicates do not affect the result. A version without arrival metadata is oldest.
    """
    table = table.traced
    return _merge_first_and_last(
        table.project(df), table, struct(FIRST_ITEM), struct(LAST_ITEM)
    )


def keep_first_versions(df: DataFrame, key: Sequence[str], order: Column) -> DataFrame:
    """Return the full row with the lowest ``order`` for each key."""
    value_columns = [name for name in df.columns if name not in key]
    first_df = df.groupBy(*key).agg(
        min_by(struct(*value_columns), order).alias("_first")
    )
    return first_df.select(*key, "_first.*")


def merge_with_stored(
    updates_df: DataFrame, stored_df: DataFrame, table: Table
) -> DataFrame:
    """Return the upsert result for the keys in ``updates_df``, given a traced table's stored rows.

    An incoming row is treated as newer than the stored row unless arrival metadata shows otherwise.
    """
    if not table.set_once:
        return updates_df
    stored = col("_stored")
    stored_is_first, stored_is_latest = stored.isNotNull(), lit(False)
    if table.provenance:
        stored_is_first &= ~(col(FIRST_ITEM) < stored[FIRST_ITEM]).eqNullSafe(True)
        stored_is_latest = col(LAST_ITEM) < stored[LAST_ITEM]
    keep_stored = {
        name: stored_is_first if name in table.set_once else stored_is_latest
        for name in table.columns
        if name not in table.key
    }
    if table.provenance:
        keep_stored[LAST_ITEM] |= col(LAST_ITEM).isNull()
    merged_columns = {
        name: when(keep, stored[name]).otherwise(col(name))
        for name, keep in keep_stored.items()
    }
    lookup_df = stored_df.select(*table.key, struct(*keep_stored).alias("_stored"))
    return (
        updates_df.join(lookup_df, list(table.key), "left")
        .withColumns(merged_columns)
        .drop("_stored")
    )
