"""Shared load steps: validate and clean items, upsert valid ones and quarantine the rest."""

from collections.abc import Iterable, Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    from_json,
    lit,
    split,
    when,
)

from tertulia.functions.json_text import json_object
from tertulia.functions.logic import case_when
from tertulia.functions.text import default_if_empty, trimmed
from tertulia.functions.times import parse_time
from tertulia.model.entities import Entity
from tertulia.model.table import Table
from tertulia.operators.joins import union_all
from tertulia.operators.versions import merge_versions_by_arrival
from tertulia.sources.pages import fetch_day, page_items, with_arrival
from tertulia.sources.warehouse import Warehouse

REJECTED_ITEMS = Table(
    "etl_rejected_items",
    {
        "fetch_id": "bigint",
        "item_no": "int",
        "entity": "string",
        "reason": "string",
        "item": "string",
        "fetched_day": "date",
    },
    key=("fetch_id", "item_no"),
    day="fetched_day",
    day_can_change=False,
)

_EMPTY_VALUES = {"bigint": 0, "string": ""}


def is_missing(value: Column, dtype: str) -> Column:
    """Check whether ``value`` is null or, depending on ``dtype``, an empty string or a zero ID."""
    return (
        value.isNull() | (value == _EMPTY_VALUES[dtype])
        if dtype in _EMPTY_VALUES
        else value.isNull()
    )


def first_missing_field(entity: Entity, dtypes: Mapping[str, str]) -> Column:
    """Return the name of a row's first missing required field, or null if all are present."""

    def get_value(name: str) -> Column:
        return trimmed(name) if name in entity.trimmed else col(name)

    return case_when(
        (is_missing(get_value(name), dtypes[name]), name) for name in entity.required
    )


def with_rejection_reason(df: DataFrame, entity: Entity) -> DataFrame:
    """Add ``reason``, such as ``missing_chat_id``, to items or source rows; null for valid ones."""
    missing_field = first_missing_field(entity, dict(df.dtypes))
    return df.withColumn("reason", concat(lit("missing_"), missing_field))


def validate_items(pages_df: DataFrame, entity: Entity) -> DataFrame:
    return with_rejection_reason(page_items(pages_df, entity), entity)


def accepted(validated_df: DataFrame) -> DataFrame:
    return validated_df.where(col("reason").isNull()).drop("reason")


def with_clean_text(df: DataFrame, entity: Entity) -> DataFrame:
    return df.withColumns({name: trimmed(name) for name in entity.trimmed}).withColumns(
        {
            name: default_if_empty(name, default)
            for name, default in entity.defaults.items()
        }
    )


def with_parsed_times(items_df: DataFrame, entity: Entity) -> DataFrame:
    """Parse the entity's time fields as timestamps. Unparseable values become null."""
    return items_df.withColumns({name: parse_time(name) for name in entity.time_fields})


def clean_items(
    items_df: DataFrame, entity: Entity, run_time: datetime | Column
) -> DataFrame:
    """Conform valid items to the warehouse schema. Unparseable event times become ``run_time``."""
    parsed_df = with_parsed_times(with_clean_text(items_df, entity), entity)
    return entity.to_star(
        parsed_df.withColumn(entity.time, coalesce(entity.time, lit(run_time)))
    )


def merge_items(
    warehouse: Warehouse,
    entity: Entity,
    items_df: DataFrame,
    run_time: datetime | Column,
) -> None:
    """Clean valid items and upsert them as if they were applied in arrival order."""
    merged_df = merge_versions_by_arrival(
        with_arrival(clean_items(items_df, entity, run_time)), entity.table
    )
    warehouse.upsert(entity.table, merged_df)


def quarantine_items(
    warehouse: Warehouse, validated_by_entity: Mapping[Entity, DataFrame]
) -> None:
    """Write items with a rejection ``reason``, as extracted, to the quarantine table for review."""
    rejected_df = union_all(
        items_df.where(col("reason").isNotNull()).select(
            "fetch_id",
            "item_no",
            "entity",
            "reason",
            json_object(*entity.item_fields).alias("item"),
            fetch_day().alias("fetched_day"),
        )
        for entity, items_df in validated_by_entity.items()
    )
    warehouse.insert_new(REJECTED_ITEMS, rejected_df)


def read_rejected_items(warehouse: Warehouse) -> DataFrame:
    """Read quarantined items as ``invalid`` or ``orphan``, with the failing field as ``reason``."""
    field = split("reason", "_", 2)[1]
    is_orphan = col("reason").startswith("unknown_")
    value = from_json("item", "map<string, string>")[field]
    return warehouse.read(REJECTED_ITEMS).select(
        "fetch_id",
        "item_no",
        "entity",
        when(is_orphan, "orphan").otherwise("invalid").alias("outcome"),
        field.alias("reason"),
        when(is_orphan, value.cast("bigint")).alias("missing_parent"),
    )


def table_row_counts(
    warehouse: Warehouse, entities: Iterable[Entity], count_column: str
) -> DataFrame:
    """Return each ``entity`` with its table's row count in ``count_column``."""
    return union_all(
        warehouse.read(entity.table)
        .agg(lit(entity.name), count("*"))
        .toDF("entity", count_column)
        for entity in entities
    )
