"""Basic loads without data cleaning. Upserts overwrite every column of the existing row."""

from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from tertulia.functions.json_text import json_object
from tertulia.functions.logic import case_when
from tertulia.functions.times import parse_time
from tertulia.model.entities import CHATS, MEMBERS, MESSAGES, USERS, Entity
from tertulia.model.star import FACT_MESSAGES, STAR_TABLES
from tertulia.model.table import Table
from tertulia.operators.joins import skew_aware_join, union_all
from tertulia.operators.versions import keep_first_versions, merge_versions_by_arrival
from tertulia.plans.cleaning import with_parsed_times
from tertulia.plans.watermarks import WATERMARKS
from tertulia.runtime import run_in_parallel, persisted
from tertulia.sources.pages import arrival_order, page_items, with_arrival
from tertulia.sources.star import Star
from tertulia.sources.warehouse import Warehouse

REJECTED_LISTINGS = Table(
    "etl_refused_listings",
    {
        "listing_id": "bigint",
        "fetch_id": "bigint",
        "item_no": "int",
        "reason": "string",
        "item": "string",
    },
    key=("listing_id",),
)


def _rows_to_copy(source: Star, entity: Entity) -> DataFrame:
    rows = source.scan(entity.table)
    if entity in (MEMBERS, MESSAGES):
        return skew_aware_join(
            rows, source.chats().select("chat_id"), "chat_id", "semi"
        )
    return rows


def _upsert_rows(warehouse: Warehouse, table: Table, rows: DataFrame) -> None:
    warehouse.upsert(replace(table, fixed=()), rows.dropDuplicates(list(table.key)))


def _summarize_load(
    warehouse: Warehouse, entity: Entity, loaded: DataFrame
) -> DataFrame:
    total_length = (
        coalesce(F.sum("message_length"), lit(0)) if entity is MESSAGES else lit(None)
    )
    table_stats = warehouse.read(entity.table).agg(
        count("*").alias("stored"),
        F.min(entity.time).alias("first_at"),
        F.max(entity.time).alias("last_at"),
        total_length.cast("bigint").alias("total_length"),
    )
    return table_stats.select(
        lit(entity.table.name).alias("table_name"),
        loaded.agg(count("*")).scalar().alias("loaded"),
        "*",
    )


def basic_load(source: Star, warehouse: Warehouse) -> DataFrame:
    """Copy users, chats, and those chats' members and messages; return a summary row per table."""
    warehouse.create(*STAR_TABLES, WATERMARKS)
    loaded = {
        entity: _rows_to_copy(source, entity)
        for entity in (USERS, CHATS, MEMBERS, MESSAGES)
    }
    run_in_parallel(
        warehouse.spark,
        *(
            partial(_upsert_rows, warehouse, entity.table, rows)
            for entity, rows in loaded.items()
        ),
    )
    return union_all(
        _summarize_load(warehouse, entity, rows) for entity, rows in loaded.items()
    )


def _strict_rejection_reason() -> Column:
    null_checks = [(col(name).isNull(), f"null_{name}") for name in MESSAGES.not_null]
    timestamp_checks = [
        (col(name).isNotNull() & parse_time(name).isNull(), f"unreadable_{name}")
        for name in MESSAGES.time_fields
    ]
    return case_when(null_checks + timestamp_checks)


def replace_messages_strict(pages: DataFrame, warehouse: Warehouse) -> None:
    """Upsert messages from pages, rejecting any listing that contains an invalid item.

    An item is invalid if its id, chat, body or creation time is null, or if any timestamp cannot
    be parsed. Rejected listings are recorded with their first invalid item.
    """
    table = replace(FACT_MESSAGES, fixed=())
    with persisted(
        page_items(pages, MESSAGES).withColumn("reason", _strict_rejection_reason())
    ) as items:
        invalid_items = items.where(col("reason").isNotNull())
        serialized = invalid_items.withColumn(
            "item", json_object(*MESSAGES.item_fields)
        )
        rejected = keep_first_versions(
            REJECTED_LISTINGS.project(serialized), ["listing_id"], arrival_order()
        )
        accepted_items = skew_aware_join(
            items, rejected.select("listing_id"), "listing_id", "anti"
        )
        rows = MESSAGES.to_star(with_parsed_times(accepted_items, MESSAGES))
        run_in_parallel(
            warehouse.spark,
            lambda: warehouse.upsert(
                table, merge_versions_by_arrival(with_arrival(rows), table)
            ),
            lambda: warehouse.insert_new(REJECTED_LISTINGS, rejected),
        )
