"""Full load of all seven entities from fetched pages, with validation and foreign key checks."""

from collections.abc import Iterable, Mapping
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, count, count_if, get, lit

from tertulia.model.entities import (
    BOOKING_EVENTS,
    BOOKINGS,
    CHATS,
    ENTITY_BY_TABLE,
    MEMBERS,
    MESSAGES,
    REACTIONS,
    USERS,
    Entity,
)
from tertulia.model.star import FACT_MESSAGES, STAR_TABLES
from tertulia.model.table import Table
from tertulia.operators.joins import union_all
from tertulia.plans.cleaning import (
    accepted,
    merge_items,
    quarantine_items,
    table_row_counts,
    with_rejection_reason,
)
from tertulia.plans.integrity import with_foreign_key_checks
from tertulia.plans.watermarks import WATERMARKS
from tertulia.runtime import checkpoint, run_in_parallel
from tertulia.sources.pages import fetch_day, is_item, items_and_failures
from tertulia.sources.star import Scan, with_message_chat
from tertulia.sources.warehouse import Warehouse

FAILED_FETCHES = Table(
    "etl_failed_fetches",
    {
        "fetch_id": "bigint",
        "listing_id": "bigint",
        "entity": "string",
        "listed_chat_id": "bigint",
        "listed_message_id": "bigint",
        "page": "int",
        "http_status": "int",
        "fetched_day": "date",
    },
    key=("fetch_id",),
    day="fetched_day",
    day_can_change=False,
)

FULL_LOAD_SUMMARY = Table(
    "etl_full_load_summary",
    {
        "entity": "string",
        "extracted": "bigint",
        "invalid": "bigint",
        "orphans": "bigint",
        "submitted": "bigint",
        "stored": "bigint",
    },
    key=("entity",),
)

# An entity's parents are all in earlier stages, so entities within a stage can load in parallel.
_LOAD_STAGES = (
    (USERS, CHATS),
    (MEMBERS, MESSAGES),
    (REACTIONS, BOOKINGS),
    (BOOKING_EVENTS,),
)


def _validate_with_foreign_keys(
    pages: DataFrame, entity: Entity, read_parent: Scan
) -> DataFrame:
    fetched = with_rejection_reason(items_and_failures(pages, entity), entity)
    items = with_foreign_key_checks(fetched, entity.table, read_parent)
    first_violation = get(F.filter("links", lambda check: check["broken"]), 0)
    orphan_reason = concat(lit("unknown_"), first_violation["column"])
    return items.withColumns(
        {
            "invalid": col("reason").isNotNull(),
            "reason": coalesce("reason", orphan_reason),
        }
    ).drop("links")


def _load(
    pages: DataFrame, warehouse: Warehouse, entity: Entity, run_time: datetime
) -> DataFrame:
    """Merge an entity after its parents; return its validation results and failed fetches."""
    validated = checkpoint(_validate_with_foreign_keys(pages, entity, warehouse.read))
    items = accepted(validated)
    if entity is REACTIONS:
        items = with_message_chat(items, warehouse.read(FACT_MESSAGES))
    merge_items(warehouse, entity, items, run_time)
    return validated


def _record_failures(warehouse: Warehouse, fetched: Iterable[DataFrame]) -> None:
    failures = union_all(
        FAILED_FETCHES.project(
            rows.where(~is_item()).withColumn("fetched_day", fetch_day())
        )
        for rows in fetched
    )
    warehouse.insert_new(FAILED_FETCHES, failures)


def _summarize_load(
    warehouse: Warehouse, validated: Mapping[Entity, DataFrame]
) -> DataFrame:
    is_rejected = col("reason").isNotNull()
    counts = (
        union_all(
            items.select("entity", "invalid", "reason") for items in validated.values()
        )
        .groupBy("entity")
        .agg(
            count("*").alias("extracted"),
            count_if("invalid").alias("invalid"),
            count_if(is_rejected & ~col("invalid")).alias("orphans"),
            count_if(~is_rejected).alias("submitted"),
        )
    )
    stored_counts = table_row_counts(warehouse, validated, "stored")
    return stored_counts.join(counts, "entity", "left").fillna(0)


def full_load(pages: DataFrame, warehouse: Warehouse, run_time: datetime) -> DataFrame:
    """Load all entities from ``pages`` and return the run summary, one row per entity.

    Items that lack a required field (invalid) or reference a missing parent row (orphans) are
    quarantined, and fetches without a usable page are recorded as failed. The counts include
    duplicates, except for ``stored``, which is the table's row count after the load.
    """
    warehouse.create(*STAR_TABLES, WATERMARKS)
    fetched: dict[Entity, DataFrame] = {}
    for stage in _LOAD_STAGES:
        load_tasks = [
            partial(_load, pages, warehouse, entity, run_time) for entity in stage
        ]
        fetched.update(
            zip(stage, run_in_parallel(warehouse.spark, *load_tasks), strict=True)
        )
    validated = {entity: rows.where(is_item()) for entity, rows in fetched.items()}
    run_in_parallel(
        warehouse.spark,
        lambda: quarantine_items(warehouse, validated),
        lambda: _record_failures(warehouse, fetched.values()),
        lambda: warehouse.overwrite(
            FULL_LOAD_SUMMARY, _summarize_load(warehouse, validated)
        ),
    )
    return warehouse.read(FULL_LOAD_SUMMARY)


def quarantine_rejected_items(pages: DataFrame, output: Warehouse) -> None:
    """Quarantine in ``output`` the items an initial full load would reject, without loading."""
    validated: dict[Entity, DataFrame] = {}

    def get_valid_keys(table: Table) -> DataFrame:
        entity = ENTITY_BY_TABLE[table]
        return (
            accepted(validated[entity])
            .select(*entity.source.key)
            .toDF(*table.key)
            .distinct()
        )

    def validate(entity: Entity) -> DataFrame:
        return checkpoint(
            _validate_with_foreign_keys(pages, entity, get_valid_keys).where(is_item())
        )

    for stage in _LOAD_STAGES:
        results = run_in_parallel(
            output.spark, *(partial(validate, entity) for entity in stage)
        )
        validated.update(zip(stage, results, strict=True))
    quarantine_items(output, validated)
