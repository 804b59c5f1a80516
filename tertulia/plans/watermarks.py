"""Watermarks that track where the next incremental load should resume."""

from collections.abc import Iterable
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, unix_micros

from tertulia.clock import EPOCH, parse_utc
from tertulia.model.entities import CHATS, MEMBERS, MESSAGES, USERS
from tertulia.model.table import Table
from tertulia.sources.warehouse import Warehouse

WATERMARKS = Table(
    "etl_watermarks",
    {"key": "string", "value": "timestamp", "updated_at": "timestamp"},
    key=("key",),
)

# The highest fetch id read by a watermark-based load, and the number of fetches up to that id.
LOADED_FETCHES = Table(
    "etl_loaded_fetches", {"last_fetch_id": "bigint", "fetches": "bigint"}
)

AUTO_WATERMARK = "watermark:auto"


def uses_stored_watermarks(since: str | None) -> bool:
    return (since or "").strip().lower() == AUTO_WATERMARK


def snapshot_watermarks(spark: SparkSession, taken_at: datetime) -> DataFrame:
    """Return the initial watermarks for a warehouse seeded from a snapshot. Reactions have none."""
    rows = [
        (entity.name, taken_at, taken_at)
        for entity in (USERS, CHATS, MEMBERS, MESSAGES)
    ]
    return WATERMARKS.literal(spark, rows)


def resolve_cutoffs(
    warehouse: Warehouse, names: Iterable[str], since: str | None
) -> dict[str, datetime]:
    """Return the timestamp to load from for each entity in ``names``.

    ``since`` is either ``watermark:auto`` (case-insensitive) to use the stored watermarks, or an
    ISO 8601 timestamp for all entities. Missing or unparseable values default to the Unix epoch,
    so no data is skipped.
    """
    if uses_stored_watermarks(since):
        stored = dict(
            warehouse.read(WATERMARKS).select("key", unix_micros("value")).collect()
        )
        return {
            name: EPOCH + timedelta(microseconds=stored.get(name) or 0)
            for name in names
        }
    try:
        return dict.fromkeys(names, parse_utc((since or "").strip()))
    except ValueError:
        return dict.fromkeys(names, EPOCH)


def advance_watermarks(
    warehouse: Warehouse, updates: DataFrame, run_time: datetime
) -> None:
    """Store the ``value`` for each ``key`` in ``updates``, never moving a watermark backward."""

    def keep_latest(watermarks: DataFrame) -> DataFrame:
        latest = F.max(struct("value", "updated_at")).alias("latest")
        return watermarks.groupBy("key").agg(latest).select("key", "latest.*")

    warehouse.fold(
        WATERMARKS, updates.withColumn("updated_at", lit(run_time)), keep_latest
    )


def unloaded_pages(pages: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Return the pages after the last loaded fetch, or all pages if an earlier one arrived late."""
    if not warehouse.exists(LOADED_FETCHES):
        return pages
    last_id, n_loaded = warehouse.read(LOADED_FETCHES).first()
    is_loaded = col("fetch_id") <= last_id
    return (
        pages.where(~is_loaded)
        if 0 < n_loaded == pages.where(is_loaded).count()
        else pages
    )


def mark_loaded(pages: DataFrame, warehouse: Warehouse) -> None:
    progress = pages.agg(F.max("fetch_id"), count("*"))
    warehouse.overwrite(LOADED_FETCHES, progress.toDF(*LOADED_FETCHES.columns))
