"""Loads and audits as named queries over a snapshot folder.

Each query runs its job against a new warehouse in the cluster's shared folder and returns the
merged table or the job's summary.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tertulia.clock import LOAD_TIME, SNAPSHOT_TIME
from tertulia.model import service
from tertulia.model.entities import (
    BOOKING_EVENTS,
    BOOKINGS,
    CHATS,
    MEMBERS,
    MESSAGES,
    USERS,
    Entity,
)
from tertulia.model.service import API_PAGES
from tertulia.model.star import FACT_MESSAGES, FACT_REACTIONS
from tertulia.operators.ordered import most_frequent
from tertulia.plans import (
    audits,
    cleaning,
    full,
    integrity,
    listings,
    plain,
    reconcile,
    reloads,
)
from tertulia.plans.watermarks import AUTO_WATERMARK, WATERMARKS, snapshot_watermarks
from tertulia.runtime import persisted
from tertulia.sources.snapshot import Snapshot
from tertulia.sources.star import with_message_chat
from tertulia.sources.warehouse import Warehouse


def replace_messages_strict(spark: SparkSession, folder: str) -> DataFrame:
    """Return the message fact table after an all-or-nothing load of each listing."""
    snapshot = Snapshot(spark, folder)
    warehouse = snapshot.scratch_warehouse(FACT_MESSAGES)
    plain.replace_messages_strict(snapshot.read(API_PAGES), warehouse)
    return warehouse.read(FACT_MESSAGES)


def full_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load all seven entities into an empty warehouse and return item counts by outcome."""
    pages = Snapshot(spark, folder).read(API_PAGES)
    return full.full_load(pages, Warehouse.scratch(spark), LOAD_TIME)


def backfill_chat_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill pages 2 to 4 (50 messages per page) of the chat with the most messages."""
    snapshot = Snapshot(spark, folder)
    return reloads.backfill_chat_pages(
        snapshot.read(service.MESSAGES),
        snapshot.read(service.REACTIONS),
        Warehouse.scratch(spark),
        chat_id=most_frequent(snapshot.star().messages(), "chat_id"),
        first_page=2,
        last_page=4,
        page_size=50,
    )


def reload_chats(spark: SparkSession, folder: str) -> DataFrame:
    """Reload the messages and reactions of every chat with a failed message fetch."""
    snapshot = Snapshot(spark, folder)
    return reloads.reload_chats(
        snapshot.read(service.MESSAGES),
        snapshot.read(service.REACTIONS),
        Warehouse.scratch(spark),
        reloads.chats_with_failed_fetches(snapshot.read(API_PAGES)),
    )


def basic_load(spark: SparkSession, folder: str) -> DataFrame:
    """Copy users, chats, members and messages into an empty warehouse without validation."""
    return plain.basic_load(Snapshot(spark, folder).star(), Warehouse.scratch(spark))


def rejected_items(spark: SparkSession, folder: str) -> DataFrame:
    """Return the items a full load quarantines, each with the field that failed validation."""
    warehouse = Warehouse.scratch(spark)
    full.quarantine_rejected_items(Snapshot(spark, folder).read(API_PAGES), warehouse)
    return cleaning.read_rejected_items(warehouse)


def reconcile_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Count the source-only, warehouse-only, differing and matching keys of each entity."""
    snapshot = Snapshot(spark, folder)
    return reconcile.reconcile(
        snapshot.read(API_PAGES), snapshot.star(), Warehouse.scratch(spark)
    )


def read_paged_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Paginate through each listing, allowing for retries, and report whether it is complete."""
    pages = Snapshot(spark, folder).read(API_PAGES)
    return listings.read_paged_listings(pages, Warehouse.scratch(spark))


def read_child_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Count the members, messages and reactions reachable from each extracted chat."""
    pages = Snapshot(spark, folder).read(API_PAGES)
    return listings.read_child_listings(pages, Warehouse.scratch(spark))


def normalize_timestamps(spark: SparkSession, folder: str) -> DataFrame:
    """Parse each extracted item's timestamp string into a UTC timestamp, day and hour."""
    return audits.normalize_timestamps(
        Snapshot(spark, folder).read(API_PAGES), LOAD_TIME
    )


def validation_report(spark: SparkSession, folder: str) -> DataFrame:
    """Count the extracted items that pass, trigger a warning or are rejected, by reason."""
    pages = Snapshot(spark, folder).read(API_PAGES)
    return audits.validation_report(pages, Warehouse.scratch(spark))


def check_constraints(spark: SparkSession, folder: str) -> DataFrame:
    """Count the extracted items that violate the service's key, not-null and length constraints."""
    return audits.check_constraints(Snapshot(spark, folder).read(API_PAGES))


def check_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rows that violate each of the eleven foreign keys."""
    return integrity.check_foreign_keys(
        Snapshot(spark, folder).star(), Warehouse.scratch(spark)
    )
