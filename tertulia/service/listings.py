"""The service's paginated listings, computed in bulk for all pages and all parents."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    count,
    dense_rank,
    desc,
    floor,
    lit,
    log2,
    max_by,
    min_by,
)

from tertulia.model import star as tables
from tertulia.model.service import MAX_BOOKING_PAGE_SIZE, MAX_PAGE_SIZE
from tertulia.model.table import Table
from tertulia.operators.joins import skew_aware_join, union_all
from tertulia.operators.ordered import top_k_cutoffs, first_per_group
from tertulia.operators.paging import check_page_size, with_page
from tertulia.runtime import written
from tertulia.sources.star import Star

# Resolution of the log-scale buckets for distance from a cursor; each is about 4% wider than the last.
_BANDS_PER_DOUBLING = 16


@dataclass(frozen=True)
class Listing:
    """The service's pagination settings for a table.

    Attributes:
        parent: Optional parent table. Rows are paginated separately for each parent row.
        newest_by: Timestamp column to sort by, descending. If None, rows sort by ascending id.
        min_pages: The ``total_pages`` reported for an empty list.
    """

    table: Table
    parent: Table | None = None
    newest_by: str | None = "created_at"
    default_page_size: int = 50
    max_page_size: int = MAX_PAGE_SIZE
    min_pages: int = 0

    @property
    def parent_key(self) -> list[str]:
        return list(self.parent.key) if self.parent else []

    @property
    def order(self) -> list[Column]:
        item_key = [name for name in self.table.key if name not in self.parent_key]
        if self.newest_by:
            return [desc(name) for name in (self.newest_by, *item_key)]
        return [asc(name) for name in item_key]

    def checked_size(self, page_size: int | None) -> int:
        size = self.default_page_size if page_size is None else page_size
        check_page_size(size, self.max_page_size)
        return size


_BY_ID = {
    "newest_by": None,
    "default_page_size": 250,
    "max_page_size": MAX_BOOKING_PAGE_SIZE,
    "min_pages": 1,
}

USER_LIST = Listing(tables.DIM_USERS)
CHAT_LIST = Listing(tables.DIM_CHATS)
MEMBER_LIST = Listing(
    tables.BRIDGE_CHAT_MEMBERS, tables.DIM_CHATS, newest_by="joined_at"
)
MESSAGE_LIST = Listing(tables.FACT_MESSAGES, tables.DIM_CHATS)
REACTION_LIST = Listing(tables.FACT_REACTIONS, tables.FACT_MESSAGES)
BOOKING_LIST = Listing(tables.FACT_BOOKINGS, **_BY_ID)
BOOKING_EVENT_LIST = Listing(tables.FACT_BOOKING_EVENTS, **_BY_ID)


def paged_items(
    star: Star, listing: Listing, *columns: str, page_size: int | None = None
) -> DataFrame:
    """Return each row's key, ``columns`` and pagination fields. Orphaned rows are excluded."""
    size = listing.checked_size(page_size)
    output_cols = dict.fromkeys([*listing.parent_key, *listing.table.key, *columns])
    required_cols = dict.fromkeys(filter(None, [*output_cols, listing.newest_by]))
    rows = star.rows(listing.table).select(*required_cols)
    if listing.parent:
        parents = star.rows(listing.parent).select(*listing.parent_key)
        rows = skew_aware_join(rows, parents, listing.parent_key, "semi")
    paged = with_page(rows, listing.parent_key, listing.order, size)
    return paged.select(*output_cols, "page", "item_no", "total", "total_pages")


def page_envelopes(
    star: Star, listing: Listing, page_size: int | None = None
) -> DataFrame:
    """Return one row per page with its item count, first and last id, and the list totals.

    The table must be keyed by a single id column. An empty list still produces a first page.
    """
    (id_col,) = listing.table.key
    items = paged_items(star, listing, page_size=page_size)
    parents = (
        star.rows(listing.parent) if listing.parent else items.sparkSession.range(1)
    )
    first_pages = parents.select(*listing.parent_key, lit(1).alias("page"))
    return (
        union_all([items, first_pages])
        .groupBy(*listing.parent_key, "page")
        .agg(
            count(id_col).cast("int").alias("item_count"),
            min_by(id_col, "item_no").alias(f"first_{id_col}"),
            max_by(id_col, "item_no").alias(f"last_{id_col}"),
            coalesce(F.max("total"), lit(0)).alias("total"),
            coalesce(F.max("total_pages"), lit(listing.min_pages)).alias("total_pages"),
        )
    )


def recent_messages(star: Star, limit: int = 100) -> DataFrame:
    """Return each chat's latest ``limit`` messages, numbered in chronological order."""
    newest_first = Window.partitionBy("chat_id").orderBy(
        desc("created_at"), desc("message_id")
    )
    # Duplicates share a dense rank, so each task can apply the limit before deduplication.
    latest = (
        star.scan(tables.FACT_MESSAGES)
        .withColumn("position", dense_rank().over(newest_first))
        .where(col("position") <= limit)
        .dropDuplicates(["chat_id", "message_id"])
    )
    item_no = (
        F.max("position").over(Window.partitionBy("chat_id")) - col("position") + 1
    )
    return latest.select(
        "message_id",
        "chat_id",
        item_no.alias("item_no"),
        "sender_id",
        "body",
        "created_at",
    )


def chat_cursors(actions: DataFrame) -> DataFrame:
    """Return the lowest client cursor (``last_id``) for each opened chat."""
    return (
        actions.where((col("kind") == "open_chat") & col("chat_id").isNotNull())
        .groupBy("chat_id")
        .agg(F.min(coalesce("message_id", lit(0))).alias("last_id"))
    )


def messages_after_cursor(
    star: Star, cursors: DataFrame, limit: int = 5000
) -> DataFrame:
    """Return the next ``limit`` messages by id after each chat's ``last_id``.

    Messages are first counted per id bucket to find a cutoff for each chat, so only the start of a
    large backlog has to be sorted.
    """
    distance = col("message_id").cast("decimal(20, 0)") - col("last_id")
    bucket = floor(log2(distance) * _BANDS_PER_DOUBLING)

    def scan_messages_after(cursor_df: DataFrame) -> DataFrame:
        joined = skew_aware_join(
            star.scan(tables.FACT_MESSAGES), written(cursor_df), "chat_id", "inner"
        )
        return joined.where(col("message_id") > col("last_id"))

    cutoffs = top_k_cutoffs(
        scan_messages_after(cursors),
        ["chat_id", "last_id"],
        bucket,
        "message_id",
        limit,
    )
    candidates = (
        scan_messages_after(cutoffs)
        .where(bucket <= col("last_band"))
        .select("message_id", "chat_id", "last_id", "sender_id", "created_at")
        .distinct()
    )
    return (
        first_per_group(candidates, ["chat_id"], ["message_id"], limit)
        .withColumnRenamed("position", "item_no")
        .select(
            "message_id", "chat_id", "last_id", "item_no", "sender_id", "created_at"
        )
    )
