"""Read fetched pages as an API client would, following pagination and parent-child relations."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    bool_and,
    coalesce,
    col,
    count,
    count_if,
    lit,
    min_by,
    when,
)

from tertulia.model.entities import (
    CHATS,
    ENTITIES,
    MEMBERS,
    MESSAGES,
    REACTIONS,
    Entity,
)
from tertulia.model.table import Table
from tertulia.operators.joins import skew_aware_join, union_all, with_match_flag
from tertulia.operators.versions import keep_first_versions
from tertulia.plans.cleaning import with_parsed_times
from tertulia.runtime import checkpoint, run_in_parallel, written
from tertulia.sources.pages import item_fields, page_items, explode_items, with_envelope
from tertulia.sources.warehouse import Warehouse


def _item_table(
    prefix: str, entity: Entity, context_columns: Mapping[str, str]
) -> Table:
    key_columns = {"fetch_id": "bigint", "item_no": "int"}
    columns = {**key_columns, **context_columns, **entity.source.columns}
    return Table(f"{prefix}_{entity.name}", columns, key=tuple(key_columns))


def listed_table(entity: Entity) -> Table:
    """Return the table that ``read_paged_listings`` writes an entity's items to."""
    return _item_table(
        "listed", entity, {"listing_id": "bigint", "listing_complete": "boolean"}
    )


def reached_table(entity: Entity) -> Table:
    """Return the table that ``read_child_listings`` writes an entity's items to."""
    parent_columns = {"listed_chat_id": "bigint", "listed_message_id": "bigint"}
    return _item_table("reached", entity, parent_columns)


def _fetch_metadata(envelopes: DataFrame) -> DataFrame:
    """Select each fetch's metadata. ``item_count`` is null if it returned no usable page."""
    item_count = array_size("items")
    is_last = (item_count == 0) | (col("page") >= coalesce("total_pages", lit(1)))
    return envelopes.select(
        "listing_id",
        "page",
        "fetch_id",
        "entity",
        item_count.alias("item_count"),
        is_last.alias("is_last"),
    )


def _pages_read(fetches: DataFrame) -> DataFrame:
    """Return the fetches used when paginating from page 1, flagged with ``listing_complete``.

    Pagination stops at the final page or at the first gap. Both conditions depend only on a page
    and the next one, so no single task has to scan a long listing.
    """
    usable = fetches.where(col("item_count").isNotNull() & (col("page") >= 1))
    responses = keep_first_versions(usable, ["listing_id", "page"], col("fetch_id"))
    next_pages = responses.select("listing_id", (col("page") - 1).alias("page"))
    flagged = with_match_flag(
        responses, "continues", next_pages, ["listing_id", "page"]
    )
    stop_page = when(col("is_last") | ~col("continues"), col("page"))
    page_ranges = (
        flagged.groupBy("listing_id")
        .agg(
            F.min("page").alias("first_page"),
            F.min(stop_page).alias("last_page"),
            min_by("is_last", stop_page).alias("listing_complete"),
        )
        .where(col("first_page") == 1)
    )
    return skew_aware_join(responses, page_ranges, "listing_id", "inner").where(
        col("page") <= col("last_page")
    )


def _summarize_listings(fetches: DataFrame, pages_read: DataFrame) -> DataFrame:
    listings = fetches.groupBy("listing_id").agg(
        min_by("entity", "fetch_id").alias("entity"),
        count_if(col("item_count").isNull()).alias("failed_fetches"),
    )
    pagination_stats = pages_read.groupBy("listing_id").agg(
        count("*").alias("pages_read"),
        F.sum("item_count").alias("item_count"),
        bool_and("listing_complete").alias("complete"),
    )
    return (
        listings.join(pagination_stats, "listing_id", "left")
        .fillna({"pages_read": 0, "item_count": 0, "complete": False})
        .select(
            "listing_id",
            "entity",
            "pages_read",
            "item_count",
            "complete",
            "failed_fetches",
        )
    )


def listing_outcomes(pages: DataFrame) -> DataFrame:
    """Return one row per listing with its pagination progress and whether it is complete."""
    fetches = written(_fetch_metadata(with_envelope(pages)))
    return _summarize_listings(fetches, _pages_read(fetches))


def read_paged_listings(pages: DataFrame, output: Warehouse) -> DataFrame:
    """Paginate through every listing, allowing for retries, and return ``listing_outcomes``.

    The first usable fetch of each page is used. Items are written to one typed table per entity
    and flagged with ``listing_complete``, so a listing with a missing page is not mistaken for a
    complete one. Response bodies are parsed once and joined only to the few fetches that are unused
    or belong to an incomplete listing.
    """
    envelopes = written(with_envelope(pages, item_fields(*ENTITIES)).drop("body"))
    fetches = written(_fetch_metadata(envelopes))
    pages_read = written(_pages_read(fetches))
    anomalies = written(
        fetches.where(col("item_count") > 0)
        .join(pages_read.select("fetch_id", "listing_complete"), "fetch_id", "left")
        .where(~col("listing_complete").eqNullSafe(True))
        .select("fetch_id", col("listing_complete").isNull().alias("unused"))
    )

    def write_items(entity: Entity) -> None:
        usable = envelopes.where(
            (col("entity") == entity.name) & col("items").isNotNull()
        )
        used = usable.join(anomalies, "fetch_id", "left").where(
            ~col("unused").eqNullSafe(True)
        )
        items = explode_items(
            used.withColumn("listing_complete", col("unused").isNull())
        )
        output.overwrite(listed_table(entity), with_parsed_times(items, entity))

    run_in_parallel(
        output.spark, *(partial(write_items, entity) for entity in ENTITIES)
    )
    return _summarize_listings(fetches, pages_read)


def _count_reachable_items(
    chats: DataFrame, members: DataFrame, messages: DataFrame, reactions: DataFrame
) -> DataFrame:
    reaction_counts = reactions.groupBy(col("listed_message_id").alias("id")).agg(
        count("*").alias("reaction_items")
    )
    message_counts = messages.groupBy("listed_chat_id", "id").agg(
        count("*").alias("message_items")
    )
    partial_counts = [
        chats,
        members.select("listed_chat_id", lit(1).alias("member_items")),
        skew_aware_join(message_counts, reaction_counts, "id").withColumn(
            "distinct_messages", col("id").isNotNull().cast("int")
        ),
    ]
    count_columns = (
        "member_items",
        "message_items",
        "distinct_messages",
        "reaction_items",
    )
    return (
        union_all(partial_counts)
        .groupBy(col("listed_chat_id").alias("chat_id"))
        .agg(*(F.sum(name).alias(name) for name in count_columns))
        .fillna(0)
    )


def read_child_listings(pages: DataFrame, output: Warehouse) -> DataFrame:
    """Read the members and messages of extracted chats, then the reactions to those messages.

    Reachable items are written without validation to typed tables, with their parent chat in
    ``listed_chat_id``. Returns the item counts per chat. If several chats list the same message,
    its reactions count toward each chat but are written once, under the chat that listed it first.
    """
    chat_items = page_items(pages, CHATS).where(col("id") != 0)
    chats = checkpoint(chat_items.select(col("id").alias("listed_chat_id")).distinct())

    def read_child_items(entity: Entity) -> DataFrame:
        return skew_aware_join(
            page_items(pages, entity), chats, "listed_chat_id", "semi"
        )

    def write_items(entity: Entity, items: DataFrame) -> DataFrame:
        output.overwrite(reached_table(entity), with_parsed_times(items, entity))
        return output.read(reached_table(entity))

    members, messages = run_in_parallel(
        output.spark,
        lambda: write_items(MEMBERS, read_child_items(MEMBERS)),
        lambda: write_items(MESSAGES, read_child_items(MESSAGES)),
    )
    message_chats = messages.groupBy(col("id").alias("listed_message_id")).agg(
        min_by("listed_chat_id", "fetch_id").alias("listed_chat_id")
    )
    reaction_items = page_items(pages, REACTIONS).drop("listed_chat_id")
    reactions = write_items(
        REACTIONS,
        skew_aware_join(reaction_items, message_chats, "listed_message_id", "inner"),
    )
    return _count_reachable_items(chats, members, messages, reactions)
