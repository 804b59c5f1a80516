"""Backfills that reload a subset of the service's messages, followed by their reactions.

``messages`` and ``reactions`` are the service's source tables and may contain duplicates. Stored
rows outside the scope of a backfill are left unchanged.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc,
    lit,
    timestamp_micros,
    unix_micros,
)

from tertulia.functions.numbers import ceil_div, floor_div
from tertulia.functions.times import HOUR_MICROS
from tertulia.model.entities import MESSAGES, REACTIONS
from tertulia.model.service import MAX_PAGE_SIZE
from tertulia.model.star import FACT_MESSAGES, FACT_REACTIONS
from tertulia.operators.joins import skew_aware_join
from tertulia.operators.ordered import top_k_cutoffs
from tertulia.operators.paging import check_page_size, with_page
from tertulia.operators.versions import merge_versions
from tertulia.plans.cleaning import accepted, with_clean_text, with_rejection_reason
from tertulia.runtime import checkpoint, persisted
from tertulia.sources.star import with_message_chat
from tertulia.sources.warehouse import Warehouse


@contextmanager
def _reload_messages_and_reactions(
    warehouse: Warehouse, chosen: DataFrame, reactions: DataFrame
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Upsert the valid messages in ``chosen``, then their valid reactions.

    Yields the deduplicated messages with their rejection ``reason`` and the submitted reactions.
    Both stay cached until the context exits.
    """
    validated = MESSAGES.to_star(
        with_rejection_reason(chosen.dropDuplicates(["id"]), MESSAGES)
    )
    with persisted(validated):
        valid_reactions = accepted(with_rejection_reason(reactions, REACTIONS))
        matched_reactions = with_message_chat(
            valid_reactions, accepted(validated), "inner"
        )
        deduplicated = matched_reactions.dropDuplicates(list(FACT_REACTIONS.key))
        with persisted(
            REACTIONS.to_star(with_clean_text(deduplicated, REACTIONS))
        ) as submitted:
            warehouse.upsert(FACT_MESSAGES, accepted(validated))
            latest_reactions = merge_versions(
                submitted, FACT_REACTIONS, col("created_at")
            )
            warehouse.upsert(FACT_REACTIONS, latest_reactions)
            yield validated, submitted


def chats_with_failed_fetches(pages: DataFrame) -> DataFrame:
    """Return the ``chat_id`` of every chat with a failed request for messages."""
    is_failed = (col("entity") == MESSAGES.name) & ~col("status").eqNullSafe(200)
    return pages.where(is_failed).select("chat_id").dropna().distinct()


def reload_chats(
    messages: DataFrame, reactions: DataFrame, warehouse: Warehouse, chat_ids: DataFrame
) -> DataFrame:
    """Reload all messages and reactions of the chats in ``chat_ids``; return counts per chat."""
    chats = chat_ids.select("chat_id").distinct()
    selected = skew_aware_join(messages, chats, "chat_id", "semi")
    with _reload_messages_and_reactions(warehouse, selected, reactions) as (
        validated,
        submitted,
    ):
        message_counts = validated.groupBy("chat_id").agg(
            count("*").alias("messages_processed"),
            ceil_div(count("*"), MAX_PAGE_SIZE).alias("total_pages"),
            count_if(col("reason").isNull()).alias("messages_loaded"),
        )
        reaction_counts = submitted.groupBy("chat_id").agg(
            count("*").alias("reactions_loaded")
        )
        summary = chats.join(message_counts, "chat_id", "left")
        return checkpoint(summary.join(reaction_counts, "chat_id", "left").fillna(0))


def backfill_chat_pages(
    messages: DataFrame,
    reactions: DataFrame,
    warehouse: Warehouse,
    *,
    chat_id: int,
    first_page: int = 1,
    last_page: int = 1,
    page_size: int = MAX_PAGE_SIZE,
) -> DataFrame:
    """Reload an inclusive range of a chat's pages, newest first; return the messages loaded."""
    check_page_size(page_size)
    if not 1 <= first_page <= last_page:
        raise ValueError(f"pages {first_page} to {last_page} are no range")
    chat_messages = messages.where(col("chat_id") == chat_id)
    # Use hourly counts to find a time cutoff for the page range and avoid sorting older messages.
    hour_bucket = -floor_div(unix_micros("created_at"), HOUR_MICROS)
    (cutoff_bucket,) = top_k_cutoffs(
        chat_messages, [], hour_bucket, "id", last_page * page_size
    ).first()
    cutoff_time = timestamp_micros(lit(-(cutoff_bucket or 0) * HOUR_MICROS))
    chat_messages = chat_messages.where(col("created_at") >= cutoff_time)
    sort_keys = chat_messages.select("id", "created_at").distinct()
    selected_ids = (
        with_page(sort_keys, [], [desc("created_at"), desc("id")], page_size)
        .where(col("page").between(first_page, last_page))
        .select("id", col("page").cast("int"))
    )
    with _reload_messages_and_reactions(
        warehouse,
        skew_aware_join(chat_messages, selected_ids, "id", "inner"),
        reactions,
    ) as loaded:
        validated, submitted = loaded
        reaction_counts = submitted.groupBy("message_id").agg(
            count_distinct("user_id", "emoji").alias("reactions_stored")
        )
        columns = [
            "message_id",
            "chat_id",
            "page",
            "message_length",
            "created_day",
            "created_hour",
        ]
        summary = (
            accepted(validated)
            .select(*columns)
            .join(reaction_counts, "message_id", "left")
        )
        return checkpoint(summary.fillna({"reactions_stored": 0}))
