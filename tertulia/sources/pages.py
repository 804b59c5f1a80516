"""Parse fetched API pages into response envelopes and their items.

A page's body is ``{items, total, page, page_size, total_pages}``, or just ``{items, total_pages}``
for bookings and their events. Only the two shared fields are needed, so one schema reads both.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    from_json,
    posexplode_outer,
    struct,
    transform,
    when,
)

from tertulia.functions.json_text import with_json_object
from tertulia.functions.times import utc_day
from tertulia.model.entities import Entity
from tertulia.model.table import ARRIVAL_COLUMNS, to_ddl

_ID_ONLY = {"id": "bigint"}

# These page columns are renamed to avoid collisions with item fields.
_PAGE_COLUMN_NAMES = {
    "chat_id": "listed_chat_id",
    "message_id": "listed_message_id",
    "status": "http_status",
}


def with_envelope(
    pages: DataFrame, item_fields: Mapping[str, str] = _ID_ONLY
) -> DataFrame:
    """Add ``items`` and ``total_pages``. ``items`` is null if the fetch returned no valid page."""
    item_type = f"struct<{to_ddl(item_fields)}>"
    parsed = with_json_object(
        pages,
        "_typed",
        "body",
        {"items": f"array<{item_type}>", "total_pages": "bigint"},
    )
    # A single non-object element makes the whole typed array null. Reparse such bodies element
    # by element so that the valid items are not lost.
    needs_fallback = col("_typed").isNotNull() & col("_typed.items").isNull()
    fallback_fields = {"items": "array<string>", "total_pages": "bigint"}
    reparsed = with_json_object(
        parsed, "_loose", when(needs_fallback, col("body")), fallback_fields
    )
    fallback_items = transform("_loose.items", lambda item: from_json(item, item_type))
    return reparsed.withColumns(
        {
            "items": coalesce("_typed.items", fallback_items),
            "total_pages": coalesce("_loose.total_pages", "_typed.total_pages"),
        }
    ).drop("_typed", "_loose")


def explode_items(envelopes: DataFrame) -> DataFrame:
    """Return one row per item with its page columns, 1-based ``item_no`` and item fields.

    A fetch that returned no valid page is kept as a single row for which ``is_item`` is false.
    """
    items = col("items")
    fetches = envelopes.drop("body", "total_pages").withColumnsRenamed(
        _PAGE_COLUMN_NAMES
    )
    page_cols = [name for name in fetches.columns if name != "items"]
    return (
        fetches.where(~array_size(items).eqNullSafe(0))
        .select(*page_cols, posexplode_outer(items))
        .select(*page_cols, (col("pos") + 1).alias("item_no"), "col.*")
    )


def is_item() -> Column:
    return col("item_no").isNotNull()


def item_fields(*entities: Entity) -> dict[str, str]:
    return {
        name: dtype for entity in entities for name, dtype in entity.item_fields.items()
    }


def items_and_failures(pages: DataFrame, *entities: Entity) -> DataFrame:
    """Parse the pages of ``entities`` in one pass and flatten them with ``explode_items``."""
    entity_pages = pages.where(col("entity").isin([entity.name for entity in entities]))
    return explode_items(with_envelope(entity_pages, item_fields(*entities)))


def page_items(pages: DataFrame, *entities: Entity) -> DataFrame:
    """Return the items from the valid pages of ``entities``."""
    return items_and_failures(pages, *entities).where(is_item())


def arrival_order() -> Column:
    """Return a sort key for the order in which items were extracted."""
    return struct("fetch_id", "item_no")


def with_arrival(items: DataFrame) -> DataFrame:
    """Set each item's provenance columns to its arrival order, which merges use to order versions."""
    return items.withColumns(dict.fromkeys(ARRIVAL_COLUMNS, arrival_order()))


def fetch_day() -> Column:
    return utc_day("fetched_at")
