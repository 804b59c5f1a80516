"""Create bookings from requests, along with their initial events and bot confirmations."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, format_string, lit

from tertulia.model.entities import BOOKINGS, MESSAGES
from tertulia.model.service import BOT_USER_ID
from tertulia.model.star import FACT_BOOKING_EVENTS, FACT_BOOKINGS, FACT_MESSAGES
from tertulia.model.table import Table
from tertulia.operators.ids import Origin, with_new_id
from tertulia.operators.joins import union_all, filter_to_key_range
from tertulia.runtime import run_in_parallel, written
from tertulia.sources.star import Scan, Star
from tertulia.sources.warehouse import Warehouse

# Template for the bot's confirmation message. The leading space is intentional.
CONFIRMATION = " Booking #%d creado exitosamente."

BOOKING_COLUMNS = (
    "message_id",
    "booking_id",
    "chat_id",
    "user_id",
    "booking_type",
    "booking_date",
    "status",
)


def _assign_ids(
    df: DataFrame, table: Table, known: Scan, *match_cols: str
) -> DataFrame:
    """Add the key column of ``table`` to ``df``, derived from the source message id in ``cause``."""
    (key_col,) = table.key
    return with_new_id(
        df, key_col, Origin.MESSAGE, "cause", stored=known(table), witness=match_cols
    )


def build_new_bookings(requests: DataFrame, known: Scan) -> DataFrame:
    """Return requests whose message has no booking in ``known``, each with a new ``booking_id``.

    Bot messages are skipped: a confirmation contains a keyword and would trigger another booking.
    Existing bookings are prefiltered to the requested messages, so small batches don't shuffle them.
    """
    requests = written(requests.where(col("user_id") != BOT_USER_ID))
    in_range = filter_to_key_range(known(FACT_BOOKINGS), requests, "message_id").select(
        "message_id"
    )
    booked = in_range.join(requests, "message_id", "semi")
    unbooked = requests.join(booked, "message_id", "anti").withColumn(
        "cause", col("message_id")
    )
    return _assign_ids(written(unbooked), FACT_BOOKINGS, known, "message_id").select(
        *BOOKING_COLUMNS
    )


def _store_events(bookings: DataFrame, known: Scan, warehouse: Warehouse) -> None:
    events = bookings.withColumn("event_type", lit("created"))
    events_with_ids = _assign_ids(
        events, FACT_BOOKING_EVENTS, known, "booking_id", "event_type"
    )
    warehouse.insert_new(FACT_BOOKING_EVENTS, events_with_ids)


def _store_confirmations(
    bookings: DataFrame, known: Scan, warehouse: Warehouse
) -> None:
    replies = bookings.select(
        "cause",
        "chat_id",
        lit(BOT_USER_ID).cast("bigint").alias("sender_id"),
        col("confirmation").alias("body"),
        "created_at",
        lit(None).alias("edited_at"),
        lit(None).alias("reply_to_id"),
    )
    replies_with_ids = _assign_ids(
        MESSAGES.to_star(replies), FACT_MESSAGES, known, "sender_id", "body"
    )
    warehouse.insert_new(FACT_MESSAGES, replies_with_ids)


def create_bookings(
    requests: DataFrame,
    warehouse: Warehouse,
    now: datetime,
    *,
    service: Star | None = None,
    confirm: bool = False,
) -> DataFrame:
    """Insert a booking and a ``created`` event for each new request; return the new bookings.

    With ``confirm``, also insert a confirmation message from the bot. Each record gets an id that is
    unused in its warehouse table and in the bookings or messages of ``service``. Ids are derived
    from the message id, so reruns are idempotent. The booking is written last because it marks the
    message as processed for later runs.
    """

    def read_existing(table: Table) -> DataFrame:
        if service is None or table is FACT_BOOKING_EVENTS:
            return warehouse.read(table)
        return union_all([warehouse.read(table), service.scan(table)])

    bookings = build_new_bookings(requests, read_existing)
    if confirm:
        bookings = bookings.withColumn(
            "confirmation", format_string(CONFIRMATION, "booking_id")
        )
    facts = bookings.withColumns({"created_at": lit(now), "cause": col("message_id")})
    facts = BOOKINGS.to_star(facts)

    steps = (_store_events, _store_confirmations) if confirm else (_store_events,)
    run_in_parallel(
        warehouse.spark,
        *(partial(step, facts, read_existing, warehouse) for step in steps),
    )
    warehouse.insert_new(FACT_BOOKINGS, facts)
    return bookings
