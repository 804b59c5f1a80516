"""Booking exports in the service's JSON response format."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    collect_list,
    sort_array,
    struct,
)

from tertulia.functions.json_text import json_object
from tertulia.functions.times import iso_text
from tertulia.model.star import FACT_BOOKING_EVENTS, FACT_BOOKINGS
from tertulia.runtime import checkpoint
from tertulia.sources.star import Star


def booking_records(star: Star) -> DataFrame:
    """Serialize each booking, regardless of status, as a JSON ``record`` with events sorted by id.

    A record is a single value, so all of a booking's events are collected in one task.
    """
    event = struct(
        col("event_id").alias("id"),
        "event_type",
        iso_text("created_at").alias("created_at"),
    )
    events_by_booking = (
        star.rows(FACT_BOOKING_EVENTS)
        .groupBy("booking_id")
        .agg(sort_array(collect_list(event)).alias("events"))
    )
    record = json_object(
        col("booking_id").alias("id"),
        "message_id",
        "user_id",
        "chat_id",
        "booking_type",
        iso_text("booking_date").alias("booking_date"),
        "status",
        iso_text("created_at").alias("created_at"),
        "events",
    )
    event_count = array_size("events").cast("bigint")
    return (
        star.rows(FACT_BOOKINGS)
        .join(events_by_booking, "booking_id", "left")
        .withColumn("events", coalesce("events", array()))
        .select("booking_id", event_count.alias("event_count"), record.alias("record"))
    )


def export_bookings_json(star: Star, output_dir: str) -> DataFrame:
    """Overwrite ``<output_dir>/bookings`` with the records as JSON Lines, and return them."""
    records = checkpoint(booking_records(star))
    records.select("record").write.mode("overwrite").text(f"{output_dir}/bookings")
    return records
