"""Reports on bookings and booking events. Statuses and types are matched exactly."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    lit,
)

from tertulia.functions.numbers import percent
from tertulia.model.service import CANCELLED, CONFIRMED, PENDING
from tertulia.reports.shared import in_last_days, row_count
from tertulia.sources.star import Star

NO_TYPE_LABEL = "Sin tipo"


def _status_counts(*statuses: str) -> list[Column]:
    """Return aggregates for ``booking_count`` and each status, aliased to its lowercase name."""
    by_status = [
        count_if(col("status") == status).alias(status.lower()) for status in statuses
    ]
    return [count("*").alias("booking_count"), *by_status]


def bookings_by_status(star: Star) -> DataFrame:
    """Count bookings per status, with the percentage of the total."""
    return (
        star.bookings()
        .groupBy("status")
        .agg(*_status_counts())
        .withColumn("total", row_count(star.bookings()))
        .select(
            "status", "booking_count", percent("booking_count", "total").alias("pct")
        )
        .orderBy(desc("booking_count"), "status")
    )


def bookings_by_type(star: Star) -> DataFrame:
    """Count bookings per type, broken down by status. Null types form a separate group."""
    return (
        star.bookings()
        .groupBy(
            "booking_type", coalesce("booking_type", lit(NO_TYPE_LABEL)).alias("label")
        )
        .agg(*_status_counts(CONFIRMED, PENDING, CANCELLED))
        .orderBy(desc("booking_count"), "booking_type")
    )


def bookings_per_day(star: Star, as_of: date, days: int = 30) -> DataFrame:
    """Count recent bookings by creation date, broken down by status."""
    return (
        star.bookings()
        .where(in_last_days(as_of, days))
        .groupBy("created_day")
        .agg(*_status_counts(CONFIRMED, PENDING))
        .orderBy("created_day")
    )


def top_booking_users(star: Star, limit: int = 10) -> DataFrame:
    """Return the users with the most bookings, excluding those not in the user dimension."""
    return (
        star.users()
        .select("user_id", "handle", "display_name")
        .join(
            star.bookings().groupBy("user_id").agg(*_status_counts(CONFIRMED, PENDING)),
            "user_id",
        )
        .orderBy(desc("booking_count"), "user_id")
        .limit(limit)
    )


def booking_events_by_type(star: Star) -> DataFrame:
    """Count events and distinct bookings per event type."""
    distinct_bookings = count_distinct("booking_id").alias("distinct_bookings")
    return (
        star.booking_events()
        .groupBy("event_type")
        .agg(count("*").alias("event_count"), distinct_bookings)
        .orderBy(desc("event_count"), "event_type")
    )
