"""Booking jobs exposed as named queries over a snapshot folder."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from tertulia.bookings import funnel, intent_model, rules
from tertulia.bookings.opening import create_bookings
from tertulia.clock import SNAPSHOT_TIME
from tertulia.model.star import FACT_MESSAGES
from tertulia.runtime import scratch_folder
from tertulia.sources.snapshot import Snapshot
from tertulia.sources.warehouse import Warehouse

_TRAINING_CUTOFF = datetime(2024, 1, 10, tzinfo=UTC)


def book_from_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Classify every unbooked message, create a pending booking, and post a chat confirmation."""
    star = Snapshot(spark, folder).star()
    requests = rules.classified_requests(star.scan(FACT_MESSAGES), SNAPSHOT_TIME)
    return create_bookings(
        requests, Warehouse.scratch(spark), SNAPSHOT_TIME, service=star, confirm=True
    )


def book_detailed_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Create bookings for unbooked room, table and tour requests at the requested date and time."""
    star = Snapshot(spark, folder).star()
    requests = rules.detailed_requests(star.scan(FACT_MESSAGES), SNAPSHOT_TIME)
    return create_bookings(
        requests, Warehouse.scratch(spark), SNAPSHOT_TIME, service=star
    )


def extract_booking_details(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the booking type, date and time from messages that mention a room, table or tour."""
    messages = Snapshot(spark, folder).star().scan(FACT_MESSAGES)
    return rules.detailed_requests(messages, SNAPSHOT_TIME)


def booking_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Count messages at the intent, booked and confirmed stages, per week and chat type."""
    return funnel.booking_funnel(Snapshot(spark, folder).star())


def booking_intent_model(spark: SparkSession, folder: str) -> DataFrame:
    """Train the booking intent model on messages before 10 January, and score the rest."""
    star = Snapshot(spark, folder).star()
    return intent_model.train_and_score(
        star, _TRAINING_CUTOFF, scratch_folder(spark, "model")
    )
