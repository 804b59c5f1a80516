"""Create bookings from the live message stream."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tertulia.bookings.opening import create_bookings
from tertulia.bookings.rules import build_keyword_requests
from tertulia.clock import utc_now
from tertulia.model.entities import MESSAGES
from tertulia.sources.star import Star
from tertulia.sources.warehouse import Warehouse
from tertulia.streaming.runner import start_stream


def book_on_keywords(
    messages: DataFrame,
    warehouse: Warehouse,
    read_service: Callable[[], Star],
    *,
    every: str | None = None,
    run_time: datetime | None = None,
) -> StreamingQuery:
    """Create a pending booking for each message that matches a keyword and isn't already booked.

    Every batch calls ``read_service`` to load externally created bookings. A duplicate message,
    in any batch, maps to the same booking ID and is not stored twice.
    """

    def write_batch(batch_df: DataFrame, _: int) -> None:
        now = run_time or utc_now()
        create_bookings(
            build_keyword_requests(batch_df), warehouse, now, service=read_service()
        )

    fact_messages_df = MESSAGES.to_star(messages)
    return start_stream(
        fact_messages_df, warehouse, "book_on_keywords", write_batch, every
    )
