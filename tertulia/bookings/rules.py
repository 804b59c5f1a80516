"""Rules for extracting booking requests from messages.

Keywords match substrings of the lowercased body, without word boundaries or accent folding, so
"notebook" matches "book" and "vegetable" matches "table". Each rule accepts duplicate messages and
returns one request per matching message with a non-null sender. Bodies are processed in the scan
stage and never shuffled.
"""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    lower,
    regexp_extract,
    substring_index,
    timestamp_micros,
    unix_micros,
    when,
)

from tertulia.functions.logic import case_when
from tertulia.functions.text import contains_any, contains_any_ignore_case
from tertulia.functions.times import MINUTE_MICROS, parse_time, utc_day, utc_midnight
from tertulia.model.service import PENDING

# Keywords that signal booking intent. Longer forms, such as "reservar" or "booking", also match.
INTENT_KEYWORDS = (
    "reserva",
    "book",
    "agenda",
    "cita",
    "disponible",
    "disponibilidad",
    "necesito sala",
    "necesito habitación",
)

# Keywords that identify the booking type and date.
TYPE_KEYWORDS = {
    "room": ("sala", "room"),
    "table": ("mesa", "table"),
    "tour": ("tour",),
}
TOMORROW_KEYWORDS = ("mañana", "tomorrow")

DEFAULT_TYPE = "room"
GENERIC_TYPE = "generic"


def has_booking_intent() -> Column:
    return contains_any_ignore_case("body", INTENT_KEYWORDS)


def _match_booking_type(
    precedence: Sequence[str], default: str | None = None
) -> Column:
    cases = (
        (contains_any("lowered", TYPE_KEYWORDS[name]), name) for name in precedence
    )
    return case_when(cases, default)


def _date_if_tomorrow(now: datetime) -> Column:
    return when(
        contains_any("lowered", TOMORROW_KEYWORDS), lit(now + timedelta(days=1))
    )


def _build_requests(
    messages: DataFrame, booking_type: Column, booking_date: Column
) -> DataFrame:
    """Build one request per message. Both expressions may use ``lowered``, the lowercased body."""
    return (
        messages.where(col("sender_id").isNotNull())
        .withColumn("lowered", lower("body"))
        .select(
            "message_id",
            "chat_id",
            col("sender_id").alias("user_id"),
            booking_type.alias("booking_type"),
            lit(PENDING).alias("status"),
            booking_date.cast("timestamp").alias("booking_date"),
        )
        .dropDuplicates(["message_id"])
    )


def build_keyword_requests(messages: DataFrame) -> DataFrame:
    """Build an undated room request for each message with booking intent, as the web client does."""
    return _build_requests(
        messages.where(has_booking_intent()), lit(DEFAULT_TYPE), lit(None)
    )


def classified_requests(messages: DataFrame, now: datetime) -> DataFrame:
    """Build a room, tour, table or generic request per message, dated tomorrow if mentioned."""
    booking_type = _match_booking_type(("room", "tour", "table"), GENERIC_TYPE)
    return _build_requests(messages, booking_type, _date_if_tomorrow(now))


def detailed_requests(messages: DataFrame, now: datetime) -> DataFrame:
    """Build a request, with date and time, for each message that mentions a room, table or tour.

    The first ``YYYY-MM-DD`` in the text overrides "tomorrow". The first ``H:MM`` sets the time on
    that day, or today if no day is given. An invalid first match is ignored.
    """
    type_keywords = [
        keyword for keywords in TYPE_KEYWORDS.values() for keyword in keywords
    ]
    matched = messages.where(
        contains_any_ignore_case("body", type_keywords)
    ).withColumns(
        {
            "date_text": regexp_extract("body", r"\d{4}-\d\d-\d\d", 0),
            "time_text": regexp_extract("body", r"\d{1,2}:\d\d", 0),
        }
    )
    day = coalesce(parse_time("date_text"), _date_if_tomorrow(now))
    hour = substring_index("time_text", ":", 1).try_cast("bigint")
    minute = substring_index("time_text", ":", -1).try_cast("bigint")
    midnight_micros = unix_micros(utc_midnight(utc_day(coalesce(day, lit(now)))))
    booking_ts = timestamp_micros(
        midnight_micros + (hour * 60 + minute) * MINUTE_MICROS
    )
    booking_date = when((hour < 24) & (minute < 60), booking_ts).otherwise(day)
    return _build_requests(
        matched, _match_booking_type(("room", "table", "tour")), booking_date
    )
