"""Parse, truncate and format timestamps in UTC, regardless of the session time zone."""

from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    date_from_unix_date,
    left,
    lit,
    lpad,
    pmod,
    replace,
    right,
    timestamp_add,
    timestamp_micros,
    trunc,
    unix_date,
    unix_micros,
    unix_seconds,
    when,
)

from tertulia.functions.logic import ColumnOrName, as_column
from tertulia.functions.numbers import floor_div

SECOND_MICROS = 1_000_000
MINUTE_MICROS = 60 * SECOND_MICROS
HOUR_MICROS = 60 * MINUTE_MICROS
DAY_MICROS = 24 * HOUR_MICROS

_DATE = r"(?!0000)\d{4}-\d\d-\d\d"
_HOUR_MINUTE = r"(?:[01]\d|2[0-3]):[0-5]\d"
_ISO_TIME = rf"\A{_DATE}(?:[T ]{_HOUR_MINUTE}:[0-5]\d(?:\.\d{{1,6}})?(?:Z|[+-]{_HOUR_MINUTE})?)?\z"
_DATE_LENGTH = len("2024-01-31")
_OFFSET_LENGTH = len("+01:00")


def to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def midnight(day: date) -> datetime:
    return datetime.combine(day, time(), UTC)


def parse_time(text: ColumnOrName) -> Column:
    """Parse ISO 8601 ``text`` as a timestamp, returning null if it is invalid.

    Accepts a date alone, or followed by ``T`` or a space, a time with seconds, up to six fractional
    digits, and an optional ``Z`` or offset. Spark's cast would also accept partial values such as
    ``2024`` and ``12:30``, so the format is validated first.
    """
    text = as_column(text)
    length = F.length(text)
    offset = right(text, lit(_OFFSET_LENGTH))
    local_time = left(text, length - _OFFSET_LENGTH)

    def parse_with_suffix(value: Column, suffix: str) -> Column:
        return concat(value, lit(suffix)).try_cast("timestamp")

    offset_minutes = offset.try_cast("interval hour to minute").cast("bigint")
    utc_micros = (
        unix_micros(parse_with_suffix(local_time, "Z")) - offset_minutes * MINUTE_MICROS
    )
    return when(
        text.rlike(_ISO_TIME),
        when(length == _DATE_LENGTH, parse_with_suffix(text, "T00:00:00Z"))
        .when(text.endswith("Z"), text.try_cast("timestamp"))
        .when(
            offset.startswith("+") | offset.startswith("-"),
            timestamp_micros(utc_micros),
        )
        .otherwise(parse_with_suffix(text, "Z")),
    )


def iso_text(ts: ColumnOrName) -> Column:
    """Format ``ts`` like the service: ISO 8601 in UTC, no offset, and six or no fractional digits."""
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    datetime_str = timestamp_add("SECOND", unix_seconds(ts), epoch).cast("string")
    micros = pmod(unix_micros(ts), SECOND_MICROS)
    fraction_str = concat(lit("."), lpad(micros.cast("string"), 6, "0"))
    return concat(
        replace(datetime_str, lit(" "), lit("T")),
        when(micros > 0, fraction_str).otherwise(""),
    )


def utc_day(ts: ColumnOrName) -> Column:
    return date_from_unix_date(floor_div(unix_micros(ts), DAY_MICROS).cast("int"))


def utc_hour(ts: ColumnOrName) -> Column:
    return (pmod(unix_micros(ts), DAY_MICROS) / HOUR_MICROS).cast("smallint")


def utc_midnight(day: ColumnOrName) -> Column:
    return timestamp_micros(unix_date(day).cast("bigint") * DAY_MICROS)


def week_start(day: ColumnOrName) -> Column:
    """Return the Monday on or before ``day``."""
    return trunc(day, "week")


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    return unix_micros(end) - unix_micros(start)


def created_since(day: date) -> Column:
    """Match fact rows created on or after ``day``.

    The ``created_day`` predicate prunes partitions, and the ``created_at`` one skips row groups.
    """
    return (col("created_day") >= day) & (col("created_at") >= midnight(day))


def created_until(day: date) -> Column:
    """Match fact rows created on or before ``day``."""
    end = midnight(day + timedelta(days=1))
    return (col("created_day") <= day) & (col("created_at") < end)
