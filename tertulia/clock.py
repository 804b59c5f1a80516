"""Fixed reference times for running the named queries against a snapshot.

Jobs take their date or run time as an argument so that runs are reproducible.
The ``queries`` modules pass the values below.
"""

from datetime import UTC, datetime

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
SNAPSHOT_TIME = datetime(2024, 1, 31, tzinfo=UTC)
REPORT_DAY = SNAPSHOT_TIME.date()
LOAD_TIME = datetime(2024, 2, 4, tzinfo=UTC)


def utc_now() -> datetime:
    return datetime.now(UTC)


def parse_utc(text: str) -> datetime:
    """Parse an ISO 8601 date or timestamp to UTC, assuming UTC if it has no offset."""
    parsed = datetime.fromisoformat(text)
    return parsed.astimezone(UTC) if parsed.tzinfo else parsed.replace(tzinfo=UTC)
