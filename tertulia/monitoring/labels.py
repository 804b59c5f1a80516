"""Helpers to filter and name series by their ``labels`` map. Null values count as missing."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit

from tertulia.functions.logic import any_of
from tertulia.functions.text import format_map_entries, sorted_map_entries

# Exporters use different names for these labels. The first one present takes precedence.
ROUTE_LABELS = ("endpoint", "handler")
STATUS_LABELS = ("status_code", "status")

LabelName = str | Sequence[str]


def is_metric(*names: str) -> Column:
    return col("metric").isin(*names)


def matches_any_selector(selectors: Iterable[tuple[str, Column | None]]) -> Column:
    """Match series against any selector, given as a metric name and an optional label condition."""
    metrics, conditions = zip(*selectors, strict=True)
    predicates = (
        is_metric(metric) if condition is None else is_metric(metric) & condition
        for metric, condition in zip(metrics, conditions, strict=True)
    )
    # The metric name filter is logically redundant, but it can be pushed down to the scan.
    return is_metric(*metrics) & any_of(predicates)


def label(name: LabelName) -> Column:
    """Return the first non-null value for the given label name or names, or an empty string."""
    names = [name] if isinstance(name, str) else name
    return coalesce(*(col("labels")[key] for key in names), lit(""))


def label_matches(name: LabelName, pattern: str) -> Column:
    """Check whether a label's entire value matches the regular expression ``pattern``."""
    return label(name).rlike(rf"(?s)\A(?:{pattern})\z")


def label_text() -> Column:
    """Format the labels as comma-separated ``key=value`` pairs, sorted by key."""
    return format_map_entries(sorted_map_entries("labels")).alias("label_text")


def is_user_database() -> Column:
    """Return a predicate that excludes PostgreSQL system databases."""
    return ~label_matches("datname", "template.*|postgres")


def is_server_error(status_label: LabelName = "status") -> Column:
    return label_matches(status_label, "5..")


def is_chat_route(route_label: LabelName = "handler") -> Column:
    return label(route_label).startswith("/chats")
