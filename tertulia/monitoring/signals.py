"""API, database and host health signals computed from metric samples.

Rates are always computed per series and then summed, as summing first would hide counter resets.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    col,
    count,
    inline,
    lit,
    max_by,
    struct,
    try_divide,
    when,
)

from tertulia.monitoring.ingest import is_of_service
from tertulia.monitoring.labels import (
    ROUTE_LABELS,
    STATUS_LABELS,
    LabelName,
    matches_any_selector,
    is_chat_route,
    is_metric,
    is_server_error,
    is_user_database,
    label,
    label_text,
)
from tertulia.monitoring.series import (
    EVERY_MINUTE,
    Grid,
    histogram_quantiles,
    instant_rates,
    latest_values,
    rates,
    pivot_metrics,
    sum_by,
    threshold_status,
)

REQUESTS = "http_requests_total"
REQUEST_DURATIONS = "http_request_duration_seconds_bucket"
REQUESTS_IN_FLIGHT = "http_requests_in_progress"
OPEN_SOCKETS = "websocket_active_connections"
DATABASE_CONNECTIONS = "pg_stat_database_numbackends"

QUANTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}

# Status thresholds for each signal, mapping an inclusive lower bound to a colour.
ERROR_RATE_STEPS = {0.1: "yellow", 1.0: "red"}
CONNECTION_STEPS = {50: "yellow", 100: "red"}
CACHE_HIT_STEPS = {0.8: "yellow", 0.95: "green"}

# Round sums to this many decimal places so floating-point error cannot cross a threshold.
_SIGNIFICANT_PLACES = 9


def counter_rates(samples: DataFrame, grid: Grid = EVERY_MINUTE) -> DataFrame:
    """Compute the per-second rate of each series whose metric name ends in ``_total``."""
    return rates(samples.where(col("metric").endswith("_total")), grid).select(
        "metric", "instance", label_text(), "t", col("value").alias("rate")
    )


def request_rates(
    samples: DataFrame,
    grid: Grid = EVERY_MINUTE,
    by: Sequence[str] = ("method", "handler"),
) -> DataFrame:
    """Compute requests per second across all instances, grouped by the ``by`` labels."""
    per_series = rates(samples.where(is_metric(REQUESTS)), grid)
    return sum_by(per_series, *by).withColumnRenamed("value", "rate")


def service_traffic(
    samples: DataFrame,
    grid: Grid = EVERY_MINUTE,
    service: str = "api",
    route_label: LabelName = ROUTE_LABELS,
    status_label: LabelName = STATUS_LABELS,
) -> DataFrame:
    """Compute a service's per-second ``requests``, ``errors`` and ``routes`` rates in one pass."""

    def build_series_key(panel: str, method: Column, route: Column) -> Column:
        return struct(
            lit(panel).alias("panel"), method.alias("method"), route.alias("route")
        )

    blank = lit("")
    series_keys = array(
        build_series_key("requests", blank, blank),
        when(is_server_error(status_label), build_series_key("errors", blank, blank)),
        build_series_key("routes", label("method"), label(route_label)),
    )
    return (
        rates(samples.where(is_metric(REQUESTS) & is_of_service(service)), grid)
        .select("t", "value", inline(array_compact(series_keys)))
        .groupBy("panel", "method", "route", "t")
        .agg(F.sum("value").alias("rate"))
    )


def is_server_error_count(status_label: str = "status") -> Column:
    return is_metric(REQUESTS) & is_server_error(status_label)


def server_error_rate(
    samples: DataFrame, grid: Grid = EVERY_MINUTE, status_label: str = "status"
) -> DataFrame:
    """Compute server errors per second across all instances, with a threshold status."""
    errors = sum_by(rates(samples.where(is_server_error_count(status_label)), grid))
    status = threshold_status(
        F.round("value", _SIGNIFICANT_PLACES), "green", ERROR_RATE_STEPS
    )
    return errors.select("t", col("value").alias("error_rate"), status.alias("status"))


def chat_error_percent(
    samples: DataFrame,
    grid: Grid = EVERY_MINUTE,
    route_label: str = "handler",
    status_label: str = "status",
) -> DataFrame:
    """Compute the percentage of chat route requests that return a server error."""
    errors = when(is_server_error(status_label), col("value")).otherwise(0.0)
    return (
        rates(samples.where(is_metric(REQUESTS) & is_chat_route(route_label)), grid)
        .groupBy("t")
        .agg(F.sum("value").alias("total_rate"), F.sum(errors).alias("error_rate"))
        .withColumn("error_pct", try_divide(col("error_rate") * 100, "total_rate"))
    )


def latency_quantiles(
    samples: DataFrame, grid: Grid = EVERY_MINUTE, by: Sequence[str] = ("handler",)
) -> DataFrame:
    """Compute median and tail request latency in seconds, grouped by the ``by`` labels."""
    buckets = rates(samples.where(is_metric(REQUEST_DURATIONS)), grid)
    with_labels = buckets.withColumns({name: label(name) for name in by})
    return histogram_quantiles(with_labels, by, QUANTILES)


def transaction_rate(samples: DataFrame, grid: Grid = EVERY_MINUTE) -> DataFrame:
    """Compute commits, rollbacks and total transactions per second for each user database."""
    metrics = {
        "commit_rate": "pg_stat_database_xact_commit",
        "rollback_rate": "pg_stat_database_xact_rollback",
    }
    per_series = rates(
        samples.where(is_metric(*metrics.values()) & is_user_database()), grid
    )
    total = col("commit_rate") + col("rollback_rate")
    return pivot_metrics(per_series, ["instance", "labels", "t"], metrics).select(
        "instance", label_text(), "t", *metrics, total.alias("total_rate")
    )


def cache_hit_ratio(samples: DataFrame, grid: Grid = EVERY_MINUTE) -> DataFrame:
    """Compute the buffer cache hit ratio across user databases, with a threshold status."""
    metrics = {
        "hit_rate": "pg_stat_database_blks_hit",
        "read_rate": "pg_stat_database_blks_read",
    }
    per_series = rates(
        samples.where(is_metric(*metrics.values()) & is_user_database()), grid
    )
    return (
        pivot_metrics(per_series, ["t"], metrics)
        .withColumn(
            "hit_ratio", try_divide("hit_rate", col("hit_rate") + col("read_rate"))
        )
        .withColumn("status", threshold_status("hit_ratio", "red", CACHE_HIT_STEPS))
    )


def cpu_percent(samples: DataFrame, grid: Grid = EVERY_MINUTE) -> DataFrame:
    """Compute CPU utilization across all cores and hosts from their instant idle rates."""
    idle = samples.where(
        is_metric("node_cpu_seconds_total") & (label("mode") == "idle")
    )
    return (
        instant_rates(idle, grid)
        .groupBy("t")
        .agg(
            count("*").alias("series_count"),
            (100 - avg("value") * 100).alias("cpu_pct"),
        )
    )


def memory_percent(samples: DataFrame, grid: Grid = EVERY_MINUTE) -> DataFrame:
    """Compute each host's memory utilization percentage from its available and total memory."""
    metrics = {
        "available": "node_memory_MemAvailable_bytes",
        "total": "node_memory_MemTotal_bytes",
    }
    gauges = latest_values(samples.where(is_metric(*metrics.values())), grid)
    used_pct = (1 - try_divide("available", "total")) * 100
    return pivot_metrics(gauges, ["instance", "labels", "t"], metrics).select(
        "instance", label_text(), "t", used_pct.alias("memory_pct")
    )


def database_gauges(samples: DataFrame, grid: Grid = EVERY_MINUTE) -> DataFrame:
    """Return connections, size, active queries, dead tuples and replication lag per series."""
    is_selected = matches_any_selector(
        [
            (DATABASE_CONNECTIONS, is_user_database()),
            ("pg_database_size_bytes", is_user_database()),
            ("pg_stat_activity_count", label("state") == "active"),
            ("pg_stat_user_tables_n_dead_tup", None),
            ("pg_replication_lag", None),
        ]
    )
    return latest_values(samples.where(is_selected), grid).select(
        "metric", "instance", label_text(), "t", "value", "sampled_at"
    )


def gauge_totals(samples: DataFrame, grid: Grid = EVERY_MINUTE) -> DataFrame:
    """Sum in-flight requests, open sockets per chat, and database connections (with status)."""
    is_connections = is_metric(DATABASE_CONNECTIONS)
    is_selected = matches_any_selector(
        [
            (REQUESTS_IN_FLIGHT, None),
            (OPEN_SOCKETS, None),
            (DATABASE_CONNECTIONS, is_user_database()),
        ]
    )
    chat_label = when(is_metric(OPEN_SOCKETS), label("chat_id")).otherwise("")
    status = when(is_connections, threshold_status("total", "green", CONNECTION_STEPS))
    return (
        latest_values(samples.where(is_selected), grid)
        .groupBy("metric", chat_label.alias("chat_label"), "t")
        .agg(F.sum("value").alias("total"), count("*").alias("series_count"))
        .withColumn("status", status)
    )


def series_summary(samples: DataFrame, grid: Grid = EVERY_MINUTE) -> DataFrame:
    """Compute each series' point count and latest, mean and maximum value on the grid."""
    aggs = {
        "points": count("*"),
        "latest_value": max_by("value", "t"),
        "mean_value": avg("value"),
        "max_value": F.max("value"),
    }
    return (
        latest_values(samples, grid)
        .groupBy("metric", "instance", "labels")
        .agg(*(agg.alias(name) for name, agg in aggs.items()))
        .select("metric", "instance", label_text(), *aggs)
    )
