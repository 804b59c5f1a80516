"""Declarative dashboard panels that only filter and sum series.

Each function evaluates a list of panels in a single pass, so a series is read once regardless of
how many panels use it. The result has one row per ``panel``, ``legend`` and timestamp ``t``.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    concat_ws,
    format_string,
    inline,
    lit,
    map_filter,
    struct,
    when,
)

from tertulia.monitoring.labels import (
    ROUTE_LABELS,
    STATUS_LABELS,
    LabelName,
    matches_any_selector,
    is_chat_route,
    is_server_error,
    label,
    label_text,
)
from tertulia.monitoring.series import (
    EVERY_MINUTE,
    Grid,
    histogram_quantiles,
    latest_values,
    rates,
)
from tertulia.monitoring.signals import (
    OPEN_SOCKETS,
    QUANTILES,
    REQUEST_DURATIONS,
    REQUESTS,
)

Reader = Callable[[DataFrame, Grid], DataFrame]


@dataclass(frozen=True)
class Panel:
    """A panel of the ``metric`` series matching ``where``, optionally summed by labels ``by``."""

    name: str
    metric: str
    by: Sequence[LabelName] | None = None
    where: Callable[[], Column] | None = None

    def selector(self) -> tuple[str, Column | None]:
        return self.metric, self.where() if self.where else None

    def legend(self) -> Column:
        if self.by is None:
            return format_string("%s{%s}", "instance", label_text())
        return concat_ws(" ", *map(label, self.by)) if self.by else lit("")


_is_error = partial(is_server_error, STATUS_LABELS)
_is_chat = partial(is_chat_route, ROUTE_LABELS)

RATE_PANELS = (
    Panel("requests", REQUESTS, by=()),
    Panel("requests_by_status", REQUESTS, by=(STATUS_LABELS,)),
    Panel("server_errors", REQUESTS, by=(), where=_is_error),
    Panel("chat_requests", REQUESTS, by=(), where=_is_chat),
    Panel("chat_requests_by_route", REQUESTS, by=(ROUTE_LABELS,), where=_is_chat),
    Panel(
        "socket_connections_by_status", "websocket_connections_total", by=("status",)
    ),
    Panel("socket_deliveries", "websocket_messages_sent_total", by=()),
    Panel(
        "socket_deliveries_by_chat", "websocket_messages_sent_total", by=("chat_id",)
    ),
    Panel("report_queries", "metabase_queries_total"),
    Panel(
        "report_errors",
        "metabase_queries_total",
        where=lambda: label("status") == "error",
    ),
    Panel("dashboard_views", "metabase_dashboard_views_total"),
)

# These use a one-minute lookback window to show bursts.
BURST_PANELS = (Panel("report_queries_last_minute", "metabase_queries_total"),)

GAUGE_PANELS = (
    Panel("requests_served", REQUESTS, by=()),
    Panel("open_sockets", OPEN_SOCKETS, by=()),
    Panel("report_sessions", "metabase_active_sessions"),
    Panel("report_connections", "metabase_database_connections_active"),
    Panel("cluster_applications", "spark_master_apps_active"),
    Panel("cluster_workers", "spark_master_workers"),
    Panel("cluster_free_cores", "spark_master_cores_available"),
    Panel("cluster_free_memory", "spark_master_memory_available_bytes"),
    Panel("worker_memory", "spark_worker_memory_used_bytes"),
    Panel("worker_cores", "spark_worker_cores_used"),
    Panel("application_executors", "spark_application_executor_count"),
    Panel("job_duration", "spark_job_duration_seconds"),
)

LATENCY_PANELS = (
    Panel("request_latency", REQUEST_DURATIONS, by=()),
    Panel("chat_request_latency", REQUEST_DURATIONS, by=(), where=_is_chat),
    Panel("report_latency", "metabase_query_duration_seconds_bucket"),
)


def _filter_panel_samples(samples: DataFrame, panels: Sequence[Panel]) -> DataFrame:
    return samples.where(matches_any_selector(panel.selector() for panel in panels))


def _explode_by_panel(points: DataFrame, panels: Sequence[Panel]) -> DataFrame:
    """Explode each point into one row per matching panel, adding ``panel`` and ``legend``."""
    panel_structs = [
        when(
            matches_any_selector([panel.selector()]),
            struct(lit(panel.name).alias("panel"), panel.legend().alias("legend")),
        )
        for panel in panels
    ]
    return points.select("*", inline(array_compact(array(*panel_structs))))


def _sum_by_panel(
    samples: DataFrame, reader: Reader, panels: Sequence[Panel], grid: Grid
) -> DataFrame:
    return (
        _explode_by_panel(reader(_filter_panel_samples(samples, panels), grid), panels)
        .groupBy("panel", "legend", "t")
        .agg(F.sum("value").alias("value"))
    )


def rate_panels(samples: DataFrame, grid: Grid = EVERY_MINUTE) -> DataFrame:
    """Compute per-second rates for the request, WebSocket and Metabase panels."""
    bursts = _sum_by_panel(
        samples, rates, BURST_PANELS, replace(grid, window=timedelta(minutes=1))
    )
    return _sum_by_panel(samples, rates, RATE_PANELS, grid).unionByName(bursts)


def gauge_panels(samples: DataFrame, grid: Grid = EVERY_MINUTE) -> DataFrame:
    """Compute gauge values for the API, Metabase and Spark cluster panels."""
    return _sum_by_panel(samples, latest_values, GAUGE_PANELS, grid)


def latency_panels(samples: DataFrame, grid: Grid = EVERY_MINUTE) -> DataFrame:
    """Compute latency quantiles for all requests, chat routes and Metabase queries."""
    buckets = rates(_filter_panel_samples(samples, LATENCY_PANELS), grid)
    # Exclude the ``le`` bound from the legend so that a histogram's buckets are grouped together.
    histogram_labels = map_filter("labels", lambda name, _: name != "le")
    without_le = buckets.withColumns(
        {"bucket_labels": col("labels"), "labels": histogram_labels}
    )
    by_panel = _explode_by_panel(without_le, LATENCY_PANELS).withColumn(
        "labels", col("bucket_labels")
    )
    quantiles = histogram_quantiles(by_panel, ["panel", "legend"], QUANTILES)
    return quantiles.select("panel", "legend", "t", *QUANTILES)
