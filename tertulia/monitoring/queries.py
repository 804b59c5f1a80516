"""Monitoring jobs exposed as named queries over a snapshot folder."""

from pyspark.sql import DataFrame, SparkSession

from tertulia.clock import SNAPSHOT_TIME
from tertulia.model.service import CONTAINER_LOGS, METRIC_SAMPLES
from tertulia.monitoring import ingest, logs, panels, signals
from tertulia.sources.snapshot import Snapshot
from tertulia.sources.warehouse import Warehouse


def metric_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the last 200 hours of samples with their target labels and summarize each series."""
    warehouse = Warehouse.scratch(spark)
    ingest.ingest_metrics(
        Snapshot(spark, folder).read(METRIC_SAMPLES), warehouse, SNAPSHOT_TIME
    )
    return ingest.summarize_stored_series(warehouse)


def counter_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each counter's per-second rate over five minutes, accounting for resets."""
    return signals.counter_rates(Snapshot(spark, folder).read(METRIC_SAMPLES))


def request_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Compute requests per second by method and handler across all instances."""
    return signals.request_rates(Snapshot(spark, folder).read(METRIC_SAMPLES))


def service_traffic(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the API's per-second request, error and route rates under either label convention."""
    return signals.service_traffic(Snapshot(spark, folder).read(METRIC_SAMPLES))


def chat_error_percent(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the percentage of chat requests that return a server error."""
    return signals.chat_error_percent(Snapshot(spark, folder).read(METRIC_SAMPLES))


def latency_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute median and tail request latency per handler."""
    return signals.latency_quantiles(Snapshot(spark, folder).read(METRIC_SAMPLES))


def transaction_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Compute commits and rollbacks per second for each user database."""
    return signals.transaction_rate(Snapshot(spark, folder).read(METRIC_SAMPLES))


def cache_hit_ratio(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the cache hit ratio across user databases and its threshold status."""
    return signals.cache_hit_ratio(Snapshot(spark, folder).read(METRIC_SAMPLES))


def cpu_percent(spark: SparkSession, folder: str) -> DataFrame:
    """Compute CPU utilization across all hosts at one-minute intervals."""
    return signals.cpu_percent(Snapshot(spark, folder).read(METRIC_SAMPLES))


def memory_percent(spark: SparkSession, folder: str) -> DataFrame:
    """Compute memory utilization per host at one-minute intervals."""
    return signals.memory_percent(Snapshot(spark, folder).read(METRIC_SAMPLES))


def database_gauges(spark: SparkSession, folder: str) -> DataFrame:
    """Return the database health gauges at one-minute intervals."""
    return signals.database_gauges(Snapshot(spark, folder).read(METRIC_SAMPLES))


def gauge_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Sum in-flight requests, open sockets and database connections across instances."""
    return signals.gauge_totals(Snapshot(spark, folder).read(METRIC_SAMPLES))


def series_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the latest, mean and maximum value of each series on the one-minute grid."""
    return signals.series_summary(Snapshot(spark, folder).read(METRIC_SAMPLES))


def rate_panels(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate the rate panels for requests, WebSockets and Metabase."""
    return panels.rate_panels(Snapshot(spark, folder).read(METRIC_SAMPLES))


def gauge_panels(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate the gauge panels for the API, Metabase and the Spark cluster."""
    return panels.gauge_panels(Snapshot(spark, folder).read(METRIC_SAMPLES))


def latency_panels(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate the latency panels for all requests, chat routes and Metabase."""
    return panels.latency_panels(Snapshot(spark, folder).read(METRIC_SAMPLES))


def structure_app_logs(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the API's text log lines into time, logger, level and message."""
    return logs.structure_app_logs(Snapshot(spark, folder).read(CONTAINER_LOGS))


def select_logs(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest 1,000 log lines for each monitored service."""
    return logs.select_logs(Snapshot(spark, folder).read(CONTAINER_LOGS))
