"""Metric ingestion: enrich samples with target labels, store them and enforce retention."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, map_from_entries, max_by

from tertulia.functions.logic import case_when
from tertulia.functions.text import sorted_map_entries
from tertulia.functions.times import utc_day
from tertulia.model.table import Table
from tertulia.monitoring.labels import label_text
from tertulia.monitoring.series import is_finite
from tertulia.sources.warehouse import Warehouse

RETENTION = timedelta(hours=200)

# The service, target type and database name for each scrape job.
TARGET_COLUMNS = ("service", "target_type", "database_name")
TARGETS = {
    "api": ("api", "application", None),
    "postgres-db": ("db", "database", "messaging"),
    "postgres-dw": ("dw", "database", "warehouse"),
    "postgres-metabase-db": ("metabase-db", "database", "metabase"),
    "spark-master": ("spark-master", "spark", None),
    "metabase": ("metabase", "application", None),
    "node-exporter": ("node", "system", None),
}

# Labels are stored as sorted entries, because a map cannot be part of a key.
STORED_SAMPLES = Table(
    "metric_samples",
    {
        "metric": "string",
        "job": "string",
        "instance": "string",
        "label_set": "array<struct<key: string, value: string>>",
        "ts": "timestamp",
        "value": "double",
        **dict.fromkeys(TARGET_COLUMNS, "string"),
        "day": "date",
    },
    key=("metric", "job", "instance", "label_set", "ts"),
    day="day",
    day_can_change=False,
)


def is_of_service(service: str) -> Column:
    """Match samples from the scrape targets of ``service``. Works on raw and stored samples."""
    return col("job").isin(
        [job for job, (name, *_) in TARGETS.items() if name == service]
    )


def _deduplicate_samples(samples: DataFrame) -> DataFrame:
    target_labels = {
        name: case_when(
            (col("job") == job, values[i]) for job, values in TARGETS.items()
        )
        for i, name in enumerate(TARGET_COLUMNS)
    }
    return (
        samples.groupBy(*STORED_SAMPLES.key)
        .agg(F.max("value").alias("value"))
        .withColumns({**target_labels, "day": utc_day("ts")})
    )


def store_samples(
    samples: DataFrame, warehouse: Warehouse, table: Table = STORED_SAMPLES
) -> None:
    """Upsert finite samples into ``table``, keeping the maximum value per series and timestamp."""
    keyed = samples.where(is_finite()).withColumn(
        "label_set", sorted_map_entries("labels")
    )
    warehouse.fold(table, keyed, _deduplicate_samples)


def read_samples(warehouse: Warehouse, table: Table = STORED_SAMPLES) -> DataFrame:
    """Read stored samples with ``labels`` as a map, the format the series functions expect."""
    stored = warehouse.read(table)
    return stored.withColumn("labels", map_from_entries("label_set")).drop("label_set")


def ingest_metrics(
    samples: DataFrame,
    warehouse: Warehouse,
    now: datetime,
    retention: timedelta = RETENTION,
) -> None:
    """Delete expired samples, then store the new samples that fall within ``retention``."""
    cutoff = (now - retention).astimezone(UTC)
    warehouse.delete_where(
        STORED_SAMPLES, (col("day") <= cutoff.date()) & (col("ts") < cutoff)
    )
    store_samples(samples.where(col("ts") >= cutoff), warehouse)


def summarize_stored_series(warehouse: Warehouse) -> DataFrame:
    """Return the target labels, sample count, time range and latest value of each stored series."""
    aggregates = {
        "samples": count("*"),
        "first_ts": F.min("ts"),
        "last_ts": F.max("ts"),
        "latest_value": max_by("value", "ts"),
    }
    return (
        read_samples(warehouse)
        .groupBy("metric", "job", "instance", "labels", *TARGET_COLUMNS)
        .agg(*(expr.alias(name) for name, expr in aggregates.items()))
        .select("metric", "job", "instance", label_text(), *TARGET_COLUMNS, *aggregates)
    )
