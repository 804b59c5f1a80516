"""Streaming log ingestion."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import count
from pyspark.sql.streaming import StreamingQuery

from tertulia.functions.times import utc_day
from tertulia.model.table import Table
from tertulia.monitoring.logs import is_stale, route_logs_to_jobs, parse_json_logs
from tertulia.runtime import run_in_parallel, persisted
from tertulia.sources.warehouse import Warehouse
from tertulia.streaming.runner import start_stream

logger = logging.getLogger(__name__)

_SOURCE_COLUMNS = {
    "log_id": "bigint",
    "job": "string",
    "service": "string",
    "container": "string",
    "ts": "timestamp",
}

LOG_LINES = Table(
    "log_lines",
    {
        **_SOURCE_COLUMNS,
        "stream": "string",
        "level": "string",
        "tag": "string",
        "message": "string",
        "day": "date",
    },
    key=("log_id",),
    day="day",
    day_can_change=False,
)

REJECTED_LINES = Table(
    "refused_log_lines",
    {**_SOURCE_COLUMNS, "arrived_at": "timestamp", "arrived_day": "date"},
    key=("log_id",),
    day="arrived_day",
    day_can_change=False,
)


def ingest_logs(
    logs: DataFrame, warehouse: Warehouse, *, every: str | None = None
) -> StreamingQuery:
    """Parse and store routed log lines, writing stale ones to ``REJECTED_LINES`` instead."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with persisted(batch_df.distinct()) as lines_df:
            valid_df = parse_json_logs(lines_df.where(~is_stale())).withColumn(
                "day", utc_day("ts")
            )
            rejected_df = lines_df.where(is_stale()).withColumn(
                "arrived_day", utc_day("arrived_at")
            )
            rejected_count, *_ = run_in_parallel(
                warehouse.spark,
                rejected_df.count,
                lambda: warehouse.insert_new(LOG_LINES, valid_df),
                lambda: warehouse.insert_new(REJECTED_LINES, rejected_df),
            )
        logger.info(
            "Batch %d: refused %d log lines as too old", batch_id, rejected_count
        )

    return start_stream(
        route_logs_to_jobs(logs), warehouse, "ingest_logs", write_batch, every
    )


def count_rejected_lines(warehouse: Warehouse) -> DataFrame:
    """Count the log lines rejected as stale, per job and service."""
    rejected_df = warehouse.read(REJECTED_LINES)
    return rejected_df.groupBy("job", "service").agg(count("*").alias("refused"))
