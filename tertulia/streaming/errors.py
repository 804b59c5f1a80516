"""Compute the server error rate from streaming metric samples."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, sequence
from pyspark.sql.streaming import StreamingQuery

from tertulia.functions.times import utc_day
from tertulia.model.table import Table
from tertulia.monitoring.ingest import STORED_SAMPLES, read_samples, store_samples
from tertulia.monitoring.series import EVERY_MINUTE, Grid
from tertulia.monitoring.signals import is_server_error_count, server_error_rate
from tertulia.operators.joins import skew_aware_join
from tertulia.runtime import persisted
from tertulia.sources.warehouse import Warehouse
from tertulia.streaming.runner import start_stream

ERROR_SAMPLES = replace(STORED_SAMPLES, name="server_error_samples")

ERROR_RATES = Table(
    "server_error_rates",
    {"t": "timestamp", "error_rate": "double", "status": "string"},
    key=("t",),
)


def _read_window_samples(
    steps_df: DataFrame, warehouse: Warehouse, grid: Grid
) -> DataFrame:
    """Read the stored samples in each step's lookback window, pruning other day partitions."""
    lookback_range = sequence(col("step") - grid.window // grid.step, "step")
    lookback_steps_df = steps_df.select(
        explode(lookback_range).alias("step")
    ).distinct()
    window_end = grid.time_of("step")
    days_df = steps_df.select(
        explode(sequence(utc_day(window_end - grid.window), utc_day(window_end)))
    )
    stored_df = read_samples(warehouse, ERROR_SAMPLES).where(
        col("day").isin([day for (day,) in days_df.distinct().collect()])
    )
    return skew_aware_join(
        stored_df.withColumn("step", grid.first_step("ts")),
        lookback_steps_df,
        "step",
        "semi",
    )


def watch_error_rate(
    samples: DataFrame, warehouse: Warehouse, *, every: str | None = None
) -> StreamingQuery:
    """Update ``ERROR_RATES`` by recomputing the minutes whose windows receive new samples."""
    grid = EVERY_MINUTE

    def write_batch(batch_df: DataFrame, _: int) -> None:
        with persisted(batch_df):
            store_samples(batch_df, warehouse, ERROR_SAMPLES)
            affected_steps = sequence(grid.first_step("ts"), grid.last_step("ts"))
            steps_df = batch_df.select(explode(affected_steps).alias("step")).distinct()
            rates_df = server_error_rate(
                _read_window_samples(steps_df, warehouse, grid), grid
            )
            minutes_df = steps_df.select(grid.time_of("step").alias("t"))
            warehouse.upsert(ERROR_RATES, rates_df.join(minutes_df, "t", "semi"))

    error_samples_df = samples.where(is_server_error_count())
    return start_stream(
        error_samples_df, warehouse, "watch_error_rate", write_batch, every
    )
