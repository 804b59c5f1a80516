"""Time series functions over samples of ``(metric, instance, labels, ts, value)``.

A series is keyed by metric, instance and label set. Non-finite values are dropped, and duplicate
timestamps within a series resolve to the maximum value. Results are evaluated on a grid of times
``t``, each with the lookback window ``(t - window, t]``. No stage needs a whole series in one task.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    greatest,
    lag,
    least,
    lit,
    map_from_entries,
    max_by,
    min_by,
    sequence,
    struct,
    timestamp_micros,
    try_divide,
    unix_micros,
    when,
)

from tertulia.functions.logic import ColumnOrName, as_column, case_when
from tertulia.functions.numbers import ceil_div, floor_div
from tertulia.functions.text import sorted_map_entries
from tertulia.functions.times import SECOND_MICROS, to_micros
from tertulia.monitoring.labels import label, label_matches

_SERIES_KEY = ("metric", "instance", "label_set")
_INFINITY = float("inf")
_NUMBER_PATTERN = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"

# Each series is partitioned into blocks of this many windows. Larger blocks duplicate fewer samples
# at their boundaries; smaller ones spread a dense series over more tasks.
_WINDOWS_PER_BLOCK = 3


@dataclass(frozen=True)
class Grid:
    """Evaluation times at multiples of ``step``, optionally bounded by ``start`` and ``end``."""

    step: timedelta = timedelta(minutes=1)
    window: timedelta = timedelta(minutes=5)
    start: datetime | None = None
    end: datetime | None = None

    def first_step(self, ts: ColumnOrName) -> Column:
        """Return the index of the first grid point whose window contains ``ts``."""
        earliest = greatest(ts, lit(self.start)) if self.start else ts
        return ceil_div(unix_micros(earliest), to_micros(self.step))

    def last_step(self, ts: ColumnOrName) -> Column:
        """Return the index of the last grid point whose window contains ``ts``."""
        latest = unix_micros(ts) + (to_micros(self.window) - 1)
        if self.end:
            latest = least(latest, unix_micros(lit(self.end)))
        return floor_div(latest, to_micros(self.step))

    def time_of(self, step: ColumnOrName) -> Column:
        return timestamp_micros(as_column(step) * to_micros(self.step))


EVERY_MINUTE = Grid()


def is_finite(value: ColumnOrName = "value") -> Column:
    # Spark orders NaN above infinity, so this also excludes NaN.
    return F.abs(value) < _INFINITY


def _align_to_grid(samples: DataFrame, grid: Grid) -> DataFrame:
    """Keep finite samples that fall in a grid window and add their first and last step index."""
    samples = samples.where(is_finite())
    if grid.start:
        samples = samples.where(col("ts") > grid.start - grid.window)
    if grid.end:
        samples = samples.where(col("ts") <= grid.end)
    return samples.withColumns(
        {
            "label_set": sorted_map_entries("labels"),
            "first_step": grid.first_step("ts"),
            "last_step": grid.last_step("ts"),
        }
    ).where(col("first_step") <= col("last_step"))


def _to_points(per_step: DataFrame, grid: Grid, *value_cols: ColumnOrName) -> DataFrame:
    labels = map_from_entries("label_set").alias("labels")
    return per_step.select(
        "metric", "instance", labels, grid.time_of("step").alias("t"), *value_cols
    )


def latest_values(samples: DataFrame, grid: Grid = EVERY_MINUTE) -> DataFrame:
    """Return the latest gauge ``value`` and its ``sampled_at`` for each series and window."""
    # Pre-aggregate to the latest sample per step range to reduce the rows produced by the explode.
    candidates = (
        _align_to_grid(samples, grid)
        .groupBy(*_SERIES_KEY, "first_step", "last_step")
        .agg(F.max(struct("ts", "value")).alias("sample"))
    )
    per_step = (
        candidates.withColumn("step", explode(sequence("first_step", "last_step")))
        .groupBy(*_SERIES_KEY, "step")
        .agg(
            max_by("sample.value", "sample.ts").alias("value"),
            F.max("sample.ts").alias("sampled_at"),
        )
    )
    return _to_points(per_step, grid, "value", "sampled_at")


def _aggregate_counter_windows(
    samples: DataFrame, grid: Grid, **aggs: Column
) -> DataFrame:
    """Compute ``aggs`` for each series and window with at least two samples.

    Aggregations can reference each sample's ``value`` and timestamp ``at`` (in microseconds).
    ``rise`` is the increase since ``previous_at``, or the new value after a counter reset. It is
    null for the first sample in a window.
    """
    block_steps = _WINDOWS_PER_BLOCK * max(grid.window // grid.step, 1)
    blocks = sequence(
        floor_div("first_step", block_steps), floor_div("last_step", block_steps)
    )
    block_window = Window.partitionBy("block", *_SERIES_KEY).orderBy("at")
    block_start = col("block") * block_steps
    steps = sequence(
        greatest("first_step", block_start),
        least("last_step", block_start + (block_steps - 1)),
    )
    value = col("value")
    previous = col("previous_value")
    has_previous = col("previous_at") > col("step") * to_micros(grid.step) - to_micros(
        grid.window
    )
    increase = when(
        has_previous, when(value < previous, value).otherwise(value - previous)
    )
    return (
        _align_to_grid(samples, grid)
        .groupBy(*_SERIES_KEY, unix_micros("ts").alias("at"), "first_step", "last_step")
        .agg(F.max("value").alias("value"))
        .withColumn("block", explode(blocks))
        .withColumn("previous_at", lag("at").over(block_window))
        .withColumn("previous_value", lag("value").over(block_window))
        .withColumn("step", explode(steps))
        .withColumn("rise", increase)
        .groupBy("block", *_SERIES_KEY, "step")
        .agg(
            F.count("*").alias("samples"),
            *(agg.alias(name) for name, agg in aggs.items())
        )
        .where(col("samples") >= 2)
    )


def rates(samples: DataFrame, grid: Grid = EVERY_MINUTE) -> DataFrame:
    """Compute the per-second counter rate for each series and window, as ``value``.

    The increase between the first and last sample is extrapolated to the window boundaries. A gap
    of 1.1 sampling intervals or more suggests that the series started or ended there, so it is
    extrapolated by only half an interval. The counter is never extrapolated back below zero.
    """
    windows = _aggregate_counter_windows(
        samples,
        grid,
        increase=F.sum("rise"),
        first_at=F.min("at"),
        last_at=F.max("at"),
        first_value=min_by("value", "at"),
    )
    increase = col("increase")
    num_intervals = col("samples") - 1
    span = col("last_at") - col("first_at")
    window_end = col("step") * to_micros(grid.step)

    def limit_gap(gap: Column) -> Column:
        return when(gap * num_intervals * 10 < span * 11, gap).otherwise(
            span / num_intervals / 2
        )

    time_to_zero = when(increase > 0, span * col("first_value") / increase)
    start_gap = least(
        limit_gap(col("first_at") - window_end + to_micros(grid.window)), time_to_zero
    )
    end_gap = limit_gap(window_end - col("last_at"))
    rate = increase * (span + start_gap + end_gap) / span / grid.window.total_seconds()
    return _to_points(windows, grid, rate.alias("value"))


def instant_rates(samples: DataFrame, grid: Grid = EVERY_MINUTE) -> DataFrame:
    """Compute the per-second counter rate from the last two samples in each window."""
    seconds = (col("at") - col("previous_at")) / SECOND_MICROS
    windows = _aggregate_counter_windows(
        samples, grid, value=max_by(col("rise") / seconds, "at")
    )
    return _to_points(windows, grid, "value")


def sum_by(points: DataFrame, *labels: str) -> DataFrame:
    """Sum series by ``t`` and ``labels``, including each group's ``series_count``."""
    return points.groupBy("t", *(label(name).alias(name) for name in labels)).agg(
        F.sum("value").alias("value"), F.count("*").alias("series_count")
    )


def pivot_metrics(
    points: DataFrame, by: Sequence[str], metrics: Mapping[str, str]
) -> DataFrame:
    """Pivot metric sums into columns named by ``metrics`` keys; drop groups missing any metric."""
    sums = [
        F.sum(when(col("metric") == metric, col("value"))).alias(name)
        for name, metric in metrics.items()
    ]
    return points.groupBy(*by).agg(*sums).dropna(subset=list(metrics))


def histogram_quantiles(
    bucket_rates: DataFrame, by: Sequence[str], quantiles: Mapping[str, float]
) -> DataFrame:
    """Estimate quantiles per ``t`` and ``by`` from cumulative bucket rates with upper bound ``le``.

    Each quantile is interpolated within the lowest bucket that reaches its rank. If that is the
    ``+Inf`` bucket, the highest finite bound is used. Groups without observations are dropped.
    """
    parsed_bound = when(label("le") == "+Inf", _INFINITY).when(
        label_matches("le", _NUMBER_PATTERN), label("le").try_cast("double")
    )
    bound, count = col("bound"), col("count")
    bucket_window = Window.partitionBy("t", *by).orderBy("bound")
    full_window = bucket_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    buckets = (
        bucket_rates.groupBy("t", *by, parsed_bound.alias("bound"))
        .agg(F.sum("value").alias("count"))
        .where(bound.isNotNull())
        .withColumns(
            {
                "lower_bound": lag(bound).over(bucket_window),
                "lower_count": lag(count, default=0.0).over(bucket_window),
                "total": F.max(when(bound == _INFINITY, count)).over(full_window),
            }
        )
        .where(col("total") > 0)
    )

    def estimate_quantile(q: float) -> Column:
        rank = col("total") * q
        lower_bound = coalesce("lower_bound", lit(0.0))
        fraction = try_divide(rank - col("lower_count"), count - col("lower_count"))
        interpolated = lower_bound + (bound - lower_bound) * fraction
        estimate = when(bound == _INFINITY, col("lower_bound")).otherwise(interpolated)
        return min_by(estimate, when(count >= rank, bound))

    return buckets.groupBy("t", *by).agg(
        *(estimate_quantile(q).alias(name) for name, q in quantiles.items())
    )


def threshold_status(
    value: ColumnOrName, default: str, thresholds: Mapping[float, str]
) -> Column:
    """Return the status of the highest threshold reached, else ``default``; nulls stay null."""
    value = as_column(value)
    cases = [
        (value >= limit, thresholds[limit])
        for limit in sorted(thresholds, reverse=True)
    ]
    return case_when([*cases, (value.isNotNull(), default)])
