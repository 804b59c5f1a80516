"""Sessionize each user's client actions into visits, split on inactivity gaps."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lag, unix_micros
from pyspark.sql.streaming import StreamingQuery

from tertulia.functions.numbers import floor_div
from tertulia.functions.times import to_micros, micros_between, utc_day
from tertulia.model.table import Table
from tertulia.operators.joins import skew_aware_join
from tertulia.runtime import checkpoint, persisted
from tertulia.sources.warehouse import Warehouse
from tertulia.streaming.runner import start_stream

SESSION_GAP = timedelta(minutes=30)

SEEN_ACTIONS = Table(
    "visit_actions",
    {
        "action_id": "bigint",
        "user_id": "bigint",
        "kind": "string",
        "ts": "timestamp",
        "day": "date",
    },
    key=("action_id",),
    day="day",
    day_can_change=False,
)

VISITS = Table(
    "visits",
    {
        "user_id": "bigint",
        "started_at": "timestamp",
        "ended_at": "timestamp",
        "action_count": "bigint",
        "page_views": "bigint",
        "messages_sent": "bigint",
        "ended_day": "date",
    },
    key=("user_id", "started_at"),
    day="ended_day",
)


def _time_range_aggregates(start_col: str, end_col: str) -> list[Column]:
    return [F.min(start_col).alias("started_at"), F.max(end_col).alias("ended_at")]


def sessionize_actions(actions: DataFrame) -> DataFrame:
    """Group deduplicated ``actions`` into visits, split on gaps longer than ``SESSION_GAP``.

    Actions are pre-aggregated into time buckets of that length, which cannot contain a longer gap.
    Only the buckets are sorted, so even the most active user has at most 48 rows a day to sort.
    """
    gap_micros = to_micros(SESSION_GAP)
    counts = {
        "action_count": F.count("*"),
        "page_views": count_if(col("kind") == "page_view"),
        "messages_sent": count_if(col("kind") == "send_message"),
    }
    user_window = Window.partitionBy("user_id").orderBy("started_at")
    return (
        actions.groupBy("user_id", floor_div(unix_micros("ts"), gap_micros))
        .agg(
            *_time_range_aggregates("ts", "ts"),
            *(count.alias(name) for name, count in counts.items())
        )
        .withColumn(
            "pause", micros_between(lag("ended_at").over(user_window), "started_at")
        )
        .withColumn("visit_no", count_if(col("pause") > gap_micros).over(user_window))
        .groupBy("user_id", "visit_no")
        .agg(
            *_time_range_aggregates("started_at", "ended_at"),
            *(F.sum(name).alias(name) for name in counts)
        )
        .withColumn("ended_day", utc_day("ended_at"))
        .drop("visit_no")
    )


def _read_adjacent_visits(time_ranges: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Read the stored visits that actions in each user's time range could extend or merge."""
    padded_ranges = time_ranges.select(
        "user_id",
        (col("started_at") - SESSION_GAP).alias("earliest"),
        (col("ended_at") + SESSION_GAP).alias("latest"),
    )
    first_day = padded_ranges.agg(utc_day(F.min("earliest"))).scalar()
    recent_visits = warehouse.read(VISITS).where(col("ended_day") >= first_day)
    overlaps = (col("ended_at") >= col("earliest")) & (
        col("started_at") <= col("latest")
    )
    return VISITS.project(
        skew_aware_join(recent_visits, padded_ranges, "user_id", "inner").where(
            overlaps
        )
    )


def _read_actions_in_range(time_ranges: DataFrame, warehouse: Warehouse) -> DataFrame:
    first_day = time_ranges.agg(utc_day(F.min("started_at"))).scalar()
    last_day = time_ranges.agg(utc_day(F.max("ended_at"))).scalar()
    actions = warehouse.read(SEEN_ACTIONS).where(
        col("day").between(first_day, last_day)
    )
    in_range = col("ts").between(col("started_at"), col("ended_at"))
    return (
        skew_aware_join(actions, time_ranges, "user_id", "inner")
        .where(in_range)
        .select(*SEEN_ACTIONS.columns)
    )


def track_visits(
    actions: DataFrame, warehouse: Warehouse, *, every: str | None = None
) -> StreamingQuery:
    """Start a stream that maintains ``VISITS``. A late action can extend a visit or merge two.

    Each batch recomputes the overlapping and adjacent visits from all their stored actions, so
    duplicate actions and replayed batches are not counted twice.
    """

    def write_batch(batch: DataFrame, _: int) -> None:
        with persisted(batch.distinct()) as batch_actions:
            warehouse.insert_new(SEEN_ACTIONS, batch_actions)
            time_ranges = batch_actions.groupBy("user_id").agg(
                *_time_range_aggregates("ts", "ts")
            )
            stale_visits = checkpoint(_read_adjacent_visits(time_ranges, warehouse))
            expanded_ranges = checkpoint(
                time_ranges.unionByName(stale_visits.select(*time_ranges.columns))
                .groupBy("user_id")
                .agg(*_time_range_aggregates("started_at", "ended_at"))
            )
            warehouse.replace(
                VISITS,
                stale_visits,
                sessionize_actions(_read_actions_in_range(expanded_ranges, warehouse)),
            )

    user_actions = actions.where(col("user_id").isNotNull()).withColumn(
        "day", utc_day("ts")
    )
    projected_actions = SEEN_ACTIONS.project(user_actions)
    return start_stream(
        projected_actions, warehouse, "track_visits", write_batch, every
    )
