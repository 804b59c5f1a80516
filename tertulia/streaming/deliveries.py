"""Fan-out: a message is delivered once to each connection open on its chat at creation time."""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, timestamp_micros, unix_micros, when
from pyspark.sql.streaming import StreamingQuery

from tertulia.functions.logic import all_of
from tertulia.functions.times import utc_day
from tertulia.model.entities import MESSAGES
from tertulia.model.table import Table
from tertulia.operators.intervals import covering_pairs, net_weight_changes, weights_at
from tertulia.operators.joins import skew_aware_join
from tertulia.runtime import checkpoint, persisted
from tertulia.service.lookups import is_anonymous
from tertulia.sources.warehouse import Warehouse
from tertulia.streaming.connections import (
    CONNECTIONS,
    filter_overlapping_connections,
    open_intervals,
    track_connections,
)
from tertulia.streaming.runner import start_stream

DELIVERY_COUNTS = Table(
    "delivery_counts",
    {
        "message_id": "bigint",
        "chat_id": "bigint",
        "deliveries": "bigint",
        "anonymous_deliveries": "bigint",
        "created_day": "date",
    },
    key=("message_id",),
    day="created_day",
    day_can_change=False,
)

DELIVERIES = Table(
    "deliveries",
    {
        "message_id": "bigint",
        "connection_id": "bigint",
        "chat_id": "bigint",
        "user_id": "bigint",
        "created_at": "timestamp",
        "created_day": "date",
    },
    key=("message_id", "connection_id"),
    day="created_day",
    day_can_change=False,
)

_MAX_TIMESTAMP = datetime.max.replace(tzinfo=UTC)


def select_message_times(messages: DataFrame) -> DataFrame:
    """Select the message columns needed to compute deliveries."""
    return MESSAGES.to_star(messages).select(
        "message_id", "chat_id", "created_at", "created_day"
    )


def _get_messages_in_range(
    messages: DataFrame, deltas_df: DataFrame, weight_cols: Sequence[str]
) -> DataFrame:
    """Return the distinct messages in the time range where their chat's weight deltas apply."""
    nets_to_zero = all_of(F.sum(name) == 0 for name in weight_cols)
    ranges_df = deltas_df.groupBy("chat_id").agg(
        F.min("at").alias("first"),
        when(nets_to_zero, F.max("at")).otherwise(_MAX_TIMESTAMP).alias("last"),
    )
    # Push the overall time range down to the scan so files outside it are skipped.
    bounds = ranges_df.agg(
        unix_micros(F.min("first")), unix_micros(F.max("last"))
    ).first()
    min_ts, max_ts = (timestamp_micros(lit(bound).cast("bigint")) for bound in bounds)
    created_at = col("created_at")
    created_day = col("created_day")
    candidates_df = messages.where(
        created_at.between(min_ts, max_ts)
        & created_day.between(utc_day(min_ts), utc_day(max_ts))
    )
    return (
        skew_aware_join(candidates_df, ranges_df, "chat_id", "inner")
        .where(created_at.between(col("first"), col("last")))
        .select("chat_id", "message_id", created_at.alias("at"))
        .distinct()
    )


def sum_delivery_weights(
    messages: DataFrame, connections: DataFrame, *weight_cols: str
) -> DataFrame:
    """For each message, sum each of ``weight_cols`` over the connections that receive it.

    Messages whose sums are 0 may be omitted. No messages are read for ranges in which a
    connection's old version, weighted -1, cancels out its new version.
    """
    deltas_df = checkpoint(
        net_weight_changes(open_intervals(connections), "chat_id", weight_cols)
    )
    return weights_at(
        _get_messages_in_range(messages, deltas_df, weight_cols),
        deltas_df,
        "chat_id",
        "message_id",
        weight_cols,
    )


def delivery_counts(messages: DataFrame, connections: DataFrame) -> DataFrame:
    """Count the connections each delivered message reaches, without materializing the pairs."""
    weights = {"deliveries": lit(1), "anonymous_deliveries": is_anonymous().cast("int")}
    return DELIVERY_COUNTS.project(
        sum_delivery_weights(messages, connections.withColumns(weights), *weights)
        .where(col("deliveries") > 0)
        .withColumn("created_day", utc_day("at"))
    )


def single_deliveries(messages: DataFrame, connections: DataFrame) -> DataFrame:
    """Return one row per message and receiving connection."""
    sessions_df = open_intervals(connections).withColumns(
        {"receiver": struct("connection_id", "user_id"), "one": lit(1)}
    )
    message_times_df = _get_messages_in_range(
        messages, net_weight_changes(sessions_df, "chat_id", ["one"]), ["one"]
    )
    pairs_df = covering_pairs(
        message_times_df, sessions_df, "chat_id", "message_id", "receiver"
    )
    time_cols = {"created_at": col("at"), "created_day": utc_day("at")}
    return DELIVERIES.project(pairs_df.select("*", "receiver.*").withColumns(time_cols))


def fan_out(
    messages: DataFrame,
    socket_events: DataFrame,
    warehouse: Warehouse,
    *,
    every: str | None = None,
    list_deliveries: bool = False,
) -> StreamingQuery:
    """Count the deliveries of each streamed message, given all ``socket_events`` so far.

    The job maintains its own connection table. Each batch first merges new socket events into
    it, and then reads only the connections for the batch's chats and time range. With
    ``list_deliveries``, individual delivery rows are also written. In a large chat they far
    outnumber the messages.
    """
    state_warehouse = Warehouse(warehouse.spark, f"{warehouse.location}/_fan_out")

    def write_batch(batch_df: DataFrame, _: int) -> None:
        track_connections(socket_events, state_warehouse).awaitTermination()
        with persisted(batch_df):
            connections_df = filter_overlapping_connections(
                batch_df, state_warehouse.read(CONNECTIONS)
            )
            warehouse.insert_new(
                DELIVERY_COUNTS, delivery_counts(batch_df, connections_df)
            )
            if list_deliveries:
                warehouse.insert_new(
                    DELIVERIES, single_deliveries(batch_df, connections_df)
                )

    return start_stream(
        select_message_times(messages), warehouse, "fan_out", write_batch, every
    )
