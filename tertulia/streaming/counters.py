"""Running totals of connections, messages and deliveries over the message and socket streams.

Deliveries join connections with messages, so each batch is counted in two steps: its connection
changes against previously seen messages, and then its new messages against all connections.
"""

from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when
from pyspark.sql.streaming import StreamingQuery

from tertulia.model.table import Table
from tertulia.operators.joins import union_all
from tertulia.runtime import persisted
from tertulia.sources.warehouse import Warehouse
from tertulia.streaming.connections import (
    CONNECTED,
    CONNECTIONS,
    DISCONNECTED,
    earliest_ends,
    filter_overlapping_connections,
    open_intervals,
    to_partial_connections,
)
from tertulia.streaming.deliveries import select_message_times, sum_delivery_weights
from tertulia.streaming.runner import start_stream
from tertulia.streaming.tallies import (
    IncrementalAggregate,
    merge_and_update_totals,
    define_totals_table,
)

COUNTERS = define_totals_table(
    "connection_counters", {"counter": "string", "label": "string"}, ["total"]
)

COUNTED_CONNECTIONS = replace(CONNECTIONS, name="counted_connections")
COUNTED_MESSAGES = Table(
    "counted_messages",
    {
        "message_id": "bigint",
        "chat_id": "bigint",
        "created_at": "timestamp",
        "created_day": "date",
    },
    key=("message_id",),
    day="created_day",
    day_can_change=False,
)


def _counter_increments(counter: str, label: Column, df: DataFrame) -> DataFrame:
    return df.select(lit(counter), label.cast("string"), "weight").toDF(
        *COUNTERS.key, "total"
    )


def _connection_increments(warehouse: Warehouse, changes: DataFrame) -> DataFrame:
    opened_df = open_intervals(changes)
    chat_id = col("chat_id")
    increments = [
        _counter_increments("connections", lit(CONNECTED), opened_df),
        _counter_increments(
            "connections", lit(DISCONNECTED), opened_df.where(col("end").isNotNull())
        ),
        # Even if changes net to zero, the chat's total must record the batch in case of a replay.
        _counter_increments(
            "deliveries", chat_id, opened_df.withColumn("weight", lit(0))
        ),
    ]
    if not warehouse.is_blank(COUNTED_MESSAGES):
        deliveries_df = sum_delivery_weights(
            warehouse.read(COUNTED_MESSAGES), changes, "weight"
        )
        increments.append(_counter_increments("deliveries", chat_id, deliveries_df))
    return union_all(increments)


def _message_increments(warehouse: Warehouse, new_messages: DataFrame) -> DataFrame:
    connections_df = filter_overlapping_connections(
        new_messages, warehouse.read(COUNTED_CONNECTIONS)
    )
    weighted_df = connections_df.withColumn("weight", lit(1))
    chat_id = col("chat_id")
    deliveries_df = sum_delivery_weights(new_messages, weighted_df, "weight")
    return _counter_increments("messages", chat_id, new_messages).unionByName(
        _counter_increments("deliveries", chat_id, deliveries_df)
    )


def _deduplicate_messages(rows: DataFrame) -> DataFrame:
    return COUNTED_MESSAGES.project(rows).distinct()


_COUNTER_STEPS = (
    (COUNTED_CONNECTIONS, earliest_ends, _connection_increments),
    (COUNTED_MESSAGES, _deduplicate_messages, _message_increments),
)


def count_deliveries(
    messages: DataFrame,
    socket_events: DataFrame,
    warehouse: Warehouse,
    *,
    every: str | None = None
) -> StreamingQuery:
    """Incrementally update ``COUNTERS`` from both streams, including late and out-of-order rows."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with persisted(batch_df):
            for step_id, (table, reducer, increments_fn) in enumerate(
                _COUNTER_STEPS, batch_id * len(_COUNTER_STEPS)
            ):
                aggregate = IncrementalAggregate(
                    COUNTERS, partial(increments_fn, warehouse)
                )
                step_df = batch_df.dropna(subset=table.key)
                merge_and_update_totals(
                    warehouse, table, step_df, reducer, [aggregate], step_id
                )

    combined_df = union_all(
        [select_message_times(messages), to_partial_connections(socket_events)]
    )
    return start_stream(combined_df, warehouse, "count_deliveries", write_batch, every)


def connection_counters(warehouse: Warehouse) -> DataFrame:
    """Return the positive totals for opened and closed connections and for deliveries per chat."""
    totals_df = warehouse.read(COUNTERS).select("counter", "label", "total")
    return totals_df.where((col("counter") != "messages") & (col("total") > 0))


def get_delivery_counters(warehouse: Warehouse) -> DataFrame:
    """Return message and delivery counts for each chat that has messages."""

    def sum_counter(counter: str) -> Column:
        return F.sum(when(col("counter") == counter, col("total")).otherwise(0))

    return (
        warehouse.read(COUNTERS)
        .groupBy(col("label").try_cast("bigint"))
        .agg(sum_counter("messages"), sum_counter("deliveries"))
        .toDF("chat_id", "message_count", "deliveries")
        .where(col("message_count") > 0)
    )
