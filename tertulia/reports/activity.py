"""Activity reports by hour, day, weekday and week."""

from collections.abc import Mapping
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    date_format,
    date_sub,
    dayofweek,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    lag,
    lead,
    lit,
    rpad,
    sequence,
    when,
)

from tertulia.functions.numbers import percent, ratio
from tertulia.functions.times import utc_day, week_start
from tertulia.model.star import FACT_MESSAGES, FACT_REACTIONS
from tertulia.model.table import Table
from tertulia.operators.joins import union_all
from tertulia.reports.shared import in_last_days, sum_or_zero, with_reaction_count
from tertulia.runtime import run_in_parallel, persisted
from tertulia.sources.star import Star
from tertulia.sources.warehouse import Warehouse

MESSAGES_BY_USER = Table(
    "messages_by_user",
    {"sender_id": "bigint", "message_count": "bigint"},
    key=("sender_id",),
)
MESSAGES_BY_HOUR = Table(
    "messages_by_hour",
    {"created_hour": "smallint", "message_count": "bigint"},
    key=("created_hour",),
)

# 2**14 HyperLogLog registers give a standard error under 1%, at 8 kB per sketch.
_SKETCH_BITS = 14
_ACTIVE_USER_WINDOW_DAYS = {"daily_users": 1, "weekly_users": 7, "monthly_users": 30}
_MAX_WEEKDAY_LENGTH = len("Wednesday")


def _union_with_measure(
    dfs_by_measure: Mapping[str, DataFrame], *columns: str
) -> DataFrame:
    """Union ``columns`` from each DataFrame, adding its mapping key as a ``measure`` column."""
    return union_all(
        df.select(lit(name).alias("measure"), *columns)
        for name, df in dfs_by_measure.items()
    )


def daily_messages_and_reactions(star: Star, as_of: date, days: int = 30) -> DataFrame:
    """Count recent messages and their reactions by message date, regardless of reaction date."""
    return (
        with_reaction_count(star.messages(in_last_days(as_of, days)), star)
        .groupBy("created_day")
        .agg(
            count("*").alias("message_count"),
            count("reaction_count").alias("reacted_messages"),
            sum_or_zero("reaction_count").alias("reaction_count"),
        )
        .orderBy("created_day")
    )


def messages_per_hour(star: Star, as_of: date, days: int = 7) -> DataFrame:
    """Count recent messages by UTC hour of day."""
    return (
        star.messages(in_last_days(as_of, days))
        .groupBy("created_hour")
        .agg(count("*").alias("message_count"))
        .orderBy("created_hour")
    )


def weekday_activity(star: Star, as_of: date, days: int = 30) -> DataFrame:
    """Count recent messages by weekday (Sunday is 0), with the mean over non-empty weekdays."""
    day_name = rpad(date_format("created_day", "EEEE"), _MAX_WEEKDAY_LENGTH, " ")
    counts = (
        star.messages(in_last_days(as_of, days))
        .groupBy((dayofweek("created_day") - 1).alias("weekday_no"))
        .agg(
            F.min("created_day").alias("created_day"), count("*").alias("message_count")
        )
    )
    global_window = Window.partitionBy()
    mean = ratio(
        F.sum("message_count").over(global_window), count("*").over(global_window)
    )
    return counts.select(
        "weekday_no",
        day_name.alias("weekday_name"),
        "message_count",
        mean.alias("mean_count"),
    ).orderBy("weekday_no")


def weekly_comparison(star: Star, as_of: date, weeks: int = 12) -> DataFrame:
    """Count messages, messages reacted to and bookings per week, using each fact's own date."""
    is_recent = in_last_days(as_of, 7 * weeks)
    week = week_start("created_day").alias("week_start")
    messages = (
        star.messages(is_recent).groupBy(week).agg(count("*").alias("message_count"))
    )
    reacted_count = count_distinct("message_id").alias("reacted_messages")
    reactions = star.reactions(is_recent).groupBy(week).agg(reacted_count)
    bookings = (
        star.bookings()
        .where(is_recent)
        .groupBy(week)
        .agg(count("*").alias("booking_count"))
    )
    return (
        messages.join(reactions, "week_start", "full")
        .join(bookings, "week_start", "full")
        .fillna(0)
        .orderBy("week_start")
    )


def period_change(star: Star) -> DataFrame:
    """Compute weekly counts and week-over-week change per measure, including empty weeks."""
    dfs_by_measure = {
        "users": star.users(),
        "chats": star.chats(),
        "messages": star.messages(),
        "reactions": star.reactions(),
        "bookings": star.bookings(),
    }
    week = week_start(utc_day("created_at")).alias("week")
    counts = (
        _union_with_measure(dfs_by_measure, "created_at")
        .groupBy("measure", week)
        .count()
    )

    window = Window.partitionBy("measure")
    fill_end = date_sub(lead("week").over(window.orderBy("week")), 7)
    weeks = sequence("week", coalesce("before_next", "week"), expr("INTERVAL 7 DAYS"))
    current_count = when(col("week_start") == col("week"), col("count")).otherwise(0)
    return (
        counts.withColumn("before_next", fill_end)
        .withColumn("week_start", explode(weeks))
        .select("measure", "week_start", current_count.alias("current_count"))
        .withColumn(
            "previous_count", lag("current_count").over(window.orderBy("week_start"))
        )
        .withColumn("delta", col("current_count") - col("previous_count"))
        .withColumn("delta_pct", percent("delta", "previous_count"))
        .orderBy("measure", "week_start")
    )


def daily_activity(star: Star) -> DataFrame:
    """Count messages, reactions and bookings per day, and distinct users across all three."""
    dfs_by_measure = {
        "message_count": star.messages().withColumnRenamed("sender_id", "user_id"),
        "reaction_count": star.reactions(),
        "booking_count": star.bookings(),
    }
    return (
        _union_with_measure(dfs_by_measure, "created_day", "user_id")
        .groupBy("created_day")
        .agg(
            *(count_if(col("measure") == name).alias(name) for name in dfs_by_measure),
            count_distinct("user_id").alias("active_users"),
        )
        .orderBy("created_day")
    )


def approx_active_users(star: Star) -> DataFrame:
    """Estimate distinct users who posted or reacted in the 1, 7 and 30 days up to each active day.

    Builds one HyperLogLog sketch per day and merges them for the longer windows, so the facts are
    read once and never shuffled. Sketches ignore duplicates, so no deduplication is needed.
    """
    senders = star.scan(FACT_MESSAGES).select(
        "created_day", col("sender_id").alias("user_id")
    )
    reactors = star.scan(FACT_REACTIONS).select("created_day", "user_id")
    sketches = (
        senders.unionByName(reactors)
        .where(col("user_id").isNotNull())
        .groupBy("created_day")
        .agg(hll_sketch_agg("user_id", _SKETCH_BITS).alias("sketch"))
    )
    age_days = col("age")

    def estimate_users(days: int) -> Column:
        merged = hll_union_agg(when(age_days < days, col("sketch")))
        # Union the sketch with itself so the estimate is deterministic regardless of input order.
        return hll_sketch_estimate(hll_union(merged, merged))

    estimates = [
        estimate_users(days).alias(name)
        for name, days in _ACTIVE_USER_WINDOW_DAYS.items()
    ]
    day_offsets = sequence(lit(0), lit(max(_ACTIVE_USER_WINDOW_DAYS.values()) - 1))
    return (
        sketches.withColumn("age", explode(day_offsets))
        .groupBy(date_add("created_day", age_days).alias("activity_day"))
        .agg(F.min(age_days).alias("age"), *estimates)
        .where(age_days == 0)
        .drop("age")
        .orderBy("activity_day")
    )


def export_message_activity(star: Star, output: Warehouse) -> DataFrame:
    """Overwrite the all-time message counts by sender and by hour of day; return their union."""
    tables = (MESSAGES_BY_USER, MESSAGES_BY_HOUR)
    with persisted(
        star.messages().groupBy("sender_id", "created_hour").count()
    ) as counts:

        def write_totals(table: Table) -> None:
            totals = counts.groupBy(*table.key).agg(
                F.sum("count").alias("message_count")
            )
            output.overwrite(table, totals)

        run_in_parallel(
            output.spark, *(partial(write_totals, table) for table in tables)
        )
    return union_all(
        output.read(table).select(
            lit(table.name).alias("report"),
            col(table.key[0]).cast("bigint").alias("group_key"),
            "message_count",
        )
        for table in tables
    )
