"""Point-in-interval joins and aggregations within groups.

A range join on the group key compares every point in a group with every interval. These operators
instead union points and interval endpoints into one timeline and compute running sums over it.

``points`` has a group key, an ID and ``at``. ``intervals`` has a group key, an inclusive ``start``
and an exclusive ``end``. A null ``end`` means the interval is still open.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    asc_nulls_last,
    col,
    explode,
    inline,
    lit,
    sequence,
    struct,
)

from tertulia.functions.logic import any_of
from tertulia.functions.numbers import floor_div
from tertulia.operators.joins import skew_aware_join, union_all
from tertulia.operators.ordered import with_running_sums

_POINTS_PER_BLOCK = 256


def _explode_endpoints(intervals: DataFrame) -> DataFrame:
    """Explode each non-empty interval into a start row (``sign`` 1) and an end row (-1)."""
    endpoints = [
        struct(col(endpoint).alias("at"), lit(sign).alias("sign"))
        for endpoint, sign in (("start", 1), ("end", -1))
    ]
    non_empty = col("end").isNull() | (col("end") > col("start"))
    return intervals.where(non_empty).select("*", inline(array(*endpoints)))


def net_weight_changes(
    intervals: DataFrame, group_col: str, weights: Sequence[str]
) -> DataFrame:
    """Return the net change in ``weights`` per group and timestamp ``at``, unless all are zero."""
    return (
        _explode_endpoints(intervals)
        .where(col("at").isNotNull())
        .groupBy(group_col, "at")
        .agg(*(F.sum(col("sign") * col(name)).alias(name) for name in weights))
        .where(any_of(col(name) != 0 for name in weights))
    )


def weights_at(
    points: DataFrame,
    deltas: DataFrame,
    group_col: str,
    point_id: str,
    weights: Sequence[str],
) -> DataFrame:
    """Add the running sums of ``weights`` over the group's ``deltas`` as of each point."""
    timeline = union_all([points, deltas]).fillna(0, list(weights))
    # Deltas have a null point ID, so they sort before points with the same timestamp.
    summed = with_running_sums(
        timeline, [group_col], ["at", asc_nulls_first(point_id)], weights
    )
    return summed.where(col(point_id).isNotNull())


def covering_weights(
    points: DataFrame,
    intervals: DataFrame,
    group_col: str,
    point_id: str,
    weights: Sequence[str],
) -> DataFrame:
    """Sum each column in ``weights`` over the intervals that contain each point."""
    return weights_at(
        points,
        net_weight_changes(intervals, group_col, weights),
        group_col,
        point_id,
        weights,
    )


def covering_pairs(
    points: DataFrame,
    intervals: DataFrame,
    group_col: str,
    point_id: str,
    interval_id: str,
) -> DataFrame:
    """Return the ID pairs of points and the intervals that contain them.

    Points are numbered in time order, which maps each interval to a range of row numbers. Each
    range is joined only to the blocks of points it overlaps, so cost scales with the output size.
    """
    timeline = union_all(
        [
            points.select(group_col, "at", point_id, lit(1).alias("seen")),
            _explode_endpoints(intervals).select(
                group_col, "at", interval_id, lit(0).alias("seen")
            ),
        ]
    )
    order_by = [asc_nulls_last("at"), asc_nulls_first(point_id), interval_id]
    running_counts = with_running_sums(timeline, [group_col], order_by, ["seen"])

    numbered_points = running_counts.where(col(point_id).isNotNull()).select(
        group_col,
        point_id,
        "at",
        "seen",
        floor_div("seen", _POINTS_PER_BLOCK).alias("block"),
    )
    blocks = sequence(
        floor_div("first", _POINTS_PER_BLOCK), floor_div("last", _POINTS_PER_BLOCK)
    )
    ranges = (
        running_counts.where(col(interval_id).isNotNull())
        .groupBy(group_col, interval_id)
        .agg((F.min("seen") + 1).alias("first"), F.max("seen").alias("last"))
        .where(col("first") <= col("last"))
        .withColumn("block", explode(blocks))
    )
    return (
        skew_aware_join(ranges, numbered_points, [group_col, "block"], "inner")
        .where(col("seen").between(col("first"), col("last")))
        .select(group_col, point_id, "at", interval_id)
    )
