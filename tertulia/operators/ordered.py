"""Row numbers, running sums and top-k rows per group for skewed data.

A window partitioned by chat sorts the largest chat in a single task. These operators first
range-partition the data by (group, order), so a large group spans many partitions. Each partition
is processed independently, then adjusted using aggregates of the preceding partitions. A group has
at most one aggregate row per shuffle partition, regardless of its size.

``order`` must be unique within a group, because tied rows cannot be split across partitions.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    lag,
    lit,
    max_by,
    monotonically_increasing_id,
    pmod,
    row_number,
    spark_partition_id,
    struct,
    xxhash64,
)
from pyspark.sql.window import WindowSpec

from tertulia.functions.logic import ColumnOrName
from tertulia.runtime import checkpoint, written

_PARTITION_ID_COLUMN = "_slice"
_GROUP_LIMIT_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"


def _range_partition(
    rows: DataFrame, by: Sequence[str], order: Sequence[ColumnOrName]
) -> DataFrame:
    # Every action resamples the range boundaries, so checkpoint to keep them stable.
    return checkpoint(
        rows.repartitionByRange(*by, *order).withColumn(
            _PARTITION_ID_COLUMN, spark_partition_id()
        )
    )


def _within_partition_window(
    by: Sequence[str], order: Sequence[ColumnOrName]
) -> WindowSpec:
    return Window.partitionBy(*by, _PARTITION_ID_COLUMN).orderBy(*order)


def _cross_partition_window(by: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*by).orderBy(_PARTITION_ID_COLUMN)


def with_position(
    rows: DataFrame, by: Sequence[str], order: Sequence[ColumnOrName]
) -> DataFrame:
    """Add the 1-based row number within each group as ``position`` and its row count as ``total``.

    The columns in ``by`` must not be null. If ``by`` is empty, all rows form one group.
    """
    # Number the rows within the sorted range partitions to avoid a second sort.
    sorted_df = rows.repartitionByRange(*by, *order).sortWithinPartitions(*by, *order)
    id_columns = {
        _PARTITION_ID_COLUMN: spark_partition_id(),
        "position": monotonically_increasing_id(),
    }
    numbered_df = checkpoint(sorted_df.withColumns(id_columns))
    running_window = _cross_partition_window(by)
    group_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets_df = (
        numbered_df.groupBy(*by, _PARTITION_ID_COLUMN)
        .agg(count("*").alias("_rows"), F.max("position").alias("_last"))
        .select(
            *by,
            _PARTITION_ID_COLUMN,
            (F.sum("_rows").over(running_window) - col("_last")).alias("_offset"),
            F.sum("_rows").over(group_window).alias("total"),
        )
    )
    return (
        numbered_df.join(written(offsets_df), [*by, _PARTITION_ID_COLUMN], "left")
        .withColumn("position", col("_offset") + col("position"))
        .drop(_PARTITION_ID_COLUMN, "_offset")
    )


def with_running_sums(
    rows: DataFrame,
    by: Sequence[str],
    order: Sequence[ColumnOrName],
    sum_columns: Sequence[str],
) -> DataFrame:
    """Replace each of ``sum_columns`` with its running sum per group, including the current row.

    The columns in ``sum_columns`` and ``by`` must not be null.
    """
    partitioned_df = _range_partition(rows, by, order)
    running_window = _within_partition_window(by, order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    offset_names = {name: f"_{name}_before" for name in sum_columns}
    offsets_df = (
        partitioned_df.groupBy(*by, _PARTITION_ID_COLUMN)
        .agg(*(F.sum(name).alias(name) for name in sum_columns))
        .withColumns(
            {
                name: F.sum(name).over(_cross_partition_window(by)) - col(name)
                for name in sum_columns
            }
        )
        .withColumnsRenamed(offset_names)
    )
    return (
        partitioned_df.withColumns(
            {name: F.sum(name).over(running_window) for name in sum_columns}
        )
        .join(offsets_df, [*by, _PARTITION_ID_COLUMN])
        .withColumns(
            {name: col(name) + col(offset_names[name]) for name in sum_columns}
        )
        .drop(_PARTITION_ID_COLUMN, *offset_names.values())
    )


def with_previous(
    rows: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    column: str,
    output_column: str,
) -> DataFrame:
    """Add ``output_column`` as the lag of ``column`` within each group, by ascending ``order``.

    The lag is null for a group's first row. ``column`` and the columns in ``by`` must not be null.
    """
    partitioned_df = _range_partition(rows, by, order)
    boundary_values_df = (
        partitioned_df.groupBy(*by, _PARTITION_ID_COLUMN)
        .agg(max_by(column, struct(*order)).alias("_last"))
        .select(
            *by,
            _PARTITION_ID_COLUMN,
            lag("_last").over(_cross_partition_window(by)).alias("_carried"),
        )
    )
    return (
        partitioned_df.withColumn(
            output_column, lag(column).over(_within_partition_window(by, order))
        )
        .join(boundary_values_df, [*by, _PARTITION_ID_COLUMN])
        .withColumn(output_column, coalesce(output_column, "_carried"))
        .drop(_PARTITION_ID_COLUMN, "_carried")
    )


def first_per_group(
    rows: DataFrame, by: Sequence[str], order: Sequence[ColumnOrName], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with their 1-based ``position``.

    Up to the window group limit threshold, Spark trims each group to ``limit`` rows per task before
    the shuffle, so a plain window is enough. Above it, rows are numbered using range partitioning.
    """
    if limit <= int(rows.sparkSession.conf.get(_GROUP_LIMIT_SETTING)):
        window = Window.partitionBy(*by).orderBy(*order)
        numbered_df = rows.withColumn("position", row_number().over(window))
    else:
        numbered_df = with_position(rows, by, order).drop("total")
    position = col("position")
    return numbered_df.where(position <= limit).withColumn(
        "position", position.cast("int")
    )


def top_k_cutoffs(
    rows: DataFrame, by: Sequence[str], bucket: Column, item_column: str, limit: int
) -> DataFrame:
    """Return each group's ``last_band`` cutoff, covering ``limit`` distinct items (all, if fewer).

    ``bucket`` is a coarse version of the sort key. Rows past the cutoff cannot be in the top
    ``limit``, so they can be pruned before sorting. Items are counted by a truncated hash, which
    bounds the shuffle for large buckets. Collisions can only move the cutoff later, never earlier.
    """
    distinct_lower_bound = count_distinct(pmod(xxhash64(item_column), lit(4 * limit)))
    preceding_count = F.sum("items").over(
        Window.partitionBy(*by).orderBy("band")
    ) - col("items")
    return (
        rows.groupBy(*by, bucket.alias("band"))
        .agg(distinct_lower_bound.alias("items"))
        .withColumn("before", preceding_count)
        .where(col("before") < limit)
        .groupBy(*by)
        .agg(F.max("band").alias("last_band"))
    )


def most_frequent(rows: DataFrame, column: str) -> int | None:
    """Return the most frequent ID in ``column`` (lowest on ties), or None if there are no rows."""
    top_row = rows.groupBy(column).count().orderBy(desc("count"), column).first()
    return top_row and top_row[column]
