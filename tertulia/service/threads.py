"""Reply threads."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, lit, when

from tertulia.operators.forest import find_roots
from tertulia.operators.joins import skew_aware_join
from tertulia.runtime import written
from tertulia.sources.star import Star


def reply_threads(star: Star) -> DataFrame:
    """Return each message's thread root, depth and thread size.

    A message with a null or unknown parent is a root. A message whose reply chain ends in a cycle
    has no thread, so all three values are null.
    """
    nodes = star.messages().select(col("message_id").alias("node"))
    replies = star.messages(col("reply_to_id").isNotNull()).select(
        col("message_id").alias("node"), col("reply_to_id").alias("parent")
    )
    edges = written(
        skew_aware_join(
            replies, nodes.withColumnRenamed("node", "parent"), "parent", "semi"
        )
    )
    reply_roots = find_roots(edges)
    reply_counts = reply_roots.groupBy("root").agg(count("*").alias("replies"))

    is_root = col("parent").isNull()
    thread_nodes = nodes.join(
        edges.join(reply_roots, "node", "left"), "node", "left"
    ).withColumns(
        {
            "root": when(is_root, col("node")).otherwise(col("root")),
            "depth": when(is_root, 0).otherwise(col("depth")),
        }
    )
    thread_size = when(col("root").isNotNull(), coalesce("replies", lit(0)) + 1)
    return skew_aware_join(thread_nodes, reply_counts, "root").select(
        col("node").alias("message_id"),
        col("root").alias("root_id"),
        col("depth").cast("int"),
        thread_size.alias("thread_size"),
    )
