"""Resolve the root of each node in a parent-child hierarchy."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, count_if, lit, struct, when

from tertulia.operators.joins import skew_aware_join, union_all
from tertulia.runtime import written

# Hops within a pass reuse one shuffle of the pointers. Each pass multiplies the distance covered
# by this factor.
_HOPS_PER_PASS = 4
_POINTER_COLUMNS = ("ancestor", "depth", "at_root")


def _advance_pointers(
    pointers: DataFrame, next_pointers: DataFrame, *, only_home: bool
) -> DataFrame:
    """Advance each node's pointer to the node its ancestor points to.

    With ``only_home``, advance only if the target is a known root. An ancestor with no row in
    ``next_pointers`` is a root.
    """
    next_hop = (
        when(col("onward.at_root"), col("onward")) if only_home else col("onward")
    )
    return skew_aware_join(pointers, next_pointers, "ancestor").select(
        "node",
        coalesce(next_hop["ancestor"], "ancestor").alias("ancestor"),
        (col("depth") + coalesce(next_hop["depth"], lit(0))).alias("depth"),
        coalesce("onward.at_root", lit(True)).alias("at_root"),
    )


def find_roots(edges: DataFrame) -> DataFrame:
    """Return the ``root`` and ``depth`` of each ``node``, given its one ``parent`` in ``edges``.

    A root is a parent with no parent of its own. Nodes that are in or lead into a cycle are
    omitted.

    Uses pointer jumping, so the number of passes is logarithmic in the maximum depth. The last hop
    of a pass only advances to roots, so every unresolved node points to a node active in that pass
    and the next pass needs no earlier state. Each pass resolves at least the shallowest node that
    leads to a root, so if none is resolved, only nodes in or leading into cycles remain.
    """
    pointers = edges.select(
        "node",
        col("parent").alias("ancestor"),
        lit(1).cast("bigint").alias("depth"),
        lit(False).alias("at_root"),
    )
    resolved = []
    while True:
        active = pointers.where(~col("at_root"))
        next_pointers = pointers.select("node", struct(*_POINTER_COLUMNS)).toDF(
            "ancestor", "onward"
        )
        for hop in range(1, _HOPS_PER_PASS + 1):
            active = _advance_pointers(
                active, next_pointers, only_home=hop == _HOPS_PER_PASS
            )
        pointers = written(active)
        resolved.append(pointers.where("at_root"))
        total_count, resolved_count = pointers.agg(
            count("*"), count_if("at_root")
        ).first()
        if resolved_count in (0, total_count):
            return union_all(resolved).select(
                "node", col("ancestor").alias("root"), "depth"
            )
