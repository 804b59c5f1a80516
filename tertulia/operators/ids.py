"""Deterministic ID generation for rows created by a job.

The service's database assigns IDs from sequences. Jobs cannot, because tasks run in parallel and
reruns must produce the same IDs. A new row instead uses its source row's ID with a few high bits
flipped. This mapping is one-to-one over all 64-bit values, stays far from the range that sequences
use, and keeps typical IDs below 2**53, so JSON clients read them without precision loss. On a
collision, fallback IDs are generated by hashing the source ID until an unused one is found.
"""

from collections.abc import Sequence
from enum import IntEnum
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, pmod, struct, xxhash64

from tertulia.operators.joins import filter_to_key_range
from tertulia.runtime import checkpoint

_FIRST_SPARE_ID, _SPARE_IDS = 7 << 50, 1 << 50


class Origin(IntEnum):
    """XOR mask per source type, so equal source IDs of different types never collide."""

    REQUEST = 5 << 50
    MESSAGE = 6 << 50


def with_new_id(
    df: DataFrame,
    id_col: str,
    origin: Origin,
    origin_id_col: str,
    *,
    stored: DataFrame,
    witness: Sequence[str],
) -> DataFrame:
    """Add an ID column ``id_col`` derived from ``origin_id_col``, which must be unique in ``df``.

    IDs never collide with another row in ``df`` or ``stored``. A stored row with the same ID and
    ``witness`` column values is treated as the same row from an earlier run, so reruns are
    idempotent. ``df`` is evaluated multiple times.
    """
    identity = struct(*witness)

    def find_collisions(candidates: DataFrame) -> DataFrame:
        existing = filter_to_key_range(stored, candidates, id_col).select(
            id_col, identity.alias("_holder")
        )
        collisions = candidates.join(existing, id_col).where(
            col("_holder") != col("_claimant")
        )
        return collisions.select(*candidates.columns).distinct()

    df = df.withColumn(id_col, col(origin_id_col).bitwiseXOR(origin.value))
    initial_ids = df.select(origin_id_col, id_col, identity.alias("_claimant"))
    pending = checkpoint(find_collisions(initial_ids))
    reassigned = pending.select(origin_id_col, id_col).limit(0)
    for attempt in count():
        if pending.isEmpty():
            break
        id_hash = xxhash64(origin_id_col, lit(origin.value), lit(attempt))
        candidates = pending.withColumn(
            id_col, pmod(id_hash, lit(_SPARE_IDS)) + _FIRST_SPARE_ID
        )
        available = candidates.join(find_collisions(candidates), origin_id_col, "anti")
        available = available.join(initial_ids, id_col, "anti").join(
            reassigned, id_col, "anti"
        )
        allocated = available.groupBy(id_col).agg(
            F.min(origin_id_col).alias(origin_id_col)
        )
        reassigned = checkpoint(reassigned.unionByName(allocated))
        pending = checkpoint(pending.join(reassigned, origin_id_col, "anti"))
    return (
        df.join(reassigned.withColumnRenamed(id_col, "_spare"), origin_id_col, "left")
        .withColumn(id_col, coalesce("_spare", id_col))
        .drop("_spare")
    )
