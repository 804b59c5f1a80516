"""Helpers for joining fact tables to parent tables and unioning multiple DataFrames."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit

from tertulia.runtime import checkpoint


def skew_aware_join(
    df: DataFrame, parents: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Equi-join so that adaptive query execution (AQE) can always split a hot key in ``df``.

    Spark only splits a skewed join when both sides come directly from a shuffle. A side that was
    just aggregated or deduplicated by the join key reuses its partitioning, so the entire hot key
    goes to one task. Null-safe equality hashes the key differently, forcing a shuffle on both
    sides. Null keys are dropped from ``parents`` first so that, as usual, they never match.

    ``how`` is ``left``, ``inner``, ``semi`` or ``anti``. Spark still broadcasts ``parents`` if
    it is below the broadcast threshold.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    aliases = {key: f"_parent_{key}" for key in join_keys}
    aliased_parents = parents.dropna(subset=join_keys).withColumnsRenamed(aliases)
    join_condition = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    return df.join(aliased_parents, join_condition, how).drop(*aliases.values())


def with_match_flag(
    df: DataFrame, flag_col: str, parents: DataFrame, on: str | Sequence[str]
) -> DataFrame:
    """Add ``flag_col``, true if the join key is in ``parents``, which must be unique by ``on``."""
    join_keys = [on] if isinstance(on, str) else list(on)
    flags = parents.select(*join_keys, lit(True).alias(flag_col))
    return skew_aware_join(df, flags, join_keys).withColumn(
        flag_col, col(flag_col).isNotNull()
    )


def filter_to_key_range(df: DataFrame, keys: DataFrame, key_col: str) -> DataFrame:
    """Filter ``df`` to the min/max range of ``key_col`` in ``keys`` to enable file skipping."""
    return df.where(
        col(key_col).between(*keys.agg(F.min(key_col), F.max(key_col)).first())
    )


def with_details(
    ranking: DataFrame, tables_by_key: Mapping[str, DataFrame]
) -> DataFrame:
    """Left-join a top-k ``ranking`` to large tables, given as a mapping of join key to table.

    The top-k limit bounds the number of IDs, so they can be pushed down as a filter on each scan.
    This skips nearly all files, whereas a plain join would scan or even shuffle the full tables.
    Exact duplicate rows in the tables are dropped.
    """
    ranking = checkpoint(ranking)
    id_sets = ranking.agg(*map(collect_set, tables_by_key)).first()
    for (key, table), ids in zip(tables_by_key.items(), id_sets, strict=True):
        ranking = ranking.join(table.where(col(key).isin(ids)).distinct(), key, "left")
    return ranking


def union_all(parts: Iterable[DataFrame]) -> DataFrame:
    """Union ``parts`` by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), parts
    )
