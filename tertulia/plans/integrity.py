"""Foreign key checks. Parquet has no constraints, so loads and audits check keys with joins."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    count_distinct,
    explode,
    inline,
    lit,
    struct,
    when,
)

from tertulia.functions.json_text import json_object
from tertulia.model.entities import ENTITY_BY_TABLE
from tertulia.model.star import FOREIGN_KEYS, ForeignKey
from tertulia.model.table import Table
from tertulia.operators.joins import union_all, with_match_flag
from tertulia.runtime import checkpoint
from tertulia.sources.star import Star
from tertulia.sources.warehouse import Warehouse

FOREIGN_KEY_VIOLATIONS = Table(
    "etl_broken_rows",
    {"foreign_key": "string", "row_key": "string", "missing_parent": "bigint"},
    key=("foreign_key", "row_key"),
)

_LINKS_SCHEMA = "array<struct<column: string, value: bigint, broken: boolean>>"
_CHILD_TABLES = tuple(dict.fromkeys(key.child for key in FOREIGN_KEYS))


def _foreign_keys_of(table: Table) -> list[ForeignKey]:
    return [key for key in FOREIGN_KEYS if key.child is table]


def with_foreign_key_checks(
    rows: DataFrame, table: Table, read_parent: Callable[[Table], DataFrame]
) -> DataFrame:
    """Add a ``links`` array with each foreign key's ``column``, ``value`` and ``broken`` flag.

    Only foreign keys whose columns are present in ``rows`` are checked. Nulls are not violations.
    """
    flagged, checks = rows, []
    for key in _foreign_keys_of(table):
        if key.column not in rows.columns:
            continue
        match_flag = f"_found_{key.column}"
        value = col(key.column)
        parent_keys = read_parent(key.parent).select(
            col(key.parent.key[0]).alias(key.column)
        )
        flagged = with_match_flag(flagged, match_flag, parent_keys, key.column)
        is_violation = value.isNotNull() & ~col(match_flag)
        checks.append(struct(lit(key.column), value.alias("value"), is_violation))
    return flagged.select(
        *rows.columns, array(*checks).cast(_LINKS_SCHEMA).alias("links")
    )


def _check_table_foreign_keys(star: Star, table: Table) -> DataFrame:
    """Return a row per violation, and group each key's valid rows under a null ``row_key``."""
    prefix = f"{ENTITY_BY_TABLE[table].source.name}."
    is_violation = col("broken")
    return (
        with_foreign_key_checks(star.full_rows(table), table, star.rows)
        .select(*table.key, inline("links"))
        .groupBy(
            "column",
            when(is_violation, json_object(*table.key)).alias("row_key"),
            when(is_violation, col("value")).alias("missing_parent"),
        )
        .agg(count("value").alias("checked"))
        .withColumn("foreign_key", concat(lit(prefix), "column"))
    )


def check_foreign_keys(star: Star, output: Warehouse) -> DataFrame:
    """Write violations to ``output``; return checked and violating row counts per foreign key."""
    results = checkpoint(
        union_all(_check_table_foreign_keys(star, table) for table in _CHILD_TABLES)
    )
    output.overwrite(FOREIGN_KEY_VIOLATIONS, results.where(col("row_key").isNotNull()))
    key_names = [
        f"{ENTITY_BY_TABLE[key.child].source.name}.{key.column}" for key in FOREIGN_KEYS
    ]
    zero_counts = output.spark.range(1).select(
        explode(lit(key_names)).alias("foreign_key"), lit(0).alias("checked")
    )
    return (
        union_all([results, zero_counts])
        .groupBy("foreign_key")
        .agg(
            F.sum("checked").alias("checked"),
            count("row_key").alias("broken"),
            count_distinct("missing_parent").alias("missing_parents"),
        )
    )
