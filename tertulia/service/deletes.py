"""Deletion of users, chats and messages, cascading through foreign keys."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, lit, when

from tertulia.functions.logic import any_of
from tertulia.model.entities import ENTITY_BY_TABLE
from tertulia.model.star import (
    DIM_CHATS,
    DIM_USERS,
    FACT_MESSAGES,
    FOREIGN_KEYS,
    REPLY_FOREIGN_KEY,
    STAR_TABLES,
    ForeignKey,
)
from tertulia.model.table import Table
from tertulia.operators.joins import skew_aware_join, union_all, with_match_flag
from tertulia.runtime import run_in_parallel
from tertulia.service.actions import (
    get_or_record_decisions,
    extract_requests,
    quarantine_requests,
)
from tertulia.sources.star import Star
from tertulia.sources.warehouse import Warehouse

_REQUEST_KINDS = {
    DIM_USERS: "delete_user",
    DIM_CHATS: "delete_chat",
    FACT_MESSAGES: "delete_message",
}
_ALL_FOREIGN_KEYS = (*FOREIGN_KEYS, REPLY_FOREIGN_KEY)
_PARENT_TABLES = [
    table
    for table in STAR_TABLES
    if any(fk.parent is table for fk in _ALL_FOREIGN_KEYS)
]


def decide_deletes(actions: DataFrame, star: Star) -> DataFrame:
    """Classify each delete request as ``deleted`` or ``not_found``, with its target ``id``."""
    outcome = when(col("found"), "deleted").otherwise("not_found").alias("outcome")
    return union_all(
        with_match_flag(
            extract_requests(actions, kind), "found", star.rows(table), table.key
        ).select("action_id", "kind", "ts", col(table.key[0]).alias("id"), outcome)
        for table, kind in _REQUEST_KINDS.items()
    )


def _cascade_delete_ids(decisions: DataFrame, star: Star) -> DataFrame:
    """Return the ``table_name`` and ``id`` of each parent row to delete, directly or by cascade."""
    accepted = decisions.where(col("outcome") == "deleted")
    ids_by_table: dict[Table, DataFrame] = {}
    for table in _PARENT_TABLES:
        id_dfs = []
        if table in _REQUEST_KINDS:
            id_dfs.append(
                accepted.where(col("kind") == _REQUEST_KINDS[table]).select("id")
            )
        for fk in _ALL_FOREIGN_KEYS:
            if fk.child is table and fk.cascades:
                parent_ids = ids_by_table[fk.parent].withColumnRenamed("id", fk.column)
                children = skew_aware_join(
                    star.rows(table), parent_ids, fk.column, "semi"
                )
                id_dfs.append(children.select(col(table.key[0]).alias("id")))
        ids_by_table[table] = union_all(id_dfs).distinct()
    return union_all(
        ids.withColumn("table_name", lit(t.name)) for t, ids in ids_by_table.items()
    )


def _affected_rows(df: DataFrame, table: Table, doomed: DataFrame) -> DataFrame:
    """Return rows to delete (flagged ``deleted``) or update (with dangling foreign keys nulled)."""
    foreign_keys = [fk for fk in _ALL_FOREIGN_KEYS if fk.child is table]
    if table in _PARENT_TABLES:
        # For a parent table, the ids to delete already include cascaded deletes.
        self_fk = ForeignKey(table, table.key[0], table)
        foreign_keys = [self_fk, *(fk for fk in foreign_keys if not fk.cascades)]
    match_flags = {}
    for fk in foreign_keys:
        parent_ids = doomed.where(col("table_name") == fk.parent.name)
        flag_col = f"_lost_{fk.column}"
        df = with_match_flag(
            df, flag_col, parent_ids.withColumnRenamed("id", fk.column), fk.column
        )
        match_flags[fk] = col(flag_col)
    nulled_cols = {
        fk.column: when(~match_flags[fk], col(fk.column))
        for fk in foreign_keys
        if not fk.cascades
    }
    is_deleted = any_of(match_flags[fk] for fk in foreign_keys if fk.cascades).alias(
        "deleted"
    )
    return (
        df.where(any_of(match_flags.values()))
        .withColumns(nulled_cols)
        .select(*table.columns, is_deleted)
    )


def _apply(
    warehouse: Warehouse, batch: str, table: Table, doomed: DataFrame
) -> DataFrame:
    changes = _affected_rows(warehouse.read(table), table, doomed)
    affected = get_or_record_decisions(
        warehouse, batch, f"deletes/{table.name}", changes
    )
    warehouse.replace(table, affected, affected.where(~col("deleted")))
    rows_after = warehouse.read(table).agg(count("*")).scalar()
    counts = affected.agg(
        count_if("deleted").alias("deleted"), count_if(~col("deleted")).alias("nulled")
    )
    return counts.withColumn("rows_after", rows_after).select(
        lit(ENTITY_BY_TABLE[table].source.name).alias("table_name"),
        (col("rows_after") + col("deleted")).alias("rows_before"),
        "*",
    )


def delete_cascade(actions: DataFrame, warehouse: Warehouse, batch: str) -> DataFrame:
    """Apply the delete requests as one batch; return deleted and nulled row counts per table.

    All ids to delete are recorded before any table changes, so tables can be rewritten in parallel
    and an interrupted run can be resumed. Requests for unknown ids are quarantined.
    """
    star = Star(warehouse.read)
    decisions = get_or_record_decisions(
        warehouse, batch, "deletes/requests", decide_deletes(actions, star)
    )
    ids_to_delete = get_or_record_decisions(
        warehouse, batch, "deletes/ids", _cascade_delete_ids(decisions, star)
    )
    _, *summaries = run_in_parallel(
        warehouse.spark,
        lambda: quarantine_requests(
            warehouse, decisions, col("outcome") == "not_found"
        ),
        *(
            partial(_apply, warehouse, batch, table, ids_to_delete)
            for table in STAR_TABLES
        ),
    )
    return union_all(summaries)
