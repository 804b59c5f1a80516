"""Add, remove and toggle reactions. Emoji are compared exactly, without trimming."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, max_by, struct, when

from tertulia.functions.logic import all_of
from tertulia.model.entities import REACTIONS
from tertulia.model.star import FACT_REACTIONS
from tertulia.operators.joins import union_all, with_match_flag
from tertulia.operators.ordered import with_previous
from tertulia.runtime import checkpoint, run_in_parallel
from tertulia.service.actions import (
    REQUEST_ORDER,
    get_or_record_decisions,
    extract_requests,
    quarantine_requests,
)
from tertulia.sources.star import Star, with_message_chat
from tertulia.sources.warehouse import Warehouse

_KEY = list(FACT_REACTIONS.key)
_ADD, _REMOVE = "add_reaction", "remove_reaction"


def _apply_reaction_states(warehouse: Warehouse, final_states: DataFrame) -> None:
    """Upsert each reaction in ``final_states``, or delete it if its ``created_at`` is null."""
    upserts = REACTIONS.to_star(final_states.where(col("created_at").isNotNull()))
    warehouse.replace(FACT_REACTIONS, final_states, upserts)


def decide_reaction_requests(actions: DataFrame, star: Star) -> DataFrame:
    """Return each add or remove request with its outcome, as if applied in time order.

    A valid add always leaves the reaction present and a valid remove leaves it absent, regardless
    of prior state. Each request therefore only needs the previous valid request for the same key.
    """
    requests = extract_requests(actions, _ADD, _REMOVE, props=("emoji",))
    requests = with_message_chat(
        requests.select("kind", *REQUEST_ORDER, *_KEY), star.messages()
    )
    requests = with_match_flag(requests, "known_user", star.users(), "user_id")
    requests = with_match_flag(requests, "stored", star.reactions(), _KEY)
    is_add = col("kind") == _ADD
    rejection_reason = (
        when(~all_of(col(name).isNotNull() for name in _KEY), "invalid")
        .when(is_add & col("chat_id").isNull(), "unknown_message")
        .when(is_add & ~col("known_user"), "unknown_user")
    )
    checked = checkpoint(requests.withColumn("outcome", rejection_reason))

    valid_requests = checked.where(col("outcome").isNull())
    was_present = coalesce(col("previous_kind") == _ADD, col("stored"))
    outcome = (
        when(is_add & was_present, "duplicate")
        .when(is_add, "added")
        .when(was_present, "removed")
        .otherwise("not_found")
    )
    lagged = with_previous(valid_requests, _KEY, REQUEST_ORDER, "kind", "previous_kind")
    decision_dfs = [
        lagged.withColumn("outcome", outcome),
        checked.where(col("outcome").isNotNull()),
    ]
    return union_all(decision_dfs).select(
        "action_id", "kind", *_KEY, "outcome", "ts", "chat_id"
    )


def apply_reaction_requests(
    actions: DataFrame, warehouse: Warehouse, batch: str
) -> DataFrame:
    """Apply add and remove requests and return the decisions. Added rows use the request time."""
    computed_decisions = decide_reaction_requests(actions, Star(warehouse.read))
    decisions = get_or_record_decisions(
        warehouse, batch, "reactions", computed_decisions
    )
    is_applied = col("outcome").isin("added", "removed")
    added_at = when(col("outcome") == "added", col("ts"))
    final_states = (
        decisions.where(is_applied)
        .groupBy(*_KEY, "chat_id")
        .agg(max_by(added_at, struct(*REQUEST_ORDER)).alias("created_at"))
    )
    run_in_parallel(
        warehouse.spark,
        lambda: _apply_reaction_states(warehouse, final_states),
        lambda: quarantine_requests(warehouse, decisions, ~is_applied),
    )
    return decisions


def decide_toggles(actions: DataFrame, star: Star) -> DataFrame:
    """Derive each reaction's final state from its toggle count parity, skipping unknown messages."""
    toggle_counts = (
        extract_requests(actions, "toggle_reaction", props=("emoji",))
        .dropna(subset=_KEY)
        .groupBy(*_KEY)
        .agg(count("*").alias("toggles"), F.max("ts").alias("last_ts"))
    )
    matched = with_message_chat(toggle_counts, star.messages(), "inner")
    return (
        with_match_flag(matched, "was_present", star.reactions(), _KEY)
        .withColumn("is_present", col("was_present") != (col("toggles") % 2 == 1))
        .withColumn("created_at", when(col("is_present"), col("last_ts")))
        .drop("last_ts")
    )


def toggle_reactions(actions: DataFrame, warehouse: Warehouse, batch: str) -> DataFrame:
    """Apply the toggles and return one row per toggled reaction."""
    decisions = get_or_record_decisions(
        warehouse, batch, "toggles", decide_toggles(actions, Star(warehouse.read))
    )
    _apply_reaction_states(warehouse, decisions)
    return decisions
