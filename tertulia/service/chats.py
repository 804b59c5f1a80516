"""Batch creation of chats and their memberships."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_size,
    col,
    explode,
    explode_outer,
    length,
    when,
)

from tertulia.model.service import CHAT_TYPES, DEFAULT_ROLE, MAX_LENGTHS
from tertulia.model.star import BRIDGE_CHAT_MEMBERS, DIM_CHATS, DIM_USERS
from tertulia.operators.ids import Origin, with_new_id
from tertulia.operators.joins import skew_aware_join, with_match_flag
from tertulia.runtime import run_in_parallel
from tertulia.service.actions import (
    get_or_record_decisions,
    extract_requests,
    quarantine_requests,
)
from tertulia.sources.warehouse import Warehouse

CREATED = "created"


def decide_chats(actions: DataFrame, users: DataFrame) -> DataFrame:
    """Validate chat creation requests and add their outcome. Each succeeds or fails as a whole."""
    requests = extract_requests(actions, "create_chat", props=("type", "title"))
    requested_members = requests.select(
        "action_id", explode("members").alias("user_id")
    )
    unknown_member_requests = skew_aware_join(
        requested_members, users.select("user_id"), "user_id", "anti"
    ).select("action_id")
    has_duplicate_member = array_size(array_distinct("members")) < array_size("members")
    outcome = (
        when(col("type").isNull() | ~col("type").isin(*CHAT_TYPES), "bad_type")
        .when(length("title") > MAX_LENGTHS["title"], "title_too_long")
        .when(col("has_stranger"), "unknown_member")
        .when(has_duplicate_member, "repeated_member")
        .otherwise(CREATED)
    )
    return with_match_flag(
        requests, "has_stranger", unknown_member_requests.distinct(), "action_id"
    ).select(
        "action_id", "kind", "ts", outcome.alias("outcome"), "type", "title", "members"
    )


def explode_members(decisions: DataFrame) -> DataFrame:
    """Explode created chats to one row per member; all other rows get a null ``member_id``."""
    accepted_members = when(col("outcome") == CREATED, col("members"))
    return decisions.withColumn(
        "member_id", explode_outer(accepted_members)
    ).withColumn("role", when(col("member_id").isNotNull(), DEFAULT_ROLE))


def create_chats(actions: DataFrame, warehouse: Warehouse, batch: str) -> DataFrame:
    """Insert the requested chats and their members; return the decisions."""
    new_decisions = decide_chats(actions, warehouse.read(DIM_USERS))
    decisions = get_or_record_decisions(warehouse, batch, "chats", new_decisions)
    chats = with_new_id(
        decisions.where(col("outcome") == CREATED).withColumn("created_at", col("ts")),
        "chat_id",
        Origin.REQUEST,
        "action_id",
        stored=warehouse.read(DIM_CHATS),
        witness=("type", "title", "created_at"),
    )
    members = (
        explode_members(chats)
        .where(col("member_id").isNotNull())
        .withColumnsRenamed({"member_id": "user_id", "ts": "joined_at"})
    )
    warehouse.insert_new(DIM_CHATS, chats)
    run_in_parallel(
        warehouse.spark,
        lambda: warehouse.insert_new(BRIDGE_CHAT_MEMBERS, members),
        lambda: quarantine_requests(warehouse, decisions, col("outcome") != CREATED),
    )
    return decisions
