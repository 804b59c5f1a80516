"""Validate send requests and append the accepted messages."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from tertulia.functions.logic import any_of
from tertulia.model.entities import MESSAGES
from tertulia.model.star import FACT_MESSAGES
from tertulia.operators.ids import Origin, with_new_id
from tertulia.operators.joins import with_match_flag
from tertulia.runtime import run_in_parallel
from tertulia.service.actions import (
    get_or_record_decisions,
    extract_requests,
    quarantine_requests,
)
from tertulia.sources.star import Star
from tertulia.sources.warehouse import Warehouse

ACCEPTED = "accepted"


def decide_messages(actions: DataFrame, star: Star) -> DataFrame:
    """Return each send request with its outcome. As in the service, membership is not checked."""
    requests = extract_requests(actions, "send_message", props=("body",))
    for foreign_key, parents in (
        ("chat_id", star.chats()),
        ("user_id", star.users()),
        ("message_id", star.messages()),
    ):
        requests = with_match_flag(
            requests, f"known_{foreign_key}", parents, foreign_key
        )
    outcome = (
        when(
            any_of(col(name).isNull() for name in ("user_id", "chat_id", "body")),
            "invalid",
        )
        .when(~col("known_chat_id"), "unknown_chat")
        .when(~col("known_user_id"), "unknown_sender")
        .when(
            col("message_id").isNotNull() & ~col("known_message_id"), "unknown_parent"
        )
        .otherwise(ACCEPTED)
    )
    return requests.select(
        "action_id",
        "kind",
        "ts",
        outcome.alias("outcome"),
        "chat_id",
        col("user_id").alias("sender_id"),
        col("message_id").alias("reply_to_id"),
        "body",
    )


def append_messages(actions: DataFrame, warehouse: Warehouse, batch: str) -> DataFrame:
    """Append accepted messages, quarantine rejected requests and return the decisions."""
    star = Star(warehouse.read)
    decisions = get_or_record_decisions(
        warehouse, batch, "messages", decide_messages(actions, star)
    )
    accepted = decisions.where(col("outcome") == ACCEPTED).withColumns(
        {"created_at": col("ts"), "edited_at": lit(None)}
    )
    messages = with_new_id(
        MESSAGES.to_star(accepted),
        "message_id",
        Origin.REQUEST,
        "action_id",
        stored=star.messages(),
        witness=("chat_id", "created_at"),
    )
    run_in_parallel(
        warehouse.spark,
        lambda: warehouse.insert_new(FACT_MESSAGES, messages),
        lambda: quarantine_requests(warehouse, decisions, col("outcome") != ACCEPTED),
    )
    return decisions
