"""Login by handle, which registers the user if the handle is new."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, length, struct, when

from tertulia.functions.logic import all_of
from tertulia.model.service import MAX_LENGTHS
from tertulia.model.star import DIM_USERS
from tertulia.operators.ids import Origin, with_new_id
from tertulia.operators.joins import skew_aware_join, union_all
from tertulia.operators.versions import keep_first_versions
from tertulia.runtime import run_in_parallel
from tertulia.service.actions import (
    REQUEST_ORDER,
    get_or_record_decisions,
    extract_requests,
    quarantine_requests,
)
from tertulia.service.lookups import users_by_handle
from tertulia.sources.warehouse import Warehouse

_NAME_COLUMNS = ("handle", "display_name")


def decide_logins(actions: DataFrame, users: DataFrame) -> DataFrame:
    """Classify logins as ``existing``, ``created`` or ``rejected``, as if run in time order.

    The first valid request for an unknown handle creates the user. Earlier requests are rejected
    and later ones resolve to that user, so only that first request has to be found per handle.
    """
    logins = extract_requests(actions, "login", props=_NAME_COLUMNS)
    existing_users = users_by_handle(users).select(
        "handle", col("user_id").alias("known_user_id"), "display_name"
    )
    valid_logins = logins.where(
        all_of(length(name) <= MAX_LENGTHS[name] for name in _NAME_COLUMNS)
    )
    new_users = (
        keep_first_versions(
            valid_logins.select(*_NAME_COLUMNS, *REQUEST_ORDER),
            ["handle"],
            struct(*REQUEST_ORDER),
        )
        .join(existing_users, "handle", "anti")
        .select(*_NAME_COLUMNS, struct(*REQUEST_ORDER).alias("creation"))
    )
    request_order = struct(*REQUEST_ORDER)
    creation_order = col("creation")
    outcome = (
        when(
            col("known_user_id").isNotNull() | (request_order > creation_order),
            "existing",
        )
        .when(request_order == creation_order, "created")
        .otherwise("rejected")
    )
    is_accepted = outcome != "rejected"
    return skew_aware_join(
        logins.drop("display_name"), union_all([existing_users, new_users]), "handle"
    ).select(
        "action_id",
        "kind",
        "ts",
        "handle",
        outcome.alias("outcome"),
        "known_user_id",
        when(is_accepted, creation_order["action_id"]).alias("created_by"),
        when(is_accepted, col("display_name")).alias("display_name"),
    )


def register_users(actions: DataFrame, warehouse: Warehouse, batch: str) -> DataFrame:
    """Insert users created by logins, leaving existing users unchanged; return the decisions."""
    users = warehouse.read(DIM_USERS)
    decisions = get_or_record_decisions(
        warehouse, batch, "logins", decide_logins(actions, users)
    )
    signups = decisions.where(col("outcome") == "created").withColumn(
        "created_at", col("ts")
    )
    match_cols = ("handle", "created_at")
    new_users = with_new_id(
        signups,
        "user_id",
        Origin.REQUEST,
        "action_id",
        stored=users,
        witness=match_cols,
    )
    run_in_parallel(
        warehouse.spark,
        lambda: warehouse.insert_new(DIM_USERS, new_users),
        lambda: quarantine_requests(warehouse, decisions, col("outcome") == "rejected"),
    )
    return decisions
