"""Shared helpers for jobs that apply client requests.

Each job takes a batch of ``user_actions`` and a batch name. It evaluates every request against the
current tables, records the decisions under the batch name, and only then modifies the tables.
Rerunning with the same name is idempotent and completes an interrupted run.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from tertulia.functions.times import utc_day
from tertulia.model.table import Table
from tertulia.sources.warehouse import Warehouse

REJECTED_REQUESTS = Table(
    "refused_requests",
    {
        "action_id": "bigint",
        "kind": "string",
        "reason": "string",
        "ts": "timestamp",
        "day": "date",
    },
    key=("action_id",),
    day="day",
    day_can_change=False,
)

REQUEST_ORDER = ("ts", "action_id")


def extract_requests(
    actions: DataFrame, *kinds: str, props: Sequence[str] = ()
) -> DataFrame:
    """Return deduplicated actions of the given ``kinds``, with ``props`` entries as columns."""
    return (
        actions.where(col("kind").isin(*kinds))
        .withColumns({name: col("props")[name] for name in props})
        .drop("props")
        .dropDuplicates(["action_id"])
    )


def get_or_record_decisions(
    warehouse: Warehouse, batch: str, job: str, decisions: DataFrame
) -> DataFrame:
    """Return the stored decisions for ``job`` and ``batch``, recording them on the first run."""
    return warehouse.record_once(f"decisions/{batch}/{job}", decisions)


def quarantine_requests(
    warehouse: Warehouse, decisions: DataFrame, is_rejected: Column
) -> None:
    """Quarantine requests matching ``is_rejected``, with their outcome as the reason."""
    rejected = decisions.where(is_rejected).withColumns(
        {"reason": col("outcome"), "day": utc_day("ts")}
    )
    warehouse.insert_new(REJECTED_REQUESTS, rejected)
