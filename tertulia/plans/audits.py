"""Data quality audits that report issues in fetched pages without loading them."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, greatest, length, lit, when

from tertulia.functions.logic import all_of, any_of, case_when
from tertulia.functions.times import parse_time, utc_day, utc_hour
from tertulia.model.entities import CHATS, ENTITIES, MEMBERS, MESSAGES, USERS, Entity
from tertulia.model.service import CHAT_TYPES, MAX_LENGTHS
from tertulia.model.table import Table
from tertulia.plans.cleaning import first_missing_field, is_missing
from tertulia.runtime import checkpoint, persisted
from tertulia.sources.pages import is_item, page_items, explode_items, with_envelope
from tertulia.sources.warehouse import Warehouse

FLAGGED_ITEMS = Table(
    "etl_flagged_items",
    {
        "fetch_id": "bigint",
        "item_no": "int",
        "entity": "string",
        "outcome": "string",
        "reason": "string",
    },
    key=("fetch_id", "item_no"),
)

# Entity -> (warning reason, fields). An item missing all of the fields is flagged but still loads.
_WARNINGS = {
    USERS: ("name", ("handle", "display_name")),
    CHATS: ("type", ("type",)),
    MESSAGES: ("body", ("body",)),
}


def _by_entity(rule: Callable[[Entity], Column]) -> Column:
    """Build a CASE expression that evaluates ``rule`` for each item's entity."""
    return case_when(
        (col("entity") == entity.name, rule(entity)) for entity in ENTITIES
    )


def normalize_timestamps(pages_df: DataFrame, run_time: datetime) -> DataFrame:
    """Return each item's raw and UTC event time, using ``run_time`` if missing or unparseable."""
    items_df = explode_items(
        with_envelope(pages_df, {"created_at": "string", MEMBERS.time: "string"})
    )
    is_member = col("entity") == MEMBERS.name
    raw_time = when(is_member, col(MEMBERS.time)).otherwise(col("created_at"))
    outcome = (
        when(is_missing(col("raw_time"), "string"), "missing")
        .when(col("parsed").isNull(), "unreadable")
        .otherwise("parsed")
    )
    return (
        items_df.where(is_item())
        .select("fetch_id", "item_no", raw_time.alias("raw_time"))
        .withColumn("parsed", parse_time("raw_time"))
        .withColumns({"outcome": outcome, "ts": coalesce("parsed", lit(run_time))})
        .withColumns({"created_day": utc_day("ts"), "created_hour": utc_hour("ts")})
        .drop("parsed")
    )


def _warning_reason(entity: Entity) -> Column:
    if entity not in _WARNINGS:
        return lit(None)
    reason, fields = _WARNINGS[entity]
    return when(all_of(is_missing(col(name), "string") for name in fields), reason)


def item_outcomes(pages_df: DataFrame) -> DataFrame:
    """Classify each item as ``rejected``, ``warned`` or ``ok``, with the first matching reason."""
    rejection = _by_entity(
        lambda entity: first_missing_field(entity, entity.item_fields)
    )
    outcome = (
        when(col("rejection").isNotNull(), "rejected")
        .when(col("warning").isNotNull(), "warned")
        .otherwise("ok")
    )
    reason = coalesce("rejection", "warning", lit("none"))
    return FLAGGED_ITEMS.project(
        page_items(pages_df, *ENTITIES)
        .withColumns({"rejection": rejection, "warning": _by_entity(_warning_reason)})
        .withColumns({"outcome": outcome, "reason": reason})
    )


def validation_report(pages_df: DataFrame, output: Warehouse) -> DataFrame:
    """Write rejected and warned items to ``output`` and return counts per outcome and reason."""
    with persisted(item_outcomes(pages_df)) as outcomes_df:
        output.overwrite(FLAGGED_ITEMS, outcomes_df.where(col("outcome") != "ok"))
        counts_df = checkpoint(
            outcomes_df.groupBy("entity", "outcome", "reason").agg(
                F.count("*").alias("item_count")
            )
        )
    accepted_count = when(col("outcome") == "rejected", 0).otherwise(col("item_count"))
    window = Window.partitionBy("entity")
    return counts_df.withColumns(
        {
            "entity_total": F.sum("item_count").over(window),
            "entity_kept": F.sum(accepted_count).over(window),
        }
    )


def _has_null_field(entity: Entity) -> Column:
    return any_of(col(name).isNull() for name in entity.not_null)


def _has_complete_key(entity: Entity) -> Column:
    return all_of(col(name).isNotNull() for name in entity.source.key)


def _is_too_long(entity: Entity) -> Column:
    constrained_fields = [name for name in entity.item_fields if name in MAX_LENGTHS]
    return any_of(length(name) > MAX_LENGTHS[name] for name in constrained_fields)


def _key_part(name: str) -> Column:
    """Return the field ``name`` for entities whose key includes it, and null otherwise."""
    entity_names = [entity.name for entity in ENTITIES if name in entity.source.key]
    return when(col("entity").isin(entity_names), col(name)).alias(f"key_{name}")


def _count_duplicate_handles(pages_df: DataFrame) -> DataFrame:
    return (
        page_items(pages_df, USERS)
        .where(col("handle").isNotNull())
        .groupBy("entity", "handle")
        .agg((F.min("id") != F.max("id")).alias("shared"))
        .groupBy("entity")
        .agg(lit("shared_handle").alias("rule"), count_if("shared").alias("violations"))
    )


def check_constraints(pages_df: DataFrame) -> DataFrame:
    """Count violations of the source service's schema constraints, per entity and rule.

    The rules are ``null_field``, ``repeated_key``, ``too_long``, ``bad_type`` for chats and
    ``shared_handle`` for users. Rules with no violations are omitted.
    """
    key_names = dict.fromkeys(name for entity in ENTITIES for name in entity.source.key)
    has_invalid_type = (col("entity") == CHATS.name) & ~col("type").isin(*CHAT_TYPES)
    violation_counts = {
        "null_field": count_if(_by_entity(_has_null_field)),
        "repeated_key": greatest(count_if(_by_entity(_has_complete_key)) - 1, lit(0)),
        "too_long": count_if(_by_entity(_is_too_long)),
        "bad_type": count_if(has_invalid_type),
    }
    return (
        page_items(pages_df, *ENTITIES)
        .groupBy("entity", *map(_key_part, key_names))
        .agg(*(count.alias(rule) for rule, count in violation_counts.items()))
        .groupBy("entity")
        .agg(*(F.sum(rule).alias(rule) for rule in violation_counts))
        .unpivot("entity", list(violation_counts), "rule", "violations")
        .unionByName(_count_duplicate_handles(pages_df))
        .where(col("violations") > 0)
    )
