"""Reconcile the warehouse against the data extracted from the service."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    explode,
    lit,
    struct,
    when,
)

from tertulia.functions.json_text import json_object
from tertulia.functions.logic import any_of, case_when
from tertulia.functions.text import trimmed
from tertulia.model.entities import ENTITIES, Entity
from tertulia.model.table import Table
from tertulia.operators.joins import union_all
from tertulia.operators.versions import merge_versions
from tertulia.plans.cleaning import is_missing, with_parsed_times
from tertulia.runtime import written
from tertulia.sources.pages import arrival_order, page_items
from tertulia.sources.star import Star
from tertulia.sources.warehouse import Warehouse

MISMATCHES = Table(
    "etl_mismatches",
    {
        "entity": "string",
        "row_key": "string",
        "finding": "string",
        "columns": "array<string>",
    },
    key=("entity", "row_key"),
)

ONLY_SOURCE, ONLY_STORED, DIFFERING, MATCHING = FINDINGS = (
    "only_source",
    "only_stored",
    "differing",
    "matching",
)


def _latest_items(pages: DataFrame, entity: Entity) -> DataFrame:
    """Return the latest item per key, with no cleaning beyond trimming and timestamp parsing."""
    source = entity.source
    items = page_items(pages, entity).withColumns(
        {name: trimmed(name) for name in entity.trimmed}
    )
    is_key_missing = any_of(
        is_missing(col(name), source.columns[name]) for name in source.key
    )
    parsed = with_parsed_times(items.where(~is_key_missing), entity)
    return entity.to_star(merge_versions(parsed, source, arrival_order()))


def _compare_with_stored(pages: DataFrame, stored: Star, entity: Entity) -> DataFrame:
    """Return a row per mismatched key, and group all matching keys under a null ``row_key``."""
    key = list(entity.table.key)
    value_columns = [
        name for name in entity.source.columns if name not in entity.source.key
    ]
    source_rows = _latest_items(pages, entity).select(
        *key, struct(*value_columns).alias("item")
    )
    stored_rows = stored.rows(entity.table).select(
        *key, struct(*value_columns).alias("row")
    )

    item, row = col("item"), col("row")
    finding = case_when(
        [
            (row.isNull(), ONLY_SOURCE),
            (item.isNull(), ONLY_STORED),
            (item != row, DIFFERING),
        ],
        otherwise=MATCHING,
    )
    diff_columns = array(
        *(when(~item[name].eqNullSafe(row[name]), name) for name in value_columns)
    )
    return (
        source_rows.join(stored_rows, key, "full")
        .groupBy(
            finding.alias("finding"),
            when(finding != MATCHING, json_object(*key)).alias("row_key"),
            when(finding == DIFFERING, array_compact(diff_columns)).alias("columns"),
        )
        .agg(count("*").alias("keys"))
        .withColumn("entity", lit(entity.name))
    )


def reconcile(pages: DataFrame, stored: Star, output: Warehouse) -> DataFrame:
    """Compare the latest item per key in ``pages`` with its ``stored`` row, without modifying it.

    Mismatched keys are written to ``output`` with their finding and the columns that differ.
    Returns the number of keys per entity and finding. Comparisons are null-safe.
    """
    findings = written(
        union_all(_compare_with_stored(pages, stored, entity) for entity in ENTITIES)
    )
    output.overwrite(MISMATCHES, findings.where(col("finding") != MATCHING))
    entity_names = explode(lit([entity.name for entity in ENTITIES])).alias("entity")
    all_entities = union_all([findings, output.spark.range(1).select(entity_names)])
    return (
        all_entities.groupBy("entity")
        .pivot("finding", list(FINDINGS))
        .sum("keys")
        .fillna(0)
    )
