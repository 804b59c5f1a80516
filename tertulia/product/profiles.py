"""User profiles built from the properties that clients set."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    map_from_entries,
    max_by,
    sort_array,
    struct,
)

from tertulia.model.table import Table
from tertulia.runtime import checkpoint
from tertulia.service.actions import REQUEST_ORDER
from tertulia.sources.warehouse import Warehouse

USER_PROFILES = Table(
    "user_profiles",
    {
        "user_id": "bigint",
        "properties": "map<string, string>",
        "updated_at": "timestamp",
    },
    key=("user_id",),
)


def user_properties(actions: DataFrame) -> DataFrame:
    """Return the latest non-null value per user and property. Properties are never unset."""
    property_updates = (
        actions.where((col("kind") == "identify") & col("user_id").isNotNull())
        .select("user_id", *REQUEST_ORDER, explode("props").alias("property", "value"))
        .where(col("value").isNotNull())
        .distinct()
    )
    return property_updates.groupBy("user_id", "property").agg(
        max_by("value", struct(*REQUEST_ORDER)).alias("property_value"),
        F.max("ts").alias("set_at"),
        count("*").alias("times_set"),
    )


def write_profiles(actions: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Overwrite the user profiles table and return the properties used to build it.

    A profile holds only the latest values, so its size grows with the number of distinct
    properties rather than the number of updates.
    """
    properties = checkpoint(user_properties(actions))
    entries = sort_array(collect_list(struct("property", "property_value")))
    profiles = properties.groupBy("user_id").agg(
        map_from_entries(entries).alias("properties"),
        F.max("set_at").alias("updated_at"),
    )
    warehouse.overwrite(USER_PROFILES, profiles)
    return properties
