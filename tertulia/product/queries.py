"""Product analytics jobs as named queries over a snapshot folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, map_entries

from tertulia.functions.text import format_map_entries
from tertulia.model.service import SOCKET_EVENTS, USER_ACTIONS
from tertulia.product import events, profiles
from tertulia.product.events import PRODUCT_EVENTS, SEARCH_EVENTS
from tertulia.sources.snapshot import Snapshot
from tertulia.sources.warehouse import Warehouse


def product_event_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Write the product events table, and return it with the properties formatted as a string."""
    snapshot = Snapshot(spark, folder)
    warehouse = Warehouse.scratch(spark)
    feed = events.product_events(
        snapshot.star(), snapshot.read(USER_ACTIONS), snapshot.read(SOCKET_EVENTS)
    )
    warehouse.overwrite(PRODUCT_EVENTS, feed)
    properties = format_map_entries(map_entries("properties")).alias("properties")
    return warehouse.read(PRODUCT_EVENTS).select("event", "user_id", "ts", properties)


def search_events(spark: SparkSession, folder: str) -> DataFrame:
    """Write an event per user search, and return it with its query length and result count."""
    snapshot = Snapshot(spark, folder)
    warehouse = Warehouse.scratch(spark)
    searches = events.search_events(
        snapshot.read(USER_ACTIONS), snapshot.star().users()
    )
    warehouse.overwrite(SEARCH_EVENTS, searches)
    return warehouse.read(SEARCH_EVENTS).select(
        "action_id",
        "event",
        "user_id",
        "ts",
        col("properties.query_length").cast("int").alias("query_length"),
        col("properties.results_count").cast("bigint").alias("results_count"),
    )


def user_properties(spark: SparkSession, folder: str) -> DataFrame:
    """Write a profile per user, and return the latest value of each property."""
    actions = Snapshot(spark, folder).read(USER_ACTIONS)
    return profiles.write_profiles(actions, Warehouse.scratch(spark))
