"""User search by case-insensitive substring match on the handle or display name."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    collect_list,
    collect_set,
    count,
    desc,
    exists,
    get,
    lower,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from tertulia.functions.text import trimmed
from tertulia.operators.joins import skew_aware_join
from tertulia.operators.ordered import first_per_group
from tertulia.operators.substring import substring_matches
from tertulia.runtime import written
from tertulia.service.actions import extract_requests


def _aggregate_matches(searches: DataFrame, users: DataFrame) -> DataFrame:
    """Return each search term's match count and the two ``newest`` candidates for its top result.

    Individual matches are never materialized or shuffled. They are aggregated map-side into one
    group per search term, plus one for each user whose search matches their own name.
    """
    self_matches = (
        searches.where("finds_self")
        .groupBy("user_id")
        .agg(collect_set("needle").alias("own"))
    )
    candidates = users.join(self_matches, "user_id", "left").select(
        struct("created_at", "user_id", "own").alias("user"), "texts"
    )
    searcher_id = when(array_contains("user.own", col("needle")), col("user.user_id"))
    recency = struct("user.created_at", "user.user_id")
    match_groups = written(
        substring_matches(candidates, searches, "user")
        .groupBy("needle", searcher_id.alias("searcher"))
        .agg(count("*").alias("matches"), F.max(recency).alias("match"))
    )
    newest_matches = (
        first_per_group(match_groups, ["needle"], [desc("match")], 2)
        .groupBy("needle")
        .agg(sort_array(collect_list("match"), asc=False)["user_id"].alias("newest"))
    )
    return (
        match_groups.groupBy("needle")
        .agg(F.sum("matches").alias("matches"))
        .join(newest_matches, "needle")
    )


def search_users(actions: DataFrame, users: DataFrame) -> DataFrame:
    """Return the match count and newest matching user for each search, excluding the searcher.

    Each distinct query is evaluated once and joined back to its requests. A searcher who matches
    their own query is then removed from their result. Blank queries (``is_blank``) match no users.
    """
    search_term = when(trimmed("query") != "", lower("query"))
    requests = extract_requests(actions, "search", props=("query",)).select(
        "action_id", "user_id", "ts", "query", search_term.alias("needle")
    )
    searchable_users = users.withColumn(
        "texts", array(lower("handle"), lower("display_name"))
    )
    is_self_match = exists(
        "texts", lambda name: name.contains(col("needle"))
    ).eqNullSafe(True)
    searches = written(
        skew_aware_join(
            requests, searchable_users.select("user_id", "texts"), "user_id"
        )
        .withColumn("finds_self", is_self_match)
        .drop("texts")
    )

    other_user_ids = F.filter(
        "newest", lambda user_id: ~user_id.eqNullSafe(col("user_id"))
    )
    return skew_aware_join(
        searches, _aggregate_matches(searches, searchable_users), "needle"
    ).select(
        "action_id",
        "user_id",
        "ts",
        "query",
        col("needle").isNull().alias("is_blank"),
        (zeroifnull("matches") - col("finds_self").cast("int")).alias("results_count"),
        get(other_user_ids, 0).alias("first_user_id"),
    )
