"""Test generic operators against plain Python reference implementations on skewed data."""

from itertools import accumulate, groupby
from random import Random

import pytest
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    floor,
    lit,
    spark_partition_id,
    when,
)

from tertulia.operators.forest import find_roots
from tertulia.operators.ids import Origin, with_new_id
from tertulia.operators.intervals import covering_pairs, covering_weights
from tertulia.operators.joins import skew_aware_join
from tertulia.operators.ordered import (
    top_k_cutoffs,
    first_per_group,
    with_position,
    with_previous,
    with_running_sums,
)
from tertulia.operators.substring import substring_matches
from tests.helpers import frame, get_query_plan, collect_rows

ROWS = [(7 if n % 3 else n % 11, n, n * n % 17 - 8) for n in range(3000)]
GROUPS = [list(rows) for _, rows in groupby(sorted(ROWS), key=lambda row: row[0])]


@pytest.fixture(autouse=True)
def many_slices(configure):
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": False,
            "spark.sql.shuffle.partitions": 7,
        }
    )


@pytest.fixture
def rows(spark):
    return frame(spark, "grp bigint, id bigint, amount bigint", ROWS)


def test_positions_are_consecutive_across_partitions(rows):
    expected = [
        (r[1], i, len(group)) for group in GROUPS for i, r in enumerate(group[::-1], 1)
    ]
    ranked_df = with_position(rows, ["grp"], [desc("id")])
    assert collect_rows(ranked_df, "id", "position", "total") == sorted(expected)


def test_positions_without_grouping_keys(rows):
    ranked_df = with_position(rows, [], ["id"])
    assert collect_rows(ranked_df, "id", "position") == [
        (n, n + 1) for n in range(len(ROWS))
    ]


def test_skewed_group_is_ranked_across_multiple_partitions(rows):
    ranked_df = with_position(rows, ["grp"], ["id"]).withColumn(
        "task", spark_partition_id()
    )
    assert (
        len({task for grp, task in collect_rows(ranked_df, "grp", "task") if grp == 7})
        > 1
    )


def test_running_sums_accumulate_across_partitions(rows):
    expected = [
        (row[1], total)
        for group in GROUPS
        for row, total in zip(group, accumulate(row[2] for row in group), strict=True)
    ]
    running_sums_df = with_running_sums(rows, ["grp"], ["id"], ["amount"])
    assert collect_rows(running_sums_df, "id", "amount") == sorted(expected)


def test_previous_values_cross_partition_boundaries(rows):
    expected = [
        (row[1], group[i - 1][2] if i else None)
        for group in GROUPS
        for i, row in enumerate(group)
    ]
    lagged_df = with_previous(rows, ["grp"], ["id"], "amount", "before")
    assert collect_rows(lagged_df, "id", "before") == sorted(expected)


@pytest.mark.parametrize("limit", [3, 1500])
def test_first_per_group(rows, limit):
    expected = [
        (row[1], i) for group in GROUPS for i, row in enumerate(group[:limit], 1)
    ]
    top_k_df = first_per_group(rows, ["grp"], ["id"], limit)
    assert collect_rows(top_k_df, "id", "position") == sorted(expected)


def test_top_k_cutoffs_tightly_bound_first_k_distinct_rows(rows):
    duplicated_df = rows.unionByName(rows).unionByName(rows)
    cutoffs = dict(
        collect_rows(
            top_k_cutoffs(duplicated_df, ["grp"], floor(col("id") / 10), "id", 100)
        )
    )
    for group in GROUPS:
        candidates = [row for row in group if row[1] // 10 <= cutoffs[row[0]]]
        assert min(len(group), 100) <= len(candidates) < 140


def test_skew_aware_join_allows_aqe_skew_split_against_aggregate(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )
    join_key = when(col("id") % 50 == 0, col("id")).otherwise(lit(1).try_cast("bigint"))
    facts_df = spark.range(0, 20_000, 1, 8).withColumn("key", join_key)
    joined_df = skew_aware_join(facts_df, facts_df.groupBy("key").count(), "key")
    assert len(joined_df.collect()) == 20_000
    assert "skew=true" in get_query_plan(joined_df)


def test_skew_aware_join_never_matches_null_keys(spark):
    keys_df = frame(spark, "key bigint", [(None,), (1,), (2,)])
    lookup_df = frame(spark, "key bigint, name string", [(None, "nobody"), (1, "one")])
    assert collect_rows(skew_aware_join(keys_df, lookup_df, "key")) == [
        (None, None),
        (1, "one"),
        (2, None),
    ]
    assert collect_rows(skew_aware_join(keys_df, lookup_df, "key", "anti")) == [
        (None,),
        (2,),
    ]


def test_find_roots_resolves_long_chain_and_excludes_cycles(spark):
    chain_edges = [(n, n - 1) for n in range(1, 700)]
    cyclic_edges = [
        (1000, 1000),
        (1001, 1002),
        (1002, 1003),
        (1003, 1001),
        (1004, 1001),
    ]
    roots_df = find_roots(
        frame(spark, "node bigint, parent bigint", chain_edges + cyclic_edges)
    )
    assert collect_rows(roots_df) == [(n, 0, n) for n in range(1, 700)]


def test_find_roots_matches_parent_traversal_on_random_forest(spark):
    rng = Random(3)
    parents = {
        n: n - rng.choice([1, 1, 1, 2, 9]) for n in range(900) if rng.random() < 0.99
    }

    def find_root_and_depth(node, depth=0):
        while node in parents:
            node, depth = parents[node], depth + 1
        return node, depth

    roots_df = find_roots(frame(spark, "node bigint, parent bigint", parents.items()))
    assert collect_rows(roots_df) == [
        (node, *find_root_and_depth(node)) for node in parents
    ]


def test_substring_search_matches_brute_force(spark):
    rng = Random(1)

    def make_word(max_length):
        return "".join(rng.choices("ab👍%", k=rng.randint(0, max_length)))

    texts = [(n // 2, make_word(9)) for n in range(200)]
    terms = [(make_word(6),) for _ in range(150)]
    texts_by_owner = frame(spark, "owner bigint, text string", texts).groupBy("owner")
    matches_df = substring_matches(
        texts_by_owner.agg(collect_list("text").alias("texts")),
        frame(spark, "needle string", [*terms, (None,)]),
        "owner",
    )
    expected = {
        (term, owner)
        for (term,) in terms
        for owner, text in texts
        if term and term in text
    }
    assert collect_rows(matches_df) == sorted(expected)


def test_interval_joins_match_brute_force(spark):
    rng = Random(2)
    points = [(rng.choice([1, 1, 1, 2, 3]), n, rng.randrange(40)) for n in range(1500)]
    intervals = [
        (
            rng.choice([1, 1, 2, 4]),
            n,
            rng.randrange(40),
            rng.choice([None, *range(40)]),
            n,
        )
        for n in range(120)
    ]
    expected_pairs = [
        (point_id, interval_id)
        for point_group, point_id, ts in points
        for interval_group, interval_id, start, end, _ in intervals
        if point_group == interval_group and start <= ts and (end is None or ts < end)
    ]
    expected_sums = dict.fromkeys(range(len(points)), 0)
    for point_id, weight in expected_pairs:
        expected_sums[point_id] += weight

    inputs = (
        frame(spark, "grp bigint, point bigint, at bigint", points),
        frame(
            spark,
            "grp bigint, span bigint, start bigint, end bigint, weight bigint",
            intervals,
        ),
        "grp",
        "point",
    )
    assert (
        collect_rows(covering_pairs(*inputs, "span"), "point", "span") == expected_pairs
    )
    assert (
        dict(collect_rows(covering_weights(*inputs, ["weight"]), "point", "weight"))
        == expected_sums
    )


def test_new_ids_are_unique_deterministic_and_avoid_collisions(spark):
    source_df = frame(
        spark, "cause bigint", [(-(2**63),), (-1,), (0,), (1,), (2**63 - 1,)]
    )

    def assign_ids(*stored_rows):
        stored_df = frame(spark, "cause bigint, id bigint", stored_rows)
        assigned_df = with_new_id(
            source_df,
            "id",
            Origin.REQUEST,
            "cause",
            stored=stored_df,
            witness=["cause"],
        )
        return dict(collect_rows(assigned_df, "cause", "id"))

    first_ids = assign_ids((9, 1))
    assert len(set(first_ids.values())) == 5
    assert assign_ids(*first_ids.items()) == first_ids

    second_ids = assign_ids((9, first_ids[0]))
    collisions = (9, first_ids[0]), (8, second_ids[0])
    third_ids = assign_ids(*collisions)
    assert len({first_ids[0], second_ids[0], third_ids[0]}) == 3
    assert (
        third_ids
        == first_ids | {0: third_ids[0]}
        == assign_ids(*collisions, *third_ids.items())
    )
