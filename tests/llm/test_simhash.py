import random
from unittest import mock

import numpy as np
import pytest
import xxhash

from tertulia.llm import bk_tree, simhash
from tertulia.llm.bk_tree import BkForest
from tertulia.llm.components import connected_components
from tertulia.llm.queries import near_copies
from tertulia.llm.simhash import _block_masks, find_near_duplicate_edges
from tests.helpers import frame, collect_rows


def pairwise_hamming_distances(fingerprints: np.ndarray) -> np.ndarray:
    return np.bitwise_count((fingerprints[:, None] ^ fingerprints).view(np.uint64))


def find_connected_components(fingerprints: np.ndarray, radius: int) -> np.ndarray:
    """Return the lowest index in each fingerprint's connected component, by brute force."""
    adjacency = pairwise_hamming_distances(fingerprints) <= radius
    labels = np.arange(len(fingerprints))
    while (
        (min_labels := np.where(adjacency, labels, len(fingerprints)).min(axis=1))
        != labels
    ).any():
        labels = min_labels
    return labels


def make_clustered_fingerprints(n_fingerprints: int) -> np.ndarray:
    """Generate sorted, distinct fingerprints: singletons, near-duplicate chains and a dense cluster."""
    rng = random.Random(0)
    fingerprints = [0, 2**64 - 1, 2**63]
    while len(fingerprints) < n_fingerprints:
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
        fingerprints.append(
            rng.choice([rng.getrandbits(64), fingerprints[-1], fingerprints[-1], 0])
            ^ flip_mask
        )
    return np.unique(np.array(fingerprints, np.uint64).view(np.int64))


@pytest.mark.parametrize("radius", [0, 3, 20, 64])
def test_bk_forest_search_matches_brute_force_within_each_cell(radius):
    fingerprints = make_clustered_fingerprints(700)
    cells = np.arange(len(fingerprints)) % 3
    forest = BkForest.build(cells[cells > 0], fingerprints[cells > 0])
    actual_pairs = [
        pair
        for probes, nodes in forest.search(cells, fingerprints, radius)
        for pair in zip(
            probes,
            np.searchsorted(fingerprints, forest.fingerprints[nodes]),
            strict=True,
        )
    ]
    is_match = (
        (pairwise_hamming_distances(fingerprints) <= radius)
        & (cells[:, None] == cells)
        & (cells > 0)
    )
    assert sorted(actual_pairs) == list(zip(*np.nonzero(is_match), strict=True))


def test_bk_forest_search_prunes_most_nodes():
    fingerprints = np.random.default_rng(0).integers(-(2**63), 2**63, 20_000)
    forest = BkForest.build(np.zeros_like(fingerprints), fingerprints)
    with mock.patch.object(
        bk_tree, "expand_ranges", wraps=bk_tree.expand_ranges
    ) as expand_spy:
        list(forest.search(np.zeros(1, np.int64), fingerprints[-1:], 2))
    assert (
        sum(len(call.args[0]) for call in expand_spy.call_args_list)
        < len(fingerprints) / 5
    )


@pytest.mark.parametrize(
    ("n_fingerprints", "n_masks"), [(10**6, 4), (10**9, 10), (10**11, 20)]
)
def test_near_duplicates_match_on_a_block_mask_at_every_scale(n_fingerprints, n_masks):
    masks = _block_masks(n_fingerprints, 3)
    rng = random.Random(0)
    assert len(masks) == n_masks
    for _ in range(2000):
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), 3))
        assert any(mask & flip_mask == 0 for mask in masks)


@pytest.mark.parametrize("broadcast", ["10m", "-1"])
def test_splitting_skewed_shards_preserves_components(spark, configure, broadcast):
    configure({"spark.sql.autoBroadcastJoinThreshold": broadcast})
    fingerprints = make_clustered_fingerprints(1500)
    fingerprints_df = frame(spark, "fingerprint bigint", zip(fingerprints))
    components_df = connected_components(
        find_near_duplicate_edges(fingerprints_df, radius=3, tree_size=100)
    )
    expected = zip(
        fingerprints.tolist(),
        fingerprints[find_connected_components(fingerprints, 3)].tolist(),
        strict=True,
    )
    assert collect_rows(components_df) == [
        (node, root) for node, root in expected if node != root
    ]


def test_dense_cluster_splits_into_small_cells_and_preserves_components(spark):
    rng = random.Random(0)
    bit_positions = (rng.sample(range(24, 64), 5) for _ in range(2500))
    fingerprints = np.array(
        [sum(1 << bit for bit in bits) for bits in bit_positions], np.uint64
    )
    fingerprints = np.unique(fingerprints.view(np.int64))
    fingerprints_df = frame(spark, "fingerprint bigint", zip(fingerprints))
    with mock.patch.object(simhash, "union_all", wraps=simhash.union_all) as union_spy:
        components_df = connected_components(
            find_near_duplicate_edges(fingerprints_df, radius=2, tree_size=25)
        )
    cell_sizes_df = simhash.union_all(*union_spy.call_args.args).groupBy("cell").count()
    assert max(collect_rows(cell_sizes_df, "count")) <= (100,)
    expected = zip(
        fingerprints.tolist(),
        fingerprints[find_connected_components(fingerprints, 2)].tolist(),
        strict=True,
    )
    assert (
        collect_rows(components_df)
        == [(node, root) for node, root in expected if node != root]
        != []
    )


def test_long_shuffled_chain_forms_one_component(spark):
    nodes = random.Random(0).sample(range(300), 300)
    edges = [(max(pair), min(pair)) for pair in zip(nodes, nodes[1:], strict=False)]
    components_df = connected_components(
        frame(spark, "node bigint, lower bigint", edges)
    )
    assert collect_rows(components_df) == [(node, 0) for node in range(1, 300)]
