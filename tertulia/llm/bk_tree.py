"""BK-trees over 64-bit fingerprints, built and searched one level at a time.

A node's children are keyed by their Hamming distance to it. If a query is at distance ``d`` from a
node, the triangle inequality guarantees that all matches within radius ``r`` are under the edges
``d - r`` to ``d + r``, so all other edges are pruned.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from tertulia.llm.arrays import expand_ranges, lengths_to_offsets

_VISITS_AT_ONCE = 1 << 16
_LOW_BITS = np.array([(1 << count) - 1 for count in range(65)], np.uint64)


def _bit_count(values: np.ndarray) -> np.ndarray:
    return np.bitwise_count(values.view(np.uint64)).astype(np.int64)


class BkForest(NamedTuple):
    """One BK-tree per cell, stored as three parallel node arrays in breadth-first order.

    Roots come first, sorted by cell. Bit ``d - 1`` of a node's ``edges`` is set if it has a child
    at distance ``d``. Children are contiguous and sorted by distance, so no pointers are needed.
    """

    cells: np.ndarray
    fingerprints: np.ndarray
    edges: np.ndarray

    @classmethod
    def build(cls, cells: np.ndarray, fingerprints: np.ndarray) -> "BkForest":
        """Build a forest from ``fingerprints``, which must be unique within each cell."""
        order = np.empty(len(cells), np.int64)
        edges = np.zeros(len(cells), np.int64)
        # The first pending item in each slot (root or edge) becomes its node; the rest move down.
        pending = np.arange(len(cells))
        slot = cells
        n_inserted = 0
        while len(pending):
            _, first, node = np.unique(slot, return_index=True, return_inverse=True)
            order[n_inserted : n_inserted + len(first)] = pending[first]
            pending = np.delete(pending, first)
            parent = np.delete(node, first) + n_inserted
            n_inserted += len(first)
            distance = _bit_count(fingerprints[pending] ^ fingerprints[order[parent]])
            np.bitwise_or.at(edges, parent, 1 << (distance - 1))
            slot = parent * 64 + distance - 1
        return cls(cells[order], fingerprints[order], edges)

    def search(
        self, cells: np.ndarray, fingerprints: np.ndarray, radius: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield all same-cell (query, node) index pairs within ``radius``, in bounded batches."""
        edges = self.edges.view(np.uint64)
        child_offsets = lengths_to_offsets(_bit_count(edges))
        n_roots = len(edges) - child_offsets[-1]
        roots = np.minimum(np.searchsorted(self.cells[:n_roots], cells), n_roots - 1)
        queries = np.flatnonzero(self.cells[roots] == cells)
        stack = [(queries, roots[queries])]
        while stack:
            queries, nodes = stack.pop()
            distance = _bit_count(fingerprints[queries] ^ self.fingerprints[nodes])
            is_match = distance <= radius
            yield queries[is_match], nodes[is_match]

            edge_start = _bit_count(
                edges[nodes] & _LOW_BITS[np.maximum(distance - radius - 1, 0)]
            )
            edge_end = _bit_count(
                edges[nodes] & _LOW_BITS[np.minimum(distance + radius, 64)]
            )
            first_child = n_roots + child_offsets[nodes] + edge_start
            pair_idx, children = expand_ranges(first_child, edge_end - edge_start)
            for start in range(0, len(pair_idx), _VISITS_AT_ONCE):
                batch = slice(start, start + _VISITS_AT_ONCE)
                stack.append((queries[pair_idx[batch]], children[batch]))
