"""Vectorized construction and search of Burkhard-Keller (BK) trees over 64-bit fingerprints."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from trapcast.llm.batches import offsets, parent_indices

_NUM_DISTANCES = 65

# Maximum number of (query, node) pairs processed in one search step.
_MAX_FRONTIER_SIZE = 2**16


class BKForest:
    """A forest with one BK-tree per distinct id in ``tree_ids``, indexing that id's fingerprints.

    Children are keyed by Hamming distance to their parent. Nodes are indices into ``fingerprints``.
    """

    def __init__(self, fingerprints: np.ndarray, tree_ids: np.ndarray) -> None:
        self._fingerprints = fingerprints
        self._trees, self._roots, tree_idx = np.unique(
            tree_ids, return_index=True, return_inverse=True
        )
        nodes = np.arange(len(fingerprints))
        parents = self._roots[tree_idx]
        edges, children = [nodes[:0]], [nodes[:0]]
        # Build level by level: the first node per edge key becomes the child; the rest go below it.
        while (is_pending := nodes != parents).any():
            nodes = nodes[is_pending]
            parents = parents[is_pending]
            edge_keys = parents * _NUM_DISTANCES + hamming_distance(
                fingerprints[nodes], fingerprints[parents]
            )
            level_edges, first_idx, edge_idx = np.unique(
                edge_keys, return_index=True, return_inverse=True
            )
            edges.append(level_edges)
            children.append(nodes[first_idx])
            parents = nodes[first_idx][edge_idx]
        order = np.argsort(np.concatenate(edges))
        self._edges = np.concatenate(edges)[order]
        self._children = np.concatenate(children)[order]

    def search(
        self, queries: np.ndarray, tree_ids: np.ndarray, radius: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield bounded batches of (query index, node) matches within ``radius``.

        Each query searches only its own tree. By the triangle inequality, a subtree can contain a
        match only if its edge distance is within the radius of the query's distance to the parent.
        """
        query_idx = np.flatnonzero(np.isin(tree_ids, self._trees))
        frontiers = [
            (query_idx, self._roots[self._trees.searchsorted(tree_ids[query_idx])])
        ]
        while frontiers:
            query_idx, nodes = frontiers.pop()
            if len(query_idx) > _MAX_FRONTIER_SIZE:
                frontiers.append(
                    (query_idx[_MAX_FRONTIER_SIZE:], nodes[_MAX_FRONTIER_SIZE:])
                )
                query_idx = query_idx[:_MAX_FRONTIER_SIZE]
                nodes = nodes[:_MAX_FRONTIER_SIZE]
            distances = hamming_distance(queries[query_idx], self._fingerprints[nodes])
            yield query_idx[distances <= radius], nodes[distances <= radius]

            min_keys = nodes * _NUM_DISTANCES + (distances - radius).clip(min=0)
            max_keys = nodes * _NUM_DISTANCES + (distances + radius).clip(
                max=_NUM_DISTANCES - 1
            )
            edge_starts = self._edges.searchsorted(min_keys)
            bounds = offsets(self._edges.searchsorted(max_keys, "right") - edge_starts)
            if bounds[-1]:
                pair_idx = parent_indices(bounds)
                edge_idx = (
                    edge_starts[pair_idx] + np.arange(bounds[-1]) - bounds[pair_idx]
                )
                frontiers.append((query_idx[pair_idx], self._children[edge_idx]))


def hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Count the differing bits between 64-bit integers, element-wise."""
    return np.bitwise_count((left ^ right).view(np.uint64)).astype(np.int64)
