"""An array-backed k-d tree for batched nearest-neighbour search within a task."""

from __future__ import annotations

import numpy as np

# One tree level: the lower corner, upper corner and minimum site index of each bounding box.
Level = tuple[np.ndarray, np.ndarray, np.ndarray]


def build_tree(sites: np.ndarray) -> list[Level]:
    """Build a k-d tree from a 2 x n coordinate array, splitting each node along its longer axis.

    Node ``i`` has children ``2i`` and ``2i + 1``, and each leaf holds one site. Sites are repeated
    to pad the last level.
    """
    depth = (sites.shape[1] - 1).bit_length()
    site_indices = np.resize(np.arange(sites.shape[1]), 2**depth)
    levels = []
    for level in range(depth + 1):
        site_indices = site_indices.reshape(2**level, -1)
        coords = sites[:, site_indices]
        lower = coords.min(axis=2)
        upper = coords.max(axis=2)
        levels.append((lower, upper, site_indices.min(axis=1)))
        split_axis = (upper - lower).argmax(axis=0)
        axis_coords = coords[split_axis, np.arange(2**level)]
        site_indices = np.take_along_axis(
            site_indices, axis_coords.argsort(axis=1), axis=1
        )
    return levels


def find_nearest(
    sites: np.ndarray, levels: list[Level], points: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of, and squared distance to, each point's nearest site.

    Ties go to the lowest index. All points traverse the tree together, level by level. A node is
    pruned for a point once it cannot contain a better site than the current best.
    """
    sentinel = sites.shape[1]
    best_site = np.full(points.shape[1], sentinel)
    best_sq_dist = np.full(points.shape[1], np.inf)
    point_idx = np.arange(points.shape[1])
    node_idx = np.zeros_like(point_idx)
    for lower, upper, min_site_idx in levels:
        coords = points.take(point_idx, axis=1)
        site_idx = min_site_idx[node_idx]
        sq_dist = squared_length(coords - sites.take(site_idx, axis=1))
        best_site[point_idx[sq_dist < best_sq_dist[point_idx]]] = sentinel
        np.minimum.at(best_sq_dist, point_idx, sq_dist)
        threshold = best_sq_dist[point_idx]
        np.minimum.at(
            best_site, point_idx, np.where(sq_dist == threshold, site_idx, sentinel)
        )

        closest_in_box = coords.clip(
            lower.take(node_idx, axis=1), upper.take(node_idx, axis=1)
        )
        box_sq_dist = squared_length(coords - closest_in_box)
        is_candidate = (box_sq_dist < threshold) | (
            (box_sq_dist == threshold) & (site_idx < best_site[point_idx])
        )
        point_idx = point_idx[is_candidate].repeat(2)
        node_idx = (2 * node_idx[is_candidate, None] + (0, 1)).ravel()
    return best_site, best_sq_dist


def squared_length(vectors: np.ndarray) -> np.ndarray:
    """Return the squared norm of each column of a 2 x n array, or infinity on overflow."""
    with np.errstate(over="ignore"):
        return vectors[0] * vectors[0] + vectors[1] * vectors[1]
