"""Nearest-centroid assignment of integer points by dual-tree traversal over points and codebook (Curtin 2017).

A node pair is pruned once its bounding boxes show that another centroid is closer to every point. A node with one
remaining candidate is assigned in bulk, using its precomputed sum. Per-point distances are computed only for leaves
that still have several candidates. All arithmetic is in integers, so ties are exact.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from nearkin.llm.batches import concat_ranges

# Each leaf of the point tree holds between this many points and twice as many.
LEAF_POINTS = 4

_ROOT = 0


class KDTree:
    """A balanced k-d tree. Node ``i`` has children ``2i + 1`` and ``2i + 2`` and covers a contiguous range of ``points``."""

    def __init__(self, points: np.ndarray, leaf_points: int = LEAF_POINTS) -> None:
        self.rows = np.arange(len(points))
        self.depth = max(1, len(points) // leaf_points).bit_length() - 1
        levels = []
        for level in range(self.depth + 1):
            offsets = np.arange((1 << level) + 1) * len(points) >> level
            start, size = offsets[:-1], np.diff(offsets)
            low, high, total = (
                ufunc.reduceat(points, start)
                for ufunc in (np.minimum, np.maximum, np.add)
            )
            levels.append((start, size, low, high, total))
            if level < self.depth:
                split_dim = np.repeat((high - low).argmax(axis=1), size)
                order = np.lexsort(
                    (
                        points[np.arange(len(points)), split_dim].astype(np.int64),
                        np.repeat(start, size),
                    )
                )
                self.rows, points = self.rows[order], points[order]
        self.points = points
        self.start, self.size, self.low, self.high, self.total = map(
            np.concatenate, zip(*levels, strict=True)
        )


class Assignment(NamedTuple):
    """Centroid assignments for whole tree nodes, and for the remaining points by their index in tree order."""

    tree: KDTree
    nodes: np.ndarray
    node_entries: np.ndarray
    places: np.ndarray
    place_entries: np.ndarray

    def totals(self, num_centroids: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the count and sum of the points assigned to each centroid."""
        counts = np.zeros(num_centroids, np.int64)
        sums = np.zeros(
            (num_centroids, self.tree.points.shape[1]), self.tree.total.dtype
        )
        np.add.at(counts, self.node_entries, self.tree.size[self.nodes])
        np.add.at(sums, self.node_entries, self.tree.total[self.nodes])
        np.add.at(counts, self.place_entries, 1)
        np.add.at(sums, self.place_entries, self.tree.points[self.places])
        return counts, sums

    def entries(self) -> np.ndarray:
        """Return the centroid index of each point, in the original input order."""
        labels = np.empty(len(self.tree.rows), np.int64)
        size = self.tree.size[self.nodes]
        labels[self.tree.rows[concat_ranges(self.tree.start[self.nodes], size)]] = (
            np.repeat(self.node_entries, size)
        )
        labels[self.tree.rows[self.places]] = self.place_entries
        return labels


def assign_nearest_centroids(tree: KDTree, codebook: np.ndarray) -> Assignment:
    """Assign each point to its nearest centroid by squared Euclidean distance, breaking ties by lowest index."""
    # Deduplicate centroids, since only the first copy can be chosen. Pad to a power of two so each leaf has exactly one.
    distinct_ids = np.unique(codebook.astype(np.int64), axis=0, return_index=True)[1]
    centroid_ids = np.resize(distinct_ids, 1 << (len(distinct_ids) - 1).bit_length())
    centroid_tree = KDTree(codebook[centroid_ids], leaf_points=1)
    centroid_ids = centroid_ids[centroid_tree.rows]
    is_single = (centroid_tree.low == centroid_tree.high).all(axis=1)

    point_nodes = np.array([_ROOT])
    centroid_nodes = np.array([_ROOT])
    assigned_nodes = []
    node_labels = []
    for level in range(max(tree.depth, centroid_tree.depth) + 1):
        if 0 < level <= tree.depth:
            point_nodes = np.concatenate([2 * point_nodes + 1, 2 * point_nodes + 2])
            centroid_nodes = np.tile(centroid_nodes, 2)
        if 0 < level <= centroid_tree.depth:
            point_nodes = np.tile(point_nodes, 2)
            centroid_nodes = np.concatenate(
                [2 * centroid_nodes + 1, 2 * centroid_nodes + 2]
            )
        if not len(point_nodes):
            break
        order = np.argsort(point_nodes, kind="stable")
        point_nodes, centroid_nodes = _prune_candidates(
            tree, centroid_tree, point_nodes[order], centroid_nodes[order]
        )
        starts, lengths = _find_runs(point_nodes)
        labels = centroid_ids[centroid_tree.start[centroid_nodes]]
        is_assigned = np.logical_and.reduceat(
            is_single[centroid_nodes] & (labels == np.repeat(labels[starts], lengths)),
            starts,
        )
        assigned_nodes.append(point_nodes[starts[is_assigned]])
        node_labels.append(labels[starts[is_assigned]])
        is_pending = np.repeat(~is_assigned, lengths)
        point_nodes = point_nodes[is_pending]
        centroid_nodes = centroid_nodes[is_pending]

    point_idx = concat_ranges(tree.start[point_nodes], tree.size[point_nodes])
    candidates = np.repeat(
        centroid_ids[centroid_tree.start[centroid_nodes]], tree.size[point_nodes]
    )
    sort_keys = (
        _squared_norms(tree.points[point_idx] - codebook[candidates]) * len(codebook)
        + candidates
    )
    min_keys = np.full(len(tree.points), sort_keys.max(initial=0), sort_keys.dtype)
    np.minimum.at(min_keys, point_idx, sort_keys)
    point_idx = np.flatnonzero(np.bincount(point_idx))
    nearest = (min_keys[point_idx] % len(codebook)).astype(np.int64)
    return Assignment(
        tree,
        np.concatenate(assigned_nodes),
        np.concatenate(node_labels),
        point_idx,
        nearest,
    )


def _prune_candidates(
    tree: KDTree,
    centroid_tree: KDTree,
    point_nodes: np.ndarray,
    centroid_nodes: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Keep the node pairs whose centroid box may contain some point's nearest centroid. Pairs are sorted by point node.

    Each point node's pivot is the centroid with the smallest upper bound on its distance. The squared distance to a
    centroid box minus that to the pivot is concave in each coordinate, so a corner of the point node gives a lower bound.
    """
    low, high, (starts, lengths) = (
        tree.low[point_nodes],
        tree.high[point_nodes],
        _find_runs(point_nodes),
    )
    representatives = centroid_tree.points[
        centroid_tree.start[centroid_nodes] + centroid_tree.size[centroid_nodes] // 2
    ]
    upper_bounds = _squared_norms(
        np.maximum(high - representatives, representatives - low)
    )
    best_pairs = np.flatnonzero(
        upper_bounds == np.repeat(np.minimum.reduceat(upper_bounds, starts), lengths)
    )
    pivot = np.repeat(
        representatives[best_pairs[best_pairs.searchsorted(starts)]], lengths, axis=0
    )
    box = centroid_tree.low[centroid_nodes], centroid_tree.high[centroid_nodes]
    min_excess = np.minimum(
        *(
            (corner - corner.clip(*box)) ** 2 - (corner - pivot) ** 2
            for corner in (low, high)
        )
    )
    is_candidate = min_excess.sum(axis=1) <= 0
    return point_nodes[is_candidate], centroid_nodes[is_candidate]


def _find_runs(sorted_values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    starts = np.flatnonzero(np.diff(sorted_values, prepend=-1))
    return starts, np.diff(starts, append=len(sorted_values))


def _squared_norms(differences: np.ndarray) -> np.ndarray:
    return (differences * differences).sum(axis=1)
