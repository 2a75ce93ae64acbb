"""Cover trees over integer vectors, and dual-tree maximum inner product search.

The tree follows Beygelzimer, Kakade and Langford (2006), with bucketed leaves. The bound for a pair of
nodes is from Curtin and Ram, "Dual-tree fast exact max-kernel search" (2014).
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np

from nearkin.llm.batches import lengths_to_offsets, concat_ranges

# Larger leaves tend to span several clusters, which makes their radius too large for pruning.
LEAF_SIZE = 8

# Ratio between the covering distances of successive levels. The classic base of 2 is too coarse in high dimensions.
_BASE = 1.3

# Maximum number of scores or bounds held in memory at once.
_MATRIX_CELLS = 1 << 20

_INT64_INFO = np.iinfo(np.int64)
_NO_SCORE = _INT64_INFO.min


class CoverTree(NamedTuple):
    """Points ordered so that each node covers a contiguous range, plus per-node arrays. Node 0 is the root."""

    ids: np.ndarray
    points: np.ndarray
    centre: np.ndarray
    radius: np.ndarray
    first_point: np.ndarray
    point_count: np.ndarray
    first_child: np.ndarray
    child_count: np.ndarray


def build(ids: np.ndarray, points: np.ndarray) -> CoverTree:
    """Build a cover tree over the rows of ``points``, which must not be empty.

    A node's children cover its points within the next smaller power of the base, and their centres are more than
    that distance apart. The first child inherits the parent's centre. Duplicate vectors end up in the same leaf.
    """
    coordinates = points.astype(np.float64)
    order = np.arange(len(ids))
    nodes = [(0, 0, len(ids))]
    radii = []
    children = []
    while len(radii) < len(nodes):
        centre, start, count = nodes[len(radii)]
        members = order[start : start + count].copy()
        distances = _compute_distances(coordinates[members], coordinates[centre])
        radii.append(distances.max())
        if count <= LEAF_SIZE or radii[-1] == 0:
            children.append((0, 0))
            continue
        new_centres, assignments = _select_cover_centres(
            coordinates[members], distances
        )
        sizes = np.bincount(assignments)
        order[start : start + count] = members[np.argsort(assignments, kind="stable")]
        children.append((len(nodes), len(sizes)))
        nodes += zip(
            [centre, *members[new_centres]],
            start + lengths_to_offsets(sizes)[:-1],
            sizes,
            strict=True,
        )
    centres, starts, counts = np.array(nodes).T
    inverse_order = np.argsort(order)
    return CoverTree(
        ids[order],
        points[order],
        inverse_order[centres],
        np.array(radii),
        starts,
        counts,
        *np.array(children).T,
    )


class TopKSearch:
    """Tracks the top ``k`` matches of each query point across all data trees searched so far."""

    def __init__(self, queries: CoverTree, k: int, skip_own_id: bool) -> None:
        self.queries = queries
        self.k = k
        self.skip_own_id = skip_own_id
        self.scores = np.full((len(queries.ids), k), _NO_SCORE)
        self.match_ids = np.zeros_like(self.scores)
        self.pairs_scored = 0

    def meet(self, data_tree: CoverTree) -> None:
        """Search ``data_tree`` by dual-tree traversal, pruning pairs that cannot reach the query node's lowest k-th score.

        Each step takes sibling data nodes and all query nodes still active for them, so the bounds come from one
        matrix product. Pairs whose bound equals that score are kept, because ties are broken by lowest id.
        """
        root = np.zeros(1, np.int64)
        stack = [(root, root)]
        while stack:
            query_nodes, data_nodes = stack.pop()
            if (
                len(query_nodes) > 1
                and len(query_nodes) * len(data_nodes) > _MATRIX_CELLS
            ):
                stack += [(half, data_nodes) for half in np.array_split(query_nodes, 2)]
                continue
            bounds = self._upper_bounds(query_nodes, data_tree, data_nodes)
            active = bounds >= self._worst_kth(query_nodes)[:, None]
            is_query_leaf = self.queries.child_count[query_nodes] == 0
            is_data_leaf = data_tree.child_count[data_nodes] == 0

            if (leaf_pairs := active & np.outer(is_query_leaf, is_data_leaf)).any():
                self._score_leaves(
                    query_nodes[leaf_pairs.any(axis=1)],
                    data_tree,
                    data_nodes[leaf_pairs.any(axis=0)],
                )
            if (to_expand := active & np.outer(~is_query_leaf, is_data_leaf)).any():
                stack.append(
                    (
                        _expand_nodes(self.queries, query_nodes[to_expand.any(axis=1)]),
                        data_nodes[to_expand.any(axis=0)],
                    )
                )
            # Visit the data node with the highest bound first, since the scores found there help prune the others.
            is_best = np.arange(len(data_nodes)) == bounds.argmax(axis=1)[:, None]
            for to_visit in (
                active & ~is_data_leaf & ~is_best,
                active & ~is_data_leaf & is_best,
            ):
                for column in np.flatnonzero(to_visit.any(axis=0)):
                    stack.append(
                        (
                            _expand_nodes(
                                self.queries, query_nodes[to_visit[:, column]]
                            ),
                            _expand_nodes(data_tree, data_nodes[[column]]),
                        )
                    )

    def matches(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query ids, match ids and scores of the matches found so far."""
        has_match = self.scores != _NO_SCORE
        return (
            np.repeat(self.queries.ids, has_match.sum(axis=1)),
            self.match_ids[has_match],
            self.scores[has_match],
        )

    def _upper_bounds(
        self, query_nodes: np.ndarray, data_tree: CoverTree, data_nodes: np.ndarray
    ) -> np.ndarray:
        """Return ``dot(q, r) + |q| R_r + |r| R_q + R_q R_r`` for centres q, r and covering radii R, plus a rounding margin."""
        query_centres = self.queries.points[self.queries.centre[query_nodes]].astype(
            np.float64
        )
        data_centres = data_tree.points[data_tree.centre[data_nodes]].astype(np.float64)
        query_norms = np.linalg.norm(query_centres, axis=1)
        data_norms = np.linalg.norm(data_centres, axis=1)
        max_norm_products = np.outer(
            query_norms + self.queries.radius[query_nodes],
            (data_norms + data_tree.radius[data_nodes]) * (1 + 1e-9),
        )
        # Scores are clamped to the int64 range, so bounds must not fall below its minimum.
        return np.maximum(
            query_centres @ data_centres.T
            + max_norm_products
            - np.outer(query_norms, data_norms),
            _INT64_INFO.min,
        )

    def _worst_kth(self, query_nodes: np.ndarray) -> np.ndarray:
        kth_scores = self.scores[_get_point_indices(self.queries, query_nodes), -1]
        return np.minimum.reduceat(
            kth_scores, lengths_to_offsets(self.queries.point_count[query_nodes])[:-1]
        )

    def _score_leaves(
        self, query_nodes: np.ndarray, data_tree: CoverTree, data_nodes: np.ndarray
    ) -> None:
        all_rows = _get_point_indices(self.queries, query_nodes)
        columns = _get_point_indices(data_tree, data_nodes)
        self.pairs_scored += len(all_rows) * len(columns)
        batch_size = max(1, _MATRIX_CELLS // len(columns))
        for start in range(0, len(all_rows), batch_size):
            rows = all_rows[start : start + batch_size]
            scores = _compute_inner_products(
                self.queries.points[rows], data_tree.points[columns]
            )
            ids = np.broadcast_to(data_tree.ids[columns], scores.shape)
            if self.skip_own_id:
                scores[ids == self.queries.ids[rows, None]] = _NO_SCORE
            self._keep_best(
                rows,
                np.hstack([self.scores[rows], scores]),
                np.hstack([self.match_ids[rows], ids]),
            )

    def _keep_best(self, rows: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        is_candidate = scores >= np.partition(scores, -self.k, axis=1)[:, [-self.k]]
        row_indices = np.nonzero(is_candidate)[0]
        scores = scores[is_candidate]
        ids = ids[is_candidate]
        order = np.lexsort([ids, ~scores, row_indices])
        top_k = order[
            lengths_to_offsets(is_candidate.sum(axis=1))[:-1, None] + np.arange(self.k)
        ]
        self.scores[rows], self.match_ids[rows] = scores[top_k], ids[top_k]


def _compute_distances(points: np.ndarray, centre: np.ndarray) -> np.ndarray:
    differences = points - centre
    return np.sqrt(np.einsum("ij,ij->i", differences, differences))


def _select_cover_centres(
    points: np.ndarray, distances: np.ndarray
) -> tuple[list[int], np.ndarray]:
    """Add centres by farthest-first traversal until all points are covered. Return them and each point's child index."""
    cover_radius = _BASE ** math.floor(math.log(distances.max(), _BASE) - 1e-9)
    new_centres = []
    assignments = np.zeros(len(points), np.int64)
    while distances[farthest := int(distances.argmax())] > cover_radius:
        new_centres.append(farthest)
        new_distances = _compute_distances(points, points[farthest])
        assignments[new_distances < distances] = len(new_centres)
        distances = np.minimum(distances, new_distances)
    return new_centres, assignments


def _expand_nodes(tree: CoverTree, nodes: np.ndarray) -> np.ndarray:
    """Replace internal nodes with their children, keeping leaves as they are."""
    counts = tree.child_count[nodes]
    return np.concatenate(
        [nodes[counts == 0], concat_ranges(tree.first_child[nodes], counts)]
    )


def _get_point_indices(tree: CoverTree, nodes: np.ndarray) -> np.ndarray:
    return concat_ranges(tree.first_point[nodes], tree.point_count[nodes])


def _compute_inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute exact inner products, using float64 when no partial sum can exceed 2**53 and Python integers otherwise."""
    a = left.astype(np.float64)
    b = right.astype(np.float64)
    may_lose_precision = (
        np.outer(np.linalg.norm(a, axis=1), np.linalg.norm(b, axis=1)) > 2.0**52
    )
    scores = np.where(may_lose_precision, 0, a @ b.T).astype(np.int64)
    for row, column in np.argwhere(may_lose_precision):
        exact = math.sumprod(left[row].tolist(), right[column].tolist())
        scores[row, column] = max(-_INT64_INFO.max, min(exact, _INT64_INFO.max))
    return scores
