"""Cover trees over integer vectors, and dual-tree maximum inner product search.

The tree is that of Beygelzimer et al., "Cover Trees for Nearest Neighbor" (2006), built top down.
The search follows Curtin and Ram, "Dual-tree Fast Exact Max-kernel Search" (2014).
"""

import math
from itertools import product
from typing import NamedTuple

import numpy as np

from starhouse.llm import ragged

BASE = 1.3
LEAF_SIZE = 32

_QUERY_GROUP_SIZE = 128
_POINT_BATCH_SIZE = 1024
_INT64_LIMITS = np.iinfo(np.int64)
_NO_SCORE = _INT64_LIMITS.min


class CoverTree(NamedTuple):
    """Points in tree order. Node ``n`` spans ``start[n]:end[n]``; its first point is its centre.

    The children of a node are the nodes ``first_child[n]:first_child[n + 1]``. For some power of
    ``BASE`` below the node's ``radius``, their centres are further apart than that scale and cover
    their points within it. The first child shares its parent's centre. Node 0 is the root.
    """

    ids: np.ndarray
    points: np.ndarray
    start: np.ndarray
    end: np.ndarray
    radius: np.ndarray
    first_child: np.ndarray

    def children(self, nodes: np.ndarray) -> np.ndarray:
        """Return the children of all ``nodes``."""
        child_starts = self.first_child[nodes]
        return ragged.concat_ranges(
            child_starts, self.first_child[nodes + 1] - child_starts
        )

    def is_leaf(self, nodes: np.ndarray) -> np.ndarray:
        """Return a mask of the nodes that have no children."""
        return self.first_child[nodes] == self.first_child[nodes + 1]

    def sizes(self, nodes: np.ndarray) -> np.ndarray:
        """Return the number of points under each node."""
        return self.end[nodes] - self.start[nodes]

    def members(self, nodes: np.ndarray) -> np.ndarray:
        """Return the indices of all points under ``nodes``."""
        return ragged.concat_ranges(self.start[nodes], self.sizes(nodes))


def build_tree(ids: np.ndarray, points: np.ndarray) -> CoverTree:
    """Build a cover tree from at least one point. Any number of duplicates share a single leaf."""
    coordinates = points.astype(np.float64)
    order = np.arange(len(ids))
    spans = [(0, len(ids))]
    radii = []
    first_child = []
    for start, end in spans:
        node_points = coordinates[order[start:end]]
        distances = _distances(node_points, 0)
        radii.append(distances.max())
        first_child.append(len(spans))
        if end - start <= LEAF_SIZE or radii[-1] == 0:
            continue
        scale = BASE ** math.ceil(math.log(radii[-1], BASE) - 1 - 1e-9)
        child_idx = _farthest_point_cover(node_points, distances, scale)
        child_order = np.lexsort((distances, child_idx))
        order[start:end] = order[start:end][child_order]
        child_bounds = (start + ragged.run_bounds(child_idx[child_order])).tolist()
        spans.extend(zip(child_bounds, child_bounds[1:]))
    starts, ends = np.array(spans).T
    first_child = np.array([*first_child, len(spans)])
    return CoverTree(
        ids[order], points[order], starts, ends, np.array(radii), first_child
    )


def _distances(points: np.ndarray, centre: int) -> np.ndarray:
    offsets = points - points[centre]
    return np.sqrt(np.einsum("ij,ij->i", offsets, offsets))


def _farthest_point_cover(
    points: np.ndarray, distances: np.ndarray, scale: float
) -> np.ndarray:
    """Add the farthest point as a centre until every point is within ``scale`` of a centre.

    Returns the index of each point's nearest centre and updates ``distances`` in place to match.
    """
    nearest = np.zeros(len(points), np.int64)
    n_centres = 1
    while distances[farthest := distances.argmax()] > scale:
        new_distances = _distances(points, farthest)
        nearest[new_distances < distances] = n_centres
        np.minimum(distances, new_distances, out=distances)
        n_centres += 1
    return nearest


class DualTreeSearch:
    """A top-``k`` inner product search for each query point, excluding points with the same id."""

    def __init__(self, queries: CoverTree, data: CoverTree, k: int):
        self._queries = queries
        self._data = data
        self._k = k
        n_dims = min(queries.points.shape[1], data.points.shape[1])
        self._query_points, self._data_points = (
            tree.points[:, :n_dims].astype(np.float64) for tree in (queries, data)
        )
        self._query_norms = np.linalg.norm(self._query_points, axis=1)
        self._data_norms = np.linalg.norm(self._data_points, axis=1)
        self._doubles_suffice = self._query_norms.max() * self._data_norms.max() < 2**52
        self._scores = np.full((len(queries.ids), k), _NO_SCORE)
        self._ids = np.zeros((len(queries.ids), k), np.int64)
        self.pairs_scored = 0

    def run(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Run the search and return the query id, data id and score of every result."""
        root = np.zeros(1, np.int64)
        stack = [(root, root)]
        while stack:
            stack.extend(reversed(self._visit(*stack.pop())))
        query_idx, rank = np.nonzero(self._scores != _NO_SCORE)
        return (
            self._queries.ids[query_idx],
            self._ids[query_idx, rank],
            self._scores[query_idx, rank],
        )

    def _visit(
        self, query_nodes: np.ndarray, data_nodes: np.ndarray
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        """Prune pairs of query and data nodes, and return those left to visit, best first."""
        queries, data = self._queries, self._data
        upper_bounds = self._upper_bounds(query_nodes, data_nodes)
        node_offsets = ragged.lengths_to_bounds(queries.sizes(query_nodes))
        thresholds = np.minimum.reduceat(
            self._scores[queries.members(query_nodes), -1], node_offsets[:-1]
        )
        keep_mask = (upper_bounds >= thresholds[:, None]) | (
            thresholds[:, None] <= _NO_SCORE + 1
        )
        best_first = np.argsort(-upper_bounds.max(axis=0))
        query_nodes, data_nodes = (
            query_nodes[keep_mask.any(axis=1)],
            data_nodes[best_first[keep_mask.any(axis=0)[best_first]]],
        )
        if not len(data_nodes):
            return []

        needs_split = (
            queries.sizes(query_nodes) > _QUERY_GROUP_SIZE
        ) & ~queries.is_leaf(query_nodes)
        if needs_split.any():
            query_nodes = np.concatenate(
                [queries.children(query_nodes[needs_split]), query_nodes[~needs_split]]
            )
            group_bounds = ragged.run_bounds(
                ragged.lengths_to_bounds(queries.sizes(query_nodes))[:-1]
                // _QUERY_GROUP_SIZE
            )
            return [
                (group, data_nodes)
                for group in np.split(query_nodes, group_bounds[1:-1])
            ]

        batch_size = (
            np.searchsorted(np.cumsum(data.sizes(data_nodes)), _POINT_BATCH_SIZE) + 1
        )
        batch = data_nodes[:batch_size]
        deferred = [(query_nodes, data_nodes[batch_size:])] * bool(
            batch_size < len(data_nodes)
        )
        is_internal = ~data.is_leaf(batch)
        if is_internal.any():
            return [
                (
                    query_nodes,
                    np.concatenate(
                        [data.children(batch[is_internal]), batch[~is_internal]]
                    ),
                ),
                *deferred,
            ]
        for pair in product(
            _split_into_batches(2 * _QUERY_GROUP_SIZE, queries.members(query_nodes)),
            _split_into_batches(2 * _POINT_BATCH_SIZE, data.members(batch)),
        ):
            self._score(*pair)
        return deferred

    def _upper_bounds(
        self, query_nodes: np.ndarray, data_nodes: np.ndarray
    ) -> np.ndarray:
        """Return an inner product upper bound for each node pair, allowing for rounding error."""
        query_centres = self._queries.start[query_nodes]
        data_centres = self._data.start[data_nodes]
        query_norms = self._query_norms[query_centres]
        data_norms = self._data_norms[data_centres]
        max_norm_products = np.outer(
            query_norms + self._queries.radius[query_nodes],
            data_norms + self._data.radius[data_nodes],
        )
        products = self._query_points[query_centres] @ self._data_points[data_centres].T
        return (
            products
            + max_norm_products * (1 + 1e-9)
            - np.outer(query_norms, data_norms)
        )

    def _score(self, query_idx: np.ndarray, data_idx: np.ndarray) -> None:
        """Score every given query against every given data point and update its top ``k``."""
        self.pairs_scored += len(query_idx) * len(data_idx)
        k = self._k
        ids = self._data.ids[data_idx]
        scores = self._products(query_idx, data_idx)
        scores[self._queries.ids[query_idx, None] == ids] = _NO_SCORE
        scores = np.hstack([self._scores[query_idx], scores])
        row, column = np.nonzero(
            scores >= np.partition(scores, -k, axis=1)[:, -k, None]
        )
        current_ids = self._ids[query_idx[row], np.minimum(column, k - 1)]
        ids = np.where(column < k, current_ids, ids[np.maximum(column - k, 0)])
        scores = scores[row, column]
        top_k = np.lexsort((ids, ~scores, row))[
            ragged.run_bounds(row)[:-1, None] + np.arange(k)
        ]
        self._scores[query_idx], self._ids[query_idx] = scores[top_k], ids[top_k]

    def _products(self, query_idx: np.ndarray, data_idx: np.ndarray) -> np.ndarray:
        if self._doubles_suffice:
            return (
                self._query_points[query_idx] @ self._data_points[data_idx].T
            ).astype(np.int64)
        n_dims = self._data_points.shape[1]
        left = self._queries.points[query_idx, :n_dims]
        right = self._data.points[data_idx, :n_dims]
        exact_products = left.astype(object) @ right.astype(object).T
        return exact_products.clip(_NO_SCORE + 1, _INT64_LIMITS.max).astype(np.int64)


def _split_into_batches(max_size: int, indices: np.ndarray) -> list[np.ndarray]:
    """Split into bounded batches, since a leaf of duplicate points can be as large as its tree."""
    return np.array_split(indices, math.ceil(len(indices) / max_size))
