"""Histogram-based gradient-boosted decision trees for binary classification, grown level-wise."""

from typing import NamedTuple

import numpy as np

from starhouse.llm.training import sigmoid

_BINS = 32
_SHRINKAGE = 0.3
_L2_PENALTY = 5.0
_ROWS_PER_TREE = 8000


class _Tree(NamedTuple):
    """A full binary tree: node ``n`` routes values above its threshold to ``2n + 1``, else ``2n``.

    The root is node 1, and leaf indices start at ``len(values)``.
    """

    features: np.ndarray
    thresholds: np.ndarray
    values: np.ndarray

    def predict(self, features: np.ndarray) -> np.ndarray:
        rows = np.arange(features.shape[1])
        offsets = self.features * len(rows)
        nodes = np.ones(len(rows), np.intp)
        for _ in range(len(self.values).bit_length() - 1):
            is_above = features.take(offsets.take(nodes) + rows) > self.thresholds.take(
                nodes
            )
            nodes = 2 * nodes + is_above
        return self.values.take(nodes - len(self.values))


class BoostedTrees:
    """Trees fitted by Newton steps on the log loss. ``features`` has one column per example.

    Each tree is trained on an importance sample that favors examples with large residuals,
    reweighted by the inverse of their sampling probability.
    """

    def __init__(
        self,
        features: np.ndarray,
        labels: np.ndarray,
        trees: int,
        depth: int,
        seed: int,
    ):
        rng = np.random.default_rng(seed)
        edges = np.array([_bin_edges(values) for values in features])
        bins = np.array(
            [np.searchsorted(*pair) for pair in zip(edges, features)], np.uint8
        )
        self._trees, logits = [], np.zeros(len(labels))
        for _ in range(trees):
            probs = sigmoid(logits)
            residuals = labels - probs
            importance = np.abs(residuals) + np.abs(residuals).mean() + 1e-9
            sampling_probs = np.minimum(
                _ROWS_PER_TREE * importance / importance.sum(), 1
            )
            rows = np.flatnonzero(rng.random(len(labels)) < sampling_probs)
            grad_hess = (np.stack([residuals, probs * (1 - probs)]) / sampling_probs)[
                :, rows
            ]
            self._trees.append(
                _grow_tree(bins.take(rows, axis=1), edges, grad_hess, depth)
            )
            logits += self._trees[-1].predict(features)

    def logits(self, features: np.ndarray) -> np.ndarray:
        """Return the log odds of label 1 for each example."""
        return sum(tree.predict(features) for tree in self._trees)


def _bin_edges(values: np.ndarray) -> np.ndarray:
    """Return up to ``_BINS - 1`` midpoints between observed values, padded with infinity."""
    distinct = np.unique(values)
    if len(distinct) > _BINS:
        interior = values[(values > distinct[0]) & (values < distinct[-1])]
        quantiles = np.quantile(interior, np.linspace(0, 1, _BINS - 2), method="lower")
        indices = np.unique(np.searchsorted(distinct, [distinct[0], *quantiles]))
    else:
        indices = np.arange(len(distinct) - 1)
    midpoints = (distinct[indices] + distinct[indices + 1]) / 2
    return np.pad(midpoints, (0, _BINS - len(midpoints)), constant_values=np.inf)


def _grow_tree(
    bins: np.ndarray, edges: np.ndarray, grad_hess: np.ndarray, depth: int
) -> _Tree:
    """Grow a tree from per-example gradients and Hessians, choosing the highest-gain splits."""
    features, splits = np.zeros((2, 1 << depth), np.intp)
    rows, nodes = np.arange(bins.shape[1]), np.zeros(bins.shape[1], np.intp)
    for level in range(depth):
        width = 1 << level
        keys = nodes * _BINS + bins
        histograms = [
            [np.bincount(row, stat, width * _BINS) for row in keys]
            for stat in grad_hess
        ]
        left = np.reshape(histograms, (2, len(bins), width, _BINS)).cumsum(axis=-1)
        right = left[..., -1:] - left
        gains = sum(
            gradient**2 / (hessian + _L2_PENALTY) for gradient, hessian in (left, right)
        )
        best = gains.swapaxes(0, 1).reshape(width, -1).argmax(axis=1)
        features[width : 2 * width], splits[width : 2 * width] = np.divmod(best, _BINS)
        nodes = 2 * nodes + (
            bins[features[width + nodes], rows] > splits[width + nodes]
        )
    gradient, hessian = (np.bincount(nodes, stat, 1 << depth) for stat in grad_hess)
    leaf_values = np.clip(gradient / (hessian + _L2_PENALTY), -4, 4)
    return _Tree(features, edges[features, splits], _SHRINKAGE * leaf_values)
