"""An R-tree over count vectors that generates candidates for set similarity search.

Tokens are hashed into groups, and each set is represented by its token count per group. Two sets
share at most the smaller count in each group, so the sum of element-wise minima bounds their
overlap. Against a bounding box's upper corner, that sum bounds every set inside. See Zhang et al.,
"A Transformation-based Framework for KNN Set Similarity Search" (2020).
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from starhouse.llm import ragged

FAN_OUT = 8

_PAIR_BATCH_SIZE = 1024


def count_vectors(tokens: np.ndarray, bounds: np.ndarray, n_groups: int) -> np.ndarray:
    """Return a vector of per-group token counts for each set of hashed tokens."""
    bins = ragged.segment_ids(bounds) * n_groups + (tokens % n_groups).astype(np.int64)
    counts = np.bincount(bins, minlength=(len(bounds) - 1) * n_groups)
    return counts.reshape(-1, n_groups).astype(np.int32)


class _Level(NamedTuple):
    """The bounding boxes of one tree level: upper corners and minimum and maximum set sizes.

    The children of box ``i`` start at index ``i * FAN_OUT`` in the level below.
    """

    upper: np.ndarray
    smallest: np.ndarray
    largest: np.ndarray

    def parents(self) -> "_Level":
        starts = np.arange(0, len(self.upper), FAN_OUT)
        reducers = np.maximum, np.minimum, np.maximum
        return self._make(
            reducer.reduceat(field, starts) for reducer, field in zip(reducers, self)
        )


class CountTree:
    """A packed R-tree over the count vectors of non-empty sets."""

    def __init__(self, points: np.ndarray):
        self._order = _tiling_order(points, np.arange(len(points)))
        sizes = points.sum(axis=1)[self._order]
        self._levels = [_Level(points[self._order], sizes, sizes)]
        while len(self._levels[0].upper) > FAN_OUT:
            self._levels.insert(0, self._levels[0].parents())

    def candidates(
        self, probes: np.ndarray, threshold_pct: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return (probe, point) pairs that may reach the Jaccard threshold, ordered by probe."""
        all_probes = np.arange(len(probes))
        pair_batches = self._descend(
            probes, probes.sum(axis=1), threshold_pct, 0, all_probes, 0 * all_probes
        )
        probe_idx, leaf_idx = np.concatenate(
            [np.zeros((2, 0), np.int64), *pair_batches], axis=1
        )
        return probe_idx, self._order[leaf_idx]

    def _descend(
        self,
        probes: np.ndarray,
        sizes: np.ndarray,
        threshold_pct: int,
        depth: int,
        active_probes: np.ndarray,
        parents: np.ndarray,
    ) -> Iterator[np.ndarray]:
        """Test each active probe against its parent box's children and recurse into candidates."""
        if depth == len(self._levels):
            yield np.stack([active_probes, parents])
            return
        level = self._levels[depth]
        step = _PAIR_BATCH_SIZE // FAN_OUT
        for start in range(0, len(active_probes), step):
            child_starts = parents[start : start + step] * FAN_OUT
            child_counts = np.minimum(len(level.upper) - child_starts, FAN_OUT)
            probe_idx = np.repeat(active_probes[start : start + step], child_counts)
            box_idx = ragged.concat_ranges(child_starts, child_counts)
            minima = np.minimum(probes[probe_idx], level.upper[box_idx]).sum(
                axis=1, dtype=np.int32
            )
            overlap = np.minimum(minima, level.largest[box_idx])
            union = sizes[probe_idx] + np.maximum(level.smallest[box_idx] - overlap, 0)
            may_match = 100 * overlap >= threshold_pct * union
            yield from self._descend(
                probes,
                sizes,
                threshold_pct,
                depth + 1,
                probe_idx[may_match],
                box_idx[may_match],
            )


def _tiling_order(points: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Order ``indices`` for tight boxes by recursively splitting the highest-variance axis."""
    if len(indices) <= FAN_OUT:
        return indices
    split_axis = points[indices].var(axis=0).argmax()
    indices = indices[np.argsort(points[indices, split_axis], kind="stable")]
    split_idx = 1 << (len(indices) - 1).bit_length() - 1
    return np.concatenate(
        [_tiling_order(points, part) for part in np.split(indices, [split_idx])]
    )
