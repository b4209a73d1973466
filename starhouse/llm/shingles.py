"""Word shingle sets, set intersections and connected components for a batch of texts."""

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starhouse.llm import ragged
from starhouse.llm.words import rolling_hashes, split_words


class TokenSets(NamedTuple):
    """Sets of 64-bit tokens stored in one flat array."""

    tokens: np.ndarray
    bounds: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        """The number of tokens in each set."""
        return np.diff(self.bounds)

    def overlaps(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return each pair's exact intersection size. Pairs should be grouped by ``left``."""
        encoded = pc.dictionary_encode(self.tokens)
        sets = np.split(encoded.indices.to_numpy().astype(np.intp), self.bounds[1:-1])
        in_left = np.zeros(len(encoded.dictionary), bool)
        sizes = self.sizes
        overlaps = np.zeros(len(left), np.int64)
        for start, end in pairwise(ragged.run_bounds(left).tolist()):
            left_set, right_ids = sets[left[start]], right[start:end]
            in_left[left_set] = True
            is_shared = in_left.take(
                np.concatenate([sets[right_id] for right_id in right_ids.tolist()])
            )
            overlaps[start:end] = ragged.segment_sums(
                is_shared, ragged.lengths_to_bounds(sizes[right_ids])
            )
            in_left[left_set] = False
        return overlaps


def build_shingle_sets(texts: pa.Array, shingle_size: int) -> TokenSets:
    """Return the sorted, distinct fingerprints of each text's ``shingle_size``-word shingles.

    ASCII letters are lowercased first. A text with fewer than ``shingle_size`` words yields a
    single shingle of all its words, and a text with no words yields none.
    """
    words = split_words(pc.ascii_lower(texts))
    lengths = np.minimum(words.counts, shingle_size)
    counts = np.where(lengths > 0, words.counts - lengths + 1, 0)
    starts = ragged.concat_ranges(words.bounds[:-1], counts)
    offsets = ragged.lengths_to_bounds(counts)
    tokens = rolling_hashes(words.hashes(), starts, np.repeat(lengths, counts))
    for start, end in pairwise(offsets.tolist()):
        tokens[start:end].sort()
    is_first = np.zeros(len(tokens) + 1, bool)
    is_first[ragged.run_bounds(tokens)] = is_first[offsets] = True
    return TokenSets(
        tokens[is_first[:-1]],
        ragged.lengths_to_bounds(ragged.segment_sums(is_first[:-1], offsets)),
    )


def connected_component_ids(
    num_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Label each node with the smallest node id in its component, given edges (left, right)."""
    roots = np.arange(num_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        unmerged = roots[left] != roots[right]
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
    return roots
