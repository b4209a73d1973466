"""Per-task steps of the Jaccard similarity join: cell assignment and joining two tiles.

Cells are assigned by prefix filtering. With shingles ordered by ascending frequency, two similar
sets must share a shingle in their prefixes. A shingle's cell is the minimum *home* bucket among
the documents containing it, so the shingles of a group of near-duplicates map to the same few
cells. A document whose prefix shingles are all unique to it cannot match any other.
"""

import hashlib
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from starhouse.llm import ragged
from starhouse.llm.count_tree import CountTree, count_vectors
from starhouse.llm.shards import Occurrences, Shard, Totals
from starhouse.llm.shingles import (
    TokenSets,
    connected_component_ids,
    build_shingle_sets,
)
from starhouse.llm.words import mix64

CELL_ASSIGNMENT_SCHEMA = (
    "doc_id BIGINT, n_shingles BIGINT, digest BINARY, cells ARRAY<BIGINT>, text STRING"
)
LINKED_SETS_SCHEMA = "digest BINARY, doc_id BIGINT, root BIGINT, n_links BIGINT"

_BUCKETS_PER_SHARD = 32


class CellSearch(NamedTuple):
    """A search for sets of ``width``-word shingles with Jaccard similarity at least ``percent``."""

    width: int
    percent: int
    groups: int

    def shingles_with_homes(self, shard: Shard) -> Occurrences:
        """Return each document's shingles, paired with that document's home bucket."""
        sets = build_shingle_sets(shard.texts, self.width)
        hash_buckets = mix64(shard.ids().view(np.uint64)) % _BUCKETS_PER_SHARD
        home_buckets = hash_buckets.view(np.int64) << 32 | shard.number
        return shard.occurrences(
            shard.short_keys(sets.tokens), np.repeat(home_buckets, sets.sizes)
        )

    def choose_cells(self, shard: Shard, shared_totals: Totals) -> pa.Table:
        """Return ``CELL_ASSIGNMENT_SCHEMA`` rows; digest and text are null if there is no cell."""
        sets = build_shingle_sets(shard.texts, self.width)
        totals_idx = ragged.index_in(shard.short_keys(sets.tokens), shared_totals.keys)
        min_overlap = np.maximum(-(-sets.sizes * self.percent // 100), 1)
        shared_in_prefix = (
            ragged.segment_sums(totals_idx >= 0, sets.bounds) - min_overlap + 1
        )
        has_cells = shard.has_id() & (shared_in_prefix > 0)

        digests = [None] * len(has_cells)
        cells = [None] * len(has_cells)
        for row in np.flatnonzero(has_cells):
            doc_slice = slice(sets.bounds[row], sets.bounds[row + 1])
            shared_idx = totals_idx[doc_slice][totals_idx[doc_slice] >= 0]
            freq_order = np.lexsort(
                (shared_totals.least[shared_idx], shared_totals.counts[shared_idx])
            )
            cells[row] = sorted(
                {
                    *shared_totals.least[
                        shared_idx[freq_order[: shared_in_prefix[row]]]
                    ].tolist()
                }
            )
            digests[row] = hashlib.blake2b(
                sets.tokens[doc_slice], digest_size=16
            ).digest()
        return pa.table(
            {
                "doc_id": shard.doc_ids,
                "n_shingles": sets.sizes,
                "digest": pa.array(digests, pa.binary()),
                "cells": pa.array(cells, pa.list_(pa.int64())),
                "text": shard.texts.take(
                    pa.array(np.arange(len(has_cells)), mask=~has_cells)
                ),
            }
        )

    def join_tiles(
        self, cell: int, build_tile: int, probe_tile: int, rows: pa.Table
    ) -> pa.Table:
        """Return ``LINKED_SETS_SCHEMA`` rows: minimum locally connected id and link count per set."""
        rows = rows.sort_by("doc_id")
        sets = build_shingle_sets(rows["text"].combine_chunks(), self.width)
        points = count_vectors(*sets, self.groups)
        tiles = rows["tile"].to_numpy()
        probe_rows = np.flatnonzero(tiles == probe_tile)
        build_rows = np.flatnonzero(tiles == build_tile)
        probe_idx, build_idx = CountTree(points[build_rows]).candidates(
            points[probe_rows], self.percent
        )
        is_unique_pair = (probe_idx > build_idx) | (build_tile != probe_tile)
        left = probe_rows[probe_idx[is_unique_pair]]
        right = build_rows[build_idx[is_unique_pair]]

        overlap = sets.overlaps(left, right)
        is_similar = 100 * overlap >= self.percent * (
            sets.sizes[left] + sets.sizes[right] - overlap
        )
        left, right = left[is_similar], right[is_similar]
        roots = connected_component_ids(len(rows), left, right)

        # A link is found in every cell its endpoints share, so count it only in the lowest one.
        cells, bounds = ragged.list_values(rows["cells"].combine_chunks())
        is_lower = cells.to_numpy() < cell
        lower_cells = TokenSets(
            cells.to_numpy()[is_lower],
            ragged.lengths_to_bounds(ragged.segment_sums(is_lower, bounds)),
        )
        should_count = lower_cells.overlaps(left, right) == 0
        n_links = np.zeros(len(rows), np.int64)
        copies = rows["copies"].to_numpy()
        np.add.at(n_links, left[should_count], copies[right[should_count]])
        np.add.at(n_links, right[should_count], copies[left[should_count]])

        columns = [rows["digest"], rows["doc_id"], rows["doc_id"].take(roots), n_links]
        linked_sets = pa.table(columns, ["digest", "doc_id", "root", "n_links"])
        return linked_sets.filter((n_links > 0) | (roots != np.arange(len(rows))))
