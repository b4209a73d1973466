"""Exact substring deduplication across documents, using fixed-size blocks as anchors.

1. **Index.** Split each document into non-overlapping blocks of half the minimum match length. Any
   match then contains a whole block of its source document, regardless of alignment. A block's
   *reference* is the first document that contains it.
2. **Probe.** Look up every rolling window of that length, from every document, in the index.
3. **Extend.** Send the passage around each run of hits to its reference. There, extend each hit
   word by word in both directions, and merge overlapping extensions into maximal exact matches.
4. **Resolve remaining candidates.** When several documents share a block, a later one may give a
   longer match than the reference, and a hot block would overload its reference. Comparing all such
   documents pairwise is quadratic, so unresolved extensions are matched by fingerprint instead.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from starhouse.llm import ragged
from starhouse.llm.shards import (
    NO_VALUE,
    SHARD_BYTES,
    Occurrences,
    Shard,
    ShardedCorpus,
    Totals,
)
from starhouse.llm.words import MULTIPLIERS, Words, rolling_hashes, split_words

_PASSAGE_SCHEMA = (
    "lane BIGINT, reference BIGINT, sender BIGINT, start BIGINT, text STRING"
)
_REPEAT_SCHEMA = "lane BIGINT, reference BIGINT, start BIGINT, end BIGINT"
_RESULT_SCHEMA = (
    "doc_id BIGINT, text STRING, n_words BIGINT, n_removed BIGINT, "
    "repeats ARRAY<STRUCT<start: BIGINT, end: BIGINT, source_id: BIGINT>>"
)


def deduplicate_substrings(
    docs: DataFrame,
    min_words: int = 50,
    crowd: int = 64,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Remove spans of at least ``min_words`` words that also occur in a document with a smaller id.

    Returns one row per input row: ``doc_id``, the remaining ``text`` with whitespace preserved,
    ``n_words`` before removal, ``n_removed``, and ``repeats``: the removed word ranges (end
    exclusive), each with an earlier document that contains part of it. Words are compared exactly,
    and duplicates are detected on the original input. Other columns are ignored. A block with more
    than ``crowd`` occurrences is treated as hot, which affects performance but not what is removed.

    Null text is treated as empty. Passages repeated within one document, or across rows with the
    same id, are kept unless a smaller id also has them. Rows with a null id are never deduplicated
    or used as a source. Texts are never truncated, and empty input produces empty output.
    """
    if min_words < 1 or crowd < 2:
        raise ValueError("min_words must be at least 1, and crowd at least 2")
    corpus = ShardedCorpus(docs, shard_bytes)
    search = _SubstringSearch(min_words, (min_words + 1) // 2, min_words // 2, crowd)
    anchors_df = corpus.tally(search.index_and_probe)
    passages_df = corpus.apply(search.send_hits, _PASSAGE_SCHEMA, anchors_df)
    matches_df = corpus.apply(search.extend_hits, _REPEAT_SCHEMA, mail=passages_df)
    candidate_totals_df = corpus.tally(
        search.open_extensions, anchors_df, mail=matches_df
    )
    return corpus.apply(
        search.cut, _RESULT_SCHEMA, candidate_totals_df, mail=matches_df
    )


class _Probes(NamedTuple):
    """Rolling windows and their index keys, for a shard's documents with a non-null id."""

    starts: np.ndarray
    rows: np.ndarray
    doc_ids: np.ndarray
    keys: np.ndarray

    def where(self, indices: np.ndarray) -> "_Probes":
        return self._make(column[indices] for column in self)

    def hits(self, anchors: Totals) -> tuple["_Probes", Totals]:
        """Return the probes found in the index and their matching index entries."""
        anchor_idx = ragged.index_in(self.keys, anchors.keys)
        matched = np.flatnonzero(anchor_idx >= 0)
        return self.where(matched), anchors._make(
            column[anchor_idx[matched]] for column in anchors
        )


class _SubstringSearch(NamedTuple):
    """The per-shard steps of substring deduplication.

    A minimum-length match is a ``block`` plus ``flank`` more words, split in any way between its
    two sides. Word positions are relative to the shard.
    """

    min_words: int
    block: int
    flank: int
    crowd: int

    def index_and_probe(self, shard: Shard) -> Occurrences:
        """Emit every window as a probe, and add block-aligned windows to the index."""
        words = split_words(shard.texts)
        probes = self._probes(shard, words, words.hashes())
        is_block = (probes.starts - words.bounds[probes.rows]) % self.block == 0
        return shard.occurrences(
            probes.keys, np.where(is_block, probes.doc_ids, NO_VALUE)
        )

    def send_hits(self, shard: Shard, anchors: Totals) -> pa.Table:
        """Route each run of hits on a reference, with its context, to that reference's shard."""
        words = split_words(shard.texts)
        hits, entries = self._probes(shard, words, words.hashes()).hits(anchors)
        eligible = np.flatnonzero(
            (entries.least < hits.doc_ids) & (entries.counts <= self.crowd)
        )
        hits = hits.where(eligible)
        reference_ids = entries.least[eligible]
        owner_shards = entries.holders[eligible]
        first_idx, starts, ends = _merge_intervals(
            np.maximum(hits.starts - self.flank, words.bounds[hits.rows]),
            np.minimum(hits.starts + self.min_words, words.bounds[hits.rows + 1]),
            (hits.rows, reference_ids, owner_shards),
        )
        byte_ranges = zip(words.starts[starts], words.ends[ends - 1])
        texts = [words.data[start:end].tobytes() for start, end in byte_ranges]
        return pa.table(
            {
                "lane": owner_shards[first_idx],
                "reference": reference_ids[first_idx],
                "sender": np.full(len(first_idx), shard.number),
                "start": starts,
                "text": pa.array(texts, pa.string()),
            }
        )

    def extend_hits(self, shard: Shard, passages: pa.Table) -> pa.Table:
        """Find each passage's maximal matches with its reference and route them to its sender."""
        is_reference = pc.is_in(shard.doc_ids, passages["reference"])
        texts = pa.concat_arrays(
            [passages["text"].combine_chunks(), shard.texts.filter(is_reference)]
        )
        reference_ids = np.append(
            passages["reference"], shard.doc_ids.filter(is_reference)
        )
        words = split_words(texts)
        starts, rows = words.windows(self.block)
        keys = (
            rolling_hashes(words.hashes(), starts, self.block).view(np.int64)
            + reference_ids[rows]
        )
        is_probe = rows < len(passages)
        blocks = np.flatnonzero(
            ~is_probe & ((starts - words.bounds[rows]) % self.block == 0)
        )
        block_idx = ragged.index_in(keys[is_probe], keys[blocks])
        pairs = np.stack(
            [np.flatnonzero(block_idx >= 0), blocks[block_idx[block_idx >= 0]]]
        )
        starts, rows = starts[pairs], rows[pairs]

        word_ids = words.strings().dictionary_encode().indices.to_numpy()
        max_left = (starts - words.bounds[rows]).min(axis=0, initial=self.flank)
        max_right = (words.bounds[rows + 1] - starts).min(
            axis=0, initial=self.min_words
        )
        left = _match_lengths(word_ids, starts - 1, -1, max_left)
        right = _match_lengths(word_ids, starts, 1, max_right)
        is_match = left + right >= self.min_words
        (hit, block), passage_idx = starts[:, is_match], rows[0, is_match]
        first_idx, starts, ends = _merge_intervals(
            hit - left[is_match], hit + right[is_match], (passage_idx, hit - block)
        )

        requests = passages.drop_columns("text").take(passage_idx[first_idx])
        shift = requests["start"].to_numpy() - words.bounds[passage_idx[first_idx]]
        columns = [
            requests["sender"],
            requests["reference"],
            starts + shift,
            ends + shift,
        ]
        return pa.table(columns, ["lane", "reference", "start", "end"])

    def open_extensions(
        self, shard: Shard, anchors: Totals, matches: pa.Table
    ) -> Occurrences:
        """Fingerprint unmatched ``min_words`` windows around blocks shared by several documents."""
        words = split_words(shard.texts)
        hashes = words.hashes()
        hits, entries = self._probes(shard, words, hashes).hits(anchors)
        shared_starts = hits.starts[
            (entries.least <= hits.doc_ids) & (entries.counts > 2)
        ]
        is_candidate = ragged.interval_mask(
            np.maximum(shared_starts - self.flank, 0), shared_starts + 1, len(hashes)
        )
        last_starts = matches["end"].to_numpy() - self.min_words
        is_candidate &= ~ragged.interval_mask(
            matches["start"].to_numpy(), last_starts + 1, len(hashes)
        )

        starts, rows = words.windows(self.min_words)
        starts, rows = starts[is_candidate[starts]], rows[is_candidate[starts]]
        keys = rolling_hashes(hashes, starts, self.min_words)
        # Bucket by a second hash, so a key can only collide with keys in the same bucket.
        buckets = (
            rolling_hashes(hashes, starts, self.min_words, MULTIPLIERS[1]) % shard.total
        )
        return Occurrences(
            keys.view(np.int64), buckets.view(np.int64), shard.ids()[rows]
        )

    def cut(
        self, shard: Shard, candidate_totals: Totals, matches: pa.Table
    ) -> pa.Table:
        """Remove the duplicate spans found by extension or by fingerprint from the texts."""
        words = split_words(shard.texts)
        starts, rows = _windows_with_id(shard, words, self.min_words)
        keys = rolling_hashes(words.hashes(), starts, self.min_words).view(np.int64)
        source_ids = np.append(candidate_totals.least, NO_VALUE)[
            ragged.index_in(keys, candidate_totals.keys)
        ]
        duplicates = np.flatnonzero(source_ids < shard.ids()[rows])

        source_ids = np.append(matches["reference"], source_ids[duplicates])
        ends = np.append(matches["end"], starts[duplicates] + self.min_words)
        starts = np.append(matches["start"], starts[duplicates])
        rows = np.searchsorted(words.bounds, starts, "right") - 1
        first_idx, starts, ends = _merge_intervals(starts, ends, (rows,))
        rows = rows[first_idx]
        range_offsets = np.searchsorted(starts, words.bounds)
        range_columns = [
            starts - words.bounds[rows],
            ends - words.bounds[rows],
            source_ids[first_idx],
        ]
        removed_ranges = pa.StructArray.from_arrays(
            range_columns, ["start", "end", "source_id"]
        )

        data, byte_offsets = ragged.text_bytes(shard.texts)
        byte_starts = words.starts[starts]
        byte_ends = np.minimum(
            np.append(words.starts, len(data))[ends], byte_offsets[rows + 1]
        )
        boundaries = np.concatenate(
            [[0], np.column_stack([byte_starts, byte_ends]).ravel(), [len(data)]]
        )
        keep_mask = np.repeat(
            np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries)
        )
        lengths = np.diff(byte_offsets) - ragged.segment_sums(
            byte_ends - byte_starts, range_offsets
        )
        return pa.table(
            {
                "doc_id": shard.doc_ids,
                "text": ragged.as_texts(
                    data[keep_mask], ragged.lengths_to_bounds(lengths)
                ),
                "n_words": words.counts,
                "n_removed": ragged.segment_sums(ends - starts, range_offsets),
                "repeats": ragged.as_lists(removed_ranges, range_offsets),
            }
        )

    def _probes(self, shard: Shard, words: Words, hashes: np.ndarray) -> _Probes:
        starts, rows = _windows_with_id(shard, words, self.block)
        keys = shard.short_keys(rolling_hashes(hashes, starts, self.block))
        return _Probes(starts, rows, shard.ids()[rows], keys)


def _windows_with_id(
    shard: Shard, words: Words, width: int
) -> tuple[np.ndarray, np.ndarray]:
    starts, rows = words.windows(width)
    has_id = shard.has_id()[rows]
    return starts[has_id], rows[has_id]


def _match_lengths(
    word_ids: np.ndarray, pairs: np.ndarray, step: int, limits: np.ndarray
) -> np.ndarray:
    """Count consecutive equal words from each position pair, in ``step``s, up to ``limits``."""
    lengths = np.zeros(len(limits), np.int64)
    active = np.flatnonzero(limits > 0)
    while len(active):
        left, right = word_ids[pairs[:, active] + step * lengths[active]]
        active = active[left == right]
        lengths[active] += 1
        active = active[lengths[active] < limits[active]]
    return lengths


def _merge_intervals(
    starts: np.ndarray, ends: np.ndarray, group_keys: tuple[np.ndarray, ...]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent intervals within each group.

    Returns, for each merged interval, the index of its first input interval, its start and its end.
    """
    order = np.lexsort((starts, *group_keys))
    is_new_group = np.diff(np.stack(group_keys)[:, order], prepend=0).any(axis=0)
    group_shift = np.cumsum(is_new_group) * (ends.max(initial=0) + 1)
    running_max_end = np.maximum.accumulate(ends[order] + group_shift)
    run_starts = np.flatnonzero(
        starts[order] + group_shift > np.append(-1, running_max_end)[:-1]
    )
    return (
        order[run_starts],
        starts[order[run_starts]],
        np.maximum.reduceat(ends[order], run_starts),
    )
