"""Splitting byte sequences into overlapping fixed-length chunks for batched model inference."""

from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from starhouse.llm import ragged

PADDING = 0xFF  # This byte never occurs in valid UTF-8.


class Chunks(NamedTuple):
    """One ``symbols`` row and in-sequence offset per chunk, and each sequence's chunk bounds."""

    symbols: np.ndarray
    offsets: np.ndarray
    bounds: np.ndarray


def split_into_chunks(
    data: np.ndarray, bounds: np.ndarray, length: int, overlap: int
) -> Chunks:
    """Split each sequence into chunks that cover it and overlap by at least ``overlap`` bytes.

    The last chunk is aligned to the end of its sequence. A sequence shorter than ``length``, even
    an empty one, is padded to one chunk.
    """
    sizes, stride = np.diff(bounds), length - overlap
    last_offsets = np.maximum(sizes - length, 0)
    chunk_counts = 1 - (-last_offsets // stride)
    sequence_ids = np.repeat(np.arange(len(sizes)), chunk_counts)
    offsets = np.minimum(
        ragged.concat_ranges(0, chunk_counts) * stride, last_offsets[sequence_ids]
    )
    padded = np.append(data, np.zeros(length, np.uint8))
    symbols = sliding_window_view(padded, length)[bounds[sequence_ids] + offsets]
    short_chunks = np.flatnonzero(sizes[sequence_ids] < length)
    data_mask = np.arange(length) < sizes[sequence_ids[short_chunks], None]
    symbols[short_chunks] = np.where(data_mask, symbols[short_chunks], PADDING)
    return Chunks(symbols, offsets, ragged.lengths_to_bounds(chunk_counts))
