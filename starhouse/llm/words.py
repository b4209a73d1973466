"""Vectorised word tokenisation and 64-bit hashing of words and n-grams."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from starhouse.llm import ragged

WHITE_SPACE = b" \t\n\v\f\r"

# Odd 64-bit multipliers from the SplitMix64 generator.
MULTIPLIERS = (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class Words(NamedTuple):
    """Word ``i`` is ``data[starts[i]:ends[i]]``; ``bounds`` holds the word offsets of each text."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def strings(self) -> pa.Array:
        """Return the words as an Arrow string array."""
        offsets = np.append(np.column_stack([self.starts, self.ends]), len(self.data))
        return ragged.as_texts(self.data, offsets).take(2 * np.arange(len(self.starts)))

    def hashes(self) -> np.ndarray:
        """Hash the full contents of each word in 8-byte chunks."""
        padded = np.append(self.data, np.zeros(8, np.uint8))
        uint64_view = np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))

        def hash_chunks(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
            remaining_bytes = ends - starts
            chunks = (
                uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
            )
            return mix64(chunks + remaining_bytes.view(np.uint64) * MULTIPLIERS[0])

        hashes = hash_chunks(self.starts, self.ends)
        long_idx = np.flatnonzero(self.ends - self.starts > 8)
        tail_counts = (self.ends[long_idx] - self.starts[long_idx] - 1) // 8
        word_idx = np.repeat(long_idx, tail_counts)
        tail_hashes = hash_chunks(
            self.starts[word_idx] + 8 * ragged.concat_ranges(1, tail_counts),
            self.ends[word_idx],
        )
        hashes[long_idx] = mix64(
            hashes[long_idx]
            + np.add.reduceat(tail_hashes, ragged.lengths_to_bounds(tail_counts)[:-1])
        )
        return hashes

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the first word index and text index of each ``width``-word window in a text."""
        counts = np.maximum(self.counts - width + 1, 0)
        return ragged.concat_ranges(self.bounds[:-1], counts), np.repeat(
            np.arange(len(counts)), counts
        )


def split_words(texts: pa.Array, separators: bytes = WHITE_SPACE) -> Words:
    """Split texts into non-empty words on the ASCII ``separators``."""
    data, bounds = ragged.text_bytes(texts)
    is_word_byte = ~byte_mask(data, separators)
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
    continues_word[bounds] = False
    starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
    ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
    return Words(data, starts, ends, np.searchsorted(starts, bounds))


def byte_mask(data: np.ndarray, byte_values: bytes) -> np.ndarray:
    """Return a boolean mask of the bytes in ``data`` that appear in ``byte_values``."""
    lookup_table = bytes(value in byte_values for value in range(256))
    return np.frombuffer(data.tobytes().translate(lookup_table), bool)


def rolling_hashes(
    hashes: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray | int,
    base: int = MULTIPLIERS[0],
) -> np.ndarray:
    """Compute a rolling (Karp-Rabin) hash of ``hashes[start:start + length]`` for each start.

    The cost does not depend on the lengths. A different odd ``base`` gives independent hashes.
    """
    prefix_sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(
        hashes * np.full(len(hashes), base, np.uint64).cumprod(), out=prefix_sums[1:]
    )
    inverse_powers = np.full(len(hashes), pow(base, -1, 1 << 64), np.uint64).cumprod()
    return mix64(
        (prefix_sums[starts + lengths] - prefix_sums[starts]) * inverse_powers[starts]
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective uint64 mixer in which every output bit depends on all input bits."""
    values = values ^ (values >> 30)
    values *= MULTIPLIERS[1]
    values ^= values >> 27
    values *= MULTIPLIERS[2]
    values ^= values >> 31
    return values
