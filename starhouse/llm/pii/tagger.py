"""Tag full texts by running the BiLSTM-CRF on overlapping windows and merging the predictions."""

import re
import string
from random import Random
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from starhouse.llm import ragged
from starhouse.llm.chunks import PADDING, Chunks, split_into_chunks
from starhouse.llm.pii.network import BiLstmCrf
from starhouse.llm.pii.notations import generate_synthetic_value
from starhouse.llm.pii.patterns import KINDS, Span
from starhouse.llm.training import Adam

WINDOW = 320
OVERLAP = 48
HIDDEN_UNITS = 12

_INFERENCE_BATCH_SIZE = 1024
_TRAINING_WINDOW = 64
_TRAINING_BATCH_SIZE = 48
_FALLBACK_WORDS = ["anna", "example", "info", "lee", "mail", "smith", "web"]

# Map whitespace and padding to a space, non-ASCII characters to one symbol, and digits 1-9 to "1".
_BYTE_NORMALISATION_TABLE = bytes.maketrans(
    bytes([*b"\t\n\v\f\r", PADDING, *range(0xC2, 0xF5), *b"23456789"]),
    b" " * 6 + b"\xc3" * (0xF5 - 0xC2) + b"1" * 8,
)


class SpanTagger:
    """Detects PII spans. Tag 0 means outside any span, and tag ``k + 1`` means ``KINDS[k]``."""

    def __init__(self, seed: int):
        self._seed = seed
        self._network = BiLstmCrf(
            len(KINDS) + 1, HIDDEN_UNITS, np.random.default_rng(seed)
        )

    def fit(self, examples: list[tuple[str, list[Span]]], steps: int) -> None:
        """Train on windows of labelled text, most augmented with synthetic PII or a hard negative."""
        rng = Random(self._seed)
        tagged = [_Tagged.of(text, spans) for text, spans in examples if text]
        tagged = tagged or [_Tagged.of(" ".join(_FALLBACK_WORDS), [])]
        positives = [example for example in tagged if example.spans]
        optimiser = Adam(self._network.weights, 0.025, steps)
        for _ in range(steps):
            windows = [
                (
                    _window_at_span(rng, rng.choice(positives))
                    if positives and rng.random() < 0.2
                    else _sample_augmented_window(rng, rng.choice(tagged))
                )
                for _ in range(_TRAINING_BATCH_SIZE)
            ]
            texts, tags = zip(*windows)
            symbols = _split_into_windows(pa.array(texts), _TRAINING_WINDOW, 0)[
                0
            ].symbols
            optimiser.step(self._network.gradients(symbols, np.array(tags))[1])

    def find(self, texts: pa.Array) -> list[list[Span]]:
        """Predict the spans of each text, in order. A span may cross any number of windows."""
        chunks, lengths = _split_into_windows(texts, WINDOW, OVERLAP)
        batches = np.array_split(
            chunks.symbols, -(-len(chunks.symbols) // _INFERENCE_BATCH_SIZE)
        )
        paths = np.concatenate([self._network.best_tags(batch) for batch in batches])
        spans = [[] for _ in range(len(texts))]
        for row in np.flatnonzero(
            ragged.segment_sums(paths.any(axis=1), chunks.bounds)
        ):
            row_windows = slice(chunks.bounds[row], chunks.bounds[row + 1])
            tags = merge_window_paths(paths[row_windows], chunks.offsets[row_windows])[
                : lengths[row]
            ]
            runs = ragged.run_bounds(tags).tolist()
            candidates = (
                Span(start, int(tags[start]) - 1, end)
                for start, end in zip(runs, runs[1:])
            )
            spans[row] = [span for span in candidates if span.kind >= 0]
        return spans


def merge_window_paths(paths: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Merge the Viterbi paths of a text's overlapping windows into one tag sequence.

    Predictions are least reliable near window edges, so each path is spliced in at the position
    closest to the middle of the overlap where the tags agree. Every transition in the result then
    comes from one of the paths. If the tags never agree, the path is spliced in at the midpoint.
    """
    length = paths.shape[1]
    tags = np.zeros(offsets[-1] + length, paths.dtype)
    tags[:length] = paths[0]
    for path, prev_offset, offset in zip(paths[1:], offsets, offsets[1:]):
        overlap = prev_offset + length - offset
        mismatches = tags[offset : offset + overlap] != path[:overlap]
        splice_index = np.argmin(
            np.abs(np.arange(overlap) - overlap // 2) + overlap * mismatches
        )
        tags[offset + splice_index : offset + length] = path[splice_index:]
    return tags


def _split_into_windows(
    texts: pa.Array, length: int, overlap: int
) -> tuple[Chunks, np.ndarray]:
    """Return windows with one symbol per code point, and each text's length in code points."""
    data, bounds = ragged.text_bytes(texts)
    is_lead_byte = data & 0xC0 != 0x80
    lengths = ragged.segment_sums(is_lead_byte, bounds)
    chunks = split_into_chunks(
        data[is_lead_byte], ragged.lengths_to_bounds(lengths), length, overlap
    )
    symbols = np.frombuffer(
        chunks.symbols.tobytes().translate(_BYTE_NORMALISATION_TABLE), np.uint8
    )
    return chunks._replace(symbols=symbols.reshape(-1, length)), lengths


class _Tagged(NamedTuple):
    """A training text with its spans and one tag per code point."""

    text: str
    spans: list[Span]
    tags: np.ndarray

    @classmethod
    def of(cls, text: str, spans: list[Span]) -> "_Tagged":
        tags = np.zeros(len(text), np.uint8)
        for start, kind, end in spans:
            tags[max(start, 0) : max(end, 0)] = kind + 1
        return cls(text, spans, tags)

    def window(self, start: int) -> tuple[str, list[int]]:
        window_slice = slice(start, start + _TRAINING_WINDOW)
        padding = _TRAINING_WINDOW - len(self.tags[window_slice])
        return (
            self.text[window_slice] + " " * padding,
            self.tags[window_slice].tolist() + [0] * padding,
        )


def _window_at_span(rng: Random, example: _Tagged) -> tuple[str, list[int]]:
    span = rng.choice(example.spans)
    max_shift = max(_TRAINING_WINDOW - (span.end - span.start), 0)
    return example.window(max(span.start - rng.randint(0, max_shift), 0))


def _sample_augmented_window(rng: Random, example: _Tagged) -> tuple[str, list[int]]:
    text, tags = example.window(rng.randrange(len(example.text)))
    random_word = "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 8)))
    words = [
        *re.findall("[a-z]{2,10}", text),
        *_FALLBACK_WORDS,
        random_word,
        random_word,
    ]
    value, kind = generate_synthetic_value(rng, words)
    insertion_points = [
        0,
        *(pos + 1 for pos in range(len(text) - len(value) - 1) if text[pos].isspace()),
    ]
    pos = rng.choice(insertion_points)
    if tags[pos] or rng.random() < 0.1:
        return text, tags
    separator = rng.choice([" ", " ", " ", ", ", ". "])
    tags[pos:pos] = [0 if kind is None else kind + 1] * len(value) + [0] * len(
        separator
    )
    return (text[:pos] + value + separator + text[pos:])[:_TRAINING_WINDOW], tags[
        :_TRAINING_WINDOW
    ]
