"""A document quality classifier based on a byte-level convolutional network.

Each document is split into overlapping chunks. A convolution over every byte, max pooling and a
small hidden layer produce one logit per chunk. The document's probability comes from the mean
logit, so a single outlier passage does not dominate the score of a long text.
"""

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import as_strided
from pyspark.sql import DataFrame

from starhouse.llm import ragged
from starhouse.llm.batches import add_computed_columns, text_or_empty
from starhouse.llm.chunks import Chunks, split_into_chunks
from starhouse.llm.training import (
    Adam,
    balanced_batch,
    labelled_sample,
    normal,
    prior_logit,
    sigmoid,
)

CHUNK_BYTES = 256
FILTER_BYTES = 8
FILTERS = 32

_EMBEDDING_DIM = 6
_HIDDEN_UNITS = 16
_INFERENCE_BATCH_SIZE = 256
_BATCH_DOCUMENTS = 32
_BATCH_CHUNKS = 3


def train_quality(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 6000,
    max_bytes: int = 24 << 20,
    steps: int = 700,
    seed: int = 0,
) -> "ByteConvNet":
    """Fit the network on at most ``max_rows`` labelled documents and ``max_bytes`` of their text.

    ``labels`` has ``doc_id`` and ``label`` (1 for high quality). Unless both classes are present,
    the network predicts the smoothed positive rate for every text, or 0.5 if there are no labels.
    """
    network = ByteConvNet(seed)
    network.fit(*labelled_sample(docs, labels, max_rows, max_bytes), steps)
    return network


def score_quality(
    docs: DataFrame, network: "ByteConvNet", name: str = "score"
) -> DataFrame:
    """Add a column ``name`` with the probability that each document's full text is high quality.

    Null text is scored as an empty string. A score depends only on the row's own text, so
    duplicates get identical scores. Input columns are preserved, except for one with the same name.
    """
    return add_computed_columns(
        docs, text_or_empty(), lambda texts: [network.score(texts)], f"`{name}` DOUBLE"
    )


class ByteConvNet:
    """CNN with byte embeddings, one convolution, max pooling, a hidden layer and chunk averaging."""

    def __init__(self, seed: int):
        self._rng = rng = np.random.default_rng(seed)
        fan_in = FILTER_BYTES * _EMBEDDING_DIM
        self.weights = {
            "embeddings": normal(rng, 0.5, 256, _EMBEDDING_DIM),
            "filters": normal(rng, fan_in**-0.5, FILTERS, fan_in),
            "hidden": normal(rng, FILTERS**-0.5, FILTERS, _HIDDEN_UNITS),
            "hidden_bias": np.zeros(_HIDDEN_UNITS, np.float32),
            "output": np.zeros(_HIDDEN_UNITS, np.float32),
            "bias": np.zeros(1, np.float32),
        }

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of label 1 for each text."""
        chunks = _chunk_texts(texts)
        pooled = [
            self._pool(chunks.symbols[start : start + _INFERENCE_BATCH_SIZE])
            for start in range(0, len(chunks.symbols), _INFERENCE_BATCH_SIZE)
        ]
        _, logits = self._judge(np.concatenate(pooled))
        logit_sums = np.add.reduceat(logits.astype(np.float64), chunks.bounds[:-1])
        return sigmoid(logit_sums / np.diff(chunks.bounds))

    def fit(self, texts: pa.Array, labels: np.ndarray, steps: int) -> None:
        """Train on mini-batches of documents, sampling a few chunks from each."""
        if len(set(labels)) < 2:
            self.weights["bias"][:] = prior_logit(labels)
            return
        chunks = _chunk_texts(texts)
        optimiser = Adam(self.weights, 0.01, steps)
        for _ in range(steps):
            batch = balanced_batch(labels, _BATCH_DOCUMENTS, self._rng)
            doc_indices = np.repeat(batch, _BATCH_CHUNKS)
            chunk_indices = self._rng.integers(
                chunks.bounds[doc_indices], chunks.bounds[doc_indices + 1]
            )
            optimiser.step(
                self.gradients(chunks.symbols[chunk_indices], labels[batch])[1]
            )

    def gradients(self, symbols: np.ndarray, labels: np.ndarray) -> tuple[float, dict]:
        """Compute the log loss and its gradients. All documents must have the same chunk count."""
        weights = self.weights
        windows = self._windows(symbols)
        activations = weights["filters"] @ windows
        pooled = activations.max(axis=0)
        max_positions = (activations == pooled).argmax(axis=0).T
        hidden, logits = self._judge(pooled.T)
        doc_logits = logits.reshape(len(labels), -1).mean(axis=1)

        d_logits = np.repeat(
            sigmoid(doc_logits) - labels, len(symbols) // len(labels)
        ) / len(symbols)
        d_hidden = np.outer(d_logits, weights["output"]) * (1 - hidden**2)
        d_pooled = d_hidden @ weights["hidden"].T
        chunk_indices = np.arange(len(symbols))[:, None]
        bytes_at_max = symbols[
            chunk_indices[..., None], max_positions[..., None] + np.arange(FILTER_BYTES)
        ]
        taps = np.arange(FILTERS * FILTER_BYTES).reshape(FILTERS, -1)
        grad_by_byte_and_tap = np.bincount(
            (bytes_at_max * np.int64(taps.size) + taps).ravel(),
            np.repeat(d_pooled, FILTER_BYTES),
            256 * taps.size,
        ).reshape(256, -1)
        return np.mean(np.logaddexp(0, doc_logits) - labels * doc_logits), {
            "embeddings": grad_by_byte_and_tap
            @ weights["filters"].reshape(-1, _EMBEDDING_DIM),
            "filters": np.einsum(
                "cf,cfs->fs", d_pooled, windows[max_positions, :, chunk_indices]
            ),
            "hidden": (pooled - 1) @ d_hidden,
            "hidden_bias": d_hidden.sum(axis=0),
            "output": d_logits @ hidden,
            "bias": d_logits.sum(keepdims=True),
        }

    def _windows(self, symbols: np.ndarray) -> np.ndarray:
        """Return a sliding-window view of the embedded bytes: (position, filter weight, chunk)."""
        embedded = (
            self.weights["embeddings"]
            .T.take(symbols.T, axis=1)
            .transpose(1, 0, 2)
            .copy()
        )
        shape = (
            len(embedded) - FILTER_BYTES + 1,
            FILTER_BYTES * _EMBEDDING_DIM,
            len(symbols),
        )
        return as_strided(embedded, shape, embedded.strides, writeable=False)

    def _pool(self, symbols: np.ndarray) -> np.ndarray:
        pooled = np.full((FILTERS, len(symbols)), -np.inf, np.float32)
        for window in self._windows(symbols):
            np.maximum(pooled, self.weights["filters"] @ window, out=pooled)
        return pooled.T

    def _judge(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the hidden activations and logit of each chunk.

        Pooled values are close to 1 at initialisation, so 1 is subtracted to centre them.
        """
        hidden = np.tanh(
            (pooled - 1) @ self.weights["hidden"] + self.weights["hidden_bias"]
        )
        return hidden, hidden @ self.weights["output"] + self.weights["bias"]


def _chunk_texts(texts: pa.Array) -> Chunks:
    return split_into_chunks(*ragged.text_bytes(texts), CHUNK_BYTES, FILTER_BYTES)
