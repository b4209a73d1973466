"""Shared training utilities for the small NumPy models: bounded sampling and an optimiser."""

from collections.abc import Iterable, Mapping
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starhouse.llm.batches import text_or_empty
from starhouse.operators.frames import alias_columns
from starhouse.sources.scratch import materialize


def assign_fold(num_folds: int) -> Column:
    """Assign a fold as the CRC-32 of the ``doc_id`` string modulo ``num_folds`` (null if no id)."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds


def bounded_sample(
    df: DataFrame, text_col: str, max_rows: int, max_bytes: int
) -> list[tuple]:
    """Collect up to ``max_rows`` rows and ``max_bytes`` of ``text_col``, ordered by row hash.

    The cutoff is computed from hashes and sizes only, so no task collects more text than the
    limit, regardless of text length. Texts that are null or larger than ``max_bytes`` are skipped.
    """
    sampling_cols = alias_columns(
        order=F.xxhash64(*df.columns), size=F.octet_length(text_col), row=F.struct("*")
    )
    eligible_df = df.select(sampling_cols).where(F.col("size") <= max_bytes)
    candidates = eligible_df.select("order", "size").orderBy("order").take(max_rows)
    cumulative_bytes = accumulate(size for _, size in candidates)
    selected_hashes = [
        row_hash
        for (row_hash, _), total in zip(candidates, cumulative_bytes)
        if total <= max_bytes
    ]
    if not selected_hashes:
        return []
    sample_df = eligible_df.where(F.col("order") <= selected_hashes[-1]).select(
        "order", "row"
    )
    rows_by_hash = dict(sample_df.dropDuplicates(["order"]).collect())
    return [tuple(rows_by_hash[row_hash]) for row_hash in selected_hashes]


def lookup_texts(docs: DataFrame, doc_ids: Iterable[int]) -> DataFrame:
    """Materialize one ``text`` per document for a bounded list of ids, in a single scan."""
    matched_df = docs.where(_doc_id_in(doc_ids))
    return materialize(
        matched_df.groupBy("doc_id").agg(F.min(text_or_empty()).alias("text")), "sample"
    )


def labelled_sample(
    docs: DataFrame, labels: DataFrame, max_rows: int, max_bytes: int
) -> tuple[pa.Array, np.ndarray]:
    """Sample full texts with their 0/1 ``label``, capping each class at half of each limit.

    Documents are selected by a hash of their id, so the sample is independent of storage layout
    and selection reads no text. Null labels and ids are skipped, and an id with both labels is
    treated as 1.
    """
    valid_labels_df = (
        labels.where(F.col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("label").cast("int").alias("label"))
        .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
    )
    class_samples = [
        valid_labels_df.where(F.col("label") == label)
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_rows // 2)
        for label in (0, 1)
    ]
    sampled_rows = class_samples[0].union(class_samples[1]).collect()
    sample_df = lookup_texts(docs, (row.doc_id for row in sampled_rows))
    texts = []
    targets = []
    for label in (0, 1):
        class_df = sample_df.where(
            _doc_id_in(row.doc_id for row in sampled_rows if row.label == label)
        )
        texts += [
            text
            for _, text in bounded_sample(
                class_df, "text", max_rows // 2, max_bytes // 2
            )
        ]
        targets += [label] * (len(texts) - len(targets))
    return pa.array(texts, pa.string()), np.array(targets, np.int32)


def balanced_batch(
    labels: np.ndarray, batch_size: int, rng: np.random.Generator
) -> np.ndarray:
    """Sample ``batch_size`` random row indices, half from each class."""
    return np.concatenate(
        [rng.choice(np.flatnonzero(labels == y), batch_size // 2) for y in (0, 1)]
    )


def prior_logit(labels: np.ndarray) -> float:
    """Return the smoothed log-odds of label 1, the only estimate possible without both classes."""
    return float(np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5)))


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def normal(rng: np.random.Generator, scale: float, *shape: int) -> np.ndarray:
    """Initialise float32 weights from a normal distribution."""
    return scale * rng.standard_normal(shape, np.float32)


class Adam:
    """Adam (Kingma and Ba, 2015) with a learning rate decaying to zero over ``steps`` updates."""

    def __init__(
        self, weights: dict[str, np.ndarray], learning_rate: float, steps: int
    ):
        self._weights = weights
        self._rate = learning_rate
        self._steps = steps
        self._done = 0
        self._means = {name: np.zeros_like(weight) for name, weight in weights.items()}
        self._squares = {
            name: np.zeros_like(weight) for name, weight in weights.items()
        }

    def step(
        self, gradients: Mapping[str, np.ndarray], **row_indices: np.ndarray
    ) -> None:
        """Update the weights in place. ``row_indices`` gives the rows of each sparse gradient."""
        decay = min(1, 2 * (1 - self._done / self._steps))
        self._done += 1
        step_size = (
            self._rate * decay * (1 - 0.99**self._done) ** 0.5 / (1 - 0.9**self._done)
        )
        for name, gradient in gradients.items():
            idx = row_indices.get(name, ...)
            first_moment = self._means[name]
            second_moment = self._squares[name]
            first_moment[idx] += 0.1 * (gradient - first_moment[idx])
            second_moment[idx] += 0.01 * (gradient**2 - second_moment[idx])
            self._weights[name][idx] -= (
                step_size * first_moment[idx] / (np.sqrt(second_moment[idx]) + 1e-6)
            )


def _doc_id_in(doc_ids: Iterable[int]) -> Column:
    """Build the IN predicate as one SQL string, since ``isin`` makes a JVM call per value."""
    id_literals = ", ".join(f"{doc_id:d}L" for doc_id in doc_ids) or "NULL"
    return F.expr(f"doc_id IN ({id_literals})")
