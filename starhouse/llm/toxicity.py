"""A toxicity classifier: a convolutional network over hashed word embeddings.

Filters of several widths slide over all words of a document and are max-pooled, as in Kim,
"Convolutional Neural Networks for Sentence Classification" (2014), so an abusive phrase is detected
at any position. The score depends only on the text. The decision threshold is then calibrated per
language, since the model performs better on some languages than others.
"""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starhouse.llm import ragged
from starhouse.llm.batches import add_computed_columns, text_or_empty
from starhouse.llm.training import (
    Adam,
    balanced_batch,
    labelled_sample,
    normal,
    prior_logit,
    sigmoid,
)
from starhouse.llm.words import WHITE_SPACE, split_words
from starhouse.operators.frames import unique_column_name
from starhouse.operators.joins import skew_join
from starhouse.sources.scratch import materialize

FILTER_WIDTHS = (1, 2, 3)
FILTERS_PER_WIDTH = 8
HASH_BUCKETS = 1 << 22
DEFAULT_THRESHOLD = 0.5

_EMBEDDING_DIM = 8
_STEM_BYTES = 4
_PADDING_WORDS = max(FILTER_WIDTHS) - 1
_INFERENCE_BATCH_WORDS = 1 << 13
_BATCH_DOCUMENTS = 32
_LABEL_NOISE = 0.1
_THRESHOLD_STEPS = 100
_SEPARATORS = WHITE_SPACE + string.punctuation.encode()


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 5000,
    max_bytes: int = 12 << 20,
    steps: int = 400,
    seed: int = 0,
) -> "WordConvNet":
    """Fit the network on at most ``max_rows`` labelled documents and ``max_bytes`` of their text.

    ``labels`` has ``doc_id`` and ``label`` (1 for toxic). If either class is missing, the network
    predicts the smoothed toxic rate for every text, which is 0.5 if there are no labels at all.
    """
    network = WordConvNet(seed)
    network.fit(*labelled_sample(docs, labels, max_rows, max_bytes), steps)
    return network


def score_toxicity(docs: DataFrame, network: "WordConvNet") -> DataFrame:
    """Add a ``score`` column with the toxicity probability of each document's full text.

    Null text is treated as empty. Each row is scored independently and only on its text, so
    duplicate rows get equal scores. Other columns are kept, but an existing ``score`` is replaced.
    """
    return add_computed_columns(
        docs, text_or_empty(), lambda texts: [network.score(texts)], "score DOUBLE"
    )


def calibrate_thresholds(
    scored_df: DataFrame, labels: DataFrame, min_examples: int = 20
) -> DataFrame:
    """Return the ``threshold`` that maximizes F1 for each ``lang``, over its labelled documents.

    Thresholds are multiples of 0.01, and ties go to the one closest to the default. Null counts as
    its own language. Languages with fewer than ``min_examples`` of either class are omitted.
    """
    labels_df = (
        labels.where(F.col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("label").alias("y"))
    )
    score_bin = F.floor(F.col("score") * _THRESHOLD_STEPS).alias("step")
    histogram_df = (
        skew_join(
            scored_df.select("doc_id", "lang", score_bin), labels_df, "doc_id", "inner"
        )
        .groupBy("lang", "step")
        .agg(F.sum("y").alias("toxic"), F.sum(1 - F.col("y")).alias("harmless"))
    )
    cutoffs = F.explode(F.sequence(F.lit(1), F.lit(_THRESHOLD_STEPS - 1)))
    is_flagged = (F.col("step") >= F.col("cut")).cast("int")
    true_pos = F.sum(is_flagged * F.col("toxic"))
    false_pos = F.sum(is_flagged * F.col("harmless"))
    metrics_df = (
        histogram_df.withColumn("cut", cutoffs)
        .groupBy("lang", (F.col("cut") / _THRESHOLD_STEPS).alias("threshold"))
        .agg(
            F.try_divide(2 * true_pos, true_pos + false_pos + F.sum("toxic")).alias(
                "f1"
            ),
            F.least(F.sum("toxic"), F.sum("harmless")).alias("examples"),
        )
        .where(F.col("examples") >= min_examples)
    )
    sort_key = F.struct(
        "f1", -F.abs(F.col("threshold") - DEFAULT_THRESHOLD), "threshold"
    )
    return metrics_df.groupBy("lang").agg(
        F.max_by("threshold", sort_key).alias("threshold")
    )


def flag_toxic(scored_df: DataFrame, thresholds_df: DataFrame) -> DataFrame:
    """Add the language's ``threshold`` (or the default) and ``flagged`` (score >= threshold)."""
    join_key = unique_column_name("language", scored_df)
    threshold_col = unique_column_name("threshold", scored_df)
    null_safe_lang = F.concat_ws(":", F.isnull("lang").cast("string"), "lang")
    lookup_df = materialize(
        thresholds_df.select(null_safe_lang, "threshold").toDF(join_key, threshold_col),
        "thresholds",
    )
    threshold = F.coalesce(threshold_col, F.lit(DEFAULT_THRESHOLD))
    return (
        skew_join(
            scored_df.withColumn(join_key, null_safe_lang),
            lookup_df,
            join_key,
            salt_by=["doc_id"],
        )
        .withColumns({"threshold": threshold, "flagged": F.col("score") >= threshold})
        .drop(join_key, threshold_col)
    )


class WordConvNet:
    """A text CNN with hashed embeddings, several filter widths, max pooling and a logistic output.

    A word's vector is the sum of two hash bucket embeddings, one for the word and one for its stem,
    so the model generalizes to unseen inflections. Only buckets seen in several training documents
    get an embedding. Row 0 is used for all other buckets and for padding between documents.
    """

    def __init__(self, seed: int):
        self._rng = rng = np.random.default_rng(seed)
        self._used = np.zeros(0, np.int64)
        num_filters = FILTERS_PER_WIDTH * len(FILTER_WIDTHS)
        self.weights = {
            "embeddings": np.zeros((1, _EMBEDDING_DIM), np.float32),
            **{
                f"width_{w}": normal(rng, 0.1, FILTERS_PER_WIDTH, w, _EMBEDDING_DIM)
                for w in FILTER_WIDTHS
            },
            "filter_bias": np.zeros(num_filters, np.float32),
            "output": np.full(num_filters, 0.1, np.float32),
            "bias": np.full(1, -4, np.float32),
        }

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of label 1 for each text."""
        buckets, offsets = _hash_words(texts)
        token_ids, offsets = _pad_texts(self._rows_of(buckets), offsets)
        pooled = np.full((len(texts), len(self.weights["output"])), -np.inf, np.float32)
        for start in range(0, offsets[-1], _INFERENCE_BATCH_WORDS):
            end = min(start + _INFERENCE_BATCH_WORDS, offsets[-1])
            doc_slice = slice(
                np.searchsorted(offsets, start, "right") - 1,
                np.searchsorted(offsets, end),
            )
            feature_maps = self._convolve(
                self._embed(token_ids[:, start : end + _PADDING_WORDS])
            )
            batch_max = np.maximum.reduceat(
                feature_maps, np.maximum(offsets[doc_slice] - start, 0), axis=1
            )
            pooled[doc_slice] = np.maximum(pooled[doc_slice], batch_max.T)
        return sigmoid(self._judge(pooled)[1].astype(np.float64))

    def fit(self, texts: pa.Array, labels: np.ndarray, steps: int) -> None:
        """Train on mini-batches of whole documents, with word dropout.

        Very long documents are downsampled so that they do not dominate training time.
        """
        if len(set(labels)) < 2:
            self.weights["bias"][:] = prior_logit(labels)
            return
        chunks = [
            _hash_words(texts[start : start + 256])
            for start in range(0, len(texts), 256)
        ]
        buckets = np.concatenate([chunk_buckets for chunk_buckets, _ in chunks], axis=1)
        offsets = ragged.lengths_to_bounds(
            np.concatenate([np.diff(chunk_offsets) for _, chunk_offsets in chunks])
        )
        self._start_embeddings(np.split(buckets, offsets[1:-1], axis=1), labels)

        token_ids = self._rows_of(buckets)
        optimizer = Adam(self.weights, 0.01, steps)
        for _ in range(steps):
            batch = balanced_batch(labels, _BATCH_DOCUMENTS, self._rng)
            batch = batch[
                self._rng.random(len(batch)) * np.diff(offsets)[batch]
                < _INFERENCE_BATCH_WORDS
            ]
            if not len(batch):
                continue
            lengths = offsets[batch + 1] - offsets[batch]
            input_ids = token_ids.take(
                ragged.concat_ranges(offsets[batch], lengths), axis=1
            )
            input_ids *= self._rng.random(input_ids.shape, np.float32) > 0.2
            _, gradients, embedding_rows = self.gradients(
                input_ids, ragged.lengths_to_bounds(lengths), labels[batch]
            )
            optimizer.step(gradients, embeddings=embedding_rows)

    def gradients(
        self, token_ids: np.ndarray, offsets: np.ndarray, labels: np.ndarray
    ) -> tuple[float, dict, np.ndarray]:
        """Return the mean loss, its gradients, and the row ids of the sparse embedding gradient."""
        token_ids, offsets = _pad_texts(token_ids, offsets)
        vectors = self._embed(token_ids)
        feature_maps = self._convolve(vectors)
        maps_by_doc = np.split(feature_maps, offsets[1:-1], axis=1)
        max_positions = (
            np.array([maps.argmax(axis=1) for maps in maps_by_doc]) + offsets[:-1, None]
        )
        activations, logits = self._judge(
            feature_maps[np.arange(len(feature_maps)), max_positions]
        )

        losses, d_logits = _noise_robust_loss(logits, labels)
        d_logits /= len(labels)
        d_pooled = np.outer(d_logits, self.weights["output"]) * (activations > 0)
        gradients = {
            "filter_bias": d_pooled.sum(axis=0),
            "output": d_logits @ activations,
            "bias": d_logits.sum(keepdims=True),
        }
        input_positions, d_vectors = [], []
        by_width = (
            np.split(array, len(FILTER_WIDTHS), axis=1)
            for array in (max_positions, d_pooled)
        )
        for width, window_starts, d_max in zip(FILTER_WIDTHS, *by_width):
            name = f"width_{width}"
            positions = window_starts[..., None] + np.arange(width)
            gradients[name] = np.einsum("tf,tfwd->fwd", d_max, vectors[positions])
            input_positions.append(positions.ravel())
            d_windows = d_max[..., None, None] * self.weights[name]
            d_vectors.append(d_windows.reshape(-1, _EMBEDDING_DIM))
        embedding_rows, inverse = np.unique(
            token_ids[:, np.concatenate(input_positions)], return_inverse=True
        )
        d_embeddings = np.zeros((len(embedding_rows), _EMBEDDING_DIM))
        np.add.at(
            d_embeddings, inverse.reshape(len(token_ids), -1), np.concatenate(d_vectors)
        )
        gradients["embeddings"] = d_embeddings[embedding_rows > 0]
        return losses.mean(), gradients, embedding_rows[embedding_rows > 0]

    def _start_embeddings(
        self, doc_buckets: list[np.ndarray], labels: np.ndarray
    ) -> None:
        """Initialize one dimension of each embedding with its significance-weighted log odds ratio.

        Max pooling only backpropagates to words that already have the highest activation. With
        random initialization, the model would overfit to irrelevant words in a small sample before
        finding the toxic ones. Each filter is initialized on its own dimension, so several toxic
        words outweigh a single one. Dimension 0 is reserved for words that indicate non-toxic text.
        """
        unique_buckets = [
            np.unique(buckets, return_counts=True)[0] for buckets in doc_buckets
        ]
        vocab, inverse, doc_freq = np.unique(
            np.concatenate(unique_buckets), False, True, True
        )
        toxic_freq = np.bincount(
            inverse, np.repeat(labels, [len(buckets) for buckets in unique_buckets])
        )
        prior = (toxic_freq.sum() + 1) / (doc_freq.sum() + 2)
        log_odds_ratio = np.log(
            (toxic_freq + prior)
            / (doc_freq - toxic_freq + 1 - prior)
            * (1 - prior)
            / prior
        )
        z_score = (toxic_freq - doc_freq * prior) / np.sqrt(
            (doc_freq + 2) * prior * (1 - prior)
        )
        init_values = np.abs(log_odds_ratio) * np.clip(np.abs(z_score) / 2 - 1.5, 0, 1)
        dims = np.where(log_odds_ratio > 0, 1 + vocab % (_EMBEDDING_DIM - 1), 0)

        self._used = vocab[doc_freq > 2]
        embeddings = np.zeros((len(self._used) + 1, _EMBEDDING_DIM), np.float32)
        embeddings[np.arange(1, len(embeddings)), dims[doc_freq > 2]] = init_values[
            doc_freq > 2
        ]
        self.weights["embeddings"] = embeddings
        for width in FILTER_WIDTHS:
            taps = np.eye(FILTERS_PER_WIDTH, _EMBEDDING_DIM)[:, None] / width
            self.weights[f"width_{width}"] += taps
        self.weights["output"][::FILTERS_PER_WIDTH] *= -1

    def _rows_of(self, buckets: np.ndarray) -> np.ndarray:
        bucket_to_row = np.zeros(HASH_BUCKETS, np.int32)
        bucket_to_row[self._used] = np.arange(1, len(self._used) + 1)
        return bucket_to_row.take(buckets)

    def _embed(self, token_ids: np.ndarray) -> np.ndarray:
        word_vectors, stem_vectors = self.weights["embeddings"].take(token_ids, axis=0)
        return word_vectors + stem_vectors

    def _convolve(self, vectors: np.ndarray) -> np.ndarray:
        """Return each filter's output for the window starting at each position."""
        num_windows = len(vectors) - _PADDING_WORDS
        feature_maps = np.zeros(
            (len(FILTER_WIDTHS), FILTERS_PER_WIDTH, num_windows), vectors.dtype
        )
        for maps, width in zip(feature_maps, FILTER_WIDTHS):
            for tap in range(width):
                maps += (
                    self.weights[f"width_{width}"][:, tap]
                    @ vectors[tap : tap + num_windows].T
                )
        return feature_maps.reshape(-1, num_windows)

    def _judge(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        activations = np.maximum(pooled + self.weights["filter_bias"], 0)
        return activations, activations @ self.weights["output"] + self.weights["bias"]


def _noise_robust_loss(
    logits: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the log loss and its gradient, assuming some toxic labels are noise.

    Standard log loss would push the model to treat harmless words in mislabelled texts as toxic.
    """
    toxic_log_weight = np.logaddexp(logits, np.log(_LABEL_NOISE))
    losses = np.logaddexp(0, logits) - labels * toxic_log_weight
    return losses, sigmoid(logits) - labels * np.exp(logits - toxic_log_weight)


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash buckets of words (row 0) and stems (row 1), and each text's word offsets."""
    words = split_words(pc.utf8_lower(texts), _SEPARATORS)
    stems = words._replace(ends=np.minimum(words.ends, words.starts + _STEM_BYTES))
    hashes = np.stack([words.hashes(), ~stems.hashes()])
    return (hashes & HASH_BUCKETS - 1).astype(np.int32), words.bounds


def _pad_texts(
    token_ids: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Add padding before each text and after the last, so that no window spans two texts."""
    padded_offsets = offsets + _PADDING_WORDS * np.arange(len(offsets))
    padded = np.zeros(
        (len(token_ids), padded_offsets[-1] + _PADDING_WORDS), token_ids.dtype
    )
    padded[
        :, ragged.concat_ranges(padded_offsets[:-1] + _PADDING_WORDS, np.diff(offsets))
    ] = token_ids
    return padded, padded_offsets
