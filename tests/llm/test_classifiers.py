"""Tests for the quality and toxicity classifiers, training samples and per-language thresholds."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest

from starhouse.llm import quality, toxicity
from starhouse.llm.training import bounded_sample, labelled_sample
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    by_id,
    documents,
    prose,
    add_conflicting_columns,
)
from tests.llm.gradients import assert_gradients
from tests.support import create_df

LABELS_SCHEMA = "doc_id BIGINT, label INT"
# Synthetic placeholders for toxic words.
INSULTS = ["zorgle", "blixnat", "grumbo", "snerk"]


def corrupt_text(rng, text):
    """Return a low-quality version of the text, with symbols between words and possibly uppercased."""
    return rng.choice(["!! ".join(text.upper().split()), " ### ".join(text.split())])


def insert_insults(rng, text):
    words = text.split()
    for insult in rng.sample(INSULTS, 2):
        words.insert(rng.randrange(len(words)), insult)
    return " ".join(words)


def corpus(spark, transformed_label, transform):
    """Build 400 documents, transforming every third one. Only the first 300 get training labels."""
    rng = Random(9)
    texts = [prose(rng, rng.randint(20, 150)) for _ in range(400)]
    texts = [
        transform(rng, text) if i % 3 == 0 else text for i, text in enumerate(texts)
    ]
    y_true = [
        transformed_label if i % 3 == 0 else 1 - transformed_label for i in range(400)
    ]
    return (
        documents(spark, enumerate(texts)),
        create_df(spark, LABELS_SCHEMA, enumerate(y_true[:300])),
        y_true,
    )


def assert_scores_edge_cases(spark, score_fn, network):
    rows = [*enumerate(EDGE_CASE_TEXTS), (3, "one"), (None, "one")]
    scored = score_fn(
        add_conflicting_columns(documents(spark, rows), "score"), network
    ).collect()
    assert len(scored) == len(rows) and all(0 <= row.score <= 1 for row in scored)
    for text in ("one", ""):
        assert np.ptp([row.score for row in scored if (row.text or "") == text]) < 1e-5
    assert score_fn(documents(spark, []), network).collect() == []


def test_quality_classifier_generalizes_and_scores_full_text(spark):
    docs, labels, y_true = corpus(spark, 0, corrupt_text)
    network = quality.train_quality(docs, labels, steps=150)
    scores = by_id(quality.score_quality(docs, network))
    assert [scores[doc_id].score >= 0.7 for doc_id in range(300, 400)] == y_true[300:]

    rng = Random(1)
    short_text = prose(rng, 2000)
    long_text = prose(rng, 200_000)
    mixed = pa.array(
        [
            short_text + corrupt_text(rng, long_text),
            corrupt_text(rng, short_text) + long_text,
        ]
    )
    assert (network.score(mixed) >= 0.7).tolist() == [False, True]
    assert_scores_edge_cases(spark, quality.score_quality, network)


def test_toxicity_classifier_generalizes_and_detects_insults_at_any_position(spark):
    docs, labels, y_true = corpus(spark, 1, insert_insults)
    network = toxicity.train_toxicity(docs, labels, steps=150)
    scores = by_id(toxicity.score_toxicity(docs, network))
    assert [scores[doc_id].score >= 0.5 for doc_id in range(300, 400)] == y_true[300:]

    long_text = prose(Random(1), 100_000)
    texts = pa.array(
        [long_text, f"{long_text} ZORGLE, snerk!", "", "grumbo blixnat", long_text[:99]]
    )
    assert (network.score(texts) >= 0.5).tolist() == [False, True, False, True, False]
    assert_scores_edge_cases(spark, toxicity.score_toxicity, network)


@pytest.mark.parametrize("train", [quality.train_quality, toxicity.train_toxicity])
def test_predicts_smoothed_prior_when_a_class_is_missing(spark, train):
    docs = documents(spark, [(1, "a"), (2, None)])
    for labels, prior in ([], 0.5), ([(1, 1), (2, None), (3, 0), (None, 0)], 0.75):
        network = train(docs, create_df(spark, LABELS_SCHEMA, labels))
        assert network.score(pa.array(["", "any text"])) == pytest.approx(prior)


def test_labelled_sample_respects_limits_and_is_independent_of_partitioning(spark):
    rows = [(i, f"{i:010d}") for i in range(200)]
    docs = documents(spark, [*rows, *rows, (200, "x" * 999)])
    labels = create_df(
        spark, LABELS_SCHEMA, [(i, int(i % 50 == 0)) for i in [*range(201), 0, 1]]
    )
    texts, y_true = labelled_sample(docs, labels, max_rows=40, max_bytes=1000)
    assert np.bincount(y_true).tolist() == [20, 4]
    assert labelled_sample(docs.repartition(7), labels, 40, 1000)[0] == texts
    assert np.bincount(labelled_sample(docs, labels, 40, 100)[1]).tolist() == [5, 4]


def test_bounded_sample_counts_duplicates_and_skips_oversized_texts(spark):
    df = create_df(
        spark, "text STRING, size INT", [("abcd", 1)] * 500 + [(None, 2), ("x" * 99, 3)]
    )
    assert bounded_sample(df, "text", 100, 30) == [("abcd", 1)] * 7
    assert bounded_sample(df, "text", 2, 30) == [("abcd", 1)] * 2
    assert bounded_sample(df, "text", 100, 3) == []


def test_calibrates_toxicity_threshold_per_language(spark):
    scores = {"en": (0.1, 0.9), "de": (0.055, 0.305), None: (0.705, 0.95)}
    rows = [
        (lang, pair[toxic], toxic)
        for lang, pair in scores.items()
        for toxic in [0, 1] * 20
    ]
    rows += [("rare", 0.2, 1), ("rare", 0.1, 0), ("rare", 0.5, 1)]
    rows_with_ids = [(doc_id, *row) for doc_id, row in enumerate(rows)]
    scored = create_df(
        spark, "doc_id BIGINT, lang STRING, score DOUBLE, label INT", rows_with_ids
    )
    thresholds = toxicity.calibrate_thresholds(scored, scored.select("doc_id", "label"))
    flagged = toxicity.flag_toxic(
        add_conflicting_columns(scored, "threshold"), thresholds
    ).collect()
    assert {r.lang: r.threshold for r in flagged} == {
        "en": 0.5,
        "de": 0.3,
        None: 0.71,
        "rare": 0.5,
    }
    assert [row.score for row in flagged if row.flagged != row.label] == [0.2]


def test_byte_conv_net_passes_gradient_check():
    network = quality.ByteConvNet(0)
    symbols = np.random.default_rng(1).integers(256, size=(6, 30), dtype=np.uint8)
    assert_gradients(
        network.weights, lambda: network.gradients(symbols, np.array([0, 1, 1]))
    )


def test_word_conv_net_passes_gradient_check():
    network = toxicity.WordConvNet(0)
    rng = np.random.default_rng(1)
    network.weights["embeddings"] = rng.standard_normal((9, 8))
    embedding_ids = rng.integers(9, size=(2, 20))
    bounds = np.array([0, 7, 7, 20])
    labels = np.array([1, 0, 0])

    def compute_dense_gradients():
        loss, gradients, active_ids = network.gradients(embedding_ids, bounds, labels)
        dense = np.zeros((9, 8))
        dense[active_ids] = gradients["embeddings"]
        return loss, gradients | {"embeddings": dense}

    assert_gradients(network.weights, compute_dense_gradients)
