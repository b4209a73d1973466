"""Tests for word splitting, fingerprinting, chunking and corpus-wide key counts."""

from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext

from starhouse.llm import ragged
from starhouse.llm.chunks import PADDING, split_into_chunks
from starhouse.llm.shards import Occurrences, ShardedCorpus
from starhouse.llm.words import rolling_hashes, split_words
from tests.llm.corpora import documents, words_of
from tests.support import NO_BROADCAST, session_conf, values

TEXTS_STRATEGY = st.lists(st.text("ab\x00é漢 \n\t\x0b ", max_size=40), max_size=8)


@given(TEXTS_STRATEGY)
@settings(deadline=None)
def test_split_words_respects_text_boundaries(texts):
    words = split_words(pa.array(["sliced off", *texts])[1:])
    assert words.counts.tolist() == [len(words_of(text)) for text in texts]
    assert words.strings().to_pylist() == [
        word for text in texts for word in words_of(text)
    ]


@given(TEXTS_STRATEGY, st.integers(1, 3))
@settings(deadline=None)
def test_fingerprints_are_equal_iff_windows_are_equal(texts, width):
    words = split_words(pa.array([*texts, *texts, "a" * 30 + " " + "a" * 29 + "b"]))
    word_strings, (starts, _) = words.strings().to_pylist(), words.windows(width)
    windows = [tuple(word_strings[start : start + width]) for start in starts]
    fingerprints = rolling_hashes(words.hashes(), starts, width).tolist()
    assert (
        len(set(windows))
        == len(set(fingerprints))
        == len(set(zip(windows, fingerprints)))
    )


@given(st.lists(st.integers(0, 50), min_size=1, max_size=5))
@settings(deadline=None)
def test_chunks_cover_every_byte_and_overlap(sizes):
    data = np.arange(sum(sizes), dtype=np.uint8)
    bounds = ragged.lengths_to_bounds(np.array(sizes))
    chunks = split_into_chunks(data, bounds, length=8, overlap=3)
    for row in range(len(sizes)):
        row_slice = slice(chunks.bounds[row], chunks.bounds[row + 1])
        assert set(chunks.symbols[row_slice].ravel()) - {PADDING} == set(
            range(*bounds[row : row + 2])
        )
        assert (np.diff(chunks.offsets[row_slice]) <= 5).all()


@pytest.mark.parametrize("fan_out", [3, 100])
def test_shards_receive_duplicate_key_totals_despite_task_failures(spark, fan_out):
    rng = Random(1)
    keys_by_doc = {
        doc_id: [7, *rng.sample(range(-300, 300), 9)] for doc_id in range(-20, 40)
    }
    rows = [
        (doc_id, " ".join(map(str, doc_keys)))
        for doc_id, doc_keys in keys_by_doc.items()
    ]

    def parse_keys(shard):
        return split_words(shard.texts).strings().cast(pa.int64()).to_numpy()

    def extract_occurrences(shard):
        if shard.number % 3 == 0 and TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")
        keys = parse_keys(shard)
        return Occurrences(
            keys, keys % shard.total, np.repeat(shard.doc_ids.to_numpy(), 10)
        )

    def lookup_totals(shard, totals):
        indices = ragged.index_in(parse_keys(shard), totals.keys)
        return pa.table(
            [column[indices[indices >= 0]] for column in totals[:3]],
            ["key", "n", "least"],
        )

    corpus = ShardedCorpus(documents(spark, rows), shard_bytes=250, fan_out=fan_out)
    result = corpus.apply(
        lookup_totals,
        "key BIGINT, n BIGINT, least BIGINT",
        corpus.tally(extract_occurrences),
    )
    counts = Counter(key for doc_keys in keys_by_doc.values() for key in doc_keys)
    min_doc_ids = {
        key: doc_id
        for doc_id, doc_keys in reversed(keys_by_doc.items())
        for key in doc_keys
    }
    expected = {(key, n, min_doc_ids[key]): n for key, n in counts.items() if n > 1}
    assert Counter(map(tuple, result.collect())) == expected


def test_heavily_duplicated_row_does_not_skew_shards(spark):
    docs = spark.range(90_000).selectExpr(
        "if(id % 3 = 0, NULL, id) AS doc_id", "'same' AS text"
    )
    with session_conf(spark, NO_BROADCAST):
        corpus = ShardedCorpus(docs, shard_bytes=60_000)
    shard_sizes = corpus.apply(
        lambda shard: pa.table({"n": [len(shard.texts)]}), "n BIGINT"
    )
    counts = values(shard_sizes, "n", "n")
    assert sum(counts) == 90_000 and max(counts) < 6000
