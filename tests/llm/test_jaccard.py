"""Tests for the Jaccard join and its R-tree against a brute-force all-pairs comparison."""

from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pytest

from starhouse.llm.count_tree import CountTree
from starhouse.llm.jaccard import JaccardJoin
from starhouse.sources.scratch import materialize
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    by_id,
    documents,
    generate_words,
    add_conflicting_columns,
    words_of,
)
from tests.support import NO_BROADCAST, get_physical_plan, session_conf


def brute_force_clusters(rows, shingle_size, threshold_pct):
    shingles = []
    for _, text in rows:
        words = words_of(text and text.encode().lower().decode())
        starts = range(max(len(words) - shingle_size + 1, 1) if words else 0)
        shingles.append(
            {tuple(words[start : start + shingle_size]) for start in starts}
        )
    component, degrees = {doc_id: doc_id for doc_id, _ in rows}, Counter()
    for a, b in combinations(
        [i for i, row in enumerate(rows) if row[0] is not None], 2
    ):
        if shingles[a] and 100 * len(shingles[a] & shingles[b]) >= threshold_pct * len(
            shingles[a] | shingles[b]
        ):
            degrees.update([a, b])
            low, high = sorted([component[rows[a][0]], component[rows[b][0]]])
            component = {
                node: low if root == high else root for node, root in component.items()
            }
    return [
        (row[0], len(shingles[i]), component[row[0]], degrees[i])
        for i, row in enumerate(rows)
    ]


@pytest.fixture(scope="module")
def rows():
    """Return near-duplicate chains and clusters around the threshold, exact duplicates and edge cases."""
    rng = Random(3)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "One",
        "a b c",
        "A  b\nC",
        "a b c d",
        "É",
        "é",
    ]
    small_clusters = [(rng.randint(1, 4), False) for _ in range(25)]
    for size, is_chain in [(70, False), (25, True), *small_clusters]:
        base = generate_words(rng, rng.randint(50, 140))
        for _ in range(size):
            words = base if is_chain else base.copy()
            for _ in range(rng.randint(0, 3)):
                pos = rng.randrange(len(words))
                words[pos : pos + rng.randint(0, 2)] = generate_words(
                    rng, rng.randint(0, 2)
                )
            texts.append(" ".join([*words, "a line that every document ends with"]))
    long_doc_words = generate_words(rng, 8000)
    texts += [
        " ".join(long_doc_words),
        " ".join(long_doc_words[900:]),
        *[texts[-1]] * 40,
    ]
    rng.shuffle(texts)
    rows_with_ids = list(enumerate(texts, -5))
    return [
        *rows_with_ids,
        *rows_with_ids[:3],
        (None, texts[0]),
        (rows_with_ids[4][0], texts[9]),
    ]


@pytest.mark.parametrize(
    "join",
    [
        JaccardJoin(),
        JaccardJoin(width=2, percent=93, groups=16, tile_sets=12, shard_bytes=20_000),
    ],
    ids=["default", "many tiles"],
)
def test_components_and_link_counts_match_brute_force(spark, rows, join):
    result = join.components(
        add_conflicting_columns(documents(spark, rows), "digest", "component_id")
    )
    expected = brute_force_clusters(rows, join.width, join.percent)
    assert Counter(map(tuple, result.collect())) == Counter(expected)


def test_keeps_one_document_per_cluster_with_oversized_cells(spark, rows):
    docs = add_conflicting_columns(documents(spark, rows), "root", "node")
    deduplicated = JaccardJoin(tile_sets=8).keep_first(docs)
    roots = {root for _, _, root, _ in brute_force_clusters(rows, 5, 80)}
    expected = {row for row in rows if row[0] in roots}
    assert deduplicated.columns == docs.columns
    assert Counter((row.doc_id, row.text) for row in deduplicated.collect()) == Counter(
        expected
    )


def test_keep_first_avoids_shuffle_with_unique_ids_and_few_duplicates(spark):
    docs = materialize(
        documents(spark, [(1, "a b"), (2, "A b"), (3, None), (None, "a b")]), "docs"
    )
    deduplicated = JaccardJoin().keep_first(docs)
    assert "Exchange hashpartitioning" not in get_physical_plan(deduplicated)
    assert Counter(row.doc_id for row in deduplicated.collect()) == Counter(
        [1, 3, None]
    )


def test_skewed_null_id_rows_are_salted_and_retained(spark):
    docs = spark.range(40_000).selectExpr(
        "if(id < 2, id, NULL) AS doc_id", "hex(id div 2) AS text"
    )
    with session_conf(spark, NO_BROADCAST):
        deduplicated = JaccardJoin().keep_first(docs)
        assert "_salt" in get_physical_plan(deduplicated)
        assert dict(deduplicated.groupBy("doc_id").count().collect()) == {
            0: 1,
            None: 19_999,
        }


def test_similarity_threshold_is_inclusive(spark):
    words = [f"w{i}" for i in range(40)]
    texts = [words[:14], words[:12], words[20:34], words[20:31]]
    result = by_id(
        JaccardJoin().components(documents(spark, enumerate(map(" ".join, texts))))
    )
    assert [result[doc_id].component_id for doc_id in range(4)] == [0, 0, 2, 3]


def test_empty_input_returns_no_rows(spark):
    assert JaccardJoin().components(documents(spark, [])).collect() == []


def test_count_tree_returns_exactly_the_pairs_meeting_the_bound():
    points = np.random.default_rng(0).poisson(2, (700, 6)) + [1, 0, 0, 0, 0, 0]
    overlap = np.minimum(points[:50, None], points).sum(axis=2)
    union = np.maximum(points[:50, None], points).sum(axis=2)
    candidates = CountTree(points).candidates(points[:50], 80)
    assert sorted(zip(*candidates)) == list(
        zip(*np.nonzero(100 * overlap >= 80 * union))
    )
    assert len(CountTree(points[:0]).candidates(points, 80)[0]) == 0
