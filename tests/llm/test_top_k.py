"""Tests for the dual-tree top-k search against brute-force scoring of all pairs."""

import math
from itertools import combinations
from random import Random

import numpy as np

from starhouse.llm.cover_tree import DualTreeSearch, build_tree
from starhouse.llm.top_k import quantize, top_inner_products
from tests.llm.corpora import add_conflicting_columns
from tests.support import create_df

VECTOR_SCHEMA = "vec_id BIGINT, vector ARRAY<BIGINT>"


def brute_force_top_k(queries, data, k):
    results = []
    for query_id, query in queries:
        scores = [
            (-sum(a * b for a, b in zip(query, v)), i) for i, v in data if i != query_id
        ]
        top_k = enumerate(sorted(scores)[:k], 1)
        results += [(query_id, rank, vec_id, -score) for rank, (score, vec_id) in top_k]
    return sorted(results)


def make_clustered_vectors(count, seed):
    centroids = np.random.default_rng(0).integers(-1000, 1000, (30, 4))
    rng = np.random.default_rng(seed)
    return centroids[rng.integers(30, size=count)] + rng.integers(-9, 9, (count, 4))


def test_matches_brute_force_with_multiple_blocks_ties_and_edge_cases(spark):
    rng = Random(8)
    data = [(i, [rng.randint(-3, 3) for _ in range(5)]) for i in range(-40, 400)]
    data += [(i, [2, 2, 2, 2, 2]) for i in range(400, 620)]
    data += [
        (700, []),
        (710, [1]),
        (720, [0] * 5),
        (730, [1] * 9),
        (741, [2**55 + 1] * 5),
        data[1],
    ]
    rows_with_nulls = [(None, [9] * 5), (800, None), (810, [1, None, 1, 1, 1])]
    df = add_conflicting_columns(
        create_df(spark, VECTOR_SCHEMA, data + rows_with_nulls),
        "score",
        "rank",
        "block",
    )
    result = top_inner_products(df.where("vec_id % 10 = 0"), df, k=7, block_rows=60)
    queries = [row for row in data if row[0] % 10 == 0]
    assert sorted(map(tuple, result.collect())) == brute_force_top_k(queries, data, 7)


def test_handles_fewer_than_k_candidates_and_empty_input(spark):
    df = create_df(spark, VECTOR_SCHEMA, [(1, [1, 2]), (2, [-3, 1])])
    result = top_inner_products(df, df, k=20).collect()
    assert sorted(map(tuple, result)) == [(1, 1, 2, -1), (2, 1, 1, -1)]
    assert top_inner_products(df, df.limit(0), k=20).collect() == []
    assert top_inner_products(df.limit(0), df.limit(0), k=20).collect() == []


def test_quantize_floors_values_and_returns_null_for_non_finite_vectors(spark):
    vectors = [
        [0.5, -0.01, 0.0],
        [math.nan],
        [math.inf],
        [-math.inf],
        [0.1, None],
        None,
    ]
    df = create_df(spark, "v ARRAY<FLOAT>", [(vector,) for vector in vectors])
    quantized = df.select(quantize("v", 64)).collect()
    assert [row[0] for row in quantized] == [[32, -1, 0], *[None] * 5]


def test_cover_tree_satisfies_nesting_covering_and_separation_invariants():
    tree = build_tree(np.arange(2000), make_clustered_vectors(2000, 1))
    for node in np.flatnonzero(np.diff(tree.first_child)):
        children = tree.children(np.array([node]))
        assert tree.members(children).tolist() == list(
            range(tree.start[node], tree.end[node])
        )
        members = tree.points[tree.members(children)]
        distances = [math.dist(point, members[0]) for point in members]
        min_separation = min(
            math.dist(*pair)
            for pair in combinations(tree.points[tree.start[children]], 2)
        )
        assert (
            math.isclose(max(distances), tree.radius[node])
            and tree.radius[children].max() < min_separation
        )


def test_search_prunes_most_pairs_and_stays_exact_on_clustered_data():
    queries = make_clustered_vectors(3000, 2)
    data = make_clustered_vectors(12_000, 3)
    trees = build_tree(-1 - np.arange(3000), queries), build_tree(
        np.arange(12_000), data
    )
    search = DualTreeSearch(*trees, k=3)
    query_ids, vec_ids, _ = search.run()
    expected = np.argsort(
        -(queries[-1 - query_ids[::30]] @ data.T), axis=1, kind="stable"
    )[:, :3]
    assert (vec_ids.reshape(-1, 3)[::10] == expected).all()
    assert search.pairs_scored < 0.3 * len(queries) * len(data)
