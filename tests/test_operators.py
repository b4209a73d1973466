"""Test generic operators against Python reference implementations and under data skew."""

import random
from collections import Counter
from itertools import combinations, product

import pytest
from pyspark.sql import functions as F

from starhouse.operators.components import connected_components
from starhouse.operators.joins import detect_hot_keys, skew_join
from starhouse.operators.merge import apply_changes, label_changes, upsert
from starhouse.operators.numbering import number_rows, top_per_group
from starhouse.operators.rules import KeepFirst, apply_rules
from starhouse.operators.sampling import sample_per_group
from starhouse.operators.similarity import pairs_within_one_edit
from tests.support import (
    NO_BROADCAST,
    to_multiset,
    create_df,
    get_physical_plan,
    session_conf,
    values,
)

FIXED_SHUFFLES = NO_BROADCAST | {"spark.sql.adaptive.enabled": "false"}


def make_skewed_df(spark):
    """Return 300,000 rows, a third with key 0 and a third with a null key."""
    key_expr = "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN NULL ELSE id END AS key"
    return spark.range(300_000, numPartitions=64).selectExpr("id AS row_no", key_expr)


def largest_partition_share(df):
    sizes = values(df.groupBy(F.spark_partition_id()).count(), "count", "count")
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(spark, how):
    df = make_skewed_df(spark)
    lookup_df = spark.range(0, 300_000, 2).selectExpr(
        "nullif(id, 2) AS key", "id * 10 AS value"
    )
    with session_conf(spark, NO_BROADCAST):
        salted_df = skew_join(df, lookup_df, "key", how)
        assert "_salt" in get_physical_plan(salted_df)
        assert to_multiset(salted_df) == to_multiset(df.join(lookup_df, "key", how))


@pytest.mark.parametrize("columns", [["row_no", "key"], ["key"]])
def test_skew_join_distributes_hot_keys_and_duplicate_rows(spark, columns):
    df = make_skewed_df(spark).select(columns)
    lookup_df = spark.range(1000).toDF("key")
    with session_conf(spark, FIXED_SHUFFLES):
        assert largest_partition_share(df.join(lookup_df, "key", "left")) > 0.33
        assert largest_partition_share(skew_join(df, lookup_df, "key")) < 0.22


def test_detect_hot_keys_finds_every_key_that_would_skew_a_partition(spark):
    df = spark.range(12_000_000).selectExpr("id % 300 AS crowded", "id AS unique")
    with session_conf(spark, NO_BROADCAST | {"spark.sql.shuffle.partitions": "400"}):
        assert [
            len(hot_keys) for hot_keys in detect_hot_keys(df, ["crowded"], ["unique"])
        ] == [300, 0]
    with session_conf(spark, NO_BROADCAST):
        assert detect_hot_keys(df, ["crowded"]) == [[]]


def test_skew_join_broadcasts_small_table_without_salting(spark):
    plan = get_physical_plan(
        skew_join(make_skewed_df(spark), spark.range(10).toDF("key"), "key")
    )
    assert "BroadcastHashJoin" in plan and "_salt" not in plan


def test_keep_first_avoids_partition_skew_with_hot_key(spark):
    with session_conf(spark, FIXED_SHUFFLES):
        labelled_df = apply_rules(make_skewed_df(spark), [KeepFirst("repeat", ["key"])])
        assert largest_partition_share(labelled_df) < 0.14
        valid_df = labelled_df.where("reason IS NULL AND (key = 0 OR key IS NULL)")
        assert values(valid_df, "row_no") == [0, 1]


def test_row_numbers_are_consecutive_across_sparse_positions_and_sort_keys(spark):
    rng = random.Random(1)
    positions = {
        rng.randrange(-(2**bits), 2**bits)
        for bits in (4, 18, 42, 63)
        for _ in range(100)
    }
    rows = sorted(
        (rng.choice("xy"), rng.choice("ab"), position) for position in positions
    )
    df = create_df(
        spark, "grp string, section string, position long", rows
    ).repartition(5)

    numbered_df = number_rows(df, "n", ["section", "position"], by=["grp"])
    group_sizes = Counter(group for group, _, _ in rows)
    expected = [*range(1, group_sizes["x"] + 1), *range(1, group_sizes["y"] + 1)]
    assert sorted(to_multiset(numbered_df)) == [
        (*row, n) for row, n in zip(rows, expected, strict=True)
    ]
    global_row_numbers = values(number_rows(df, "n", ["position"]), "n", "position")
    assert global_row_numbers == list(range(1, len(rows) + 1))


def test_top_per_group_applies_partial_limit_before_shuffle(spark):
    top_df = top_per_group(
        make_skewed_df(spark).where("key = 0"), "n", ["key"], [F.desc("row_no")], 2
    )
    assert "row_number(), 2, Partial" in get_physical_plan(top_df)
    assert values(top_df, "row_no", "n") == [299_997, 299_994]


def test_top_per_group_ranks_in_two_stages_for_large_n(spark):
    top_df = top_per_group(
        make_skewed_df(spark).where("key = 0"), "n", ["key"], ["row_no"], 1500
    )
    assert get_physical_plan(top_df).count("Window [") == 2
    assert values(top_df, "row_no", "n") == list(range(0, 4500, 3))


def test_upsert_replaces_target_rows_matching_any_key(spark):
    target_df = create_df(
        spark, "id string, email string", [("A", "x"), ("B", "y"), (None, "z")]
    )
    source_df = create_df(spark, target_df.schema, [("A", "y"), (None, "w")])
    assert set(to_multiset(upsert(target_df, source_df, ["id", "email"]))) == {
        ("A", "y", "updated"),
        (None, "z", "kept"),
        (None, "w", "inserted"),
    }


def test_upsert_prunes_origin_join_when_column_is_dropped(spark):
    merged_df = upsert(spark.range(10), spark.range(5, 15), ["id"])
    assert "LeftOuter" in get_physical_plan(merged_df)
    assert "LeftOuter" not in get_physical_plan(merged_df.drop("origin"))


def test_apply_changes_matches_sequential_upserts(spark):
    rng = random.Random(2)
    target_rows = [(i, i + 5, None) for i in range(60)]
    changes = [(rng.randrange(50), rng.randrange(50), row_no) for row_no in range(60)]
    expected = target_rows
    for change in changes:
        expected = [
            row for row in expected if row[0] != change[0] and row[1] != change[1]
        ]
        expected.append(change)
    dfs = (
        create_df(spark, "id int, email int, row_no long", rows)
        for rows in (target_rows, changes)
    )
    assert to_multiset(apply_changes(*dfs, ["id", "email"])) == Counter(expected)


def test_label_changes_treats_null_values_as_equal_and_null_keys_as_added(spark):
    before_df = create_df(spark, "id int, v int", [(1, None), (2, None), (None, 3)])
    after_df = create_df(
        spark, before_df.schema, [(1, None), (2, 2), (None, 3), (4, None)]
    )
    changes = values(label_changes(before_df, after_df, "id"), "change", "id")
    assert changes == ["added", "same", "changed", "added"]


def test_connected_components_match_label_propagation(spark):
    rng = random.Random(3)
    path_nodes = rng.sample(range(1000, 1200), 200)
    edges = [(n, n + 1) for n in range(150)] + list(
        zip(path_nodes, path_nodes[1:], strict=False)
    )
    edges += [
        (rng.randrange(2000, 2300), rng.randrange(2000, 2300)) for _ in range(200)
    ]
    edges += [(3999, n) for n in range(3000, 3100)] + [(5000, 5000), (0, 1), (1, 0)]
    roots = {node: node for edge in edges for node in edge}
    while any(roots[a] != roots[b] for a, b in edges):
        for a, b in edges:
            roots[a] = roots[b] = min(roots[a], roots[b])
    components = connected_components(create_df(spark, "a int, b int", edges))
    assert to_multiset(components) == Counter(
        (node, root) for node, root in roots.items() if node != root
    )


def test_pairs_within_one_edit_matches_brute_force(spark):
    def levenshtein(a, b):
        row = list(range(len(b) + 1))
        for i, char_a in enumerate(a, start=1):
            prev_row, row = row, [i]
            for j, char_b in enumerate(b, start=1):
                row.append(
                    min(
                        prev_row[j] + 1,
                        row[-1] + 1,
                        prev_row[j - 1] + (char_a != char_b),
                    )
                )
        return row[-1]

    rng = random.Random(4)
    texts = [
        "".join(chars)
        for length in range(6)
        for chars in product("ab\N{GRINNING FACE}", repeat=length)
    ]
    sampled_texts = texts[:13] + rng.choices(texts, k=250)
    rows = [(key, rng.choice("xxy"), text) for key, text in enumerate(sampled_texts)]
    expected = [
        (a[0], b[0], a[1], levenshtein(a[2], b[2]))
        for a, b in combinations(rows, 2)
        if a[1] == b[1] and levenshtein(a[2], b[2]) <= 1
    ]
    df = create_df(spark, "id int, grp string, name string", rows)
    assert to_multiset(pairs_within_one_edit(df, "id", "name", ["grp"])) == Counter(
        expected
    )


def test_pairs_of_identical_names_are_distributed_across_partitions(spark):
    df = spark.range(5000).withColumn("name", F.lit("guest"))
    partition_counts = (
        pairs_within_one_edit(df, "id", "name", [])
        .groupBy(F.spark_partition_id())
        .count()
    )
    pair_counts = values(partition_counts, "count", "count")
    assert sum(pair_counts) == 5000 * 4999 // 2 and max(pair_counts) < 0.4 * sum(
        pair_counts
    )


def test_pairs_within_one_edit_handles_very_long_strings(spark):
    text = "".join(random.Random(5).choices("abc", k=30_000))
    rows = [(1, text), (2, text[:-1] + "x"), (3, text[1:]), (4, f"y{text[1:-1]}y")]
    pairs = pairs_within_one_edit(
        create_df(spark, "id int, name string", rows), "id", "name", []
    )
    assert to_multiset(pairs) == {(1, 2, 1): 1, (1, 3, 1): 1}


def test_sample_keeps_small_groups_whole_and_draws_without_replacement(spark):
    rows = [("small", "a"), ("small", "a"), ("small", None)]
    rows += [("large", str(i // 2)) for i in range(40)]
    sample_df = sample_per_group(
        create_df(spark, "grp string, v string", rows), ["grp"], n=5, seed=1
    )
    assert to_multiset(sample_df.select("grp", "v")) <= Counter(rows)
    assert sorted(to_multiset(sample_df.drop("v")).elements()) == [
        *(("large", draw_no, 40) for draw_no in range(1, 6)),
        *(("small", draw_no, 3) for draw_no in range(1, 4)),
    ]


def test_sample_depends_on_seed_but_not_on_partitioning(spark):
    df = spark.range(1000).selectExpr("id % 2 AS grp", "id % 300 AS v")
    baseline = to_multiset(sample_per_group(df, ["grp"], 10, seed=1))
    assert (
        to_multiset(sample_per_group(df.repartition(7), ["grp"], 10, seed=1))
        == baseline
    )
    assert to_multiset(sample_per_group(df, ["grp"], 10, seed=2)) != baseline


def test_sample_is_uniform_over_rows_including_duplicates(spark):
    df = spark.range(40_000).selectExpr("id div 10 AS grp", "greatest(id % 10, 5) AS v")
    sample_counts = to_multiset(sample_per_group(df, ["grp"], n=3, seed=0).select("v"))
    assert sample_counts[(5,)] == pytest.approx(4000 * 3 * 0.6, rel=0.03)
    assert [sample_counts[(v,)] for v in range(6, 10)] == pytest.approx(
        [4000 * 3 * 0.1] * 4, rel=0.1
    )
