"""Tests for source mixing: target sizes, upsampling and Pareto sampling."""

from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F

from starhouse.llm.mixing import cycling_weights, fixed_weights, mix_sources, plan_mix
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    add_conflicting_columns,
    words_of,
)
from tests.support import NO_BROADCAST, get_physical_plan, session_conf


def compute_redistributed_targets(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: i % 3 + 1 for i, source in enumerate(sorted_sources)}
    capped = {}
    while True:
        scale = (sum(sizes.values()) - sum(capped.values())) / sum(weights.values())
        over_cap = [
            source
            for source, weight in weights.items()
            if scale * weight > 3 * sizes[source]
        ]
        if not over_cap:
            return capped | {
                source: scale * weight for source, weight in weights.items()
            }
        for source in over_cap:
            capped[source] = 3 * sizes[source]
            del weights[source]


@pytest.fixture(scope="module")
def rows():
    rng = Random(4)
    counts = {"hot": 1500, "Z": 400, "a": 12, "é": 300, "": 70, None: 250}
    sources = [source for source, count in counts.items() for _ in range(count)]
    texts = [
        " ".join(generate_words(rng, int(rng.lognormvariate(3, 1)))) for _ in sources
    ]
    rows = [(doc_id, text, None, sources[doc_id]) for doc_id, text in enumerate(texts)]
    return [
        *rows,
        rows[0],
        (-1, "", None, "wordless"),
        *((None, t, None, "Z") for t in EDGE_CASE_TEXTS),
    ]


def test_plan_mix_approximates_capped_targets_and_is_deterministic(spark, rows):
    docs = add_conflicting_columns(documents(spark, rows), "size", "stratum", "weight")
    plan = plan_mix(docs, cycling_weights(1, 2, 3))
    plan_rows = plan.collect()
    sizes = Counter()
    sampled_sizes = Counter()
    for row in plan_rows:
        assert (row.size, row.stratum, row["_salt"]) == (
            len(words_of(row.text)),
            "extra",
            "extra",
        )
        sizes[row.source] += row.size
        sampled_sizes[row.source] += row.taken
    targets = compute_redistributed_targets(sizes)
    assert len(plan_rows) == len(rows) and targets["a"] == 3 * sizes["a"]
    assert sampled_sizes == pytest.approx(targets, rel=0.01)
    for row in plan_rows:
        assert row.source_size == sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])
        assert abs(row.copies - row.target / max(row.source_size, 1)) < 1
    assert "Python" not in get_physical_plan(plan)

    with session_conf(spark, NO_BROADCAST):
        repartitioned_plan = plan_mix(docs.repartition(5), cycling_weights(1, 2, 3))
        assert Counter(repartitioned_plan.collect()) == Counter(plan_rows)


def test_sample_has_fixed_size_and_respects_inclusion_probabilities(spark):
    docs = documents(
        spark, [(doc_id, "four words each time", None, "s") for doc_id in range(4000)]
    )
    samples = []
    for seed in (1, 2):
        plan = plan_mix(
            docs, F.lit(1), volume=1.4, preference=F.col("doc_id") % 2, seed=seed
        )
        samples.append({row.doc_id for row in plan.where("copies = 2").collect()})
        n_preferred = sum(doc_id % 2 for doc_id in samples[-1])
        assert len(samples[-1]) == 1600
        assert n_preferred / 2000 == pytest.approx(0.6, abs=0.03)
    assert samples[0] != samples[1]


def test_mix_sources_upsamples_rows_and_excludes_unweighted_sources(spark):
    docs = documents(
        spark, [(1, "a b", None, "books"), (2, "c d e f g h i j", None, "spam")]
    )
    mix = mix_sources(docs, fixed_weights({"books": 1.0}))
    assert sorted((row.doc_id, row.copy_no) for row in mix.collect()) == [
        (1, 1),
        (1, 2),
        (1, 3),
    ]


def test_empty_input_returns_no_rows(spark):
    assert mix_sources(documents(spark, []), cycling_weights(1, 2)).collect() == []
