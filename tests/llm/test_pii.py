"""Tests for PII pattern matching, tagging and masking. All addresses and numbers are synthetic."""

import re
from itertools import product
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starhouse.llm.pii import detection
from starhouse.llm.pii.network import BiLstmCrf
from starhouse.llm.pii.patterns import match_patterns
from starhouse.llm.pii.tagger import merge_window_paths
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    by_id,
    documents,
    prose,
    add_conflicting_columns,
)
from tests.llm.gradients import assert_gradients

FRAGMENTS = [
    "a",
    "@",
    ".",
    "-",
    " ",
    "+",
    "(",
    "0",
    "17",
    "256",
    "1.2.",
    "4242 4242",
    "x@y.z",
    "é",
]


def find_reference_spans(text):
    def passes_luhn(digits):
        return (
            sum(sum(divmod(d * (1 + i % 2), 10)) for i, d in enumerate(digits[::-1]))
            % 10
            == 0
        )

    rules = [
        (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda match, digits: True,
        ),
        (
            r"[0-9]+(\.[0-9]+){3}",
            lambda match, digits: max(map(int, match.split("."))) <= 255,
        ),
        (
            r"[0-9]([ -]?[0-9])+",
            lambda match, digits: 12 <= len(digits) <= 19 and passes_luhn(digits),
        ),
        (r"\+[0-9][ ().0-9-]+[0-9]", lambda match, digits: 9 <= len(digits) <= 15),
    ]
    return sorted(
        (match.start(), kind, match.end())
        for kind, (pattern, is_valid) in enumerate(rules)
        for match in re.finditer(pattern, text)
        if is_valid(match[0], [int(digit) for digit in re.findall("[0-9]", match[0])])
    )


@pytest.fixture(scope="module")
def tagger(spark):
    rng = Random(10)
    rows = [
        (i, f"{prose(rng, 60)} user{i}@mail.test {prose(rng, 60)}") for i in range(100)
    ]
    docs = documents(
        spark, [*rows, *enumerate(EDGE_CASE_TEXTS, 100), rows[0], (None, "no id")]
    )
    return detection.train_tagger(detection.label_by_patterns(docs))


@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join), max_size=4)
)
@settings(deadline=None, max_examples=300)
def test_patterns_match_reference_regexes(texts):
    assert match_patterns(pa.array(texts, pa.string())) == [
        find_reference_spans(text) for text in texts
    ]


def test_matches_long_alphanumeric_runs_in_linear_time():
    text = f"{'a' * 500_000} {'7' * 500_000} {'0' * 5000}1.2.3.4 b@c.d"
    assert [span.kind for span in match_patterns(pa.array([text]))[0]] == [1, 0]


def test_tagger_detects_alternative_formats_at_any_window_offset(spark, tagger):
    kind_by_value = {
        "kim [at] postbox [dot] com": "email",
        "(415) 555-0134": "phone",
        "10[.]2[.]33[.]4": "ip",
    }
    rng, rows, expected = Random(11), [], {}
    for doc_id in range(150):
        value = rng.choice(list(kind_by_value))
        prefix = f"漢字 {prose(rng, doc_id + 1)} "
        rows.append((doc_id, f"{prefix}{value} {prose(rng, 70)}"))
        expected[doc_id] = [
            (kind_by_value[value], len(prefix), len(prefix + value), False)
        ]
    result = by_id(detection.find_personal_data(documents(spark, rows), tagger))
    assert sum(
        result[doc_id].spans == spans for doc_id, spans in expected.items()
    ) >= 0.95 * len(expected)


def test_no_false_positives_on_clean_edge_case_and_long_texts(spark, tagger):
    numeric_text = "Version 2.0.1 of 2024-05-17 cost $1,299.00, up 12% (pp. 101-117)."
    numeric_text += " Quote order 1234567812345678."
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, numeric_text, prose(Random(12), 50_000)]),
        (3, "one"),
        (None, "x"),
    ]
    docs = add_conflicting_columns(documents(spark, rows), "spans")
    assert [
        row.spans for row in detection.find_personal_data(docs, tagger).collect()
    ] == [[]] * 11
    assert detection.mask_personal_data(docs, tagger).exceptAll(docs).isEmpty()


def test_overlapping_pattern_spans_are_all_reported_and_merged_for_masking(
    spark, tagger
):
    docs = documents(spark, [(1, "é mail 10.0.0.1@host.test or +4242 4242 4242 now")])
    assert detection.find_personal_data(docs, tagger).first().spans == [
        ("email", 7, 25, True),
        ("ip", 7, 15, True),
        ("phone", 29, 44, True),
        ("card", 30, 44, True),
    ]
    masked = detection.mask_personal_data(docs, tagger)
    assert masked.first().text == "é mail [EMAIL] or [PHONE] now"


def test_training_and_detection_handle_empty_input(spark):
    baseline_tagger = detection.train_tagger(
        detection.label_by_patterns(documents(spark, [])), steps=2
    )
    assert (
        detection.find_personal_data(documents(spark, []), baseline_tagger).collect()
        == []
    )


def test_merges_window_paths_where_tags_agree():
    paths = np.array([[0, 0, 0, 0, 1, 1, 1, 1], [0, 0, 2, 2, 2, 2, 2, 0]])
    assert merge_window_paths(paths, np.array([0, 2])).tolist() == [
        0,
        0,
        0,
        0,
        2,
        2,
        2,
        2,
        2,
        0,
    ]


def test_bilstm_crf_passes_gradient_check_and_decodes_most_likely_tags():
    rng = np.random.default_rng(2)
    network = BiLstmCrf(3, 4, rng)
    symbols = rng.integers(97, 104, (4, 5), dtype=np.uint8)
    network.weights["emissions"] *= 60
    tags = rng.integers(3, size=symbols.shape)
    assert_gradients(network.weights, lambda: network.gradients(symbols, tags))
    for window, best_path in zip(symbols, network.best_tags(symbols), strict=True):
        paths = np.array(list(product(range(3), repeat=5)))
        losses = np.array(
            [network.gradients(window[None], path[None])[0] for path in paths]
        )
        assert np.exp(-5 * losses).sum() == pytest.approx(1)
        assert (paths[losses.argmin()] == best_path).all()
