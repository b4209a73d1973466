"""Tests for substring deduplication against a brute-force reference implementation."""

from collections import Counter
from random import Random

import pytest

from starhouse.llm.substrings import deduplicate_substrings
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    by_id,
    documents,
    generate_words,
    add_conflicting_columns,
    words_of,
)


def brute_force_deduplicate(rows, width):
    min_doc_ids = {}
    for doc_id, text in rows:
        words = words_of(text) if doc_id is not None else []
        for start in range(len(words) - width + 1):
            window = tuple(words[start : start + width])
            min_doc_ids[window] = min(min_doc_ids.get(window, doc_id), doc_id)
    for doc_id, text in rows:
        words, removed_positions = words_of(text), set()
        for start in range(len(words) - width + 1):
            if (
                doc_id is not None
                and min_doc_ids[tuple(words[start : start + width])] < doc_id
            ):
                removed_positions.update(range(start, start + width))
        remaining_words = tuple(
            word for i, word in enumerate(words) if i not in removed_positions
        )
        yield doc_id, len(words), len(removed_positions), remaining_words


def assert_matches_brute_force(spark, rows, width, **options):
    docs = add_conflicting_columns(documents(spark, rows), "n_words", "repeats")
    deduplicated = deduplicate_substrings(docs, width, **options).collect()
    actual = Counter(
        (r.doc_id, r.n_words, r.n_removed, tuple(words_of(r.text)))
        for r in deduplicated
    )
    assert actual == Counter(brute_force_deduplicate(rows, width))
    assert all(
        r.n_removed == sum(span.end - span.start for span in r.repeats)
        for r in deduplicated
    )


def test_detects_only_passages_of_at_least_fifty_words_at_any_offset(spark):
    rng, rows = Random(1), []
    for offset in range(26):
        for length in (49, 50, 51, 99):
            passage = generate_words(rng, length)
            for prefix_len in (offset, rng.randrange(40)):
                padding = [f"only{len(rows)}"]
                rows.append(
                    (
                        len(rows),
                        " ".join(
                            padding * prefix_len + passage + padding * rng.randrange(3)
                        ),
                    )
                )
    assert_matches_brute_force(spark, rows, 50, shard_bytes=10_000)


@pytest.mark.parametrize(("width", "crowd"), [(1, 64), (7, 1000), (10, 2), (16, 64)])
def test_handles_overlapping_repeats_with_small_vocabulary(spark, width, crowd):
    rng = Random(width)
    ids = [None, *range(-15, 15)]
    rows = [
        (rng.choice(ids), " ".join(rng.choices("ab", k=rng.randrange(40))))
        for _ in range(60)
    ]
    assert_matches_brute_force(spark, rows, width, crowd=crowd, shard_bytes=500)


def test_handles_edge_cases_long_texts_duplicate_rows_and_skew(spark):
    rng = Random(2)
    common_passage = " ".join(generate_words(rng, 70))
    long_text = " ".join(generate_words(rng, 60_000))
    texts = [
        *EDGE_CASE_TEXTS,
        long_text,
        long_text[5000:],
        common_passage.upper(),
        "same " * 200,
    ]
    texts += [
        f"{' '.join(generate_words(rng, n))} {common_passage * (n % 3 == 0)}"
        for n in range(90)
    ]
    rows = list(enumerate(texts))
    assert_matches_brute_force(
        spark, [*rows, rows[11], (None, common_passage)], 50, shard_bytes=100_000
    )


def test_match_can_extend_beyond_first_occurrence(spark):
    words = [f"w{i}" for i in range(90)]
    rows = [
        (doc_id, " ".join(words[:end]))
        for doc_id, end in enumerate([30, 55, 60, 70, 90])
    ]
    deduplicated = by_id(deduplicate_substrings(documents(spark, rows)))
    assert [deduplicated[doc_id].n_removed for doc_id in range(5)] == [0, 0, 55, 60, 70]


def test_preserves_remaining_whitespace_and_reports_source_document(spark):
    rows = [(1, "a b c d"), (2, "x\ny a  b\tc d\nz. b c d")]
    deduplicated = by_id(deduplicate_substrings(documents(spark, rows), min_words=3))
    assert (deduplicated[1].text, deduplicated[2].text) == ("a b c d", "x\ny z. ")
    assert [tuple(span) for span in deduplicated[2].repeats] == [(2, 6, 1), (7, 10, 1)]


def test_empty_input_returns_no_rows(spark):
    assert deduplicate_substrings(documents(spark, [])).collect() == []
