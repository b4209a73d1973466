"""Tests for line-level cleaning: each rule, document filtering, and counts against a Python reference."""

from collections import Counter
from random import Random

from starhouse.llm.line_rules import LineRules, clean_lines
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    by_id,
    documents,
    prose,
    add_conflicting_columns,
    words_of,
)

BASE_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def compute_base_counts(text):
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + k
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for k in range(3)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    failed = len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words)
    n_dup_lines = len(lines) - len(set(lines))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        n_dup_lines,
        len(repeated_positions),
        failed,
    )


def test_base_counts_match_python_reference(spark):
    rng = Random(5)
    fragments = ["a", "b", "é#", "<>", " ", " ", " ", "\n", "\r\n", "\x0b", "."]
    texts = [
        *EDGE_CASE_TEXTS,
        prose(rng, 40_000) * 6,
        *(prose(rng, count) for count in (49, 50)),
    ]
    texts += ["".join(rng.choices(fragments, k=rng.randrange(400))) for _ in range(100)]
    rows = [*enumerate(texts), (9, texts[9]), (None, texts[9])]
    cleaned = clean_lines(
        add_conflicting_columns(documents(spark, rows), "kept", "n_words")
    ).collect()
    assert len(cleaned) == len(rows)
    for row in cleaned:
        assert tuple(row[name] for name in BASE_COLUMNS) == compute_base_counts(
            row.text
        )
        assert not (row.base_failed and row.kept) and row["_result"] == "extra"


def test_each_rule_removes_only_matching_lines(spark):
    body = prose(Random(6), 120)
    # Synthetic boilerplate and low-quality lines to append to a synthetic article.
    lines_by_rule = {
        "navigation": [
            "Home | News | Sport | Contact",
            "Skip to content",
            "Start > Shop > Shoes.",
        ],
        "boilerplate": [
            "© Acme. All rights reserved.",
            "We use cookies.",
            body.split("\n")[0],
        ],
        "punctuation": ["a heading without an end", "BUY!! THIS!! NOW!! CHEAP!!"],
    }
    rows = [
        (doc_id, "\n".join([body, *lines]))
        for doc_id, lines in enumerate(lines_by_rule.values())
    ]
    cleaned = by_id(clean_lines(documents(spark, rows)))
    for doc_id, (rule, lines) in enumerate(lines_by_rule.items()):
        assert (cleaned[doc_id].clean_text, cleaned[doc_id].kept) == (body, True)
        assert cleaned[doc_id][f"n_{rule}_lines"] == len(lines)


def test_drops_document_only_when_removed_fraction_exceeds_limit(spark):
    rows = [
        (1, "one two three four.\nfive six seven eight"),
        (2, "one two three.\n4 5 6 7"),
    ]
    cleaned = by_id(clean_lines(documents(spark, rows), LineRules(min_words=1)))
    assert (cleaned[1].kept, cleaned[2].kept) == (True, False)


def test_empty_input_returns_no_rows(spark):
    assert clean_lines(documents(spark, [])).collect() == []
