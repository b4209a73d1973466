"""Line-level cleaning: remove failing lines, then flag documents by the share of words removed."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starhouse.llm import ragged
from starhouse.llm.batches import add_computed_columns, text_or_empty
from starhouse.llm.words import (
    WHITE_SPACE,
    Words,
    byte_mask,
    rolling_hashes,
    split_words,
)

SYMBOLS = b"#*$%&|<>"

# Patterns used by the line rules, in RE2 syntax.
_SENTENCE_END = r"""[.!?…؟।]["'”’»)\]]*(\s|$)|[。！？]|:\s*$"""
_MARK_RUN = r"[[:punct:]]{2,}"
_MENU_SEPARATOR = r"\s[|>»›·•/]\s"
_MENU_ITEM = (
    r"(?i)^\W*(home|menu|search|next( page)?|previous( page)?|back to top|read more|click here"
    r"|skip to (main )?content|(log|sign) ?(in|out|up)|about us|contact us|share( this| on \w+)?)"
    r"[[:punct:]\s»›→]*$"
)
_NOTICE = (
    r"(?i)all rights reserved|©|copyright (\(c\) )?\d{4}|(licensed|released) under|privacy policy"
    r"|terms (of use|of service|and conditions)|cookie (policy|settings)|(uses?|accept) cookies"
    r"|enable javascript|subscribe to our|follow us on|lorem ipsum"
)

_RULE_NAMES = ("navigation", "boilerplate", "punctuation")
_COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lost_words",
)
_SCHEMA = ", ".join(
    [
        *(f"{name} BIGINT" for name in _COUNT_COLUMNS),
        *(f"n_{rule}_lines BIGINT" for rule in _RULE_NAMES),
        "clean_text STRING",
    ]
)


@dataclass(frozen=True)
class LineRules:
    """Rule thresholds. A non-blank line is removed by the first rule that matches:

    - **navigation**: it is a common menu item, or separators split it into items of at most
      ``menu_item_words`` words on average;
    - **boilerplate**: it duplicates an earlier line of its document, or has at most
      ``notice_words`` words and contains a legal, cookie or subscription phrase;
    - **punctuation**: it has no sentence terminator, or has at least three punctuation runs and
      more than one for every two words.
    """

    menu_item_words: int = 3
    notice_words: int = 30
    max_lost_percent: int = 50
    min_words: int = 50
    max_repeat_percent: int = 50


def clean_lines(docs: DataFrame, rules: LineRules = LineRules()) -> DataFrame:
    """Add ``clean_text``, the ``kept`` flag and the underlying quality metrics to ``docs``.

    The metrics describe the input: ``n_words``, ``word_chars`` (code points in words),
    ``n_symbols``, ``n_dup_lines``, ``n_repeat_words`` (words in a repeated trigram),
    ``n_lost_words``, and the number of lines each rule removed. ``base_failed`` flags texts that
    are too short or too repetitive before cleaning. Other texts are kept unless their removed lines
    contain more than ``max_lost_percent`` of their words; a loss equal to the threshold passes.

    Lines are split on line feeds, and blank lines are preserved. Null text is treated as empty and
    fails as too short. Rows are evaluated in full and independently, so duplicates get identical
    results. Other columns are preserved unless they share a name with an output column.
    """
    with_metrics = add_computed_columns(
        docs, text_or_empty(), lambda texts: _clean_batch(texts, rules), _SCHEMA
    )
    n_words = F.col("n_words")
    is_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * n_words
    base_failed = (n_words < rules.min_words) | is_repetitive
    loss_ok = 100 * F.col("n_lost_words") <= rules.max_lost_percent * n_words
    return with_metrics.withColumns(
        {"base_failed": base_failed, "kept": ~base_failed & loss_ok}
    )


def _clean_batch(texts: pa.Array, rules: LineRules) -> list:
    lines, doc_bounds = ragged.list_values(pc.split_pattern(texts, "\n"))
    line_words = split_words(lines)
    n_words = line_words.counts
    is_duplicate = (n_words > 0) & _flag_duplicate_lines(lines, doc_bounds)

    failed = np.zeros(len(lines), bool)
    failure_counts = []
    for violations in _find_rule_violations(lines, n_words, is_duplicate, rules):
        violations &= (n_words > 0) & ~failed
        failure_counts.append(ragged.segment_sums(violations, doc_bounds))
        failed |= violations
    valid_lines = ragged.as_lists(
        lines.filter(~failed),
        ragged.lengths_to_bounds(ragged.segment_sums(~failed, doc_bounds)),
    )

    words = line_words._replace(bounds=line_words.bounds[doc_bounds])
    data, bounds = ragged.text_bytes(texts)
    return [
        words.counts,
        pc.utf8_length(texts).to_numpy()
        - ragged.segment_sums(byte_mask(data, WHITE_SPACE), bounds),
        ragged.segment_sums(byte_mask(data, SYMBOLS), bounds),
        ragged.segment_sums(is_duplicate, doc_bounds),
        _count_repeated_words(words, 3),
        ragged.segment_sums(n_words * failed, doc_bounds),
        *failure_counts,
        pc.binary_join(valid_lines, pa.scalar("\n", lines.type)),
    ]


def _find_rule_violations(
    lines: pa.Array, n_words: np.ndarray, is_duplicate: np.ndarray, rules: LineRules
) -> list[np.ndarray]:
    """Return a boolean mask of violating lines for each rule in ``_RULE_NAMES``."""

    def matches(pattern: str) -> np.ndarray:
        return pc.match_substring_regex(lines, pattern).to_numpy(zero_copy_only=False)

    separators = pc.count_substring_regex(lines, _MENU_SEPARATOR).to_numpy()
    is_menu = (separators >= 2) & (
        n_words - separators <= rules.menu_item_words * (separators + 1)
    )
    punct_runs = pc.count_substring_regex(lines, _MARK_RUN).to_numpy()
    return [
        is_menu | matches(_MENU_ITEM),
        is_duplicate | (matches(_NOTICE) & (n_words <= rules.notice_words)),
        ~matches(_SENTENCE_END) | ((punct_runs >= 3) & (2 * punct_runs > n_words)),
    ]


def _flag_duplicate_lines(lines: pa.Array, bounds: np.ndarray) -> np.ndarray:
    keys = (
        ragged.segment_ids(bounds) * len(lines)
        + lines.dictionary_encode().indices.to_numpy()
    )
    is_duplicate = np.ones(len(lines), bool)
    is_duplicate[np.unique(keys, return_index=True)[1]] = False
    return is_duplicate


def _count_repeated_words(words: Words, ngram_size: int) -> np.ndarray:
    """Count the words in each text covered by an n-gram that repeats within that text."""
    starts, text_ids = words.windows(ngram_size)
    keys = rolling_hashes(words.hashes(), starts, ngram_size) + text_ids.view(np.uint64)
    sorted_keys = np.sort(keys)
    starts = starts[
        ragged.index_in(keys, sorted_keys[1:][sorted_keys[1:] == sorted_keys[:-1]]) >= 0
    ]
    return ragged.segment_sums(
        ragged.interval_mask(starts, starts + ngram_size, len(words.starts)),
        words.bounds,
    )
