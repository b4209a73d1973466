"""Spark jobs for training the PII tagger and for detecting and masking PII in documents."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starhouse.llm.batches import add_computed_columns, text_or_empty
from starhouse.llm.pii.patterns import (
    KINDS,
    Span,
    extract_digits,
    match_patterns,
    passes_luhn,
)
from starhouse.llm.pii.tagger import SpanTagger
from starhouse.llm.training import bounded_sample, lookup_texts

_SPANS_SCHEMA = (
    "spans ARRAY<STRUCT<kind: STRING, start: BIGINT, end: BIGINT, by_pattern: BOOLEAN>>"
)


def label_by_patterns(docs: DataFrame, max_rows: int = 3000) -> DataFrame:
    """Sample ``max_rows`` texts from an unannotated corpus and label their ``spans`` by regex."""
    doc_ids = (
        docs.select("doc_id").dropna().orderBy(F.xxhash64("doc_id")).take(max_rows)
    )
    sample = lookup_texts(docs, (row.doc_id for row in doc_ids))

    def label_batch(texts: pa.Array) -> list:
        return [[_spans_to_records(spans, []) for spans in match_patterns(texts)]]

    return add_computed_columns(sample, F.col("text"), label_batch, _SPANS_SCHEMA)


def train_tagger(
    labelled: DataFrame,
    max_rows: int = 3000,
    max_bytes: int = 16 << 20,
    steps: int = 500,
    seed: int = 0,
) -> SpanTagger:
    """Fit the tagger on at most ``max_rows`` labelled texts, totalling at most ``max_bytes``.

    ``labelled`` has ``text`` and ``spans`` columns. Each span has a ``kind`` and the code point
    offsets ``start`` and ``end``. Null spans and unknown kinds are skipped. If the input is empty,
    the tagger is trained on synthetic values only.
    """
    training_data = labelled.select(text_or_empty().alias("text"), "spans")
    examples = [
        (
            text,
            [
                _record_to_span(span)
                for span in spans or ()
                if span and span["kind"] in KINDS
            ],
        )
        for text, spans in bounded_sample(training_data, "text", max_rows, max_bytes)
    ]
    tagger = SpanTagger(seed)
    tagger.fit(examples, steps)
    return tagger


def find_personal_data(docs: DataFrame, tagger: SpanTagger) -> DataFrame:
    """Add a ``spans`` column with the PII in each document's full text, sorted by start and kind.

    A span has a ``kind``, code point offsets ``start`` and ``end`` (exclusive), and ``by_pattern``.
    All pattern matches are kept, even where different kinds overlap. The tagger scans the full
    text, and its spans are added if they overlap no pattern match and are plausible for their kind.

    Null or empty text yields no spans. Rows are processed independently, so duplicates get
    identical results. Input columns are preserved, except for an existing ``spans`` column.
    """

    def detect_batch(texts: pa.Array) -> list:
        return [[_spans_to_records(*spans) for spans in _detect_spans(texts, tagger)]]

    return add_computed_columns(docs, text_or_empty(), detect_batch, _SPANS_SCHEMA)


def mask_personal_data(docs: DataFrame, tagger: SpanTagger) -> DataFrame:
    """Replace each span that :func:`find_personal_data` detects with a placeholder like [EMAIL].

    Overlapping spans are merged and use the first span's placeholder. Null text stays null.
    """

    def mask_batch(texts: pa.Array) -> list:
        detections = _detect_spans(texts.fill_null(""), tagger)
        pairs = zip(texts.to_pylist(), detections)
        return [
            [
                text and _mask_spans(text, sorted([*pattern_spans, *tagger_spans]))
                for text, (pattern_spans, tagger_spans) in pairs
            ]
        ]

    return add_computed_columns(
        docs, F.make_valid_utf8(F.col("text").cast("string")), mask_batch, "text STRING"
    )


def _detect_spans(
    texts: pa.Array, tagger: SpanTagger
) -> list[tuple[list[Span], list[Span]]]:
    """Return the pattern spans and the additional tagger spans for each text."""
    results = []
    for row, (pattern_spans, tagger_spans) in enumerate(
        zip(match_patterns(texts), tagger.find(texts))
    ):
        text = texts[row].as_py() if tagger_spans else ""
        covered = bytearray(len(text))
        for start, _, end in pattern_spans if tagger_spans else ():
            covered[start:end] = b"\1" * (end - start)
        non_overlapping = (
            span for span in tagger_spans if 1 not in covered[span.start : span.end]
        )
        results.append(
            (
                pattern_spans,
                [span for span in non_overlapping if _is_plausible(span, text)],
            )
        )
    return results


def _is_plausible(span: Span, text: str) -> bool:
    """Check whether a tagged span meets the minimum requirements for its kind, in any format."""
    value = text[span.start : span.end]
    digits = extract_digits(value)
    match KINDS[span.kind]:
        case "email":
            return any(separator in value[1:-4] for separator in ("@", "[at]", "(at)"))
        case "ip":
            return value.count(":") >= 3 or value.count("[.]") == 3
        case "card":
            return 12 <= len(digits) <= 19 and passes_luhn(digits)
    return 9 <= len(digits) <= 15 and not any(map(str.isalpha, value))


def _record_to_span(record: dict) -> Span:
    return Span(record["start"] or 0, KINDS.index(record["kind"]), record["end"] or 0)


def _spans_to_records(
    pattern_spans: list[Span], tagger_spans: list[Span]
) -> list[tuple]:
    spans = sorted(
        [
            *((span, True) for span in pattern_spans),
            *((span, False) for span in tagger_spans),
        ]
    )
    return [
        (KINDS[span.kind], span.start, span.end, by_pattern)
        for span, by_pattern in spans
    ]


def _mask_spans(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for start, kind, end in spans:
        if start >= cursor:
            parts += [text[cursor:start], f"[{KINDS[kind].upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
