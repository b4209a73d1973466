"""Queries that run each corpus operator on a full table in a data directory and summarise it."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starhouse.llm import bpe, quality, toxicity
from starhouse.llm.html.extraction import extract_text, train_extractor
from starhouse.llm.jaccard import JaccardJoin
from starhouse.llm.line_rules import clean_lines
from starhouse.llm.mixing import cycling_weights, plan_mix
from starhouse.llm.pii.detection import (
    find_personal_data,
    label_by_patterns,
    train_tagger,
)
from starhouse.llm.pii.patterns import KINDS
from starhouse.llm.substrings import deduplicate_substrings
from starhouse.llm.tables import read_corpus
from starhouse.llm.top_k import quantize, top_inner_products
from starhouse.llm.training import assign_fold
from starhouse.operators.frames import alias_columns
from starhouse.sources.scratch import materialize

SOURCE_WEIGHTS = (1, 2, 3)
MIN_QUALITY = 0.7
TOKENIZER_FILE = "word_bpe_49k.json"

# Maps each label to (number of folds, fold excluded from training).
HELD_OUT_FOLDS = {"quality": (4, 2), "toxic": (5, 0)}


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words each document contributes to a mix with round-robin source weights 1, 2, 3."""
    mix = plan_mix(
        read_corpus(spark, data_dir, "documents"), cycling_weights(*SOURCE_WEIGHTS)
    )
    return mix.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def line_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's filter result after line-level cleaning, with the underlying counts."""
    return clean_lines(read_corpus(spark, data_dir, "documents")).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *("base_failed", "kept", "n_lost_words"),
        *("n_navigation_lines", "n_boilerplate_lines", "n_punctuation_lines"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity and classify it at both 0.5 and its language's threshold."""
    docs = read_corpus(spark, data_dir, "documents")
    labels = training_labels(spark, data_dir, "toxic")
    scored = toxicity.score_toxicity(docs, toxicity.train_toxicity(docs, labels))
    scored = materialize(scored.select("doc_id", "lang", "score"), "toxicity")
    flagged = toxicity.flag_toxic(scored, toxicity.calibrate_thresholds(scored, labels))
    prediction_columns = _prediction_columns("toxic", toxicity.DEFAULT_THRESHOLD)
    return flagged.select(*prediction_columns, "lang", "threshold", "flagged")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50+ words seen in earlier documents and return per-document statistics."""
    deduplicated = deduplicate_substrings(
        read_corpus(spark, data_dir, "documents"), min_words=50
    )
    normalised_text = F.trim(F.regexp_replace("text", r"\s{2,}|[\t-\r]", " "))
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalised_text, 256).alias("kept_sha256"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = extract_text(read_corpus(spark, data_dir, "pages"), train_extractor())
    return pages.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours of every twentieth embedding by quantised inner product."""
    embeddings = read_corpus(spark, data_dir, "embeddings")
    vectors = embeddings.select("vec_id", quantize("embedding", 64).alias("vector"))
    return top_inner_products(vectors.where("vec_id % 20 = 0"), vectors, k=20)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality probability and whether it meets ``MIN_QUALITY``."""
    docs = read_corpus(spark, data_dir, "documents")
    network = quality.train_quality(docs, training_labels(spark, data_dir, "quality"))
    return quality.score_quality(docs, network).select(
        *_prediction_columns("quality", MIN_QUALITY)
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans and its number of pattern matches per kind."""
    docs = read_corpus(spark, data_dir, "documents")
    annotated = find_personal_data(docs, train_tagger(label_by_patterns(docs)))
    pattern_spans = F.filter("spans", lambda span: span["by_pattern"])

    def count_matches(kind: str) -> Column:
        return F.size(F.filter(pattern_spans, lambda span: span["kind"] == kind)).cast(
            "long"
        )

    def format_spans(spans: Column) -> Column:
        parts = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(parts, ",")

    return annotated.select(
        "doc_id",
        *(count_matches(kind).alias(f"n_{kind}") for kind in KINDS),
        *alias_columns(
            base_sha256=F.sha2(format_spans(pattern_spans), 256),
            spans=format_spans(F.col("spans")),
        ),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and the number of documents linked to it."""
    return JaccardJoin().components(read_corpus(spark, data_dir, "documents"))


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    tokenized = bpe.round_trip(
        read_corpus(spark, data_dir, "documents"), load_word_codec()
    )
    return tokenized.select("doc_id", *token_digests())


def training_labels(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read column ``name`` of the labels table as ``label``, excluding the held-out fold."""
    labels = read_corpus(spark, data_dir, "labels").where(~_is_held_out(name))
    return labels.select("doc_id", F.col(name).alias("label"))


def load_word_codec(tokenizer_dir: str | None = None) -> bpe.WordBpe:
    """Load the tokenizer from ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return bpe.WordBpe(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )


def token_digests() -> list[Column]:
    """Return the token count and SHA-256 digest columns for :func:`bpe.round_trip` output."""
    return alias_columns(
        n_tokens=F.col("n_tokens"),
        ids_sha256=F.sha2("tokens", 256),
        decoded_sha256=F.sha2("decoded", 256),
    )


def _is_held_out(label: str) -> Column:
    num_folds, held_out_fold = HELD_OUT_FOLDS[label]
    return assign_fold(num_folds).eqNullSafe(held_out_fold)


def _prediction_columns(label: str, threshold: float) -> list[Column]:
    score = F.col("score")
    return alias_columns(
        doc_id=F.col("doc_id"),
        held_out=_is_held_out(label),
        score=score,
        predicted=(score >= threshold).cast("int"),
    )
