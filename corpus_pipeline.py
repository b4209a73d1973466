"""Pipeline that turns raw documents into a tokenized training mix.

Every stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage.
All but the last return the documents table's columns. ``sf_dir`` is the corpus table directory.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starhouse.llm import bpe, queries
from starhouse.llm.jaccard import JaccardJoin
from starhouse.llm.mixing import cycling_weights, mix_sources
from starhouse.llm.pii.detection import (
    label_by_patterns,
    mask_personal_data,
    train_tagger,
)
from starhouse.llm.quality import score_quality, train_quality
from starhouse.llm.tables import read_corpus
from starhouse.sources.parquet import read_parquet, write_parquet
from starhouse.sources.scratch import new_scratch_path, scratch_scope, temporary_folder

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose quality score is at or above the threshold.

    The classifier is trained on the labelled documents in ``sf_dir``, so a document's score is
    independent of the rest of the batch. Null text is scored as empty, and duplicate rows get the
    same score. If the corpus has no labelled documents, nothing is filtered out.
    """
    docs = docs.select(DOCUMENT_COLUMNS)
    corpus = read_corpus(spark, sf_dir, "documents")
    labels = queries.training_labels(spark, sf_dir, "quality").dropna()
    if labels.join(corpus.select("doc_id").distinct(), "doc_id", "left_semi").isEmpty():
        return docs
    scored_df = score_quality(docs, train_quality(corpus, labels))
    return scored_df.where(F.col("score") >= queries.MIN_QUALITY).select(
        DOCUMENT_COLUMNS
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate identical rows and keep the smallest id in each near-duplicate cluster.

    Documents with no words or a null id never match as near duplicates and are retained.
    """
    return JaccardJoin().keep_first(docs.select(DOCUMENT_COLUMNS))


def mask_pii(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with tags and update ``n_chars`` where the text length changes.

    All rows are preserved, including duplicates. Null text stays null.
    """
    with_length_df = docs.select(*DOCUMENT_COLUMNS, F.length("text").alias("before"))
    masked_df = mask_personal_data(
        with_length_df, train_tagger(label_by_patterns(docs))
    )
    n_chars = F.when(F.length("text") != F.col("before"), F.length("text"))
    return masked_df.withColumn("n_chars", F.coalesce(n_chars, "n_chars")).select(
        DOCUMENT_COLUMNS
    )


def resample_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target weight, treating null as a source.

    A document sampled twice appears as two identical rows.
    """
    mixed_df = mix_sources(
        docs.select(DOCUMENT_COLUMNS), cycling_weights(*queries.SOURCE_WEIGHTS)
    )
    return mixed_df.select(DOCUMENT_COLUMNS)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's packed ``tokens``, token count and digests. Null text yields no tokens."""
    encoded_df = bpe.round_trip(
        docs.select(DOCUMENT_COLUMNS), queries.load_word_codec()
    )
    return encoded_df.select(
        "doc_id", *queries.token_digests(), "lang", "source", "tokens"
    )


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("near_duplicates", drop_near_duplicates),
    ("pii", mask_pii),
    ("source_mix", resample_by_source),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents table, checkpointing each stage's output to Parquet.

    Outputs are written to the shared ``spark.checkpoint.dir``, so losing an executor recomputes
    only part of one stage. A stage's scratch tables, which may contain unmasked text, are deleted
    when it finishes; intermediate outputs are deleted after the final stage. Input columns outside
    the documents schema are dropped, and empty input produces empty output.
    """
    docs = read_corpus(spark, sf_dir, "documents")
    with temporary_folder(spark, "pipeline") as temp_dir:
        output_paths = [
            *(f"{temp_dir}/{name}" for name, _ in STAGES[:-1]),
            new_scratch_path(spark, "tokens"),
        ]
        for (name, stage), output_path in zip(STAGES, output_paths, strict=True):
            with scratch_scope(spark, name):
                stage_df = stage(spark, docs, sf_dir)
                write_parquet(stage_df, output_path)
            docs = read_parquet(spark, [output_path], stage_df.schema)
    return docs
