"""Tests that run the pipeline stages in order on a synthetic corpus with injected defects."""

from collections import Counter
from random import Random

import pytest

import corpus_pipeline
from starhouse.llm.tables import CORPUS_SCHEMAS, read_corpus
from starhouse.sources.scratch import materialize
from starhouse.sources.tables import table_path
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    add_conflicting_columns,
    words_of,
)
from tests.support import create_df, list_scratch_folders

GOOD, JUNK = range(150), range(150, 200)
COPY, NEAR_COPY, PRIVATE, LONG = range(200, 204)


def write_input_tables(spark, folder, rows, labels):
    documents(spark, rows).write.parquet(table_path(str(folder), "documents"))
    create_df(spark, CORPUS_SCHEMAS["labels"], labels).write.parquet(
        table_path(str(folder), "labels")
    )
    return str(folder)


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Return input and output rows per stage, adding edge-case rows and conflicting columns before each."""
    rng = Random(13)
    texts = [prose(rng, rng.randint(100, 200)) for _ in range(200)]
    texts[150:] = ["!! ".join(text.upper().split()) for text in texts[150:]]
    texts += [texts[0], f"{texts[1]} The end.", f"{prose(rng, 200)} kim@mail.test"]
    texts.append(prose(rng, 9000))
    rows = [
        (doc_id, text, "xx", "abc"[doc_id % 3]) for doc_id, text in enumerate(texts)
    ]
    labels = [(doc_id, int(doc_id in GOOD), 0) for doc_id in range(200)]
    folder = write_input_tables(spark, tmp_path_factory.mktemp("corpus"), rows, labels)

    edge_case_docs = documents(
        spark, [*enumerate(EDGE_CASE_TEXTS, 900), (903, "one"), (None, None)]
    )
    docs = read_corpus(spark, folder, "documents")
    tables = {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == edge_case_docs.dtypes
        input_docs = materialize(
            docs.where("doc_id < 900").union(edge_case_docs), "given"
        )
        docs = materialize(
            stage(
                spark, add_conflicting_columns(input_docs, "score", "copies"), folder
            ),
            name,
        )
        tables[name] = input_docs.collect(), docs.collect()
    return tables


def test_quality_stage_drops_only_low_quality_documents(tables):
    input_rows, output_rows = tables["quality_classifier"]
    assert {row.doc_id for row in {*input_rows} - {*output_rows}} - {
        *range(900, 910),
        None,
    } == {*JUNK}


def test_near_duplicates_stage_keeps_one_document_per_cluster(tables):
    input_rows, output_rows = tables["near_duplicates"]
    assert sorted(row.doc_id for row in Counter(input_rows) - Counter(output_rows)) == [
        COPY,
        NEAR_COPY,
        903,
    ]


def test_pii_stage_masks_only_personal_data(tables):
    input_rows, output_rows = tables["pii"]
    (masked_row,) = Counter(output_rows) - Counter(input_rows)
    assert (masked_row.doc_id, masked_row.n_chars) == (PRIVATE, len(masked_row.text))
    assert masked_row.text.endswith(". [EMAIL]") and len(output_rows) == len(input_rows)


def test_source_mix_stage_matches_target_proportions(tables):
    input_rows, output_rows = tables["source_mix"]
    word_counts = Counter()
    for row in output_rows:
        word_counts[row.source] += len(words_of(row.text))
    assert {*output_rows} <= {*input_rows}
    assert [word_counts[source] / word_counts["a"] for source in "bc"] == pytest.approx(
        [2, 3], rel=0.02
    )


def test_bpe_stage_tokenizes_every_row(tables):
    input_rows, output_rows = tables["bpe"]
    assert Counter((row.doc_id, row.n_tokens > 0) for row in output_rows) == Counter(
        (row.doc_id, bool(words_of(row.text))) for row in input_rows
    )
    assert all(len(row.tokens) == 4 * row.n_tokens for row in output_rows)


def test_run_cleans_up_scratch_folders_except_tokens(spark, tmp_path):
    rows = [
        (1, "one text", "xx", "a"),
        (2, "One text", "xx", "a"),
        (3, "another", "xx", "a"),
    ]
    folder = write_input_tables(spark, tmp_path, rows, [])
    scratch_before = list_scratch_folders(spark)
    tokens = corpus_pipeline.run(spark, folder)
    assert [
        name.partition("-")[0] for name in list_scratch_folders(spark) - scratch_before
    ] == ["tokens"]
    assert sorted(row.doc_id for row in tokens.collect()) == [1, 3]


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert (
        corpus_pipeline.run(
            spark, write_input_tables(spark, tmp_path, [], [])
        ).collect()
        == []
    )
