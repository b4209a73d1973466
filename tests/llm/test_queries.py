"""End-to-end tests for the corpus queries on a full dataset."""

import html
import re

import duckdb
import pyarrow as pa
import pytest

from starhouse.llm import duckdb_sql, queries
from starhouse.llm.tables import CORPUS_SCHEMAS, read_corpus
from starhouse.sources.tables import table_path
from tests.llm.corpora import by_id
from tests.support import to_multiset


@pytest.mark.parametrize(
    "name", ["repeated_passages", "nearest_vectors", "near_duplicates"]
)
def test_query_matches_duckdb_reference(spark, data_folder, name):
    folder = data_folder("sf0.01")
    with duckdb.connect() as conn:
        for table in CORPUS_SCHEMAS:
            conn.read_parquet(table_path(folder, table)).create_view(table)
        expected = pa.table(conn.sql(getattr(duckdb_sql, name.upper())))
    result = getattr(queries, name)(spark, folder)
    assert (result.columns, to_multiset(result)) == (
        expected.column_names,
        to_multiset(expected),
    )


@pytest.mark.parametrize(
    ("query", "label"),
    [(queries.quality_scores, "quality"), (queries.toxicity_scores, "toxic")],
)
def test_classifier_per_class_recall_on_held_out_rows(spark, data_folder, query, label):
    folder = data_folder("sf0.1")
    scored = query(spark, folder).where("held_out")
    labels = read_corpus(spark, folder, "labels")
    if label == "toxic":
        # Corrupted documents keep the toxic label even when none of their toxic words remain.
        labels = labels.where("toxic = 0 OR quality = 1")
    rows = scored.join(labels, "doc_id").collect()
    for true_label in (0, 1):
        is_correct = [
            row.predicted == true_label for row in rows if row[label] == true_label
        ]
        assert sum(is_correct) >= 0.95 * len(is_correct) > 0


def test_extracts_article_blocks_from_every_page(spark, data_folder):
    folder = data_folder("sf0.01")
    texts = by_id(queries.page_texts(spark, folder), "page_id")
    for page in read_corpus(spark, folder, "pages").collect():
        article = re.search("<article>(.*)</article>", page.html, re.DOTALL)[1]
        blocks = (
            html.unescape(re.sub("<.*?>", "", b))
            for b in re.split("</?(?:p|h1)>", article)
        )
        expected = "\n".join(
            " ".join(block.split()) for block in blocks if block.strip()
        )
        assert texts[page.page_id][1:] == (page.url, expected, len(expected))
