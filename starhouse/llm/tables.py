"""Schemas and a reader for the corpus tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from starhouse.sources.filesystem import escape_glob
from starhouse.sources.tables import table_path

CORPUS_SCHEMAS = {
    "documents": "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT",
    "labels": "doc_id BIGINT, quality INT, toxic INT",
    "pages": "page_id BIGINT, url STRING, html STRING",
    "embeddings": "vec_id BIGINT, embedding ARRAY<DOUBLE>",
}


def read_corpus(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a corpus table and cast it to its declared schema, whatever the stored numeric width."""
    raw_df = spark.read.parquet(escape_glob(table_path(data_dir, table_name)))
    return raw_df.to(StructType.fromDDL(CORPUS_SCHEMAS[table_name]))
