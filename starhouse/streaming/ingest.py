"""Exactly-once staging of order files from a watched directory, tracked by the checkpoint."""

from fnmatch import fnmatchcase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starhouse.config import FileNames
from starhouse.functions.text import matches_pattern
from starhouse.operators.frames import alias_columns
from starhouse.operators.numbering import number_rows
from starhouse.schemas import BIGINT, ORDER_FIELDS, RAW_ORDERS, TEXT, columns
from starhouse.sources.csv_files import CSV_OPTIONS, RAGGED_RECORD, bind_csv_fields
from starhouse.sources.delivery import SourceFileError, list_delivery
from starhouse.sources.filesystem import FileSystem
from starhouse.sources.store import Store
from starhouse.streaming.runner import BATCH_ID, start_stream

STREAMED_ORDERS = "stg_orders"
INGEST_TABLES = {
    STREAMED_ORDERS: columns(
        ORDER_FIELDS,
        source_file=TEXT,
        batch_id=BIGINT,
        piece=TEXT,
        split=BIGINT,
        place=BIGINT,
    )
}

_WATCH_OPTIONS = {
    "recursiveFileLookup": "true",
    # Spark would otherwise silently skip a new file that is a week older than the latest one.
    "maxFileAge": "36500d",
    # Spark would otherwise treat the brackets in a name like orders_1[2].csv as a glob pattern.
    "__globPaths__": "false",
}
_FILE_SORT_COLUMNS = ("piece_name_length", "piece", "split", "place")


def ingest_orders(
    spark: SparkSession,
    source_dir: str,
    output_dir: str,
    pattern: str = FileNames.orders,
    quoted_line_breaks: bool = True,
    every: str | None = None,
) -> StreamingQuery:
    """Append every new order file in ``source_dir`` to the staging table under ``output_dir``.

    The schema is fixed, so a header that is not in the declared column order fails the stream. If
    no value contains a line break, disable ``quoted_line_breaks`` so Spark can split large files.

    Spark reads each file only once, so files must be complete when moved into the directory. The
    stream fails at startup or before committing a batch if an order file is still empty, since its
    rows would be lost. Restarting once the file is written replays that batch and ingests them.
    """
    _validate_files_not_empty(spark, source_dir, pattern)
    file_system = FileSystem(spark, source_dir)
    qualified_dir = file_system.qualified(source_dir)
    relative_path = F.substr(
        "_metadata.file_path", F.lit(len(file_system.uri(qualified_dir)) + 2)
    )
    encoded_name = F.substring_index(relative_path, "/", 1)
    lineage_cols = alias_columns(
        source_file=F.url_decode(F.replace(encoded_name, F.lit("+"), F.lit("%2B"))),
        piece=F.col("_metadata.file_name"),
        split=F.col("_metadata.file_block_start"),
    )
    stream_df = (
        spark.readStream.schema(columns(ORDER_FIELDS, **{RAGGED_RECORD: TEXT}))
        .options(**CSV_OPTIONS, **_WATCH_OPTIONS, multiLine=quoted_line_breaks)
        .csv(qualified_dir)
        .select(*bind_csv_fields(ORDER_FIELDS.names, ORDER_FIELDS), *lineage_cols)
        .where(matches_pattern(F.col("source_file"), pattern))
    )

    def stage_batch(batch_df: DataFrame, store: Store) -> None:
        _validate_files_not_empty(spark, source_dir, pattern)
        batch_cols = {
            "batch_id": F.lit(store.notes[BATCH_ID]),
            "place": F.monotonically_increasing_id(),
        }
        store.append(STREAMED_ORDERS, batch_df.withColumns(batch_cols))

    return start_stream(
        stream_df, output_dir, INGEST_TABLES, stage_batch, every, cache_batches=False
    )


def with_line_numbers(staged_df: DataFrame) -> DataFrame:
    """Add ``line_no``, the 1-based record number within each source file."""
    return number_rows(
        _add_sort_key(staged_df), "line_no", _FILE_SORT_COLUMNS, by=["source_file"]
    )


def as_raw_orders(staged_df: DataFrame) -> DataFrame:
    """Convert staged rows to the raw orders schema, numbered by batch, file name and line."""
    arrival_order = ["batch_id", "source_file", *_FILE_SORT_COLUMNS]
    return number_rows(_add_sort_key(staged_df), "row_no", arrival_order).select(
        RAW_ORDERS.names
    )


def _validate_files_not_empty(
    spark: SparkSession, source_dir: str, pattern: str
) -> None:
    for file in list_delivery(spark, source_dir):
        if fnmatchcase(file.name, pattern) and not file.is_folder and not file.size:
            raise SourceFileError(
                f"{file.name} is still empty; move files in once they are whole"
            )


def _add_sort_key(staged_df: DataFrame) -> DataFrame:
    return staged_df.withColumn("piece_name_length", F.length("piece"))
