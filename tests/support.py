"""Helpers for building small inputs and comparing results."""

from collections import Counter
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from starhouse.operators.frames import from_records
from starhouse.sources.tables import TABLE_SCHEMAS, table_path

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def create_df(
    spark: SparkSession, schema: StructType | str, rows: Iterable[tuple]
) -> DataFrame:
    """Create a DataFrame from row tuples."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return from_records(
        spark, [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def create_staging_df(
    spark: SparkSession, schema: StructType, *rows: tuple
) -> DataFrame:
    """Create a staging DataFrame, assigning ``row_no`` in input order."""
    return create_df(spark, schema, [(*row, row_no) for row_no, row in enumerate(rows)])


def values(df: DataFrame, column: str, order_by: str = "row_no") -> list:
    """Collect the values of ``column``, sorted by ``order_by``."""
    return [row[column] for row in df.orderBy(order_by).collect()]


def to_multiset(data: DataFrame | pa.Table) -> Counter:
    """Return the rows as a multiset of tuples, with doubles rounded to 9 decimal places."""
    table = data.toArrow() if isinstance(data, DataFrame) else data
    return Counter(
        tuple(
            round(value, 9) if isinstance(value, float) else value
            for value in row.values()
        )
        for row in table.to_pylist()
    )


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for table_name in TABLE_SCHEMAS:
            conn.read_parquet(table_path(data_dir, table_name)).create_view(table_name)
        return pa.table(conn.sql(sql))


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the DataFrame has the query's columns and rows, ignoring row order."""
    expected_table = run_sql(sql, data_dir)
    assert result_df.columns == expected_table.column_names
    actual = to_multiset(result_df)
    expected = to_multiset(expected_table)
    assert (list(actual - expected)[:5], list(expected - actual)[:5]) == (
        [],
        [],
    ), data_dir


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def session_conf(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Apply session settings for the ``with`` block."""
    original_conf = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def list_scratch_folders(spark: SparkSession) -> set[str]:
    """Return the entry names in the session's shared checkpoint directory."""
    return {
        path.name for path in Path(spark.conf.get("spark.checkpoint.dir")).iterdir()
    }
