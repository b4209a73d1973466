"""Small utilities for building, transforming and inspecting DataFrames."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starhouse.functions.text import clean_text_column


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def from_records(
    spark: SparkSession, records: Sequence[Mapping[str, Any]], schema: StructType
) -> DataFrame:
    """Create a DataFrame from metadata records, such as file names.

    Converting through Arrow gives a relation whose size is known to the optimizer and that can be
    read without a Python worker.
    """
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def cast_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select exactly the columns of ``schema``, in order, and cast them to its types."""
    return df.selectExpr(
        *(
            f"CAST(`{f.name}` AS {f.dataType.simpleString()}) AS `{f.name}`"
            for f in schema
        )
    )


def clean_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Clean the given text columns in a separate projection that later expressions can reuse."""
    return df.withColumns({name: clean_text_column(name) for name in columns})


def distinct_values(df: DataFrame, expression: Column) -> set:
    """Collect the distinct values of a low-cardinality expression, such as a month or bucket."""
    return {row[0] for row in df.select(expression).distinct().collect()}


def estimated_bytes(df: DataFrame) -> int:
    """Return Spark's size estimate for a DataFrame, which is very large if the size is unknown."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def is_small(df: DataFrame) -> bool:
    """Return whether the estimated size is within Spark's broadcast threshold."""
    return estimated_bytes(df) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()


def unique_column_name(name: str, *dfs: DataFrame) -> str:
    """Return a temporary column name that none of the DataFrames uses, ignoring case."""
    existing_names = {column.lower() for df in dfs for column in df.columns}
    name = f"_{name}"
    return unique_column_name(name, *dfs) if name in existing_names else name


def alias_columns(**expressions: Column) -> list[Column]:
    """Alias each expression to its keyword name, for use in ``select`` and ``agg``."""
    return [expression.alias(name) for name, expression in expressions.items()]
