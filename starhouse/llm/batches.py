"""Arrow UDF helpers that add NumPy-computed columns in bounded slices, without a shuffle."""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starhouse.llm import ragged
from starhouse.operators.frames import estimated_bytes, unique_column_name

SLICE_BYTES = 1 << 20

_MIN_TASK_BYTES = 1 << 18
_MIN_SPLIT_BYTES = 2 << 20


def text_or_empty(column: str = "text") -> Column:
    """Read a column as text, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def add_computed_columns(
    df: DataFrame,
    input_column: Column,
    compute: Callable[[pa.Array], Sequence],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns in ``schema`` to ``df``, replacing any with the same name.

    ``compute`` maps the strings or lists in ``input_column`` to one array per new column. It gets
    unsplit values, about ``slice_bytes`` at a time, so memory use scales with that size or the
    longest value. Only ``input_column`` is sent to Python; the other columns stay in the JVM.
    """
    result_type = StructType.fromDDL(schema)
    fields = list(to_arrow_schema(result_type))

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for values in _slice_batch(batch, slice_bytes):
                columns = zip(compute(values), fields, strict=True)
                arrays = [pa.array(column, field.type) for column, field in columns]
                yield pa.StructArray.from_arrays(arrays, fields=fields)

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for a filter on its result.
    compute_udf = F.arrow_udf(process_batches, result_type).asNondeterministic()
    result_column = unique_column_name("result", df)
    return (
        _ensure_parallelism(df)
        .withColumn(result_column, compute_udf(input_column))
        .withColumns({name: F.col(result_column)[name] for name in result_type.names})
        .drop(result_column)
    )


def _slice_batch(batch: pa.Array, slice_bytes: int) -> Iterator[pa.Array]:
    _, bounds = (
        ragged.list_values(batch) if batch.type.num_fields else ragged.text_bytes(batch)
    )
    slice_bounds = ragged.run_bounds(
        (bounds[:-1] + np.arange(len(batch))) // slice_bytes
    )
    return (batch[start:end] for start, end in pairwise(slice_bounds.tolist()))


def _ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition an input that Spark would read with fewer tasks than there are cores."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = estimated_bytes(df)
    n_tasks = min(n_cores, size_bytes // _MIN_TASK_BYTES)
    return (
        df.repartition(n_tasks)
        if n_tasks > 1 and size_bytes < n_cores * _MIN_SPLIT_BYTES
        else df
    )
