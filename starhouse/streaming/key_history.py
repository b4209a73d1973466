"""Track how often each key in a micro-batch occurred in all earlier batches.

A running count per key is kept in Spark's state store, so batch cost is independent of history
length. The count uses partial aggregation, so a hot key is shuffled once per task. The updated
counts are emitted to the sink as extra rows in the same batch.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starhouse.operators.frames import alias_columns, union_all

_RUNNING_COUNT = "_running_count"


def with_key_history(stream_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Union the stream with its running counts by ``keys``. Null keys are counted too."""
    return union_all(
        [stream_df, stream_df.groupBy(*keys).agg(F.count("*").alias(_RUNNING_COUNT))]
    )


def get_batch_rows(batch_df: DataFrame) -> DataFrame:
    """Return the batch's data rows, without the running counts."""
    return batch_df.where(F.isnull(_RUNNING_COUNT)).drop(_RUNNING_COUNT)


def get_key_history(
    batch_df: DataFrame, keys: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return each key in the batch with its cumulative counts, ``rows_before`` and ``rows_after``.

    ``aggregates`` are computed over the key's rows in this batch, and must ignore nulls.
    """
    rows_after = F.max(_RUNNING_COUNT)
    rows_before = rows_after - F.count_if(F.isnull(_RUNNING_COUNT))
    agg_exprs = alias_columns(
        rows_before=rows_before, rows_after=rows_after, **aggregates
    )
    return batch_df.groupBy(*keys).agg(*agg_exprs)
