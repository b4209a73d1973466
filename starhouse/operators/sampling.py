"""Deterministic stratified sampling with a fixed sample size per group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starhouse.operators.numbering import top_per_group


def sample_per_group(df: DataFrame, by: Sequence[str], n: int, seed: int) -> DataFrame:
    """Sample up to ``n`` rows per group without replacement, adding ``draw_no`` and ``group_rows``.

    Each row gets an exponentially distributed sort key, derived from a hash of the seed and its
    values, and the ``n`` smallest are selected. The sample is therefore uniform and independent of
    partitioning and row order. The ``by`` columns must not be null.

    Duplicate rows are aggregated to a count. Of ``c`` duplicates only the ``n`` smallest sort keys
    matter, and the k-th smallest exceeds the previous by an exponential with rate ``c - k + 1``.
    """
    row_counts = (
        df.groupBy(*df.columns)
        .agg(F.count("*").alias("_copies"))
        .withColumn(
            "_hash", F.xxhash64(F.lit(seed), *df.columns, *map(F.isnull, df.columns))
        )
    )

    def draw_exponential_gap(k: Column) -> Column:
        uniform = (F.shiftrightunsigned(F.xxhash64("_hash", k), 11) + 1) / 2**53
        return -F.log(uniform) / (F.col("_copies") - k + 1)

    copy_indices = F.sequence(F.lit(1), F.least(F.lit(n), "_copies"))
    sort_key = F.aggregate(
        F.sequence(F.lit(1), "_copy"),
        F.lit(0.0),
        lambda acc, k: acc + draw_exponential_gap(k),
    )
    candidates = row_counts.withColumn("_copy", F.explode(copy_indices)).withColumn(
        "_finish", sort_key
    )
    sampled = top_per_group(candidates, "draw_no", by, ["_finish", *df.columns], n)
    group_sizes = df.groupBy(*by).agg(F.count("*").alias("group_rows"))
    value_cols = [name for name in df.columns if name not in by]
    return sampled.join(group_sizes, list(by)).select(
        *by, "draw_no", "group_rows", *value_cols
    )
