"""Many-to-one joins that handle data skew by salting hot keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starhouse.operators.frames import is_small, unique_column_name

HOT_KEY_ROWS = 10_000
HOT_PARTITION_SHARE = 0.25

_SAMPLE_FRACTION = 0.001
_MIN_SALTS = 64


def skew_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    *,
    keys_like: DataFrame | None = None,
    hot: Sequence[int] | None = None,
    salt_by: Sequence[str] | None = None,
) -> DataFrame:
    """Join a skewed ``df`` to ``lookup_df`` with a left, inner, semi or anti join.

    Uses a plain join if a side fits under Spark's broadcast threshold. Otherwise each hot key is
    salted across many partitions, and only the ``lookup_df`` rows for those keys are replicated.
    The result equals ``df.join(lookup_df, on, how)`` regardless of which keys are treated as hot.

    Detecting hot keys takes an extra scan of the join keys. If ``df`` is expensive to compute, pass
    a cheaper DataFrame with similar keys as ``keys_like``, or hashes from :func:`detect_hot_keys`
    as ``hot``. ``salt_by`` names narrow columns that distinguish rows within a key, so other
    columns can still be pruned. It defaults to ``row_no`` if present, otherwise all columns.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    if is_small(lookup_df):
        hot = []
    elif hot is None:
        (hot,) = detect_hot_keys(df if keys_like is None else keys_like, join_keys)
    if not hot:
        return df.join(lookup_df, join_keys, how)

    salt_col = unique_column_name("salt", df, lookup_df)
    num_salts = F.when(
        is_hot_key(join_keys, hot), max(_MIN_SALTS, _shuffle_partitions(df))
    ).otherwise(1)
    salted_df = df.withColumn(salt_col, F.pmod(_row_hash(df, salt_by), num_salts))
    replicated_df = lookup_df.withColumn(
        salt_col, F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted_df.join(replicated_df, [*join_keys, salt_col], how).drop(salt_col)


def detect_hot_keys(df: DataFrame, *keys: Sequence[str]) -> list[list[int]]:
    """Return the hot key hashes for each list of key columns, using one pass over a sample.

    A value is hot if it has at least ``HOT_KEY_ROWS`` rows and would fill ``HOT_PARTITION_SHARE``
    of an average shuffle partition. This bounds each list in proportion to the partition count.
    """
    hashes_df = df.select(
        F.array(*(F.xxhash64(*columns) for columns in keys)).alias("hashes")
    )
    if is_small(df.select(*{column for columns in keys for column in columns})):
        return [[] for _ in keys]
    counts_df = (
        hashes_df.sample(_SAMPLE_FRACTION, seed=0)
        .select(F.posexplode("hashes").alias("key_no", "key_hash"))
        .groupBy("key_no", "key_hash")
        .count()
    )
    rows_per_partition = counts_df.agg(
        F.sum("count") / len(keys) / _shuffle_partitions(df)
    ).scalar()
    threshold = F.greatest(
        rows_per_partition * HOT_PARTITION_SHARE, F.lit(HOT_KEY_ROWS * _SAMPLE_FRACTION)
    )
    hot_keys = counts_df.where(F.col("count") >= threshold).collect()
    return [
        [row.key_hash for row in hot_keys if row.key_no == key_no]
        for key_no in range(len(keys))
    ]


def is_hot_key(keys: Sequence[str], hot: Sequence[int]) -> Column:
    """Return whether a row's key is among those found by :func:`detect_hot_keys`."""
    return F.xxhash64(*keys).isin(list(hot))


def find_unmatched_keys(
    df: DataFrame, foreign_key: str, lookup_df: DataFrame, lookup_key: str
) -> DataFrame:
    """Return the ``key_value`` and ``row_count`` of each foreign key missing from ``lookup_df``.

    Null keys never match. Rows are aggregated before the join, so hot keys cannot skew it.
    """
    counts_df = df.groupBy(F.col(foreign_key).alias("key_value")).agg(
        F.count("*").alias("row_count")
    )
    lookup_keys_df = lookup_df.select(F.col(lookup_key).alias("key_value")).distinct()
    return counts_df.join(lookup_keys_df, "key_value", "left_anti")


def _shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _row_hash(df: DataFrame, columns: Sequence[str] | None) -> Column:
    """Return a per-row hash that is deterministic across task retries.

    With a random salt, a retry could drop or duplicate rows. Without a row number, the input
    partition id is used to distinguish exact duplicates.
    """
    if columns is None and "row_no" in df.columns:
        return F.hash("row_no")
    return F.hash(F.spark_partition_id(), *(columns or df.columns))
