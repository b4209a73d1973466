"""Mergeable, bounded-size sketches for approximate counts and quantiles."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# 2^14 HyperLogLog buckets take at most 16 KB and have a standard error of 0.8%.
_DISTINCT_BITS = 14
# A KLL sketch of this size has a worst-case rank error of about 0.02%.
_QUANTILE_SKETCH_SIZE = 16_384
# With this many counters, a frequent value's count is off by less than 0.04% of the rows.
_MAX_ITEMS_TRACKED = 10_000


def distinct_sketch(value: Column) -> Column:
    """Aggregate non-null values into an HLL sketch, hashing first so empty strings are counted."""
    return F.hll_sketch_agg(
        F.when(value.isNotNull(), F.xxhash64(value)), _DISTINCT_BITS
    )


def quantile_sketch(value: Column) -> Column:
    """Aggregate integers into a KLL sketch, whose quantiles are always values from the input."""
    return F.kll_sketch_agg_bigint(value, _QUANTILE_SKETCH_SIZE)


def approx_most_frequent(value: Column, n: int) -> Column:
    """Aggregate the approximate top ``n`` values by frequency as (``item``, ``count``) structs."""
    return F.call_function(
        "approx_top_k", value, F.lit(n), F.lit(max(n, _MAX_ITEMS_TRACKED))
    )
