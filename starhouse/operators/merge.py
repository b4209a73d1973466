"""Upsert and change detection operators."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starhouse.operators.frames import is_small
from starhouse.operators.joins import skew_join
from starhouse.operators.key_filter import BloomFilter

_NUM_HASH_BUCKETS = 256


def upsert(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Insert every source row, fully replacing any target rows it conflicts with.

    Each of ``keys`` is a separate unique constraint, so one source row can replace multiple target
    rows. Null keys never match. The result's ``origin`` is 'kept', 'updated' (the first key exists
    in the target) or 'inserted'. If ``origin`` is not selected, the optimizer prunes its join.
    """
    target_keys = (
        target.select(keys[0]).distinct().withColumn("origin", F.lit("updated"))
    )
    upserted = source.join(target_keys, keys[0], "left").select(
        *target.columns, F.coalesce("origin", F.lit("inserted")).alias("origin")
    )
    retained = _anti_join_keys(target, [source.select(key) for key in keys])
    return retained.withColumn("origin", F.lit("kept")).unionByName(upserted)


def filter_changed_rows(
    target: DataFrame, source: DataFrame, key: str, partition_expr: Column
) -> DataFrame:
    """Return the source rows that would change the target if upserted on ``key``.

    A row is unchanged if its key occurs exactly once in the target, with the same values. The added
    ``parts`` column lists the affected partitions: ``partition_expr`` for the row itself and for
    the target rows it replaces.

    Target rows are reduced to digests and pre-aggregated by key before the shuffle. To avoid
    shuffling unchanged rows, large tables are first compared by per-bucket checksums, then key by
    key within the buckets that differ.
    """
    digest = _digest(source.columns)
    if not is_small(source) and target.select(source.columns).dtypes == source.dtypes:
        bucket_filter = _in_changed_bucket(target, source, key)
        candidates = target.where(bucket_filter), source.where(bucket_filter)
        changed_key_filter = BloomFilter(_find_changed_keys(*candidates, key))
        target, source = (changed_key_filter.split(df, key)[0] for df in candidates)
    target_digests = target.groupBy(key).agg(
        F.when(F.count("*") == 1, F.min(digest)).alias("_digest"),
        F.collect_set(partition_expr).alias("_parts"),
    )
    partitions = F.array_append(F.coalesce("_parts", F.array()), partition_expr)
    changed = source.join(target_digests, key, "left").where(
        ~digest.eqNullSafe(F.col("_digest"))
    )
    return changed.select(*source.columns, partitions.alias("parts"))


def apply_changes(
    target: DataFrame, changes: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the result of upserting ``changes`` into ``target`` in ``row_no`` order.

    A row is retained if and only if no later row matches it on any of ``keys``, so the changes need
    not be applied sequentially. Keys in ``changes`` may be duplicated but must not be null.
    """
    latest_changes = changes
    for key in keys:
        latest_row_nos = (
            changes.groupBy(key).agg(F.max("row_no").alias("row_no")).select("row_no")
        )
        latest_changes = latest_changes.join(latest_row_nos, "row_no", "left_semi")
    retained = _anti_join_keys(target, [changes.select(key).distinct() for key in keys])
    return retained.unionByName(latest_changes.select(target.columns))


def merge_additive_measures(
    target: DataFrame, source: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Merge ``source`` into ``target``, grouping by ``keys`` and summing all other columns."""
    sums = [F.sum(name).alias(name) for name in target.columns if name not in keys]
    return target.unionByName(source).groupBy(*keys).agg(*sums)


def compare_versions(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """Full outer join on ``key``, with the non-key columns in ``before`` and ``after`` structs.

    Keys must be unique on each side; rows with a null key are dropped. A struct is null if the key
    is missing from that side.
    """

    def pack_values(df: DataFrame, name: str) -> DataFrame:
        return df.where(F.col(key).isNotNull()).select(
            key, _non_key_struct(before, key).alias(name)
        )

    return pack_values(before, "before").join(pack_values(after, "after"), key, "full")


def changed_columns(fields: Sequence[str]) -> Column:
    """List the ``fields`` that differ between structs ``before`` and ``after``, comma-separated."""
    return F.concat_ws(
        ",", *(F.when(~F.expr(f"before.{n} <=> after.{n}"), n) for n in fields)
    )


def label_changes(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """Return ``after`` with a ``change`` column set to 'added', 'changed' or 'same'.

    Keys must be unique in ``before``. Null keys never match, so they are labelled 'added'.
    For large tables, keys and digests are shuffled first, and full rows only where those differ.
    """
    if is_small(before) or before.select(after.columns).dtypes != after.dtypes:
        return _join_and_label_changes(before, after, key, after)
    changed_key_filter = BloomFilter(_find_changed_keys(before, after, key))
    candidates, unchanged = changed_key_filter.split(after, key)
    labelled = _join_and_label_changes(
        changed_key_filter.split(before, key)[0], candidates, key, after
    )
    return labelled.unionByName(unchanged.withColumn("change", F.lit("same")))


def _join_and_label_changes(
    before: DataFrame, after: DataFrame, key: str, keys_like: DataFrame
) -> DataFrame:
    previous_values = before.select(key, _non_key_struct(after, key).alias("_before"))
    change_type = (
        F.when(F.col("_before").isNull(), "added")
        .when(F.col("_before") == _non_key_struct(after, key), "same")
        .otherwise("changed")
    )
    joined = skew_join(after, previous_values, key, keys_like=keys_like)
    return joined.select(*after.columns, change_type.alias("change"))


def _digest(column_names: Sequence[str]) -> Column:
    return F.xxhash64(*column_names, *map(F.isnull, column_names))


def _find_changed_keys(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """Return keys that are null or do not occur exactly once per side with the same digest.

    One side's digests are bitwise inverted, so a matching pair XORs to -1 (all bits set).
    """
    digest = _digest(after.columns)
    digests = before.select(key, digest).union(after.select(key, F.bitwise_not(digest)))
    is_unchanged = F.expr("count(*) = 2 AND bit_xor(digest) = -1 AS paired")
    keys = digests.toDF("key", "digest").groupBy("key").agg(is_unchanged)
    return keys.where("key IS NULL OR NOT paired").select("key")


def _in_changed_bucket(target: DataFrame, source: DataFrame, key: str) -> Column:
    """Build a predicate for keys that are null or in a hash bucket with mismatched checksums."""
    bucket_id = F.pmod(F.hash(key), F.lit(_NUM_HASH_BUCKETS))
    digest = _digest(source.columns).cast("decimal(20,0)")
    digests = source.select(bucket_id, digest).union(target.select(bucket_id, -digest))
    deltas = (
        digests.toDF("slice", "digest")
        .groupBy("slice")
        .agg(F.sum("digest").alias("rest"))
    )
    changed_buckets = [row.slice for row in deltas.where("rest != 0").collect()]
    return (
        F.lit(True)
        if len(changed_buckets) == _NUM_HASH_BUCKETS
        else F.isnull(key) | bucket_id.isin(changed_buckets)
    )


def _anti_join_keys(target: DataFrame, key_tables: Sequence[DataFrame]) -> DataFrame:
    unmatched = target
    for keys in key_tables:
        unmatched = skew_join(
            unmatched, keys, keys.columns, "left_anti", keys_like=target
        )
    return unmatched.select(target.columns)


def _non_key_struct(df: DataFrame, key: str) -> Column:
    return F.struct(*(name for name in df.columns if name != key))
