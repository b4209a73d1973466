"""Bloom filters that isolate the few rows a join or window can affect, to shuffle only those."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starhouse.operators.frames import estimated_bytes, unique_column_name
from starhouse.sources.scratch import materialize

MAX_WORDS = 1 << 20

_KEYS_PER_WORD = 4
_BITS_PER_KEY = 4
_HASH_BYTES = 8


class BloomFilter:
    """A Bloom filter over the single column of ``keys_df``, as a broadcast table of 64-bit words.

    It has no false negatives, even for null, and a false positive rate of about 1%. The table is
    capped at ``MAX_WORDS`` rows; exceeding that capacity only raises the false positive rate.
    """

    def __init__(self, keys_df: DataFrame):
        (field,) = keys_df.schema
        hashes_df = materialize(
            keys_df.select(F.xxhash64(keys_df[0]).alias("hash")), "key-hashes"
        )
        self._type = field.dataType
        self._size = min(
            MAX_WORDS, estimated_bytes(hashes_df) // (_HASH_BYTES * _KEYS_PER_WORD) + 1
        )
        word_index, bitmask = self._place("hash")
        self._words = hashes_df.groupBy(word_index).agg(
            F.bitwise_not(F.bit_or(bitmask))
        )

    def mark(self, rows: DataFrame, key: Column, name: str) -> DataFrame:
        """Add a boolean column ``name`` that is false only where ``key`` is definitely absent."""
        return self.mark_hashed(rows.withColumn(name, self.hash(key)), name, name)

    def hash(self, key: Column) -> Column:
        """Cast ``key`` to the filter's key type and hash it."""
        return F.xxhash64(key.cast(self._type))

    def mark_hashed(self, rows: DataFrame, hash_col: str, name: str) -> DataFrame:
        """Like :meth:`mark`, but use the key's precomputed :meth:`hash` from ``hash_col``."""
        index_col = unique_column_name("word", rows)
        unset_bits_col = unique_column_name("unset", rows)
        word_index, bitmask = self._place(hash_col)
        return (
            rows.join(
                F.broadcast(self._words.toDF(index_col, unset_bits_col)),
                word_index == F.col(index_col),
                "left",
            )
            .withColumn(name, F.col(unset_bits_col).bitwiseAND(bitmask).eqNullSafe(0))
            .drop(index_col, unset_bits_col)
        )

    def split(self, rows: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
        """Split ``rows`` into possible matches on ``key`` and definite non-matches."""
        match_col = unique_column_name("passes", rows)
        flagged_df = self.mark(rows, F.col(key), match_col)
        return flagged_df.where(F.col(match_col)).drop(match_col), flagged_df.where(
            ~F.col(match_col)
        ).drop(match_col)

    def _place(self, hash_col: str) -> tuple[Column, Column]:
        """Return a hash's word index (high 32 bits) and bitmask (6-bit slices of the low bits)."""
        bit_exprs = (
            f"shiftleft(1L, int(({hash_col} >> {6 * n}) & 63))"
            for n in range(_BITS_PER_KEY)
        )
        return F.shiftrightunsigned(hash_col, 32) % self._size, F.expr(
            " | ".join(bit_exprs)
        )


def build_duplicate_key_filter(rows: DataFrame, key: Column) -> BloomFilter:
    """Build a Bloom filter of duplicate ``key`` values, treating nulls as equal."""
    return BloomFilter(
        rows.groupBy(key.alias("key")).count().where("count > 1").select("key")
    )


def build_unmatched_key_filter(
    foreign_keys: DataFrame, dimension_keys: DataFrame
) -> BloomFilter:
    """Build a Bloom filter of null or unmatched foreign keys from two single-column DataFrames."""
    combined_df = foreign_keys.select("*", F.lit(False)).union(
        dimension_keys.select("*", F.lit(True))
    )
    keys_df = (
        combined_df.toDF("key", "listed")
        .groupBy("key")
        .agg(F.max("listed").alias("listed"))
    )
    return BloomFilter(keys_df.where("key IS NULL OR NOT listed").select("key"))


class KeyMembership:
    """Check which ``foreign_keys`` exist in ``dimension_keys``, leaving only a few undetermined.

    Both DataFrames have a single column of the same type. A foreign key that is absent from the
    Bloom filter of unmatched keys exists in the dimension. Any other is unmatched, unless it also
    hits a second filter, built from the dimension keys that are false positives of the first.
    """

    def __init__(self, foreign_keys: DataFrame, dimension_keys: DataFrame):
        self._unlisted = build_unmatched_key_filter(foreign_keys, dimension_keys)
        self._lookalikes = BloomFilter(
            self._unlisted.split(dimension_keys.toDF("key"), "key")[0]
        )

    def mark(self, rows: DataFrame, key: Column, name: str) -> DataFrame:
        """Add a boolean column ``name`` indicating whether ``key`` exists in the dimension.

        ``key`` must be among ``foreign_keys``. The column is null where a join is needed to decide.
        """
        collision_col = unique_column_name("alike", rows)
        flagged_df = self._lookalikes.mark_hashed(
            rows.withColumn(name, self._unlisted.hash(key)), name, collision_col
        )
        flagged_df = self._unlisted.mark_hashed(flagged_df, name, name)
        is_member = F.when(~F.col(name), True).when(~F.col(collision_col), False)
        return flagged_df.withColumn(name, is_member).drop(collision_col)
