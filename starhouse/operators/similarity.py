"""An exact similarity self-join for strings within edit distance 1, without a cross join."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starhouse.operators.frames import alias_columns, union_all
from starhouse.operators.joins import skew_join
from starhouse.sources.scratch import materialize

_TILE_ROWS = 256


def pairs_within_one_edit(
    df: DataFrame, key: str, text_col: str, by: Sequence[str]
) -> DataFrame:
    """Return all row pairs that match on ``by`` and are within edit distance 1 on ``text_col``.

    An edit inserts, deletes or substitutes one code point. The result has the lower and higher
    ``key`` (suffixed ``_a`` and ``_b``), the ``by`` columns and the ``distance``. Keys must be
    unique, and none of the columns may be null.

    Pairs come from equi-joins that yield only true matches, so the cost scales with the input and
    output size, however large a single ``by`` group or string is. Rows with the same string are
    salted into tiles to distribute their pairs across tasks.
    """
    records = materialize(
        df.select(*by, *alias_columns(_key=F.col(key), _text=F.col(text_col))), "texts"
    )
    text_counts = records.groupBy(*by, "_text").agg(
        *alias_columns(count=F.count("*"), _key=F.min("_key"))
    )
    exact_matches = text_counts.where(F.col("count") > 1).select(
        *by, "_text", *alias_columns(_other=F.col("_text"), distance=F.lit(0))
    )
    candidates = materialize(
        _filter_by_prefix_or_suffix(text_counts.drop("count"), by), "texts"
    )
    fuzzy_matches = _find_one_edit_pairs(candidates, by).withColumn(
        "distance", F.lit(1)
    )

    join_keys = [*by, "_text"]
    salt = F.pmod(F.xxhash64("_key"), F.coalesce("_tiles", F.lit(1)))
    hot_texts = text_counts.where(F.col("count") > _TILE_ROWS).select(
        *join_keys, F.ceil(F.col("count") / _TILE_ROWS).alias("_tiles")
    )
    hot_texts = materialize(hot_texts, "texts")
    salted = skew_join(records, hot_texts, join_keys).select(
        *join_keys, "_key", salt.alias("_tile")
    )
    all_salts = F.explode(F.sequence(F.lit(0), F.coalesce("_tiles", F.lit(1)) - 1))
    text_pairs = (
        union_all([exact_matches, fuzzy_matches])
        .join(hot_texts.withColumnRenamed("_text", "_other"), [*by, "_other"], "left")
        .withColumn("_tile", all_salts)
    )
    replicated = skew_join(records, text_pairs, join_keys, "inner").select(
        *by,
        "distance",
        "_tile",
        *alias_columns(_text=F.col("_other"), _partner=F.col("_key")),
    )
    # Repartition explicitly: Spark sizes tasks by their input, which ignores this join's fan-out.
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pair_keys = {
        f"{key}_a": F.least("_key", "_partner"),
        f"{key}_b": F.greatest("_key", "_partner"),
    }
    return (
        replicated.repartition(num_partitions, *join_keys, "_tile")
        .join(salted, [*join_keys, "_tile"])
        .where("distance = 1 OR _key < _partner")
        .select(*alias_columns(**pair_keys), *by, "distance")
    )


def _filter_by_prefix_or_suffix(texts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Prune strings that cannot match, to avoid exploding them into one row per character.

    A single edit leaves half of the shorter string intact, as a prefix or suffix of the other.
    Each string emits both hashes twice: as the shorter string of a pair and as the longer one.
    """
    affix_hashes = []
    for shorter_len in (F.length("_text"), F.length("_text") - 1):
        prefix_len = F.shiftright(shorter_len, 1)
        affix_hashes.append(
            F.xxhash64(*by, shorter_len, F.lit("head"), F.left("_text", prefix_len))
        )
        affix_hashes.append(
            F.xxhash64(
                *by,
                shorter_len,
                F.lit("tail"),
                F.right("_text", shorter_len - prefix_len),
            )
        )
    signatures = texts.withColumn("_half", F.explode(F.array(*affix_hashes)))
    shared_hashes = (
        signatures.groupBy("_half").count().where(F.col("count") > 1).select("_half")
    )
    return (
        skew_join(signatures, shared_hashes, "_half", "left_semi")
        .drop("_half")
        .distinct()
    )


def _find_one_edit_pairs(texts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return each (``_text``, ``_other``) pair at edit distance 1 exactly once.

    A deletion variant is a string with one character removed. For a substitution, both strings have
    the same variant at that position. For an insertion, a variant of the longer string equals the
    shorter one. Variants are joined by hash, so the final Levenshtein check only removes hash
    collisions. Strings that match on a variant differ in one character, so the alphabet size
    bounds the fan-out.
    """
    deletion_hashes, full_hashes = _compute_deletion_and_full_hashes(texts, by)
    other_hashes = deletion_hashes.withColumnRenamed("_key", "_other_key")
    substitutions = deletion_hashes.join(other_hashes, ["_hash", "_at"]).where(
        "_key < _other_key"
    )
    insertions = full_hashes.join(other_hashes, "_hash")
    return (
        union_all(
            pairs.select("_key", "_other_key") for pairs in (substitutions, insertions)
        )
        .distinct()
        .join(texts, "_key")
        .join(texts.selectExpr("_key AS _other_key", "_text AS _other"), "_other_key")
        .where(F.levenshtein("_text", "_other", 1) == 1)
        .select(*by, "_text", "_other")
    )


def _compute_deletion_and_full_hashes(
    texts: DataFrame, by: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Return the ``_hash`` of each string with position ``_at`` deleted, and of each full string.

    A string's hash is the XOR of its (character, position) hashes. A deletion shifts the following
    characters left by one, so a running XOR hashes all deletion variants in linear time.
    """

    def hash_char(char: Column, position: Column) -> Column:
        return F.xxhash64(char, position)

    chars = F.array_remove(F.split("_text", ""), "")
    full_hash = F.aggregate(F.transform(chars, hash_char), F.lit(0).cast("long"), _xor)

    char_hash, shifted_hash = (
        hash_char(F.col("_letter"), F.col("_at") - shift) for shift in (0, 1)
    )
    text_window = Window.partitionBy("_key")
    full_shifted_hash = F.bit_xor(shifted_hash).over(text_window)
    prefix_correction = F.bit_xor(_xor(shifted_hash, char_hash)).over(
        text_window.orderBy("_at")
    )
    deletion_hash = _xor(_xor(full_shifted_hash, prefix_correction), char_hash)
    exploded = texts.select(*by, "_key", F.posexplode(chars).alias("_at", "_letter"))
    return (
        exploded.select("_key", "_at", F.xxhash64(*by, deletion_hash).alias("_hash")),
        texts.select("_key", F.xxhash64(*by, full_hash).alias("_hash")),
    )


def _xor(left: Column, right: Column) -> Column:
    return left.bitwiseXOR(right)
