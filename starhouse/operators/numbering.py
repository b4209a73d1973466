"""Row numbers, running totals and rankings that avoid sorting an entire group in one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starhouse.operators.frames import is_small
from starhouse.sources.scratch import materialize

MAX_BITMAP_WORDS = 1 << 21

_BLOCK_BITS = 16
_ZONE_BITS = 24
_SLICES_PER_GROUP = 256


def number_rows(
    rows: DataFrame,
    name: str,
    order: Sequence[str] = ("row_no",),
    by: Sequence[str] = (),
) -> DataFrame:
    """Add column ``name`` with consecutive row numbers, starting at 1 in each ``by`` group.

    See :func:`running_totals` for the requirements on ``order`` and ``by``.
    """
    return running_totals(rows, {name: F.lit(1)}, order, by)


def number_rows_by_bitmap(rows: DataFrame, name: str) -> DataFrame:
    """Number rows in order of a unique ``row_no``, without shuffling them where possible.

    Broadcasts a bitmap of the ``row_no`` values, with a cumulative row count per 64-bit word.
    Falls back to :func:`number_rows` if the input is small or needs over ``MAX_BITMAP_WORDS``.
    """
    word_index = F.shiftright("row_no", 6)
    if (
        is_small(rows)
        or rows.agg(F.approx_count_distinct(word_index)).first()[0] > MAX_BITMAP_WORDS
    ):
        return number_rows(rows, name)
    bitmask = F.expr("bit_or(shiftleft(1L, int(row_no & 63))) AS _used")
    bitmap = materialize(
        rows.groupBy(word_index.alias("_word")).agg(bitmask), "row-numbers"
    )
    cumulative_counts = running_totals(
        bitmap, {"_through": F.bit_count("_used")}, ["_word"]
    )
    row_number = F.expr(
        "_through - bit_count(_used & shiftleft(-2L, int(row_no & 63)))"
    )
    joined = rows.join(F.broadcast(cumulative_counts), word_index == F.col("_word"))
    return joined.select(*rows.columns, row_number.alias(name))


def running_totals(
    rows: DataFrame,
    measures: Mapping[str, Column],
    order: Sequence[str] = ("row_no",),
    by: Sequence[str] = (),
) -> DataFrame:
    """Add an inclusive running total of each named measure within each ``by`` group.

    The last ``order`` column is a 64-bit integer that uniquely orders the rows. Any preceding ones
    identify coarser groups, such as files. These columns and the measures must not be null.

    The integer's high bits partition the rows into blocks of at most 2^16 rows, and the blocks into
    zones of at most 2^24 blocks. Running totals are computed per block, then offset by the totals
    of the preceding blocks and zones. This bounds every window regardless of skew. Results depend
    only on the values, so they are deterministic across task retries.
    """

    def running_sum(
        measure: Column, partition_by: Sequence[str], order_by: Sequence[str]
    ) -> Column:
        window = Window.partitionBy(*partition_by).orderBy(*order_by)
        return F.sum(measure).over(window.rowsBetween(Window.unboundedPreceding, 0))

    def sum_preceding(partition_by: Sequence[str], order_by: Sequence[str]) -> Column:
        return F.array(
            *(
                running_sum(F.col(n), partition_by, order_by) - F.col(n)
                for n in measures
            )
        )

    *leading_cols, position_col = order
    block_keys = [*by, *leading_cols, "_block"]
    zone_keys = [*by, *leading_cols, "_zone"]
    # Keep _block non-nullable, or each join would get a different null filter and its own scan.
    blocked = rows.withColumn(
        "_block", F.shiftright(F.zeroifnull(position_col), _BLOCK_BITS)
    )
    block_totals = (
        blocked.groupBy(block_keys)
        .agg(*(F.sum(measure).alias(name) for name, measure in measures.items()))
        .withColumn("_zone", F.shiftright("_block", _ZONE_BITS))
    )
    zone_offsets = (
        block_totals.groupBy(zone_keys)
        .agg(*(F.sum(name).alias(name) for name in measures))
        .select(
            *zone_keys,
            sum_preceding(by, [*leading_cols, "_zone"]).alias("_before_zone"),
        )
    )
    block_offsets = block_totals.select(
        *block_keys,
        "_zone",
        sum_preceding(zone_keys, ["_block"]).alias("_before_block"),
    )
    local_totals = F.array(
        *(
            running_sum(measure, block_keys, [position_col])
            for measure in measures.values()
        )
    )
    totals = (
        F.expr(f"_before_zone[{i}] + _before_block[{i}] + _within[{i}]").alias(name)
        for i, name in enumerate(measures)
    )
    # Without the hint, Spark overestimates the small offsets table and broadcasts the input rows.
    return (
        blocked.withColumn("_within", local_totals)
        .join(
            block_offsets.join(zone_offsets, zone_keys).hint("shuffle_hash"), block_keys
        )
        .select(*rows.columns, *totals)
    )


def top_per_group(
    rows: DataFrame, name: str, by: Sequence[str], order: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the top ``n`` rows per group, with their rank in column ``name``.

    For ``n`` up to ``spark.sql.optimizer.windowGroupLimitThreshold``, Spark limits each group to
    ``n`` rows per task before the shuffle, so no task receives an entire large group. Above the
    threshold, groups are salted and the limit is applied to each salt bucket first.
    """

    def take_top_n(df: DataFrame, *partition_by: Column | str) -> DataFrame:
        rank = F.row_number().over(Window.partitionBy(*partition_by).orderBy(*order))
        return df.withColumn(name, rank).where(F.col(name) <= n)

    if n > int(
        rows.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        rows = take_top_n(
            rows, *by, F.pmod(F.xxhash64(*rows.columns), _SLICES_PER_GROUP)
        )
    return take_top_n(rows, *by)
