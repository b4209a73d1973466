"""Per-column profiles: missing values, distinct counts and whitespace padding."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starhouse.functions.numbers import sum_counts
from starhouse.functions.sketches import distinct_sketch
from starhouse.functions.text import null_if_missing, trim
from starhouse.operators.frames import from_records, alias_columns, union_all
from starhouse.schemas import ENTITIES, TEXT, WEB_EVENTS, Entity, columns
from starhouse.sources.tables import ShopTables


def compute_column_profile(raw: ShopTables) -> DataFrame:
    """Return one row of exact statistics per source column, including columns of empty tables.

    Rows are pre-aggregated by value, so a skewed value is reduced to one row before the shuffle.
    """
    unpivoted_df = union_all(
        _nullify_missing_values(entity, df)
        .unpivot([], None, "column_name", "value")
        .withColumn("table_name", F.lit(entity.raw_table))
        for entity, df in zip(ENTITIES, raw, strict=True)
    )
    value_counts = unpivoted_df.groupBy("table_name", "column_name", "value").agg(
        F.count("*").alias("rows")
    )
    all_columns = from_records(
        unpivoted_df.sparkSession,
        [
            {"table_name": e.raw_table, "column_name": n}
            for e in ENTITIES
            for n in e.fields.names
        ],
        columns(table_name=TEXT, column_name=TEXT),
    )
    value = F.col("value")
    missing_count = sum_counts(F.when(value.isNull(), F.col("rows")))
    metrics = alias_columns(
        row_count=sum_counts("rows"),
        missing_count=missing_count,
        missing_share=missing_count / F.sum("rows"),
        distinct_count=F.count(value),
        padded_count=sum_counts(F.when(value != trim(value), F.col("rows"))),
        max_length=F.max(F.length(value)),
    )
    return (
        union_all([value_counts, all_columns])
        .groupBy("table_name", "column_name")
        .agg(*metrics)
    )


def estimate_distinct_counts(raw: ShopTables) -> DataFrame:
    """Return the non-null count and approximate distinct count of each source column.

    Only HyperLogLog sketches are shuffled, not the values themselves.
    """

    def build_column_stats(column: str) -> Column:
        return F.struct(
            *alias_columns(
                column_name=F.lit(column),
                value_count=F.count(column),
                distinct_estimate=F.hll_sketch_estimate(distinct_sketch(F.col(column))),
            )
        )

    return union_all(
        _nullify_missing_values(entity, df).agg(
            F.lit(entity.raw_table).alias("table_name"),
            F.array(*map(build_column_stats, entity.fields.names)).alias("estimates"),
        )
        for entity, df in zip(ENTITIES, raw, strict=True)
    ).select("table_name", F.inline("estimates"))


def _nullify_missing_values(entity: Entity, df: DataFrame) -> DataFrame:
    """Select the fields as raw strings, replacing missing-value markers (CSV only) with null."""
    if entity is WEB_EVENTS:
        return df.select(*(F.col(name).cast(TEXT) for name in entity.fields.names))
    return df.select(
        *(null_if_missing(name).alias(name) for name in entity.fields.names)
    )
