"""Storage for labelled rows: clean rows for loading, and rejected rows with their reason."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starhouse.operators.frames import cast_to_schema, alias_columns, union_all
from starhouse.operators.rules import rejected
from starhouse.schemas import ENTITIES, Entity, with_rejection_columns
from starhouse.sources.store import Store

CLEANED_TABLES = {
    **{entity.clean_table: entity.clean_schema for entity in ENTITIES},
    **{
        entity.reject_table: with_rejection_columns(entity.clean_schema)
        for entity in ENTITIES
    },
}


def open_cleaned(spark: SparkSession, path: str) -> Store:
    """Open the store that holds a clean table and a reject table for each entity."""
    return Store(spark, path, CLEANED_TABLES)


def write_clean_and_rejects(
    labelled_df: DataFrame,
    store: Store,
    clean_table: str,
    reject_table: str,
    append: bool = False,
) -> None:
    """Write clean rows to one table and rejected rows to the other, computing them only once.

    Unless ``append`` is set, both tables are overwritten, even if one receives no rows.
    """
    schema = store.schemas[reject_table]
    is_clean = F.col("reason").isNull()
    timestamped_df = labelled_df.withColumn(
        "rejected_at", F.when(~is_clean, F.current_timestamp())
    )
    split_parts = store.write_split(
        clean_table, cast_to_schema(timestamped_df, schema), is_clean
    )
    for table, parts in zip((clean_table, reject_table), split_parts, strict=True):
        store.set_parts(table, store.parts(table) + parts if append else parts)


def quarantine(labelled_df: DataFrame, store: Store, reject_table: str) -> None:
    """Append only the rejected rows to a quarantine table."""
    store.append(
        reject_table,
        rejected(labelled_df).withColumn("rejected_at", F.current_timestamp()),
    )


def write_entity(labelled_df: DataFrame, store: Store, entity: Entity) -> None:
    """Overwrite the entity's clean and reject tables."""
    write_clean_and_rejects(labelled_df, store, entity.clean_table, entity.reject_table)


def read_labelled(store: Store, clean_table: str, reject_table: str) -> DataFrame:
    """Union the stored clean and rejected rows; ``reason`` is null for clean rows."""
    return union_all(
        [store.read(clean_table), store.read(reject_table).drop("rejected_at")]
    )


def read_rejects(store: Store) -> DataFrame:
    """Union all four reject tables, with each row's id (user id for events) as ``record_key``."""
    return union_all(
        store.read(entity.reject_table).select(
            *alias_columns(
                reject_table=F.lit(entity.reject_table),
                record_key=F.col(entity.record_key),
            ),
            "reason",
            "rejected_at",
        )
        for entity in ENTITIES
    )
