"""Load: merge the clean tables into the star schema, dimensions before facts."""

from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starhouse.operators.frames import (
    cast_to_schema,
    distinct_values,
    is_small,
    union_all,
)
from starhouse.operators.key_filter import BloomFilter
from starhouse.operators.merge import filter_changed_rows, upsert
from starhouse.operators.numbering import number_rows_by_bitmap
from starhouse.schemas import DIMENSIONS, ENTITIES, FACTS, ORDERS, Entity
from starhouse.session import run_concurrently
from starhouse.sources.scratch import materialize, scratch_scope
from starhouse.sources.store import Store
from starhouse.sources.tables import ShopTables

WAREHOUSE_TABLES = {
    entity.warehouse_table: entity.warehouse_schema for entity in ENTITIES
}

LOADED = "loaded"
REFUSED = "refused"
SKIPPED = "skipped"


class TableLoad(NamedTuple):
    """Load outcome and row counts for one table. Blocking rows have a null in a required column."""

    table_name: str
    offered_rows: int
    blocking_rows: int
    outcome: str


class LoadRejectedError(ValueError):
    """Raised when source rows for a warehouse table have a null in a required column."""

    def __init__(self, table_load: TableLoad):
        super().__init__(
            f"{table_load.table_name} was not loaded: {table_load.blocking_rows} of {table_load.offered_rows} rows "
            "have a null in a required column"
        )
        self.load = table_load


def open_warehouse(spark: SparkSession, path: str) -> Store:
    """Open the store containing the two dimension tables and two fact tables."""
    return Store(spark, path, WAREHOUSE_TABLES)


def read_star_schema(warehouse: Store) -> ShopTables:
    """Read the four warehouse tables."""
    return ShopTables(*(warehouse.read(entity.warehouse_table) for entity in ENTITIES))


def order_month() -> Column:
    """Return the monthly partition key of the orders fact table, such as '2025-03'."""
    return F.coalesce(F.col("order_date").cast("string").substr(1, 7), F.lit("undated"))


def load(
    clean_store: Store,
    warehouse: Store,
    entities: Sequence[Entity] = ENTITIES,
    commit: bool = True,
    on_dimensions_loaded: Callable[[], None] | None = None,
) -> list[TableLoad]:
    """Load the clean tables of ``entities`` and return the outcome for each.

    A table with blocking rows is rejected and later tables are skipped; earlier tables are still
    loaded. With ``commit=False``, changes are staged and visible only to this ``warehouse`` object.
    """
    loads = validate_loads(clean_store, entities)
    merges = {
        entity.name: partial(
            _merge, entity, clean_store.read(entity.clean_table), warehouse
        )
        for entity, table_load in zip(entities, loads, strict=True)
        if table_load.outcome == LOADED and table_load.offered_rows
    }

    def load_tables(group: Sequence[Entity]) -> None:
        run_concurrently(
            warehouse.spark, {e.name: merges[e.name] for e in group if e.name in merges}
        )
        if commit:
            warehouse.commit()

    load_tables(DIMENSIONS)
    if on_dimensions_loaded:
        on_dimensions_loaded()
    load_tables(FACTS)
    return loads


def validate_loads(
    clean_store: Store, entities: Sequence[Entity] = ENTITIES
) -> list[TableLoad]:
    """Determine which tables can be loaded, before anything is written.

    The null check is pushed down to the Parquet scan, where statistics prune null-free row groups.
    """
    violations = union_all(
        clean_store.read(entity.clean_table)
        .where(" OR ".join(f"{column} IS NULL" for column in entity.required))
        .select(F.lit(entity.name).alias("entity"))
        for entity in entities
    )
    violation_counts = dict(violations.groupBy("entity").count().collect())
    loads: list[TableLoad] = []
    for entity in entities:
        blocking_rows = violation_counts.get(entity.name, 0)
        outcome = (
            SKIPPED
            if find_rejected_load(loads)
            else REFUSED if blocking_rows else LOADED
        )
        source_count = clean_store.row_count(entity.clean_table)
        loads.append(
            TableLoad(entity.warehouse_table, source_count, blocking_rows, outcome)
        )
    return loads


def find_rejected_load(loads: Sequence[TableLoad]) -> TableLoad | None:
    """Return the rejected table load, if any."""
    return next(
        (table_load for table_load in loads if table_load.outcome == REFUSED), None
    )


def _merge(entity: Entity, offered: DataFrame, warehouse: Store) -> None:
    table = entity.warehouse_table
    schema = entity.warehouse_schema
    target = warehouse.read(table).select(schema.names)
    if entity is ORDERS:
        _merge_by_month(cast_to_schema(offered, schema), target, warehouse)
    elif entity.unique:
        warehouse.replace(
            table, upsert(target, cast_to_schema(offered, schema), entity.unique)
        )
    else:
        with scratch_scope(warehouse.spark, "event-ids"):
            warehouse.replace(table, _assign_surrogate_ids(offered, target))


def _merge_by_month(offered: DataFrame, target: DataFrame, warehouse: Store) -> None:
    """Upsert orders, rewriting only the old and new monthly partitions of changed orders, if any.

    A fact table that was imported unpartitioned is partitioned by month on its first load.
    """
    table = ORDERS.warehouse_table
    both_small = is_small(target) and is_small(offered)
    if not (warehouse.parts(table) and warehouse.is_divided(table)):
        months = {partition.key for partition in warehouse.parts(table)}
        keys = ORDERS.unique
        with scratch_scope(warehouse.spark, "offered-orders"):
            merged = (
                _upsert_orders(target, offered)
                if months
                else upsert(target, offered, keys)
            )
            warehouse.replace_keys(
                table, months, merged, order_month(), gather=both_small
            )
        return
    with scratch_scope(warehouse.spark, "changed-orders"):
        changed_rows = filter_changed_rows(
            target, offered, ORDERS.record_key, order_month()
        )
        changes = materialize(changed_rows, "rows")
        if months := distinct_values(changes, F.explode("parts")):
            affected = warehouse.read_keys(table, months).select(target.columns)
            merged = _upsert_orders(affected, changes)
            warehouse.replace_keys(
                table, months, merged, order_month(), gather=both_small
            )


def _upsert_orders(target: DataFrame, changes: DataFrame) -> DataFrame:
    """Upsert orders. For large inputs, a Bloom filter lets unaffected target rows skip the join."""
    key = ORDERS.record_key
    if is_small(target) or is_small(changes.select(key)):
        return upsert(target, changes, ORDERS.unique)
    candidates, unaffected = BloomFilter(changes.select(key)).split(target, key)
    merged = upsert(candidates, changes, ORDERS.unique)
    return merged.unionByName(unaffected.withColumn("origin", F.lit("kept")))


def _assign_surrogate_ids(snapshot: DataFrame, target: DataFrame) -> DataFrame:
    """Assign ids above the current maximum. Events lack a natural key, so are fully refreshed."""
    max_id = target.agg(F.greatest(F.max("id"), F.lit(0))).scalar()
    return number_rows_by_bitmap(snapshot, "id").withColumn("id", F.col("id") + max_id)
