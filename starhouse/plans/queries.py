"""Run individual stages of the daily job against a data directory without modifying its tables.

Each job works on a shallow clone of the stored state in shared scratch space. The clone references
the original files, so no data is copied.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starhouse.cleaning.quarantine import open_cleaned
from starhouse.cleaning.queries import clean_entity
from starhouse.operators.frames import from_records, alias_columns, union_all
from starhouse.operators.numbering import number_rows
from starhouse.plans.load import (
    WAREHOUSE_TABLES,
    LoadRejectedError,
    load,
    open_warehouse,
)
from starhouse.plans.repair import REPAIR_STEP_SCHEMA, open_for_repair, repair
from starhouse.plans.views import CUSTOMERS_BY_COUNTRY, query_warehouse
from starhouse.schemas import (
    CUSTOMERS,
    ENTITIES,
    ORDERS,
    PRODUCTS,
    TEXT,
    WEB_EVENTS,
    Entity,
    columns,
)
from starhouse.session import run_concurrently
from starhouse.sources.scratch import new_scratch_path
from starhouse.sources.store import Store
from starhouse.sources.tables import read_raw, read_table, table_path


def repair_until_gates_pass(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the rows that fail each blocking quality gate in turn; return the repair steps."""
    warehouse = open_for_repair(spark, new_scratch_path(spark, "warehouse"))
    copy_warehouse(data_dir, warehouse)
    steps = repair(warehouse, read_table(spark, data_dir, "stored_rejects"))
    return from_records(spark, [step._asdict() for step in steps], REPAIR_STEP_SCHEMA)


def upsert_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer dimension after upserting today's batch, matching on id or email."""
    return _upsert_into_copy(spark, data_dir, CUSTOMERS)


def upsert_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product dimension after today's upsert, retaining products not in the source."""
    return _upsert_into_copy(spark, data_dir, PRODUCTS)


def upsert_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orders fact table after today's upsert; an order replaces all rows with its id."""
    return _upsert_into_copy(spark, data_dir, ORDERS)


def replace_web_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the events fact table overwritten with today's snapshot, with ids in arrival order."""
    warehouse = open_warehouse(spark, new_scratch_path(spark, "warehouse"))
    copy_warehouse(data_dir, warehouse, [WEB_EVENTS])
    load(clean_entity(spark, data_dir, WEB_EVENTS), warehouse, [WEB_EVENTS])
    return warehouse.read(WEB_EVENTS.warehouse_table)


def copy_warehouse(
    data_dir: str, warehouse: Store, entities: Sequence[Entity] = ENTITIES
) -> None:
    """Initialize ``warehouse`` as a shallow clone of the star schema in ``data_dir``."""
    for entity in entities:
        warehouse.start_from(
            entity.warehouse_table, table_path(data_dir, entity.warehouse_table)
        )
    warehouse.commit()


def copy_rejects(data_dir: str, clean_store: Store) -> None:
    """Initialize the reject tables from the quarantine in ``data_dir``, which stores only keys."""
    stored_rejects = read_table(clean_store.spark, data_dir, "stored_rejects")

    def restore_rejects(entity: Entity) -> None:
        entity_rejects = stored_rejects.where(
            F.col("reject_table") == entity.reject_table
        )
        renamed = entity_rejects.withColumnRenamed("record_key", entity.record_key)
        clean_store.replace(
            entity.reject_table, renamed.to(clean_store.schemas[entity.reject_table])
        )

    run_concurrently(
        clean_store.spark,
        {entity.name: partial(restore_rejects, entity) for entity in ENTITIES},
    )
    clean_store.commit()


def _upsert_into_copy(spark: SparkSession, data_dir: str, entity: Entity) -> DataFrame:
    """Upsert into a shallow clone of one table, recording each row's ``origin``."""
    table = entity.warehouse_table
    schemas = {table: columns(entity.warehouse_schema, origin=TEXT)}
    warehouse = Store(spark, new_scratch_path(spark, "warehouse"), schemas)
    copy_warehouse(data_dir, warehouse, [entity])
    load(clean_entity(spark, data_dir, entity), warehouse, [entity])
    return warehouse.read(table).fillna({"origin": "kept"})
