"""Cleaning jobs over a data folder. Each quarantines its rejects and returns every input row."""

from pyspark.sql import DataFrame, SparkSession

from starhouse.cleaning.entities import label_missing_amounts
from starhouse.cleaning.labelled import LabelledSources
from starhouse.cleaning.quarantine import (
    open_cleaned,
    read_labelled,
    write_clean_and_rejects,
    write_entity,
)
from starhouse.config import Synonyms
from starhouse.schemas import (
    BIGINT,
    CUSTOMERS,
    MONEY,
    NUMBER,
    ORDERS,
    PRODUCTS,
    TEXT,
    WEB_EVENTS,
    Entity,
    columns,
    with_rejection_columns,
)
from starhouse.sources.scratch import new_scratch_path
from starhouse.sources.store import Store
from starhouse.sources.tables import read_raw, read_table

PRICED_ORDERS = columns(
    row_no=BIGINT,
    order_id=TEXT,
    product_id=TEXT,
    quantity=NUMBER,
    price=NUMBER,
    amount=MONEY,
)


def label_sources(
    spark: SparkSession, data_dir: str, synonyms: Synonyms = Synonyms()
) -> LabelledSources:
    """Return the raw tables in ``data_dir`` with per-row validation results; nothing is written."""
    return LabelledSources(read_raw(spark, data_dir), synonyms)


def clean_entity(
    spark: SparkSession, data_dir: str, entity: Entity, synonyms: Synonyms = Synonyms()
) -> Store:
    """Write one entity's clean and rejected rows to a new store and return it."""
    store = open_cleaned(spark, new_scratch_path(spark, "cleaned"))
    sources = label_sources(spark, data_dir, synonyms)
    if entity is ORDERS:
        labelled_df = sources.orders_against(*sources.dimensions, described=False)
    else:
        labelled_df = getattr(sources, entity.name)
    write_entity(labelled_df, store, entity)
    store.commit()
    return store


def clean_customers(
    spark: SparkSession, data_dir: str, synonyms: Synonyms = Synonyms()
) -> DataFrame:
    """Normalise customers, rejecting invalid emails or countries and duplicate ids or emails."""
    return _read_labelled_entity(
        clean_entity(spark, data_dir, CUSTOMERS, synonyms), CUSTOMERS
    )


def clean_products(
    spark: SparkSession, data_dir: str, synonyms: Synonyms = Synonyms()
) -> DataFrame:
    """Normalise products, rejecting invalid prices or categories and duplicate ids."""
    return _read_labelled_entity(
        clean_entity(spark, data_dir, PRODUCTS, synonyms), PRODUCTS
    )


def clean_orders(
    spark: SparkSession, data_dir: str, synonyms: Synonyms = Synonyms()
) -> DataFrame:
    """Normalise orders, validate them against the clean dimensions and impute missing amounts."""
    return _read_labelled_entity(
        clean_entity(spark, data_dir, ORDERS, synonyms), ORDERS
    )


def clean_web_events(
    spark: SparkSession, data_dir: str, synonyms: Synonyms = Synonyms()
) -> DataFrame:
    """Add event timestamps and reject web events whose user is not a clean customer."""
    return _read_labelled_entity(
        clean_entity(spark, data_dir, WEB_EVENTS, synonyms), WEB_EVENTS
    )


def impute_order_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders with missing amounts, imputed from ``dim_products`` or else quarantined."""
    labelled_df = label_missing_amounts(
        read_table(spark, data_dir, "raw_orders"),
        read_table(spark, data_dir, "dim_products"),
    )
    table_schemas = {
        "priced_orders": PRICED_ORDERS,
        "unpriced_orders": with_rejection_columns(PRICED_ORDERS),
    }
    store = Store(spark, new_scratch_path(spark, "imputed"), table_schemas)
    write_clean_and_rejects(labelled_df, store, "priced_orders", "unpriced_orders")
    store.commit()
    return read_labelled(store, "priced_orders", "unpriced_orders")


def _read_labelled_entity(store: Store, entity: Entity) -> DataFrame:
    return read_labelled(store, entity.clean_table, entity.reject_table)
