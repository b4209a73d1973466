"""Table collections used by jobs, and readers for a directory of ``NAME.parquet`` tables."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from starhouse import schemas
from starhouse.schemas import ENTITIES, Entity
from starhouse.sources.parquet import read_parquet

TABLE_SCHEMAS = {
    **{entity.raw_table: entity.staged_schema for entity in ENTITIES},
    **{entity.warehouse_table: entity.warehouse_schema for entity in ENTITIES},
    "backfill_orders": schemas.RAW_ORDERS,
    "outlet_orders": schemas.RAW_ORDERS,
    "order_csv_lines": schemas.CSV_LINES,
    "file_ledger": schemas.FILE_LEDGER,
    "stored_rejects": schemas.ALL_REJECTS,
}


@dataclass(eq=False)
class ShopTables:
    """One DataFrame per entity, all from the same layer: raw, labelled, clean or warehouse."""

    customers: DataFrame
    products: DataFrame
    orders: DataFrame
    web_events: DataFrame

    def __iter__(self) -> Iterator[DataFrame]:
        return (getattr(self, entity.name) for entity in ENTITIES)

    def with_tables(self, **overrides: DataFrame) -> "ShopTables":
        """Return a copy with the given tables replaced."""
        return ShopTables(
            *(overrides.get(e.name) or getattr(self, e.name) for e in ENTITIES)
        )


class LazyShopTables(ShopTables):
    """Tables loaded on first access, so only those that a job reads need to exist."""

    def __init__(self, open_table: Callable[[Entity], DataFrame]):
        self._open_table = open_table

    def __getattr__(self, name: str) -> DataFrame:
        for entity in ENTITIES:
            if entity.name == name:
                return vars(self).setdefault(name, self._open_table(entity))
        raise AttributeError(name)


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the named table in ``data_dir``."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from ``data_dir`` with its declared schema."""
    return read_parquet(spark, [table_path(data_dir, name)], TABLE_SCHEMAS[name])


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read the named tables from ``data_dir``, in the order given."""
    return [read_table(spark, data_dir, name) for name in names]


def read_raw(spark: SparkSession, data_dir: str) -> ShopTables:
    """Lazily read the four raw source tables with their staging schemas."""
    return LazyShopTables(lambda entity: read_table(spark, data_dir, entity.raw_table))


def read_warehouse(spark: SparkSession, data_dir: str) -> ShopTables:
    """Lazily read the two dimension tables and two fact tables of the star schema."""
    return LazyShopTables(
        lambda entity: read_table(spark, data_dir, entity.warehouse_table)
    )
