"""List pre-load check failures and quality gate violations so that they can be repaired."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starhouse.cleaning.labelled import LabelledSources
from starhouse.config import GateLimits
from starhouse.operators.frames import is_small, alias_columns, union_all
from starhouse.operators.joins import skew_join
from starhouse.operators.key_filter import (
    BloomFilter,
    build_duplicate_key_filter,
    build_unmatched_key_filter,
)
from starhouse.operators.rules import filter_accepted
from starhouse.quality import gates
from starhouse.schemas import (
    CUSTOMERS,
    ENTITIES,
    ORDERS,
    PRODUCTS,
    TEXT,
    WEB_EVENTS,
    Entity,
)
from starhouse.sources.tables import ShopTables

VIOLATION_COLUMN = "offends"


class RowCheck(NamedTuple):
    """A quality gate check that individual rows can fail. Orphan checks also set ``dimension``."""

    gate: str
    entity: Entity
    column: str
    dimension: Entity | None = None


ROW_CHECKS = {
    "null_customer_ids": RowCheck(gates.NO_NULL_KEYS, CUSTOMERS, "customer_id"),
    "null_product_ids": RowCheck(gates.NO_NULL_KEYS, PRODUCTS, "product_id"),
    "null_order_ids": RowCheck(gates.NO_NULL_KEYS, ORDERS, "order_id"),
    "orders_without_customer": RowCheck(
        gates.NO_ORPHANS, ORDERS, "customer_id", CUSTOMERS
    ),
    "orders_without_product": RowCheck(
        gates.NO_ORPHANS, ORDERS, "product_id", PRODUCTS
    ),
    "events_without_customer": RowCheck(
        gates.NO_ORPHANS, WEB_EVENTS, "user_id", CUSTOMERS
    ),
    "non_positive_amounts": RowCheck(gates.AMOUNTS_POSITIVE, ORDERS, "amount"),
    "quantities_below_one": RowCheck(gates.QUANTITY_POSITIVE, ORDERS, "quantity"),
    "repeated_order_ids": RowCheck(gates.NO_DUPLICATE_IDS, ORDERS, "order_id"),
    "unknown_statuses": RowCheck(gates.STATUS_VALUES, ORDERS, "status"),
}


def list_violations(
    warehouse: ShopTables, limits: GateLimits = GateLimits()
) -> DataFrame:
    """Return one row per failing row and check, with its gate, table, column, key and value.

    Row-level checks share one scan per table. Orphan and duplicate checks each scan only the record
    key and the checked column. A null dimension key does not mask orphans here.
    """
    violations = []
    for entity in ENTITIES:
        df = getattr(warehouse, entity.name)
        violation_exprs = []
        for check in (check for check in ROW_CHECKS.values() if check.entity is entity):
            if (predicate := _row_level_violation(check, limits)) is not None:
                violation_exprs.append(F.when(predicate, _violation_struct(check)))
            else:
                projected = df.select(
                    *dict.fromkeys([_record_key_name(check), check.column])
                )
                failed_rows = flag_violations(
                    projected, check, warehouse, limits
                ).where(VIOLATION_COLUMN)
                violations.append(
                    failed_rows.select(F.inline(F.array(_violation_struct(check))))
                )
        if violation_exprs:
            violations.append(
                df.select(F.inline(F.array_compact(F.array(*violation_exprs))))
            )
    return union_all(violations)


def flag_violations(
    df: DataFrame,
    check: RowCheck,
    warehouse: ShopTables,
    limits: GateLimits = GateLimits(),
) -> DataFrame:
    """Add the ``VIOLATION_COLUMN`` flag to ``df``, which is the checked table or a subset of it."""
    if (predicate := _row_level_violation(check, limits)) is not None:
        return df.withColumn(VIOLATION_COLUMN, F.coalesce(predicate, F.lit(False)))
    if check.dimension:
        join_key = F.col(check.column)
        is_violation = F.isnull("_listed")
        keys = getattr(warehouse, check.dimension.name).select(
            check.dimension.record_key
        )
    else:
        # Wrap the id in a struct to make the join null-safe.
        join_key = F.struct(check.column)
        is_violation = F.isnotnull("_listed")
        counts = getattr(warehouse, check.entity.name).groupBy(check.column).count()
        keys = counts.where(F.col("count") > 1).select(join_key)
    lookup = keys.toDF("_value").withColumn("_listed", F.lit(True))
    joined = skew_join(
        df.withColumn("_value", join_key),
        lookup,
        "_value",
        salt_by=[_record_key_name(check)],
    )
    return joined.select(*df.columns, is_violation.alias(VIOLATION_COLUMN))


def build_violation_key_filter(
    check: RowCheck, warehouse: ShopTables
) -> BloomFilter | None:
    """Build a Bloom filter of violating keys if flagging would shuffle a large table, else None."""
    df = getattr(warehouse, check.entity.name)
    if is_small(df):
        return None
    if check.dimension:
        dimension_keys = getattr(warehouse, check.dimension.name).select(
            check.dimension.record_key
        )
        return build_unmatched_key_filter(df.select(check.column), dimension_keys)
    if check.gate == gates.NO_DUPLICATE_IDS:
        return build_duplicate_key_filter(df, F.col(check.column))
    return None


def run_preload_checks(labelled: LabelledSources) -> DataFrame:
    """Run the pre-load checks and return the ``observed`` count and ``passed`` flag for each.

    Each entity needs at least one clean row, and no clean row may have a null in a required column.
    """

    def build_result(name: str, observed: Column, passed: Column) -> Column:
        return F.struct(
            *alias_columns(check_name=F.lit(name), observed=observed, passed=passed)
        )

    def check_entity(entity: Entity) -> DataFrame:
        null_counts = {name: F.count_if(F.isnull(name)) for name in entity.required}
        checks = F.array(
            build_result(gates.NON_EMPTY, F.count("*"), F.count("*") > 0),
            *(
                build_result(f"required_{name}", count, count == 0)
                for name, count in null_counts.items()
            ),
        )
        clean_rows = filter_accepted(getattr(labelled, entity.name))
        return clean_rows.agg(*alias_columns(entity=F.lit(entity.name), checks=checks))

    return union_all(map(check_entity, ENTITIES)).select("entity", F.inline("checks"))


def _row_level_violation(check: RowCheck, limits: GateLimits) -> Column | None:
    """Return the predicate for rows that fail the check, or None if it depends on other rows."""
    value = F.col(check.column)
    return {
        gates.NO_NULL_KEYS: value.isNull(),
        gates.AMOUNTS_POSITIVE: value <= 0,
        gates.QUANTITY_POSITIVE: value < 1,
        gates.STATUS_VALUES: gates.is_unknown_status(limits),
    }.get(check.gate)


def _record_key_name(check: RowCheck) -> str:
    return check.entity.warehouse_schema.names[0]


def _violation_struct(check: RowCheck) -> Column:
    return F.struct(
        *alias_columns(
            gate=F.lit(check.gate),
            table_name=F.lit(check.entity.warehouse_table),
            column_name=F.lit(check.column),
            record_key=F.col(_record_key_name(check)).cast(TEXT),
            bad_value=F.col(check.column).cast(TEXT),
        )
    )
