"""Repair a warehouse that fails its quality gates by quarantining the violating rows."""

from decimal import Decimal
from itertools import count
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from starhouse.config import GateLimits
from starhouse.operators.frames import is_small, alias_columns, union_all
from starhouse.plans.load import WAREHOUSE_TABLES, order_month, read_star_schema
from starhouse.quality.gates import QualityGateError, enforce_gates
from starhouse.quality.violations import (
    VIOLATION_COLUMN,
    ROW_CHECKS,
    RowCheck,
    flag_violations,
    build_violation_key_filter,
)
from starhouse.schemas import (
    BIGINT,
    ENTITIES,
    MONEY_TOTAL,
    ORDERS,
    TEXT,
    columns,
    with_rejection_columns,
)
from starhouse.sources.scratch import scratch_scope
from starhouse.sources.store import Store

QUARANTINE_TABLES = {
    f"rej_{entity.warehouse_table}": with_rejection_columns(entity.warehouse_schema)
    for entity in ENTITIES
}
REPAIR_STEP_SCHEMA = columns(
    round_no=IntegerType(),
    position=IntegerType(),
    gate=TEXT,
    observed=MONEY_TOTAL,
    bad_statuses=TEXT,
    error=TEXT,
    moved_rows=BIGINT,
    fact_rows=BIGINT,
    revenue=MONEY_TOTAL,
)


class RepairStep(NamedTuple):
    """One repair round: the resulting order fact totals and the failed check, if any."""

    round_no: int
    moved_rows: int
    fact_rows: int
    revenue: Decimal
    position: int | None = None
    gate: str | None = None
    observed: Decimal | None = None
    bad_statuses: str | None = None
    error: str | None = None


def open_for_repair(spark: SparkSession, path: str) -> Store:
    """Open the warehouse at ``path`` with a quarantine table for each warehouse table."""
    return Store(spark, path, WAREHOUSE_TABLES | QUARANTINE_TABLES)


def repair(
    warehouse: Store, previous_rejects: DataFrame, limits: GateLimits = GateLimits()
) -> list[RepairStep]:
    """Repeatedly run the quality gates and quarantine rows that violate the first failed check.

    Rows are moved intact, with the gate name as their ``reason``. A table and its quarantine table
    are updated in one commit, so an interrupted repair loses no rows. The repair ends when all
    gates pass, or when a failure cannot be fixed by removing rows.
    """
    steps = []
    for round_no in count(1):
        reject_dfs = [previous_rejects, *map(warehouse.read, QUARANTINE_TABLES)]
        rejects = union_all(df.select("reason") for df in reject_dfs)
        moved_rows, failure_details = 0, ()
        try:
            enforce_gates(read_star_schema(warehouse), rejects, limits)
        except QualityGateError as error:
            bad_statuses = ",".join(map(str, error.values)) if error.values else None
            failure_details = (
                error.position,
                error.gate,
                error.observed,
                bad_statuses,
                str(error),
            )
            if error.measure in ROW_CHECKS:
                with scratch_scope(warehouse.spark, "repair"):
                    moved_rows = _quarantine_violations(
                        warehouse, ROW_CHECKS[error.measure], limits
                    )
        fact_orders = warehouse.read(ORDERS.warehouse_table)
        totals = fact_orders.agg(F.count("*"), F.zeroifnull(F.sum("amount"))).first()
        steps.append(RepairStep(round_no, moved_rows, *totals, *failure_details))
        if not moved_rows:
            return steps


def _quarantine_violations(
    warehouse: Store, check: RowCheck, limits: GateLimits
) -> int:
    """Quarantine the rows that violate ``check`` and return their count.

    For the order fact table, only the affected monthly partitions are rewritten.
    """
    table = check.entity.warehouse_table
    star_schema = read_star_schema(warehouse)
    key_filter = build_violation_key_filter(check, star_schema)

    def add_violation_flag(df: DataFrame) -> DataFrame:
        if not key_filter:
            return flag_violations(df, check, star_schema, limits)
        candidates_df, passing_df = key_filter.split(df, check.column)
        checked_df = flag_violations(candidates_df, check, star_schema, limits)
        return checked_df.unionByName(
            passing_df.withColumn(VIOLATION_COLUMN, F.lit(False))
        )

    flagged_df = add_violation_flag(warehouse.read(table))
    rejection_columns = alias_columns(
        reason=F.lit(check.gate), rejected_at=F.current_timestamp()
    )
    violations_df = flagged_df.where(VIOLATION_COLUMN).select("*", *rejection_columns)
    if check.entity is ORDERS:
        months_agg = F.array_join(F.collect_set(order_month()), " ")
        write_metrics = warehouse.append(
            f"rej_{table}", violations_df, months=months_agg
        )
        months = set(write_metrics["months"].split())
        affected_df = warehouse.read_keys(table, months)
        valid_df = add_violation_flag(affected_df).where(~F.col(VIOLATION_COLUMN))
        warehouse.replace_keys(
            table, months, valid_df, order_month(), gather=is_small(affected_df)
        )
    else:
        write_metrics = warehouse.append(f"rej_{table}", violations_df)
        warehouse.replace(table, flagged_df.where(~F.col(VIOLATION_COLUMN)))
    warehouse.commit()
    return write_metrics["rows"]
