"""Quality gate and audit queries over a data directory."""

from pyspark.sql import DataFrame, SparkSession

from starhouse.cleaning.queries import label_sources
from starhouse.config import GateLimits
from starhouse.operators.rules import filter_accepted
from starhouse.operators.sampling import sample_per_group
from starhouse.quality import order_files, reconcile, rejects, values
from starhouse.quality.redelivery import find_redelivered_files
from starhouse.quality.violations import run_preload_checks, list_violations
from starhouse.sources.tables import read_table, read_tables, read_warehouse


def preload_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check for empty entities and null required values, which would block the current load."""
    return run_preload_checks(label_sources(spark, data_dir))


def gate_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the warehouse rows that fail quality gates and need repair."""
    return list_violations(read_warehouse(spark, data_dir))


def screen_backfill_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which backfill files would be empty, fail the load or fail a quality gate."""
    backfill = read_table(spark, data_dir, "backfill_orders")
    return order_files.validate_order_files(
        backfill, *label_sources(spark, data_dir).dimensions
    )


def order_file_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the load time, row counts by outcome and revenue for each order file."""
    ledger = read_table(spark, data_dir, "file_ledger")
    return order_files.build_file_scorecard(
        label_sources(spark, data_dir).orders, ledger
    )


def order_file_calendar(
    spark: SparkSession, data_dir: str, due_days: int = 1
) -> DataFrame:
    """Report whether each day's order file is missing, waiting, empty, late or on time."""
    raw_orders, ledger = read_tables(spark, data_dir, "raw_orders", "file_ledger")
    return order_files.build_delivery_calendar(raw_orders, ledger, due_days)


def redelivered_order_files(
    spark: SparkSession, data_dir: str, min_share: float = 0.5
) -> DataFrame:
    """Find outlet order files that fully or partly duplicate an earlier file under a new name."""
    return find_redelivered_files(
        read_table(spark, data_dir, "outlet_orders"), min_share
    )


def reconcile_source_to_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile clean source orders with the fact table, returning daily totals by match state."""
    clean_orders = filter_accepted(label_sources(spark, data_dir).orders)
    return reconcile.reconcile_orders(
        clean_orders, read_table(spark, data_dir, "fact_orders")
    )


def customer_snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the current customer load's inserts, updates, evictions and orphaned orders."""
    return reconcile.preview_customer_load(
        filter_accepted(label_sources(spark, data_dir).customers),
        read_table(spark, data_dir, "dim_customers"),
        read_table(spark, data_dir, "fact_orders"),
    )


def reject_root_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report why rejected orders and events lack a customer or product, and the revenue lost."""
    return rejects.trace_root_causes(label_sources(spark, data_dir))


def reject_reason_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the current distribution of reject reasons with the previous quarantine's."""
    previous = read_table(spark, data_dir, "stored_rejects")
    return rejects.compute_reason_drift(previous, label_sources(spark, data_dir))


def recheck_orders_on_new_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find staged orders whose outcome changes due to an added or removed customer or product."""
    return rejects.find_changed_outcomes(
        label_sources(spark, data_dir),
        read_table(spark, data_dir, "dim_customers"),
        read_table(spark, data_dir, "dim_products"),
    )


def rejected_source_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw emails, countries, prices and other values that caused rows to be rejected."""
    return rejects.count_rejected_values(label_sources(spark, data_dir))


def ignored_order_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find later order versions, such as cancellations, dropped by keep-first deduplication."""
    return rejects.find_ignored_corrections(label_sources(spark, data_dir))


def sample_rejects_for_review(
    spark: SparkSession, data_dir: str, n: int = 20, seed: int = 0
) -> DataFrame:
    """Return a reproducible random sample of ``n`` quarantined rows per table and reason."""
    stored_rejects = read_table(spark, data_dir, "stored_rejects")
    return sample_per_group(stored_rejects, ["reject_table", "reason"], n, seed)


def audit_supplied_amounts(
    spark: SparkSession, data_dir: str, factor: float = 2
) -> DataFrame:
    """Find clean orders whose supplied amount is far from price times quantity."""
    return values.find_implausible_amounts(
        filter_accepted(label_sources(spark, data_dir).orders), factor
    )


def restate_imputed_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the revenue change caused by imputing amounts at current prices."""
    old_products = read_table(spark, data_dir, "dim_products")
    return values.restate_revenue(label_sources(spark, data_dir), old_products)


def flag_misread_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders whose date is parsed as month-first but is probably day-first."""
    return values.find_misread_dates(read_table(spark, data_dir, "raw_orders"))
